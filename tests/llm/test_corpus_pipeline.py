import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents_table,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)
from tillscope.llm.pieces import decode_pieces, load_vocabulary
from tillscope.llm.tables import DOCUMENT_COLUMNS


def run(spark, tmp_path, rows):
    documents_table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = ["\n".join(random_text(rng, 30) for _ in range(4)) for _ in range(30)]
    boilerplate = "\n".join(random_text(rng, 8) for _ in range(20))
    paragraph = random_text(rng, 300)
    texts = dict(enumerate(clean_texts)) | {
        100: None,
        101: "",
        102: "123 456",
        103: "这是另一种语言的文字",
        104: clean_texts[0],
    }
    texts |= {
        105: f"{random_text(rng, 40)}\n{boilerplate}",
        106: f"{random_text(rng, 40)}\n{boilerplate}",
    }
    texts |= {
        107: paragraph,
        108: apply_random_edits(rng, paragraph, 4),
        None: random_text(rng, 20),
    }
    rows = [
        (doc_id, text, None if doc_id == 103 else "xx", rng.choice(["a", "b", None]))
        for doc_id, text in texts.items()
    ]
    result_df = run(spark, tmp_path, rows + rows[1:2])

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(tuple(df.columns) == DOCUMENT_COLUMNS for df in stage_dfs)
    lang_filtered, line_deduped, near_deduped, mixed = (
        df.collect() for df in stage_dfs
    )
    dropped_ids = [
        set(texts) - {row.doc_id for row in stage_rows}
        for stage_rows in (lang_filtered, line_deduped, near_deduped)
    ]
    assert dropped_ids == [
        {100, 101, 102, 103},
        {100, 101, 102, 103, 104},
        {100, 101, 102, 103, 104, 108},
    ]

    deduped_texts = {row.doc_id: row.text for row in near_deduped}
    assert len(deduped_texts) == len(near_deduped) and all(
        row.n_chars == len(row.text) for row in near_deduped
    )
    assert [
        doc_id for doc_id, text in deduped_texts.items() if text != texts[doc_id]
    ] == [106]
    n_sampled_words = sum(len(row.text.split()) for row in mixed)
    assert n_sampled_words == pytest.approx(
        1.5 * sum(len(text.split()) for text in deduped_texts.values()), rel=0.05
    )
    decoded = decode_pieces(result_df, load_vocabulary()).collect()
    assert Counter((row.doc_id, row.text) for row in decoded) == Counter(
        (row.doc_id, row.text) for row in mixed
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("source_mix", [None, None, 3, 3, 3, 3, 4]),
        ("encode", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_collisions(spark, stage, kept):
    rows = [
        (None, "w1 w2", None, None),
        (1, None, "xx", "a"),
        (2, "", "xx", "a"),
        *[(3, "w3 w4", "xx", "a")] * 2,
    ]
    rows += [(4, random_text(random.Random(2), 100_000), "xx", "b")]
    docs = with_clashing_columns(
        documents_table(spark, rows), "doc", "score", "removed_lines", "shard", "ids"
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert Counter(result_df.toArrow()["doc_id"].to_pylist()) == Counter(kept)
    assert not {"doc", "a.b"} & set(result_df.columns)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert run(spark, tmp_path, []).collect() == []


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents_table(
        spark, [(1, "words", None, None), (2, "42", None, None)]
    ).selectExpr("*", "0 AS score")
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == [1]
