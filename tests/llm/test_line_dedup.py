import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    built_in_functions_only,
    random_text,
    texts_table,
    with_clashing_columns,
    words,
)
from tillscope.llm import line_dedup
from tillscope.llm.line_dedup import Chunking, remove_repeated_chunks
from tillscope.llm.queries import unrepeated_texts
from tillscope.llm.tables import read_corpus_table
from tillscope.session import create_local_dataframe


def random_lines(rng, n_lines: int) -> list[str]:
    return [random_text(rng, 6) for _ in range(n_lines)]


def collect_chunks(docs, chunking=Chunking()) -> dict[int, list[list[str]]]:
    rows = (
        docs.select("doc_id", "text", chunking.chunks(F.split("text", "\n")))
        .orderBy("doc_id")
        .collect()
    )
    return {
        doc_id: [text.split("\n")[start - 1 :][:length] for start, length in spans]
        for doc_id, text, spans in rows
    }


def passages(lines: list[str]):
    word_counts = [len(words(line)) for line in lines]
    for start in range(len(lines)):
        for end in range(start + 1, len(lines) + 1):
            if (
                word_counts[start]
                and word_counts[end - 1]
                and sum(word_counts[start:end]) > 50
            ):
                yield start, end
            if sum(word_counts[start + 1 : end]) >= 50:
                break


def reference_dedup(docs) -> dict[int, str]:
    first_occurrence_ends, texts = {}, {}
    for doc_id, chunks in collect_chunks(docs).items():
        lines, spans, duplicate_indices = [], [], set()
        for chunk in chunks:
            if len(chunk) > 1 and sum(len(line.strip(" ")) for line in chunk) >= 20:
                spans.append((len(lines), len(lines) + len(chunk)))
            lines += chunk
        for start, end in sorted([*spans, *passages(lines)]):
            if first_occurrence_ends.setdefault(
                tuple(lines[start:end]), (doc_id, end)
            ) <= (doc_id, start):
                duplicate_indices.update(range(start, end))
        texts[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
    return texts


@pytest.mark.parametrize("chunking", [Chunking(), Chunking(window=3, reach=2)])
def test_chunks_cover_all_lines_and_are_shift_resistant(spark, chunking):
    rng = random.Random(1)
    passage = random_lines(rng, 300)
    texts = ["\n".join(random_lines(rng, shift) + passage) for shift in range(6)] + [
        "a\nb",
        "a\nb\nc",
        "x\n" * 9,
    ]
    chunks = collect_chunks(texts_table(spark, texts), chunking)
    for doc_id, text in enumerate(texts):
        assert (
            sum(chunks[doc_id], []) == text.split("\n")
            and min(map(len, chunks[doc_id])) >= 2
        )
    assert 300 / len(chunks[0]) == pytest.approx(2 * chunking.reach + 1, rel=0.15)
    assert all(
        chunks[shift][-len(chunks[0]) + 3 :] == chunks[0][3:] for shift in range(6)
    )


def test_shared_passage_dedup_matches_reference(large_spark):
    rng = random.Random(2)
    boilerplate = [random_lines(rng, n_lines) for n_lines in (1, 2, 5, 12, 30)]
    boilerplate += [[random_text(rng, 51)], [random_text(rng, 50)], ["", "}"] * 4]
    texts = [
        "\n".join(
            line
            for _ in range(rng.randrange(1, 4))
            for line in rng.choice(boilerplate) + random_lines(rng, rng.randrange(4))
        )
        for _ in range(120)
    ]
    docs = texts_table(large_spark, texts)
    actual = remove_repeated_chunks(docs).collect()
    assert {row.doc_id: row.text for row in actual} == reference_dedup(docs)
    assert sum(row.text.count(boilerplate[4][15]) for row in actual) == 1


def test_removes_entire_duplicate_passage_for_any_line_layout(spark):
    rng = random.Random(3)
    layouts = [[60 // count] * count for count in range(2, 7)]
    layouts += [[40, 20, 5], [2, 3, 55, 3, 2], [60, 0, 0, 60], [1] * 51, [25, 26]]
    texts, expected = [], []
    for layout in layouts * 10:
        passage = [random_text(rng, count) for count in layout]
        original = random_lines(rng, 3) + passage + random_lines(rng, 3)
        prefix = random_lines(rng, rng.randrange(4))
        suffix = random_lines(rng, rng.randrange(4))
        texts += ["\n".join(original), "\n".join(prefix + passage + suffix)]
        expected += [
            ("\n".join(original), 0),
            ("\n".join(prefix + suffix), len(passage)),
        ]
    actual = (
        remove_repeated_chunks(texts_table(spark, texts)).orderBy("doc_id").collect()
    )
    assert [(row.text, row.removed_lines) for row in actual] == expected


def test_passages_exceed_fifty_words_and_start_on_non_blank_lines(spark):
    texts = [
        "a " * 25 + "\n" + "b " * 25,
        "\n" * 9_999 + "a " * 25 + "\n\n" + "b " * 26 + "\n",
    ]
    actual = (
        texts_table(spark, texts)
        .orderBy("doc_id")
        .select(Chunking().passages(F.split("text", "\n")))
        .collect()
    )
    assert [spans for (spans,) in actual] == [[], [(10_000, 3)]]


def test_keeps_first_occurrence_of_self_overlapping_passage(spark):
    line = random_text(random.Random(4), 20)
    texts = ["\n".join([line] * 30)]
    [row] = remove_repeated_chunks(texts_table(spark, texts)).collect()
    assert row.text == "\n".join([line] * 3)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_digest", lambda body: F.length(body) * 0)
    texts = [
        "a first line here\nand a second",
        "a first line here\nand a Second",
        "a first line here\nand a Second",
    ]
    actual = (
        remove_repeated_chunks(texts_table(spark, texts)).orderBy("doc_id").collect()
    )
    assert [(row.text, row.removed_lines) for row in actual] == [
        (texts[0], 0),
        (texts[1], 0),
        ("", 2),
    ]


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    long_text = "\n".join(f"line number {n}" for n in range(40_000))
    short_text = "a first line here\nand a second"
    rows = [
        (None, long_text),
        (0, long_text),
        (1, None),
        (2, ""),
        (3, ""),
        (4, short_text),
        (4, short_text),
        (5, short_text),
    ]
    docs = with_clashing_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string"),
        "doc",
        "spans",
        "removed_lines",
    )
    result_df = remove_repeated_chunks(docs)
    actual = result_df.orderBy("doc_id").collect()
    assert result_df.columns == docs.columns
    assert [row.text for row in actual] == [
        long_text,
        "",
        None,
        "",
        "",
        short_text,
        short_text,
        "",
    ]
    assert [row.removed_lines for row in actual] == [0, 40_000, 0, 0, 0, 0, 0, 2]
    assert remove_repeated_chunks(docs.limit(0)).collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir):
    with built_in_functions_only():
        actual = unrepeated_texts(spark, data_dir).collect()
    assert {row.doc_id: row.text for row in actual} == reference_dedup(
        read_corpus_table(spark, data_dir, "documents")
    )
    assert 0 < sum(row.removed_lines > 0 for row in actual) < len(actual) / 3
