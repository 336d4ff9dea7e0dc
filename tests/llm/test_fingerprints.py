import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    random_text,
    shingle_set,
    texts_table,
    with_clashing_columns,
)
from tillscope.llm.fingerprints import (
    ScaledSketch,
    fingerprint_documents,
    sketch_to_hex,
)
from tillscope.session import create_local_dataframe


def compare(spark, pairs, **options):
    df = create_local_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, text string, second string",
    )
    return (
        fingerprint_documents(df, against={"other": "second"}, **options)
        .drop("text", "second")
        .orderBy("n")
    )


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    text = random_text(random.Random(1), 4000, vocabulary=6)
    unscaled = ScaledSketch(scale=1)
    scaled = ScaledSketch(scale=8)
    all_hashes, sampled_hashes = (
        texts_table(spark, [text])
        .select(unscaled.of(F.col("text")), scaled.of(F.col("text")))
        .first()
    )
    assert len(all_hashes) == len(shingle_set(text, 5)) and all_hashes == sorted(
        set(all_hashes)
    )
    assert sampled_hashes == [
        value for value in all_hashes if value <= scaled.highest_hash
    ]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / 8, rel=0.2)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    rng = random.Random(2)
    excerpt = random_text(rng, 800)
    unrelated = random_text(rng, 800)
    long_text = f"{random_text(rng, 100_000)} {excerpt} {random_text(rng, 100_000)}"
    contained, partial, disjoint = compare(
        spark,
        [
            (excerpt, long_text),
            (f"{excerpt} {unrelated}", long_text),
            (unrelated, long_text),
        ],
    ).collect()
    assert (contained.within_other, disjoint.within_other) == (1, 0)
    assert partial.within_other == pytest.approx(0.5, abs=0.1)
    assert contained.near_other == pytest.approx(800 / 200_800, rel=0.3)


def test_merged_sketches_equal_sketch_of_union(spark):
    rng = random.Random(3)
    sketch = ScaledSketch(shingle_words=1)
    pairs = [
        (random_text(rng, size), random_text(rng, size))
        for size in (0, 1, 1, 2, 3, 500)
    ]
    df = create_local_dataframe(spark, pairs, "a string, b string").selectExpr(
        "a", "b", "concat(a, ' ', b) AS both"
    )
    sketches_df = df.select(
        *(sketch.of(F.col(name)).alias(name) for name in df.columns)
    )
    rows = sketches_df.withColumn(
        "merged", sketch.merge(F.col("a"), F.col("b"))
    ).collect()
    assert all(row.merged == row.both for row in rows)
    pooled_hashes = [row.hash for row in sketch.pool(sketches_df, "both").collect()]
    assert sorted(pooled_hashes) == sorted(
        {value for row in rows for value in row.both if value <= sketch.highest_hash}
    )


def test_handles_null_blank_and_single_word_texts(spark):
    result_df = compare(
        spark, [(None, ""), (" ", "word"), ("Word", "word\n"), ("word", "other")]
    )
    rows = result_df.withColumn("printed", sketch_to_hex(F.col("sketch"))).collect()
    assert [(row.near_other, row.within_other) for row in rows] == [
        (1, 1),
        (0, 1),
        (1, 1),
        (0, 0),
    ]
    assert [len(row.printed) for row in rows] == [0, 0, 16, 16]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = with_clashing_columns(texts_table(spark, ["some words"]), "sketch")
    first, second = fingerprint_documents(docs.union(docs)).collect()
    assert first == second and first["a.b"] == "extra" and len(first.sketch) == 1
    assert fingerprint_documents(docs.limit(0)).collect() == []
