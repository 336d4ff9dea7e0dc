"""Skew-aware joins and rankings match their standard equivalents and spread hot keys across partitions."""

from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan, rows_of
from tillscope.operators.encoding import apply_label_encoding, fit_label_encoding
from tillscope.operators.joins import (
    BROADCAST_SETTING,
    Lookup,
    find_hot_keys,
    lookup_join,
)
from tillscope.operators.ranking import (
    with_running_totals,
    sample_per_group,
    top_per_group,
    with_row_index,
)
from tillscope.session import create_local_dataframe


def make_skewed_df(spark, num_rows=6000):
    """Build a DataFrame where a third of the rows are exact duplicates with key 0 and one key in fifty is null."""
    key_expr = "IF(id % 3 = 0, 0, nullif(id % 50, 49))"
    return spark.range(0, num_rows, 1, 24).selectExpr(
        f"{key_expr} AS key", "IF(id % 3 = 0, 0, id) AS value"
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(large_spark, how):
    skewed_df = make_skewed_df(large_spark)
    lookup_df = large_spark.range(40).selectExpr("id AS key", "-id AS fact")
    assert_same_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(BROADCAST_SETTING, "0")
    joined_df = lookup_join(
        make_skewed_df(session), session.range(50).toDF("key"), ["key"]
    )
    assert largest_task_share(joined_df) < 1 / 6


def test_uniform_distribution_has_no_hot_keys(spark):
    assert find_hot_keys(spark.range(100).selectExpr("id", "5 AS work"), ["id"]) is None


def test_lookup_broadcast_depends_on_measured_bytes_not_row_count(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for width, should_broadcast in ((10, True), (5000, False)):
        lookup = Lookup.of(
            session.range(3).selectExpr("id AS key", f"repeat('x', {width}) AS fact")
        )
        assert (
            (
                "_lane"
                not in physical_plan(lookup.attach(make_skewed_df(session), ["key"]))
            )
            == lookup.fits_broadcast
            == should_broadcast
        )


def test_vocabulary_too_large_to_broadcast_encodes_common_rare_and_unseen_values(
    spark, monkeypatch
):
    monkeypatch.setattr("tillscope.operators.encoding._COMMON_VALUES", 10)
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "1000")
    known = ["common"] * 100 + [f"rare {i:03d}" for i in range(200)]
    train_df, new_df = (
        create_local_dataframe(session, zip(names), "name string")
        for names in (known, [*known, "new", None])
    )
    encoded_df = apply_label_encoding(
        new_df, fit_label_encoding(train_df, "name"), "name", "code"
    )
    assert_same_rows(
        encoded_df,
        [
            *zip(known, [0] * 100 + list(range(1, 201)), strict=True),
            ("new", -1),
            (None, None),
        ],
    )


def test_running_totals_carry_across_partitions_of_large_group(large_spark):
    rows = [
        (group, value, value % 7)
        for group, size in ((None, 300), (1, 2), (2, 900))
        for value in range(size)
    ]
    expected = []
    for _, group_rows in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        prefix_sums = [0, *accumulate(weight for *_, weight in group_rows)]
        expected += [
            (*row, prior_sum, prefix_sums[-1])
            for row, prior_sum in zip(group_rows, prefix_sums, strict=False)
        ]
    df = create_local_dataframe(
        large_spark, rows[::-1], "group int, value int, weight int"
    )
    assert_same_rows(
        with_running_totals(df, ["value"], ["weight"], ["group"]), expected
    )


def test_row_index_is_contiguous_in_code_point_order(large_spark):
    names = [
        "",
        "B",
        "a",
        "\N{FULLWIDTH TILDE}",
        "\N{ELECTRIC PLUG}",
        *(f"n{i}" for i in range(500)),
    ]
    indexed_df = with_row_index(
        create_local_dataframe(large_spark, zip(names, strict=True), "name string"),
        ["name"],
        "position",
    )
    assert_same_rows(
        indexed_df, [(name, position) for position, name in enumerate(sorted(names))]
    )
    assert largest_task_share(indexed_df) < 1 / 4


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(top_per_group(make_skewed_df(spark), ["key"], ["value"], 3))
    assert "row_number(), 3, Partial" in plan


def test_stratified_sample_has_exact_size_is_uniform_and_ignores_row_order(spark):
    df = spark.range(30_040).selectExpr(
        "id", "IF(id < 30000, 'large', 'small') AS kind"
    )
    sample_df = sample_per_group(df, ["kind"], "id", 1000)
    summary = (
        sample_df.groupBy("kind", "weight")
        .agg(F.count_distinct("id"), F.avg("id"))
        .orderBy("kind")
        .collect()
    )
    assert [row[:3] for row in summary] == [("large", 30, 1000), ("small", 1, 40)]
    assert summary[0][3] == pytest.approx(15_000, abs=1000)
    assert rows_of(sample_df) == rows_of(
        sample_per_group(df.repartition(5).orderBy(F.desc("id")), ["kind"], "id", 1000)
    )
    assert rows_of(sample_df) != rows_of(
        sample_per_group(df, ["kind"], "id", 1000, seed=7)
    )
