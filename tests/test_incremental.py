"""Incremental results match a full recompute, regardless of arrival order or where a run is interrupted."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    add_file,
    assert_same_rows,
    at,
    basket_rows,
    frame,
    line,
    physical_plan,
    recorded_actions,
    stopping,
)
from tillscope.errors import InvalidInputError
from tillscope.incremental import exports
from tillscope.incremental.customers import customer_lines, merge_customers, stored_rfm
from tillscope.incremental.loads import merge_monthly_loads
from tillscope.incremental.pairs import (
    basket_cells,
    merge_all_pairs,
    stored_pair_counts,
)
from tillscope.incremental.rules import PAIRS, RULES, merge_rules
from tillscope.jobs import nightly
from tillscope.operators.cleaning import clean_segmentation_lines
from tillscope.operators.rules import RuleThresholds
from tillscope.plans.baskets import pair_counts_incremental_merge
from tillscope.plans.customers import rfm_incremental_upsert
from tillscope.plans.segments import nightly_retail_refresh
from tillscope.sources.state import FOLDERS_PER_TIER, BatchStore, SortedTable

# Invoice 1 spans three load months, includes a duplicate line, and its last line is dated before the others.
LOADS = [
    line(1, "a", 1, "2025-01-20"),
    line(2, "a", 2, "2025-01-21"),
    line(1, "a", 1, "2025-01-20", loaded_at=at("2025-02-03")),
    line(1, "b", 1, "2025-01-20", loaded_at=at("2025-02-04")),
    line(1, "c", 1, "2025-01-10", loaded_at=at("2025-04-01")),
    line(3, "b", 3, "2025-04-02"),
]
EXPECTED_CUSTOMERS = [
    (1, at("2025-01-20"), 73, 1, 4.0),
    (2, at("2025-01-21"), 72, 1, 1.0),
    (3, at("2025-04-02"), 1, 1, 1.0),
]
EXPECTED_PAIR_COUNTS = [
    (*pair, n, n / 3)
    for pair, n in {"aa": 2, "bb": 2, "cc": 1, "ab": 1, "ac": 1, "bc": 1}.items()
]

parametrize_merges = pytest.mark.parametrize(
    ("prepare", "merge", "read", "wanted"),
    [
        (customer_lines, merge_customers, stored_rfm, EXPECTED_CUSTOMERS),
        (basket_cells, merge_all_pairs, stored_pair_counts, EXPECTED_PAIR_COUNTS),
    ],
    ids=["customers", "pairs"],
)


def sales(spark, lines):
    return clean_segmentation_lines(frame(spark, "invoice_lines", lines))


def make_export_file(file_id, *lines, name="branch.csv"):
    header = "InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"
    return {
        "file_id": file_id,
        "file_name": name,
        "content": "\n".join([header, *lines]),
    }


@parametrize_merges
def test_interrupted_multi_month_file_resumes_at_first_uncommitted_month(
    spark, tmp_path, output, prepare, merge, read, wanted
):
    data_dir = add_file(tmp_path, "invoice_lines", LOADS)
    merge_calls = []

    def merge_spy(store, lines, batch, **metadata):
        merge_calls.append((store.facts["month"], metadata["month"], lines.count()))
        merge(store, lines, batch, **metadata)

    with stopping(
        BatchStore, "commit", lambda *args, month, **metadata: month == 202502
    ):
        merge_monthly_loads(BatchStore(spark, output), data_dir, prepare, merge_spy)
    store = BatchStore(spark, output)
    merge_monthly_loads(store, data_dir, prepare, merge_spy)
    assert merge_calls == [
        (None, 202501, 2),
        (202501, 202502, 2),
        (202501, 202502, 2),
        (202502, 202504, 2),
    ]
    assert [metadata["month"] for metadata in store.history().values()] == [
        None,
        202501,
        202502,
        202504,
    ]
    assert_same_rows(read(store), wanted)


@parametrize_merges
def test_merge_completes_partially_loaded_month_and_is_idempotent(
    spark, tmp_path, output, prepare, merge, read, wanted
):
    store = BatchStore(spark, output)
    for new_lines in (LOADS[:3], LOADS[3:]):
        merge_monthly_loads(
            store, add_file(tmp_path, "invoice_lines", new_lines), prepare, merge
        )
    merge_monthly_loads(store, str(tmp_path), prepare, merge)
    merge(store, sales(spark, LOADS), 5)
    assert store.last_batch == 5
    assert_same_rows(read(store), wanted)


@pytest.mark.parametrize(
    "query",
    [rfm_incremental_upsert, pair_counts_incremental_merge, nightly_retail_refresh],
)
def test_reads_only_new_files_regardless_of_load_time(spark, tmp_path, output, query):
    data_dir = add_file(
        tmp_path / "the tables",
        "invoice_lines",
        [LOADS[0], line(9, "z", 9, loaded_at=at("9999-01-01"))],
    )
    query(spark, add_file(data_dir, "invoice_files", []), output)
    for late_line in (line(1, "b", 2, "2025-01-20"), line(5, "a", 1, "2024-03-01")):
        add_file(data_dir, "invoice_lines", [late_line])
    scanned = set()
    with recorded_actions(
        lambda df: "binaryFile" in physical_plan(df) or scanned.update(df.inputFiles())
    ):
        incremental_df = query(spark, data_dir, output)
    assert {path[-11:] for path in scanned if "invoice_lines.parquet" in path} == {
        "001.parquet",
        "002.parquet",
    }
    assert_same_rows(
        incremental_df.drop("release"), query(spark, data_dir).drop("release")
    )
    assert incremental_df.count() >= 3


def test_large_month_in_single_file_is_split_across_tasks(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(
        "tillscope.incremental.loads._BACKLOG_FILE_ROWS", 50, raising=False
    )
    session, partition_sizes = spark.newSession(), []
    session.conf.set("spark.sql.files.minPartitionNum", "8")

    def merge_spy(store, lines, batch, **metadata):
        partition_sizes.extend(
            size for _, size in lines.groupBy(F.spark_partition_id()).count().collect()
        )
        merge_all_pairs(store, lines, batch, **metadata)

    store = BatchStore(session, output)
    merge_monthly_loads(
        store,
        add_file(tmp_path, "invoice_lines", basket_rows(["ab"] * 100)),
        basket_cells,
        merge_spy,
    )
    assert partition_sizes == [50] * 4
    assert_same_rows(
        stored_pair_counts(store), [(*pair, 100, 1.0) for pair in ("aa", "ab", "bb")]
    )


def test_batch_writes_items_once_and_computes_basket_sizes_once(spark, output):
    store, plans = BatchStore(spark, output), []
    merge_all_pairs(store, sales(spark, basket_rows(["ab"] * 50)), 0)
    with recorded_actions(lambda df: plans.append(physical_plan(df))):
        merge_all_pairs(store, sales(spark, basket_rows(["bc"] * 100)), 1)
    # Expect four scans: one for existing items, one for basket sizes, and one for each side of the pair join.
    assert [
        "coded_items" in scan
        for plan in plans
        for scan in re.findall("Location: .*", plan)
    ] == [True] * 4
    expected_counts = {"aa": 50, "bb": 100, "cc": 100, "ab": 50, "ac": 50, "bc": 100}
    assert_same_rows(
        stored_pair_counts(store),
        [(*pair, n, n / 100) for pair, n in expected_counts.items()],
    )


def test_backfill_compacts_pair_counts_once_at_the_end(spark, tmp_path, output):
    months = range(1, FOLDERS_PER_TIER + 2)
    lines = [
        line(month, product, when=f"2025-{month:02d}-01")
        for month in months
        for product in "ab"
    ]
    pair_counts_df = pair_counts_incremental_merge(
        spark, add_file(tmp_path, "invoice_lines", lines), output
    )
    assert "Aggregate" not in physical_plan(pair_counts_df)
    assert_same_rows(
        pair_counts_df, [(*pair, len(months), 1.0) for pair in ("aa", "ab", "bb")]
    )


def test_late_arriving_lines_of_large_basket_use_salted_join(spark, output):
    store, plans = BatchStore(spark, output), []
    merge_all_pairs(store, sales(spark, basket_rows(["abcdefghijklmnopqrst"])), 0)
    with recorded_actions(lambda df: plans.append(physical_plan(df))):
        merge_all_pairs(store, sales(spark, basket_rows(["z"] * 20)), 1)
    assert "_hot_lanes" in plans[-1]
    assert stored_pair_counts(store).where("second_product = 'z'").count() == 21


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_nulls_duplicates_and_empty_batches_add_no_pairs(request, output, session):
    store = BatchStore(request.getfixturevalue(session), output)
    valid = [line(1, "a"), line(1, "a"), line(1, ""), line(2, "a")]
    invalid = [line(None, "a"), line(1, None), line(3, "b", None)]
    for batch_id, lines in enumerate([[], valid + invalid, valid, invalid]):
        merge_all_pairs(
            store, basket_cells(frame(store.spark, "invoice_lines", lines)), batch_id
        )
    assert_same_rows(
        stored_pair_counts(store),
        [("", "", 1, 0.5), ("", "a", 1, 0.5), ("a", "a", 2, 1.0)],
    )


def test_batch_keys_are_aggregated_before_key_range_lookup(spark, output):
    store = BatchStore(spark, output)
    table = SortedTable("items", "id")
    plans = []
    store.commit(0, store.stage(table, spark.range(20_000)))
    with recorded_actions(lambda df: plans.append(physical_plan(df))):
        pruned_df = store.read_near(table, spark.range(9_500, 12_345))
    plan_nodes = re.findall(r"\(\d+\) (\w+)", plans[0])
    assert plan_nodes.index("HashAggregate") < plan_nodes.index("Generate")
    assert_same_rows(pruned_df, zip(range(9_500, 12_345)))


def test_rejects_file_modified_after_merge(spark, tmp_path, output):
    rfm_incremental_upsert(
        spark, add_file(tmp_path / "before", "invoice_lines", LOADS[:1]), output
    )
    with pytest.raises(InvalidInputError, match="part-000.parquet has changed"):
        rfm_incremental_upsert(
            spark, add_file(tmp_path / "after", "invoice_lines", LOADS), output
        )


def test_pruned_pair_is_fully_recounted_when_it_regains_min_support(spark, output):
    store = BatchStore(spark, output)

    def merge_and_get_rules(*baskets):
        merge_rules(
            store,
            sales(spark, basket_rows(baskets)),
            store.last_batch + 1,
            RuleThresholds(min_support=0.3),
        )
        return {
            rule.antecedent + rule.consequent: rule.baskets
            for rule in store.read(RULES).collect()
        }

    # Basket IDs restart at 0 in each batch, so later batches duplicate or extend earlier baskets.
    assert merge_and_get_rules("ab", "z") == {"ab": 1, "ba": 1}
    assert merge_and_get_rules("", "z", "ab", "a", *"z" * 18) == {}
    assert_same_rows(store.read(PAIRS), [("z", "z", 19)])
    assert merge_and_get_rules("a", "", "", "b", *[""] * 18, *["ab"] * 6) == {
        "ab": 9,
        "ba": 9,
    }


def test_reloading_file_id_is_idempotent(spark, output):
    # The truncated line is synthetic.
    files = [
        make_export_file(1, "1,a,1,2025-01-01,1,1", "1,a"),
        make_export_file(2, "2,a,1,2025-01-01,1,1"),
        {"file_id": 3},
    ]
    store = BatchStore(spark, output)
    for batch_files in (files[:1], files):
        exports.load_exports(store, frame(spark, "invoice_files", batch_files))
    assert_same_rows(
        store.read(exports.LINES).select("file_id", "invoice_no"), [(1, "1"), (2, "2")]
    )
    quarantine_df = store.read(exports.QUARANTINE).select("file_id", "reason", "line")
    assert_same_rows(quarantine_df, [(1, "malformed_line", "1,a"), (3, "empty", None)])


def test_nightly_refresh_publishes_atomically(spark, tmp_path, output):
    def refresh(**records_by_table):
        for table, records in records_by_table.items():
            add_file(tmp_path, table, records)
        return nightly.run_nightly_refresh(spark, str(tmp_path), output)

    def read_latest_release():
        store = nightly.open_releases(spark, output)
        spend_by_customer = dict(
            store.read(nightly.CUSTOMERS).select("customer_id", "monetary").collect()
        )
        rules = {
            rule.antecedent + rule.consequent: rule.baskets
            for rule in store.read(RULES).collect()
        }
        return (
            store.last_batch,
            spend_by_customer,
            store.read(nightly.SEGMENTS).count(),
            rules,
        )

    export = make_export_file(1, "1,b,1,2025-01-01,5,1")
    refresh(invoice_lines=[line(1, "a", 1), line(2, "z", 2)], invoice_files=[export])
    with stopping(nightly, "merge_rules"):
        refresh(
            invoice_lines=[line(3, item, 3, "2025-01-02") for item in "ab"],
            invoice_files=[export | {"file_id": 2}],
        )
    assert read_latest_release() == (0, {1: 6, 2: 1}, 2, {"ab": 1, "ba": 1})

    for release_id in (1, 2):
        refresh()
        assert read_latest_release() == (
            release_id,
            {1: 6, 2: 1, 3: 2},
            3,
            {"ab": 2, "ba": 2},
        )
