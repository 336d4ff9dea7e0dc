"""Tests for input readers, output writers and the state that makes runs resumable."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    frame,
    line,
    rows_of,
    count_scanned_rows,
    write_text,
)
from tillscope.errors import UnparseableValueError
from tillscope.session import (
    checkpoint,
    create_local_dataframe,
    resolve_output_dir,
    get_shared_dir,
)
from tillscope.sources import state
from tillscope.sources.csv_files import read_csv, write_csv
from tillscope.sources.inputs import read_sales, source_fingerprint
from tillscope.sources.progress import ResumableRun
from tillscope.sources.state import BatchStore, KeyedTable, SortedTable
from tillscope.sources.storage import list_matching_names
from tillscope.sources.synthetic import HEALTH_RANGES, generate_synthetic_table

TOTALS = KeyedTable("totals", ["key"], {"amount": F.sum})


def make_amounts_df(spark, **amounts_by_key):
    return create_local_dataframe(
        spark, amounts_by_key.items(), "key string, amount bigint"
    )


def input_dirs(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_read_sales_maps_spreadsheet_export_to_declared_schema(spark, tmp_path):
    header = (
        "\N{BYTE ORDER MARK}InvoiceNo,Nota,Description,Quantity,InvoiceDate,CustomerID"
    )
    # The second row is synthetic and deliberately contains unparseable values.
    lines = ' C7 ,x,"13"", gris",2,2025-09-26,1024.0', "8,x,NA,dos,26/09/25,C1"
    path = write_text(tmp_path, "sales.csv", header, *lines)
    sales_df = read_sales(spark, path)
    assert sales_df.columns == [
        "invoice_no",
        "description",
        "quantity",
        "invoice_date",
        "customer_id",
    ]
    assert_same_rows(
        sales_df,
        [
            ("C7", '13", gris', 2.0, at("2025-09-26"), 1024),
            ("8", None, None, None, None),
        ],
    )
    with pytest.raises(UnparseableValueError, match="26/09/25"):
        read_sales(spark, path, strict=["invoice_date"])


def test_source_fingerprint_changes_when_file_is_modified(spark, tmp_path):
    def get_fingerprint():
        return source_fingerprint(path, read_sales(spark, path))

    path = write_text(tmp_path, "sales 100%.csv", "InvoiceNo", "1")
    original_fingerprint = get_fingerprint()
    assert get_fingerprint() == original_fingerprint
    write_text(tmp_path, "sales 100%.csv", "InvoiceNo", "2")
    assert get_fingerprint() != original_fingerprint


def test_read_sales_accepts_catalog_table(spark):
    frame(spark, "invoice_lines", [line(7)]).createOrReplaceTempView("stored_lines")
    assert read_sales(spark, "table:stored_lines").first().invoice_no == 7


def test_csv_round_trip_is_lossless(spark, output):
    # Synthetic edge cases, each of which breaks at least one CSV dialect.
    texts = [
        None,
        "",
        "NA",
        " a ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "x\r\ny",
        "\r",
        "\n",
        "#",
        "\0",
    ]
    texts += ["\N{BYTE ORDER MARK}", "é" * 50_000]
    times = [
        None,
        at("0001-01-01"),
        at("2024-09-08 00:30:00.000001"),
        at("9999-12-31 23:59:59.999999"),
    ]
    prices = [
        None,
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        float("inf"),
        float("-inf"),
    ]
    rows = [
        (text, times[i % 4], prices[i % 6], 2**63 - 1 - i, text)
        for i, text in enumerate(texts)
    ] + [(None,) * 5]
    df = create_local_dataframe(
        spark,
        rows,
        "first string, time timestamp_ntz, price double, id bigint, last string",
    )
    assert rows_of(
        read_csv(spark, write_csv(df, output, "rows"), df.schema)
    ) == rows_of(rows)


def test_synthetic_data_covers_ranges_and_depends_only_on_seed(spark):
    sample_pdf = generate_synthetic_table(spark, 60_000).toArrow().to_pandas()
    assert {
        name: (sample_pdf[name].min(), sample_pdf[name].max() + 1)
        for name in HEALTH_RANGES
    } == HEALTH_RANGES
    assert (sample_pdf.corr().abs() > 0.02).sum().eq(1).all()
    assert rows_of(generate_synthetic_table(spark, 5)) == rows_of(
        sample_pdf[:5].itertuples(index=False)
    )
    assert rows_of(generate_synthetic_table(spark, 5)) != rows_of(
        generate_synthetic_table(spark, 5, seed=1)
    )


def test_checkpoints_and_default_outputs_use_shared_dir(spark):
    checkpoint(spark.range(3))
    assert spark.conf.get("spark.checkpoint.dir") in resolve_output_dir(
        spark, None, "purpose"
    )
    assert list_matching_names(spark, f"{get_shared_dir(spark)}/rdd-*")


def mock_session_without_checkpoint_dir(spark, master, warehouse_dir):
    """Return a mock session for ``master`` with no checkpoint directory configured."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    conf = {"spark.sql.warehouse.dir": warehouse_dir}
    return SimpleNamespace(
        sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_unset_shared_dir_raises_on_cluster_and_falls_back_to_warehouse_locally(
    spark, output
):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_checkpoint_dir(spark, "yarn", output))
    assert get_shared_dir(
        mock_session_without_checkpoint_dir(spark, "local[2]", output)
    ).startswith(f"file:{output}/")


def test_shared_dir_follows_config_change_when_new_path_is_prefix_of_old(spark, output):
    session = mock_session_without_checkpoint_dir(spark, "yarn", output)
    session.sparkContext.setCheckpointDir(f"file:{output}/scratch-old/1234")
    session.conf["spark.checkpoint.dir"] = f"{output}/scratch-old/"
    assert get_shared_dir(session).endswith("/1234")
    session.conf["spark.checkpoint.dir"] = f"{output}/scratch"
    assert get_shared_dir(session) == f"{output}/scratch"


def test_staged_rows_are_visible_only_after_commit(spark, output):
    store = BatchStore(spark, output)
    store.commit(0, store.stage(TOTALS, make_amounts_df(spark, a=1, b=2)), note="first")
    staged = store.stage(TOTALS, make_amounts_df(spark, b=10, c=20))
    assert_same_rows(BatchStore(spark, output).read(TOTALS), [("a", 1), ("b", 2)])
    store.commit(1, staged)
    assert_same_rows(
        BatchStore(spark, output).read(TOTALS), [("a", 1), ("b", 12), ("c", 20)]
    )
    assert store.history() == {0: {"note": "first"}, 1: {"note": "first"}}


def test_duplicate_commit_is_rejected_for_same_or_concurrent_writer(spark, output):
    store = BatchStore(spark, output)
    concurrent_store = BatchStore(spark, output)
    store.commit(0)
    with pytest.raises(ValueError, match="already committed"):
        store.commit(0)
    with pytest.raises(FileExistsError):
        concurrent_store.commit(0)


def test_tiered_compaction_merges_accumulated_deltas(spark, output, monkeypatch):
    monkeypatch.setattr(state, "FOLDERS_PER_TIER", 2)
    store = BatchStore(spark, output)
    for batch_count in range(1, 9):
        store.commit(batch_count, store.stage(TOTALS, make_amounts_df(spark, a=1)))
        assert_same_rows(store.read(TOTALS), [("a", batch_count)])
        assert len(input_dirs(store.read(TOTALS))) == batch_count.bit_count()


def test_lookup_scans_few_dirs_and_rows_after_100_batches_with_late_data(spark, output):
    store = BatchStore(spark, output)
    items_table = SortedTable("items", "invoice_no")
    for batch in range(100):
        df = spark.range(batch * 10_000, (batch + 1) * 10_000, 1, 1)
        store.commit(
            batch,
            store.stage(
                items_table,
                df.selectExpr("IF(id % 50 = 0, id DIV 2, id) AS invoice_no"),
            ),
        )
    lookup_keys = [7, 480_025, *range(999_000, 1_001_000)]
    pruned_df = store.read_near(
        items_table,
        create_local_dataframe(spark, zip(lookup_keys), "invoice_no bigint"),
    )
    assert len(input_dirs(pruned_df)) < 10 and count_scanned_rows(pruned_df) < 30_000
    key_filter = F.expr("invoice_no IN (7, 480025) OR invoice_no >= 999000")
    assert_same_rows(
        pruned_df.where(key_filter), store.read(items_table).where(key_filter)
    )


@pytest.mark.parametrize(
    "key",
    [
        "id * 7919 - 500000",
        "md5(string(id))",
        "repeat('k', int(id))",
        "concat('C', id)",
    ],
)
def test_unseen_returns_distinct_new_rows_for_any_key_type(spark, output, key):
    store = BatchStore(spark, output)
    table = SortedTable("keys", "key")
    stored_df, incoming_df, expected_df = (
        spark.range(*bounds).selectExpr(f"{key} AS key")
        for bounds in ((0, 200), (50, 300), (200, 300))
    )
    store.commit(0, store.stage(table, stored_df))
    assert_same_rows(store.unseen(table, incoming_df.union(incoming_df)), expected_df)
    assert store.unseen(table, incoming_df.limit(0)).isEmpty()


def test_run_resumes_only_if_unfinished_with_same_settings(spark, output):
    assert (
        ResumableRun(spark, output, k=(1, 2)).step("answer", lambda: "first") == "first"
    )
    assert (
        ResumableRun(spark, output, k=(1, 2)).step("answer", lambda: "second")
        == "first"
    )
    reconfigured_run = ResumableRun(spark, output, k=3)
    assert reconfigured_run.step("answer", lambda: "third") == "third"
    reconfigured_run.finish()
    assert ResumableRun(spark, output, k=3).step("answer", lambda: "fourth") == "fourth"
