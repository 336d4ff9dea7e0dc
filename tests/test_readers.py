"""Tests for reading inconsistent and malformed input files. All files and records are synthetic."""

import gzip
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support import (
    add_file,
    assert_same_rows,
    at,
    line,
    recorded_actions,
    write_text,
)
from tillscope.errors import MalformedRecordError, MissingColumnsError, EmptyInputError
from tillscope.jobs.handover import run_stored_totals
from tillscope.jobs.reduction import run_reduction
from tillscope.jobs.segmentation import PROXY_NOTE, run_segmentation
from tillscope.sources.csv_files import CsvFiles, write_csv
from tillscope.sources.inputs import read_sales
from tillscope.sources.tables import read_table, table_path

HEADER = "InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"
TOTALS_HEADER = "InvoiceNo,InvoiceDate,CustomerID,Total Price"


@pytest.mark.parametrize("ending", ["", "\r"])
def test_preserves_newline_in_quoted_field(spark, tmp_path, ending):
    records = (
        HEADER,
        '1,"two\nlines, ""quoted""",1,2025-01-01,2,7',
        "2,plain,1,2025-01-01,2,8",
    )
    sales_df = read_sales(
        spark,
        write_text(tmp_path, "sales [1].csv", *(record + ending for record in records)),
    )
    assert_same_rows(
        sales_df.select("description", "customer_id"),
        [('two\nlines, "quoted"', 7), ("plain", 8)],
    )


@pytest.mark.parametrize("one_line_records", [False, True])
@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ("2,a,1,2025-01-01,12,50,8", "too many"),
        ("2,a,1,2025-01-01,12,8,", "too many"),
        ('2,"a,,,,,",1', "too few"),
    ],
)
def test_rejects_record_with_wrong_field_count(
    spark, tmp_path, output, record, fault, one_line_records
):
    source = CsvFiles(
        write_text(tmp_path, "sales.csv", HEADER, "1,a,1,2025-01-01,1,1", record),
        one_line_records,
    )
    with pytest.raises(MalformedRecordError, match=fault):
        run_segmentation(spark, source, output)
    assert not Path(output).exists()


def test_detects_header_and_day_month_order_per_file(spark, tmp_path):
    write_text(
        tmp_path,
        "a.csv",
        "InvoiceNo,InvoiceDate",
        "1,2025-02-01T10:00:05",
        "2,2025-02-01 10:00",
        "3,2025/2/1",
    )
    write_text(
        tmp_path, "b.csv", "invoice_date,INVOICE NO", "2/1/2025 9:30,4", "2/13/2025,5"
    )
    write_text(tmp_path, "empty.csv")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"\nInvoiceNo,InvoiceDate\n6,1.2.2025\n7,13/2/2025\n8,1/2/25\n")
    )
    times = [
        "02-01 10:00:05",
        "02-01 10:00",
        "02-01",
        "02-01 09:30",
        "02-13",
        "02-01",
        "02-13",
        None,
    ]
    expected = [
        (str(invoice_no), time and at(f"2025-{time}"))
        for invoice_no, time in enumerate(times, start=1)
    ]
    assert_same_rows(read_sales(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("order", [1, -1])
def test_merges_schemas_across_parquet_files(spark, tmp_path, output, order):
    priced_table = pa.Table.from_pylist(
        [line(n, customer_id=n, unit_price=100.0) for n in (1, 2)]
    )
    for table in [
        priced_table,
        pa.Table.from_pylist([line(3, customer_id=3)]).drop_columns("unit_price"),
    ][::order]:
        add_file(tmp_path, "invoice_lines", table)
    result = run_segmentation(spark, table_path(tmp_path, "invoice_lines"), output)
    assert_same_rows(
        result.customers.select("customer_id", "monetary"), [(1, 100.0), (2, 100.0)]
    )
    assert result.report == {"kept": 2, "dropped": {"bad_price": 1}}


@pytest.mark.parametrize(
    ("total", "wanted"), [("Total Price", [(1, 7.5)]), ("Nota", [(1, 2.0), (2, 1.0)])]
)
def test_segmentation_uses_stored_totals_or_reports_monetary_proxy(
    spark, tmp_path, output, total, wanted
):
    records = "1,2025-01-01,1,7.5", "2,2025-01-01,1,", "3,2025-01-01,2,-4", "4,soon,1,1"
    source = write_text(
        tmp_path, "sales.csv", f"InvoiceNo,InvoiceDate,CustomerID,{total}", *records
    )
    result = run_segmentation(spark, source, output)
    assert_same_rows(result.customers.select("customer_id", "monetary"), wanted)
    assert result.report["dropped"] == {"no_date": 1}
    assert result.report.get("note") == (PROXY_NOTE if total == "Nota" else None)


def test_stored_totals_produces_rfm_quarantine_and_report(
    spark, tmp_path_factory, output
):
    input_dir = tmp_path_factory.mktemp("handover")
    records = [
        "1,2025-01-01T08:00:00,1,10",
        "2,2025-01-02 08:00,1,-3",
        "3,2025-01-02,2,",
        "4,2025-01-09,3,-1",
    ]
    write_text(
        input_dir,
        "totals.txt",
        TOTALS_HEADER,
        *records,
        "5,2026-01-01,1,12,50",
        ",2025-01-01,1,1",
        "6,2025-01-01,,1",
    )
    write_text(
        input_dir, "counts.txt", "CustomerID,InvoiceNo,InvoiceDate", "2,7,1/3/2025 0:00"
    )
    result = run_stored_totals(spark, str(input_dir), output)
    assert_same_rows(result.rfm, [(1, 7, 2, 7.0), (2, 7, 2, 1.0)])
    assert [
        (row.reason, row.record.strip()) for row in result.quarantine.collect()
    ] == [("too_many_fields", "5,2026-01-01,1,12,50")]
    expected_dropped = {"too_many_fields": 1, "no_invoice": 1, "no_customer": 1}
    assert result.report == {"kept": 5, "valued_at_one": 1, "dropped": expected_dropped}

    with pytest.raises(MalformedRecordError, match="totals.txt"):
        run_stored_totals(spark, str(input_dir), output, strict=True)
    write_text(input_dir, "undated.txt", "InvoiceNo,CustomerID", "1,1")
    with pytest.raises(MissingColumnsError, match="invoice_date"):
        run_stored_totals(spark, str(input_dir), output)
    with pytest.raises(EmptyInputError):
        run_stored_totals(
            spark,
            write_text(input_dir, "refund.txt", TOTALS_HEADER, records[3]),
            output,
        )


@pytest.mark.parametrize(
    ("malformed", "strict", "reads"),
    [([], False, 1), ([], True, 1), (["2,2025-01-01,1,1,x"], False, 2)],
)
def test_stored_totals_rescans_records_only_for_quarantine(
    spark, tmp_path, output, malformed, strict, reads
):
    source = write_text(
        tmp_path, "totals.csv", TOTALS_HEADER, "1,2025-01-01,1,10", *malformed
    )
    scanned = []
    with recorded_actions(lambda df: scanned.extend(df.inputFiles())):
        result = run_stored_totals(spark, source, output, strict)
    assert sum("/records/" in path for path in scanned) == reads
    assert_same_rows(result.rfm, [(1, 1, 1, 10.0)])
    assert result.quarantine.columns == ["file", "reason", "record"]
    assert [row.record.strip() for row in result.quarantine.collect()] == malformed


def test_duplicate_truncated_and_empty_records_are_each_counted_once(
    spark, tmp_path, output
):
    valid = ["1,13/1/2025,1,2", "1,13/1/2025,1,2", "2,2/1/2025,2,", "3,2025-01-12,3,1"]
    source = write_text(
        tmp_path,
        "totals.csv",
        TOTALS_HEADER,
        *valid,
        ",,,",
        "4,soon,1,1",
        "5,2025-01-01",
        ",,,,",
    )
    result = run_stored_totals(spark, source, output)
    assert_same_rows(result.rfm, [(1, 1, 1, 4.0), (2, 12, 1, 0.0), (3, 2, 1, 1.0)])
    expected_dropped = {"no_date": 2, "too_few_fields": 1, "too_many_fields": 1}
    assert result.report == {"kept": 4, "valued_at_one": 0, "dropped": expected_dropped}
    with pytest.raises(EmptyInputError, match="no customer"):
        run_stored_totals(
            spark, write_text(tmp_path, "empty.csv", TOTALS_HEADER), output
        )


def test_reduction_results_match_for_csv_and_parquet(spark, small_dir, tmp_path):
    csv_path = write_csv(
        read_table(spark, small_dir, "health_survey"), str(tmp_path), "survey"
    )
    csv_df, parquet_df = (
        run_reduction(spark, source, f"{tmp_path}/{i}").reduced
        for i, source in enumerate((csv_path, table_path(small_dir, "health_survey")))
    )
    assert csv_df.dtypes == parquet_df.dtypes
    assert_same_rows(csv_df, parquet_df)


@pytest.mark.parametrize(
    ("text_label", "scores"), [(False, [8.0, 0.0]), (True, [8.0, 4.0])]
)
def test_reduction_infers_numeric_features_and_treats_equal_numeric_labels_as_one_class(
    spark, tmp_path, output, text_label, scores
):
    rows = "1,0,x,0,2", "2,0.0,x,0,0", "3,1,y,4,2", "4,1.0,y,4,0", "5,1,y,cuatro,0"
    source = write_text(tmp_path, "table.csv", "Row Id,Ill,note,dose.mg,rows", *rows)
    result = run_reduction(
        spark, source, output, "ill", keys=["row_id"], text_label=text_label
    )
    assert_same_rows(
        result.features.select("feature", "n", "score"),
        zip(["dose.mg", "rows"], [4, 4], scores),
    )
    assert_same_rows(
        result.quarantine.select("row_id", "null_columns"), [(5, "dose.mg")]
    )
