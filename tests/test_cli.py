"""Tests for the CLI, run in-process with the test Spark session."""

from pathlib import Path

import pytest

from tests.support import write_text
from tillscope.cli import main


@pytest.fixture
def printed(spark, capsys):
    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def sales(tmp_path):
    lines = [
        "1,tv,1,31/1/25,900,1",
        "1,cable,1,31/1/25,9,1",
        "2,radio,1,1/3/25,20,2",
        "3,radio,2,1/6/25,20,3",
    ]
    path = write_text(
        tmp_path,
        "sales.csv",
        "InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID",
        *lines,
    )
    return "--input", path, "--date-format", "d/M/yy"


def test_segment(printed, sales, output):
    assert "silhouette" in printed(
        "segment", *sales, "--output", output, "--k", "2", "--csv", f"{output}/csv"
    )
    exported_csv = "".join(
        part.read_text() for part in Path(output, "csv", "customers").glob("*.csv")
    )
    assert "\n1,122,1,909.0," in exported_csv


def test_baskets(printed, sales, output):
    stdout = printed("baskets", *sales, "--output", output, "--top-n", "1")
    assert "cable → tv" in stdout
    assert "tv → cable" not in stdout


def test_describe_without_input_uses_fallback(printed):
    assert "20–29" in printed(
        "describe", "--mode", "hist", "--fallback", "age=18,25", "--bin-width", "10"
    )


def test_preprocess(printed, small_dir, output):
    assert "nuevo_segmento" in printed(
        "preprocess", "--input", f"{small_dir}/people.parquet", "--output", output
    )


def test_reduce_accepts_generated_responses(printed, output):
    printed("generate", "--output", output, "--rows", "50")
    assert "pc3" in printed(
        "reduce",
        "--input",
        f"{output}/responses",
        "--output",
        output,
        "--components",
        "3",
    )


@pytest.mark.parametrize("name", ["cleaning_funnel", "rfm_table"])
def test_query(printed, small_dir, output, name):
    printed("query", name, "--data", small_dir, "--output", output)
    assert Path(output, "result", "_SUCCESS").exists()


def test_missing_input_prints_error_and_returns_nonzero_exit_code(
    spark, capsys, output
):
    assert main(["describe", "--input", f"{output}/absent.csv"]) == 1
    assert "input not found" in capsys.readouterr().err


def test_rfm_uses_precomputed_totals(printed, tmp_path, output):
    path = write_text(
        tmp_path,
        "totals.csv",
        "InvoiceNo,InvoiceDate,CustomerID,Total Price",
        "1,31/1/2025,7,12.25",
    )
    assert "12.25" in printed(
        "rfm", "--input", path, "--output", output, "--one-line-records"
    )


def test_catalogue(printed, small_dir, output):
    assert "shared_name" in printed(
        "catalogue", "--input", f"{small_dir}/invoice_lines.parquet", "--output", output
    )
