"""Tests for column expressions. All malformed and corrupted input strings are synthetic."""

import csv
import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, at
from tillscope.functions.bands import INCOME_BANDS, Bands
from tillscope.functions.csv_text import split_fields, split_lines
from tillscope.functions.dates import timestamp_literal, period_start, whole_days
from tillscope.functions.names import make_unique_names, find_alias_index
from tillscope.functions.numeric import (
    min_count_for_share,
    compare_ratio,
    finite_or_null,
    floor_to,
    truncate,
)
from tillscope.functions.text import parse_date, parse_id, parse_number, parse_text
from tillscope.session import create_local_dataframe


def assert_maps(spark, transform, data_type, expected):
    """Assert that ``transform`` maps each key of ``expected``, passed in a ``data_type`` column, to its value."""
    input_df = create_local_dataframe(
        spark, ([value] for value in expected), f"value {data_type}"
    )
    actual = input_df.select(transform(F.col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(expected, actual, strict=True)) == expected


def test_parse_text_nulls_missing_value_markers_and_preserves_other_text(spark):
    missing = dict.fromkeys(
        [None, "", "  ", "NA", " N/A ", "NaN", "NULL", "null", "None"]
    )
    assert_maps(
        spark,
        parse_text,
        "string",
        missing | {text: text for text in ("na", "nan", " a ", "\t", "NA\n")},
    )


def test_parse_number_accepts_only_finite_ascii_numbers(spark):
    valid = {
        " 7 ": 7,
        "-1.5": -1.5,
        "+.5": 0.5,
        "1.": 1,
        "2e1": 20,
        "2E-1": 0.2,
        "1e-999": 0,
    }
    invalid = [
        "dos",
        "12,50",
        "$3",
        "inf",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        ".",
        "1e",
        "7\n",
        "1 2",
        "٣",
    ]
    assert_maps(spark, parse_number, "string", valid | dict.fromkeys(invalid))


def test_parse_id_truncates_without_precision_loss(spark):
    valid = {
        "0077": 77,
        "77.0": 77,
        "77.7": 77,
        "-77.7": -77,
        "7.7e1": 77,
        "779e-1": 77,
        ".9": 0,
        "-0.5": 0,
    }
    large = {
        "9007199254740993.9": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "9.223372036854775807e18": 2**63 - 1,
    }
    extreme = {
        "0e99999999999": 0,
        "1e-99999999999": 0,
        "0.00001e5": 1,
        "0" * 40 + "5": 5,
    }
    extreme |= {
        f".{'9' * 50}": 0,
        f"-1.{'9' * 50}e1": -19,
        f"{'9' * 30}.{'9' * 30}e-28": 99,
        "1e-999999999": 0,
    }
    invalid = dict.fromkeys(
        ["C77", "9223372036854775808", "9.3e18", "1e19", "1e999999999", "1e99999999999"]
    )
    assert_maps(spark, parse_id, "string", valid | large | extreme | invalid)


def test_parse_date_accepts_only_valid_year_first_dates(spark):
    valid = {
        text: at(text.strip())
        for text in (" 2024-02-29 ", "0001-01-01", "9999-12-31 23:59:59", "1582-10-10")
    }
    invalid = [
        "31/01/2025",
        "2025-02-30",
        "2025-3-1",
        "0000-01-01",
        "2025-03-01T10:00:00",
        "2025-03-01 10:00",
    ]
    invalid += [
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-03-01 10:00:00Z",
        "today",
    ]
    assert_maps(spark, parse_date, "string", valid | dict.fromkeys(invalid))


def test_parse_date_with_custom_format_ignores_dst(spark):
    dst_gap = at("2024-09-08 00:30")
    dst_overlap = at("2024-04-06 23:30")
    expected = {
        "8/9/2024 0:30": dst_gap,
        "6/4/2024 23:30": dst_overlap,
        "30/2/2024 0:00": None,
        "8/9/2024 0:30 pm": None,
    }
    assert_maps(
        spark,
        lambda text: parse_date(text, "d/M/yyyy H:mm"),
        "string",
        expected | {"8/9/24 0:30": None},
    )


def test_split_lines_splits_on_line_feeds_and_strips_only_one_bom(spark):
    bom = "\N{BYTE ORDER MARK}"
    bom_cases = {f"{bom}a\r\n\r\n\nb": ["a", "b"], f"{bom}{bom}a": [f"{bom}a"]}
    assert_maps(
        spark,
        split_lines,
        "string",
        bom_cases | {None: [], "": [], "a\rb\n ": ["a\rb", " "]},
    )


def test_split_fields_matches_stdlib_csv_reader_on_short_lines(spark):
    field_pattern = r'("([^"]|"")*"|[^",]*)'
    lines = [
        "".join(characters)
        for length in range(1, 7)
        for characters in product('a,"$', repeat=length)
    ]
    expected = {
        text: (
            next(csv.reader([text]))
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", text)
            else None
        )
        for text in lines
    }
    assert_maps(spark, split_fields, "string", expected)


def test_split_fields_does_not_truncate_long_quoted_field(spark):
    value = 'x,"\\' * 200_000
    assert_maps(
        spark,
        split_fields,
        "string",
        {'1,"' + value.replace('"', '""') + '"': ["1", value]},
    )


def test_whole_days_counts_elapsed_days_and_ignores_dst(spark):
    expected = {
        at("2024-09-08 01:00"): 0,
        at("2024-09-08 22:59:59.999999"): 0,
        at("2024-09-08 23:00"): 1,
    }
    assert_maps(
        spark,
        lambda end: whole_days(timestamp_literal("2024-09-07 23:00:00"), end),
        "timestamp_ntz",
        expected,
    )


def test_weeks_start_on_monday(spark):
    expected = {
        datetime(2025, 1, 5, 23, 59): date(2024, 12, 30),
        datetime(2025, 1, 6): date(2025, 1, 6),
    }
    assert_maps(
        spark,
        lambda timestamp: period_start(timestamp, "week"),
        "timestamp_ntz",
        expected,
    )


def test_truncate_rounds_toward_zero_and_floor_to_rounds_down(spark):
    assert_maps(spark, truncate, "double", {-0.9: 0, -1.5: -1, 45.9: 45, 1e300: 1e300})
    assert_maps(
        spark,
        lambda value: floor_to(value, 5),
        "double",
        {-0.1: -5, -5.0: -5, -7.0: -10, 45.0: 45, 49.9: 45},
    )
    assert_maps(
        spark,
        finite_or_null,
        "double",
        {NAN: None, INF: None, -INF: None, 1e308: 1e308},
    )


def test_thresholds_avoid_floating_point_error(spark):
    assert 0.07 * 100 > 7
    assert_maps(
        spark,
        lambda total: min_count_for_share(total, 0.07),
        "bigint",
        {100: 7, 101: 8, 10**18: 7 * 10**16},
    )
    boundary_cases = {10**17 - 1: -1, 10**17: 0, 10**17 + 1: 1}
    assert_maps(
        spark,
        lambda count: F.signum(compare_ratio(count, F.lit(10**18), 0.1)),
        "bigint",
        boundary_cases,
    )


def test_bands_are_closed_on_the_right(spark):
    expected = {
        0.0: None,
        0.01: "Bajo",
        800.0: "Bajo",
        800.01: "Medio",
        3000.0: "Alto",
        3000.01: None,
        NAN: None,
    }
    assert_maps(spark, INCOME_BANDS.label, "double", expected | {None: None})
    with pytest.raises(ValueError, match="rising edges"):
        Bands((0, 5, 5), ("low", "high"))


def test_find_alias_index_prefers_first_alias_then_leftmost_column():
    assert find_alias_index(["AGE", "Edad", "EDAD"], ["edad", "age"]) == 1
    assert find_alias_index([" edad"], ["edad"]) is None


def test_make_unique_names_adds_suffix_to_case_insensitive_duplicates():
    assert make_unique_names(["g_A", "g_a", "g_a__2", "id"], ["ID"]) == [
        "g_A",
        "g_a__2",
        "g_a__2__2",
        "id__2",
    ]
