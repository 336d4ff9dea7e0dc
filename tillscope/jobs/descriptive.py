"""Descriptive statistics for store records: delivery times, advertising versus revenue, and age distribution."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.errors import InvalidInputError
from tillscope.functions.numeric import is_finite, truncate
from tillscope.functions.text import parse_number
from tillscope.operators import statistics
from tillscope.operators.measures import resolve_measures
from tillscope.operators.ranking import with_row_index
from tillscope.session import checkpoint, run_concurrently, create_local_dataframe
from tillscope.sources.inputs import Source, open_source
from tillscope.sources.storage import write_table

_log = logging.getLogger(__name__)

MODES = ("boxplot", "scatter", "hist", "all")
# Key columns passed through when present, so that outliers can be traced to their source records.
_KEYS = ("record_id", "store_id")

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class DescriptiveReport:
    """Summary rows of ``statistic`` and ``value``, chart tables by name, and notes on missing data and fallbacks."""

    statistics: DataFrame
    tables: dict[str, DataFrame]
    notes: list[str]


class _Summary(NamedTuple):
    figures: Metrics
    table: DataFrame
    note: str | None = None


@dataclass(frozen=True)
class _ChartSpec:
    """A chart's required ``measures``, output ``table`` name, and ``summarize`` function for its metrics and data."""

    measures: tuple[str, ...]
    table: str
    summarize: Callable[[DataFrame], _Summary]


def run_descriptive_report(
    spark: SparkSession,
    source: Source | None,
    output: str | None = None,
    mode: str = "all",
    save: bool = False,
    fallback: Mapping[str, Sequence[float]] | None = None,
    bin_width: int = 5,
    max_bins: int = 10_000_000,
) -> DescriptiveReport:
    """Compute statistics for the charts selected by ``mode``, one of ``MODES``.

    Measures are resolved by their Spanish and English aliases. A missing measure is taken from ``fallback`` or left
    empty, and a note records which. Fallback values are joined by position, to each other or to a column's finite
    values in read order. If the ages span more than ``max_bins`` bins, all are still counted but empty bins are
    omitted. With ``save``, the statistics and the chart tables are written under ``output``.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    if save and output is None:
        raise ValueError("saving needs an output folder")
    chart_specs = {
        "boxplot": _ChartSpec(
            ("delivery_time",), "delivery_outliers", _summarize_boxplot
        ),
        "scatter": _ChartSpec(
            ("advertising", "takings"), "ad_sales_pairs", _summarize_scatter
        ),
        "hist": _ChartSpec(
            ("age",),
            "age_frequencies",
            partial(_summarize_histogram, bin_width=bin_width, max_bins=max_bins),
        ),
    }
    selected_specs = [
        spec for name, spec in chart_specs.items() if mode in (name, "all")
    ]
    records = None if source is None else _read_measures(open_source(spark, source))

    def summarize_chart(spec: _ChartSpec) -> tuple[Metrics, DataFrame, list[str]]:
        values, input_note = _resolve_measures(
            spark, spec.measures, records, fallback or {}
        )
        metrics, table, note = spec.summarize(values)
        notes = list(filter(None, (input_note, note)))
        for note in notes:
            _log.warning(note)
        return metrics, write_table(table, output, spec.table) if save else table, notes

    chart_metrics, tables, notes = zip(
        *run_concurrently(
            spark, *(partial(summarize_chart, spec) for spec in selected_specs)
        ),
        strict=True,
    )
    rows = [
        (name, None if value is None else float(value))
        for metrics in chart_metrics
        for name, value in metrics.items()
    ]
    summary = create_local_dataframe(spark, rows, "statistic string, value double")
    if save:
        write_table(summary.coalesce(1), output, "statistics")
    tables_by_name = {
        spec.table: table for spec, table in zip(selected_specs, tables, strict=True)
    }
    return DescriptiveReport(summary, tables_by_name, sum(notes, []))


def _read_measures(df: DataFrame) -> DataFrame:
    """Select the key and measure columns present in ``df``, casting measures to double under their canonical names."""
    positional_df = df.toDF(
        *(f"column_{position}" for position in range(len(df.columns)))
    )
    columns = [
        positional_df[df.columns.index(key)].alias(key)
        for key in _KEYS
        if key in df.columns
    ]
    for measure, position in resolve_measures(df.columns).items():
        value = positional_df[position]
        is_string = df.dtypes[position][1] == "string"
        columns.append(
            (parse_number(value) if is_string else value.cast("double")).alias(measure)
        )
    return positional_df.select(*columns)


def _resolve_measures(
    spark: SparkSession,
    measures: Sequence[str],
    records: DataFrame | None,
    fallback: Mapping[str, Sequence[float]],
) -> tuple[DataFrame, str | None]:
    """Return the ``measures`` from ``records`` or ``fallback``, with a note if any are missing from the input."""
    missing = [
        name for name in measures if records is None or name not in records.columns
    ]
    if not missing:
        return (
            records.select(
                *(name for name in records.columns if name in (*_KEYS, *measures))
            ),
            None,
        )
    note = f"the input lacks {' and '.join(missing)}"
    if missing_fallbacks := [name for name in missing if name not in fallback]:
        empty_df = create_local_dataframe(
            spark, [], ", ".join(f"{name} double" for name in measures)
        )
        return (
            empty_df,
            f"{note}: no values, for want of a fallback for {' and '.join(missing_fallbacks)}",
        )

    def get_indexed_values(name: str) -> DataFrame:
        if name in missing:
            return create_local_dataframe(
                spark,
                enumerate(map(float, fallback[name])),
                f"position bigint, {name} double",
            )
        values = records.select(
            F.monotonically_increasing_id().alias("row"), name
        ).where(is_finite(F.col(name)))
        return with_row_index(checkpoint(values), ["row"], "position").drop("row")

    indexed_dfs = [get_indexed_values(name) for name in measures]
    row_counts = [df.count() for df in indexed_dfs]
    if len(set(row_counts)) > 1:
        details = " with ".join(
            f"{count} of {name}"
            for count, name in zip(row_counts, measures, strict=True)
        )
        raise InvalidInputError(f"cannot pair values by position: {details}")
    joined_df = reduce(partial(DataFrame.join, on="position"), indexed_dfs).select(
        *measures
    )
    return joined_df, f"{note}: using the fallback values"


def _summarize_boxplot(records: DataFrame) -> _Summary:
    box_stats = statistics.box_summary(records, "delivery_time").first().asDict()
    quartiles = {name: F.lit(box_stats[name]).cast("double") for name in ("q1", "q3")}
    outliers = statistics.find_outliers(
        statistics.with_fences(records.withColumns(quartiles)), "delivery_time"
    )
    return _Summary(
        {f"delivery_{name}": value for name, value in box_stats.items()},
        outliers.drop(*quartiles),
    )


def _summarize_scatter(records: DataFrame) -> _Summary:
    pair_count = statistics.paired(records, "advertising", "takings").count()
    return _Summary(
        {"pairs": pair_count},
        statistics.scatter_points(records, "advertising", "takings"),
    )


def _summarize_histogram(records: DataFrame, bin_width: int, max_bins: int) -> _Summary:
    ages = records.select(truncate(F.col("age")).alias("age")).where(
        is_finite(F.col("age"))
    )
    summary, (min_age, max_age) = run_concurrently(
        records.sparkSession,
        lambda: statistics.describe(ages, "age").first(),
        ages.agg(F.zeroifnull(F.min("age")), F.zeroifnull(F.max("age"))).first,
    )
    include_empty_bins = (
        max_age - min_age < max_bins * bin_width and max(-min_age, max_age) < 2**62
    )
    note = (
        None
        if include_empty_bins
        else f"the ages run from {min_age:g} to {max_age:g}: only the occupied intervals are listed"
    )
    metrics = {f"age_{name}": value for name, value in summary.asDict().items()}
    return _Summary(
        metrics,
        statistics.frequency_table(
            ages, "age", bin_width, empty_bins=include_empty_bins
        ),
        note,
    )
