"""Command-line interface with one subcommand per job and one for running predefined queries."""

import inspect
import logging
import sys
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
)
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.errors import InvalidInputError
from tillscope.jobs.catalogue import run_catalogue
from tillscope.jobs.descriptive import MODES, run_descriptive_report
from tillscope.jobs.handover import run_stored_totals
from tillscope.jobs.market_basket import run_market_basket
from tillscope.jobs.preprocessing import run_preprocessing
from tillscope.jobs.reduction import run_reduction
from tillscope.jobs.segmentation import run_segmentation
from tillscope.operators.measures import MEASURE_ALIASES
from tillscope.operators.ranking import preview
from tillscope.operators.rules import RuleThresholds
from tillscope.plans.catalogue import all_queries
from tillscope.session import build_session
from tillscope.sources.csv_files import CsvFiles, write_csv
from tillscope.sources.storage import write_table
from tillscope.sources.synthetic import generate_synthetic_table
from tillscope.sources.tables import HEALTH_LABEL

_INPUT_HELP = "a path or glob of CSV or Parquet files, or table:<name>"
_DATE_FORMAT_HELP = (
    "a Spark datetime pattern such as 'd/M/yy H:mm', for dates that are not recognized"
)
_ONE_LINE_HELP = "the input is CSV without line breaks in its fields, so that large files can be split"

Tables = dict[str, DataFrame]


def _run_segment(spark: SparkSession, given: Namespace) -> Tables:
    """Cluster customers by recency, frequency and monetary value."""
    result = run_segmentation(
        spark,
        given.input,
        given.output,
        given.k,
        given.max_k,
        given.seed,
        given.date_format,
    )
    return {
        "customers": result.customers,
        "profiles": result.profiles,
        "k_sweep": result.k_sweep,
    }


def _run_rfm(spark: SparkSession, given: Namespace) -> Tables:
    """Build the RFM table from cleaned CSV files with precomputed totals."""
    return {
        "rfm": run_stored_totals(spark, given.input, given.output, given.strict).rfm
    }


def _run_catalogue(spark: SparkSession, given: Namespace) -> Tables:
    """Choose a canonical description for each stock code and apply it to the invoice lines."""
    return {
        "catalogue": run_catalogue(
            spark, given.input, given.output, given.date_format
        ).catalogue
    }


def _baskets(spark: SparkSession, given: Namespace) -> Tables:
    """Mine association rules from invoice lines."""
    thresholds = given.min_support, given.min_conf, given.min_lift
    result = run_market_basket(
        spark, given.input, given.output, *thresholds, given.top_n, given.date_format
    )
    return {"top_rules": result.top_rules}


def _run_describe(spark: SparkSession, given: Namespace) -> Tables:
    """Summarize delivery times, advertising versus sales, and ages."""
    report = run_descriptive_report(
        spark,
        given.input,
        given.output,
        given.mode,
        given.save,
        dict(given.fallback),
        given.bin_width,
    )
    return {"statistics": report.statistics, **report.tables}


def _run_preprocess(spark: SparkSession, given: Namespace) -> Tables:
    """Impute, encode, bin and scale registration form data."""
    return vars(run_preprocessing(spark, given.input, given.output))


def _run_reduce(spark: SparkSession, given: Namespace) -> Tables:
    """Run chi-squared feature selection and project all features onto principal components."""
    params = (
        given.label,
        given.keep,
        given.components,
        given.features,
        given.keys,
        given.text_label,
    )
    result = run_reduction(spark, given.input, given.output, *params)
    return {"features": result.features, "reduced": result.reduced}


def _run_generate(spark: SparkSession, given: Namespace) -> Tables:
    """Write synthetic health questionnaires as CSV to the responses directory."""
    responses_df = generate_synthetic_table(spark, given.rows, seed=given.seed)
    write_csv(responses_df, given.output, "responses")
    return {"responses": responses_df}


def _run_query(spark: SparkSession, given: Namespace) -> Tables:
    """Run a predefined query on a directory containing the standard tables."""
    query = all_queries()[given.name]
    writes_tables = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, given.data, output=given.output)
        if writes_tables
        else query(spark, given.data)
    )
    return {
        given.name: (
            write_table(result_df, given.output, "result")
            if given.output
            else result_df
        )
    }


def _parse_fallback(text: str) -> tuple[str, list[float]]:
    measure, _, values = text.partition("=")
    if measure not in MEASURE_ALIASES:
        raise ArgumentTypeError(
            f"the measure must be one of {', '.join(MEASURE_ALIASES)}"
        )
    return measure, [float(value) for value in values.split(",")]


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillscope", description="Retail and questionnaire data mining on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], Tables],
        needs_paths: bool = True,
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if needs_paths:
            subparser.add_argument("--input", required=True, help=_INPUT_HELP)
            subparser.add_argument(
                "--output", required=True, help="the folder for the job's tables"
            )
        subparser.add_argument(
            "--one-line-records", action="store_true", help=_ONE_LINE_HELP
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="the rows to print of each result"
        )
        subparser.add_argument(
            "--csv", metavar="FOLDER", help="also export each result in full as CSV"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting as key=value",
        )
        return subparser.add_argument

    add_arg = add_command("segment", _run_segment)
    add_arg("--k", type=int, default=4, help="the number of clusters")
    add_arg(
        "--max-k",
        type=int,
        default=6,
        help="the largest k on the elbow and silhouette curves",
    )
    add_arg("--seed", type=int, default=42, help="the seed of the random starts")
    add_arg("--date-format", help=_DATE_FORMAT_HELP)

    add_arg = add_command("rfm", _run_rfm)
    add_arg(
        "--strict",
        action="store_true",
        help="fail on a record of the wrong width instead of setting it aside",
    )

    add_arg = add_command("catalogue", _run_catalogue)
    add_arg("--date-format", help=_DATE_FORMAT_HELP)

    add_arg = add_command("baskets", _baskets)
    add_arg(
        "--min-support",
        type=float,
        default=RuleThresholds.min_support,
        help="the least share of baskets",
    )
    add_arg(
        "--min-conf",
        type=float,
        default=RuleThresholds.min_conf,
        help="the least confidence",
    )
    add_arg(
        "--min-lift",
        type=float,
        default=RuleThresholds.min_lift,
        help="the lift to exceed",
    )
    add_arg("--top-n", type=int, default=10, help="the number of rules to rank")
    add_arg("--date-format", help=_DATE_FORMAT_HELP)

    add_arg = add_command("describe", _run_describe, needs_paths=False)
    add_arg("--input", help=_INPUT_HELP)
    add_arg("--mode", choices=MODES, default="all", help="the part to report")
    add_arg(
        "--save", action="store_true", help="write the statistics and the chart tables"
    )
    add_arg("--output", default="outputs", help="the folder to save in")
    add_arg(
        "--fallback",
        type=_parse_fallback,
        action="append",
        default=[],
        help="values of an absent measure, as age=18,20",
    )
    add_arg("--bin-width", type=int, default=5, help="the years in each age interval")

    add_command("preprocess", _run_preprocess)

    add_arg = add_command("reduce", _run_reduce)
    add_arg("--label", default=HEALTH_LABEL, help="the column to tell")
    add_arg(
        "--text-label",
        action="store_true",
        help="compare labels in CSV files as text, even if they are numbers",
    )
    add_arg(
        "--keys", nargs="+", help="the columns that identify a row, if not response_id"
    )
    add_arg(
        "--features",
        nargs="+",
        help="the columns to tell it by, if not all the other numeric ones",
    )
    add_arg("--keep", type=int, default=2, help="the number of features to select")
    add_arg(
        "--components", type=int, default=2, help="the number of principal components"
    )

    add_arg = add_command("generate", _run_generate, needs_paths=False)
    add_arg("--output", required=True, help="the folder to write in")
    add_arg("--rows", type=int, default=100, help="the number of questionnaires")
    add_arg("--seed", type=int, default=42, help="the seed of the answers")

    add_arg = add_command("query", _run_query, needs_paths=False)
    add_arg(
        "name", choices=list(all_queries()), metavar="name", help="one of %(choices)s"
    )
    add_arg("--data", required=True, help="the folder of the standard tables")
    add_arg("--output", help="the folder for the query's own tables and its result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code: 0 on success, 1 if the input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    if args.one_line_records and getattr(args, "input", None):
        args.input = CsvFiles(args.input, one_line_records=True)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillscope").setLevel(logging.INFO)
    try:
        tables = args.run(build_session(dict(args.conf)), args)
    except (FileNotFoundError, InvalidInputError) as error:
        print(f"tillscope: {error}", file=sys.stderr)
        return 1
    for name, df in tables.items():
        print(name)
        preview(df, df.columns[0], args.show).show(args.show, truncate=False)
        if args.csv:
            write_csv(df, args.csv, name)
    return 0
