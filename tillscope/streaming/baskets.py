"""Pairwise product association rules, updated as invoice lines arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillscope.incremental.rules import merge_rules
from tillscope.operators.cleaning import filter_basket_lines
from tillscope.operators.rules import DEFAULT_THRESHOLDS, RuleThresholds
from tillscope.streaming.runner import start


def track_pair_rules(
    lines: DataFrame,
    output: str,
    thresholds: RuleThresholds = DEFAULT_THRESHOLDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite the store's ``RULES`` after each batch. Late-arriving lines are always added to their basket."""
    items = filter_basket_lines(lines).select("invoice_no", "description")
    return start(items, output, partial(merge_rules, thresholds=thresholds), interval)
