"""Market basket analysis job: mine association rules from invoice lines and rank them by support."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillscope.errors import require_columns
from tillscope.operators.cleaning import filter_basket_lines, paid_lines
from tillscope.operators.itemsets import encode_baskets, mine_itemsets
from tillscope.operators.rules import RuleThresholds, association_rules, top_rules
from tillscope.session import run_concurrently
from tillscope.sources.inputs import Source, read_sales
from tillscope.sources.storage import write_json, write_table

_log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = (
    "invoice_no",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
)
NO_RULES_ADVICE = "no rule passed; try a lower min_support, min_conf or min_lift"


@dataclass(frozen=True)
class MarketBasketResult:
    """Outputs written by ``run_market_basket``. ``report`` holds the basket, product and rule counts."""

    rules: DataFrame
    top_rules: DataFrame
    report: dict


def run_market_basket(
    spark: SparkSession,
    source: Source,
    output: str,
    min_support: float = RuleThresholds.min_support,
    min_conf: float = RuleThresholds.min_conf,
    min_lift: float = RuleThresholds.min_lift,
    top_n: int = 10,
    date_format: str | None = None,
) -> MarketBasketResult:
    """Write ``clean_lines``, ``rules``, ``top_rules`` and ``report.json`` under ``output``.

    A missing path, missing column or unparseable date fails the run before anything is written. If no
    rules are found, the run succeeds with empty rule tables and the report includes ``advice``.
    """
    sales = require_columns(
        read_sales(spark, source, strict=["invoice_date"], date_format=date_format),
        _REQUIRED_COLUMNS,
    )
    lines = filter_basket_lines(write_table(paid_lines(sales), output, "clean_lines"))
    encoded = encode_baskets(lines, min_support)
    rules = write_table(
        association_rules(
            mine_itemsets(encoded), RuleThresholds(min_support, min_conf, min_lift)
        ),
        output,
        "rules",
    )
    top_rules_df, rule_count = run_concurrently(
        spark,
        lambda: write_table(top_rules(rules, top_n), output, "top_rules"),
        rules.count,
    )

    report = {**encoded.overall, "rules": rule_count}
    _log.info(
        "%(baskets)d baskets of %(products)d products gave %(rules)d rules", report
    )
    if not rule_count:
        report["advice"] = NO_RULES_ADVICE
        _log.warning(NO_RULES_ADVICE)
    write_json(spark, f"{output}/report.json", report)
    return MarketBasketResult(rules, top_rules_df, report)
