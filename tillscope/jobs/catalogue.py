"""Product catalogue job: select a canonical description per stock code and use it to repair the invoice lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillscope.errors import require_columns
from tillscope.operators.catalogue import build_product_catalogue, repair_descriptions
from tillscope.sources.inputs import Source, read_sales
from tillscope.sources.storage import write_table


@dataclass(frozen=True)
class CatalogueResult:
    """Outputs written by ``run_catalogue``."""

    catalogue: DataFrame
    repaired_lines: DataFrame


def run_catalogue(
    spark: SparkSession, source: Source, output: str, date_format: str | None = None
) -> CatalogueResult:
    """Write ``catalogue`` and ``repaired_lines`` under ``output``. The latter is valid input for the basket job."""
    lines = require_columns(
        read_sales(spark, source, date_format=date_format),
        ["stock_code", "description"],
    )
    catalogue = write_table(build_product_catalogue(lines), output, "catalogue")
    return CatalogueResult(
        catalogue,
        write_table(repair_descriptions(lines, catalogue), output, "repaired_lines"),
    )
