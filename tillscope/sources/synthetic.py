"""Synthetic tables of uniformly distributed integers, for testing jobs without real survey data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Ranges = Mapping[str, tuple[int, int]]

# Value range of each health survey column: lower bound inclusive, upper bound exclusive.
HEALTH_RANGES = {
    "edad": (18, 65),
    "ingresos": (300, 5000),
    "gasto_salud": (100, 2000),
    "horas_trabajo": (20, 60),
    "horas_estudio": (0, 30),
    "actividad_fisica": (0, 10),
    "consumo_frutas": (0, 7),
    "consumo_alcohol": (0, 5),
    "diagnostico": (0, 2),
}


def generate_synthetic_table(
    spark: SparkSession,
    num_rows: int = 100,
    ranges: Ranges = HEALTH_RANGES,
    key: str = "response_id",
    seed: int = 42,
) -> DataFrame:
    """Generate ``num_rows`` rows with a sequential ``key`` and one pseudorandom column per entry in ``ranges``.

    Each value is a hash of the seed, column name and key, so it is deterministic across partitionings and retries.
    """
    if invalid_cols := [name for name, (low, high) in ranges.items() if low >= high]:
        raise ValueError(f"empty range for {', '.join(invalid_cols)}")
    value_cols = [
        (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(name), key), F.expr(str(high - low)))
            + low
        )
        .cast("long")
        .alias(name)
        for name, (low, high) in ranges.items()
    ]
    return spark.range(num_rows).toDF(key).select(key, *value_cols)
