"""Binning of numeric values into labelled, right-closed intervals."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Labelled bins, where band ``i`` (1-based) covers ``(edges[i - 1], edges[i]]``."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self):
        if len(self.edges) != len(self.labels) + 1 or any(
            low >= high for low, high in pairwise(self.edges)
        ):
            raise ValueError("bands need rising edges and one label for each interval")

    def number(self, value: Column) -> Column:
        """Return the 1-based band index for ``value``, or 0 if no band matches."""
        band_cases = [
            F.when((value > low) & (value <= high), band)
            for band, (low, high) in enumerate(pairwise(self.edges), start=1)
        ]
        return F.coalesce(*band_cases, F.lit(0))

    def label(self, value: Column) -> Column:
        """Return the band label for ``value``, or null if no band matches."""
        return F.get(F.lit(list(self.labels)), self.number(value) - 1)


# The two binning schemes for monthly income.
INCOME_BANDS = Bands((0, 800, 1500, 3000), ("Bajo", "Medio", "Alto"))
NEW_INCOME_BANDS = Bands((0, 1000, 1800, 3000), ("Básico", "Avanzado", "Premium"))
