"""FracMinHash sketches, which keep every shingle hash in a fixed bottom fraction of the hash range.

A sketch grows with its text, and all sketches sample the same shingles. They can therefore be merged and, unlike
fixed-size sketches, can estimate the containment of a short text in a much longer one. See Irber et al., "Lightweight
compositional analysis of metagenomes with FracMinHash and minimum metagenome covers" (2022).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.names import column
from tillscope.llm.batches import to_list_array, make_text_udf
from tillscope.llm.shingles import hashed_shingles


@dataclass(frozen=True)
class ScaledSketch:
    """Builds sketches that sample one in ``scale`` shingles of ``shingle_words`` words, as sorted bigint arrays.

    A text too short to have a hash below the threshold keeps its minimum hash, so only texts without words
    (including null and empty ones) have an empty sketch. Identical texts have identical sketches.
    """

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self):
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("scale and shingle_words must be 1 or more")

    @property
    def highest_hash(self) -> int:
        return (2**63 - 1) // self.scale

    def of(self, text: Column) -> Column:
        """Compute the sketch of the full text."""
        return make_text_udf(self._sketches, "array<bigint>")(text.cast("string"))

    def merge(self, first: Column, second: Column) -> Column:
        """Return the union of two sketches. Sketches with a finer scale are downsampled to this one."""
        merged = F.sort_array(F.array_union(first, second))
        return F.filter(
            merged, lambda value, index: (value <= self.highest_hash) | (index == 0)
        )

    def pool(
        self, df: DataFrame, sketch_column: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Merge each group's sketches into one row per ``hash``, since the merged sketch is unbounded in size."""
        hashes_df = df.select(
            *map(column, by), F.explode(column(sketch_column)).alias("hash")
        )
        return hashes_df.where(F.col("hash") <= self.highest_hash).distinct()

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingle_sets = hashed_shingles(texts, self.shingle_words)
        hashes = (shingle_sets.members >> 1).view(np.int64)
        is_sampled = hashes <= self.highest_hash
        is_sampled[shingle_sets.offsets[:-1][shingle_sets.sizes > 0]] = True
        indices = np.flatnonzero(is_sampled)
        return to_list_array(
            hashes[indices], np.searchsorted(indices, shingle_sets.offsets)
        )


def resemblance(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both sketches are empty."""
    intersection_size = F.size(F.array_intersect(first, second))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(first) + F.size(second) - intersection_size
        ),
        F.lit(1.0),
    )


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``; 1 if ``part`` is empty."""
    return F.coalesce(
        F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part)), F.lit(1.0)
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def fingerprint_documents(
    docs: DataFrame,
    text_column: str = "text",
    against: Mapping[str, str] | None = None,
    sketch: ScaledSketch = ScaledSketch(),
) -> DataFrame:
    """Add the text's ``sketch`` and compare it with other text columns of the same row, in a single scan.

    For each ``name: text column`` in ``against``, adds ``<name>_sketch``, the Jaccard similarity ``near_<name>``, and
    the containment ``within_<name>`` of the text in that column.

    Null text is treated as empty. Rows are sketched independently, so duplicate rows get identical results and empty
    input gives empty output. Other columns pass through, unless an output column of the same name overwrites them.
    """
    comparison_columns = {
        f"{name}_sketch": source_column
        for name, source_column in (against or {}).items()
    }
    sketched_df = docs.withColumns(
        {
            name: sketch.of(column(source_column))
            for name, source_column in {
                "sketch": text_column,
                **comparison_columns,
            }.items()
        }
    )
    return sketched_df.withColumns(
        {
            f"{prefix}_{name}": metric(F.col("sketch"), column(f"{name}_sketch"))
            for name in against or {}
            for prefix, metric in (("near", resemblance), ("within", containment))
        }
    )
