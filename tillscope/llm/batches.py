"""Shared helpers for executor-side code: model broadcasts, and memory-bounded NumPy views of Arrow batches."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2**19


class _PickleByValue:
    """Wrapper that unpickles as the model itself. A plain broadcast would pickle its classes by reference."""

    def __init__(self, model: object):
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors can use it without having this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def slice_by_bytes(texts: pa.Array, run_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into row slices, each holding at most ``run_bytes`` of text plus one row."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // run_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    run_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to a text column one slice at a time.

    It is marked non-deterministic only to stop the optimizer from inlining it into a filter and evaluating it twice.
    """

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in slice_by_bytes(texts, run_bytes)]
        )
        # An idle worker would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(apply, result_type).asNondeterministic()


def utf8_bytes(texts: pa.Array, lead: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, each prefixed with ``lead``. Nulls count as empty."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    prefixed = pc.binary_join_element_wise(
        pa.scalar(lead, raw.type), raw, pa.scalar(b"", raw.type)
    )
    offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    return np.frombuffer(prefixed.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty segments sum to 0, and uint64 hashes wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 function."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
