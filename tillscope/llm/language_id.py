"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language whose static tree
encodes it in the fewest bits. Escapes follow method C with exclusion: Moffat,
"Implementing the PPM data compression scheme" (1990).

An n-gram is a byte and its preceding context, packed into an integer with the last byte least significant. A node key
is an n-gram with a leading sentinel bit that encodes its length. Every text is left-padded with newlines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.names import column
from tillscope.llm.batches import (
    broadcast_model,
    slice_by_bytes,
    make_text_udf,
    utf8_bytes,
)
from tillscope.llm.expressions import temp_column_names
from tillscope.llm.tables import stage_with_shuffle_cleanup
from tillscope.operators.joins import lookup_join

UNDETERMINED = "und"
LETTER = r"\p{L}"

# Larger slices contain more repeated n-grams, and each distinct n-gram is scored only once per slice.
_SLICE_BYTES = 2**20
# Prior penalty on the unknown language, so that a few unusual bytes are not enough to favour it.
_UNKNOWN_PRIOR_BITS = 32


class ContextTree:
    """N-gram counts for one language. Every suffix of a node is also stored, so exclusions can be precomputed."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        sort_idx = np.argsort(nodes)
        self.order = order
        self.nodes = nodes[sort_idx]
        self.counts = counts[sort_idx]
        self.contexts, context_starts, self.kinds = np.unique(
            self.nodes >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(self.counts, context_starts)

        suffix_counts = np.zeros_like(self.counts)
        for length in range(2, order + 2):
            mask = self.nodes >> 8 * length == 1
            suffix_counts[mask] = self.counts[
                np.searchsorted(self.nodes, _node_key(self.nodes[mask], length - 1))
            ]
        self.totals_in_suffix = np.add.reduceat(suffix_counts, context_starts)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes to shorter contexts."""
        bits = np.zeros(len(ngrams))
        excluded_total, excluded_distinct = np.zeros((2, len(ngrams)), np.int64)
        is_pending = np.ones(len(ngrams), bool)
        for length in range(self.order + 1, 0, -1):
            rows = np.flatnonzero(is_pending)
            nodes = _node_key(ngrams[rows], length)
            context_idx, context_found = _search_sorted(self.contexts, nodes >> 8)
            rows = rows[context_found]
            nodes = nodes[context_found]
            context_idx = context_idx[context_found]
            node_idx, node_found = _search_sorted(self.nodes, nodes)

            # If all of a context's symbols are excluded, the escape is certain and costs zero bits.
            escape_counts = np.maximum(
                self.kinds[context_idx] - excluded_distinct[rows], 1
            )
            denominator = (
                self.totals[context_idx] - excluded_total[rows] + escape_counts
            )
            bits[rows] += np.log2(
                denominator / np.where(node_found, self.counts[node_idx], escape_counts)
            )
            excluded_total[rows], excluded_distinct[rows] = (
                self.totals_in_suffix[context_idx],
                self.kinds[context_idx],
            )
            is_pending[rows[node_found]] = False
        bits[is_pending] += np.log2(256 - excluded_distinct[is_pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per trained language, sorted by language label in code-point order.

    An unknown language is assumed to cost ``unknown_bits`` per byte. A tree encodes its own language in 2 to 3 bits
    per byte.
    """

    trees: dict[str, ContextTree]
    order: int
    unknown_bits: float = 5.0

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte`` in a single scan, using only the text column.

        The score is the posterior probability over the trained languages plus an unknown one, so it is near 0 if no
        trained language fits. Ties go to the first language. Null texts, texts without letters, and all texts if the
        model is empty get ``und``, score 0 and null bits. Texts are never truncated. Duplicate rows get identical
        results, and empty input gives an empty result. Other columns pass through, and existing columns with the
        output names are overwritten.
        """
        model = broadcast_model(docs.sparkSession, self)
        predict = make_text_udf(
            lambda texts: model.value.predictions(texts),
            "struct<lang_pred: string, score: double, bits_per_byte: double>",
            _SLICE_BYTES,
        )
        (prediction_column,) = temp_column_names(docs, "prediction")
        return (
            docs.withColumn(
                prediction_column, predict(column(text_column).cast("string"))
            )
            .withColumns(
                {
                    name: F.col(prediction_column)[name]
                    for name in ("lang_pred", "score", "bits_per_byte")
                }
            )
            .drop(prediction_column)
        )

    def code_lengths(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield one array per language with the exact code length of each text in bits."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        inverse_idx = encoded.indices.to_numpy().astype(np.intp)
        is_nonempty = np.diff(offsets) > 0
        for tree in self.trees.values():
            bits = np.zeros(len(texts))
            bits[is_nonempty] = np.add.reduceat(
                tree.code_lengths(unique_ngrams)[inverse_idx], offsets[:-1][is_nonempty]
            )
            yield bits

    def predictions(self, texts: pa.Array) -> pa.StructArray:
        """Compute the output columns of ``identify`` for a batch of texts."""
        best_lang = np.zeros(len(texts), int)
        sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
        min_bits = np.full(len(texts), np.inf)
        log_evidence = -self.unknown_bits * sizes - _UNKNOWN_PRIOR_BITS
        for lang_idx, bits in enumerate(self.code_lengths(texts), 1):
            best_lang[bits < min_bits] = lang_idx
            min_bits = np.minimum(min_bits, bits)
            log_evidence = np.logaddexp2(log_evidence, -bits)
        best_lang *= (
            pc.match_substring_regex(texts, LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )

        is_identified = best_lang > 0
        scores = np.zeros(len(texts))
        scores[is_identified] = np.exp2(
            -min_bits[is_identified] - log_evidence[is_identified]
        )
        columns = [
            pa.array([UNDETERMINED, *self.trees]).take(best_lang),
            scores,
            pa.array(min_bits / sizes, mask=~is_identified),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def fit_languages(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    order: int = 3,
    max_nodes: int | None = None,
) -> LanguageModel:
    """Fit a model by counting each byte of the labelled texts in contexts of up to ``order`` bytes.

    Rows with a null language or a null or empty text are ignored. Duplicate rows are counted each time. By default the
    model keeps all counts, and its broadcast size is about 50 bytes per node. If the node count exceeds ``max_nodes``,
    each language keeps all its unigrams and as many of its most frequent longer n-grams as fit its quota. Quotas start
    equal, and unused quota is redistributed to larger languages. Pruned n-grams back off to a shorter context.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")
    labelled = docs.select(
        column(lang_column).cast("string"), column(text_column).cast("string")
    ).toDF("lang", "text")
    ngram_counts = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(
            partial(_count_ngrams, order=order),
            "lang string, gram bigint, count bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    suffixes = F.array(
        *(F.col("gram") % 256**length + 256**length for length in range(1, order + 2))
    )
    by_node = ngram_counts.select(
        "lang", F.explode(suffixes).alias("node"), "count"
    ).groupBy("lang", "node")
    node_counts = stage_with_shuffle_cleanup(
        by_node.agg(F.sum("count").alias("count")), "context_counts"
    )
    nodes = (
        node_counts if max_nodes is None else _prune_nodes(node_counts, max_nodes)
    ).toArrow()

    trees = (
        nodes.group_by("lang", use_threads=False)
        .aggregate([("node", "list"), ("count", "list")])
        .sort_by("lang")
    )
    rows = zip(
        trees["lang"].to_pylist(), trees["node_list"], trees["count_list"], strict=True
    )
    return LanguageModel(
        {
            lang: ContextTree(keys.values.to_numpy(), counts.values.to_numpy(), order)
            for lang, keys, counts in rows
        },
        order,
    )


def _prune_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Drop each language's least frequent nodes. A retained node's suffixes are at least as frequent, so are kept."""
    quota = _fair_share_cap(
        [size for _, size in nodes.groupBy("lang").count().collect()], max_nodes
    )
    if quota is None:
        return nodes
    binned = nodes.withColumn("grade", F.floor(8 * F.log2("count")))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    bins = (
        binned.groupBy("lang", "grade")
        .count()
        .select("lang", "grade", (cumulative_count <= quota).alias("fits"))
    )
    return (
        lookup_join(binned, bins, ["lang", "grade"])
        .where("fits OR node < 512")
        .select("lang", "node", "count")
    )


def _fair_share_cap(sizes: list[int], budget: int) -> int | None:
    """Return the largest per-item cap that keeps the sum of ``sizes`` within ``budget``, or ``None`` if all fit."""
    for i, size in enumerate(sorted(sizes)):
        quota = budget // (len(sizes) - i)
        if size > quota:
            return quota
        budget -= size
    return None


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in slice_by_bytes(texts, _SLICE_BYTES):
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(texts[rows], order)[0]
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
        pa.default_memory_pool().release_unused()


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-gram ending at each byte, and each text's offset into that array."""
    data, offsets = utf8_bytes(texts)
    byte_windows = np.ndarray(
        len(data), ">i8", np.append(np.zeros(7, np.uint8), data), strides=(1,)
    )
    ngrams = byte_windows & 256 ** (order + 1) - 1
    for prefix_len in range(1, order + 1):
        idx = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        ngrams[idx] = (
            ngrams[idx] % 256**prefix_len
            + int.from_bytes(b"\n" * (order + 1 - prefix_len)) * 256**prefix_len
        )
    return ngrams, offsets


def _node_key(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & 256**length - 1 | 256**length


def _search_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return idx, sorted_keys[idx] == queries
