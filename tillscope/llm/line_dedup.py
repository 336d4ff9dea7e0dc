"""Deduplicate spans of lines across a corpus using content-defined chunking.

A chunk ends at each local minimum of a rolling hash over the line hashes. A passage is therefore split at the same
positions regardless of what precedes it, and every chunk has at least two lines unless its document has only one. See
Bjørner et al., "Content-dependent chunking for differential compression, the local maximum approach" (2010).

A passage of a few lines is too short to determine both chunk boundaries, so passages are also compared at any offset.

This module uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.names import column
from tillscope.llm.expressions import document_key, let, temp_column_names, word_count
from tillscope.llm.tables import stage_with_shuffle_cleanup
from tillscope.operators.joins import lookup_join


@dataclass(frozen=True)
class Chunking:
    """Settings that determine which spans of lines are eligible for deduplication.

    The rolling hash covers ``window`` lines. A boundary is its minimum within ``reach`` lines on either side, giving
    chunks of ``2 * reach + 1`` lines on average. A chunk needs at least ``min_chars`` characters after trimming each
    line, since shorter ones repeat by chance. A passage is any span of whole lines with more than ``passage_words``
    words whose first and last lines contain a word, regardless of chunk boundaries; ``None`` disables passages. A
    single line is eligible only if it is a passage.
    """

    window: int = 2
    reach: int = 1
    min_chars: int = 20
    passage_words: int | None = 50

    def chunks(self, lines: Column) -> Column:
        """Split ``lines`` into chunks, each represented by its ``first`` line (1-based) and its ``length``."""

        def to_spans(ends: Column) -> Column:
            starts = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
            return F.zip_with(
                starts, ends, lambda start, end: _span(start + 1, end - start)
            )

        return let(F.array_append(self._boundaries(lines), F.size(lines)), to_spans)

    def passages(self, lines: Column) -> Column:
        """Return the distinct line spans covered by a sliding window of ``passage_words + 1`` words.

        There are at most two spans per line. They fully cover any longer passage, so it needs no span of its own.
        """

        def build_packed_spans(word_line_numbers: Column) -> Column:
            count = F.greatest(F.size(word_line_numbers) - self.passage_words, F.lit(0))
            starts = F.slice(word_line_numbers, 1, count)
            ends = F.slice(word_line_numbers, self.passage_words + 1, count)
            return F.array_distinct(
                F.zip_with(
                    starts,
                    ends,
                    lambda first, last: _pack_span(first, last - first + 1),
                )
            )

        line_numbers = F.transform(
            lines,
            lambda line, index: F.array_repeat(index + 1, word_count(line).cast("int")),
        )
        return F.transform(
            let(F.flatten(line_numbers), build_packed_spans), _unpack_span
        )

    def removable(self, lines: Column) -> Column:
        """Return the chunks and passages that are eligible for deduplication."""

        def meets_min_size(span: Column) -> Column:
            char_count = F.aggregate(
                _span_lines(lines, span),
                F.lit(0),
                lambda acc, line: acc + F.length(F.trim(line)),
            )
            return (span["length"] > 1) & (char_count >= self.min_chars)

        chunks = F.filter(self.chunks(lines), meets_min_size)
        return (
            chunks
            if self.passage_words is None
            else F.concat(chunks, self.passages(lines))
        )

    def _boundaries(self, lines: Column) -> Column:
        """Return the line numbers at which chunks end, excluding the first line and the last two."""

        def compute_rolling_hashes(line_hashes: Column) -> Column:
            """Compute a cyclic polynomial hash (Buzhash): XOR the window's line hashes, each rotated by its lag."""

            def hash_window(acc: Column, index: Column) -> Column:
                for lag in range(1, self.window):
                    lagged = F.zeroifnull(F.get(line_hashes, index - lag))
                    acc = acc.bitwiseXOR(
                        F.shiftleft(lagged, lag).bitwiseOR(
                            F.shiftrightunsigned(lagged, 64 - lag)
                        )
                    )
                return acc

            return F.transform(line_hashes, hash_window)

        def find_local_minima(values: Column) -> Column:
            def line_number_if_minimum(value: Column, index: Column) -> Column:
                is_minimum = index.between(1, F.size(values) - 3)
                for distance in range(1, self.reach + 1):
                    is_minimum &= F.coalesce(
                        value < F.get(values, index - distance), F.lit(True)
                    )
                    is_minimum &= F.coalesce(
                        value <= F.get(values, index + distance), F.lit(True)
                    )
                return F.when(is_minimum, index + 1)

            return F.array_compact(F.transform(values, line_number_if_minimum))

        return let(
            let(
                F.transform(lines, lambda line: F.xxhash64(line)),
                compute_rolling_hashes,
            ),
            find_local_minima,
        )


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: Chunking = Chunking(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate chunks and passages, keeping the first occurrence by id and then line, and add ``removed_lines``.

    Texts are split on line feeds. Hashes only identify candidates: a span is removed only if it is byte-identical to
    an earlier, non-overlapping span. The rest of the text is unchanged, and a text with all lines removed becomes
    empty. Only candidate spans are shuffled as text, and map-side aggregation reduces spans common to all documents.

    Null and empty texts are unchanged. Null ids sort first, and ties on id are broken by text hash. Rows with the same
    id and text are treated as one document and get the same result. Empty input gives an empty result. Other columns
    pass through, and an existing ``removed_lines`` column is overwritten.
    """
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        column(text_column).alias("text"),
    )
    candidates = _find_duplicate_candidates(texts, chunking)
    span_text = _span_text(F.col("lines"), _unpack_span(F.col("span")))
    first_occurrences = (
        lookup_join(texts, _spans_by_document(candidates), ["doc"])
        .select("doc", "spans", F.split("text", "\n").alias("lines"))
        .select("doc", "lines", F.explode("spans").alias("span"))
        .select(F.struct("doc", "span").alias("place"), span_text.alias("body"))
        .groupBy(_digest(F.col("body")).alias("digest"), "body")
        .agg(F.min("place").alias("place"))
        .select("place.doc", "digest", _unpack_span(F.col("place.span")))
        .toDF("first_doc", "first_digest", "kept")
    )
    starts_in_first = (
        (F.col("doc") == F.col("first_doc"))
        & (F.col("digest") == F.col("first_digest"))
        & (F.col("span.first") - F.col("kept.first")).between(
            0, F.col("kept.length") - 1
        )
    )
    duplicate_spans = stage_with_shuffle_cleanup(
        _spans_by_document(candidates.join(first_occurrences, starts_in_first, "anti")),
        "line_cuts",
    )

    key_column, spans_column, result_column = temp_column_names(
        docs, "doc", "spans", "cut"
    )
    docs_with_spans = lookup_join(
        docs.withColumn(key_column, document_key(id_column, text_column)),
        duplicate_spans.toDF(key_column, spans_column),
        [key_column],
        "left",
    )
    return (
        docs_with_spans.withColumn(
            result_column,
            F.when(
                F.col(spans_column).isNotNull(),
                _remove_spans(column(text_column), F.col(spans_column)),
            ),
        )
        .withColumn(
            text_column, F.coalesce(F.col(result_column)["text"], column(text_column))
        )
        .withColumn(
            "removed_lines", F.zeroifnull(F.col(result_column)["lines"]).cast("long")
        )
        .drop(key_column, spans_column, result_column)
    )


def _find_duplicate_candidates(texts: DataFrame, chunking: Chunking) -> DataFrame:
    """Return the ``doc``, ``span`` and ``digest`` of every chunk and passage whose hash occurs more than once."""

    def hash_spans(lines: Column) -> Column:
        return F.transform(
            chunking.removable(lines),
            lambda span: F.struct(
                span.alias("span"), _digest(_span_text(lines, span)).alias("digest")
            ),
        )

    chunks = texts.where("text IS NOT NULL").select(
        "doc", F.inline(let(F.split("text", "\n"), hash_spans))
    )
    staged_chunks = stage_with_shuffle_cleanup(chunks, "line_chunks")
    duplicate_digests = stage_with_shuffle_cleanup(
        staged_chunks.groupBy("digest").count().where("count > 1").drop("count"),
        "repeated_chunks",
    )
    return stage_with_shuffle_cleanup(
        staged_chunks.join(duplicate_digests, "digest", "semi"), "nominated_chunks"
    )


def _digest(text: Column) -> Column:
    return F.xxhash64(text)


def _spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc").agg(
        F.collect_set(_pack_span(F.col("span.first"), F.col("span.length"))).alias(
            "spans"
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the packed, possibly overlapping ``spans``; return the remaining ``text`` and removed ``lines`` count."""

    def remove_lines(lines: Column) -> Column:
        def build_result(retained_numbers: Column) -> Column:
            remaining = F.array_join(
                F.transform(
                    retained_numbers, lambda number: F.element_at(lines, number)
                ),
                "\n",
            )
            return F.struct(
                remaining.alias("text"),
                (F.size(lines) - F.size(retained_numbers)).alias("lines"),
            )

        def to_line_numbers(span: Column) -> Column:
            return F.sequence(span["first"], span["first"] + span["length"] - 1)

        removed_numbers = F.flatten(
            F.transform(spans, lambda span: to_line_numbers(_unpack_span(span)))
        )
        return let(
            F.array_except(F.sequence(F.lit(1), F.size(lines)), removed_numbers),
            build_result,
        )

    return let(F.split(text, "\n"), remove_lines)


def _span(first: Column, length: Column) -> Column:
    return F.struct(first.alias("first"), length.alias("length"))


def _pack_span(first: Column, length: Column) -> Column:
    """Pack a span into a long that sorts like the struct and uses a quarter of the space in an array."""
    return F.shiftleft(first.cast("long"), 32) + length


def _unpack_span(span: Column) -> Column:
    return _span(
        F.shiftright(span, 32).cast("int"), span.bitwiseAND(2**32 - 1).cast("int")
    )


def _span_text(lines: Column, span: Column) -> Column:
    return F.array_join(_span_lines(lines, span), "\n")


def _span_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["first"], span["length"])
