"""Mix corpus sources to target weights, in shards that are each a representative sample of the mixture.

Each source is read in a seeded order and repeated until it reaches its target, and that stream is split into blocks
of equal word count. ``splitting_tree`` allocates the blocks to shards, and each shard is shuffled independently.
Documents are never split. Planning uses only document sizes and built-in Spark functions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.functions.names import column
from tillscope.llm.expressions import document_key, temp_column_names, word_count
from tillscope.llm.splitting_tree import allocate_shard_quotas
from tillscope.llm.tables import stage_with_shuffle_cleanup
from tillscope.operators.joins import Lookup, lookup_join, with_summary
from tillscope.operators.ranking import with_running_totals, with_row_index

# Maps a source's name and zero-based index (in code-point order, nulls last) to its weight.
Weights = Callable[[Column, Column], Column]

# A prime larger than any block count, so multiplying by it modulo that count permutes the blocks.
_PRIME = 2**61 - 1


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    return lambda name, _: F.coalesce(
        *(
            F.when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ),
        F.lit(float(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights by cycling through ``weights`` in source order."""
    return lambda _, index: F.lit([float(weight) for weight in weights])[
        (index % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class Mixture:
    """Allocates ``budget`` times the corpus word count to sources by ``weights``, capped at ``max_epochs`` per source.

    A capped source's shortfall is redistributed to the others by weight. A null or non-positive weight excludes a
    source. Each shard contains about ``shard_blocks`` blocks of ``block_words`` words.

    Null sources and ids are treated as regular values. Null text and text with no words have size 0 and are never
    sampled. Rows with the same source, id and text all count towards their source's size and are sampled equally often.
    Empty input produces empty output. The result depends only on the rows and the seed, not on order or partitioning.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 42
    block_words: int = 4096
    shard_blocks: int = 1024
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "budget must be 0 or more, and max_epochs, block_words and shard_blocks 1 or more"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, source, ``size``, ``source_size``, source ``target`` and ``shards``.

        ``shards`` lists the shard of each sampled copy of the row. Other columns are ignored.
        """
        return self._place(docs)[0].select(
            F.col("doc.id").alias(self.id_column),
            F.col("source.name").alias(self.source_column),
            "size",
            "source_size",
            "target",
            F.explode(F.array_repeat("shards", F.col("rows").cast("int"))).alias(
                "shards"
            ),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy with its ``epoch`` and ``shard``, in one shuffled partition per shard.

        Other columns pass through. Existing ``epoch`` and ``shard`` columns are replaced.
        """
        assignments, num_shards = self._place(docs)
        source_col, doc_col, copies_col, epoch_col, shard_col = temp_column_names(
            docs, "source_key", "doc", "copies", "of_epoch", "to_shard"
        )
        sampled = (
            assignments.where("size(shards) > 0")
            .select("source", "doc", "shards")
            .toDF(source_col, doc_col, copies_col)
        )
        keyed = docs.withColumns(
            {
                source_col: self._source_key(),
                doc_col: document_key(self.id_column, self.text_column),
            }
        )
        return (
            lookup_join(keyed, sampled, [source_col, doc_col])
            .select("*", F.posexplode(copies_col).alias(epoch_col, shard_col))
            .drop(source_col, copies_col)
            .repartitionById(num_shards, shard_col)
            .sortWithinPartitions(
                F.xxhash64(F.lit(self.seed), doc_col, epoch_col), doc_col
            )
            .withColumns({"epoch": F.col(epoch_col), "shard": F.col(shard_col)})
            .drop(doc_col, epoch_col, shard_col)
        )

    def _source_key(self) -> Column:
        """Build a null-safe join key for the source that sorts nulls last."""
        name = column(self.source_column)
        return F.struct(name.isNull().alias("unnamed"), name.alias("name"))

    def _place(self, docs: DataFrame) -> tuple[DataFrame, int]:
        """Return the distinct documents with the ``shards`` assigned to their copies, and the number of shards."""
        word_counts = docs.select(
            self._source_key().alias("source"),
            document_key(self.id_column, self.text_column).alias("doc"),
            word_count(column(self.text_column)).alias("size"),
        )
        distinct_docs = word_counts.groupBy("source", "doc", "size").agg(
            F.count("*").alias("rows"), F.sum("size").alias("words")
        )
        doc_sizes = stage_with_shuffle_cleanup(distinct_docs, "document_sizes")
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("words").alias("source_size")
        )
        targets = Lookup.of(self._targets(source_sizes), blocks=F.sum("quota"))
        num_shards = max(-(-(targets.summary["blocks"] or 0) // self.shard_blocks), 1)
        streams = stage_with_shuffle_cleanup(
            self._streams(targets.attach(doc_sizes, ["source"])), "source_streams"
        )

        word_offset = F.col("epoch") * F.col("source_size") + F.col("words_before")
        copies = streams.where("epochs > 0").withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
        )
        doc_shards = (
            copies.withColumn(
                "block",
                F.least(F.floor(word_offset / self.block_words), F.col("quota") - 1),
            )
            .join(self._deal_blocks(targets, num_shards), ["source_number", "block"])
            .groupBy("source_number", "doc")
            .agg(
                F.sort_array(F.collect_list(F.struct("epoch", "shard")))["shard"].alias(
                    "shards"
                )
            )
        )
        assignments = streams.join(doc_shards, ["source_number", "doc"], "left")
        return (
            assignments.withColumn("shards", F.coalesce("shards", F.array())),
            num_shards,
        )

    def _targets(self, source_sizes: DataFrame) -> DataFrame:
        """Compute each source's ``target`` in words and ``quota`` in blocks by water-filling.

        Sources saturate in order of capacity per unit weight. Each source gives a candidate water level, assuming all
        earlier sources are saturated. The actual level is the maximum of these candidates.
        """
        indexed = with_row_index(source_sizes, ["source"], "source_number")
        weight = self.weights(F.col("source.name"), F.col("source_number")).cast(
            "double"
        )
        weighted = indexed.withColumns(
            {
                "weight": F.greatest(F.nanvl(weight, F.lit(0.0)), F.lit(0.0)),
                "capacity": F.col("source_size") * self.max_epochs,
            }
        ).withColumn(
            "full_at",
            F.coalesce(F.try_divide("capacity", "weight"), F.lit(float("inf"))),
        )
        running_totals = with_running_totals(
            weighted, ["full_at", "source_number"], ["capacity", "weight"]
        )
        remaining_budget = F.col(
            "capacity_total"
        ) / self.max_epochs * self.budget - F.col("capacity_before")
        level = F.max(
            F.try_divide(
                remaining_budget, F.col("weight_total") - F.col("weight_before")
            )
        ).alias("level")
        target = F.least(
            F.col("capacity").cast("double"), F.col("weight") * F.zeroifnull("level")
        )
        with_level = with_summary(
            running_totals, running_totals.where("weight > 0").agg(level)
        )
        targets = with_level.select(
            "source", "source_number", "source_size", target.alias("target")
        )
        return targets.withColumn("quota", F.ceil(F.col("target") / self.block_words))

    def _streams(self, doc_sizes: DataFrame) -> DataFrame:
        """Add each document's offset within its source, ``words_before``, and the number of ``epochs`` that sample it.

        The last epoch selects documents in order while they fit within the target. It then adds the one document that
        best fills the remaining gap, provided this brings the source closer to its target.
        """
        with_sort_key = doc_sizes.withColumn(
            "draw", F.xxhash64(F.lit(self.seed), "doc")
        )
        ordered = with_running_totals(
            with_sort_key, ["draw", "doc"], ["words"], by=["source_number"]
        )
        headroom = F.col("target") - F.col("words_before") - F.col("words")
        epochs = (
            F.when(F.col("words") > 0, F.floor(headroom / F.col("source_size")) + 1)
            .otherwise(0)
            .cast("int")
        )
        doc_epochs = stage_with_shuffle_cleanup(
            ordered.withColumn("epochs", epochs), "fitting_documents"
        )

        gaps = doc_epochs.groupBy("source_number").agg(
            (F.max("target") - F.sum(F.col("epochs") * F.col("words"))).alias("gap")
        )
        residual = F.abs(F.col("gap") - F.col("words"))
        best_fit_docs = (
            lookup_join(
                doc_epochs.where("epochs * source_size < target"),
                gaps,
                ["source_number"],
            )
            .where(residual < F.col("gap"))
            .groupBy("source_number")
            .agg(F.min(F.struct(residual, "draw", "doc"))["doc"].alias("closer"))
        )
        with_best_fit = lookup_join(
            doc_epochs, best_fit_docs, ["source_number"], "left"
        )
        return with_best_fit.withColumn(
            "epochs", F.expr("epochs + int(doc <=> closer)")
        ).drop("closer", "draw")

    def _deal_blocks(self, targets: Lookup, num_shards: int) -> DataFrame:
        """Assign each ``block`` of each source to a ``shard`` by mapping shard slots through a block permutation."""
        shard_quotas = allocate_shard_quotas(
            targets.table, targets.rows, num_shards, self.seed
        )
        slots = targets.select("source_number", "quota").attach(
            shard_quotas, ["source_number"]
        )
        shift = F.xxhash64(F.lit(self.seed), "source_number")
        block = F.pmod(
            F.col("slot").cast("decimal(18, 0)") * _PRIME + shift, F.col("quota")
        ).cast("long")
        return slots.withColumn(
            "slot", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
        ).select("source_number", block.alias("block"), "shard")
