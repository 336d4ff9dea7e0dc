"""Format pairs of chosen and rejected conversations for preference training.

Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.names import column

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``open + role + after_role + text + close + after_turn``. Defaults to ChatML.

    The loss mask covers the text and ``close`` token of turns whose role is in ``trained_roles``.
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    unknown_role: str = "unknown"

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.open), role, F.lit(self.after_role))

    def render(self, role: Column, text: Column) -> Column:
        return F.concat(self.header(role), text, F.lit(self.close + self.after_turn))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turns_per_row: int = 4096,
) -> DataFrame:
    """Pair conversations by id, rendering their common prefix as ``prompt`` and the remaining turns as completions.

    Both inputs have one row per turn: the id, ``turn``, ``role`` and ``text``. Turns are aligned by turn number. The
    result has the id, ``part``, ``prompt``, ``prompt_turns``, the ``chosen`` and ``rejected`` completions, and a
    ``<side>_mask`` for each: the ``start`` and exclusive ``end`` of every span included in the loss, as zero-based
    code-point offsets.

    A pair produces one row, ``part`` 0, if its turn numbers are below ``turns_per_row``. Longer pairs are split so that
    no task collects a huge conversation. The parts' strings concatenate in order, and masks are relative to each part.

    Identical conversations have only a prompt, and an unmatched one has only a completion; an empty mask means that a
    side has nothing to train on. Null text defaults to empty, a null role to the template's ``unknown_role`` and a null
    turn number to 0. Null ids are treated as regular ids. Text is never truncated, and rows are deduplicated. Distinct
    rows with the same turn number are sorted by role and text, and belong to the prompt only if both sides have all of
    them. Empty inputs produce no rows, and other columns are ignored.
    """
    side_dfs = [
        turns.select(
            F.struct(column(id_column).alias("id")).alias("pair"),
            F.zeroifnull(F.col("turn").cast("long")).alias("turn"),
            F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
            F.lit(side).alias("side"),
        )
        for side, turns in zip(SIDES, (chosen, rejected), strict=True)
    ]
    turns = (
        side_dfs[0]
        .union(side_dfs[1])
        .withColumn("part", F.expr(f"greatest(turn, 0) DIV {int(turns_per_row)}"))
    )
    section = F.when(F.col("turn") >= F.col("fork"), F.col("side")).otherwise("prompt")
    # This is the only shuffle of the text: all later steps reuse the (pair, part) partitioning.
    with_divergence = turns.repartition("pair", "part").join(
        _find_divergence_turns(turns), ["pair", "part"]
    )
    formatted = _assemble(
        with_divergence.withColumn("section", section).drop("side", "fork").distinct(),
        template,
    )
    return formatted.withColumn("pair", F.col("pair.id")).withColumnRenamed(
        "pair", id_column
    )


def _find_divergence_turns(turns: DataFrame) -> DataFrame:
    """Return ``fork`` for each pair and part: the pair's first turn at which the sides differ, or null if none."""
    is_chosen = F.col("side") == SIDES[0]
    return (
        turns.groupBy("pair", "part", "turn", "role", F.unhex(F.sha2("text", 256)))
        .agg((F.bool_and(is_chosen) == F.bool_or(is_chosen)).alias("one_sided"))
        .groupBy("pair", "part")
        .agg(F.min(F.when(F.col("one_sided"), F.col("turn"))).alias("fork"))
        .withColumn("fork", F.min("fork").over(Window.partitionBy("pair")))
    )


def _assemble(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role = F.col("role")
    window = Window.partitionBy("pair", "part", "section").orderBy(
        "turn", "role", "text"
    )
    end_offset = F.sum(F.length("rendered")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered_turns = turns.withColumn(
        "rendered", template.render(role, F.col("text"))
    ).withColumn("end", end_offset)
    loss_end = F.col("end") - len(template.after_turn)
    loss_span = F.struct(
        (loss_end - len(template.close) - F.length("text")).alias("start"),
        loss_end.alias("end"),
    )

    def collect_sorted(section: str, value: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("section") == section, value)))

    def concat_turns(section: str) -> Column:
        return F.array_join(
            collect_sorted(section, F.struct("end", "rendered"))["rendered"], ""
        ).alias(section)

    return rendered_turns.groupBy("pair", "part").agg(
        concat_turns("prompt"),
        F.count_if(F.col("section") == "prompt").alias("prompt_turns"),
        *map(concat_turns, SIDES),
        *(
            collect_sorted(
                side, F.when(role.isin(*template.trained_roles), loss_span)
            ).alias(f"{side}_mask")
            for side in SIDES
        ),
    )
