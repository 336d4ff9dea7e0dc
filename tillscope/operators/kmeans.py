"""Fit many k-means models at once, sharing the same passes over the data across all values of k, seeds and groups.

``pyspark.ml``'s KMeans fits one model per run, and its initialisation depends on the partitioning. Here points are
sampled by a hash of their key. Each pass (sampling, weighting or Lloyd iteration) is a single aggregation over all
points; see ``kmeans_passes``.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillscope.errors import ConvergenceError
from tillscope.operators.centres import (
    Centres,
    centres_sql,
    assign_nearest_centre_from_column,
)
from tillscope.operators.joins import Lookup
from tillscope.operators.kernels import as_matrix
from tillscope.operators.kmeans_passes import (
    SAMPLING_PASSES,
    CLUSTER_STATS_SCHEMA,
    TRIALS_SCHEMA,
    KMeansPasses,
    KMeansTrial,
)
from tillscope.session import checkpoint

# Each group's points are packed into rows of about this many, so that its models are joined to fewer rows.
_POINTS_PER_BLOCK = 4096


@dataclass(frozen=True)
class KMeansModel:
    """A fitted k-means model.

    No cluster is empty, so there are fewer than ``k`` centres exactly when there were fewer than ``k`` distinct points.
    """

    k: int
    seed: int
    centres: Centres
    inertia: float


@dataclass(frozen=True)
class KMeans:
    """Fits one model per combination of ``ks`` and ``seeds``, keeping the best of ``starts`` random initialisations.

    Persist the input, as it is scanned several times. It needs ``features`` on a common scale and a ``key`` that is
    unique within each group. Each sampling pass adds up to ``candidates`` points as candidate initial centres.

    A model has converged when updating its centres to the cluster means would move none by more than ``max_shift``
    (in feature units) and reassign at most a ``max_reassigned`` fraction of the points. Only converged models are
    returned: a fit that needs more than ``max_iterations`` raises ``ConvergenceError``.
    """

    features: Sequence[str]
    key: str
    ks: Sequence[int] = (4,)
    seeds: Sequence[int] = (42,)
    starts: int = 8
    candidates: int = 200
    max_shift: float = 0.03
    max_reassigned: float = 0.007
    max_iterations: int = 1000

    def __post_init__(self):
        if min(self.ks) < 1:
            raise ValueError(f"k must be at least 1, not {min(self.ks)}")

    def fit(self, df: DataFrame) -> list[KMeansModel]:
        """Fit on all points and return the models by k, then by seed. Only per-pass aggregates are collected."""
        passes, trials = self._passes(), [KMeansTrial(seed) for seed in self.seeds]
        points_df = df.select(*self._point_and_key())

        def compute_stats(
            batches: Iterator[pa.RecordBatch], number: int, trials: list[KMeansTrial]
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from passes.tally(
                    number, trials, as_matrix(batch["point"]), batch["key"].to_numpy()
                )

        for number in self._pass_numbers():
            totals = self._totals(
                points_df.mapInArrow(
                    partial(compute_stats, number=number, trials=trials),
                    CLUSTER_STATS_SCHEMA,
                ),
                [],
            ).toArrow()
            trials = passes.advance(number, trials, totals) if len(totals) else []
            if all(trial.settled for trial in trials):
                break
        fitted = {
            (trial.k, trial.seed): (trial.centres, trial.inertia) for trial in trials
        }
        return [
            KMeansModel(*params, *fitted.get(params, ([], 0.0)))
            for params in product(self.ks, self.seeds)
        ]

    def fit_per_group(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Fit each group and return one row per model. Models stay distributed, so any number of groups is supported."""
        groups = Lookup.of(
            df.groupBy(*by).agg(
                F.ceil(F.count("*") / _POINTS_PER_BLOCK).alias("_blocks")
            )
        )
        blocks_df = checkpoint(
            groups.attach(
                df.select(*by, F.struct(*self._point_and_key()).alias("_member")), by
            )
            .groupBy(*by, F.pmod("_member.key", "_blocks"))
            .agg(F.collect_list("_member").alias("_members"))
            .select(*by, "_members")
        )
        active_groups = groups.select(
            *by, F.lit(None).cast(TRIALS_SCHEMA).alias("_trials")
        )
        converged_dfs = []
        for number in self._pass_numbers():
            is_converged = F.forall("_trials.settled", lambda flag: flag)
            updated = Lookup.of(
                self._pass_by_group(number, blocks_df, active_groups, by),
                unsettled=F.count_if(~is_converged),
            )
            converged_dfs.append(updated.table.where(is_converged))
            active_groups = updated.where(~is_converged)
            if not updated.summary["unsettled"]:
                break
        models_df = reduce(DataFrame.union, converged_dfs).select(
            *by, F.inline("_trials")
        )
        return models_df.select(*by, "k", "seed", "centres", "inertia")

    def _pass_by_group(
        self,
        number: int,
        blocks_df: DataFrame,
        active_groups: Lookup,
        by: Sequence[str],
    ) -> DataFrame:
        passes = self._passes()
        seeds = self.seeds
        trials_type = to_arrow_type(DataType.fromDDL(TRIALS_SCHEMA))

        def parse_trials(row: pa.RecordBatch | pa.Table) -> list[KMeansTrial]:
            return [
                KMeansTrial(**fields)
                for fields in row["_trials"][0].as_py()
                or ({"seed": seed} for seed in seeds)
            ]

        def compute_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                points, keys = block["_members"].flatten().flatten()
                for stats in passes.tally(
                    number, parse_trials(block), as_matrix(points), keys.to_numpy()
                ):
                    group_keys = block.select(by).take(np.zeros(len(stats), int))
                    yield pa.record_batch(
                        group_keys.columns + stats.columns, [*by, *stats.column_names]
                    )

        def update_trials(totals: pa.Table, group: pa.Table) -> pa.Table:
            trials = passes.advance(number, parse_trials(group), totals)
            return group.select(by).append_column(
                "_trials", pa.array([[t._asdict() for t in trials]], trials_type)
            )

        key_schema = blocks_df.select(*by).schema.toDDL()
        totals_df = self._totals(
            active_groups.attach(blocks_df, by).mapInArrow(
                compute_stats, f"{key_schema}, {CLUSTER_STATS_SCHEMA}"
            ),
            by,
        )
        return (
            totals_df.groupBy(*by)
            .cogroup(active_groups.table.groupBy(*by))
            .applyInArrow(update_trials, f"{key_schema}, _trials {TRIALS_SCHEMA}")
        )

    def _passes(self) -> KMeansPasses:
        return KMeansPasses(
            self.ks, self.starts, self.candidates, self.max_shift, self.max_reassigned
        )

    def _pass_numbers(self) -> Iterator[int]:
        yield from range(SAMPLING_PASSES + 1 + self.max_iterations)
        raise ConvergenceError(
            f"k-means had not settled after {self.max_iterations} iterations"
        )

    def _point_and_key(self) -> tuple[Column, Column]:
        return F.array(*self.features).cast("array<double>").alias("point"), F.xxhash64(
            self.key
        ).alias("key")

    def _totals(self, stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("members", "newcomers", "inertia")]
        vector_sum = F.expr(
            f"array({', '.join(f'sum(total[{axis}])' for axis in range(len(self.features)))}) AS total"
        )
        totals_df = stats_df.groupBy(*by, "trial", "slot").agg(
            *sums, vector_sum, F.expr("max(struct(score, point)) AS best")
        )
        return totals_df.selectExpr("* EXCEPT (best)", "best.*")


def assign_clusters_per_model(
    df: DataFrame, features: Sequence[str], models: Sequence[KMeansModel]
) -> DataFrame:
    """Return one row per point and model, with the model's ``k`` and ``seed`` and the assigned ``cluster``."""
    model_structs = (
        f"struct({m.k} AS k, {m.seed} AS seed, {centres_sql(m.centres)} AS centres)"
        for m in models
    )
    exploded_df = df.selectExpr("*", f"inline(array({', '.join(model_structs)}))")
    return assign_nearest_centre_from_column(
        exploded_df, features, "centres", max(model.k for model in models)
    ).drop("centres")


def compute_agreement_scores(
    df: DataFrame, features: Sequence[str], models: Sequence[KMeansModel]
) -> list[float]:
    """Return each model's adjusted Rand index against the first: 1 if the clusterings match, about 0 if unrelated."""
    baseline_df = assign_clusters_per_model(df, features, models[:1]).select(
        *features, F.col("cluster").alias("baseline")
    )
    contingency_tables = {(model.k, model.seed): {} for model in models}
    counts_df = (
        assign_clusters_per_model(baseline_df, features, models)
        .groupBy("k", "seed", "cluster", "baseline")
        .count()
    )
    for k, seed, cluster, baseline, count in counts_df.collect():
        contingency_tables[k, seed][cluster, baseline] = count
    return [
        adjusted_rand_index(contingency_tables[model.k, model.seed]) for model in models
    ]


def adjusted_rand_index(contingency: Mapping[tuple[int, int], int]) -> float:
    """Compute the adjusted Rand index of two clusterings from their contingency table of point counts."""
    marginals = Counter(), Counter()
    for (label_a, label_b), count in contingency.items():
        marginals[0][label_a] += count
        marginals[1][label_b] += count
    pairs_both, pairs_a, pairs_b = (
        sum(math.comb(n, 2) for n in counts.values())
        for counts in (contingency, *marginals)
    )
    if pairs_both == pairs_a == pairs_b:
        return 1.0
    expected_pairs = pairs_a * pairs_b / math.comb(sum(contingency.values()), 2)
    return (pairs_both - expected_pairs) / ((pairs_a + pairs_b) / 2 - expected_pairs)
