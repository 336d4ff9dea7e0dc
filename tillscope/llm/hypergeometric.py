"""Hypergeometric sampling as a column expression, with a cost independent of the population size.

Based on Stadlober, "The ratio of uniforms approach for generating discrete random variates" (1990).
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.functions.numeric import uniform_hash
from tillscope.llm.expressions import let

# The width of the hat function is a multiple of the standard deviation plus a constant margin.
_HAT_SCALE = 2 * math.sqrt(2 / math.e)
_HAT_MARGIN = 3 - 2 * math.sqrt(3 / math.e)
# The acceptance rate exceeds 20%, so fewer than one sample in a billion hits this limit and falls back to the mode.
_MAX_PROPOSALS = 100
# At or above this value, Stirling's series approximates log(n!) to nine decimal places.
_STIRLING_THRESHOLD = 16


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement from ``population`` items.

    ``successes`` is the number of successes in the population. The result is deterministic for the same arguments,
    and different keys give independent samples.
    """
    return let(
        F.array(population, successes, draws, key),
        lambda args: _rejection_sample(*(args[i] for i in range(4))),
    )


def _rejection_sample(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    lower_bound = F.greatest(F.lit(0), draws - (population - successes))
    upper_bound = F.least(draws, successes)
    success_prob = successes / population
    variance = (
        draws
        * success_prob
        * (1 - success_prob)
        * (population - draws)
        / (population - 1)
    )
    hat_width = _HAT_SCALE * F.sqrt(variance + 0.5) + _HAT_MARGIN
    mode = F.floor((draws + 1) / (population + 2) * (successes + 1))

    def neg_log_weight(k: Column) -> Column:
        cell_counts = F.array(
            k, successes - k, draws - k, population - successes - draws + k
        )
        return F.aggregate(
            cell_counts, F.lit(0.0), lambda acc, count: acc + _log_factorial(count)
        )

    def keep_first_accepted(acc: Column, attempt: Column) -> Column:
        u = 1 - uniform_hash(key, attempt)
        v = uniform_hash(key, -attempt) - 0.5

        def accept_or_null(k: Column) -> Column:
            is_accepted = 2 * F.log(u) <= neg_log_weight(mode) - neg_log_weight(k)
            return F.when(k.between(lower_bound, upper_bound), F.when(is_accepted, k))

        return F.coalesce(
            acc,
            let(
                F.floor(draws * success_prob + 0.5 + hat_width * v / u), accept_or_null
            ),
        )

    sample = F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PROPOSALS)),
        F.lit(None).cast("long"),
        keep_first_accepted,
    )
    return F.when(lower_bound < upper_bound, F.coalesce(sample, mode)).otherwise(
        lower_bound
    )


def _log_factorial(n: Column) -> Column:
    lookup_table = F.lit([math.lgamma(i + 1) for i in range(_STIRLING_THRESHOLD)])
    corrections = math.log(2 * math.pi) / 2 + 1 / (12 * n) - 1 / (360 * F.pow(n, 3))
    stirling = (n + 0.5) * F.log(n) - n + corrections
    return F.when(n < _STIRLING_THRESHOLD, lookup_table[n.cast("int")]).otherwise(
        stirling
    )
