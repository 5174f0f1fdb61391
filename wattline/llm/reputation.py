"""Empirical-Bayes rates of bad outcomes for a hierarchy of keys, such as suffix, domain and host.

This is a beta-binomial model in which each key's rate is distributed around its parent's. The
prior strength is estimated per level from all data. Keys with few observations are shrunk towards
their siblings' rate, while keys with many stay close to their own observed rate.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, when

from wattline.operators.lookup import LookupTable
from wattline.session import checkpointed

# Prior strength is the prior's effective sample size.
_WEAKEST = 1.0
_UNKNOWN_STRENGTH = 10.0
_STRONGEST = 1_000.0


def compute_posteriors(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the posterior ``alpha`` and ``beta`` to leaf-level ``trials`` and ``bad`` counts.

    ``levels`` lists the non-null key columns from the top down. A key's prior comes from its
    siblings and the levels above, never from its own outcomes. Each sibling's contribution is
    capped by the prior strength, so one large bad host can't dominate the other hosts' priors.
    """
    keys = ["root", *levels]
    trials, bad = col("trials"), col("bad")
    level_dfs = [checkpointed(counts.withColumn("root", lit(0)))]
    strengths = []
    for depth in range(len(levels), 0, -1):
        strengths.insert(0, estimate_prior_strength(level_dfs[0], keys[:depth]))
        weight = _weight(strengths[0])
        weighted_sums = (
            F.sum(weight * trials).alias("trials"),
            F.sum(weight * bad).alias("bad"),
        )
        level_dfs.insert(
            0, checkpointed(level_dfs[0].groupBy(keys[:depth]).agg(*weighted_sums))
        )

    posteriors = level_dfs[0].withColumns({"alpha": 1 + bad, "beta": 1 + trials - bad})
    for depth, (level_df, strength) in enumerate(zip(level_dfs[1:], strengths), 1):
        parents = LookupTable(
            posteriors.select(*keys[:depth], "alpha", "beta"), keys[:depth]
        )
        weight = _weight(strength)
        parent_strength = col("alpha") + col("beta") - weight * trials
        prior_mean = (col("alpha") - weight * bad) / parent_strength
        # Uncertainty in the parent's rate widens the prior; this matches the total variance.
        prior_strength = strength * parent_strength / (strength + parent_strength + 1)
        posteriors = parents.join_to(level_df).withColumns(
            {
                "alpha": prior_strength * prior_mean + bad,
                "beta": prior_strength * (1 - prior_mean) + trials - bad,
            }
        )
    return posteriors.select(*counts.columns, "alpha", "beta")


def estimate_prior_strength(children: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta prior's strength from sibling overdispersion by the method of moments.

    Children are weighted following Kleinman (1973), so that a large one doesn't dominate.
    """
    trials = col("trials")
    trial_weight = _weight(_UNKNOWN_STRENGTH)
    weight = trial_weight * trials
    rate = col("bad") / trials
    total_weight = F.sum(weight)
    mean = F.sum(weight * rate) / total_weight
    observed_sum_sq = F.sum(weight * rate * rate) - total_weight * mean * mean
    binomial_sum_sq = (
        mean
        * (1 - mean)
        * (F.sum(trial_weight) - F.sum(trial_weight * weight) / total_weight)
    )
    max_sum_sq = (
        mean * (1 - mean) * (total_weight - F.sum(weight * weight) / total_weight)
    )
    excess, max_excess = (
        children.filter(trials > 0)
        .groupBy(*parent_keys)
        .agg(
            (observed_sum_sq - binomial_sum_sq).alias("excess"),
            (max_sum_sq - binomial_sum_sq).alias("possible"),
        )
        .agg(F.sum("excess"), F.sum("possible"))
        .first()
    )
    if max_excess is None or max_excess < 1e-6:
        return _UNKNOWN_STRENGTH
    return (
        min(max(max_excess / excess - 1, _WEAKEST), _STRONGEST)
        if excess > 0
        else _STRONGEST
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's one-sided lower credible bound, using Paulson's approximation.

    The approximation breaks down for shape parameters near zero, where it underestimates the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    margin = (1 - a) ** 2 - z * z * a
    cube_root = margin / ((1 - a) * (1 - b) + z * sqrt(margin * b + (1 - b) ** 2 * a))
    odds = alpha / beta * cube_root**3
    return when((a < 1) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _weight(strength: float) -> Column:
    """Return the weight of each child outcome in its parent's counts, discounted for correlation."""
    return (strength + 1) / (strength + greatest("trials", lit(1)))
