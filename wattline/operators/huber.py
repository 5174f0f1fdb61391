"""Robust linear regression per group, fitted for all groups in parallel.

The Huber loss is quadratic for residuals up to a threshold and linear beyond it. Each iteration
is one aggregation over the points, so it scales to any size and number of groups. A group stops
iterating once its loss is provably close to the minimum. During fitting, a line is parameterized
by its ``slope`` and its ``level`` at the group's mean x, which keeps the sums well conditioned.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    lit,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from wattline.functions.columns import holds, make_struct
from wattline.functions.numeric import or_zero
from wattline.operators.lookup import fits_broadcast
from wattline.session import checkpointed

# Weight of the outliers in the Hessian approximation. 1 gives iteratively reweighted least
# squares, which always descends; near 0 gives Newton's method, which converges quickly. Each
# iteration evaluates all factors and keeps the step with the lowest loss.
_DAMPING_FACTORS = (1.0, 0.2, 0.02, 0.001)
_NEGLIGIBLE_MEAN_LOSS = 5e-7
_GROUP_STATS_COLUMNS = ["points", "centre", "x_min", "x_max"]


class NotConvergedError(ArithmeticError):
    """Raised when some fits are not provably within the tolerance of the minimum loss."""


def _loss_aggregates(threshold: float) -> list[Column]:
    """Build aggregates for the loss and its derivatives from ``error`` and the centred x, ``z``."""
    error, z = col("error"), col("z")
    is_inlier = F.abs(error) <= threshold
    clipped_error = when(is_inlier, error).otherwise(signum(error) * threshold)
    inlier_weight = when(is_inlier, 1.0).otherwise(0.0)
    outlier_weight = when(is_inlier, 0.0).otherwise(threshold / F.abs(error))
    powers = (lit(1.0), z, z * z)
    return [
        F.sum(clipped_error * (error - clipped_error / 2)).alias("loss"),
        F.sum(clipped_error * clipped_error).alias("pull_squares"),
        *(
            F.sum(clipped_error * power).alias(f"pull_{k}")
            for k, power in enumerate(powers[:2])
        ),
        *(
            F.sum(inlier_weight * power).alias(f"inner_{k}")
            for k, power in enumerate(powers)
        ),
        *(
            F.sum(outlier_weight * power).alias(f"outer_{k}")
            for k, power in enumerate(powers)
        ),
    ]


def _step(damping: Column) -> Column:
    """Solve the damped normal equations for the update to ``level`` and ``slope``."""
    h0, h1, h2 = (col(f"inner_{k}") + damping * col(f"outer_{k}") for k in range(3))
    g0 = col("pull_0")
    g1 = col("pull_1")
    determinant = h0 * h2 - h1 * h1
    return make_struct(
        level=try_divide(h2 * g0 - h1 * g1, determinant),
        slope=try_divide(h0 * g1 - h1 * g0, determinant),
    )


def _loss_lower_bound(step: Column, threshold: float) -> Column:
    """Return a lower bound on the minimum loss, using weak duality.

    The weighted residuals after the reweighted least-squares ``step`` are orthogonal to both 1
    and x. Scaled to within the threshold, they are feasible for the dual problem, whose objective
    at that point can be bounded from the existing aggregates.
    """
    endpoints = (col(name) - col("centre") for name in ("x_min", "x_max"))
    max_change = greatest(
        *(F.abs(step["level"] + step["slope"] * z) for z in endpoints)
    )
    scale = threshold / (threshold + max_change)
    gain = F.abs(step["level"] * col("pull_0") + step["slope"] * col("pull_1"))
    norm = scale * (sqrt("pull_squares") + sqrt(gain))
    dual = scale * (col("loss") + col("pull_squares") / 2 - gain) - norm * norm / 2
    return greatest(dual, lit(0.0))


def _initialize_least_squares(points: DataFrame, keys: list[str]) -> DataFrame:
    """Initialize ``candidates`` to each group's least-squares fit; drop groups with constant x."""
    ols_fit = make_struct(
        level=avg("y"), slope=try_divide(covar_pop("x", "y"), var_pop("x"))
    )
    groups = points.groupBy(keys).agg(
        count("*").alias("points"),
        avg("x").alias("centre"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        array_repeat(ols_fit, len(_DAMPING_FACTORS)).alias("candidates"),
    )
    return groups.filter(col("x_min") < col("x_max"))


def _select_best_fits(
    points: DataFrame, candidates: DataFrame, keys: list[str], aggregates: list[Column]
) -> DataFrame:
    """Return each group's lowest-loss candidate, along with its ``_loss_aggregates``."""
    scored = (
        points.join(candidates, keys)
        .withColumn("z", col("x") - col("centre"))
        .withColumn("error", col("y") - col("level") - col("slope") * col("z"))
        .groupBy(*candidates.columns)
        .agg(*aggregates)
    )
    other_cols = (name for name in scored.columns if name not in (*keys, "loss"))
    best_fit = F.min(struct("loss", *other_cols))
    return scored.groupBy(keys).agg(best_fit.alias("best")).select(*keys, "best.*")


def _check_convergence(threshold: float, tolerance: float) -> dict[str, Column]:
    """Build the ``is_close`` flag and next ``candidates`` from a fit's aggregates and ``steps``."""
    lower_bound = _loss_lower_bound(col("steps")[0], threshold)
    allowed_gap = greatest(
        tolerance * lower_bound, _NEGLIGIBLE_MEAN_LOSS * col("points")
    )

    def apply_step(step: Column) -> Column:
        return make_struct(
            **{name: col(name) + or_zero(step[name]) for name in ("level", "slope")}
        )

    return {
        "is_close": holds(col("loss") <= lower_bound + allowed_gap),
        "candidates": transform("steps", apply_step),
    }


def fit_huber_regression(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    threshold: float,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> DataFrame:
    """Fit ``y = intercept + slope * x`` for each group with at least two distinct ``x`` values.

    Returns the keys, ``points``, ``intercept``, ``slope``, ``mean_loss`` and ``iterations``. The
    loss is within the relative ``tolerance`` of the minimum. Raises ``NotConvergedError`` if this
    cannot be verified for every group within ``max_iterations``.
    """
    keys = list(keys)
    aggregates = _loss_aggregates(threshold)
    convergence_cols = _check_convergence(threshold, tolerance)
    steps = transform(lit(list(_DAMPING_FACTORS)), _step)
    points = checkpointed(
        df.select(*keys, col(x).alias("x"), col(y).alias("y")).dropna(subset=["x", "y"])
    )
    active_groups = checkpointed(_initialize_least_squares(points, keys))
    # The set of active groups only shrinks, so one size check covers all iterations.
    can_broadcast = fits_broadcast(active_groups)

    converged_fits = []
    for iteration in range(1, max_iterations + 1):
        candidates = active_groups.select(
            *keys, *_GROUP_STATS_COLUMNS, inline(array_distinct("candidates"))
        )
        best_fits = _select_best_fits(
            points,
            broadcast(candidates) if can_broadcast else candidates,
            keys,
            aggregates,
        )
        fits_with_steps = best_fits.withColumns(
            {"steps": steps, "iterations": lit(iteration)}
        )
        state = checkpointed(fits_with_steps.withColumns(convergence_cols))
        converged_fits.append(state.filter("is_close"))
        active_groups = state.filter(~col("is_close"))
        if active_groups.isEmpty():
            break
    else:
        raise NotConvergedError(
            f"{active_groups.count()} groups need over {iteration} iterations"
        )

    return reduce(DataFrame.unionByName, converged_fits).select(
        *keys,
        "points",
        (col("level") - col("slope") * col("centre")).alias("intercept"),
        "slope",
        (col("loss") / col("points")).alias("mean_loss"),
        "iterations",
    )
