"""Test the distributed operators against brute-force implementations on small random inputs."""

import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor

from tests.build import at, make_df, quarter_hour_range, collect_sorted
from wattline.market import STEP
from wattline.operators.blocks import (
    BLOCK_COLUMN,
    PREVIOUS_COLUMN,
    filter_consecutive_pairs,
    with_neighbours,
)
from wattline.operators.gaps import find_gaps
from wattline.operators.huber import NotConvergedError, fit_huber_regression
from wattline.operators.latest import latest, anti_join
from wattline.operators.lookup import LookupTable
from wattline.operators.quantiles import exact_quantiles
from wattline.operators.ranking import deterministic_sample, top_n_per_group, with_rank
from wattline.operators.runs import find_consecutive_runs

SERIES_SCHEMA = "key int, time timestamp_ntz, value double"


def make_irregular_timestamps(
    seed: int, keep_fraction: float, count: int = 3_000
) -> list:
    """Return sorted timestamps spanning several time blocks, with gaps and off-grid values."""
    rng = random.Random(seed)
    grid = quarter_hour_range("1969-12-20", count)
    off_grid = [
        ts + timedelta(seconds=rng.choice((1, 420))) for ts in rng.sample(grid, 60)
    ]
    return sorted({*(ts for ts in grid if rng.random() < keep_fraction), *off_grid})


def test_latest_orders_by_version_then_value_with_nulls_last(spark):
    rows = [(1, 1, 9.0, "z"), (1, 2, None, "z"), (1, 2, 3.0, None), (1, 2, 3.0, "a")]
    rows += [(2, 1, None, None)] * 2 + [(None, 1, 1.0, "n")]
    versions = make_df(spark, "key int, version int, value double, note string", rows)
    assert collect_sorted(latest(versions, ["key"], ["version", "value"])) == [
        (None, 1, 1.0, "n"),
        (1, 2, 3.0, "a"),
        (2, 1, None, None),
    ]


def test_anti_join_preserves_duplicates_and_column_order(spark):
    left_df = make_df(spark, "note string, key int", [("a", 1), ("b", 2), ("b", 2)])
    right_df = make_df(spark, "key int", [(1,), (1,)])
    assert collect_sorted(anti_join(left_df, right_df, ["key"])) == [("b", 2), ("b", 2)]


@pytest.mark.parametrize("fits", [True, False])
def test_salted_and_broadcast_lookups_return_same_rows(
    spark, request, monkeypatch, fits
):
    monkeypatch.setattr("wattline.operators.lookup.ROWS_PER_SALT", 10)
    if not fits:
        request.getfixturevalue("without_broadcasts")
    df = make_df(
        spark, "key int, n int", [(1, n) for n in range(50)] + [(2, 0), (None, 0)]
    )
    df = df.repartition(7, "n")
    lookup_df = make_df(spark, "key int, name string", [(1, "hot"), (3, "unused")])
    lookup = LookupTable(lookup_df, ["key"])
    matched = [(1, n, "hot") for n in range(50)]
    assert collect_sorted(lookup.join_to(df, "inner")) == matched
    assert collect_sorted(lookup.join_to(df)) == [
        (None, 0, None),
        *matched,
        (2, 0, None),
    ]


def test_gaps_match_sorted_scan(spark):
    series = {
        key: make_irregular_timestamps(key, fraction)
        for key, fraction in enumerate((1.0, 0.97, 0.5, 0.01))
    }
    series[8] = [at("2019-01-01"), at("2025-01-01"), at("2025-01-01 00:15:00.000001")]
    series[9] = [at("2020-01-01")]
    rows = [
        (key, ts, 0.0) for key, timestamps in series.items() for ts in timestamps * 2
    ]
    gaps = find_gaps(
        make_df(spark, SERIES_SCHEMA, [*rows, (9, None, 0.0)]), ["key"], "time"
    )
    assert collect_sorted(gaps) == [
        (key, a, b)
        for key, timestamps in series.items()
        for a, b in pairwise(timestamps)
        if b - a > STEP
    ]


def test_consecutive_pairs_span_full_single_row_and_empty_blocks(spark):
    rng = random.Random(1)
    numbers = sorted({*rng.sample(range(200), 120), 305, 900, 901})
    values = {n: rng.randrange(3) for n in numbers}
    df = make_df(
        spark, "key int, n int, value int", [(1, *pair) for pair in values.items()]
    )
    value_changed = col("value") != col(PREVIOUS_COLUMN)["value"]
    pairs = filter_consecutive_pairs(
        df.withColumn(BLOCK_COLUMN, floor(col("n") / 10)), ["key"], "n", value_changed
    )
    expected = [(a, b) for a, b in pairwise(numbers) if values[a] != values[b]]
    assert collect_sorted(pairs, f"{PREVIOUS_COLUMN}.n", "n") == expected


def test_neighbours_are_exactly_one_step_away(spark):
    values = {ts: float(n) for n, ts in enumerate(make_irregular_timestamps(2, 0.9))}
    df = make_df(spark, SERIES_SCHEMA, [(1, *pair) for pair in values.items()])
    neighbours_df = with_neighbours(df, ["key"], "time", col("value"))
    expected = [(t, values.get(t - STEP), values.get(t + STEP)) for t in values]
    assert collect_sorted(neighbours_df, "time", "before", "after") == expected


def test_consecutive_runs_match_sorted_scan_across_blocks(spark):
    rng = random.Random(3)
    series = {
        1: {
            t: rng.choice((-2.0, -1.0, -1.0, -1.0, 0.0, None))
            for t in make_irregular_timestamps(3, 0.95)
        },
        2: dict.fromkeys(quarter_hour_range("2024-01-01", 2_500), -1.0),
        3: {
            t: 1.0 if n % 900 == 0 else -3.0
            for n, t in enumerate(quarter_hour_range("2024-01-04", 3_000))
        },
    }
    expected_runs = []
    for key, values in series.items():
        previous_ts = None
        for ts, value in values.items():
            if value is not None and value < 0:
                if previous_ts != ts - STEP:
                    expected_runs.append((key, ts, []))
                expected_runs[-1][2].append(value)
            previous_ts = ts if value is not None and value < 0 else None
    rows = [(key, *pair) for key, values in series.items() for pair in values.items()]
    value_col = col("value")
    actual = find_consecutive_runs(
        make_df(spark, SERIES_SCHEMA, rows), ["key"], "time", value_col < 0, value_col
    )
    assert collect_sorted(actual) == [
        (key, start, start + len(run) * STEP, len(run), min(run), sum(run))
        for key, start, run in expected_runs
    ]


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {
        1: rng.normal(0, 80, 999).round(),
        2: np.array([7.5]),
        3: np.array([-1e9, 1e-9]),
        4: np.repeat([3.0, 3.01], [500, 3]),
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = make_df(spark, "key int, value double", [*rows, (5, None)])
    counts = df.groupBy("key", "value").count()
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    actual = collect_sorted(
        exact_quantiles(counts, ["key"], "value", "count", probabilities)
    )
    expected = [
        (key, *np.quantile(values, [*probabilities.values()]))
        for key, values in groups.items()
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_rank_and_top_n_per_group(spark):
    rows = [(1, 5.0), (1, 5.0), (1, 2.0), (1, None), (2, 1.0)]
    scores = make_df(spark, "key int, score double", rows)
    assert collect_sorted(
        with_rank(scores, ["key"], "score", "rank"), "key", "rank"
    ) == [
        (1, None),
        (1, 1),
        (1, 1),
        (1, 3),
        (2, 1),
    ]
    top_scores = top_n_per_group(scores, ["key"], [desc("score")], 2, "place")
    assert collect_sorted(top_scores) == [(1, 5.0, 1), (1, 5.0, 2), (2, 1.0, 1)]


def test_sample_is_uniform_and_independent_of_order_and_partitioning(spark):
    population = spark.range(40_000)
    sample = collect_sorted(deterministic_sample(population, ["id"], 8_000, seed=42))
    repartitioned = population.orderBy(desc("id")).repartition(5)
    assert sample == collect_sorted(
        deterministic_sample(repartitioned, ["id"], 8_000, seed=42)
    )
    assert sample != collect_sorted(
        deterministic_sample(population, ["id"], 8_000, seed=43)
    )
    assert len(set(sample)) == 8_000
    decile_shares = np.bincount([row_id // 4_000 for (row_id,) in sample]) / 8_000
    assert np.abs(decile_shares - 0.1).max() < 0.015


def huber_loss(residuals, threshold=20):
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= threshold,
        abs_error**2 / 2,
        threshold * (abs_error - threshold / 2),
    ).mean()


def min_huber_loss(x, y):
    """Find the minimum Huber loss by nested ternary search, which only assumes convexity."""

    def ternary_search(objective, low, high):
        for _ in range(70):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    def min_loss_for_slope(slope):
        residuals = y - slope * (x - x.mean())
        return ternary_search(
            lambda intercept: huber_loss(residuals - intercept),
            residuals.min(),
            residuals.max(),
        )

    return ternary_search(min_loss_for_slope, -1e4, 1e4)


def test_huber_regression_converges_to_minimum_loss(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(-500, 3_000, 300)
    groups = {
        "spiky": (
            x,
            30 + 0.05 * x + rng.normal(0, 8, 300) + 2_000 * (rng.random(300) < 0.05),
        ),
        "all beyond the threshold": (x[:25], rng.normal(0, 5_000, 25)),
        "far from zero": (1e9 + x, 0.1 * x + 10 * rng.standard_cauchy(300)),
        "one far x": (np.append(x[:40], 1e6), np.append(0.1 * x[:40], -500)),
        "exact": (np.array([1.0, 2.0]), np.array([5.0, -300.0])),
    }
    rows = [
        (name, *point)
        for name, xy in groups.items()
        for point in np.transpose(xy).tolist()
    ]
    rows += [("one x", 1.0, 2.0), ("one x", 1.0, 3.0), ("one x", 2.0, None)]
    points = make_df(spark, "name string, a double, b double", rows)
    fits = {
        fit.name: fit
        for fit in fit_huber_regression(points, ["name"], "a", "b", 20.0).collect()
    }
    assert fits.keys() == groups.keys()
    for name, (a, b) in groups.items():
        fit = fits[name]
        loss = huber_loss(b - fit.intercept - fit.slope * a)
        assert fit.points == len(a)
        assert fit.mean_loss == pytest.approx(loss, rel=1e-6, abs=1e-9)
        assert loss <= min_huber_loss(a, b) * 1.001 + 1e-6
        assert fit.iterations < 30


def test_huber_regression_raises_when_not_converged(spark):
    rows = [("a", float(x), 3.0 * x + (5_000 if x > 45 else 0)) for x in range(50)]
    points = make_df(spark, "name string, a double, b double", rows)
    with pytest.raises(NotConvergedError):
        fit_huber_regression(
            points, ["name"], "a", "b", 1.0, tolerance=1e-12, max_iterations=1
        )
