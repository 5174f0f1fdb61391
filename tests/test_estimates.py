"""Tests that approximate and sampled queries stay within their error bounds."""

import numpy as np
import pytest

from tests.compare import run_duckdb_sql
from wattline.analysis.prices import YEARLY_QUANTILES
from wattline.analysis.queries import approx_price_quantiles, share_price_sample
from wattline.quality.queries import approx_series_coverage
from wattline.registry import get_plain_sql


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward) -> str:
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


def test_price_quantiles_are_observed_prices_within_rank_error(spark, folder):
    estimates = (
        approx_price_quantiles(spark, folder)
        .toPandas()
        .set_index(["region_id", "year"])
    )
    groups = (
        run_duckdb_sql(folder, get_plain_sql("stg_prices"))
        .to_pandas()
        .groupby(["region_id", "year"])
    )
    assert len(estimates) == len(groups)
    for key, group in groups:
        prices = np.sort(group.price_eur_mwh)
        count = len(group)
        assert estimates.price_count[key] == count
        for name, quantile in YEARLY_QUANTILES.items():
            ranks = 1 + np.flatnonzero(prices == estimates[name][key])
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1


def test_coverage_estimates_are_within_five_percent(spark, folder):
    estimates = (
        approx_series_coverage(spark, folder)
        .toPandas()
        .set_index(["energy_type", "year"])
    )
    generation_pdf = run_duckdb_sql(folder, "FROM electricity_generation").to_pandas()
    groups = generation_pdf.groupby(
        ["energy_type", generation_pdf.timestamp_utc.dt.year]
    )
    assert len(estimates) == len(groups)
    columns_by_metric = {
        "distinct_readings": ["region_id", "timestamp_utc"],
        "distinct_timestamps": ["timestamp_utc"],
    }
    for key, group in groups:
        assert estimates.total_records[key] == len(group)
        for metric, columns in columns_by_metric.items():
            exact_count = len(group.drop_duplicates(columns))
            assert abs(estimates[metric][key] - exact_count) <= max(
                2, 0.05 * exact_count
            )
            assert 1 <= estimates[metric][key] <= len(group)


def test_scatter_sample_matches_population_distribution(spark, folder):
    sample_pdf = share_price_sample(spark, folder).toPandas()
    market_pdf = run_duckdb_sql(folder, get_plain_sql("market_frame")).to_pandas()
    market_pdf["surplus_label"] = np.where(
        market_pdf.is_surplus, "Surplus", "No surplus"
    )
    population_pdf = market_pdf[sample_pdf.columns].dropna()
    assert len(sample_pdf.drop_duplicates().merge(population_pdf)) == len(sample_pdf)
    assert len(sample_pdf) == min(8_000, len(population_pdf))
    for get_strata in (
        lambda pdf: pdf.region_id,
        lambda pdf: pdf.start_utc.dt.year,
        lambda pdf: pdf.surplus_label,
    ):
        sample_shares = get_strata(sample_pdf).value_counts(normalize=True)
        population_shares = get_strata(population_pdf).value_counts(normalize=True)
        assert sample_shares.sub(population_shares, fill_value=0).abs().max() <= 0.03
