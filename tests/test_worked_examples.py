"""Test reports, analyses and quality checks on small synthetic inputs against hand-computed results.

Each expected table has a header of selected columns followed by all expected rows. ``-`` means
null, floats have six significant digits, and timestamps are formatted as HH:MM.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from tests.build import (
    at,
    consumption,
    make_export_rows,
    make_df,
    generation,
    price,
    quarter_hour_range,
    reading,
    write_delivery,
)
from wattline.analysis.transition import coal_phase_out, yearly_peaks
from wattline.market import Period
from wattline.registry import get_all_queries
from wattline.sources.schemas import RAW_GENERATION
from wattline.warehouse.staging import stage_generation


def lignite(moment, value, category="fossil", **others):
    return generation(moment, value, "lignite", category, **others)


# Four hours around a year boundary: UTC timestamp, wind, lignite, load, residual load and price.
NEW_YEAR_HOURS = [
    ("2023-12-31 09:00", 150.0, 50.0, 100.0, -20.0, -120.0),
    ("2023-12-31 17:00", 20.0, 60.0, 100.0, 80.0, 320.0),
    ("2024-01-01 09:00", 90.0, None, 60.0, -30.0, 10.0),
    ("2024-01-02 09:00", 10.0, 30.0, 80.0, 70.0, 50.0),
]
NEW_YEAR_INPUT = {
    "electricity_generation": [
        row
        for ts, wind, coal, *_ in NEW_YEAR_HOURS
        for row in (generation(ts, wind), lignite(ts, coal))
    ],
    "grid_consumption": [
        consumption(ts, load, residual) for ts, *_, load, residual, _ in NEW_YEAR_HOURS
    ],
    "electricity_prices": [price(ts, value) for ts, *_, value in NEW_YEAR_HOURS],
    "policy_events": [(1, date(2024, 1, 1), "Made-up event")],
}
NEW_YEAR_EXPECTED = {
    "rpt_daily_summary": """
        date week total_generation_mwh deficit_hours surplus_pct avg_supply_ratio avg_price_eur_mwh
        2023-12-31 53 280 23 4.17 1.4 100
        2024-01-01  0  90 23 4.17 1.5  10
        2024-01-02  0  40 24 0    0.5  50""",
    "rpt_hourly_summary": """
        date hour_berlin day_of_week_num supply_status renewable_status price_tier
        2023-12-31 10 1 abundant covered negative
        2023-12-31 18 1 deficit  ample   very_high
        2024-01-01 10 2 abundant covered low
        2024-01-02 10 3 deficit  ample   medium""",
    "rpt_daily_residual_load": """
        date balance_gap_mwh renewable_share_pct renewable_sufficient_hours is_green_sufficient
        2023-12-31  80  40 1 0
        2024-01-01  30  50 1 0
        2024-01-02 -40 -50 0 0""",
    "rpt_energy_mix_daily": """
        date energy_type data_points total_revenue_eur share_pct_display energy_category_priority
        2023-12-31 lignite      2  13200  55   3
        2023-12-31 wind_onshore 2 -11600  85   1
        2024-01-01 wind_onshore 1    900 150   1
        2024-01-02 lignite      1   1500  37.5 3
        2024-01-02 wind_onshore 1    500  12.5 1""",
    "rpt_green_energy_kpi": """
        metric_type total_days avg_renewable_share_pct avg_balance_gap_mwh days_in_period
        FULL_PERIOD 3 13.33 23.33 -
        LATEST_YEAR - -     -     2""",
    "rpt_greenest_day_detail": """
        date hour energy_type generation_mwh surplus_mwh green_flag day_green_hours day_green_pct
        2024-01-01 10 wind_onshore 90 30 Green 0.25 100""",
    "rpt_hourly_distribution": """
        hour green_sufficient_pct avg_residual_load_mwh price_diff_non_green_vs_green total_days
        10 66.67  6.67 105 3
        18  0    80    -   1""",
    "rpt_monthly_surplus_distribution": """
        year_month month_name surplus_pct price_diff_surplus_vs_non surplus_days_pct
        2023-12 December 50 -440 100
        2024-01 January  50  -40  50""",
    "rpt_negative_price_analysis": """
        date negative_price_pct surplus_low_price_hours avg_negative_price stddev_daily_price
        2023-12-31 4.17 1 -120 311.127
        2024-01-01 0    0 -    -
        2024-01-02 0    0 -    -""",
    "rpt_price_analysis": """
        date hour_berlin daily_price_rank_high daily_price_rank_low price_vs_monthly_avg price_tier
        2023-12-31 10 2 1 -220 negative
        2023-12-31 18 1 2  220 very_high
        2024-01-01 10 1 1  -20 very_low
        2024-01-02 10 1 1   20 medium""",
    "rpt_price_correlation": """
        date renewable_share_above_demand price_diff_pct_surplus_vs_deficit extreme_high_price_hours
        2023-12-31 0.5 -137.5 1
        2024-01-01 1   -      0
        2024-01-02 0   -      0""",
    "rpt_price_distribution": """
        date hour surplus_flag green_flag renewable_share_pct
        2023-12-31 10 Surplus     Green     200
        2023-12-31 18 Non-Surplus Non-Green  80
        2024-01-01 10 Surplus     Green     150
        2024-01-02 10 Non-Surplus Non-Green  50""",
    "rpt_renewable_trend": """
        date renewable_share_7day_avg_pct monthly_renewable_avg_pct daily_change_pct
        2023-12-31 60.71 60.71 -
        2024-01-01 80.36 62.5  39.29
        2024-01-02 61.9  62.5  -75""",
    "rpt_residual_load_analysis": """
        period total_days avg_renewable_share_pct min_residual_ratio stddev_price_eur_mwh
        2023    1 40 0.4  -
        2023-12 1 40 -    -
        2024    2  0 -0.5 28.28
        2024-01 2  0 -    -""",
    "rpt_residual_load_summary": """
        total_days avg_green_hours_per_day avg_green_hours_per_day_v2 days_with_green_pct
        3 0.17 12 66.67""",
    "rpt_surplus_temporal_pattern": """
        month_num hour_berlin surplus_rate_pct price_diff_pct negative_price_rate_in_surplus_pct
         1 10  50 -80 0
        12 10 100   0 100
        12 18   0   0 -""",
    "rpt_top_greenest_days": """
        green_rank day_name green_sufficient_hours green_sufficient_pct avg_renewable_share_pct
        1 Sunday  0.25  50  40
        2 Monday  0.25 100  50
        3 Tuesday 0      0 -50""",
    "rpt_energy_production_stacked: energy_type = 'wind_onshore'": """
        granularity date month month_short total_generation_mwh avg_grid_load_mwh
        DAILY   2023-12-31   12 Dec  170 100
        DAILY   2024-01-01    1 Jan   90  60
        DAILY   2024-01-02    1 Jan   10  80
        MONTHLY 2023-12-31   12 Dec  170 100
        MONTHLY 2024-01-31    1 Jan  100  70
        YEARLY  2023-12-31 2023 2023 170 100
        YEARLY  2024-12-31 2024 2024 100  70""",
    "monthly_mix_tracker": """
        month_start energy_type share_pct capture_price_eur_mwh
        2023-12-01 lignite      39.2857 120
        2023-12-01 wind_onshore 60.7143 -68.2353
        2024-01-01 lignite      23.0769  50
        2024-01-01 wind_onshore 76.9231  14""",
    "region_renewable_benchmark": """
        year renewable_share_pct share_rank growth_points
        2023 60.71 1 0
        2024 76.92 1 16.21""",
    "policy_event_impact": """
        energy_type intervals_before mean_mwh_before mean_price_after generation_change_pct
        lignite      2 55 50 -45.4545
        wind_onshore 2 85 50 -88.2353""",
    "price_volatility_trend": """
        month_start days mean_price stddev_price mean_daily_spread
        2023-12-01 1 100 311.127 440
        2024-01-01 2  30 28.2843   0""",
    "residual_load_trend": """
        month_start load_mwh backup_mwh surplus_mwh peak_residual_mw backup_share_pct
        2023-12-01 200 80 20 320 40
        2024-01-01 140 70 30 280 50""",
    "load_shape_by_year": """
        year hour intervals mean_load_mw relative_load_pct
        2023 10 1 400 100
        2023 18 1 400 100
        2024 10 2 280 100""",
    "renewable_expansion_scenarios: year = 2023": """
        factor green_time_pct covered_load_pct surplus_mwh peak_backup_mw
        1    50 60    20 320
        1.25 50 62.5  50 300
        1.5  50 65    80 280
        2    50 70   140 240
        3    50 80   260 160""",
}

# 15-minute intervals from 10:00 UTC with a spike, a null and a revision arriving ten days late.
MORNING_TIMESTAMPS = quarter_hour_range("2024-06-01 10:00", 17)
MORNING_INPUT = {
    "electricity_generation": [
        *map(lignite, MORNING_TIMESTAMPS, [200.0, 2_000.0, 220.0, None, 240.0]),
        lignite(MORNING_TIMESTAMPS[0], 210.0, category=None, loaded="2024-06-11 10:00"),
    ],
    "grid_consumption": list(
        map(consumption, MORNING_TIMESTAMPS, [100.0] * 4, [-5.0, -10.0, 3.0, -1.0])
    ),
    "electricity_prices": list(
        map(price, MORNING_TIMESTAMPS, [50.0, -10.0, -30.0, 0.0, -5.0, *[10.0] * 12])
    ),
    "lake_readings": [
        reading("lignite", MORNING_TIMESTAMPS[i], v)
        for i, v in {0: 210, 1: 200, 5: 1}.items()
    ],
}
MORNING_EXPECTED = {
    "cheapest_dispatch_windows": """
        start_utc end_utc window_price day_price
        10:15 14:15 4.6875 7.35294""",
    "negative_price_episodes": """
        start_utc end_utc intervals min_price mean_price
        10:15 10:45 2 -30 -20
        11:00 11:15 1  -5  -5""",
    "green_spells": """
        start_utc end_utc surplus_mwh peak_surplus_mw
        10:00 10:30 15 40
        10:45 11:00  1  4""",
    "hourly_balance_energy_units": """
        hour_utc generation_mwh load_mwh residual_load_mwh supply_ratio is_surplus
        10:00 2430 400 -13 6.075 1
        11:00  240 -   -   -     0""",
    "generation_drop_alerts": """
        timestamp_utc previous_mwh generation_mwh drop_pct
        10:30 2000 220 89""",
    "load_generation_preview": """
        unchanged_instants revised_instants added_instants lost_instants
        1 1 1 3""",
    "dq_generation_spikes": """
        timestamp_utc generation_mwh expected_mwh
        10:15 2000 215""",
    "dq_table_volumes": """
        table_name row_count energy_types min_ts max_ts
        electricity_generation 6 1 10:00 11:00
        grid_consumption       4 0 10:00 10:45
        electricity_prices    17 0 10:00 14:00""",
    "dq_null_counts": """
        table_name null_value
        generation  1
        consumption 0
        prices      0""",
    "dq_value_ranges": """
        min_val max_val avg_val
        200 2000 574
        100  100 100
        -30   50 7.35294""",
    "dq_time_gaps": """
        series_name last_before_utc first_after_utc gap_minutes
        lignite 10:30 11:00 30""",
    "dq_series_continuity": """
        total_records unique_timestamps missing_timestamps conflicting_timestamps
        6 5 0 1""",
    "dq_arrival_delays: table_name = 'electricity_generation'": """
        row_count over_7_days over_31_days mean_delay_hours max_delay_hours
        6 1 0 40 240""",
    "dq_catalog_consistency": """
        category row_count generation_mwh finding
        fossil 5 2660 consistent
        -      1  210 missing_category""",
}


def make_csv_download(file_id: int, dataset: str, headers: str, *values: str):
    """Build CSV rows with empty end times for two intervals before the nuclear exit and one after."""
    start_times = (
        "Apr 14, 2023 12:00 PM",
        "Apr 14, 2023 12:15 PM",
        "Apr 16, 2023 12:00 PM",
    )
    lines = (f"{start};;{fields}" for start, fields in zip(start_times, values))
    return make_export_rows(file_id, dataset, [f"Start;End;{headers}", *lines])


GENERATION_HEADERS = "Wind onshore;Wind offshore;Photovoltaics;Lignite;Nuclear"
CSV_INPUT = {
    "export_lines": [
        *make_csv_download(
            1,
            "generation",
            GENERATION_HEADERS,
            "100;20;30;10;40",
            "20;10;20;30;40",
            "40;10;50;10;0",
        ),
        *make_csv_download(
            2, "consumption", "Grid load;Residual load", "100;-45", "100;50", "100;-"
        ),
        *make_csv_download(3, "price", "Home/Zone;Far", "-10;-10", "90;70", "40;45"),
    ],
    "electricity_generation": list(
        map(lignite, quarter_hour_range("2023-04-14 10:00", 3), [10, 31, 5])
    ),
}
CSV_EXPECTED = {
    "share_price_correlation": """
        share_pairs corr_re_share_price residual_pairs corr_residual_price
        3 -1 2 1""",
    "price_by_surplus": """
        is_surplus intervals q1_price median_price negative_price_rate
        False 2 52.5 65 0
        True  1 -10 -10 1""",
    "surplus_moment_calendar: moments > 0": """
        clock axis bucket moments
        berlin hour 12 1
        berlin month 4 1
        utc    hour 10 1
        utc    month 4 1""",
    "record_day_profile": """
        start_local record_day record_share_pct is_record re_share
        12:00 2023-04-14 150 True  1.5
        12:15 2023-04-14 150 False 0.5""",
    "daily_theoretical_export": """
        utc_date export_intervals excess_mwh total_export_mwh
        2023-04-14 1 60 15
        2023-04-16 1 10 2.5""",
    "green_sufficiency_periods": """
        period green_sufficient_pct green_hours_per_day avg_renewable_share avg_residual_load
           0 33.33 8 100 2.5
           4 33.33 8 100 2.5
        2023 33.33 8 100 2.5""",
    "green_day_extremes: day_rank = 1": """
        ranking utc_date green_sufficient_hours green_sufficient_pct wind_onshore_mwh
        greenest    2023-04-14 0.25 50 120
        least_green 2023-04-16 0     0  40""",
    "green_day_counts": """
        total_days full_green_days partly_green_days zero_green_days
        2 0 1 1""",
    "negative_price_calendar: occurrences > 0": """
        axis bucket occurrences
        year    2023   1
        month   4      1
        hour    12     1
        weekday Friday 1""",
    "nuclear_exit_mix: energy_type IN ('nuclear', 'hard_coal', 'photovoltaics')": """
        period energy_type mean_mwh share_pct
        before nuclear       40 27.5862
        before photovoltaics 25 17.2414
        before hard_coal     -  -
        after  nuclear       0  0
        after  photovoltaics 50 50
        after  hard_coal     -  -""",
    "neighbour_price_spreads": """
        zone equal_intervals home_cheaper_intervals both_negative_intervals mean_spread pairs
        far 1 1 1 5 3""",
    "dq_csv_clock_gaps: file_id = 1": """
        line_no utc_step_minutes kind
        4 2865 gap""",
    "dq_csv_column_profile: file_id = 2": """
        column_name line_count repaired_ends missing_values negative_values
        grid_load     3 3 0 0
        residual_load 3 3 1 1""",
    "dq_residual_load_error": """
        intervals missing_published compared mean_error max_abs_error
        3 1 2 2.5 5""",
    "csv_warehouse_reconcile: energy_type = 'lignite'": """
        equal_values different_values only_in_files only_in_warehouse max_abs_difference
        1 1 1 1 1""",
}
EXAMPLES = [
    (NEW_YEAR_INPUT, NEW_YEAR_EXPECTED),
    (MORNING_INPUT, MORNING_EXPECTED),
    (CSV_INPUT, CSV_EXPECTED),
]
EXPECTED = NEW_YEAR_EXPECTED | MORNING_EXPECTED | CSV_EXPECTED


def shown(value: object) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.6g}"
    if isinstance(value, datetime):
        return f"{value:%H:%M}"
    return "-" if value is None else str(value)


def assert_matches_text_table(actual_df: DataFrame, expected: str) -> None:
    columns, *rows = map(str.split, expected.strip().splitlines())
    assert sorted(
        list(map(shown, row)) for row in actual_df.select(columns).collect()
    ) == sorted(rows)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the cases concurrently and yield futures keyed by case (query name and optional filter)."""

    def run_case(case: str, input_dir: str) -> None:
        name, _, condition = case.partition(": ")
        assert_matches_text_table(
            get_all_queries()[name](spark, input_dir).filter(condition or "true"),
            EXPECTED[case],
        )

    input_dirs = [
        write_delivery(tmp_path_factory.mktemp("worked"), **rows)
        for rows, _ in EXAMPLES
    ]
    dirs_by_case = {
        case: input_dir
        for input_dir, (_, cases) in zip(input_dirs, EXAMPLES)
        for case in cases
    }
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_case, case, input_dir)
        for case, input_dir in dirs_by_case.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", EXPECTED)
def test_query_returns_expected_rows(outcomes, case):
    outcomes[case].result()


def boundary_cases(
    *boundaries: tuple[str, float, str, str], without: str | None
) -> dict:
    """Map values just below, at and just above each bound to labels, and null to ``without`` if set."""
    cases = {None: without} if without else {}
    for label_below, bound, label_at, label_above in boundaries:
        cases |= {
            bound - 0.01: label_below,
            float(bound): label_at,
            bound + 0.01: label_above,
        }
    return cases


LABEL_CASES = {
    ("rpt_hourly_summary", "supply_status"): boundary_cases(
        ("deficit", 95, "deficit", "balanced"),
        ("balanced", 100, "balanced", "surplus"),
        ("surplus", 120, "surplus", "abundant"),
        without="deficit",
    ),
    ("rpt_hourly_summary", "renewable_status"): boundary_cases(
        ("covered", 0, "ample", "ample"),
        ("ample", 5_000, "favourable", "favourable"),
        ("favourable", 10_000, "backup_needed", "backup_needed"),
        without="backup_needed",
    ),
    ("rpt_hourly_summary", "price_tier"): boundary_cases(
        ("negative", 0, "low", "low"),
        ("low", 50, "medium", "medium"),
        ("medium", 100, "high", "high"),
        ("high", 150, "very_high", "very_high"),
        without="very_high",
    ),
    ("rpt_price_analysis", "price_tier"): boundary_cases(
        ("negative", 0, "very_low", "very_low"),
        ("very_low", 30, "low", "low"),
        ("low", 50, "medium", "medium"),
        ("medium", 80, "high", "high"),
        ("high", 120, "very_high", "very_high"),
        without="very_high",
    ),
    ("stg_prices", "price_category"): boundary_cases(
        ("negative", 0, "low", "low"),
        ("low", 20, "medium", "medium"),
        ("medium", 50, "high", "high"),
        ("high", 100, "very_high", "very_high"),
        without=None,
    ),
}


def test_unchanged_capacity_shows_no_growth_after_winter_only_first_year(spark):
    mwh_by_day = {
        "2022-12-20": 10,
        "2023-07-01": 40,
        "2023-12-20": 10,
        "2024-07-01": 50,
    }
    rows = [
        generation(ts, mwh)
        for day, mwh in mwh_by_day.items()
        for ts in quarter_hour_range(f"{day} 11:00", 3)
    ]
    rows.append(generation("2024-07-01 11:45", 500.0))
    assert_matches_text_table(
        yearly_peaks(stage_generation(make_df(spark, RAW_GENERATION, rows))),
        """year peak_mw covered_months baseline_year compared_months growth_pct
           2022  40 1 -    - -
           2023 160 2 2022 1 0
           2024 200 1 2023 1 25""",
    )


def test_coal_phase_out_baseline_excludes_low_coverage_month(spark):
    months = {"2030-02": (3, 6.0), "2030-03": (20, 50.0), "2030-08": (7, 30.0)}
    rows = [
        make_row(f"{month}-{day + 1:02} 12:00", value)
        for month, (num_days, coal_mwh) in months.items()
        for day in range(num_days)
        for make_row, value in ((lignite, coal_mwh), (generation, 100 - coal_mwh))
    ]
    staged_df = stage_generation(make_df(spark, RAW_GENERATION, rows))
    assert_matches_text_table(
        coal_phase_out(
            staged_df, baseline=Period(date(2030, 1, 1), date(2030, 12, 31))
        ),
        """month_start covered_days baseline_month target_share_pct points_behind_target
           2030-02-01  3 2030-03-01 -  -
           2030-03-01 20 2030-03-01 50 0
           2030-08-01  7 2030-03-01 25 5""",
    )
