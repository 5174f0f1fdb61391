-- uses: stg_generation, stg_consumption, stg_prices, dim_energy_types, fct_energy_balance
-- uses: mart_energy_mix, rpt_daily_summary, rpt_hourly_summary, rpt_daily_residual_load
-- uses: rpt_green_energy_kpi, rpt_residual_load_analysis, rpt_hourly_distribution
-- uses: rpt_residual_load_summary, rpt_top_greenest_days, rpt_greenest_day_detail
-- uses: rpt_negative_price_analysis, rpt_price_analysis, rpt_price_correlation
-- uses: rpt_price_distribution, rpt_surplus_temporal_pattern, rpt_monthly_surplus_distribution
-- uses: rpt_energy_mix_daily, rpt_renewable_trend, rpt_energy_production_stacked
SELECT 'stg_generation' AS model, 'staging' AS layer, count(*) AS row_count FROM stg_generation
UNION ALL SELECT 'stg_consumption', 'staging', count(*) FROM stg_consumption
UNION ALL SELECT 'stg_prices', 'staging', count(*) FROM stg_prices
UNION ALL SELECT 'dim_energy_types', 'mart', count(*) FROM dim_energy_types
UNION ALL SELECT 'fct_energy_balance', 'mart', count(*) FROM fct_energy_balance
UNION ALL SELECT 'mart_energy_mix', 'mart', count(*) FROM mart_energy_mix
UNION ALL SELECT 'rpt_daily_summary', 'report', count(*) FROM rpt_daily_summary
UNION ALL SELECT 'rpt_hourly_summary', 'report', count(*) FROM rpt_hourly_summary
UNION ALL SELECT 'rpt_daily_residual_load', 'report', count(*) FROM rpt_daily_residual_load
UNION ALL SELECT 'rpt_green_energy_kpi', 'report', count(*) FROM rpt_green_energy_kpi
UNION ALL SELECT 'rpt_residual_load_analysis', 'report', count(*) FROM rpt_residual_load_analysis
UNION ALL SELECT 'rpt_hourly_distribution', 'report', count(*) FROM rpt_hourly_distribution
UNION ALL SELECT 'rpt_residual_load_summary', 'report', count(*) FROM rpt_residual_load_summary
UNION ALL SELECT 'rpt_top_greenest_days', 'report', count(*) FROM rpt_top_greenest_days
UNION ALL SELECT 'rpt_greenest_day_detail', 'report', count(*) FROM rpt_greenest_day_detail
UNION ALL SELECT 'rpt_negative_price_analysis', 'report', count(*) FROM rpt_negative_price_analysis
UNION ALL SELECT 'rpt_price_analysis', 'report', count(*) FROM rpt_price_analysis
UNION ALL SELECT 'rpt_price_correlation', 'report', count(*) FROM rpt_price_correlation
UNION ALL SELECT 'rpt_price_distribution', 'report', count(*) FROM rpt_price_distribution
UNION ALL SELECT 'rpt_surplus_temporal_pattern', 'report', count(*)
    FROM rpt_surplus_temporal_pattern
UNION ALL SELECT 'rpt_monthly_surplus_distribution', 'report', count(*)
    FROM rpt_monthly_surplus_distribution
UNION ALL SELECT 'rpt_energy_mix_daily', 'report', count(*) FROM rpt_energy_mix_daily
UNION ALL SELECT 'rpt_renewable_trend', 'report', count(*) FROM rpt_renewable_trend
UNION ALL SELECT 'rpt_energy_production_stacked', 'report', count(*)
    FROM rpt_energy_production_stacked
