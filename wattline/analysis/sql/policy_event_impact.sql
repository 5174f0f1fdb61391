-- uses: mart_energy_mix
SELECT event_id, region_id, energy_type,
    count(*) FILTER (berlin_date < event_date) AS intervals_before,
    count(*) FILTER (berlin_date > event_date) AS intervals_after,
    avg(generation_mwh) FILTER (berlin_date < event_date) AS mean_mwh_before,
    avg(generation_mwh) FILTER (berlin_date > event_date) AS mean_mwh_after,
    avg(price_eur_mwh) FILTER (berlin_date < event_date) AS mean_price_before,
    avg(price_eur_mwh) FILTER (berlin_date > event_date) AS mean_price_after,
    100 * (mean_mwh_after - mean_mwh_before) / nullif(abs(mean_mwh_before), 0)
        AS generation_change_pct
FROM policy_events
JOIN mart_energy_mix
    ON berlin_date BETWEEN event_date - INTERVAL 1 MONTH AND event_date + INTERVAL 1 MONTH
WHERE berlin_date <> event_date
GROUP BY ALL
