-- uses: market_frame
SELECT region_id, count(re_share + price_eur_mwh) AS share_pairs,
    nullif(corr(re_share, price_eur_mwh), 'nan') AS corr_re_share_price,
    count(residual_load + price_eur_mwh) AS residual_pairs,
    nullif(corr(residual_load, price_eur_mwh), 'nan') AS corr_residual_price
FROM market_frame
GROUP BY ALL
