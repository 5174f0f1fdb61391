SELECT row_number() OVER (ORDER BY category NULLS FIRST, energy_type) AS energy_type_key,
    energy_type, category, (category IS NOT DISTINCT FROM 'renewable')::INT AS is_renewable
FROM electricity_generation
WHERE value_mwh IS NOT NULL
GROUP BY energy_type, category
