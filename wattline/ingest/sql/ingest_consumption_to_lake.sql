-- uses: ingested_readings
SELECT * EXCLUDE (dataset, category) FROM ingested_readings WHERE dataset = 'consumption'
