"""Declared schemas of the delivered tables. All timestamps are in UTC."""

RAW_GENERATION = "electricity_generation"
RAW_CONSUMPTION = "grid_consumption"
RAW_PRICES = "electricity_prices"
RAW_TABLES = (RAW_GENERATION, RAW_CONSUMPTION, RAW_PRICES)

LAKE_READINGS = "lake_readings"
CHUNK_INDEXES = "chunk_indexes"
CHUNK_PAYLOADS = "chunk_payloads"
EXPORT_LINES = "export_lines"
SERIES_CATALOG = "series_catalog"
POLICY_EVENTS = "policy_events"

SCHEMAS = {
    RAW_GENERATION: """
        region_id bigint, timestamp_utc timestamp_ntz, energy_type string, value_mwh double,
        category string, date_string string, loaded_at timestamp_ntz""",
    RAW_CONSUMPTION: """
        region_id bigint, timestamp_utc timestamp_ntz, grid_load double, residual_load double,
        pumped_storage_consumption double, date_string string, loaded_at timestamp_ntz""",
    RAW_PRICES: """
        region_id bigint, timestamp_utc timestamp_ntz, price_eur_mwh double, price_type string,
        date_string string, loaded_at timestamp_ntz""",
    LAKE_READINGS: """
        region_id bigint, series_name string, file_path string, written_at timestamp_ntz,
        reading_utc timestamp_ntz, reading double""",
    CHUNK_INDEXES: """
        fetch_id bigint, region_id bigint, filter_id bigint, fetched_at timestamp_ntz,
        http_status int, body string""",
    CHUNK_PAYLOADS: """
        fetch_id bigint, region_id bigint, filter_id bigint, chunk_ms bigint,
        fetched_at timestamp_ntz, http_status int, body string""",
    EXPORT_LINES: """
        file_id bigint, line_no bigint, region_id bigint, dataset string, decimal_mark string,
        line_text string""",
    SERIES_CATALOG: "filter_id bigint, dataset string, series_name string, category string",
    POLICY_EVENTS: "event_id bigint, event_date date, title string",
}
