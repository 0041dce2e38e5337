"""Declared schemas of the raw inputs and the stored stages, as ordered name-to-type mappings."""

from __future__ import annotations

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def _columns_of_type(data_type: str, names: str) -> Schema:
    return dict.fromkeys(names.split(), data_type)


STATION_KEY_SCHEMA = {"customer_id": "bigint"}
STATION_HOUR_KEY_SCHEMA = {**STATION_KEY_SCHEMA, "timestamp_hour": "timestamp_ntz"}
KEY_COLUMNS = list(STATION_HOUR_KEY_SCHEMA)

PARTICIPANT_ATTRIBUTES = {
    **_columns_of_type(
        "string", "public_private business_type contract_type detailed_type"
    ),
    "contract_power_kw": "double",
    **_columns_of_type(
        "smallint",
        "total_quantity charger_7kw charger_8kw other_slow_charger charger_50kw other_fast_charger",
    ),
}
LOCATION_ATTRIBUTES = _columns_of_type(
    "string", "participate_program province city address"
)
ATTRIBUTES = {**PARTICIPANT_ATTRIBUTES, **LOCATION_ATTRIBUTES}

WEATHER_MEASURES = _columns_of_type(
    "double",
    "temperature_c humidity_pct precipitation_mm wind_speed_kmh cloud_cover_pct",
)
WEATHER_COLUMNS = {**WEATHER_MEASURES, "is_raining": "boolean"}

# Raw inputs. Sheet and file cells arrive as text.

RAW_INPUT_SCHEMAS: dict[str, Schema] = {
    "load_days": {
        **STATION_KEY_SCHEMA,
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "load_files": {
        "file_id": "bigint",
        "meter_no": "bigint",
        "received_at": "timestamp_ntz",
        **_columns_of_type("string", "first_line header_text"),
    },
    "participants": {
        **STATION_KEY_SCHEMA,
        **dict.fromkeys(PARTICIPANT_ATTRIBUTES, "string"),
    },
    "station_locations": {**STATION_KEY_SCHEMA, **LOCATION_ATTRIBUTES},
    "dr_records": {
        **STATION_KEY_SCHEMA,
        **_columns_of_type(
            "string", "event_date event_time performance_kwh source_sheet"
        ),
    },
    "workbooks": {
        "workbook_id": "bigint",
        **_columns_of_type("string", "workbook_kind file_name"),
        "file_bytes": "binary",
    },
    "gazetteer": {"place_query": "string", "lat": "double", "lon": "double"},
    "weather_payloads": {
        "payload_id": "bigint",
        "city": "string",
        **_columns_of_type("bigint", "start_epoch end_epoch"),
        "step_seconds": "int",
        **dict.fromkeys(WEATHER_MEASURES, "array<double>"),
    },
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
}

# Stored stages.

STATIONS_SCHEMA = {**STATION_KEY_SCHEMA, **ATTRIBUTES}

HOURLY_SCHEMA = {
    **STATION_HOUR_KEY_SCHEMA,
    "load_kwh_hourly": "double",
    **_columns_of_type("int", "observed_quarters missing_quarters"),
    "is_dr_event": "boolean",
    "dr_performance_kwh_hourly": "double",
    **ATTRIBUTES,
}

BUILD_SUMMARY_SCHEMA = {
    **STATION_KEY_SCHEMA,
    **_columns_of_type("bigint", "rows_total non_null_rows missing_rows"),
    "missing_ratio": "double",
    **_columns_of_type("bigint", "dr_event_quarter_rows dr_event_hour_count"),
    **_columns_of_type("timestamp_ntz", "start_timestamp end_timestamp"),
}

CALENDAR_SCHEMA = {
    **_columns_of_type("int", "hour day_of_week"),
    "is_weekend": "boolean",
    "month": "int",
    "season": "string",
    "year": "int",
    "is_holiday": "boolean",
}

CLEANED_SCHEMA = {
    **STATION_HOUR_KEY_SCHEMA,
    **_columns_of_type(
        "double", "load_kwh_clean load_kwh_hourly load_kwh_hourly_scaled"
    ),
    **_columns_of_type("int", "observed_quarters missing_quarters"),
    **_columns_of_type(
        "boolean",
        "partial_hour partial_hour_scaled imputed_ffill load_flag_negative_corrected "
        "load_flag_outlier load_flag_outlier_zscore load_flag_outlier_iqr is_dr_event",
    ),
    "dr_performance_kwh_hourly": "double",
    "exclude_from_baseline": "boolean",
    **ATTRIBUTES,
    **CALENDAR_SCHEMA,
}

COORDINATES_SCHEMA = {
    **STATION_KEY_SCHEMA,
    **_columns_of_type("string", "address city province"),
    **_columns_of_type("double", "lat lon"),
    "geocode_status": "string",
}

WEATHER_SCHEMA = {
    "timestamp_hour": "timestamp_ntz",
    "city": "string",
    **WEATHER_COLUMNS,
}

CLEANED_WITH_WEATHER_SCHEMA = {**CLEANED_SCHEMA, **WEATHER_COLUMNS}

HISTORY_SCHEMA = _columns_of_type(
    "double",
    "load_lag_1h load_lag_2h load_lag_3h load_lag_24h "
    "load_roll_mean_6h load_roll_std_6h load_roll_mean_12h load_roll_std_12h "
    "load_roll_mean_24h load_roll_std_24h load_roll_mean_7d load_roll_std_7d load_lag_168h",
)
MOMENTUM_SCHEMA = _columns_of_type("double", "load_change_1h load_ratio_24h")
ENCODINGS_SCHEMA = {
    **_columns_of_type("int", "city_code public_private_code business_type_code"),
    **_columns_of_type("double", "contract_power_kw_norm total_quantity_norm"),
}

# Per-station inputs to the feature build.
MODELLED_STATIONS_SCHEMA = {
    **STATION_KEY_SCHEMA,
    **_columns_of_type("string", "city public_private business_type"),
    "contract_power_kw": "double",
    "total_quantity": "smallint",
    "fitted_on": "boolean",
    "load_cap": "double",
}

FEATURES_SCHEMA = {
    **STATION_HOUR_KEY_SCHEMA,
    "target": "double",
    "is_weekend": "boolean",
    "year": "int",
    "is_holiday": "boolean",
    **WEATHER_COLUMNS,
    **_columns_of_type(
        "double", "hour_sin hour_cos dow_sin dow_cos month_sin month_cos"
    ),
    **HISTORY_SCHEMA,
    **MOMENTUM_SCHEMA,
    "hour_x_weekend": "double",
    "is_cold": "boolean",
    **ENCODINGS_SCHEMA,
}

MODEL_INPUTS = [
    name for name in FEATURES_SCHEMA if name not in (*KEY_COLUMNS, "target", "year")
]

REGRESSION_SCORES_SCHEMA = {
    "model": "string",
    "test_rows": "bigint",
    **_columns_of_type("double", "mae rmse mape_pct r2"),
}
BASELINE_SCOREBOARD_SCHEMA = {**REGRESSION_SCORES_SCHEMA, "is_best": "boolean"}
TUNED_SCOREBOARD_SCHEMA = {
    **REGRESSION_SCORES_SCHEMA,
    **_columns_of_type("double", "train_r2 r2_gap"),
    "verdict": "string",
    "is_best": "boolean",
}
