"""Table schemas and column names shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = "location_id"
DATE = "forecast_date"
TMAX = "temperature_max"
TMIN = "temperature_min"
PROB = "precipitation_probability"
TOTAL = "precipitation_total"
RANGE = "temp_range"
CATEGORY = "weather_category"

# A fetch is one HTTP response: every raw row of one place, run and landing instant.
FETCH_KEYS = (LOCATION, "batch_id", "fetched_at")

# Payloads compete for a date in this order.  Loads that take them in any order store it with each row.
FETCH_SCHEMA = T.StructType([T.StructField("fetched_at", T.TimestampType()), T.StructField("payload_id", T.LongType())])
FETCH_ORDER = tuple(FETCH_SCHEMA.names)

# The clean table's columns, in stored order.
CLEAN_COLUMNS = (LOCATION, DATE, TMAX, TMIN, PROB, TOTAL, RANGE, CATEGORY)
# The seven names a stored table must carry (the location key is ours).
REQUIRED_COLUMNS = (DATE, TMAX, TMIN, PROB, TOTAL, RANGE, CATEGORY)
MEASURES = (TMAX, TMIN, PROB, TOTAL)
DOUBLE_COLUMNS = (TMAX, TMIN, PROB, TOTAL, RANGE)

# Provider field name -> table column name.
PROVIDER_NAMES = {
    "time": DATE,
    "temperature_2m_max": TMAX,
    "temperature_2m_min": TMIN,
    "precipitation_sum": TOTAL,
    "precipitation_probability_max": PROB,
}
DAILY_FIELDS = tuple(PROVIDER_NAMES)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(LOCATION, T.LongType()),
        T.StructField(DATE, T.DateType()),
        T.StructField(TMAX, T.DoubleType()),
        T.StructField(TMIN, T.DoubleType()),
        T.StructField(PROB, T.DoubleType()),
        T.StructField(TOTAL, T.DoubleType()),
        T.StructField(RANGE, T.DoubleType()),
        T.StructField(CATEGORY, T.StringType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField(LOCATION, T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("time", T.StringType()),
        T.StructField("temperature_2m_max", T.StringType()),
        T.StructField("temperature_2m_min", T.StringType()),
        T.StructField("precipitation_sum", T.StringType()),
        T.StructField("precipitation_probability_max", T.StringType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField(LOCATION, T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField(LOCATION, T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

BACKUP_SCHEMA = T.StructType(
    [
        T.StructField(LOCATION, T.LongType()),
        T.StructField(DATE, T.StringType()),
        T.StructField(TMAX, T.DoubleType()),
        T.StructField(TMIN, T.DoubleType()),
        T.StructField(PROB, T.LongType()),
        T.StructField(TOTAL, T.DoubleType()),
        T.StructField(CATEGORY, T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "weather_data": CLEAN_SCHEMA,
    "raw_readings": RAW_SCHEMA,
    "forecast_payloads": PAYLOAD_SCHEMA,
    "locations": LOCATIONS_SCHEMA,
    "weather_backup": BACKUP_SCHEMA,
}
