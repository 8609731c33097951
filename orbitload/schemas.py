"""Declared schemas of the landing, staging, control and quarantine tables."""

from pyspark.sql import types as T

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

BROWSE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("page_requested", T.LongType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LINEAGE_FIELDS = [
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("run_created_d", T.TimestampNTZType()),
]
LINEAGE_COLUMNS = [f.name for f in LINEAGE_FIELDS]

DAILY_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("est_diameter_min", T.DoubleType()),
    T.StructField("est_diameter_max", T.DoubleType()),
    T.StructField("is_potentially_hazardous", T.BooleanType()),
    T.StructField("close_approach_date", T.DateType()),
    T.StructField("velocity_kph", T.DoubleType()),
    T.StructField("miss_distance_km", T.DoubleType()),
    T.StructField("orbiting_body", T.StringType()),
]
DAILY_COLUMNS = [f.name for f in DAILY_FIELDS]
STG_NEO_DAILY = T.StructType(DAILY_FIELDS + LINEAGE_FIELDS)

CATALOG_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("absolute_magnitude_h", T.DoubleType()),
    T.StructField("is_potentially_hazardous", T.BooleanType()),
    T.StructField("est_diameter_min", T.DoubleType()),
    T.StructField("est_diameter_max", T.DoubleType()),
    T.StructField("n_close_approaches", T.LongType()),
]
CATALOG_COLUMNS = [f.name for f in CATALOG_FIELDS]
STG_NEO_LEGACY = T.StructType(CATALOG_FIELDS + LINEAGE_FIELDS)

RUN_LEDGER = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("run_status", T.StringType()),
    T.StructField("run_message", T.StringType()),
    T.StructField("records_inserted", T.LongType()),
    T.StructField("run_start_ts", T.TimestampNTZType()),
    T.StructField("run_end_ts", T.TimestampNTZType()),
])
LEDGER_COLUMNS = [f.name for f in RUN_LEDGER.fields]

RUN_CLOSURES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_status", T.StringType()),
    T.StructField("run_message", T.StringType()),
    T.StructField("records_inserted", T.LongType()),
    T.StructField("run_end_ts", T.TimestampNTZType()),
])

LOAD_PARAMS = T.StructType([
    T.StructField("param_name", T.StringType()),
    T.StructField("param_value", T.StringType()),
])

FEED_QUARANTINE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

BROWSE_QUARANTINE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

# Load names written to the ledger and the staging lineage columns.
DAILY_LOAD = "NEO_DAILY_LOAD"
LEGACY_LOAD = "NEO_LEGACY_LOAD"

# Ledger states and the messages a successful run closes with.
IN_PROGRESS, SUCCESS, FAILED = "IN PROGRESS", "SUCCESS", "FAILED"
DAILY_SUCCESS_MESSAGE = "Daily load execution"
LEGACY_SUCCESS_MESSAGE = "Legacy load successful"

# Managed table names, in the order ensure_tables creates them.
TABLES = {
    "stg_neo_daily": STG_NEO_DAILY,
    "stg_neo_legacy": STG_NEO_LEGACY,
    "run_ledger": RUN_LEDGER,
    "load_params": LOAD_PARAMS,
    "feed_quarantine": FEED_QUARANTINE,
}
