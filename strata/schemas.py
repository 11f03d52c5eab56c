"""Declared schemas of the input tables and of every layer.

Inputs are read with these schemas instead of inference, so a drifting producer
cannot silently change column types, and Parquet readers prune to the named
columns.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten raw payload fields of a change record, in landing order.
RAW_PAYLOAD_FIELDS = (
    "user_id",
    "event_type",
    "timestamp",
    "page",
    "amount",
    "device",
    "op",
    "updated_at",
    "source",
    "model_input_flag",
)

RAW_PAYLOAD = StructType(
    [
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
        StructField("timestamp", StringType()),
        StructField("page", StringType()),
        StructField("amount", DoubleType()),
        StructField("device", StringType()),
        StructField("op", StringType()),
        StructField("updated_at", StringType()),
        StructField("source", StringType()),
        StructField("model_input_flag", BooleanType()),
    ]
)

CHANGE_FEED = StructType(
    [StructField("batch_file", StringType()), StructField("arrived_at", TimestampType())]
    + RAW_PAYLOAD.fields
)

LANDING_FILES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("content", StringType()),
    ]
)

INGEST_RUNS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("job_name", StringType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType()),
        StructField("rows_in", LongType()),
        StructField("rows_out", LongType()),
        StructField("high_water_mark", StringType()),
        StructField("files", ArrayType(StringType())),
        StructField("as_of", DateType()),
    ]
)

LAYER_SCHEMAS = StructType(
    [
        StructField("layer", StringType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("nullable", BooleanType()),
        StructField("ordinal", IntegerType()),
    ]
)

BRONZE = StructType(
    [
        StructField("batch_file", StringType()),
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
        StructField("timestamp", StringType()),
        StructField("page", StringType()),
        StructField("amount", DoubleType()),
        StructField("device", StringType()),
        StructField("ingestion_ts", TimestampType()),
        StructField("source", StringType()),
        StructField("model_input_flag", BooleanType()),
        StructField("inference_ts", TimestampType()),
        StructField("feature_hash", StringType()),
        StructField("pk", StringType()),
        StructField("op", StringType()),
        StructField("updated_at", TimestampType()),
        StructField("run_id", StringType()),
    ]
)

SILVER = StructType(
    [
        StructField("pk", StringType()),
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
        StructField("event_timestamp", TimestampType()),
        StructField("event_date", DateType()),
        StructField("updated_at", TimestampType()),
        StructField("op", StringType()),
        StructField("feature_hash", StringType()),
        StructField("model_input_flag", BooleanType()),
        StructField("run_id", StringType()),
        StructField("ingestion_ts", TimestampType()),
    ]
)

SILVER_PARTITIONS = ("event_type", "event_date")

GOLD = StructType(
    [
        StructField("user_id", StringType()),
        StructField("click_count", LongType()),
        StructField("purchase_count", LongType()),
        StructField("max_event_timestamp", TimestampType()),
        StructField("last_event_timestamp", TimestampType()),
        StructField("last_event_type", StringType()),
        StructField("last_feature_hash", StringType()),
        StructField("days_since_last_event", IntegerType()),
        StructField("data_freshness_days", IntegerType()),
        StructField("training_date", DateType()),
    ]
)

AUDIT = StructType(
    [
        StructField("run_id", StringType()),
        StructField("job_name", StringType()),
        StructField("rows_in", LongType()),
        StructField("rows_out", LongType()),
        StructField("max_event_timestamp", StringType()),
        StructField("freshness_days", LongType()),
        StructField("run_timestamp", StringType()),
        StructField("status", StringType()),
    ]
)

_NULL_CHECK = StructType(
    [StructField("null_count", LongType()), StructField("null_percent", DoubleType())]
)

QUALITY_CHECKED_COLUMNS = ("user_id", "event_type", "event_timestamp")

QUALITY = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("total_rows", LongType()),
        StructField("distinct_users", LongType()),
        StructField(
            "null_checks",
            StructType([StructField(c, _NULL_CHECK) for c in QUALITY_CHECKED_COLUMNS]),
        ),
        StructField("duplicate_records", LongType()),
        StructField("passed", BooleanType()),
        StructField("schema_ok", BooleanType()),
    ]
)

# One parsed raw JSON record, as the JSON reader returns it.
JSON_EVENT = StructType(
    [
        StructField("file_name", StringType()),
        StructField("record_no", IntegerType()),
        StructField("arrived_at", TimestampType()),
    ]
    + RAW_PAYLOAD.fields
)

# A landed file that cannot be loaded, with its full text.
QUARANTINED_FILE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("reason", StringType()),
        StructField("content_length", LongType()),
        StructField("content", StringType()),
    ]
)

# Layers whose actual schema is fixed by this library, for schema checks.
LAYER_OUTPUT_SCHEMAS = {
    "bronze": BRONZE,
    "silver": SILVER,
    "gold": GOLD,
    "audit": AUDIT,
    "quality": QUALITY,
}
