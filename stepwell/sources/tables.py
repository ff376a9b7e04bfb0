"""Schemas and readers for the input tables in a data directory. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession

EVENTS_SCHEMA = (
    "event_id bigint, user_id string, event_name string, event_ts timestamp_ntz, channel string, device string, "
    "business_type string, seller_type string, received_ts timestamp_ntz"
)
PLAIN_EVENTS_SCHEMA = (
    "user_id string, event_name string, event_ts timestamp_ntz, channel string, device string, business_type string, "
    "seller_type string"
)
EXPORT_SCHEMA = (
    "user_id string, cohort_week date, channel string, business_type string, seller_type string, device string, "
    "last_completed_step string, dropped_at_step string, steps_completed int, activated int, days_to_activate int"
)
# Columns that an export must have in order to be analysed.
EXPORT_REQUIRED_COLUMNS = (
    "channel",
    "cohort_week",
    "steps_completed",
    "activated",
    "days_to_activate",
)
UPLOADS_SCHEMA = (
    "upload_id bigint, workspace_id bigint, file_name string, uploaded_ts timestamp_ntz"
)
UPLOAD_LINES_SCHEMA = "upload_id bigint, line_no bigint, line_text string"
REQUESTS_SCHEMA = "request_id bigint, requested_ts timestamp_ntz, body_text string"
REPLIES_SCHEMA = "reply_id bigint, request_id bigint, channel string, replied_ts timestamp_ntz, reply_text string, error_text string"

SCHEMAS = {
    "onboarding_events": EVENTS_SCHEMA,
    "merchant_export": EXPORT_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "upload_file_chunks": "chunk_id bigint, file_id bigint, chunk_text string",
    "explain_requests": REQUESTS_SCHEMA,
    "model_replies": REPLIES_SCHEMA,
    "funnel_steps": "step_order int, event_name string, step_key string, step_label string, effort int",
    "field_aliases": "header_name string, field_name string, alias_rank int",
    "week_annotations": "annotation_id bigint, week_key string, label_text string",
    "saved_filters": (
        "filter_id bigint, filter_name string, channels array<string>, business_types array<string>, "
        "devices array<string>, seller_types array<string>"
    ),
    "assumption_sets": (
        "scenario_id bigint, scenario_name string, order_value int, target_pct int, industry_pct int, spike_pct int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory. The schema is inferred for tables not in `SCHEMAS`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
