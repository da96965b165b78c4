"""Declared schemas of the records, events and results tables.

Schemas are always declared, never inferred: a stream cannot infer them and a
batch read should not pay for it.
"""

from pyspark.sql import types as T

# A record as the activity topic delivers it (the Kafka source's columns).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# A decoded event.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# Events from the already typed feed.
TYPED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("url", T.StringType()),
    ]
)

# A refused record, kept with the reason it was refused.
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

# The session results table, keyed by (user_id, session_start_time).
SESSION_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("total_clicks", T.LongType()),
        T.StructField("session_start_time", T.TimestampType()),
    ]
)
SESSION_RESULT_KEY = ("user_id", "session_start_time")

# The aggregated counts table, keyed by group_key.
AGGREGATED_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("group_key", T.StringType()),
        T.StructField("count_value", T.LongType()),
        T.StructField("window_end_time", T.TimestampNTZType()),
    ]
)
AGGREGATED_COUNT_KEY = ("group_key",)

# At-least-once deliveries of session results.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("total_clicks", T.LongType()),
        T.StructField("session_start_time", T.TimestampType()),
    ]
)

# Reasons a record is refused, in the order they are tested.
REJECT_REASONS = ("null_value", "field_count", "bad_timestamp", "timestamp_range")

# Sessions with their bounds, and with their duration.
SESSION_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_start_time", T.TimestampType()),
        T.StructField("session_end_time", T.TimestampType()),
        T.StructField("total_clicks", T.LongType()),
    ]
)
SESSION_EVENTS_SCHEMA = T.StructType(
    [
        *SESSION_WINDOW_SCHEMA.fields,
        T.StructField(
            "events",
            T.ArrayType(T.StructType([T.StructField("timestamp_ms", T.LongType()), T.StructField("url", T.StringType())])),
        ),
    ]
)
SESSION_DURATION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_start_time", T.TimestampType()),
        T.StructField("session_end_time", T.TimestampType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("total_clicks", T.LongType()),
    ]
)

# How many records of each load of the stream were valid, refused or too late.
INTAKE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("load_day", T.DateType()),
        T.StructField("records", T.LongType()),
        T.StructField("valid_events", T.LongType()),
        T.StructField("refused_records", T.LongType()),
        T.StructField("late_events", T.LongType()),
    ]
)
