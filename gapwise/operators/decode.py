"""Decode raw activity records into typed events and refused records.

One projection classifies every record: it either yields a typed event or a
reason for refusal (``null_value``, ``field_count``, ``bad_timestamp``,
``timestamp_range``, the first that applies).  Good and bad records come from
the same classified frame, so together they hold every record exactly once.
The job carries on past bad records instead of failing or only logging them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.functions.records import (
    decode_utf8,
    in_event_range,
    parse_epoch_ms,
    split_fields,
    trim_field,
)
from gapwise.operators.spread import spread, task_count

RECORD_ID = ("topic", "partition", "offset")
EVENT_COLUMNS = ("topic", "partition", "offset", "user_id", "timestamp_ms", "url", "event_time")
REJECT_COLUMNS = ("topic", "partition", "offset", "raw", "reject_reason")


def reject_reason(value: Column, fields: Column, ms: Column) -> Column:
    """The first rule a record breaks, or null for a good record."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.size(fields) != 3, F.lit("field_count"))
        .when(ms.isNull(), F.lit("bad_timestamp"))
        .when(~in_event_range(ms), F.lit("timestamp_range"))
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Add the decoded fields and ``reject_reason`` to each record.

    Works on batch and streaming frames alike.  Added columns: ``raw`` (the
    value as text, untrimmed), ``user_id``, ``timestamp_ms``, ``url``,
    ``event_time`` (set only for good records) and ``reject_reason``.
    """
    staged = records.withColumn("raw", decode_utf8(F.col("value"))).withColumn(
        "_fields", split_fields(F.col("raw"))
    )
    fields = F.col("_fields")
    staged = staged.withColumn("_time", trim_field(F.get(fields, 1))).withColumn("_ms", parse_epoch_ms(F.col("_time")))
    staged = staged.withColumn("reject_reason", reject_reason(F.col("value"), fields, F.col("_ms")))
    good = F.col("reject_reason").isNull()
    return staged.select(
        *[c for c in records.columns],
        "raw",
        F.when(good, trim_field(F.get(fields, 0))).alias("user_id"),
        F.when(good, F.col("_ms")).alias("timestamp_ms"),
        F.when(good, trim_field(F.get(fields, 2))).alias("url"),
        F.when(good, F.timestamp_millis(F.col("_ms"))).alias("event_time"),
        "reject_reason",
    )


def rows_where(frame: DataFrame, condition: Column, columns: tuple[str, ...]) -> DataFrame:
    """Rows meeting ``condition``, as a generator of zero or one row per input row.

    A plain filter here would be pushed below the decoding projection with
    the decoding expressions inlined into it (and filters get no common
    subexpression elimination), running the decoder several times per
    record.  A generator is not pushed through, so each record is decoded
    once.
    """
    one_row = F.array(F.struct(*[F.col(c) for c in columns]))
    return frame.select(F.inline(F.when(condition, one_row)))


def valid_events(classified: DataFrame) -> DataFrame:
    """The good records of a classified frame as typed events (copies kept)."""
    return rows_where(classified, F.col("reject_reason").isNull(), EVENT_COLUMNS)


def refused_records(classified: DataFrame) -> DataFrame:
    """The refused records of a classified frame with their reasons (copies kept)."""
    return rows_where(classified, F.col("reject_reason").isNotNull(), REJECT_COLUMNS)


def mend_records(refused: DataFrame) -> DataFrame:
    """Read refused records again with two allowances, which may both apply to one.

    A URL may hold commas: the first two separate the fields, and the rest is
    the URL.  A time out of range is taken as microseconds.  All other rules
    stay.  Returns the records with ``user_id``, ``timestamp_ms`` and ``url``, which
    are null for those that cannot be mended.
    """
    staged = refused.withColumn("_fields", F.split(F.rtrim("raw", F.lit(",")), ",", 3))
    staged = staged.withColumn("_time", parse_epoch_ms(trim_field(F.get("_fields", 1))))
    micros = F.expr("_time DIV 1000 - IF(_time % 1000 < 0, 1, 0)")
    staged = staged.withColumn("_ms", F.when(in_event_range(F.col("_time")), F.col("_time")).otherwise(micros))
    good = (F.size("_fields") == 3) & in_event_range(F.col("_ms"))
    return staged.select(
        *refused.columns,
        F.when(good, trim_field(F.get("_fields", 0))).alias("user_id"),
        F.when(good, F.col("_ms")).alias("timestamp_ms"),
        F.when(good, trim_field(F.get("_fields", 2))).alias("url"),
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each record's row once; copies of a record are equal in all columns."""
    return spread(rows, task_count(rows), *RECORD_ID).distinct()


def parse_events(records: DataFrame) -> DataFrame:
    """Typed events of the well-formed records; a repeated record counts once."""
    return distinct_rows(valid_events(classify_records(records)))


def rejected_records(records: DataFrame) -> DataFrame:
    """Refused records with the reason each was refused; a repeated record once."""
    return distinct_rows(refused_records(classify_records(records)))


def reject_reason_summary(records: DataFrame) -> DataFrame:
    """Refused records per topic partition and reason, with their offset range.

    Feed-health view: ``records`` counts distinct records, so exported copies
    of one record count once.  Aggregated with map-side partial counts.
    """
    refused = refused_records(classify_records(records)).select(
        "topic", "partition", "offset", "reject_reason"
    )
    distinct = refused.distinct()
    return distinct.groupBy("partition", "reject_reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
