"""Take in a record stream load by load, and report on each load as it is stored.

A load is a micro-batch.  Its records are decoded once and written once: valid
events and refused records go to two folders of the same write, and Spark
counts them on the way.  A load that is processed again replaces itself, in the
tables and in the report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gapwise.config import SessionSettings
from gapwise.operators.decode import EVENT_COLUMNS, RECORD_ID, REJECT_COLUMNS, classify_records
from gapwise.schemas import EVENT_SCHEMA, INTAKE_REPORT_SCHEMA, REJECT_SCHEMA
from gapwise.sinks.tables import BatchFolders

_DAY_US = 86_400_000_000
_STORED = T.StructType([*EVENT_SCHEMA.fields, *[f for f in REJECT_SCHEMA if f.name not in EVENT_SCHEMA.fieldNames()], T.StructField("valid", T.BooleanType())])
# The newest event of a load decides which events of later ones are late.
_REPORT = T.StructType([*INTAKE_REPORT_SCHEMA.fields, T.StructField("newest_ms", T.LongType())])


class RecordIntake:
    """The tables of an intake under one folder: events, refused records, and the report."""

    def __init__(self, spark: SparkSession, folder: str, settings: SessionSettings = SessionSettings()):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._report = BatchFolders(spark, os.path.join(folder, "report"), _REPORT, ("load_day",))

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_STORED).parquet(os.path.join(self.folder, "records"))

    def events(self) -> DataFrame:
        """Typed events of all loads."""
        return self._stored().where("valid").select(*EVENT_COLUMNS)

    def refused(self) -> DataFrame:
        """Refused records of all loads with their reasons."""
        return self._stored().where("NOT valid").select(*REJECT_COLUMNS)

    def report(self) -> DataFrame:
        """One row per load: its day, and how many records were valid, refused or too late."""
        return self._report.read().select(*INTAKE_REPORT_SCHEMA.fieldNames())

    def take(self, records: DataFrame, batch_id: int) -> None:
        """Store one load, which counts under the day on which its first record arrived.

        An event is late if its own session window had ended when the earlier
        loads had been read.  Late events are stored like any other.
        """
        earlier = self._report.read_others(str(batch_id)).agg(F.max("newest_ms")).first()[0]
        late = F.lit(False)
        if earlier is not None:
            late = F.col("timestamp_ms") + self.settings.gap_ms <= earlier - self.settings.watermark_delay_ms
        valid = F.col("reject_reason").isNull()
        classified = classify_records(records).withColumn("raw", F.when(~valid, F.col("raw")))
        arrival = F.floor(F.unix_micros("timestamp") / _DAY_US).cast("int").alias("day")
        columns = dict.fromkeys([*EVENT_COLUMNS, *REJECT_COLUMNS])
        rows = classified.select(*columns, valid.alias("valid"), arrival).repartition(*RECORD_ID).distinct()
        counts = Observation()
        rows = rows.observe(
            counts,
            F.count(F.lit(1)).alias("records"),
            F.count_if("valid").alias("valid_events"),
            F.count_if(F.col("valid") & late).alias("late_events"),
            F.max("timestamp_ms").alias("newest_ms"),
            F.min("day").alias("day"),
        )
        rows.drop("day").write.partitionBy("valid").mode("overwrite").parquet(os.path.join(self.folder, "records", f"batch={batch_id}"))
        seen = counts.get
        if not seen["records"]:
            return
        row = (seen["day"], seen["records"], seen["valid_events"], seen["records"] - seen["valid_events"], seen["late_events"], seen["newest_ms"])
        made = self.spark.createDataFrame([row], "day int, records long, valid long, refused long, late long, newest long")
        day = F.date_from_unix_date("day")
        self._report.append(made.select(day, *made.columns[1:]).toDF(*_REPORT.fieldNames()), str(batch_id))

    def start(self, records: DataFrame) -> StreamingQuery:
        """Take in all that a record stream has now, from where the last run stopped."""
        writer = records.writeStream.foreachBatch(self.take).trigger(availableNow=True)
        return writer.option("checkpointLocation", os.path.join(self.folder, "checkpoint")).start()
