"""Read the activity topic: from Kafka, or from exported record files.

Both paths yield the Kafka source's fixed columns (``key, value, topic,
partition, offset, timestamp, timestamp_type``) under a declared schema, so
every downstream transform is the same whichever source feeds it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gapwise.config import hadoop_file
from gapwise.schemas import RECORD_SCHEMA

DEFAULT_TOPIC = "user_activity"
DEFAULT_GROUP_PREFIX = "session-job"


def kafka_options(
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    *,
    group_id_prefix: str = DEFAULT_GROUP_PREFIX,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source: one topic from its earliest offsets.

    The offsets read are tracked in the query checkpoint; the consumer group
    prefix only names the group Spark creates.  ``max_offsets_per_trigger``
    bounds a micro-batch when a long backlog is replayed.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": group_id_prefix,
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if extra:
        opts.update(extra)
    return opts


def _split(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A folder to watch and an optional file-name filter for one file."""
    files, place = hadoop_file(spark, path)
    if files.exists(place) and files.getFileStatus(place).isFile():
        return os.path.split(path)
    return path, None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Exported topic records (Parquet) as a batch frame with the declared schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_record_stream(
    spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None, schema: T.StructType = RECORD_SCHEMA
) -> DataFrame:
    """Exported topic records (Parquet files), or rows of another schema, as a stream.

    A single file is watched through its folder with a file-name filter.  Each
    file is read once; the files read are tracked in the query checkpoint.
    """
    folder, name = _split(spark, path)
    reader = spark.readStream.schema(schema)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The activity topic as a stream from Spark's Kafka source, with the declared column names."""
    return declared_columns(spark.readStream.format("kafka").options(**options).load())


def declared_columns(records: DataFrame) -> DataFrame:
    """Kafka's columns under the names of the record schema."""
    return records.withColumnRenamed("timestampType", "timestamp_type")
