"""Publish keyed records: to Kafka, or as files that read like an exported topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapwise.schemas import RECORD_SCHEMA
from gapwise.sources.topic import DEFAULT_TOPIC

PARTITIONS = 12


def as_exported_records(records: DataFrame, topic: str = DEFAULT_TOPIC, offset: Column | None = None) -> DataFrame:
    """Give records (``key``, ``value``) their topic, partition, offset and time.

    Records with equal keys share a partition, and every record has an offset
    of its own, so repeated rows stay separate records.  Spark can number the
    rows of a batch only; a stream brings its own ``offset``.
    """
    placed = {
        "key": F.col("key"),
        "value": F.col("value"),
        "topic": F.lit(topic),
        "partition": F.pmod(F.xxhash64("key"), F.lit(PARTITIONS)),
        "offset": F.monotonically_increasing_id() if offset is None else offset,
        "timestamp": F.current_timestamp(),
        "timestamp_type": F.lit(0),
    }
    return records.select(*[placed[f.name].cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA])


def place_in_file() -> Column:
    """A number for each row of a stream of Parquet files, the same whenever the row is read again.

    It is a 63-bit hash of the file's path and the row's place in it.
    """
    return F.shiftrightunsigned(F.xxhash64("_metadata.file_path", "_metadata.row_index"), 1)


def publish_to_folder(records: DataFrame, folder: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Publish a stream of exported records to a folder, each exactly once.

    The folder keeps a log of finished micro-batches.  Spark's readers go by
    it, so they never see files of a micro-batch that broke off.
    """
    writer = records.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def kafka_write_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    """Options for Spark's Kafka sink; a record counts as written when all replicas have it."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": "all"}


def publish_to_kafka(records: DataFrame, options: dict[str, str]) -> None:
    """Write records (``key``, ``value``) to a Kafka topic."""
    records.select("key", "value").write.format("kafka").options(**options).save()
