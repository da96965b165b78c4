"""Load the job's input tables from a data folder, with declared schemas.

A data folder holds one Parquet file or folder per table, named after it
(``activity_records.parquet``, ``typed_events.parquet``, ...).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gapwise.schemas import (
    AGGREGATED_COUNT_SCHEMA,
    DELIVERY_SCHEMA,
    RECORD_SCHEMA,
    SESSION_RESULT_SCHEMA,
    TYPED_EVENT_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def activity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "activity_records", RECORD_SCHEMA)


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "typed_events", TYPED_EVENT_SCHEMA)


def stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "stored_sessions", SESSION_RESULT_SCHEMA)


def stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "stored_counts", AGGREGATED_COUNT_SCHEMA)


def session_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "session_deliveries", DELIVERY_SCHEMA)
