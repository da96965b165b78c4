"""Results tables as plain Parquet folders that any Spark job can read.

Three kinds of writes cover the jobs' needs:

* :func:`store` writes a result once and reads it back.
* :class:`BatchFolders` grows by whole batches, such as a stream's micro-batches
  or a day's load.  Each batch has a folder of its own, so a batch that is
  written again replaces itself.
* :class:`DatedTable` takes updates by key.  It has a folder per day; an update
  joins new rows with those of the days they fall on and overwrites only the
  folders of these days.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.config import path_exists

DAY_MS = 86_400_000
# The folder of rows whose day is unknown.
NO_DAY = "none"


class DuplicateKeyError(RuntimeError):
    """Raised when a plain insert meets a key the table already holds."""


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new folder and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class BatchFolders:
    """A keyed table that grows by whole batches."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        """The rows of all batches."""
        return self._stored().drop("batch")

    def read_others(self, batch: str) -> DataFrame:
        """The rows of all batches but one."""
        return self._stored().where(F.col("batch") != batch).drop("batch")

    def _write(self, rows: DataFrame, batch: str) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def append(self, rows: DataFrame, batch: str) -> None:
        """Plain insert: fails, writing nothing, if a key repeats or is in another batch."""
        keys = rows.select(*self.key)
        repeated = keys.groupBy(*self.key).count().where("count > 1")
        others = self.read_others(batch).select(*self.key)
        if not repeated.isEmpty() or not others.join(keys, self.key, "left_semi").isEmpty():
            raise DuplicateKeyError(f"duplicate key {self.key} in insert into {self.path}")
        self._write(rows, batch)

    def insert_new(self, rows: DataFrame, batch: str) -> None:
        """Insert only rows whose key no other batch holds; ``rows`` has one row per key."""
        others = self.read_others(batch).select(*self.key)
        self._write(rows.join(others, self.key, "left_anti"), batch)


class DatedTable:
    """A keyed table with a folder per UTC day.

    ``start_ms`` gives the time, in epoch ms, that decides a row's day.  It must
    follow from the key, so that a row and its update share a day.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str], start_ms: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        date = F.date_from_unix_date(F.floor(start_ms / DAY_MS).cast("int")).cast("string")
        self._day = F.coalesce(date, F.lit(NO_DAY)).alias("day")

    def _read(self, path: str) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("day", T.StringType())])
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read(self) -> DataFrame:
        """The current rows."""
        return self._read(self.path).drop("day")

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.fieldNames(), self._day)

    def _overwrite(self, rows: DataFrame, path: str) -> None:
        """Write rows into the folders of their days, whose former content goes."""
        spread = rows.hint("rebalance", "day")
        spread.write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)

    def fill(self, rows: DataFrame) -> None:
        """Write the first rows."""
        self._overwrite(self._dated(rows), self.path)

    def upsert(self, rows: DataFrame, *, obsolete: DataFrame | None = None, change: str | None = None) -> None:
        """Insert new keys and overwrite existing ones; ``rows`` has one row per key.

        Rows whose key is in ``obsolete`` disappear.  The days' new content is
        written to a folder beside the table first.  A change that is named, and
        broke off after that, is finished from there when it is made again.
        Without a name it is simply made again, which leads to the same rows.
        """
        staged = f"{self.path}-changes/{change or uuid.uuid4().hex}"
        gone = rows.select(*self.key, self._day)
        if obsolete is not None:
            gone = gone.union(obsolete.select(*self.key, self._day))
        days = [r.day for r in gone.select("day").distinct().collect()]
        if not path_exists(self.spark, f"{staged}/_SUCCESS"):
            kept = self._read(self.path).where(F.col("day").isin(days)).join(gone.drop("day"), self.key, "left_anti")
            self._overwrite(kept.select(*self.schema.fieldNames(), "day").union(self._dated(rows)), staged)
        changed = self._read(staged)
        self._overwrite(changed, self.path)
        filled = {r.day for r in changed.select("day").distinct().collect()}
        for day in set(days) - filled:
            # All rows of the day were obsolete.
            self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(f"{self.path}/day={day}")
