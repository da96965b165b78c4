"""Deal documents into shards in random order, by a two-pass external shuffle.

The first pass scatters rows by seeded hashes into buckets that fit in memory.
The second runs a Fisher-Yates shuffle over each bucket and writes it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.config import new_run_dir
from gapwise.llm.common import read_table

SHARDS = 24
BUCKET_BYTES = 16_000_000
SEED = 20_240_701


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard that a key belongs to, by highest random weight.

    The key and the number of shards alone decide.  With one more shard, keys
    move into the new one only.
    """
    weights = F.transform(
        F.array(*[F.lit(s) for s in range(shards)]),
        lambda s: F.struct(F.xxhash64(F.lit(seed), key, s).alias("weight"), s.alias("shard")),
    )
    return F.array_max(weights)["shard"]


def write_shards(
    docs: DataFrame, path: str, *, shards: int = SHARDS, key: str = "doc_id", text: str = "text",
    bucket_bytes: int = BUCKET_BYTES, seed: int = SEED,
) -> T.StructType:
    """Write all rows as Parquet into ``path/shard=N``, each shard in random order.

    Adds ``bucket`` and ``place``, which together give a row's position in its
    shard; :func:`read_shards` turns them into a slot.  The same rows and seed
    give the same order.  Rows with a null key share a shard.  Existing columns
    of these names are replaced.  A bucket that repeated rows make too large
    is shuffled in parts, which is enough: rows reach it in hash order.
    Returns the schema of the shards, with which an empty table can be read too.
    """
    docs = docs.drop("shard", "bucket", "place")
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 8)).first()[0] or 0
    per_shard = max(1, math.ceil(size / shards / bucket_bytes))
    order = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    placed = docs.withColumns({"shard": shard_of(F.col(key), shards, seed), "_order": order})
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("_order"), F.lit(per_shard)).cast("int"))
    parts = placed.repartition("shard", "bucket").sortWithinPartitions("shard", "bucket", "_order")
    schema = T.StructType([*placed.drop("_order").schema.fields, T.StructField("place", T.LongType())])
    names = schema.names

    def shuffle(rows: list[pa.RecordBatch], bucket: tuple, first: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(rows).select(names[:-1]).combine_chunks()
        # numpy's permutation is a Fisher-Yates shuffle.
        table = table.take(np.random.default_rng([seed, *bucket, first]).permutation(len(table)))
        yield from table.append_column("place", pa.array(np.arange(first, first + len(table)))).to_batches(5_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current, first = None, 0
        for batch in batches:
            pairs = np.column_stack([batch["shard"].to_numpy(), batch["bucket"].to_numpy()])
            cuts = [0, *(np.flatnonzero((pairs[1:] != pairs[:-1]).any(axis=1)) + 1).tolist(), len(pairs)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                bucket = tuple(pairs[a].tolist())
                full = sum(h.nbytes for h in held) > 2 * bucket_bytes
                if held and (bucket != current or full):
                    yield from shuffle(held, current, first)
                    first, held = (first + sum(map(len, held)) if bucket == current else 0), []
                elif bucket != current:
                    first = 0
                current = bucket
                held.append(batch.slice(a, b - a))
        if held:
            yield from shuffle(held, current, first)

    shuffled = parts.mapInArrow(run, schema)
    shuffled.sortWithinPartitions("shard", "bucket", "place").write.partitionBy("shard").parquet(path)
    return schema


def read_shards(spark: SparkSession, path: str, schema: T.StructType, columns: list[Column]) -> DataFrame:
    """Selected columns of written shards, with ``shard`` and ``slot``, the row's position in its shard from 0."""
    rows = spark.read.schema(schema).parquet(path)
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    starts = sizes.select("shard", "bucket", before.alias("first"))
    picked = rows.select("shard", "bucket", "place", *columns)
    return picked.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("first") + F.col("place")).drop("bucket", "place", "first")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document of a corpus, as read back from the written shards."""
    path = f"{new_run_dir(spark, 'shards')}/documents"
    schema = write_shards(read_table(spark, data_dir, "documents"), path)
    text = F.coalesce("text", F.lit(""))
    columns = [
        F.col("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    ]
    return read_shards(spark, path, schema, columns).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
