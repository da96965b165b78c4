"""Written shards hold every row once, in an order that only seed and rows decide."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from gapwise.llm import sharding as s


def read(spark, docs, path, **options):
    schema = s.write_shards(docs, path, **options)
    rows = s.read_shards(spark, path, schema, [F.col("doc_id"), F.col("text")]).collect()
    return sorted((r.shard, r.slot, r.doc_id, r.text) for r in rows)


def test_rows_slots_and_order(spark, tmp_path):
    rows = [(i, f"text {i}", 1) for i in range(500)] + [(7, "text 7", 1)] * 300 + [(None, None, 1), (1000, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    got = read(spark, docs, str(tmp_path / "a"), shards=5, bucket_bytes=500)
    assert Counter(r[2] for r in got) == Counter(r[0] for r in rows)
    for shard in range(5):
        assert [r[1] for r in got if r[0] == shard] == list(range(sum(r[0] == shard for r in got)))
    again = read(spark, docs.repartition(3), str(tmp_path / "b"), shards=5, bucket_bytes=500)
    assert again == got
    order = [r[2] for r in got if r[0] == 0 and r[2] != 7]
    assert order != sorted(order, key=lambda x: (x is None, x))


def test_one_more_shard_takes_rows_only_into_itself(spark):
    moved = spark.range(3000).select(s.shard_of(F.col("id"), 8).alias("old"), s.shard_of(F.col("id"), 9).alias("new")).collect()
    assert {r.new for r in moved if r.new != r.old} == {8}
    assert min(Counter(r.old for r in moved).values()) > 300


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read(spark, docs, str(tmp_path / "c")) == []


def test_columns_of_a_corpus(spark, tmp_path):
    texts = {1: "é 😀", 2: "", 3: None, 4: "plain"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = s.sharded_documents(spark, str(tmp_path)).collect()
    raw = {i: (t or "").encode() for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(b) + 8, zlib.crc32(b)) for i, b in raw.items()}
    assert all(r.grown_shard in (r.shard, s.SHARDS) for r in rows)
