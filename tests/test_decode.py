"""Record decoding: the format's edge cases, refusals and an encode/decode round trip."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from gapwise.operators import decode
from gapwise.plans import batch, inputs
from gapwise.schemas import RECORD_SCHEMA
from gapwise.functions.records import encode_value

# (value, expected event or reason); the values are made up for the test.
CASES = [
    ("walker7,1772530215384,/maps?zoom=3", ("walker7", 1772530215384, "/maps?zoom=3")),
    (" a , 12 , /x ", ("a", 12, "/x")),
    ("\ta\t,\t12\t,/x\r\n", ("a", 12, "/x")),
    ("a,1,/x,,", ("a", 1, "/x")),
    ("a,1, ", ("a", 1, "")),
    (",1,/x", ("", 1, "/x")),
    ("a,+7,/x", ("a", 7, "/x")),
    ("a,-7,/x", ("a", -7, "/x")),
    ('"a",1,/x', ('"a"', 1, "/x")),
    ("a,١٢,/x", ("a", 12, "/x")),
    (None, "null_value"),
    ("", "field_count"),
    (",,", "field_count"),
    ("a,1000", "field_count"),
    ("a,1,", "field_count"),
    ("a,1,/x, ", "field_count"),
    ("a,1,/x,\n", "field_count"),
    ("a,1,/x?q=1,2", "field_count"),
    ('"a,b",1,/x', "field_count"),
    ("a,,/x", "bad_timestamp"),
    ("a,abc,/x", "bad_timestamp"),
    ("a,1.5,/x", "bad_timestamp"),
    ("a,1e3,/x", "bad_timestamp"),
    ("a,12\x7f,/x", "bad_timestamp"),
    ("a,+,/x", "bad_timestamp"),
    ("a,9223372036854775808,/x", "bad_timestamp"),
    ("a,9223372036854775807,/x", "timestamp_range"),
    ("a,-62135596800000,/x", ("a", -62135596800000, "/x")),
    ("a,-62135596800001,/x", "timestamp_range"),
    ("a,253402300799999,/x", ("a", 253402300799999, "/x")),
    ("a,253402300800000,/x", "timestamp_range"),
]


def _records(spark, values):
    rows = [
        (None, None if v is None else bytearray(v.encode("utf-8") if isinstance(v, str) else v), "t", 0, i, None, 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_record_format_cases(spark):
    df = decode.classify_records(_records(spark, [v for v, _ in CASES]))
    got = {r.offset: r for r in df.select("offset", "user_id", "timestamp_ms", "url", "reject_reason").collect()}
    for i, (value, expected) in enumerate(CASES):
        row = got[i]
        if isinstance(expected, tuple):
            assert row.reject_reason is None, value
            assert (row.user_id, row.timestamp_ms, row.url) == expected, value
        else:
            assert row.reject_reason == expected, value
            assert row.user_id is None


def test_invalid_utf8_becomes_replacement_character(spark):
    value = b"\xffus\xe2\x82,5,/p\xfe"  # made-up corrupt bytes
    row = decode.classify_records(_records(spark, [value])).select("user_id", "url", "raw").first()
    assert row.user_id == "�us�"
    assert row.url == "/p�"
    assert row.raw == value.decode("utf-8", "replace")


def test_valid_and_refused_partition_the_records(spark, odd_dir):
    records = inputs.activity_records(spark, odd_dir)
    distinct = records.select("topic", "partition", "offset").distinct().count()
    good = batch.parsed_events(spark, odd_dir)
    bad = batch.refused_records(spark, odd_dir)
    assert good.count() + bad.count() == distinct
    assert good.join(bad, ["topic", "partition", "offset"]).count() == 0


def test_decoding_matches_brute_force(spark, odd_dir):
    rows = inputs.activity_records(spark, odd_dir).collect()
    expected = {}
    for r in brute.distinct_records([r.asDict() for r in rows]):
        expected[(r["topic"], r["partition"], r["offset"])] = brute.parse_value(r["value"])
    got_good = {
        (r.topic, r.partition, r.offset): (r.user_id, r.timestamp_ms, r.url)
        for r in batch.parsed_events(spark, odd_dir).drop("event_time").collect()
    }
    got_bad = {
        (r.topic, r.partition, r.offset): r.reject_reason
        for r in batch.refused_records(spark, odd_dir).collect()
    }
    assert len(got_good) + len(got_bad) == len(expected)
    for key, want in expected.items():
        assert (got_good.get(key) if isinstance(want, tuple) else got_bad.get(key)) == want, key


def test_reject_summary_counts_distinct_records(spark, odd_dir):
    summary = batch.refusals_by_partition(spark, odd_dir)
    refused = batch.refused_records(spark, odd_dir)
    assert summary.agg(F.sum("records")).first()[0] == refused.count()


clean_text = st.text(
    alphabet=st.characters(blacklist_characters=",", min_codepoint=0x21, max_codepoint=0x2FFF),
    min_size=1,
    max_size=12,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(clean_text, st.integers(-62135596800000, 253402300799999), clean_text), min_size=1, max_size=8))
def test_encode_then_decode_round_trip(spark, rows):
    typed = spark.createDataFrame(rows, "user_id string, timestamp_ms long, url string")
    encoded = typed.select(
        F.lit(None).cast("binary").alias("key"),
        encode_value(F.col("user_id"), F.col("timestamp_ms"), F.col("url")).alias("value"),
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    back = decode.valid_events(decode.classify_records(encoded))
    got = sorted((r.user_id, r.timestamp_ms, r.url) for r in back.drop("event_time").collect())
    assert got == sorted(rows)
