"""Encoding and decoding equal the SentencePiece library's."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from gapwise.llm import sentencepiece_codec as codec

# Made-up texts with odd spacing, control strings, characters that are no piece and very long words.
ODD = ["", " ", "  a  b ", "a▁b", "a\tb\n\nc", "①②", "\x00", "a\x00b", "<s>x</s>", "<0x41>", "😀😀 z", "aaaa" * 300, "ab" * 3000]


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def table(model_path):
    return codec.PieceTable.load(model_path)


def test_ids_and_texts_equal_the_library(library, table):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("abethins ▁\n①é<>0", k=rng.randint(1, 500))) for _ in range(200)]
    for text, ids in zip(texts, codec.TextEncoder(table).encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_eos=True), text[:40]
        assert codec.decode_ids(table, ids.tolist()) == library.decode(ids.tolist())


def test_any_ids_decode_like_the_library(library, table):
    rng = random.Random(4)
    for _ in range(300):
        ids = rng.choices(range(300), k=6) + rng.choices(range(32000), k=3)
        assert codec.decode_ids(table, ids) == library.decode(ids), ids


def test_frames_keep_rows_and_replace_clashing_columns(spark, model_path, library):
    rows = [(i, t, "x") for i, t in enumerate([*ODD, None, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, PIECE_IDS string")
    out = codec.add_decoded_text(codec.add_piece_ids(docs, model_path), model_path)
    assert out.columns == ["doc_id", "text", "piece_ids", "decoded"]
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        want = library.encode(text or "", add_eos=True)
        assert got[i].piece_ids == want
        assert got[i].decoded == library.decode(want)
    assert codec.add_piece_ids(docs.where("false"), model_path).count() == 0


def test_query_gives_one_row_per_document(spark, small_dir):
    out = codec.tokenized_documents(spark, small_dir)
    total = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert out.agg(F.count("ids_sha256"), F.min("n_tokens")).first()[0] == total
