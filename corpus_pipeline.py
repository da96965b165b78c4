"""Clean a corpus of documents for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps.  ``run``
writes every stage's result to the shared folder and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gapwise.llm import decontamination, ngram_join, pii, sentencepiece_codec, toxicity
from gapwise.llm.common import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are more likely toxic than not."""
    scored = toxicity.toxicity_model(spark, data_dir).score(docs, score="_toxicity")
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold passages of the benchmark."""
    return decontamination.clean_documents(docs, read_table(spark, data_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return pii.mask_personal_data(docs, pii.train_field(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids that a model is trained on."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE)
    return sentencepiece_codec.add_piece_ids(docs, model)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each group of near duplicates", keep_one_copy),
    ("drop documents with benchmark passages", drop_contaminated),
    ("mask personal data", mask_private),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, data_dir), f"corpus-stage-{number}")
    return docs
