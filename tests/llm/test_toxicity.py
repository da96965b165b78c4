"""Toxicity scores on rows kept out of training, and on odd rows."""

from __future__ import annotations

import random

import pytest

from gapwise.llm import toxicity as t


# Made-up documents; "gronk..." words are invented insults that only the labels reveal.
def document(rng: random.Random, toxic: bool) -> str:
    words = ["".join(rng.choices("aeilnorst", k=rng.randint(2, 7))) for _ in range(60)]
    for _ in range(5 if toxic else 0):
        words[rng.randrange(60)] = rng.choice(["gronkal", "gronkor", "gronkix", "idiot"])
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    return [(i, document(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(800)]


def test_unseen_rows_are_told_apart(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = t.train_toxicity(docs.where("doc_id < 600").drop("toxic"), docs.select("doc_id", "toxic"))
    assert {"gronk*"} <= set(model.lexicon)
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "!!! ...", 0), (-4, "a " * 50_000, 0)], docs.schema)
    scored = model.score(docs.where("doc_id >= 600").union(odd)).collect()
    assert scored[0].asDict().keys() == {"doc_id", "text", "toxic", "score"}
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 204
    assert sum((r.score >= 0.5) != r.toxic for r in scored) <= 6


def test_without_both_kinds_of_labels_the_base_rate_counts(spark, rows):
    docs = spark.createDataFrame(rows[:40], "doc_id long, text string, toxic int")
    labels = docs.selectExpr("doc_id", "CASE WHEN doc_id = 3 THEN NULL ELSE 0 END AS toxic")
    for given in (labels, labels.where("false")):
        scores = {r.score for r in t.train_toxicity(docs, given).score(docs).collect()}
        assert scores == {0.0}


def test_features():
    maker = t.FeatureMaker({"idiot": 4.0, "gronk*": 3.0})
    plain, insult, disguised, empty = maker.features(["a quiet day", "you are an IDIOT!", "an 1d10t here", ""])
    names = dict(zip(t.FEATURES, range(len(t.FEATURES)), strict=True))
    assert plain[names["lexicon_density"]] == 0 and insult[names["lexicon_density"]] == 1.0
    assert insult[names["second_person_near"]] > 0 and plain[names["second_person_near"]] == 0
    assert disguised[names["disguised_hits"]] > 0 and insult[names["disguised_hits"]] == 0
    assert not empty.any()


def test_features_do_not_depend_on_neighbouring_texts():
    made = t.FeatureMaker({"idiot": 1.0, "fool": 0.9})
    texts = ["what an idiot", "you are nice", "", "you fool !", " IDIOT ", "your text"]
    together = made.features(texts)
    assert [made.features([text])[0].tolist() for text in texts] == together.tolist()
