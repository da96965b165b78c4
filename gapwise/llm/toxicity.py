"""Score documents for toxicity with gradient-boosted trees over dense features.

A lexicon of insulting words and word beginnings is learned from one part of
the labelled rows, trees from a second part, and an isotonic calibration from
a third.  So neither the trees nor the calibration see rows that shaped what
they build on.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.llm.common import add_text_columns, read_table, slices, written

# Labelled rows used for training, chosen by a hash of their id.
MAX_TRAINING_ROWS = 30_000
# Learned lexicon entries, the strongest first.
MAX_LEXICON = 20_000
MIN_TOXIC_TEXTS = 4
MIN_LOG_ODDS = 1.5

# Common insults; they count as toxic whatever the labelled rows say.
INSULTS = (
    "idiot stupid moron loser scum trash worthless pathetic disgusting clown dumb fool jerk bastard bitch asshole "
    "retard imbecile freak pig whore slut idiota estúpido imbécil basura puta cabrón connard salope crétin abruti "
    "ordure dummkopf arschloch trottel schwein hure vollidiot"
).split()
SECOND_PERSON = frozenset("you your yours u ur yourself tu te toi ton ta tes vous vos du dich dir dein deine ihr euch usted ustedes ti".split())
# Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")

PREFIX_SIZES = (4, 5, 6, 7, 8)
NEAR_WORDS = 5
WINDOW_WORDS = 50
STRONG = 2.5
_MAX_KNOWN_TOKENS = 300_000
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„’…¿¡"

FEATURES = (
    "lexicon_density", "strong_density", "strong_count", "strong_in_window", "second_person_near",
    "capitals", "exclamations", "punctuation", "disguised", "disguised_hits", "words",
)


def units_of(word: str) -> list[str]:
    """The lexicon entries that a lower-case word may match: itself and its beginnings."""
    return [word, *[word[:k] + "*" for k in PREFIX_SIZES if k < len(word)]]


class FeatureMaker:
    """Dense features of texts, given the severity of lexicon entries."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.known: dict[str, tuple[float, float, float]] = {}

    def _judge(self, token: str) -> tuple[float, float, float]:
        """Severity, whether it addresses the reader, and whether letters are disguised."""
        word = token.strip(_EDGES).lower()
        severity = max(map(self.lexicon.get, units_of(word), [0.0] * 9))
        disguised = 0.0
        if word and not word.isalpha() and any(c.isalpha() for c in word):
            disguised = 1.0
            plain = "".join(c for c in word.translate(DISGUISES) if c.isalpha())
            severity = max(severity, *map(self.lexicon.get, units_of(plain), [0.0] * 9))
        return severity, float(word in SECOND_PERSON), disguised

    def features(self, texts: list[str]) -> np.ndarray:
        """One row of ``FEATURES`` per text; all zero for a text without words."""
        column = pa.array(texts, pa.string())
        lists = pc.utf8_split_whitespace(column)
        distinct = lists.flatten().dictionary_encode()
        if len(self.known) > _MAX_KNOWN_TOKENS:
            self.known.clear()
        known, tokens = self.known, distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        for token in tokens:
            if token not in known:
                known[token] = self._judge(token)
        judged = np.array([known[t] for t in tokens]).reshape(-1, 3)[distinct.indices.to_numpy()]
        severity, person, disguised = judged[:, 0], judged[:, 1], judged[:, 2]
        strong = (severity >= STRONG).astype(float)
        bounds = lists.offsets.to_numpy()
        total = lambda v: np.diff(np.append(0.0, np.cumsum(v))[bounds])
        # Splitting leaves an empty token where a text is empty or has space at an end.
        filled_token = np.array([bool(t) for t in tokens], float)[distinct.indices.to_numpy()] if tokens else np.zeros(0)
        count = total(filled_token)
        words = np.maximum(count, 1)
        near = np.append(0.0, np.cumsum(person))
        at = np.arange(len(person))
        owner_start, owner_end = (np.repeat(b, np.diff(bounds)) for b in (bounds[:-1], bounds[1:]))
        addressed = near[np.minimum(at + NEAR_WORDS + 1, owner_end)] > near[np.maximum(at - NEAR_WORDS, owner_start)]
        sums = np.append(0.0, np.cumsum(strong))
        in_window = sums[np.minimum(at + WINDOW_WORDS, owner_end)] - sums[:-1]
        most = np.zeros(len(texts))
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            most[filled] = np.maximum.reduceat(in_window, bounds[:-1][filled])
        raw = [t.encode() for t in texts]
        size = np.array([max(len(r), 1) for r in raw], float)
        left = lambda drop: np.array([len(r) - len(r.translate(None, drop)) for r in raw], float)
        return np.column_stack(
            [
                total(severity) / words,
                total(strong) / words,
                np.log1p(total(strong)),
                most,
                total(strong * addressed) / words,
                left(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size,
                left(b"!") / size,
                left(b"#$%&*?@|~^_<>=+/\\") / size,
                total(disguised) / words,
                total(disguised * strong) / words,
                np.log1p(count),
            ]
        )


@dataclass
class ToxicityModel:
    """A fitted scorer; without both kinds of labelled rows it knows only their base rate."""

    lexicon: dict[str, float]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, *, text: str = "text", score: str = "score") -> DataFrame:
        """Add the probability, 0 to 1, that a text is toxic; null and empty texts get one too."""
        if self.trees is None:
            return docs.drop(score).withColumn(score, F.lit(self.base_rate))
        rows = docs.drop(score).select(F.struct("*").alias("row"), F.col(text).alias("text"))
        return self._calibrated(_with_features(rows, self.lexicon)).select("row.*", F.col("calibrated").alias(score))

    def _calibrated(self, rows: DataFrame) -> DataFrame:
        raw = _raw_scores(self.trees, rows)
        if self.calibration is None:
            return raw.withColumn("calibrated", F.col("raw_score"))
        # A trace of the raw score keeps the order inside the steps of the calibration.
        return self.calibration.transform(raw).withColumn("calibrated", F.expr("0.998 * step + 0.002 * raw_score"))


def _with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast(lexicon)

    def prepare():
        maker = FeatureMaker(sent.value)
        return lambda texts: [maker.features(texts).tolist()]

    added = T.StructType([T.StructField("values", T.ArrayType(T.DoubleType()))])
    return add_text_columns(rows, "text", added, prepare).drop("text").withColumn("features", array_to_vector("values"))


def _raw_scores(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("raw_score", vector_to_array("probability")[1])


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Log odds of words and word beginnings that mark toxic texts (``text``, ``toxic``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8_000_000):
                seen = {0: Counter(), 1: Counter()}
                for text, toxic in zip(*[c.to_numpy(zero_copy_only=False).tolist() for c in part.columns], strict=True):
                    words = {w.strip(_EDGES).lower() for w in (text or "").split()}
                    seen[toxic].update({u for w in words if w for u in units_of(w)})
                out = [(u, n if toxic else 0, 0 if toxic else n) for toxic in (0, 1) for u, n in seen[toxic].items()]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["unit", "bad", "good"])

    n_bad, n_good = rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    odds = F.log((F.col("bad") + 0.5) / (n_bad + 1)) - F.log((F.col("good") + 0.5) / (n_good + 1))
    units = rows.select("text", "toxic").mapInArrow(count, "unit string, bad long, good long")
    found = units.groupBy("unit").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(F.col("bad") >= MIN_TOXIC_TEXTS)
    best = found.select("unit", odds.alias("odds")).where(F.col("odds") >= MIN_LOG_ODDS).orderBy(F.desc("odds"), "unit").limit(MAX_LEXICON)
    return {**{r.unit: r.odds for r in best.collect()}, **dict.fromkeys(INSULTS, math.log(50))}


def train_toxicity(docs: DataFrame, labels: DataFrame, *, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit a scorer on documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks with 0 or 1.

    At most about ``max_rows`` labelled rows, picked by a hash of the id, are
    used; repeated texts count once.  Labels with other values are ignored.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = rows.groupBy(F.md5("text").alias("name")).agg(F.max(F.struct("toxic", "text")).alias("r")).select("name", "r.*")
    rows = written(rows.withColumn("part", F.pmod(F.xxhash64("name"), F.lit(10))), "toxicity-training")
    total, bad = rows.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    lexicon = learn_lexicon(rows.where("part < 4"))
    model = ToxicityModel(lexicon, bad / total if total else 0.0)
    fit = _with_features(rows.where("part BETWEEN 4 AND 7"), lexicon).coalesce(6).select("features", F.col("toxic").cast("double").alias("label")).cache()
    if fit.select("label").distinct().count() == 2:
        model.trees = GBTClassifier(maxIter=25, maxDepth=3, stepSize=0.2, seed=11, minInstancesPerNode=3).fit(fit)
        held = _raw_scores(model.trees, _with_features(rows.where("part > 7"), lexicon)).select("raw_score", F.col("toxic").cast("double").alias("label"))
        held = held.coalesce(6).cache()
        if held.select("label").distinct().count() == 2:
            model.calibration = IsotonicRegression(featuresCol="raw_score", predictionCol="step").fit(held)
        held.unpersist()
    fit.unpersist()
    return model


def is_held_out(doc_id: str = "doc_id"):
    """Rows kept out of training, so that a score can be tested on them."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A scorer trained on the labelled documents of a data folder that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether it was kept out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity_model(spark, data_dir).score(docs)
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
