"""Toxic documents by compression distance.

Two zstandard dictionaries are made from labelled text: one of passages that
set toxic documents apart, one of ordinary text.  A word that compresses
clearly better with the toxic dictionary than with the ordinary one counts as a
hit.  Each word is compressed in a window of its own, between two phrases that
both dictionaries hold, so that its length is not lost in the frame.  The
number of hits needed follows from a calibration on the labelled documents.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.corpus import fold, labelled_texts, narrow
from tesela.sources.tables import read_table

PER_CLASS = 3000
LEVEL = 12
PASSAGE_SHARE = 0.02   # a passage of the toxic dictionary is in so many toxic documents at least
PASSAGE_LIFT = 8       # and so many times as common there as in ordinary ones
GAIN = 3               # bytes that a hit saves
CACHED_WORDS = 1_000_000
WORD = re.compile(rb"[a-z\x80-\xff]+")
FRAME = b" of the same kind as before "


def _words(text: str) -> list[bytes]:
    return WORD.findall(text.lower().encode("utf-8", "replace"))


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray  # of the features of a document, the last for the constant

    def __post_init__(self):
        self.gains: dict[bytes, int] = {}
        self.coders = None

    def __getstate__(self):
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights, "gains": {}, "coders": None}

    def _coder(self, content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False)

    def features(self, text: str) -> tuple[float, float, float]:
        """Hits, hits for the length of the text, and a constant."""
        if self.coders is None:
            self.coders = self._coder(self.ordinary), self._coder(self.toxic)
        words, (ordinary, toxic) = _words(text), self.coders
        if len(self.gains) > CACHED_WORDS:
            self.gains.clear()
        for word in set(words).difference(self.gains):
            window = FRAME + word + FRAME
            self.gains[word] = len(ordinary.compress(window)) - len(toxic.compress(window)) >= GAIN
        hits = sum(map(self.gains.__getitem__, words))
        return math.log1p(hits), hits / math.sqrt(len(words) + 10), 1.0

    def score(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(np.array([self.features(t) for t in texts]) @ self.weights, -30, 30)))


def _calibrate(features: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a little shrinkage."""
    found = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ found, -30, 30)))
        slope = features.T @ (weight * (labels - p)) - 0.1 * found
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(found))
        found += np.linalg.solve(curve, slope)
    return found


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit dictionaries and threshold on about ``per_class`` whole documents of each label.

    The share of toxic documents is that of all rows of ``labels``.  With no
    toxic or no ordinary examples every text scores that share.
    """
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    sample = labelled_texts(docs, labels, label, per_class).distinct().toPandas().sort_values("text")
    toxic, ordinary = (sample["text"][sample["label"] == x].tolist() for x in (1, 0))
    if not toxic or not ordinary:
        share = min(max(share, 1e-6), 1 - 1e-6)
        return ToxicityModel(FRAME, FRAME, np.array([0.0, 0.0, math.log(share / (1 - share))]))
    often, rarely = Counter(), Counter()
    for texts, counts in ((toxic, often), (ordinary, rarely)):
        for text in texts:
            counts.update(set(_words(text)))
    lift = lambda w: (often[w] / len(toxic)) / ((rarely[w] + 0.5) / len(ordinary))
    telling = sorted((w for w, n in often.items() if n >= max(2, PASSAGE_SHARE * len(toxic)) and lift(w) >= PASSAGE_LIFT),
                     key=lambda w: (often[w], w))
    passages = b" " + b" ".join(telling) + b" "
    # Both dictionaries share a body of ordinary text and have the same length.
    mixed = random.Random(0)
    body = b" ".join(b" ".join(_words(t))[:300] for t in mixed.sample(ordinary, min(60, len(ordinary))))
    common = sorted((w for w in rarely if w not in set(telling)), key=lambda w: (-rarely[w], w))[:len(telling) * 20 + 100]
    mixed.shuffle(common)
    filler = (b" " + b" ".join(common))[:len(passages) - 1].ljust(len(passages))
    model = ToxicityModel(FRAME + body + filler + FRAME, FRAME + body + passages + FRAME, np.zeros(3))
    features = np.array([model.features(t) for t in [*toxic, *ordinary]])
    truth = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    weight = np.where(truth == 1, share / len(toxic), (1 - share) / len(ordinary)) * len(truth)
    model.weights = _calibrate(features, truth, weight)
    return model


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Probability that each text is toxic.  Null and empty texts score as texts without hits."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score([t or "" for t in batch]))

    return predict(text)


def document_toxicity(spark: SparkSession, root: str, folds: int = 4, least: float = 0.3) -> DataFrame:
    """Toxicity of every document, learnt from the labels of all but fold 2.

    Returns doc_id, held_out, score and predicted (score of ``least`` or more).
    """
    docs = narrow(read_table(spark, root, "documents"), "doc_id", "text")
    labels = read_table(spark, root, "labels")
    model = learn_toxicity(docs, labels.where(fold(labels["doc_id"], folds) != 2))
    scored = docs.withColumn("score", toxicity(spark, model, docs["text"]))
    return scored.select("doc_id", (fold(F.col("doc_id"), folds) == 2).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))
