"""Text quality from a small convolutional network over bytes, in NumPy.

Filters read WIDTH bytes at every position of a document.  Each filter's
largest response is kept for overlapping chunks, so the whole text counts;
mean, largest and smallest response over the chunks make up one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.corpus import fold, labelled_texts, narrow
from tesela.sources.tables import read_table

PER_CLASS = 1500
WIDTH = 6
FILTERS = 16
HALF = 128         # chunks are two halves long and overlap by one
EPOCHS = 6
RATE = 0.01
LONG = 200_000     # bytes of text that are read at once


@dataclass
class QualityModel:
    filters: np.ndarray  # float32[WIDTH, 256, FILTERS]: response to each byte at each place
    weights: np.ndarray  # float32[3 * FILTERS]
    bias: float

    def _respond(self, texts: list[bytes], trace: bool = False):
        """Chunk responses, the first chunk of every text and, for training, where each response comes from."""
        sizes = np.array([max(2, -(-len(t) // HALF)) for t in texts])
        flat = np.frombuffer(b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, sizes)) + bytes(WIDTH), np.uint8)
        found = self.filters[0].take(flat[:-WIDTH], 0)
        for k in range(1, WIDTH):
            found += self.filters[k].take(flat[k:k - WIDTH], 0)
        halves = found.reshape(-1, HALF, FILTERS)
        best = halves.max(1)
        first = np.cumsum(sizes) - sizes
        second = np.ones(len(best), bool)
        second[first] = False
        right = np.flatnonzero(second)
        chunks = np.maximum(np.maximum(best[right - 1], best[right]), 0)
        starts = first - np.arange(len(first))
        if not trace:
            return chunks, starts
        place = halves.argmax(1) + np.arange(len(best))[:, None] * HALF
        return chunks, starts, np.where(best[right - 1] >= best[right], place[right - 1], place[right]), flat

    def _combine(self, chunks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        counts = np.diff(np.append(starts, len(chunks)))[:, None]
        return np.hstack([np.add.reduceat(chunks, starts) / counts, np.maximum.reduceat(chunks, starts),
                          np.minimum.reduceat(chunks, starts)])

    def _pool_long(self, text: bytes) -> np.ndarray:
        """As :meth:`_combine` for one text, read in runs of chunks to bound memory."""
        run, halves = LONG // HALF, -(-len(text) // HALF)
        total, top, low = np.zeros(FILTERS), np.zeros(FILTERS), np.full(FILTERS, np.inf)
        for at in range(0, halves - 1, run):
            # Filters at the end of a run read on into the next; the chunk that this adds is left out.
            chunks = self._respond([text[at * HALF:(at + run + 1) * HALF + WIDTH]])[0][:run]
            total, top, low = total + chunks.sum(0), np.maximum(top, chunks.max(0)), np.minimum(low, chunks.min(0))
        return np.hstack([total / (halves - 1), top, low])[None]

    def score(self, texts: list[str | None]) -> np.ndarray:
        bodies, out, at = [(t or "").encode("utf-8", "replace") for t in texts], np.zeros(len(texts)), 0
        while at < len(bodies):
            end, size = at, 0
            while end < len(bodies) and (end == at or size + len(bodies[end]) < LONG):
                size += len(bodies[end])
                end += 1
            pooled = self._pool_long(bodies[at]) if size > LONG else self._combine(*self._respond(bodies[at:end]))
            logits = pooled @ self.weights + self.bias
            out[at:end] = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            at = end
        return out


def train(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, rate: float = RATE) -> QualityModel:
    """Fit filters and weights by stochastic gradient descent (Adam), always in the same order."""
    draw = np.random.default_rng(0)
    model = QualityModel(draw.normal(0, 0.2, (WIDTH, 256, FILTERS)).astype(np.float32),
                         draw.normal(0, 0.1, 3 * FILTERS).astype(np.float32), 0.0)
    bodies, truth = [t.encode("utf-8", "replace") for t in texts], np.asarray(labels, np.float32)
    state = [np.zeros((2, *model.filters.shape), np.float32), np.zeros((2, 3 * FILTERS + 1), np.float32)]
    step = 0
    for epoch in range(epochs):
        order = draw.permutation(len(bodies))
        for batch in np.array_split(order, max(1, len(order) // 24)):
            chunks, starts, place, flat = model._respond([bodies[i] for i in batch], trace=True)
            pooled = model._combine(chunks, starts)
            p = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.bias, -30, 30)))
            wrong = (p - truth[batch]) / len(batch)
            counts = np.diff(np.append(starts, len(chunks)))
            owner = np.repeat(np.arange(len(batch)), counts)
            mean, top, low = np.split(model.weights, 3)
            back = wrong[owner, None] * (mean / counts[owner, None]
                                         + top * (chunks == pooled[owner, FILTERS:2 * FILTERS])
                                         + low * (chunks == pooled[owner, 2 * FILTERS:])) * (chunks > 0)
            slope, column = np.zeros_like(model.filters), np.broadcast_to(np.arange(FILTERS), place.shape)
            for k in range(WIDTH):
                np.add.at(slope[k], (flat[place + k], column), back)
            step += 1
            both = np.append(wrong @ pooled + 1e-4 * model.weights, wrong.sum())
            moves = []
            for moment, gradient in zip(state, (slope, both)):
                moment[0] += 0.1 * (gradient - moment[0])
                moment[1] += 0.01 * (gradient**2 - moment[1])
                moves.append(rate * (1 - epoch / epochs) * (moment[0] / (1 - 0.9**step))
                             / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-7))
            model.filters -= moves[0]
            model.weights -= moves[1][:-1]
            model.bias -= float(moves[1][-1])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> QualityModel:
    """Train on about ``per_class`` whole documents of each label, then restore the labels' true shares.

    With examples of one class only, every text scores near that class.
    """
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    share = min(max(0.5 if share is None else share, 1e-3), 1 - 1e-3)
    sample = labelled_texts(docs, labels, label, per_class).distinct().toPandas().sort_values(["text", "label"])
    truth = sample["label"].to_numpy(float)
    if len(set(truth)) < 2:
        return QualityModel(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(3 * FILTERS, np.float32),
                            float(np.log(share / (1 - share))))
    model = train(sample["text"].tolist(), truth)
    model.bias += float(np.log(share / (1 - share)) - np.log(truth.mean() / (1 - truth.mean())))
    return model


def quality(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability that each text is of good quality.  Null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.score(batch.tolist()))

    return predict(text)


def document_quality(spark: SparkSession, root: str, folds: int = 5, least: float = 0.3) -> DataFrame:
    """Quality of every document, learnt from the labels of all but fold 0.

    Returns doc_id, held_out, score and predicted (score of ``least`` or more).
    """
    docs = narrow(read_table(spark, root, "documents"), "doc_id", "text")
    labels = read_table(spark, root, "labels")
    model = learn_quality(docs, labels.where(fold(labels["doc_id"], folds) != 0))
    scored = docs.withColumn("score", quality(spark, model, docs["text"]))
    return scored.select("doc_id", (fold(F.col("doc_id"), folds) == 0).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))
