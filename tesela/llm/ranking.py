"""Ranked lexical search: the best documents for each item of a query set.

Documents are read once for up to ITEMS_AT_ONCE items and keep only how often
they hold the items' terms.  Each task then groups its documents by presence
mask: one bit for each term of an item, set where the document holds it.  All
documents of a mask score at most the sum of its terms' highest gains, so masks
are evaluated by descending maximum until no other can reach the best ones
found.  Only these few leave the task.

Terms are runs of digits, letters (A to Z count as lower case) and all
characters beyond ASCII.  Scores are whole numbers; see :func:`best_documents`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesela.llm.corpus import narrow, saved
from tesela.llm.words import batches_of, utf8, word_hashes
from tesela.sources.tables import read_table

TOP = 10
ITEMS_AT_ONCE = 2000
BATCH_BYTES = 1_000_000
POSTINGS = 4_000_000  # occurrences of terms that a task holds at once


def item_terms(items: DataFrame) -> DataFrame:
    """The different terms of each row of (key, text), as hashes: (key, terms)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches, 1, BATCH_BYTES):
            words, owner = word_hashes(utf8(batch.column(1), lower=True))
            found = [np.unique(words[owner == i]).view(np.int64) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["key", "terms"])

    return items.mapInArrow(read, f"key {items.schema['key'].dataType.simpleString()}, terms array<long>")


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each row of (key, text): key, n (all its terms), and which of ``terms`` it holds how often.

    ``terms`` are sorted hashes; the result names them by position (found, times).
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches_of(batches, 1, BATCH_BYTES):
            words, owner = word_hashes(utf8(batch.column(1), lower=True))
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            hit = known[at] == words
            pairs, times = np.unique(owner[hit] * len(known) + at[hit], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(known))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x.astype(np.int32)))
                     for x in (pairs % len(known), times)]
            n = np.bincount(owner, minlength=batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *lists], ["key", "n", "found", "times"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(count, f"key {kind}, n long, found array<int>, times array<int>")


class Postings:
    """Some documents by term: which hold it, and what it adds to their score before weighting."""

    def __init__(self, table: pa.Table, count: int, total: int):
        self.keys = table["key"].combine_chunks()
        lengths = pc.list_value_length(table["found"]).to_numpy()
        n, tf, term = (table[c].to_numpy() if c == "n" else pc.list_flatten(table[c]).to_numpy().astype(np.int64)
                       for c in ("n", "times", "found"))
        damping = 10 + 90 * n * count // max(1, total)
        order = np.argsort(term, kind="stable")
        self.rows = np.repeat(np.arange(len(n)), lengths)[order]
        self.gains = (10**9 * tf // (1000 * tf + 8 * damping.repeat(lengths)))[order]
        self.term = term[order]
        self.place = pc.rank(self.keys, null_placement="at_start", tiebreaker="first").to_numpy().astype(np.int64)

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.searchsorted(self.term, [term, term + 1])
        return self.rows[a:b], self.gains[a:b]

    def masks(self, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The different presence masks, one row of bits each, and the mask of every document."""
        which = np.zeros(len(self.keys), np.int64)
        bits = np.zeros((1, 0), bool)
        for at in range(0, len(found), 32):  # 32 terms at a time; masks so far are numbered
            own = np.zeros(len(self.keys), np.int64)
            for bit, (rows, _) in enumerate(found[at:at + 32]):
                own[rows] |= 1 << bit
            codes, which = np.unique(which << 32 | own, return_inverse=True)
            width = min(32, len(found) - at)
            bits = np.hstack([bits[codes >> 32], (codes[:, None] >> np.arange(width) & 1).astype(bool)])
        return bits, which

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the ``top`` highest scores above zero, and these; of equal ones, the lower keys."""
        found = [self.of(t) for t in terms]
        bits, which = self.masks(found)
        limits = bits @ np.array([w * gains.max(initial=0) for w, (_, gains) in zip(weights, found)], np.int64)
        order = np.argsort(-limits, kind="stable")
        ends = np.cumsum(np.bincount(which, minlength=len(limits))[order])
        turn = np.argsort(np.argsort(order, kind="stable")[which], kind="stable")  # documents by their mask's limit
        best, scores, done = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        step = 8 * top
        while done < len(order) and limits[order[done]] > 0 and not (len(best) == top and limits[order[done]] < scores[-1]):
            begin = ends[done - 1] if done else 0
            until = max(done + 1, int(np.searchsorted(ends, begin + step, "right")))
            rows = np.sort(turn[begin:ends[until - 1]])
            gained = np.zeros(len(rows), np.int64)
            for weight, (holders, gains) in zip(weights, found):
                at = np.minimum(np.searchsorted(holders, rows), max(0, len(holders) - 1))
                if len(holders):
                    gained += np.where(holders[at] == rows, weight * gains[at], 0)
            best, scores = np.append(best, rows[gained > 0]), np.append(scores, gained[gained > 0])
            keep = np.lexsort((self.place[best], -scores))[:top]
            best, scores, done, step = best[keep], scores[keep], until, 2 * step
        return best, scores


def _search(docs: DataFrame, items: pd.DataFrame, top: int) -> DataFrame:
    """The best documents of every task for a bounded number of items: (item, key, score)."""
    terms = np.unique(np.concatenate([np.zeros(0, np.int64), *items["terms"]]).astype(np.int64).view(np.uint64))
    if not len(terms):
        terms = np.zeros(1, np.uint64)
    counts = saved(term_counts(docs, terms), "term-counts")
    count, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(terms), np.int64)
    for term, n in counts.select(F.explode("found").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in frequency.tolist()], np.int64)
    asked = [np.searchsorted(terms, np.asarray(t, np.int64).view(np.uint64)) for t in items["terms"]]
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        held, size = [], 0

        def found() -> Iterator[pa.RecordBatch]:
            postings = Postings(pa.Table.from_batches(held), count, total)
            for item, own in enumerate(queries):
                rows, scores = postings.best(own, weight[own], top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), item, np.int32)), postings.keys.take(pa.array(rows)), pa.array(scores)],
                    ["item", "key", "score"])

        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size > POSTINGS:
                yield from found()
                held, size = [], 0
        if held:
            yield from found()

    return counts.mapInArrow(search, f"item int, key {counts.schema['key'].dataType.simpleString()}, score long")


def best_documents(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id",
                   text: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item: item_key, rank (from 1), doc_key and score.

    With N documents that hold any term, L terms in them and n in one document,
    a term that df documents hold weighs floor(1000 * ln((2N + 2) / (2df + 1))).
    Held tf times, it adds its weight times 10**9 * tf div (1000 * tf + 8 * m),
    where m = 10 + 90 * n * N div L.  Documents without any of the item's terms
    are left out.  Equal scores go by ascending doc_key, nulls first.

    Null and empty texts have no terms.  Rows of items with equal keys, or null
    ones, are one item with the terms of all; rows of docs stay apart.
    """
    docs = docs.select(docs[doc_key].alias("key"), docs[text].alias("text"))
    terms = item_terms(items.select(items[item_key].alias("key"), items[text].alias("text")))
    terms = saved(terms.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")), "item-terms")
    parts = max(1, -(-terms.count() // ITEMS_AT_ONCE))
    found = None
    for part in range(parts):
        own = terms.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).toPandas()
        names = docs.sparkSession.createDataFrame(
            [(i, key) for i, key in enumerate(own["key"].astype(object).where(own["key"].notna(), None).tolist())],
            f"item int, name {terms.schema['key'].dataType.simpleString()}")
        hits = _search(docs, own, top).join(F.broadcast(names), "item").select("name", "key", "score")
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("name").orderBy(F.desc("score"), F.asc_nulls_first("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("name").alias(item_key), "rank", F.col("key").alias(doc_key), "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for each benchmark item: item_id, rank, doc_id and score."""
    docs, items = (narrow(read_table(spark, root, name), key, "text")
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    return best_documents(docs, items)
