"""Benchmark passages in training documents, found by winnowing.

Of all overlapping GRAM-word sequences of a text, the one with the smallest
hash in every run of WINDOW - GRAM + 1 becomes a fingerprint.  Two texts that
share WINDOW words in a row share a fingerprint, so a join of fingerprints
finds every document that can hold a passage.  In these documents every window
of WINDOW words is compared with those of the benchmark items; overlapping
hits add up to passages of any length.

Words are runs of digits, letters a to z (A to Z count as them) and all
characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesela.llm.corpus import narrow, saved
from tesela.sources.tables import read_table

WINDOW = 10
GRAM = 5
BATCH_BYTES = 1_000_000
IN_WORD = np.array([b > 127 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(2)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    up, down = (np.full(size, x, np.uint64) for x in (base, pow(base, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _word_hashes(texts: list[str | None], base: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, and the index of the text it is in."""
    parts = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    flat = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(IN_WORD[flat].view(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(base, 1 << max(20, len(flat).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((flat + np.uint64(1)) * up[:len(flat)], dtype=np.uint64)])
    bounds = 1 + np.cumsum([len(p) + 1 for p in parts])
    return _mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(bounds, starts, "right")


def _runs(words: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of ``length`` words that lie in one text, and where they start."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = _mixed(total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count])
    at = np.flatnonzero(owner[:count] == owner[length - 1:])
    return total[at], at


def _fingerprints(words: np.ndarray, owner: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed fingerprints and the texts they are in; neighbours that repeat come once."""
    hashes, at = _runs(words, owner, gram)
    own, span = owner[at], window - gram + 1
    count = len(hashes) - span + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least = np.min([hashes[i:i + count] for i in range(span)], axis=0)
    inside = own[:count] == own[span - 1:]
    least, own = least[inside], own[:count][inside]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (own[1:] != own[:-1])
    return least[new], own[new]


def _batches(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES; a longer text is alone in its batch."""
    for batch in batches:
        column = batch.column(text)
        sizes = np.array([len(t) if t is not None else 0 for t in column.to_pylist()])
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def fingerprinted(texts: DataFrame, scans: list[tuple[int, int]]) -> DataFrame:
    """For each row of (key, text): key, n_words and the fingerprints of every scan (gram, window)."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches, 1):
            words, owner = _word_hashes(batch.column(1).to_pylist(), 0x2545F4914F6CDD1D)
            found = [_fingerprints(words, owner, *scan) for scan in scans]
            values, own = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(own, kind="stable")
            ends = np.cumsum(np.bincount(own, minlength=batch.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values[order].view(np.int64)))
            counts = pa.array(np.bincount(owner, minlength=batch.num_rows).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, lists], ["key", "n_words", "prints"])

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(prints, f"key {kind}, n_words long, prints array<long>")


def windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Every window of the given lengths in (key, text): key, start, length and a 128-bit hash of its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches, 1):
            bodies = batch.column(1).to_pylist()
            (first, owner), (second, _) = (_word_hashes(bodies, b) for b in (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D))
            begins = np.searchsorted(owner, np.arange(batch.num_rows))
            for length in lengths:
                (a, at), (b, _) = (_runs(words, owner, length) for words in (first, second))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[at])), pa.array((at - begins[owner[at]]).astype(np.int32)),
                     pa.array(np.full(len(at), length, np.int32)), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                    ["key", "start", "length", "hash_a", "hash_b"])

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(cut, f"key {kind}, start int, length int, hash_a long, hash_b long")


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id",
                   text: str = "text", window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """For each document: doc_key, n_words, n_hit and items.

    n_hit counts its words inside any occurrence of ``window`` consecutive
    words of an item; items is the sorted array of the items (ids as text)
    with such windows.  A shorter item counts as one window.  Texts without
    words, empty or null, neither hit nor are hit.  Fingerprint joins are left
    to Spark, which broadcasts a small benchmark and shuffles a large one.
    """
    docs = docs.select(docs[doc_key].alias("key"), docs[text].alias("text"))
    items = items.select(items[item_key].cast("string").alias("key"), items[text].alias("text"))
    sized = fingerprinted(items, [(gram, window)])
    short = [r["n_words"] for r in sized.where(F.col("n_words").between(1, window - 1)).select("n_words").distinct().collect()]
    scans = [(gram, window), *((n, n) for n in sorted(short))]
    # Windows of short items, from items of that very length.
    wanted = windows(items, [window, *short]).join(sized.select(F.col("key").alias("own"), "n_words").distinct(),
                                                   F.col("key").eqNullSafe(F.col("own")))
    wanted = saved(wanted.where((F.col("length") == window) | (F.col("length") == F.col("n_words")))
                   .select(F.col("key").alias("item"), "hash_a", "hash_b").distinct(), "benchmark-windows")
    known = fingerprinted(items, scans).select(F.explode("prints").alias("print")).distinct()

    read = saved(fingerprinted(docs, scans), "fingerprints")
    suspects = read.select("key", F.explode("prints").alias("print")).join(known, "print", "left_semi").select(
        F.col("key").alias("suspect")).distinct()
    held = docs.join(suspects, F.col("key").eqNullSafe(F.col("suspect")), "left_semi")
    same = ["hash_a", "hash_b"]
    hits = saved(windows(held, [window, *short]).join(wanted.select(*same).distinct(), same, "left_semi"), "window-hits")

    # Words that a window adds to those before it in the document.
    before = Window.partitionBy("key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    words = hits.select("key", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("key").agg(F.sum("fresh").alias("n_hit"))
    found = (hits.select("key", *same).distinct().join(wanted, same).groupBy("key")
             .agg(F.sort_array(F.collect_set("item")).alias("items")))
    told = words.join(found, words["key"].eqNullSafe(found["key"]), "left").select(
        words["key"].alias("hit"), "n_hit", "items")
    return read.join(told, F.col("key").eqNullSafe(F.col("hit")), "left").select(
        F.col("key").alias(doc_key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (digest of the
    items' ids, sorted as text) and contaminated.  Texts with equal or null
    ids are documents of their own.
    """
    docs, items = (narrow(read_table(spark, root, name), key, "text")
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    own = docs.withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return benchmark_hits(own, items, doc_key="row").select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
