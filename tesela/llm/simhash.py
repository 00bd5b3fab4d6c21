"""Near-duplicate documents by SimHash fingerprints, compared exactly.

Every pair of different fingerprints within the radius is found.  The 64 bits
are cut into one band more than bits may differ, so such a pair has equal bits
in one band at least.  Only fingerprints that share a band are compared, with
NumPy's exclusive-or and bit counts.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesela.llm.components import connected_components, spanning_links
from tesela.llm.corpus import narrow, saved
from tesela.sources.tables import read_table

SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
CELL = 512         # fingerprints that are compared with each other, about
PART = 65_536      # at most so many are in a part of a large cell; two parts take a task a few seconds
AT_ONCE = 131_072  # comparisons in one NumPy call, so that they stay in the processor's cache


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit integer; zero if it has no words.

    Words are runs of anything but ASCII white space, ASCII letters in lower
    case.  A bit is set if more than half of the shingles' hashes have it;
    repeated shingles count each time.  A text of fewer words is one shingle.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    words = min(words, len(parts))
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(parts) - words + 1)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    return int(np.packbits(bits.sum(0, dtype=np.int32) > len(hashes) // 2, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return of(text)


def _cells(prints: DataFrame, radius: int) -> DataFrame:
    """Fingerprints dealt into cells (band, value, low, high), so that every pair within ``radius`` meets in one.

    A cell has the fingerprints with one value in one band of bits.  A large
    one is cut into parts, of which every two meet in a cell of their own.
    """
    count, tasks = prints.count(), int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = 64 // (radius + 1)
    bits = min(width, (count // CELL).bit_length())
    bands = radius + 1 if bits else 1
    values = [F.shiftrightunsigned("print", band * width).bitwiseAND((1 << bits) - 1) for band in range(bands)]
    banded = prints.select("print", F.posexplode(F.array(*values)).alias("band", "value"))
    most = min(PART, max(4 * CELL, bands * count // tasks))
    # Only cells far above the average, and there are no more cells than values of a band.
    large = banded.groupBy("band", "value").agg(F.ceil(F.count("*") / most).alias("parts")).where("parts > 1")
    dealt = banded.join(F.broadcast(large), ["band", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    met = dealt.withColumn("part", F.pmod(F.xxhash64("print"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select("print", "part", "band", "value", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high")).repartition(tasks, "band", "value", "low", "high")


def similar_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` differing bits of each other.

    ``prints`` has distinct values in column print.  Dense groups come as
    spanning links, so the result has at most a few rows for each fingerprint.
    """

    def compare(cell: pa.Table) -> pa.Table:
        values, part = cell["print"].to_numpy().view(np.uint64), cell["part"].to_numpy()
        low = part == part.min()
        alone = low.all()
        a, b = (values, values) if alone else (values[low], values[~low])
        step, found, size = max(1, AT_ONCE // len(b)), [], 0
        for at in range(0, len(a), step):
            later = b[at:] if alone else b
            i, j = np.nonzero(np.bitwise_count(a[at:at + step, None] ^ later) <= radius)
            found.append((a[at + i].view(np.int64), later[j].view(np.int64)))
            size += len(i)
            if size > 1_000_000:
                found = [spanning_links(*map(np.concatenate, zip(*found)))]
                size = 0
        x, y = spanning_links(*map(np.concatenate, zip(*found)))
        return pa.table({"a": x, "b": y})

    return _cells(prints, radius).groupBy("band", "value", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """Each row's key, print (fingerprint) and component: the smallest key reachable over similar fingerprints.

    Null and empty texts have fingerprint zero, which links like any other.
    Equal texts are one fingerprint, so thousands of copies cost no comparison.
    """
    prints = saved(docs.select(docs[key].alias("key"), fingerprint(docs[text], words).alias("print")), "fingerprints")
    groups = saved(prints.groupBy("print").agg(F.min("key").alias("first")), "distinct-fingerprints")
    roots = connected_components(similar_fingerprints(groups, radius))
    rooted = groups.join(roots, groups["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component"))
    members = rooted.join(first, "root").select("print", "component")
    return prints.join(members, "print").select(F.col("key").alias(key), "print", "component")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (16 hex digits) and component_id."""
    docs = narrow(read_table(spark, root, "documents"), "doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                                        F.col("component").alias("component_id"))
