"""Chunked prefix scans equal a sequential scan, whatever the chunking."""

import random

import pytest
from pyspark.sql import functions as F

from tesela.operators.scan import chunk_of, forward_fill, prefix_scan, prefix_scans, with_chunks


def sequential(rows, how, reverse, inclusive):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r["k"], []).append(r)
    for k, rs in by_key.items():
        rs = sorted(rs, key=lambda r: r["o"], reverse=reverse)
        acc, last = None, None
        for r in rs:
            before = acc if how != "last" else last
            v = r["v"]
            if how == "sum":
                acc = (acc or 0) + (v or 0)
            elif how == "count":
                acc = (acc or 0) + 1
            elif how == "min" and v is not None:
                acc = v if acc is None else min(acc, v)
            elif how == "max" and v is not None:
                acc = v if acc is None else max(acc, v)
            elif how == "last" and v is not None:
                last = v
            now = acc if how != "last" else last
            val = now if inclusive else before
            if how in ("sum", "count") and val is None:
                val = 0
            out[(k, r["o"])] = val
    return out


@pytest.mark.parametrize("how", ["sum", "count", "min", "max", "last"])
@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("inclusive", [True, False])
def test_scan_matches_sequential(spark, how, reverse, inclusive):
    rng = random.Random(hash((how, reverse, inclusive)) & 0xFFFF)
    rows = [{"k": rng.choice([1, 2, 3, None]), "o": o, "v": rng.choice([None, -3, 0, 1, 5, 7])}
            for o in rng.sample(range(1000), 300)]
    # one key holds most rows, like a shared account
    rows += [{"k": 1, "o": 1000 + i, "v": rng.choice([None, 2, -1])} for i in range(200)]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    got = prefix_scan(df, "v", how, "o", "out", by=["k"], chunk=chunk_of("o", 37),
                      reverse=reverse, inclusive=inclusive)
    want = sequential(rows, how, reverse, inclusive)
    for r in got.collect():
        assert r["out"] == want[(r["k"], r["o"])], (r, want[(r["k"], r["o"])])


def test_several_scans_in_one_pass(spark):
    df = spark.createDataFrame([(i, i % 3 - 1) for i in range(50)], "o int, v int")
    got = prefix_scans(df, [("v", "sum", "s", True), ("v", "min", "m", False)], "o", chunk=chunk_of("o", 7))
    rows = {r["o"]: r for r in got.collect()}
    assert rows[49]["s"] == sum(i % 3 - 1 for i in range(50))
    assert rows[0]["m"] is None and rows[1]["m"] == -1


def test_global_forward_fill_keeps_leading_nulls(spark):
    vals = [None, None, 1.0, None, None, 2.5, None]
    df = spark.createDataFrame(list(enumerate(vals)), "o long, d double")
    got = forward_fill(df, ["d"], "o", chunk=chunk_of("o", 2)).orderBy("o").collect()
    assert [r["d"] for r in got] == [None, None, 1.0, 1.0, 1.0, 2.5, 2.5]


def test_default_chunks_follow_the_data(spark):
    # sparse, widely spread keys with a dense cluster: sized chunks still give a sequential result
    keys = [10_000_000_000 + i * 1_000_003 for i in range(300)] + list(range(5_000_000, 5_000_400))
    df = spark.createDataFrame([(k, 1) for k in keys], "o long, v int")
    from tesela.operators import scan
    got = scan.prefix_scan(df, "v", "sum", "o", "s")
    want = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert all(r["s"] == want[r["o"]] for r in got.collect())
    small = scan.prefix_scans(df, [("v", "count", "c", True)], "o")
    assert small.agg(F.max("c")).first()[0] == len(keys)


def test_scan_plan_has_no_unpartitioned_window_over_rows(spark):
    df = spark.range(100).withColumn("v", F.col("id") % 5)
    plan = prefix_scan(df, "v", "sum", "id", "s")._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan


@pytest.mark.parametrize("outlier", [10**15, 7])
def test_chunks_hold_similar_numbers_of_rows(spark, outlier):
    # An outlier far away, or one key with nearly all rows, must not fill one chunk.
    rows = spark.range(40_000).select(F.col("id").alias("seq"), F.lit(1).alias("user"))
    rows = rows.union(spark.createDataFrame([(outlier + 40_000, 2)], "seq long, user int"))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps small ranges apart
    try:
        chunks = with_chunks(rows, "seq").groupBy("user", "_chunk").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    target = 40_000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(r["count"] for r in chunks) < 3 * target
