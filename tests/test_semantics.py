"""Edge cases where the jobs' rules differ from Spark defaults, on small
rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tesela.functions.dates import parse_loose_date
from tesela.functions.numeric import exact_sum, round_half_even
from tesela.functions.text import canonical, first_word
from tesela.operators import aggregates, cleaning, relational
from tesela.plans.retail import age_band, canonical_status, canonical_text
from tesela.sources import csv_files


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(1500.5,), (1501.5,), (-0.5,), (2.4,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [1500.0, 1502.0, -0.0, 2.0]


def test_anti_join_is_not_hidden_by_null_keys(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    right = spark.createDataFrame([(1,), (None,)], "id long")
    assert sorted(r[0] for r in relational.anti_join(left, right, "id").collect()) == [2, 3]


def test_csv_keeps_quotes_spaces_and_nulls(spark, scratch):
    # made-up rows with a doubled quote, padding, accents, an empty string and a null
    rows = [(1, 'Monitor "Pro" 27', "  Cádiz ", None), (2, "", "Málaga", 3.5)]
    df = spark.createDataFrame(rows, "id long, product string, city string, x double")
    back = csv_files.csv_roundtrip(spark, df, f"{scratch}/out", df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_loose_dates(spark):
    df = spark.createDataFrame([("2024-3-1",), ("2024-03-01",), ("2024-2-30",), ("01/03/2024",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_loose_date("t")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None]


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    q = aggregates.exact_quantiles(df, "x", [0.25, 0.5, 0.75]).first()
    assert (q["q0"], q["q1"], q["q2"]) == (1.75, 2.5, 3.25)


def test_quantiles_with_repeats_and_negatives(spark):
    vals = [-5.0, -5.0, 0.0, 0.0, 0.0, 3.0, 1e6]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    q = aggregates.exact_quantiles(df, "x", [0.0, 0.5, 1.0, 0.3]).first()
    assert q["q0"] == -5.0 and q["q1"] == 0.0 and q["q2"] == 1e6
    # position 0.3 * 6 = 1.8, between -5.0 and 0.0
    assert q["q3"] == pytest.approx(-1.0)


def test_describe_uses_sample_deviation(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x int")
    row = aggregates.describe_basic(df, ["x"]).first()
    assert row["stddev"] == pytest.approx(1.2909944487358056)


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("Sur",), ("Norte",), ("Sur",), ("Norte",), (None,)], "r string")
    assert {r[0] for r in cleaning.fill_mode(df, ["r"]).collect()} == {"Norte", "Sur"}
    assert cleaning.fill_mode(df, ["r"]).where(F.col("r") == "Norte").count() == 3


def test_group_mean_fill_and_null_groups(spark):
    df = spark.createDataFrame([(1, 10.0), (1, None), (2, None), (None, 4.0), (None, None)], "k long, v double")
    got = sorted(((r["k"] or -1, r["v"]) for r in cleaning.fill_group_mean(df, "v", "k").collect()),
                 key=lambda t: (t[0], t[1] is None, t[1] or 0))
    # rows without a key take no group mean, as in a pandas group transform
    assert got == [(-1, 4.0), (-1, None), (1, 10.0), (1, 10.0), (2, None)]


def test_inject_nulls_is_repeatable_and_near_rate(spark):
    df = spark.range(20000).withColumn("q", F.lit(1.0)).withColumn("p", F.lit(2.0))
    a = cleaning.inject_nulls(df, ["q", "p"], "id", 0.2, seed=3)
    b = cleaning.inject_nulls(df.repartition(7), ["q", "p"], "id", 0.2, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("q").isNull()).count() / 20000
    assert abs(share - 0.2) < 0.01
    both = a.where(F.col("q").isNull() & F.col("p").isNull()).count() / 20000
    assert abs(both - 0.04) < 0.01


def test_exact_sum_ignores_partitioning(spark):
    df = spark.createDataFrame([(0.1,)] * 1000 + [(1e6,)], "x double")
    one = df.coalesce(1).agg(exact_sum("x")).first()[0]
    many = df.repartition(9).agg(exact_sum("x")).first()[0]
    assert one == many == 1000100.0


def test_canonical_text_unifies_spellings(spark):
    # the second value spells the accent in decomposed form
    df = spark.createDataFrame([("  Málaga ",), ("MÁLAGA",), ("málaga  del  sol",), (None,)], "c string")
    got = [r[0] for r in df.select(canonical("c")).collect()]
    assert got == ["málaga", "málaga", "málaga del sol", None]
    assert canonical_text(" MÁlaga ") == "málaga"


def test_first_word_and_status(spark):
    df = spark.createDataFrame([("  Ratón Inalámbrico",), ("Cámara Web HD",), ("",)], "p string")
    assert [r[0] for r in df.select(first_word("p")).collect()] == ["Ratón", "Cámara", ""]
    st = spark.createDataFrame([("  enviado ",), ("CANCELADO",), ("Enviado ya",), (None,)], "s string")
    assert [r[0] for r in st.select(canonical_status(F.col("s"))).collect()] == ["Enviado", "Cancelado", None, None]


def test_age_bands_edges(spark):
    df = spark.createDataFrame([(29.9,), (30.0,), (60.0,), (60.5,), (None,)], "a double")
    assert [r[0] for r in df.select(age_band(F.col("a"))).collect()] == ["Joven", "Adulto", "Adulto", "Senior", "Senior"]


def test_mask_cells_keeps_rows(spark):
    df = spark.createDataFrame([(1, "Enviado", "Norte"), (2, "enviado", None), (3, None, "Sur")],
                               "id long, status string, region string")
    got = sorted(tuple(r) for r in relational.mask_cells(df, {"status": "Enviado", "region": "Norte"}).collect())
    assert got == [(1, "Enviado", "Norte"), (2, None, None), (3, None, None)]


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(5000).withColumnRenamed("id", "order_id")
    a = relational.sample_exact(df, "order_id", 100, seed=1)
    b = relational.sample_exact(df.repartition(5), "order_id", 100, seed=1)
    assert a.count() == 100 and sorted(a.collect()) == sorted(b.collect())
    assert relational.sample_exact(df, "order_id", 10_000, seed=1).count() == 5000


def test_slice_positions(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(40)], "order_id long")
    got = [r["order_id"] for r in relational.slice_positions(df, "order_id", 5, 7).orderBy("position").collect()]
    assert got == [12, 15, 18]
    assert relational.slice_positions(df, "order_id", 39, 45).count() == 2


def test_bucket_counts_default_bucket(spark):
    df = spark.createDataFrame([(0.0,), (9.99,), (10.0,), (49.9,), (50.0,), (-1.0,), (None,)], "price double")
    got = {r["bucket"]: r["n"] for r in aggregates.bucket_counts(
        df, "price", [0, 10, 20, 30, 50], "+50", {"n": F.count(F.lit(1))}).collect()}
    assert got == {"0": 2, "10": 1, "30": 1, "+50": 3}


def test_duplicate_keys_report(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "x"), (2, "y"), (3, None)], "order_id long, v string")
    got = sorted(tuple(r) for r in aggregates.duplicate_keys(df, "order_id").collect())
    assert got == [(1, 2, True), (2, 2, False)]


def test_profile_and_null_counts(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (None, "c")], "a long, b string")
    prof = {r["column_name"]: r for r in aggregates.table_profile(df).collect()}
    assert prof["a"]["non_null"] == 2 and prof["b"]["data_type"] == "string" and prof["a"]["cells"] == 6
    nulls = {r["column_name"]: r["nulls"] for r in aggregates.null_counts(df).collect()}
    assert nulls == {"a": 1, "b": 1}
