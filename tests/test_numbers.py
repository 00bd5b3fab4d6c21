"""Sums and streams on inputs that the tables of a shop seldom hold."""

import math

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tesela.functions.numeric import exact_mean, exact_sum
from tesela.sources.csv_files import csv_roundtrip, fingerprint
from tesela.sources.tables import read_table
from tesela.streaming.sources import table_stream


def total(spark, values, of=exact_sum):
    return spark.createDataFrame([(v,) for v in values], "x double").agg(of("x")).first()[0]


def test_sums_keep_what_is_not_finite(spark):
    assert math.isnan(total(spark, [1.0, float("nan"), 3.0]))
    assert math.isnan(total(spark, [1.0, float("nan"), 3.0], exact_mean))
    assert total(spark, [1.0, float("inf"), None]) == math.inf
    assert total(spark, [0.1] * 10 + [None]) == 1.0
    assert total(spark, [1e30, 1.0]) == 1e30
    assert total(spark, [None]) is None


def test_fingerprint_notes_where_a_null_is(spark):
    rows = [spark.createDataFrame([row], "a string, b string") for row in [(None, "a"), ("a", None)]]
    assert fingerprint(rows[0]) != fingerprint(rows[1])


def test_csv_keeps_line_breaks(spark, scratch):
    df = spark.createDataFrame([(1, "two\nlines"), (2, 'a "quoted", text'), (3, None)], "id int, text string")
    assert csv_roundtrip(spark, df, f"{scratch}/csv", df.schema).count() == 3


def test_csv_round_trip_computes_its_input_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "")], "id int, text string").mapInArrow(
        counted, "id int, text string")
    back = csv_roundtrip(spark, df, f"{scratch}/csv", df.schema)
    assert computed.value == 4
    assert sorted(map(tuple, back.collect()), key=str) == [(1, "a"), (1, "a"), (2, ""), (None, None)]


@pytest.mark.parametrize("rows", [[], [(1, "a")]])
def test_csv_round_trip_finds_changed_rows(spark, scratch, rows):
    df = spark.createDataFrame(rows, "id int, text string")
    assert csv_roundtrip(spark, df, f"{scratch}/same", df.schema).count() == len(rows)
    if rows:  # a text that reads as a number loses its last zero
        with pytest.raises(ValueError, match="changed rows"):
            csv_roundtrip(spark, df.withColumn("text", F.lit("1.50")), f"{scratch}/changed", df.schema)


@pytest.mark.parametrize("layout", ["file", "parts"])
def test_stream_reads_each_table_layout(spark, scratch, layout):
    folder = data_dir("sf0.001")
    rows = read_table(spark, folder, "task_ops")
    if layout == "parts":
        folder = scratch
        rows.repartition(3).write.parquet(f"{scratch}/task_ops.parquet")
    query = (table_stream(spark, folder, "task_ops").writeStream.format("memory").queryName(f"stream_{layout}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(f"stream_{layout}").count() == rows.count()


def test_stream_of_a_missing_table_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        table_stream(spark, scratch, "task_ops")
