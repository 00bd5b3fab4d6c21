"""Parquet table access: one ``<name>.parquet`` per table below a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table lazily.

    Nothing is scanned until an action runs, so the projections and filters a
    job applies afterwards are pushed into the Parquet reader (ReadSchema and
    PushedFilters in the plan).
    """
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
