"""Tables written once per micro-batch, so a re-run batch never applies twice.

Structured Streaming may run a ``foreachBatch`` batch again after a failure,
with the same batch id.  Each batch therefore reads the newest version
written by an earlier batch and writes version ``batch_id`` in full, into a
folder of its own for every attempt.  Nothing is overwritten or deleted: an
interrupted attempt leaves a folder without Spark's ``_SUCCESS`` marker,
which readers ignore, and repeated attempts of one batch hold equal data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _attempts(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Completed attempts (version, folder), newest version first; checks one folder at a time."""
        path, fs = self._fs()
        if not fs.exists(path):
            return
        names = (status.getPath().getName() for status in fs.listStatus(path))
        found = [(int(n[len(VERSION_PREFIX):].split("_")[0]), n) for n in names if n.startswith(VERSION_PREFIX)]
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for version, name in sorted(found, reverse=True):
            if (before is None or version < before) and fs.exists(marker(f"{self.root}/{name}/_SUCCESS")):
                yield version, f"{self.root}/{name}"

    def _completed(self) -> dict[int, str]:
        """Completed attempts: version -> folder (any completed attempt will do)."""
        return dict(self._attempts())

    def versions(self) -> list[int]:
        """Completed versions, oldest first."""
        return sorted(self._completed())

    def latest_before(self, version: int) -> int | None:
        return next(self._attempts(version), (None,))[0]

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(next(folder for v, folder in self._attempts(version + 1) if v == version))

    def write(self, df: DataFrame, version: int, by: Sequence[str] = ()) -> str:
        """Write ``df`` as one version; returns the new folder."""
        attempt = f"{self.root}/{VERSION_PREFIX}{version:012d}_{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(*by).parquet(attempt)
        return attempt

    def newest_parts(self, schema: str, by: str) -> DataFrame:
        """For versions that hold some parts of the table only: each part (value
        of the partition column ``by``) from the newest version that has it."""
        folders = list(self._completed().values())
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, v string").option("basePath", self.root).parquet(*folders)
        # Reads no column data; one row for each part.
        newest = rows.groupBy(by).agg(F.max("v").alias("v"))
        return rows.join(F.broadcast(newest), [by, "v"], "left_semi").drop("v")

    def latest(self) -> DataFrame | None:
        folder = next(self._attempts(), None)
        return self.spark.read.parquet(folder[1]) if folder else None


class PartedTable:
    """A table in numbered parts, of which each version rewrites only some.

    An index with one row for each part names the folder that holds its newest
    copy.  Reading and rewriting the parts that a batch touches therefore costs
    the same after many versions as after a few.  ``by`` is the integer column
    with the number of the part; it is one of the columns in ``schema``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, by: str):
        self.spark, self.schema, self.by = spark, schema, by
        self.data, self.index = VersionedTable(spark, f"{root}/data"), VersionedTable(spark, f"{root}/index")

    def _folders(self, before: int | None) -> dict[int, str]:
        found = next(self.index._attempts(before), None)
        return {r.part: r.folder for r in self.spark.read.parquet(found[1]).collect()} if found else {}

    def read(self, parts: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The given parts, or all, as they were before version ``before``, or are now."""
        folders = self._folders(before)
        wanted = [folders[p] for p in (folders if parts is None else parts) if p in folders]
        empty = self.spark.createDataFrame([], self.schema)
        if not wanted:
            return empty
        return self.spark.read.schema(self.schema).option("basePath", self.data.root).parquet(*wanted).select(empty.columns)

    def write(self, rows: DataFrame, version: int) -> None:
        """Replace every part that occurs in ``rows``; the others stay as they are."""
        # Adaptive execution gives small parts one file and splits large ones among tasks.
        folder = self.data.write(rows.hint("rebalance", F.col(self.by)), version, by=[self.by])
        _, fs = self.data._fs()
        names = [s.getPath().getName() for s in fs.listStatus(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder))]
        new = {int(n.split("=")[1]): f"{folder}/{n}" for n in names if n.startswith(f"{self.by}=")}
        index = self._folders(version) | new
        self.index.write(self.spark.createDataFrame(list(index.items()), "part int, folder string").coalesce(1), version)
