"""Streaming sources over Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tesela.sources.schemas import SCHEMAS
from tesela.sources.tables import table_path


def _is_folder(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` is a folder, on whatever file system Spark finds it; None if there is nothing."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory() if files.exists(place) else None


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` as they arrive.

    The table is ``<name>.parquet`` in ``folder``, one file or a folder of part
    files, or else the folder ``<name>``.  A table that is in none of these
    places raises ``FileNotFoundError``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    for path in (table_path(folder, name), f"{folder}/{name}"):
        found = _is_folder(spark, path)
        if found:
            return reader.parquet(path)
        if found is False:
            return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    raise FileNotFoundError(f"no table {name} in {folder}")
