"""Streaming reads of the input tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vesta.sources.tables import SCHEMAS, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name``, oldest first.

    The table is either a folder ``<name>.parquet`` that files land in, or a
    single file of that name in ``folder``. The declared schema is required (no
    inference on a stream). Files are taken in modification order: all that are
    there, or at most ``max_files_per_trigger`` in each micro-batch.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
