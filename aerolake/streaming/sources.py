"""Streaming reads of stored tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerolake.session import configure_session, table_path


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder; a table stored as one file streams that file.

    The file source records every file it has read in the query checkpoint, so a
    restarted query picks up only files it has not processed.
    """
    configure_session(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = [f.rstrip("/") for f in spark.read.schema(schema).parquet(path).inputFiles()]
    if files == [path.rstrip("/")] or (len(files) == 1 and files[0].endswith("/" + posixpath.basename(path.rstrip("/")))):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the input table `name` of a folder of tables."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    return stream_parquet(spark, path, schema, max_files_per_trigger)
