"""Reading the warehouse's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aerolake.session import configure_session, table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored under `root` (`<root>/<name>.parquet`)."""
    configure_session(spark)
    return spark.read.parquet(table_path(root, name))


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
