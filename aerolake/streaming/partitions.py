"""Tables whose partitions are replaced together and come into force in one step.

Tables of one folder are partitioned by the service period and hash bucket of their
flights.  A change writes the partitions it touches, of any number of these tables, under
a new version.  Only when all their data is complete does one small file name that version
as current, so a change that stops half-way leaves all tables as they were, and readers see
either all of it or nothing.  Replaced versions stay on storage as history.

A table derived from another one notes for each partition which version of its source it
was made from.  `behind` compares these, so a refresh recomputes what changed and no more,
also after a stop.

`show_in` makes the tables readable in a catalog, as views that look up what is current
each time they are read.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.operators.ids import run_concurrently
from aerolake.sources.tables import stored_table

PARTITION_COLS = ["_period", "_bucket"]
PARTITION_SCHEMA = "_period string, _bucket int"
VERSION_SCHEMA = f"name string, {PARTITION_SCHEMA}, _version string, number bigint, source string"

_PLACE = ["_period", "_bucket", "_version"]


def _place(name: Column) -> Column:
    """Which folder of which table a row lies in, as one text."""
    return F.concat_ws("/", name, *_PLACE)


class PartitionedTables:
    """The tables under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self, name: str) -> DataFrame | None:
        """The partitions of a table with the version in force and the `source` it was made from."""
        versions = stored_table(self.spark, f"{self.path}/versions", VERSION_SCHEMA)
        if versions is None:
            return None
        newest = F.max_by(F.struct("_version", "source"), "number").alias("newest")
        return versions.where(F.col("name") == name).groupBy(*PARTITION_COLS).agg(newest).select(*PARTITION_COLS, "newest.*")

    def behind(self, name: str, source: DataFrame) -> DataFrame:
        """Partitions of `source` (as given by `current`) that a derived table has not taken in."""
        taken = self.current(name)
        source = source.select(*PARTITION_COLS, F.col("_version").alias("source"))
        return source if taken is None else source.join(taken.drop("_version"), [*PARTITION_COLS, "source"], "left_anti")

    def read(self, name: str, schema: T.StructType, touched: DataFrame | None = None) -> DataFrame | None:
        """A table as it is now, with its partition columns, or only its `touched` partitions.

        None if nothing of it was ever stored.  Other versions' folders are not read.
        """
        current = self.current(name)
        if current is None:
            return None
        if touched is not None:
            current = current.join(touched, PARTITION_COLS, "left_semi")
        others = T.StructType([f for f in schema if f.name not in PARTITION_COLS])
        rows = stored_table(self.spark, f"{self.path}/{name}", f"{others.toDDL()}, {PARTITION_SCHEMA}, _version string")
        wanted = current.agg(F.collect_set(_place(F.lit(name)))).scalar()
        return None if rows is None else rows.where(F.array_contains(wanted, _place(F.lit(name)))).drop("_version")

    def whole(self) -> DataFrame:
        """The one partition of a table that is always replaced as a whole."""
        return self.spark.createDataFrame([("all", 0)], PARTITION_SCHEMA)

    def replace(self, changes: dict[str, tuple[DataFrame, DataFrame]]) -> None:
        """Replace partitions of several tables in one step.

        `changes` gives for each table the new rows and the partitions they replace,
        which may tell their `source`.  Rows without partition columns belong to `whole`.
        """
        version = f"v{uuid.uuid4().hex}"

        def writer(name: str, rows: DataFrame):
            if "_period" in rows.columns:
                rows = rows.hint("rebalance", *PARTITION_COLS)
            else:
                rows = rows.withColumns({"_period": F.lit("all"), "_bucket": F.lit(0)})
            layout = rows.withColumn("_version", F.lit(version)).write.mode("append").partitionBy("_version", *PARTITION_COLS)
            return lambda: layout.parquet(f"{self.path}/{name}")

        run_concurrently({name: writer(name, rows) for name, (rows, _) in changes.items()})
        known = stored_table(self.spark, f"{self.path}/versions", VERSION_SCHEMA)
        number = 1 + ((known.agg(F.max("number")).first()[0] or 0) if known is not None else 0)
        named = None
        for name, (_, partitions) in changes.items():
            source = F.col("source") if "source" in partitions.columns else F.lit(None).cast("string").alias("source")
            rows = partitions.select(
                F.lit(name).alias("name"), *PARTITION_COLS, F.lit(version).alias("_version"), F.lit(number).cast("bigint").alias("number"), source
            )
            named = rows if named is None else named.unionByName(rows)
        named.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def show_in(self, database: str, tables: dict[str, DataFrame]) -> None:
        """Views of the named tables in a database, with the columns of the given ones.

        A table of such a name that is no view keeps its data under another name.
        """
        present = {t.name: t.tableType for t in self.spark.catalog.listTables(database)}
        in_force = f"""SELECT collect_set(concat_ws('/', name, _period, _bucket, newest)) FROM (
            SELECT name, _period, _bucket, max_by(_version, number) AS newest FROM parquet.`{self.path}/versions`
            GROUP BY name, _period, _bucket)"""

        def show(name: str, table: DataFrame) -> None:
            if present.get(name.lower(), "VIEW") != "VIEW":
                self.spark.sql(f"ALTER TABLE {database}.`{name}` RENAME TO {database}.`{name}_replaced_{uuid.uuid4().hex[:8]}`")
            view, columns = f"CREATE OR REPLACE VIEW {database}.`{name}` AS", [c for c in table.columns if c not in _PLACE]
            try:
                self.spark.sql(f"""{view} SELECT {", ".join(f"`{c}`" for c in columns)} FROM parquet.`{self.path}/{name}`
                    WHERE array_contains(({in_force}), concat_ws('/', '{name}', _period, _bucket, _version))""")
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                # A table that never had a row has no files to read columns from.
                nulls = (f"CAST(NULL AS {table.schema[c].dataType.simpleString()}) AS `{c}`" for c in columns)
                self.spark.sql(f"{view} SELECT {', '.join(nulls)} WHERE false")

        run_concurrently({name: partial(show, name, table) for name, table in tables.items()})
