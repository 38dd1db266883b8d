"""Streaming jobs over the live poll feed and newly landed files.

Every job runs a Structured Streaming query with a checkpoint folder, so a stopped
job resumes where it left off: the file source remembers which files it has read,
and sinks are idempotent per micro-batch (file sink, or batch-keyed overwrites), so
a replayed batch never double-applies.  `trigger(availableNow=True)` processes what
is there and stops; with a processing-time trigger the same code runs continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.marts import at_airports, is_cancelled_status
from aerolake.functions.text import upper_code
from aerolake.schemas import ANALYSED_AIRPORTS
from aerolake.sources.flight_files import malformed_objects, raw_flight_records, records_and_rejects
from aerolake.sources.polls import poll_records
from aerolake.sources.tables import stored_table
from aerolake.streaming.survivors import FILE_RANK, PARTITION_COLS, POLL_RANK, SurvivorStore


def _run(writer, available_now: bool = True, processing_time: str | None = None) -> None:
    """Start a configured stream writer and, for an available-now trigger, wait for it."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    else:
        writer.trigger(processingTime=processing_time or "1 minute").start()


def for_each_batch(rows: DataFrame, apply: Callable[[DataFrame], None], checkpoint: str) -> None:
    """Hand every micro-batch to `apply`, which has to bear being given a batch again."""
    _run(rows.writeStream.foreachBatch(lambda batch, _: apply(batch)).option("checkpointLocation", checkpoint))


def poll_feed_to_table(polls: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> None:
    """Append each distinct poll (by poll_id) to the raw poll table, once.

    A delivery and its repeats carry the same `polled_at`, so the table is partitioned by
    its day and a batch is compared only with the days it touches: nothing but the progress
    checkpoint is kept between batches, however long the feed runs.  Each batch writes its
    own `batch=<id>` folder, which a replay after a failure overwrites.
    """
    sink = sink_path.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.date_format("polled_at", "yyyy-MM-dd"), F.lit("unknown"))
        new = poll_records(batch).dropDuplicates(["poll_id"]).withColumn("polled_day", day).persist()
        stored = stored_table(batch.sparkSession, sink, "poll_id bigint, batch bigint, polled_day string")
        out = new
        if stored is not None:
            days = [r["polled_day"] for r in new.select("polled_day").distinct().collect()]
            known = stored.where((F.col("batch") != batch_id) & F.col("polled_day").isin(days)).select(F.col("poll_id").alias("_known"))
            out = new.join(known, F.col("poll_id").eqNullSafe(F.col("_known")), "left_anti")
        out.write.mode("overwrite").partitionBy("polled_day").parquet(f"{sink}/batch={batch_id}")
        new.unpersist()

    _run(polls.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), available_now)


def upsert_polls(
    polls: DataFrame,
    store: SurvivorStore,
    checkpoint: str,
    on_batch: Callable[[DataFrame], None] | None = None,
    available_now: bool = True,
) -> None:
    """Upsert every micro-batch of polls into a survivor store by flight event.

    `on_batch` receives the touched (period, bucket) partitions after each merge, to
    refresh state that is derived from the store (such as live marts).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = store.upsert(poll_records(batch), POLL_RANK)
        if on_batch is not None and not touched.isEmpty():
            on_batch(touched)

    writer = polls.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    _run(writer, available_now)


def upsert_objects(
    objects: DataFrame,
    store: SurvivorStore,
    checkpoint: str,
    on_batch: Callable[[DataFrame], None] | None = None,
    quarantine: str | None = None,
) -> None:
    """Upsert the records of newly landed objects into a survivor store by flight event.

    Rejected objects are listed under `quarantine`, each batch in its own folder.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if quarantine is not None:
            malformed_objects(batch).write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")
        touched = store.upsert(raw_flight_records(batch), FILE_RANK)
        if on_batch is not None and not touched.isEmpty():
            on_batch(touched)

    _run(objects.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))


class BucketedMart:
    """A mart kept as partial aggregates per store partition, refreshed for touched partitions only.

    Each refresh recomputes the partials of the touched (period, bucket) partitions
    from the store and overwrites just those, so re-running a batch cannot double
    count.  The mart itself is the sum of the partials.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], partial: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.partial = partial

    def refresh(self, store: SurvivorStore, touched: DataFrame) -> None:
        partials = self.partial(store.silver(touched))
        # A marker row per touched partition makes sure every touched partition is
        # rewritten, even when none of its flights counts toward the mart any more.
        markers = touched
        for field in partials.schema.fields:
            if field.name not in PARTITION_COLS:
                markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
        out = partials.withColumn("_marker", F.lit(None).cast("boolean")).unionByName(
            markers.withColumn("_marker", F.lit(True))
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLS)
            .parquet(self.path)
        )

    def read(self, store: SurvivorStore) -> DataFrame:
        """The partials; none before the first refresh."""
        empty = self.partial(store.silver()).limit(0)
        rows = stored_table(self.spark, self.path, f"{empty.schema.toDDL()}, _marker boolean")
        return empty if rows is None else rows.where(F.col("_marker").isNull()).drop("_marker")


def airport_mart_partials(silver: DataFrame, airports=ANALYSED_AIRPORTS) -> DataFrame:
    """Per store partition and departure airport: departures, delay sum and cancellations."""
    return at_airports(silver, airports).groupBy(*PARTITION_COLS, "dep_iata").agg(
        F.count(F.lit(1)).cast("bigint").alias("_n"),
        F.sum("dep_delay").cast("bigint").alias("_delay"),
        F.count_if(is_cancelled_status(F.col("flight_status"))).cast("bigint").alias("_cancelled"),
    )


def airport_mart_from_partials(partials: DataFrame) -> DataFrame:
    """The airport mart (kpi_by_airport's columns) from summed partials."""
    agg = partials.groupBy("dep_iata").agg(
        F.sum("_n").alias("total_departures"), F.sum("_delay").alias("_delay"), F.sum("_cancelled").alias("cancelled_flights")
    ).where(F.col("total_departures") > 0)
    return agg.select(
        "dep_iata",
        F.col("total_departures").cast("bigint"),
        (F.col("_delay").cast("double") / F.col("total_departures").cast("double")).alias("average_departure_delay"),
        F.col("cancelled_flights").cast("bigint"),
        (F.col("cancelled_flights").cast("double") / F.col("total_departures").cast("double") * F.lit(100.0)).alias(
            "cancellation_rate"
        ),
    )


def board_partials(silver: DataFrame, airports=ANALYSED_AIRPORTS) -> DataFrame:
    """Per store partition, analysed airport and service day: flights, departed, cancelled, delay sum."""
    rows = silver.select(
        *PARTITION_COLS,
        upper_code(F.col("dep_iata")).alias("departure_airport"),
        "flight_date",
        "dep_actual",
        "flight_status",
        "dep_delay",
    ).where(F.col("departure_airport").isin(list(airports)) & F.col("flight_date").isNotNull())
    return rows.groupBy(*PARTITION_COLS, "departure_airport", "flight_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("_n"),
        F.count("dep_actual").cast("bigint").alias("_departed"),
        F.count_if(is_cancelled_status(F.col("flight_status"))).cast("bigint").alias("_cancelled"),
        F.sum("dep_delay").cast("bigint").alias("_delay"),
    )


def board_from_partials(partials: DataFrame) -> DataFrame:
    """The live airport board from summed partials."""
    agg = partials.groupBy("departure_airport", "flight_date").agg(
        F.sum("_n").alias("flights"), F.sum("_departed").alias("departed"), F.sum("_cancelled").alias("cancelled"), F.sum("_delay").alias("_delay")
    ).where(F.col("flights") > 0)
    return agg.select(
        "departure_airport",
        "flight_date",
        F.col("flights").cast("bigint"),
        F.col("departed").cast("bigint"),
        F.col("cancelled").cast("bigint"),
        (F.col("_delay").cast("double") / F.col("flights").cast("double")).alias("avg_dep_delay"),
    )


def file_stream_to_records(
    objects: DataFrame, records_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> None:
    """Turn each newly arrived JSON object into raw records exactly once; quarantine rejects.

    Each micro-batch overwrites its own `batch=<id>` folder, so a batch replayed
    after a failure replaces its earlier partial output instead of adding to it.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = records_and_rejects(batch).persist()
        rows.where("accepted").drop("accepted", "size").write.mode("overwrite").parquet(
            f"{records_path.rstrip('/')}/batch={batch_id}"
        )
        rows.where(~F.col("accepted")).select(F.col("src_file").alias("name"), "size").write.mode("overwrite").parquet(
            f"{quarantine_path.rstrip('/')}/batch={batch_id}"
        )
        rows.unpersist()

    writer = objects.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    _run(writer, available_now)
