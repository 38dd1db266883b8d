"""Mixing sources to target weights by capped water-filling.

Each source should fill a share of the mix in proportion to its weight, but none is
repeated more than `max_epochs` times.  Sources that would be are clamped there, and what
they can't take is shared among the others by weight, until no source is above its limit.

A source that fills one and a half times its own size gives every document once and half
of its words once more.  These fractions are sampled: documents stand in a seeded order of
hashes, and those before a bound, found to the document, are taken once more.  So a
source comes within half a document of its target, and reruns agree.

The bound is found by looking at ever finer ranges of hashes, a few thousand for each
source at a time, with words added up before anything is shuffled.  No source's documents
are ever gathered or sorted, however many they are; only totals of sources are joined.

Sizes are numbers of words, runs without ASCII white space.  Defined results: a null text
has size 0; rows without a source are a source of their own; a source without weight is
left out of the mix; rows that repeat both id and text are taken alike.  Input columns
named like the output columns are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import scratch_path

MAX_EPOCHS = 2
SEED = 13
HASH_BITS = 60
BITS_PER_PASS = 12


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _stored(table: DataFrame, name: str) -> DataFrame:
    """`table` written and read back, so that Spark knows its size when it is joined."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def water_fill(sources: DataFrame, share: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """`sources` (with `source_size` and `weight`) with the `target` of each.

    Targets add up to `share` of all sizes, unless every source is at its limit.
    """
    limit = F.col("source_size") * max_epochs
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        # The level only rises, so a source once clamped stays so.
        over = limit < F.col("weight") * level
        now = sources.agg(
            F.count_if(over).alias("clamped"),
            F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if now["clamped"] == clamped or not now["weight"]:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level).cast("double"))
        clamped, level = now["clamped"], (share * total - now["taken"]) / now["weight"]


def _bounds(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """By source: the hash before which documents are taken once more.

    `documents` has `source`, `size` and `code`; `sources` tells the words `rest` to take.
    """
    open_ranges = sources.where("rest > 0").select("source", "rest", F.lit(0).cast("bigint").alias("prefix"))
    found, bits = sources.where("rest <= 0").select("source", F.lit(0).cast("bigint").alias("bound")), 0
    running = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    while bits < HASH_BITS and not open_ranges.isEmpty():
        wide = open_ranges.withColumnsRenamed({"source": "in_source"})
        within = F.col("source").eqNullSafe(F.col("in_source")) & (F.shiftright("code", HASH_BITS - bits) == F.col("prefix"))
        bits += BITS_PER_PASS
        cells = (
            documents.join(wide, within)
            .groupBy("source", F.shiftright("code", HASH_BITS - bits).alias("cell"))
            .agg(F.sum("size").alias("words"), F.min("code").alias("low"), F.max("code").alias("high"), F.first("rest").alias("rest"))
            .withColumn("rest", F.col("rest") - F.coalesce(F.sum("words").over(running), F.lit(0)))
        )
        # The range in which the words to take run out; a single document goes where it is nearer.
        last = _stored(cells.where((F.col("rest") > 0) & (F.col("rest") <= F.col("words"))), "mixing-ranges")
        nearest = F.col("low") + F.when(F.col("words") <= 2 * F.col("rest"), 1).otherwise(0)
        found = found.unionByName(last.where("low = high").select("source", nearest.alias("bound")))
        open_ranges = last.where("low < high").select("source", "rest", F.col("cell").alias("prefix"))
    return found


def mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """`documents` with `size`, `source_size`, the source's `target` and the document's `repetitions`.

    `weights` has one row for each source: `source` and `weight`.  The mix has `share` times
    the words of all documents.
    """
    outputs = ("size", "source_size", "target", "repetitions")
    own = [c for c in documents.columns if c not in outputs]
    code = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 64 - HASH_BITS)
    sized = documents.select(
        F.struct(*own).alias("row"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), code.alias("code")
    )
    slim = _stored(sized.drop("row"), "mixing-sizes")
    weight = weights.select(F.col("source").alias("weighed"), F.col("weight").cast("double").alias("weight"))
    totals = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.join(weight, F.col("source").eqNullSafe(F.col("weighed")), "left").drop("weighed").fillna(0.0, ["weight"])
    filled = water_fill(_stored(totals, "mixing-sources"), share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = filled.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    bounds = _bounds(slim, sources).withColumnRenamed("source", "bounded")
    plan = sources.join(bounds, F.col("source").eqNullSafe(F.col("bounded")), "left")
    plan = _stored(plan.select(F.col("source").alias("planned"), "source_size", "target", "whole", "bound"), "mixing-plan")
    once_more = F.when(F.col("code") < F.col("bound"), 1).otherwise(0)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("planned"))).select(
        "row.*", "size", "source_size", "target", (F.col("whole") + once_more).cast("int").alias("repetitions")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    copies = F.when(F.col("repetitions") > 0, F.sequence(F.lit(1), F.col("repetitions")))
    return mixed.withColumn("repetitions", F.explode(copies)).drop("repetitions")
