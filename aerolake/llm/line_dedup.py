"""Removal of lines that repeat across sites: menus, notices, syndicated passages.

How far a line spreads is the number of distinct sites it stands on.  Each line hash
gathers a HyperLogLog sketch of its sites; sketches merge by aggregation, so a line that
stands in a third of all documents costs each task one small sketch.  Lines whose
estimate lies within the sketch's error of the threshold get an exact distinct count,
so the decision is always that of exact counting.

Of a line on at least `min_sites` sites, one occurrence stays (in the document with the
smallest id, at its first place); all others are removed.  No content disappears from the
corpus, also when whole documents are copied between sites.

Occurrences meet their line's decision in a join.  Those of the most frequent lines are
dealt over many tasks, so no line's occurrences have to fit into one.

Everything runs as DataFrame expressions.  The text is split where it lies; only line
hashes and, for affected documents, places of removed lines are shuffled.

Defined results: lines are compared without white space around them; blank lines are
never removed; a null text stays null; rows without a site do not add to a line's spread;
rows repeated in every column keep the same lines; a row's other columns are untouched,
except that a column named like the output column is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import work_dir

MIN_SITES = 5
SKETCH_BITS = 10
FREQUENT_LINES = 1_000
SHARES = 64


def _lines(documents: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One row per non-blank line: its two hashes, site, document and place."""
    # Texts are hashed before they are split: what stands beside a generator runs once a line.
    hashed = documents.where(F.col(text_col).isNotNull()).select(
        F.col(site_col).cast("string").alias("site"),
        F.col(id_col).alias("doc"),
        F.xxhash64(text_col).alias("doc_hash"),
        F.split(text_col, "\n").alias("lines"),
    )
    split = hashed.select("site", "doc", "doc_hash", F.posexplode("lines").alias("place", "line"))
    bare = F.regexp_replace("line", r"^\s+|\s+$", "")
    return split.withColumn("line", bare).where("line != ''").select(
        F.xxhash64("line").alias("line"), F.crc32("line").alias("check"), "site", "doc", "doc_hash", "place"
    )


def _dealt(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """`lines` with a `share`: occurrences of frequent lines are dealt over `SHARES` of them by document."""
    by_document = F.pmod(F.xxhash64("doc", "doc_hash"), F.lit(SHARES)).cast("int")
    return lines.join(F.broadcast(frequent), ["line", "check"], "left").withColumn(
        "share", F.when(F.col("frequent"), by_document).otherwise(0)
    ).drop("frequent")


def boilerplate_occurrences(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Occurrences of the lines on at least `min_sites` sites, with the one that `stays`."""
    work_dir(lines.sparkSession)
    error = max(1.0, 3 * 1.04 / 2 ** (SKETCH_BITS / 2) * min_sites)
    spread = (
        lines.groupBy("line", "check")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min(F.struct("doc", "doc_hash", "place")).alias("stays"),
            F.count("*").alias("occurrences"),
        )
        .where(F.col("sites") >= min_sites - error)
        .checkpoint()
    )
    # At most `FREQUENT_LINES` rows: any other line has less than that fraction of all occurrences.
    frequent = spread.orderBy(F.desc("occurrences"), "line", "check").limit(FREQUENT_LINES).select(
        "line", "check", F.lit(True).alias("frequent")
    )
    shares = F.when(F.col("frequent"), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    spread = spread.join(F.broadcast(frequent), ["line", "check"], "left").withColumn("shares", shares)
    dealt = _dealt(lines, frequent)
    near = spread.where(F.col("sites") <= min_sites + error)
    exact = (
        dealt.join(near.select("line", "check", F.explode("shares").alias("share")), ["line", "check", "share"], "left_semi")
        .groupBy("line", "check")
        .agg(F.count_distinct("site").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    found = spread.where(F.col("sites") > min_sites + error).select("line", "check", "stays", "shares").unionByName(
        near.join(exact, ["line", "check"]).select("line", "check", "stays", "shares")
    )
    return dealt.join(found.select("line", "check", "stays", F.explode("shares").alias("share")), ["line", "check", "share"])


def remove_boilerplate(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """`documents` with repeated lines cut out of the text, and `lines_removed`."""
    lines = _lines(documents, id_col, text_col, site_col)
    removed = (
        boilerplate_occurrences(lines, min_sites)
        .where(F.struct("doc", "doc_hash", "place") != F.col("stays"))
        .groupBy("doc", "doc_hash")
        .agg(F.collect_set("place").alias("places"))
    )
    own = [c for c in documents.columns if c != "lines_removed"]
    kept = documents.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"))
    whole = F.col("row")[text_col]
    same = F.col("row")[id_col].eqNullSafe(F.col("doc")) & (F.xxhash64(whole) == F.col("doc_hash"))
    parts = F.split(whole, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "places")
    text = F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n")
    return kept.join(removed, same, "left").select(
        *[(F.when(F.col("places").isNull(), whole).otherwise(text) if c == text_col else F.col("row")[c]).alias(c) for c in own],
        F.coalesce(F.size("places"), F.lit(0)).alias("lines_removed"),
    )
