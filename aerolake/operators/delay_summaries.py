"""Departure-delay percentiles of any span of days, from one small stored summary per airport and day.

A summary is a quantile sketch of bounded size.  Sketches merge without losing their error
bound, so a month, a season or any other choice of days is answered from the summaries
alone, however many flights they stand for.  A day's summary is made anew only when its
delays changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.insights import period_of
from aerolake.streaming.partitions import PARTITION_COLS

# Values kept per level of a sketch: a rank error of about 0.3%.
SKETCH_SIZE = 1000
DAY_KEYS = [*PARTITION_COLS, "departure_airport", "flight_date_clean"]
GRAINS = ["month", "quarter", "season", "year"]


def daily_summaries(af: DataFrame) -> DataFrame:
    """Flights and a sketch of their delays per airport and day of analysis rows with partition columns.

    `fingerprint` tells whether the delays of a day are the same as before, in any order.
    """
    delay = F.col("departure_delay_min_clean")
    return af.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("flights"),
        F.coalesce(F.sum(F.xxhash64(delay).cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias("fingerprint"),
        F.kll_sketch_agg_double(delay, SKETCH_SIZE).alias("sketch"),
        F.lit(1).alias("revision"),
    )


def renew_changed_days(fresh: DataFrame, stored: DataFrame | None) -> DataFrame:
    """`fresh` summaries, but the `stored` one of each day whose delays are still the same.

    `revision` counts how often a day's summary was made.
    """
    if stored is None:
        return fresh
    summary = ["flights", "fingerprint", "sketch", "revision"]
    old = stored.select(*DAY_KEYS, F.struct(*summary).alias("old"))
    same = (F.col("old.flights") == F.col("flights")) & (F.col("old.fingerprint") == F.col("fingerprint"))
    renewed = F.struct("flights", "fingerprint", "sketch", (F.coalesce("old.revision", F.lit(0)) + 1).alias("revision"))
    chosen = fresh.join(old, DAY_KEYS, "left").select(*DAY_KEYS, F.when(same, F.col("old")).otherwise(renewed).alias("summary"))
    return chosen.select(*DAY_KEYS, *[f"summary.{c}" for c in summary])


def delay_percentiles(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flights, p50, p90 and p99 of the delay per airport over all given summaries, or also per `by`.

    Each percentile is a delay that occurred, or null where no delay is known.
    """
    merged = summaries.groupBy("departure_airport", *by).agg(
        F.sum("flights").cast("bigint").alias("flights"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_delays")
    )
    known = F.kll_sketch_get_n_double("_delays") > 0
    at = lambda rank: F.when(known, F.kll_sketch_get_quantile_double("_delays", F.lit(rank)))
    return merged.select("departure_airport", *by, "flights", at(0.5).alias("p50"), at(0.9).alias("p90"), at(0.99).alias("p99"))


def delay_percentile_history(summaries: DataFrame) -> DataFrame:
    """Delay percentiles per airport for every month, quarter, season (all years pooled) and year."""
    periods = [F.struct(F.lit(g).alias("grain"), period_of(F.col("flight_date_clean"), g).alias("period")) for g in GRAINS]
    return delay_percentiles(summaries.select("*", F.inline(F.array(*periods))), ["grain", "period"])
