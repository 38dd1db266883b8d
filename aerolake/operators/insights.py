"""Analyses over the analysis frame and Silver: trends, rankings, slices and maps.

Every analysis aggregates first (partial + final hash aggregation, which absorbs the
hot airport and airline keys) and only then ranks or windows, so windows run over
aggregated rows — months, days or airlines per airport — never over flight rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.calendar import is_weekend, quarter_label, year_month
from aerolake.functions.numbers import percent
from aerolake.functions.text import strip_ws, upper_code
from aerolake.operators.ids import bounded_broadcast
from aerolake.operators.reports import _fixed_domain, kpi_summary
from aerolake.schemas import ANALYSED_AIRPORTS

def _rows() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def _cancellations() -> Column:
    return F.count_if(F.col("is_cancelled")).cast("bigint")


def traffic_growth(af: DataFrame) -> DataFrame:
    """Month-over-month departures per airport, gap months filled with 0.

    Each observed month also gives the empty months before the next observed one, so
    the frame is aggregated once and the windows see one row per month, not per flight.
    """
    counts = af.groupBy("departure_airport", "month").agg(_rows().alias("departures"))
    w = Window.partitionBy("departure_airport").orderBy("month")
    starts = counts.withColumn("_from", F.to_date(F.concat("month", F.lit("-01"))))
    spans = starts.withColumn("_to", F.coalesce(F.add_months(F.lead("_from").over(w), -1), F.col("_from")))
    filled = spans.select(
        "departure_airport",
        F.posexplode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH"))).alias("_gap", "_m"),
        F.col("departures").alias("_n"),
    ).select(
        "departure_airport",
        year_month(F.col("_m")).alias("month"),
        F.when(F.col("_gap") == 0, F.col("_n")).otherwise(0).cast("bigint").alias("departures"),
    )
    out = filled.withColumn("prev_departures", F.lag("departures").over(w).cast("bigint"))
    return out.select(
        "departure_airport",
        "month",
        "departures",
        "prev_departures",
        (F.col("departures") - F.col("prev_departures")).cast("bigint").alias("change"),
        F.when(F.col("prev_departures") != 0, percent(F.col("departures") - F.col("prev_departures"), F.col("prev_departures"))).alias(
            "change_pct"
        ),
    )


_GRAIN_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def period_of(d: Column, grain: str) -> Column:
    """Period label of a date at a grain: day, month, quarter, year or season."""
    if grain in _GRAIN_FORMATS:
        return F.date_format(d, _GRAIN_FORMATS[grain])
    if grain == "quarter":
        return quarter_label(d)
    if grain == "season":
        from aerolake.functions.calendar import season

        return season(d)
    raise ValueError(f"unknown grain {grain!r}")


def cancellations_over_time(af: DataFrame, grain: str = "month") -> DataFrame:
    """Flights, cancellations and cancellation rate per day, month or year."""
    if grain not in _GRAIN_FORMATS:
        raise ValueError("grain must be day, month or year")
    agg = af.groupBy(period_of(F.col("flight_date_clean"), grain).alias("period")).agg(
        _rows().alias("flights"), _cancellations().alias("cancellations")
    )
    return agg.withColumn("cancellation_rate_pct", percent(F.col("cancellations"), F.col("flights")))


def weekday_vs_weekend(af: DataFrame) -> DataFrame:
    """Departures, observed days and departures per day for weekdays and weekends."""
    per_day = af.groupBy("flight_date_clean").agg(_rows().alias("_n"))
    per_day = per_day.withColumn("day_type", F.when(is_weekend(F.col("flight_date_clean")), "weekend").otherwise("weekday"))
    out = _fixed_domain(
        per_day,
        "day_type",
        ["weekday", "weekend"],
        {
            "departures": lambda hit: F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).cast("bigint"),
            "days": lambda hit: F.count_if(hit).cast("bigint"),
        },
    )
    return out.select(
        F.col("label").alias("day_type"),
        "departures",
        "days",
        F.try_divide(F.col("departures").cast("double"), F.col("days").cast("double")).alias("per_day"),
    )


def cancellation_extremes(af: DataFrame, min_flights: int = 2000, n: int = 5) -> DataFrame:
    """Highest and lowest cancellation rates and most cancellations, for airlines and airports.

    One aggregate by airline and airport feeds both scopes, and each member is placed in
    all three lists at once.
    """
    pairs = af.groupBy("airline", "departure_airport").agg(_rows().alias("flights"), _cancellations().alias("cancellations"))
    member = lambda scope, col: F.struct(F.lit(scope).alias("scope"), F.col(col).alias("member"), "flights", "cancellations")
    pool = (
        pairs.select(F.inline(F.array(member("airline", "airline"), member("airport", "departure_airport"))))
        .groupBy("scope", "member")
        .agg(F.sum("flights").alias("flights"), F.sum("cancellations").alias("cancellations"))
        .where((F.col("scope") == "airport") | (F.col("flights") >= F.lit(min_flights)))
        .withColumn("cancellation_rate_pct", percent(F.col("cancellations"), F.col("flights")))
    )
    lists = {
        "highest": F.col("cancellation_rate_pct").desc(),
        "lowest": F.col("cancellation_rate_pct").asc(),
        "most": F.col("cancellations").desc(),
    }
    placed = pool.withColumns(
        {f"_{name}": F.row_number().over(Window.partitionBy("scope").orderBy(order, F.col("member").asc())) for name, order in lists.items()}
    )
    places = F.array(*[F.struct(F.lit(name).alias("list"), F.col(f"_{name}").alias("position")) for name in lists])
    out = placed.select("*", F.inline(F.filter(places, lambda p: p["position"] <= F.lit(n))))
    return out.select("scope", "list", "position", "member", "flights", "cancellations", "cancellation_rate_pct")


def aircraft_activity(af: DataFrame) -> DataFrame:
    """Departures and active days per airline, airport and aircraft registration."""
    keys = ["airline", "departure_airport", "aircraft_registration"]
    per_day = af.groupBy(*keys, "flight_date_clean").agg(_rows().alias("_n"))
    return per_day.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("departures"), F.count(F.lit(1)).cast("bigint").alias("days")
    )


def traffic_concentration(
    silver: DataFrame,
    airports_ref: DataFrame,
    airports: Sequence[str] = ANALYSED_AIRPORTS,
    airlines: Sequence[str] = (),
    months: Sequence[str] = (),
    seasons: Sequence[str] = (),
) -> DataFrame:
    """Outbound and inbound flights between each analysed airport and every other airport.

    Optional filters select the map's slice: airline names (stripped), months
    ('yyyy-MM') and seasons of the flight date; an empty list means no filter.
    Each flight is read once and emitted in both roles (`inline`), then aggregated;
    the airport reference table (bounded) is broadcast after a size check.
    """
    from aerolake.functions.calendar import season

    dated = silver.where(F.col("flight_date").isNotNull())
    if airlines:
        dated = dated.where(strip_ws(F.col("airline_name")).isin(list(airlines)))
    if months:
        dated = dated.where(year_month(F.col("flight_date")).isin(list(months)))
    if seasons:
        dated = dated.where(season(F.col("flight_date")).isin(list(seasons)))
    dated = dated.select(
        upper_code(F.col("dep_iata")).alias("_dep"), upper_code(F.col("arr_iata")).alias("_arr")
    )
    roles = dated.select(
        F.inline(
            F.array(
                F.struct(F.col("_dep").alias("airport"), F.col("_arr").alias("other_airport"), F.lit(1).alias("_out"), F.lit(0).alias("_in")),
                F.struct(F.col("_arr").alias("airport"), F.col("_dep").alias("other_airport"), F.lit(0).alias("_out"), F.lit(1).alias("_in")),
            )
        )
    ).where(
        F.col("airport").isin(list(airports))
        & F.col("other_airport").isNotNull()
        & (F.col("other_airport") != F.col("airport"))
    )
    agg = roles.groupBy("airport", "other_airport").agg(
        F.sum("_out").cast("bigint").alias("outbound"), F.sum("_in").cast("bigint").alias("inbound")
    )
    ref = bounded_broadcast(
        airports_ref.select(F.col("iata").alias("other_airport"), "latitude", "longitude", "city")
    )
    return agg.join(ref, "other_airport", "left").select(
        "airport", "other_airport", "outbound", "inbound", "latitude", "longitude", "city"
    )


def traffic_concentration_slices(
    silver: DataFrame,
    airports_ref: DataFrame,
    airports: Sequence[str] = ANALYSED_AIRPORTS,
    airlines: Sequence[str] = (),
    months: Sequence[str] = (),
    seasons: Sequence[str] = (),
) -> DataFrame:
    """The traffic map of every airline, month and season, with the filters of `traffic_concentration`.

    Flights are first counted by airline, month and route; only these counts are placed in
    the three slices and both directions.  Filters compare values exactly.
    """
    from aerolake.functions.calendar import season

    routes = silver.where(F.col("flight_date").isNotNull()).groupBy(
        F.coalesce("airline_name", F.lit("Unknown")).alias("airline"),
        year_month(F.col("flight_date")).alias("month"),
        season(F.col("flight_date")).alias("season"),
        upper_code(F.col("dep_iata")).alias("_dep"),
        upper_code(F.col("arr_iata")).alias("_arr"),
    ).agg(_rows().alias("_n"))
    for column, values in (("airline", airlines), ("month", months), ("season", seasons)):
        if values:
            routes = routes.where(F.col(column).isin(list(values)))

    def direction(airport: str, other: str, outbound: Column, inbound: Column) -> Column:
        return F.struct(F.col(airport).alias("airport"), F.col(other).alias("other_airport"), outbound.alias("_out"), inbound.alias("_in"))

    n, none = F.col("_n"), F.lit(0).cast("bigint")
    ends = routes.select("airline", "month", "season", F.inline(F.array(direction("_dep", "_arr", n, none), direction("_arr", "_dep", none, n)))).where(
        F.col("airport").isin(list(airports)) & (F.col("other_airport") != F.col("airport"))
    )
    slices = [F.struct(F.lit(kind).alias("slice_by"), F.col(kind).alias("slice_value")) for kind in ("airline", "month", "season")]
    keys = ["slice_by", "slice_value", "airport", "other_airport"]
    counts = ends.select("airport", "other_airport", "_out", "_in", F.inline(F.array(*slices))).groupBy(*keys).agg(
        F.sum("_out").alias("outbound"), F.sum("_in").alias("inbound")
    )
    ref = bounded_broadcast(airports_ref.select(F.col("iata").alias("other_airport"), "latitude", "longitude", "city"))
    return counts.join(ref, "other_airport", "left").select(*keys, "outbound", "inbound", "latitude", "longitude", "city")


def traffic_share(af: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Each analysed airport's departures and percentage share of all frame rows."""
    measures = {"departures": lambda hit: F.count_if(hit).cast("bigint"), "all_departures": lambda hit: _rows()}
    return _fixed_domain(af, "departure_airport", airports, measures).select(
        F.col("label").alias("departure_airport"),
        "departures",
        percent(F.col("departures"), F.col("all_departures")).alias("share_pct"),
    )


def arrivals_vs_departures(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Departures and arrivals per analysed airport and month, both directions of traffic."""
    dated = silver.where(F.col("flight_date").isNotNull()).select(
        year_month(F.col("flight_date")).alias("month"),
        upper_code(F.col("dep_iata")).alias("_dep"),
        upper_code(F.col("arr_iata")).alias("_arr"),
    )
    roles = dated.select(
        "month",
        F.inline(
            F.array(
                F.struct(F.col("_dep").alias("airport"), F.lit(1).alias("_d"), F.lit(0).alias("_a")),
                F.struct(F.col("_arr").alias("airport"), F.lit(0).alias("_d"), F.lit(1).alias("_a")),
            )
        ),
    ).where(F.col("airport").isin(list(airports)))
    return roles.groupBy("airport", "month").agg(
        F.sum("_d").cast("bigint").alias("departures"), F.sum("_a").cast("bigint").alias("arrivals")
    )


def monthly_airport_scorecard(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Per airport and month: volume, cancellations, delay, arrivals, share and leading airline.

    Airport, airline and cancellation follow the analysis frame's rules.  Each flight is read
    once, as a departure of one airport and an arrival at another, and reduced to airport,
    month and airline; everything else comes from that small table.
    """
    flights = silver.where(F.col("flight_date").isNotNull()).select(
        year_month(F.col("flight_date")).alias("month"),
        F.coalesce(strip_ws(F.col("airline_name")), F.lit("Unknown")).alias("airline"),
        (F.lower(strip_ws(F.coalesce("flight_status", F.lit("")))) == F.lit("cancelled")).alias("_cancelled"),
        "dep_delay",
        F.inline(
            F.array(
                F.struct(upper_code(F.col("dep_iata")).alias("departure_airport"), F.lit(True).alias("_departs")),
                F.struct(upper_code(F.col("arr_iata")).alias("departure_airport"), F.lit(False).alias("_departs")),
            )
        ),
    ).where(F.col("departure_airport").isin(list(airports)))
    per_airline = flights.groupBy("departure_airport", "month", "airline").agg(
        F.count_if("_departs").alias("_n"),
        F.count_if(~F.col("_departs")).alias("_arrivals"),
        F.count_if(F.col("_departs") & F.col("_cancelled")).alias("_cancellations"),
        F.sum(F.when(F.col("_departs"), F.col("dep_delay"))).alias("_delay"),
        F.count(F.when(F.col("_departs"), F.col("dep_delay"))).alias("_delays"),
    )
    leading = F.min(F.when(F.col("_n") > 0, F.struct((-F.col("_n")).alias("order"), "airline")))
    months = per_airline.groupBy("departure_airport", "month").agg(
        F.sum("_n").cast("bigint").alias("departures"),
        F.sum("_cancellations").cast("bigint").alias("cancellations"),
        F.try_divide(F.sum("_delay").cast("double"), F.sum("_delays").cast("double")).alias("avg_departure_delay_min"),
        F.sum("_arrivals").cast("bigint").alias("arrivals"),
        leading["airline"].alias("top_airline"),
    ).where(F.col("departures") > 0)
    month_total = F.sum("departures").over(Window.partitionBy("month"))
    return months.select(
        "departure_airport",
        "month",
        "departures",
        "cancellations",
        percent(F.col("cancellations"), F.col("departures")).alias("cancellation_rate_pct"),
        "avg_departure_delay_min",
        "arrivals",
        percent(F.col("departures"), month_total).alias("share_pct"),
        "top_airline",
    )


def airline_monthly_trend(af: DataFrame) -> DataFrame:
    """Per airline and month: departures, cancellation rate, mean delay and rank that month."""
    agg = af.groupBy("airline", "month").agg(
        _rows().alias("departures"),
        _cancellations().alias("_c"),
        F.avg("departure_delay_min_clean").alias("avg_departure_delay_min"),
    )
    w = Window.partitionBy("month").orderBy(F.col("departures").desc())
    return agg.select(
        "airline",
        "month",
        "departures",
        percent(F.col("_c"), F.col("departures")).alias("cancellation_rate_pct"),
        F.col("avg_departure_delay_min").cast("double"),
        F.rank().over(w).cast("int").alias("month_rank"),
    )


def route_delay_profile(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Per route from an analysed airport: flights, cancellations, mean departure and arrival delay."""
    routes = silver.select(
        upper_code(F.col("dep_iata")).alias("departure_airport"),
        upper_code(F.col("arr_iata")).alias("arrival_airport"),
        (F.lower(strip_ws(F.col("flight_status"))) == F.lit("cancelled")).alias("_c"),
        "dep_delay",
        "arr_delay",
    ).where(F.col("departure_airport").isin(list(airports)))
    return routes.groupBy("departure_airport", "arrival_airport").agg(
        _rows().alias("flights"),
        F.count_if(F.col("_c")).cast("bigint").alias("cancellations"),
        F.avg("dep_delay").cast("double").alias("avg_dep_delay"),
        F.avg("arr_delay").cast("double").alias("avg_arr_delay"),
    )


def airline_airport_pivot(af: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS) -> DataFrame:
    """Departures per airline with one column per analysed airport and their total."""
    wide = af.groupBy("airline").pivot("departure_airport", list(airports)).agg(_rows())
    cols = [F.coalesce(F.col(a), F.lit(0)).cast("bigint").alias(a.lower()) for a in airports]
    out = wide.select("airline", *cols)
    total = sum((F.col(a.lower()) for a in airports), F.lit(0))
    return out.withColumn("total", total.cast("bigint"))


def traffic_rollup(af: DataFrame) -> DataFrame:
    """Departures and cancellations by airport and month with all subtotals (a cube)."""
    return af.cube("departure_airport", "month").agg(_rows().alias("departures"), _cancellations().alias("cancellations"))


def aircraft_coverage_by_airline(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Per airline code: flights, named aircraft, aircraft the registry knows, operator mismatches."""
    reg = bounded_broadcast(
        registry.select(F.col("registration").alias("_reg"), F.col("operator_iata").alias("_operator"), F.lit(True).alias("_known"))
    )
    joined = silver.select("airline_iata", "aircraft_registration").join(
        reg, F.col("aircraft_registration") == F.col("_reg"), "left"
    )
    known = F.coalesce(F.col("_known"), F.lit(False))
    mismatch = known & (F.col("airline_iata").isNull() | (F.col("_operator") != F.col("airline_iata")))
    return joined.groupBy("airline_iata").agg(
        _rows().alias("flights"),
        F.count("aircraft_registration").cast("bigint").alias("with_registration"),
        F.count_if(known).cast("bigint").alias("in_registry"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).cast("bigint").alias("operator_mismatch"),
    )


def quality_profile(silver: DataFrame, outlier_minutes: int = 1440) -> DataFrame:
    """Per month: rows, arrival-delay outliers, missing-aircraft share and day coverage."""
    per_day = silver.where(F.col("flight_date").isNotNull()).groupBy("flight_date").agg(
        _rows().alias("_n"),
        F.count_if(F.col("arr_delay") > F.lit(outlier_minutes)).alias("_out"),
        F.count_if(F.col("aircraft_registration").isNull()).alias("_miss"),
    )
    agg = per_day.groupBy(year_month(F.col("flight_date")).alias("month")).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.sum("_out").cast("bigint").alias("arr_delay_outliers"),
        F.sum("_miss").alias("_miss"),
        F.count(F.lit(1)).cast("bigint").alias("days_covered"),
        F.first(F.dayofmonth(F.last_day(F.col("flight_date")))).cast("bigint").alias("days_in_month"),
    )
    return agg.select(
        "month",
        "rows",
        "arr_delay_outliers",
        percent(F.col("_miss"), F.col("rows")).alias("missing_aircraft_pct"),
        "days_covered",
        "days_in_month",
        percent(F.col("days_covered"), F.col("days_in_month")).alias("coverage_pct"),
    )


def arrival_delay_percentiles(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival delay per analysed departure airport.

    `percentile_approx` keeps a bounded sketch per group (rank error about
    rows / accuracy), merged map-side, so no group's values are ever collected.
    """
    rows = silver.select(upper_code(F.col("dep_iata")).alias("departure_airport"), "arr_delay").where(
        F.col("departure_airport").isin(list(airports))
    )
    agg = rows.groupBy("departure_airport").agg(
        _rows().alias("rows"),
        F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "departure_airport",
        "rows",
        F.col("_p")[0].cast("int").alias("p50"),
        F.col("_p")[1].cast("int").alias("p90"),
        F.col("_p")[2].cast("int").alias("p99"),
    )


def slice_frame(
    af: DataFrame,
    airports: Sequence[str] = (),
    airlines: Sequence[str] = (),
    registrations: Sequence[str] = (),
    months: Sequence[str] = (),
    years: Sequence[int] = (),
    seasons: Sequence[str] = (),
) -> DataFrame:
    """Frame rows in every given list (an empty list means no filter)."""
    cond = F.lit(True)
    for col, values in (
        (F.col("departure_airport"), airports),
        (F.col("airline"), airlines),
        (F.col("aircraft_registration"), registrations),
        (F.col("month"), months),
        (F.year("flight_date_clean"), years),
        (F.col("season"), seasons),
    ):
        if values:
            cond = cond & col.isin(list(values))
    return af.where(cond)


def sliced_kpis(af: DataFrame, **filters) -> DataFrame:
    """The KPI row over a slice of the frame."""
    return kpi_summary(slice_frame(af, **filters))


def traffic_by_period(af: DataFrame, grain: str = "month", by: str = "airport") -> DataFrame:
    """Departures and cancellations per period and airport (or airline)."""
    member = {"airport": "departure_airport", "airline": "airline"}[by]
    return af.groupBy(period_of(F.col("flight_date_clean"), grain).alias("period"), F.col(member).alias("member")).agg(
        _rows().alias("departures"), _cancellations().alias("cancellations")
    )


def peak_periods(af: DataFrame, n: int = 5, grain: str = "day") -> DataFrame:
    """Busiest periods (days by default; or month, quarter, year, season) of each airport.

    Ties share a rank and the next rank skips, so more than `n` rows can be kept.
    """
    per = af.groupBy("departure_airport", period_of(F.col("flight_date_clean"), grain).alias("period")).agg(
        _rows().alias("departures")
    )
    w = Window.partitionBy("departure_airport").orderBy(F.col("departures").desc())
    ranked = per.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= F.lit(n))
    return ranked.select("departure_airport", "period", "departures", "rank")


def busiest_weeks(af: DataFrame, days: int = 7, n: int = 5) -> DataFrame:
    """The busiest runs of `days` calendar dates of each airport, starting on any date with flights.

    Runs are chosen one after another, each the busiest of those that share no date with
    one already chosen (ties: the earliest), until there are `n` or none is left.

    Flights are counted per day first, so each airport's candidates are at most one per
    calendar date, and one fold over them in order of their traffic makes the choice.
    """
    per_day = af.groupBy("departure_airport", F.unix_date("flight_date_clean").alias("start")).agg(_rows().alias("_n"))
    ahead = Window.partitionBy("departure_airport").orderBy("start").rangeBetween(0, days - 1)
    runs = per_day.withColumn("departures", F.sum("_n").over(ahead))
    run = F.struct((-F.col("departures")).alias("order"), "start", "departures")
    ordered = runs.groupBy("departure_airport").agg(F.sort_array(F.collect_list(run)).alias("_runs"))

    def choose(chosen: Column, r: Column) -> Column:
        apart = F.forall(chosen, lambda c: F.abs(c["start"] - r["start"]) >= days)
        return F.when((F.size(chosen) < n) & apart, F.concat(chosen, F.array(r))).otherwise(chosen)

    chosen = F.aggregate("_runs", F.slice("_runs", 1, 0), choose)
    return ordered.select("departure_airport", F.posexplode(chosen).alias("_i", "_run")).select(
        "departure_airport",
        (F.col("_i") + 1).cast("int").alias("rank"),
        F.date_from_unix_date("_run.start").alias("start_date"),
        F.date_from_unix_date(F.col("_run.start") + F.lit(days - 1)).alias("end_date"),
        F.col("_run.departures").cast("bigint").alias("departures"),
    )


def airline_airport_scorecard(af: DataFrame) -> DataFrame:
    """Per airport and airline: departures, cancellations, rate and mean delay."""
    agg = af.groupBy("departure_airport", "airline").agg(
        _rows().alias("departures"),
        _cancellations().alias("cancellations"),
        F.avg("departure_delay_min_clean").cast("double").alias("avg_departure_delay_min"),
    )
    return agg.select(
        "departure_airport",
        "airline",
        "departures",
        "cancellations",
        percent(F.col("cancellations"), F.col("departures")).alias("cancellation_rate_pct"),
        "avg_departure_delay_min",
    )


def busiest_airlines_per_airport(af: DataFrame, n: int = 5) -> DataFrame:
    """Top `n` airlines by departures within each airport, ties by name."""
    agg = af.groupBy("departure_airport", "airline").agg(_rows().alias("departures"))
    w = Window.partitionBy("departure_airport").orderBy(F.col("departures").desc(), F.col("airline").asc())
    ranked = agg.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= F.lit(n))
    return ranked.select("departure_airport", "position", "airline", "departures")


def on_time_performance(silver: DataFrame, airports: Sequence[str] = ANALYSED_AIRPORTS, threshold_minutes: int = 15) -> DataFrame:
    """Per analysed airport and airline: departed flights, on-time departures and the on-time share.

    Airport and airline follow the analysis frame's rules (upper-cased stripped code,
    stripped name or 'Unknown'); a flight has departed when it has an actual departure
    time, and is on time when its departure delay is at most `threshold_minutes`.
    """
    rows = silver.where(F.col("flight_date").isNotNull()).select(
        upper_code(F.col("dep_iata")).alias("departure_airport"),
        F.coalesce(strip_ws(F.col("airline_name")), F.lit("Unknown")).alias("airline"),
        F.col("dep_actual").isNotNull().alias("_departed"),
        "dep_delay",
    ).where(F.col("departure_airport").isin(list(airports)))
    agg = rows.groupBy("departure_airport", "airline").agg(
        _rows().alias("flights"),
        F.count_if(F.col("_departed")).cast("bigint").alias("departed"),
        F.count_if(F.col("_departed") & (F.col("dep_delay") <= F.lit(threshold_minutes))).cast("bigint").alias("on_time"),
        F.avg(F.when(F.col("_departed"), F.col("dep_delay"))).cast("double").alias("avg_delay_departed"),
    )
    return agg.withColumn("on_time_pct", percent(F.col("on_time"), F.col("departed")))


def aircraft_utilization(af: DataFrame) -> DataFrame:
    """Per aircraft registration: flights, active days, flights per active day, airports and airlines.

    Rows are first reduced to (registration, day, airport, airline) groups, so the
    distinct counts run over few rows per aircraft.
    """
    per = af.where(F.col("aircraft_registration").isNotNull()).groupBy(
        "aircraft_registration", "flight_date_clean", "departure_airport", "airline"
    ).agg(_rows().alias("_n"))
    agg = per.groupBy("aircraft_registration").agg(
        F.sum("_n").cast("bigint").alias("flights"),
        F.count_distinct("flight_date_clean").cast("bigint").alias("active_days"),
        F.count_distinct("departure_airport").cast("bigint").alias("airports_served"),
        F.count_distinct("airline").cast("bigint").alias("airlines"),
    )
    return agg.withColumn("flights_per_active_day", F.col("flights") / F.col("active_days"))


# Reference SQL (DuckDB dialect) over the stored tables, for testing the analyses with
# their default parameters.

def _af_sql() -> str:
    from aerolake.operators.analysis import ANALYSIS_ROWS_SQL

    return f"WITH af AS ({ANALYSIS_ROWS_SQL})"


def _silver_sql() -> str:
    from aerolake.operators.silver import BRONZE_TO_SILVER_SQL

    return f"WITH silver AS ({BRONZE_TO_SILVER_SQL})"


def _pct(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) * 100.0"


def _strip(col: str) -> str:
    from aerolake.operators.silver import strip_sql

    return strip_sql(col)


def _season(col: str) -> str:
    from aerolake.operators.marts import SEASON_OF_DATE_SQL

    return SEASON_OF_DATE_SQL.format(d=col)


def _code(col: str) -> str:
    return f"upper({_strip(col)})"


TRAFFIC_GROWTH_SQL = f"""
{_af_sql()},
c AS (SELECT departure_airport, month, count(*) AS departures FROM af GROUP BY ALL),
b AS (SELECT departure_airport, min(month) AS lo, max(month) AS hi FROM c GROUP BY ALL),
spine AS (
    SELECT departure_airport, strftime(m, '%Y-%m') AS month
    FROM b, generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH) g(m)
),
f AS (
    SELECT s.departure_airport, s.month, CAST(coalesce(c.departures, 0) AS BIGINT) AS departures
    FROM spine s LEFT JOIN c USING (departure_airport, month)
),
l AS (SELECT *, lag(departures) OVER (PARTITION BY departure_airport ORDER BY month) AS prev_departures FROM f)
SELECT departure_airport, month, departures, CAST(prev_departures AS BIGINT) AS prev_departures,
       CAST(departures - prev_departures AS BIGINT) AS change,
       CASE WHEN prev_departures <> 0 THEN {_pct("departures - prev_departures", "prev_departures")} END AS change_pct
FROM l
"""

CANCELLATIONS_OVER_TIME_SQL = f"""
{_af_sql()}
SELECT strftime(flight_date_clean, '%Y-%m') AS period, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancellations,
       {_pct("count(*) FILTER (WHERE is_cancelled)", "count(*)")} AS cancellation_rate_pct
FROM af GROUP BY 1
"""

WEEKDAY_VS_WEEKEND_SQL = f"""
{_af_sql()},
t(day_type) AS (VALUES ('weekday'), ('weekend')),
r AS (SELECT CASE WHEN isodow(flight_date_clean) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, flight_date_clean FROM af)
SELECT t.day_type, CAST(count(r.flight_date_clean) AS BIGINT) AS departures,
       CAST(count(DISTINCT r.flight_date_clean) AS BIGINT) AS days,
       CASE WHEN count(DISTINCT r.flight_date_clean) > 0
            THEN CAST(count(r.flight_date_clean) AS DOUBLE) / CAST(count(DISTINCT r.flight_date_clean) AS DOUBLE) END AS per_day
FROM t LEFT JOIN r USING (day_type) GROUP BY t.day_type
"""

CANCELLATION_EXTREMES_SQL = f"""
{_af_sql()},
m AS (
    SELECT 'airline' AS scope, airline AS member, count(*) AS flights, count(*) FILTER (WHERE is_cancelled) AS cancellations
    FROM af GROUP BY airline HAVING count(*) >= 2000
    UNION ALL
    SELECT 'airport', departure_airport, count(*), count(*) FILTER (WHERE is_cancelled) FROM af GROUP BY departure_airport
),
p AS (SELECT scope, member, CAST(flights AS BIGINT) AS flights, CAST(cancellations AS BIGINT) AS cancellations,
             {_pct("cancellations", "flights")} AS cancellation_rate_pct FROM m),
r AS (
    SELECT *, 'highest' AS list, row_number() OVER (PARTITION BY scope ORDER BY cancellation_rate_pct DESC, member) AS position FROM p
    UNION ALL
    SELECT *, 'lowest', row_number() OVER (PARTITION BY scope ORDER BY cancellation_rate_pct ASC, member) FROM p
    UNION ALL
    SELECT *, 'most', row_number() OVER (PARTITION BY scope ORDER BY cancellations DESC, member) FROM p
)
SELECT scope, list, CAST(position AS INTEGER) AS position, member, flights, cancellations, cancellation_rate_pct
FROM r WHERE position <= 5
"""

AIRCRAFT_ACTIVITY_SQL = f"""
{_af_sql()}
SELECT airline, departure_airport, aircraft_registration, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(DISTINCT flight_date_clean) AS BIGINT) AS days
FROM af GROUP BY ALL
"""

TRAFFIC_CONCENTRATION_SQL = f"""
{_silver_sql()},
d AS (SELECT {_code("dep_iata")} AS dep, {_code("arr_iata")} AS arr FROM silver WHERE flight_date IS NOT NULL),
r AS (
    SELECT dep AS airport, arr AS other_airport, 1 AS o, 0 AS i FROM d
    UNION ALL
    SELECT arr, dep, 0, 1 FROM d
),
a AS (
    SELECT airport, other_airport, CAST(sum(o) AS BIGINT) AS outbound, CAST(sum(i) AS BIGINT) AS inbound FROM r
    WHERE airport IN ('JFK', 'LGA', 'ISP') AND other_airport IS NOT NULL AND other_airport <> airport
    GROUP BY ALL
)
SELECT a.airport, a.other_airport, a.outbound, a.inbound, p.latitude, p.longitude, p.city
FROM a LEFT JOIN airports p ON p.iata = a.other_airport
"""

TRAFFIC_CONCENTRATION_SLICES_SQL = f"""
{_silver_sql()},
d AS (
    SELECT coalesce(airline_name, 'Unknown') AS airline, strftime(flight_date, '%Y-%m') AS month, {_season("flight_date")} AS season,
           {_code("dep_iata")} AS dep, {_code("arr_iata")} AS arr
    FROM silver WHERE flight_date IS NOT NULL
),
s AS (
    SELECT 'airline' AS slice_by, airline AS slice_value, dep, arr FROM d
    UNION ALL SELECT 'month', month, dep, arr FROM d
    UNION ALL SELECT 'season', season, dep, arr FROM d
),
r AS (SELECT slice_by, slice_value, dep AS airport, arr AS other_airport, 1 AS o, 0 AS i FROM s UNION ALL SELECT slice_by, slice_value, arr, dep, 0, 1 FROM s),
a AS (
    SELECT slice_by, slice_value, airport, other_airport, CAST(sum(o) AS BIGINT) AS outbound, CAST(sum(i) AS BIGINT) AS inbound FROM r
    WHERE airport IN ('JFK', 'LGA', 'ISP') AND other_airport <> airport GROUP BY ALL
)
SELECT a.*, p.latitude, p.longitude, p.city FROM a LEFT JOIN airports p ON p.iata = a.other_airport
"""

TRAFFIC_SHARE_SQL = f"""
{_af_sql()}, labels(label) AS (VALUES ('JFK'), ('LGA'), ('ISP'))
SELECT l.label AS departure_airport, CAST(count(af.src_pos) AS BIGINT) AS departures,
       CASE WHEN (SELECT count(*) FROM af) > 0 THEN {_pct("count(af.src_pos)", "(SELECT count(*) FROM af)")} END AS share_pct
FROM labels l LEFT JOIN af ON af.departure_airport = l.label GROUP BY l.label
"""

ARRIVALS_VS_DEPARTURES_SQL = f"""
{_silver_sql()},
d AS (SELECT strftime(flight_date, '%Y-%m') AS month, {_code("dep_iata")} AS dep, {_code("arr_iata")} AS arr
      FROM silver WHERE flight_date IS NOT NULL),
r AS (SELECT dep AS airport, month, 1 AS d, 0 AS a FROM d UNION ALL SELECT arr, month, 0, 1 FROM d)
SELECT airport, month, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals
FROM r WHERE airport IN ('JFK', 'LGA', 'ISP') GROUP BY ALL
"""

MONTHLY_AIRPORT_SCORECARD_SQL = f"""
{_af_sql()},
base AS (
    SELECT departure_airport, month, count(*) AS departures, count(*) FILTER (WHERE is_cancelled) AS cancellations,
           avg(departure_delay_min_clean) AS avg_departure_delay_min
    FROM af GROUP BY ALL
),
arr AS ({ARRIVALS_VS_DEPARTURES_SQL}),
top AS (
    SELECT departure_airport, month, airline AS top_airline FROM (
        SELECT departure_airport, month, airline,
               row_number() OVER (PARTITION BY departure_airport, month ORDER BY count(*) DESC, airline) AS rk
        FROM af GROUP BY departure_airport, month, airline)
    WHERE rk = 1
)
SELECT b.departure_airport, b.month, CAST(b.departures AS BIGINT) AS departures, CAST(b.cancellations AS BIGINT) AS cancellations,
       {_pct("b.cancellations", "b.departures")} AS cancellation_rate_pct, b.avg_departure_delay_min,
       CAST(coalesce(arr.arrivals, 0) AS BIGINT) AS arrivals,
       {_pct("b.departures", "sum(b.departures) OVER (PARTITION BY b.month)")} AS share_pct,
       t.top_airline
FROM base b
LEFT JOIN arr ON arr.airport = b.departure_airport AND arr.month = b.month
LEFT JOIN top t ON t.departure_airport = b.departure_airport AND t.month = b.month
"""

AIRLINE_MONTHLY_TREND_SQL = f"""
{_af_sql()},
a AS (SELECT airline, month, count(*) AS departures, count(*) FILTER (WHERE is_cancelled) AS c,
             avg(departure_delay_min_clean) AS avg_departure_delay_min FROM af GROUP BY ALL)
SELECT airline, month, CAST(departures AS BIGINT) AS departures, {_pct("c", "departures")} AS cancellation_rate_pct,
       avg_departure_delay_min, CAST(rank() OVER (PARTITION BY month ORDER BY departures DESC) AS INTEGER) AS month_rank
FROM a
"""

ROUTE_DELAY_PROFILE_SQL = f"""
{_silver_sql()},
r AS (
    SELECT {_code("dep_iata")} AS departure_airport, {_code("arr_iata")} AS arrival_airport,
           lower({_strip("flight_status")}) = 'cancelled' AS c,
           dep_delay, arr_delay
    FROM silver
)
SELECT departure_airport, arrival_airport, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS cancellations,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM r WHERE departure_airport IN ('JFK', 'LGA', 'ISP') GROUP BY ALL
"""

AIRLINE_AIRPORT_PIVOT_SQL = f"""
{_af_sql()}
SELECT airline,
       CAST(count(*) FILTER (WHERE departure_airport = 'JFK') AS BIGINT) AS jfk,
       CAST(count(*) FILTER (WHERE departure_airport = 'LGA') AS BIGINT) AS lga,
       CAST(count(*) FILTER (WHERE departure_airport = 'ISP') AS BIGINT) AS isp,
       CAST(count(*) AS BIGINT) AS total
FROM af GROUP BY airline
"""

TRAFFIC_ROLLUP_SQL = f"""
{_af_sql()}
SELECT departure_airport, month, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancellations
FROM af GROUP BY CUBE (departure_airport, month)
"""

AIRCRAFT_COVERAGE_BY_AIRLINE_SQL = f"""
{_silver_sql()}
SELECT s.airline_iata, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(s.aircraft_registration) AS BIGINT) AS with_registration,
       CAST(count(r.registration) AS BIGINT) AS in_registry,
       CAST(count(r.registration) FILTER (WHERE s.airline_iata IS NULL OR r.operator_iata <> s.airline_iata) AS BIGINT) AS operator_mismatch
FROM silver s LEFT JOIN aircraft_registry r ON r.registration = s.aircraft_registration
GROUP BY s.airline_iata
"""

QUALITY_PROFILE_SQL = f"""
{_silver_sql()}
SELECT strftime(flight_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE arr_delay > 1440) AS BIGINT) AS arr_delay_outliers,
       {_pct("count(*) FILTER (WHERE aircraft_registration IS NULL)", "count(*)")} AS missing_aircraft_pct,
       CAST(count(DISTINCT flight_date) AS BIGINT) AS days_covered,
       CAST(max(day(last_day(flight_date))) AS BIGINT) AS days_in_month,
       {_pct("count(DISTINCT flight_date)", "max(day(last_day(flight_date)))")} AS coverage_pct
FROM silver WHERE flight_date IS NOT NULL GROUP BY 1
"""

QUARTERLY_AIRLINE_TRAFFIC_SQL = f"""
{_af_sql()}
SELECT strftime(flight_date_clean, '%Y') || '-Q' || CAST(quarter(flight_date_clean) AS VARCHAR) AS period,
       airline AS member, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancellations
FROM af GROUP BY ALL
"""

TRAFFIC_BY_PERIOD_SQL = f"""
{_af_sql()}
SELECT month AS period, departure_airport AS member, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancellations
FROM af GROUP BY ALL
"""

PEAK_PERIODS_SQL = f"""
{_af_sql()},
d AS (SELECT departure_airport, flight_date_clean, CAST(count(*) AS BIGINT) AS departures FROM af GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY departure_airport ORDER BY departures DESC) AS rk FROM d)
SELECT departure_airport, strftime(flight_date_clean, '%Y-%m-%d') AS period, departures, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 5
"""

AIRLINE_AIRPORT_SCORECARD_SQL = f"""
{_af_sql()}
SELECT departure_airport, airline, CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE is_cancelled) AS BIGINT) AS cancellations,
       {_pct("count(*) FILTER (WHERE is_cancelled)", "count(*)")} AS cancellation_rate_pct,
       avg(departure_delay_min_clean) AS avg_departure_delay_min
FROM af GROUP BY ALL
"""

BUSIEST_AIRLINES_PER_AIRPORT_SQL = f"""
{_af_sql()},
a AS (SELECT departure_airport, airline, CAST(count(*) AS BIGINT) AS departures FROM af GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY departure_airport ORDER BY departures DESC, airline) AS position FROM a)
SELECT departure_airport, CAST(position AS INTEGER) AS position, airline, departures FROM r WHERE position <= 5
"""

ON_TIME_PERFORMANCE_SQL = f"""
{_silver_sql()},
r AS (
    SELECT {_code("dep_iata")} AS departure_airport,
           coalesce({_strip("airline_name")}, 'Unknown') AS airline,
           dep_actual IS NOT NULL AS departed, dep_delay
    FROM silver WHERE flight_date IS NOT NULL
)
SELECT departure_airport, airline, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE departed) AS BIGINT) AS departed,
       CAST(count(*) FILTER (WHERE departed AND dep_delay <= 15) AS BIGINT) AS on_time,
       avg(CASE WHEN departed THEN dep_delay END) AS avg_delay_departed,
       CASE WHEN count(*) FILTER (WHERE departed) > 0
            THEN {_pct("count(*) FILTER (WHERE departed AND dep_delay <= 15)", "count(*) FILTER (WHERE departed)")} END AS on_time_pct
FROM r WHERE departure_airport IN ('JFK', 'LGA', 'ISP') GROUP BY ALL
"""

AIRCRAFT_UTILIZATION_SQL = f"""
{_af_sql()}
SELECT aircraft_registration, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(DISTINCT flight_date_clean) AS BIGINT) AS active_days,
       CAST(count(DISTINCT departure_airport) AS BIGINT) AS airports_served,
       CAST(count(DISTINCT airline) AS BIGINT) AS airlines,
       CAST(count(*) AS DOUBLE) / CAST(count(DISTINCT flight_date_clean) AS DOUBLE) AS flights_per_active_day
FROM af WHERE aircraft_registration IS NOT NULL GROUP BY aircraft_registration
"""


def _busiest_weeks_sql(days: int = 7, n: int = 5) -> str:
    from aerolake.operators.analysis import frame_sql
    from aerolake.streaming.survivors import REFRESH_FROM_POLL_STREAM_SQL

    return f"""
WITH RECURSIVE d AS (SELECT departure_airport AS a, flight_date_clean AS day, count(*) AS n FROM ({frame_sql(REFRESH_FROM_POLL_STREAM_SQL)}) GROUP BY ALL),
runs AS MATERIALIZED (
    SELECT x.a, x.day AS start, sum(y.n) AS departures FROM d x JOIN d y ON x.a = y.a AND y.day BETWEEN x.day AND x.day + {days - 1} GROUP BY ALL
),
chosen AS (
    SELECT a, 0 AS rank, CAST([] AS DATE[]) AS starts, CAST(0 AS HUGEINT) AS departures FROM runs GROUP BY a
    UNION ALL
    SELECT a, rank + 1, list_append(starts, best.start), -best.o FROM (
        SELECT c.a, c.rank, c.starts, min(struct_pack(o := -r.departures, start := r.start)) AS best
        FROM chosen c JOIN runs r ON r.a = c.a AND len(list_filter(c.starts, lambda s: abs(s - r.start) < {days})) = 0
        WHERE c.rank < {n} GROUP BY c.a, c.rank, c.starts
    )
)
SELECT a AS departure_airport, rank, starts[-1] AS start_date, CAST(starts[-1] + {days - 1} AS DATE) AS end_date, CAST(departures AS BIGINT) AS departures
FROM chosen WHERE rank > 0
"""


BUSIEST_WEEKS_SQL = _busiest_weeks_sql()
