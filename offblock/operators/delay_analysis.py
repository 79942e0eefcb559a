"""Delay analysis by inbound history, season and time, weather, and the aircraft's previous leg."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, trunc

from offblock.functions.clock import MINUTES_PER_DAY
from offblock.functions.numeric import EPSILON, percent, weighted_mean
from offblock.functions.text import parsed_once
from offblock.operators import history, schedule, weather
from offblock.operators.keyed import left_join_fill_zero, sum_by, union_all
from offblock.operators.ordered import asof_join
from offblock.operators.records import filter_complete_departures, is_delayed
from offblock.settings import WEATHER_FEATURES

SEGMENT_DIMENSIONS = (
    "month",
    "dayofweek",
    "is_holiday",
    "is_school_break",
    "time_of_day",
    "is_congestion_window",
    "duration_hours",
)


def _delay_counts() -> list[Column]:
    return [count("*").alias("n_flights"), count_if(is_delayed()).alias("n_delayed")]


def delays_by_inbound_history(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute the delay rate per route, split by whether its recent inbound flights ran late."""
    flights = filter_complete_departures(departures).filter("dest_airport IS NOT NULL")
    daily_counts = flights.groupBy(*history.DESTINATION_DAY_KEY).agg(*_delay_counts())
    enriched = history.add_arrival_features(
        daily_counts, history.route_history(arrivals)
    ).select(
        *history.DESTINATION_KEY,
        (col("origin_7d_arrival_delay_mean") > EPSILON).alias("inbound_late"),
        "n_flights",
        "n_delayed",
    )
    totals = sum_by(enriched, [*history.DESTINATION_KEY, "inbound_late"])
    return totals.withColumn("delay_rate", expr("n_delayed / n_flights"))


def delays_by_segment(departures: DataFrame, calendar: schedule.Calendar) -> DataFrame:
    """Compute the delay rate and mean delay per airport for each of ``SEGMENT_DIMENSIONS``."""
    flights = schedule.add_time_of_day_features(
        schedule.split_departure_time(filter_complete_departures(departures))
    )
    flights = schedule.add_calendar_features(flights, calendar)
    # Aggregate before unpivoting to avoid duplicating every flight once per dimension.
    aggregated = (
        flights.withColumn("duration_hours", expr("floor(sched_elapsed_min / 60)"))
        .groupBy("airport", *SEGMENT_DIMENSIONS)
        .agg(*_delay_counts(), F.sum("departure_delay_min").alias("delay_sum"))
    )
    segments = aggregated.unpivot(
        ["airport", "n_flights", "n_delayed", "delay_sum"],
        list(SEGMENT_DIMENSIONS),
        "dimension",
        "segment",
    )
    return (
        sum_by(
            segments.filter("segment IS NOT NULL"), ["airport", "dimension", "segment"]
        )
        .withColumn("delay_rate", expr("n_delayed / n_flights"))
        .withColumn("mean_delay", expr("delay_sum / n_flights"))
        .drop("delay_sum")
    )


def delays_by_weather_offset(
    departures: DataFrame,
    airports: DataFrame,
    hourly_weather: DataFrame,
    offsets: Sequence[int] = (0, -1, -2, -3),
) -> DataFrame:
    """Compute mean weather for delayed and on-time flights at each hour offset from departure."""
    flights = departures.withColumn("delay_label", is_delayed().cast("long"))
    slots = weather.departure_slots(flights, airports, also_by=["delay_label"])
    return (
        sum_by(slots, [*weather.SLOT_KEY, "delay_label"])
        .withColumn("hours_offset", explode(lit(list(offsets)).cast("array<bigint>")))
        .withColumn("ts_utc", schedule.shift_utc_hour(col("hours_offset")))
        .join(hourly_weather, list(weather.HOUR_KEY))
        .groupBy("airport", "hours_offset", "delay_label")
        .agg(
            F.sum("n_flights").alias("n_flights"),
            *[
                weighted_mean(name, "n_flights").alias(name)
                for name in WEATHER_FEATURES
            ],
        )
    )


def monthly_disruptions(flights: DataFrame) -> DataFrame:
    """Compute cancellation and diversion rates per airport, carrier and month.

    ``flights`` is the union of the departure, cancellation and diversion tables.
    """
    month = trunc("flight_date", "month").alias("month_start")
    return (
        flights.filter("flight_date IS NOT NULL")
        .groupBy("airport", "carrier_code", month)
        .agg(
            expr("count_if(table_name = 'departures') AS n_departures"),
            expr("count_if(table_name = 'cancellations') AS n_cancelled"),
            expr("count_if(table_name = 'diversions') AS n_diverted"),
        )
        .withColumn("cancelled_pct", percent("n_cancelled", "n_departures"))
        .withColumn("diverted_pct", percent("n_diverted", "n_departures"))
    )


def inbound_aircraft(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """As-of join each departure to its aircraft's previous scheduled arrival at the airport."""

    def add_sched_minute(flights: DataFrame, time_col: str) -> DataFrame:
        minute = (schedule.local_seconds() / 60).cast("long")
        with_minute_of_day = schedule.add_minute_of_day(flights, time_col)
        return with_minute_of_day.withColumn("sched_minute", parsed_once(minute))

    join_keys = ["airport", "tail_number"]
    inbound = add_sched_minute(arrivals, "sched_arr_time").select(
        *join_keys, "sched_minute", "row_id", "origin_airport", "arrival_delay_min"
    )
    joined = asof_join(
        add_sched_minute(departures, "sched_dep_time"),
        inbound,
        join_keys,
        "sched_minute",
        "inbound",
    )
    return joined.selectExpr(
        "row_id",
        "departure_delay_min",
        "inbound.row_id AS arrival_row_id",
        "inbound.origin_airport",
        "inbound.arrival_delay_min",
        "sched_minute - inbound.sched_minute AS ground_min",
    )


def same_day_leakage(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute full-day and point-in-time arrival statistics for each departure's route.

    To avoid a range join, departures and arrivals are unioned into a timeline with at most one
    row per route, day and minute. Running totals give the arrivals landed before each departure.
    """
    minute_key = [*history.DESTINATION_DAY_KEY, "minute_of_day"]
    flights = (
        schedule.add_minute_of_day(departures, "sched_dep_time")
        .withColumn("minute_of_day", parsed_once(col("minute_of_day")))
        .dropna(subset=["flight_date", "minute_of_day"])
    )
    # An arrival is known from the minute after it lands. MINUTES_PER_DAY is a sentinel for
    # arrivals that no same-day departure can observe, including those with an invalid time.
    known_from = f"coalesce(minute_of_day + arrival_delay_min + 1, {MINUTES_PER_DAY})"
    arrival_events = schedule.add_minute_of_day(
        history.filter_valid_arrivals(arrivals), "sched_arr_time"
    ).selectExpr(
        *history.AIRPORT_DAY_KEY,
        "origin_airport AS dest_airport",
        f"greatest(0, least({known_from}, {MINUTES_PER_DAY})) AS minute_of_day",
        "1L AS n",
        "arrival_delay_min AS delay_sum",
    )
    timeline = sum_by(
        union_all([arrival_events, flights.selectExpr(*minute_key, "1L AS n_asking")]),
        minute_key,
    )

    day_window = Window.partitionBy(*history.DESTINATION_DAY_KEY)
    running_window = day_window.orderBy("minute_of_day")
    stat_cols = {}
    for name, window in (("day", day_window), ("known", running_window)):
        stat_cols[f"{name}_n"] = F.sum("n").over(window)
        stat_cols[f"{name}_mean"] = F.sum("delay_sum").over(window) / F.sum("n").over(
            window
        )
    minute_stats = timeline.withColumns(stat_cols).filter("n_asking > 0 AND day_n > 0")
    enriched = left_join_fill_zero(
        flights, minute_stats.select(*minute_key, *stat_cols), minute_key
    )
    return enriched.select("row_id", *stat_cols)
