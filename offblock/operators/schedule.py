"""Features derived from a flight's scheduled date, local time and UTC hour."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    lit,
    quarter,
    try_add,
    try_multiply,
    unix_date,
    weekofyear,
)

from offblock.functions import clock, zones
from offblock.operators.keyed import attach, left_join_fill_zero


@dataclass(frozen=True)
class Calendar:
    """Lookup tables for public holidays (all airports) and school breaks (by airport region)."""

    airports: DataFrame
    holidays: DataFrame
    school_breaks: DataFrame


def _build_school_break_bitmasks(school_breaks: DataFrame) -> DataFrame:
    """Build a bitmask of school break days per region and 64-day ``block``.

    This turns a range join into an equi-join and merges overlapping ranges. The result stays
    small even if a range runs to the year 9999. Reversed ranges and those with a null bound
    are ignored.
    """
    start_mask = "shiftleft(-1L, greatest(first_day - 64 * block, 0))"
    end_mask = "shiftrightunsigned(-1L, greatest(64 * block + 63 - last_day, 0))"
    return (
        school_breaks.filter("start_date <= end_date")
        .withColumns(
            {"first_day": unix_date("start_date"), "last_day": unix_date("end_date")}
        )
        .withColumn("block", expr("explode(sequence(first_day >> 6, last_day >> 6))"))
        .groupBy("school_region", "block")
        .agg(expr(f"bit_or({start_mask} & {end_mask}) AS break_days"))
    )


def add_days_off_flags(flights: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the 0/1 flags ``is_holiday`` and ``is_school_break``."""
    holidays = calendar.holidays.selectExpr(
        "holiday_date AS flight_date", "1L AS is_holiday"
    )
    flights = left_join_fill_zero(flights, holidays.distinct(), ["flight_date"])
    flights = attach(
        flights, calendar.airports.select("airport", "school_region"), ["airport"]
    )
    flights = attach(
        flights.withColumn("block", expr("unix_date(flight_date) >> 6")),
        _build_school_break_bitmasks(calendar.school_breaks),
        ["school_region", "block"],
    )
    is_school_break = expr(
        "coalesce(getbit(break_days, unix_date(flight_date) & 63), 0L)"
    )
    flagged = flights.withColumn("is_school_break", is_school_break)
    return flagged.drop("school_region", "block", "break_days")


def add_calendar_features(flights: DataFrame, calendar: Calendar) -> DataFrame:
    """Add the parts of ``flight_date``, their cyclic encodings, and 0/1 flags for days off."""
    return add_date_parts(add_days_off_flags(flights, calendar))


def add_date_parts(flights: DataFrame) -> DataFrame:
    """Add calendar features that need no lookup. Requires the holiday and school break flags."""
    flight_date = col("flight_date")
    weekday = F.weekday(flight_date)
    month = F.month(flight_date)
    is_weekend = clock.is_weekend(flight_date)
    date_parts = {
        "dayofweek": weekday,
        "day": dayofmonth(flight_date),
        "month": month,
        "weekofyear": weekofyear(flight_date),
        "quarter": quarter(flight_date),
        "is_weekend": is_weekend,
        "is_free_day": is_weekend | expr("is_holiday = 1 OR is_school_break = 1"),
    }
    return flights.withColumns(
        {name: value.cast("long") for name, value in date_parts.items()}
        | clock.cyclic_encoding("dow", weekday, 7)
        | clock.cyclic_encoding("month", month, 12)
    )


def split_departure_time(departures: DataFrame) -> DataFrame:
    """Add ``sched_dep_hour`` and ``sched_dep_minute``, as written in ``sched_dep_time``."""
    return departures.withColumns(
        {
            "sched_dep_hour": clock.clock_hour("sched_dep_time"),
            "sched_dep_minute": clock.clock_minute("sched_dep_time"),
        }
    )


def add_time_of_day_features(flights: DataFrame) -> DataFrame:
    """Add features derived from the scheduled hour and minute, and the weekday congestion flag."""
    hour = col("sched_dep_hour")
    minute_of_day = try_add(try_multiply(hour, lit(60)), "sched_dep_minute")
    is_congested = clock.in_congestion_window(col("flight_date"), hour)
    return flights.withColumns(
        {
            "sched_dep_min_of_day": minute_of_day,
            "time_of_day": clock.day_part(hour),
            **clock.cyclic_encoding("tod", minute_of_day, clock.MINUTES_PER_DAY),
            "is_congestion_window": is_congested.cast("long"),
        }
    )


def add_minute_of_day(flights: DataFrame, time_col: str) -> DataFrame:
    """Add ``minute_of_day`` parsed from a time string column; null if the time is invalid."""
    time_parts = {
        "hour": clock.clock_hour(time_col),
        "minute": clock.clock_minute(time_col),
    }
    minute_of_day = clock.valid_minute_of_day(col("hour"), col("minute"))
    return (
        flights.withColumns(time_parts)
        .withColumn("minute_of_day", minute_of_day)
        .drop(*time_parts)
    )


def local_seconds() -> Column:
    """Combine ``flight_date`` and ``minute_of_day`` into seconds in the airport's local time."""
    return zones.wall_clock_seconds(col("flight_date"), col("minute_of_day"))


def add_utc_hour_columns(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the airport's ``station``, and ``sched_local`` and ``hour_utc`` from ``minute_of_day``.

    ``hour_utc`` is null for an unlisted airport, an unknown time zone or an ambiguous local time.
    """
    time_zone = col("time_zone")
    wall_seconds = col("wall")
    instant = col("instant")
    airport_lookup = airports.select(
        "airport",
        "station",
        zones.known_zone(airports.sparkSession, time_zone).alias("time_zone"),
    )
    return (
        attach(flights, airport_lookup, ["airport"])
        .withColumn("wall", local_seconds())
        .withColumn("instant", zones.earliest_instant(wall_seconds, time_zone))
        .withColumn("change", zones.utc_offset_change(wall_seconds, instant, time_zone))
        .withColumns(
            {
                "sched_local": zones.as_timestamp(wall_seconds),
                "hour_utc": zones.utc_hour(
                    wall_seconds, instant, col("change"), time_zone
                ),
            }
        )
        .drop("time_zone", "wall", "instant", "change")
    )


def shift_utc_hour(hours: Column | int) -> Column:
    """Return ``hour_utc`` shifted by the given number of hours."""
    return col("hour_utc") + expr("INTERVAL 1 HOUR") * hours
