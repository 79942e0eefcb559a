"""Time-of-day parsing, day-part buckets and cyclic encodings."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, cos, lit, sin, weekday, when

from offblock.functions.text import parse_colon_separated_int

MINUTES_PER_DAY = 1440

# Start hours of the morning, afternoon and evening buckets.
DAY_PART_STARTS = (6, 12, 18)

# First and last hour of the weekday afternoon peak.
CONGESTION_HOURS = (15, 17)


def clock_hour(text: str) -> Column:
    """Parse the hour before the first colon, without validating its range."""
    return parse_colon_separated_int(text, 0)


def clock_minute(text: str) -> Column:
    """Parse the minute after the first colon, without validating its range."""
    return parse_colon_separated_int(text, 1)


def valid_minute_of_day(hour: Column, minute: Column) -> Column:
    """Return minutes since midnight, or null for an invalid time (including 24:00)."""
    return when(hour.between(0, 23) & minute.between(0, 59), hour * 60 + minute)


def day_part(hour: Column) -> Column:
    """Bucket an hour as night (0), morning (1), afternoon (2) or evening (3); -1 if null."""
    bucket = sum((hour >= start).cast("long") for start in DAY_PART_STARTS)
    return coalesce(bucket, lit(-1))


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def in_congestion_window(day: Column, hour: Column) -> Column:
    """Return whether the time is in the weekday peak, using three-valued logic for nulls."""
    return ~is_weekend(day) & hour.between(*CONGESTION_HOURS)


def cyclic_encoding(prefix: str, position: Column, period: int) -> dict[str, Column]:
    """Encode a periodic value as ``<prefix>_sin`` and ``<prefix>_cos`` so that it wraps around."""
    angle = 2 * math.pi * position / period
    return {f"{prefix}_sin": sin(angle), f"{prefix}_cos": cos(angle)}
