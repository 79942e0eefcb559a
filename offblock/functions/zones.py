"""Convert wall-clock time to UTC across DST transitions, regardless of the session time zone.

Times are represented as seconds since 1970-01-01 00:00 in their own time zone, so none of
the arithmetic depends on the session time zone.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    sequence,
    split,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400

# Standard time zone IDs that Spark accepts although Java does not list them.
_FIXED_OFFSET_ZONES = ("EST", "MST", "HST")


def known_zone(spark: SparkSession, zone: Column) -> Column:
    """Return the time zone ID if Spark supports it, else null; unknown IDs fail on conversion."""
    zone_ids = getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds().toString()
    is_available = array_contains(split(lit(zone_ids.strip("[]")), ", "), zone)
    return when(is_available | zone.isin(*_FIXED_OFFSET_ZONES), zone)


def wall_clock_seconds(day: Column, minute_of_day: Column) -> Column:
    """Convert a local date and minute of day to local epoch seconds."""
    return unix_date(day).cast("long") * _SECONDS_PER_DAY + minute_of_day * 60


def as_timestamp(seconds: Column) -> Column:
    """Convert local or UTC epoch seconds to a ``TIMESTAMP_NTZ``."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 SECOND") * seconds
    )


def earliest_instant(local_time: Column, zone: Column) -> Column:
    """Convert local time to UTC seconds, using the pre-transition offset in a gap or overlap."""
    return unix_seconds(to_utc_timestamp(timestamp_seconds(local_time), zone))


def _utc_to_wall_clock(instant: Column, zone: Column) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp_seconds(instant), zone))


def utc_offset_change(local_time: Column, instant: Column, zone: Column) -> Column:
    """Return the UTC offset change in seconds over the day after ``local_time``; usually 0."""
    return (
        _utc_to_wall_clock(instant + _SECONDS_PER_DAY, zone)
        - _SECONDS_PER_DAY
        - local_time
    )


def _floor_to_hour(seconds: Column) -> Column:
    return seconds - pmod(seconds, lit(_SECONDS_PER_HOUR))


def utc_hour(
    local_time: Column, instant: Column, offset_change: Column, zone: Column
) -> Column:
    """Return the UTC hour of a local time.

    ``instant`` and ``offset_change`` come from :func:`earliest_instant` and
    :func:`utc_offset_change`. An ambiguous time (DST overlap) yields null. A nonexistent
    time (DST gap) maps to the hour of the transition.
    """
    is_ambiguous = (offset_change < 0) & (
        _utc_to_wall_clock(instant - offset_change, zone) == local_time
    )
    is_nonexistent = (offset_change > 0) & (
        _utc_to_wall_clock(instant, zone) != local_time
    )
    candidate_hours = sequence(
        _floor_to_hour(instant - offset_change),
        _floor_to_hour(instant),
        lit(_SECONDS_PER_HOUR),
    )
    transition_hour = array_max(
        F.filter(
            candidate_hours,
            lambda hour: _utc_to_wall_clock(hour - 1, zone) < local_time,
        )
    )
    return as_timestamp(
        when(is_nonexistent, transition_hour).when(
            ~is_ambiguous, _floor_to_hour(instant)
        )
    )
