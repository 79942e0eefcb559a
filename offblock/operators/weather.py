"""Parse hourly weather observations, check their coverage, and join them to flights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    first,
    lag,
    last,
    lit,
    regexp_extract,
    replace,
    sort_array,
    split,
    trunc,
    when,
)

from offblock.functions.numeric import weighted_mean
from offblock.functions.text import parsed_once
from offblock.operators.keyed import attach, count_by, last_by, union_all
from offblock.operators.records import filter_complete_departures
from offblock.operators.schedule import (
    add_minute_of_day,
    add_utc_hour_columns,
    shift_utc_hour,
)
from offblock.settings import WEATHER_FEATURES

# The twelve integer fields at the start of an observation line, in order.
LINE_FIELDS = (
    "year",
    "month",
    "day",
    "hour",
    "temperature",
    "dew_point",
    "pressure",
    "wind_direction",
    "wind_speed",
    "sky_cover",
    "rain_1h",
    "rain_6h",
)

# Sentinel values and unit conversions for the observation format.
MISSING_SENTINEL = -9999
TRACE_PRECIP_SENTINEL = -1
KNOTS_PER_METRE_PER_SECOND = 1.94384

HOUR_KEY = ("station", "ts_utc")
SLOT_KEY = ("airport", "flight_date", "station", "hour_utc")
MEASURES = (
    "temp_c",
    "dewpoint_c",
    "wind_kts",
    "wind_dir",
    "pressure_hpa",
    "precip_1h_mm",
    "precip_6h_mm",
    "sky_cov_code",
)
FLIGHT_MEASURES = tuple(
    name for name in MEASURES if name not in ("wind_dir", "sky_cov_code")
)

_OBSERVATION_PATTERN = r"\A[ \t]*+\d{4}(?:[ \t]++\d\d?){3}(?:[ \t]++-?\d++){8}"


def _field_sql(name: str) -> str:
    return f"get(fields, {LINE_FIELDS.index(name)})"


def _parse_measurement(name: str) -> Column:
    return expr(f"nullif(double({_field_sql(name)}), {MISSING_SENTINEL})")


def _parse_precip_mm(name: str) -> Column:
    tenths_mm = _parse_measurement(name)
    return when(tenths_mm == TRACE_PRECIP_SENTINEL, 0.0).otherwise(tenths_mm / 10)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_well_formed``, ``ts_utc`` and the measurement columns to every line.

    ``ts_utc`` is null if the line is malformed or its timestamp is invalid.
    """
    year, month, day, hour = (f"int({_field_sql(name)})" for name in LINE_FIELDS[:4])
    timestamp = expr(
        f"try_make_timestamp_ntz(nullif({year}, 0), {month}, {day}, {hour}, 0, 0)"
    )
    observation = regexp_extract("line_text", _OBSERVATION_PATTERN, 0)
    # Splitting on a single literal character is several times faster than splitting on a regex.
    tokens = split(replace(observation, lit("\t"), lit(" ")), " ")
    return (
        lines.withColumn("fields", array_remove(tokens, ""))
        .withColumn("ts_utc", parsed_once(timestamp))
        .withColumns(
            {
                "is_well_formed": expr(f"{_field_sql('year')} IS NOT NULL"),
                "temp_c": _parse_measurement("temperature") / 10,
                "dewpoint_c": _parse_measurement("dew_point") / 10,
                "wind_kts": _parse_measurement("wind_speed")
                / 10
                * KNOTS_PER_METRE_PER_SECOND,
                "wind_dir": _parse_measurement("wind_direction"),
                "pressure_hpa": _parse_measurement("pressure") / 10,
                "precip_1h_mm": _parse_precip_mm("rain_1h"),
                "precip_6h_mm": _parse_precip_mm("rain_6h"),
                "sky_cov_code": _parse_measurement("sky_cover"),
            }
        )
        .drop("fields")
    )


def parse_observations(lines: DataFrame) -> DataFrame:
    """Parse lines and keep the valid observations. The result may contain duplicate hours."""
    valid_lines = parse_lines(lines).filter("ts_utc IS NOT NULL")
    return valid_lines.select(*HOUR_KEY, *MEASURES, "file_name", "line_id")


def last_per_hour(observed: DataFrame) -> DataFrame:
    """Deduplicate by station and hour, keeping the last line of the last file, nulls included."""
    return last_by(observed, HOUR_KEY, ["file_name", "line_id"])


def get_latest_per_hour(readings: DataFrame) -> DataFrame:
    """Return the latest reading by ``observed_at`` for each station and hour."""
    hour_start = expr(
        """make_timestamp_ntz(
        year(observed_at), month(observed_at), day(observed_at), hour(observed_at), 0, 0)"""
    )
    with_hour = readings.dropna(subset=["station", "observed_at"]).withColumn(
        "ts_utc", hour_start
    )
    return last_by(with_hour, HOUR_KEY, ["observed_at"]).select(*HOUR_KEY, *MEASURES)


def get_hours_to_upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows that are new or supersede the existing row for that station and hour."""
    matched_existing = existing.join(
        incoming.select(*HOUR_KEY), list(HOUR_KEY), "left_semi"
    )
    candidates = union_all(
        [incoming, matched_existing.withColumn("is_known", lit(True))]
    )
    return last_per_hour(candidates).filter("is_known IS NULL").drop("is_known")


def hourly_weather(lines: DataFrame) -> DataFrame:
    """Build the hourly table from raw lines, keeping ``file_name`` and ``line_id`` for lineage."""
    return last_per_hour(parse_observations(lines))


def summarize_station_coverage(hourly: DataFrame) -> DataFrame:
    """Summarize the observed period, measurement ranges and total precipitation per station."""
    range_measures = {
        "temp": "temp_c",
        "dewpoint": "dewpoint_c",
        "wind": "wind_kts",
        "pressure": "pressure_hpa",
    }
    return hourly.groupBy("station").agg(
        count("*").alias("n_hours"),
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
        *[
            expr(f"{agg_func}({measure}) AS {prefix}_{agg_func}")
            for prefix, measure in range_measures.items()
            for agg_func in ("min", "max")
        ],
        F.sum("precip_1h_mm").alias("precip_total_mm"),
    )


def find_outages(observed: DataFrame) -> DataFrame:
    """Find each run of missing hours between two observations. Duplicate hours are ignored.

    Hours are aggregated to one row per station and month, holding only its internal gaps and
    its first and last hour. The window that finds gaps between months runs on just those rows.
    """
    monthly_gaps = (
        observed.groupBy("station", trunc(col("ts_utc").cast("date"), "month"))
        .agg(sort_array(collect_set("ts_utc")).alias("hours"))
        .selectExpr(
            "station",
            "hours[0] AS first_hour",
            "element_at(hours, -1) AS last_hour",
            """filter(
                transform(hours, (hour, i) -> struct(get(hours, i - 1) AS before, hour AS after)),
                step -> step.after - step.before > INTERVAL 1 HOUR) AS inner_gaps""",
        )
    )
    previous_last_hour = lag("last_hour").over(
        Window.partitionBy("station").orderBy("first_hour")
    )
    return (
        monthly_gaps.withColumn("before", previous_last_hour)
        .selectExpr(
            "station",
            "inline(array_append(inner_gaps, struct(before, first_hour AS after)))",
        )
        .selectExpr(
            "station",
            "before + INTERVAL 1 HOUR AS gap_start",
            "after - INTERVAL 1 HOUR AS gap_end",
            "(after - before) DIV INTERVAL 1 HOUR - 1 AS n_hours",
        )
        .filter("n_hours > 0")
    )


def add_hourly_weather(flights: DataFrame, hourly: DataFrame) -> DataFrame:
    """Left join weather measurements on ``station`` and exact ``hour_utc``; null if unmatched."""
    lookup = hourly.select("station", col("ts_utc").alias("hour_utc"), *FLIGHT_MEASURES)
    return attach(flights, lookup, ["station", "hour_utc"])


def departure_slots(
    departures: DataFrame, airports: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Count complete departures as ``n_flights`` per airport and scheduled minute, with UTC hour.

    Pre-aggregating applies time zone rules once per airport and scheduled minute. It also limits
    skew in the weather join to sixty rows per airport and hour, however busy the airport is.
    """
    flights = add_minute_of_day(
        filter_complete_departures(departures), "sched_dep_time"
    )
    group_cols = ["airport", "flight_date", "minute_of_day", *also_by]
    minute_counts = count_by(
        flights.filter("flight_date IS NOT NULL"), group_cols, "n_flights"
    )
    return add_utc_hour_columns(minute_counts, airports).select(
        *SLOT_KEY, *also_by, "n_flights"
    )


def fill_short_gaps(
    daily: DataFrame, measures: Sequence[str], limit: int = 7
) -> DataFrame:
    """Forward-fill nulls per airport in date order, falling back to a backward fill.

    ``limit`` is the maximum number of rows to fill in either direction.
    """
    date_window = Window.partitionBy("airport").orderBy("flight_date")
    lookback = date_window.rowsBetween(-limit, 0)
    lookahead = date_window.rowsBetween(0, limit)
    return daily.withColumns(
        {
            name: coalesce(
                last(name, True).over(lookback), first(name, True).over(lookahead)
            )
            for name in measures
        }
    )


def compute_observed_daily_means(
    slots: DataFrame, hourly: DataFrame, offset_hours: int = 0
) -> DataFrame:
    """Compute the mean weather per airport and day, weighted by flight count.

    The mean covers the whole day, including hours after a given flight has departed.
    """
    joined = add_hourly_weather(
        slots.withColumn("hour_utc", shift_utc_hour(offset_hours)), hourly
    )
    return joined.groupBy("airport", "flight_date").agg(
        F.sum("n_flights").alias("n_flights"),
        *[weighted_mean(name, "n_flights").alias(name) for name in WEATHER_FEATURES],
    )


def compute_daily_means(slots: DataFrame, hourly: DataFrame) -> DataFrame:
    """Apply :func:`compute_observed_daily_means` and fill short gaps from neighbouring days."""
    return fill_short_gaps(
        compute_observed_daily_means(slots, hourly), WEATHER_FEATURES
    )
