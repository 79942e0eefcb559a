"""Compute individual feature groups for inspection without building the full feature table."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import history, schedule, weather
from offblock.operators.records import label_departures, filter_training_rows
from offblock.plans.inputs import read_calendar, read_hourly_weather, read_records
from offblock.sources.tables import read_table


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return date parts, their cyclic encodings and the days-off flags for each departure."""
    departures = read_records(spark, data_dir, "departures")
    return schedule.add_calendar_features(
        departures, read_calendar(spark, data_dir)
    ).select(
        "row_id",
        "flight_date",
        "dayofweek",
        "day",
        "month",
        "weekofyear",
        "quarter",
        "is_weekend",
        "is_holiday",
        "is_school_break",
        "is_free_day",
        "dow_sin",
        "dow_cos",
        "month_sin",
        "month_cos",
    )


def clock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time parts, time-of-day bucket, cyclic encoding and congestion flag per departure."""
    departures = schedule.split_departure_time(
        read_records(spark, data_dir, "departures")
    )
    return schedule.add_time_of_day_features(departures).select(
        "row_id",
        "sched_dep_hour",
        "sched_dep_minute",
        "sched_dep_min_of_day",
        "time_of_day",
        "tod_sin",
        "tod_cos",
        "is_congestion_window",
    )


def _read_departures_with_utc_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    departures = read_records(spark, data_dir, "departures")
    with_minute_of_day = schedule.add_minute_of_day(departures, "sched_dep_time")
    return schedule.add_utc_hour_columns(
        with_minute_of_day, read_table(spark, data_dir, "airports")
    )


def departure_utc_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled UTC hour and the preceding hour for each departure."""
    previous_hour = schedule.shift_utc_hour(-1).alias("hour_before_utc")
    departures = _read_departures_with_utc_hour(spark, data_dir)
    return departures.select(
        "row_id", "airport", "sched_local", "hour_utc", previous_hour
    )


def hourly_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each departure to the weather at its station in its scheduled hour."""
    departures = _read_departures_with_utc_hour(spark, data_dir)
    joined = weather.add_hourly_weather(
        departures, read_hourly_weather(spark, data_dir)
    )
    return joined.select("row_id", "station", "hour_utc", *weather.FLIGHT_MEASURES)


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight-weighted mean weather per airport and day, with short gaps filled."""
    departures = read_records(spark, data_dir, "departures")
    slots = weather.departure_slots(departures, read_table(spark, data_dir, "airports"))
    return weather.compute_daily_means(slots, read_hourly_weather(spark, data_dir))


def route_arrival_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrival delay per inbound route, with trailing three- and seven-day windows."""
    return history.route_history(read_records(spark, data_dir, "arrivals"))


def airport_arrival_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily arrival delay per airport over all origins, with a trailing seven-day window."""
    return history.build_airport_history(read_records(spark, data_dir, "arrivals"))


def arrival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same-day and recent delays of arrivals from each departure's destination."""
    departures = read_records(spark, data_dir, "departures")
    joined = history.add_arrival_features(
        departures, route_arrival_history(spark, data_dir)
    )
    return joined.select("row_id", *history.ARRIVAL_FEATURES.values())


def cancellation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of same-day cancellations at each departure's airport."""
    departures = read_records(spark, data_dir, "departures")
    joined = history.add_cancellations(
        departures, read_records(spark, data_dir, "cancellations")
    )
    return joined.select("row_id", *history.AIRPORT_DAY_KEY, "cancellations_on_day")


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each labelled flight and its destination using the training split."""
    flights = label_departures(read_records(spark, data_dir, "departures"))
    keys_by_feature = {
        "flight_combo_freq": history.SCHEDULED_FLIGHT_KEY,
        "dest_freq": history.DESTINATION_KEY,
    }
    encoded = history.add_frequency_encoding(
        flights, filter_training_rows(flights), keys_by_feature
    )
    return encoded.select("row_id", "split", *keys_by_feature)
