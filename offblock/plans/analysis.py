"""Reports on factors associated with flight delays."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import delay_analysis
from offblock.plans.inputs import (
    read_calendar,
    read_hourly_weather,
    read_records,
    read_unioned_records,
)
from offblock.sources.tables import read_table


def _read_departures_and_arrivals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_records(spark, data_dir, "departures"), read_records(
        spark, data_dir, "arrivals"
    )


def delay_by_inbound_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departure delay rates per route, split by whether inbound flights were delayed."""
    return delay_analysis.delays_by_inbound_history(
        *_read_departures_and_arrivals(spark, data_dir)
    )


def delay_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay per airport by season, weekday, time of day, congestion, days off and length."""
    departures = read_records(spark, data_dir, "departures")
    return delay_analysis.delays_by_segment(departures, read_calendar(spark, data_dir))


def delay_by_weather_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weather for delayed and on-time flights to select an offset of up to three hours."""
    return delay_analysis.delays_by_weather_offset(
        read_records(spark, data_dir, "departures"),
        read_table(spark, data_dir, "airports"),
        read_hourly_weather(spark, data_dir),
    )


def disruption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly cancellation and diversion rates per airport and carrier."""
    flights = read_unioned_records(
        spark, data_dir, ("departures", "cancellations", "diversions")
    )
    return delay_analysis.monthly_disruptions(flights)


def inbound_aircraft_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each departure to its aircraft's inbound arrival to show delay propagation."""
    return delay_analysis.inbound_aircraft(
        *_read_departures_and_arrivals(spark, data_dir)
    )


def same_day_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each flight's same-day arrival feature was known by scheduled departure."""
    return delay_analysis.same_day_leakage(
        *_read_departures_and_arrivals(spark, data_dir)
    )
