"""Streaming jobs that upsert hourly weather and join it to departures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offblock.operators import schedule, weather
from offblock.operators.keyed import union_all
from offblock.operators.records import parse_records
from offblock.plans.ingestion import merge_hours, station_partition
from offblock.plans.inputs import HOURLY_WEATHER
from offblock.runtime import new_scratch_path
from offblock.sources.outputs import OutputFolder, collect_partitions
from offblock.sources.tables import read_table, stream_table
from offblock.streaming.sink import start_foreach_batch_query

FLIGHT_WEATHER = "flight_weather"

_FLIGHT_HOUR_KEY = ("row_id", "station", "hour_utc")


def _upsert_observations(output: OutputFolder, observed: DataFrame) -> DataFrame:
    return merge_hours(output, weather.last_per_hour(observed))


def start_weather_upsert(
    lines_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert hourly weather, deduplicating by file name and line position, not arrival order."""
    return start_foreach_batch_query(
        weather.parse_observations(lines_df), output_dir, _upsert_observations, every
    )


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream weather observations and corrections and return the updated hourly table."""
    output_dir = output_dir or new_scratch_path(spark, HOURLY_WEATHER)
    lines_df = stream_table(spark, data_dir, "weather_lines")
    start_weather_upsert(lines_df, output_dir, every).awaitTermination()
    return OutputFolder(spark, output_dir).read(HOURLY_WEATHER).drop("file_name")


def start_departure_weather(
    raw_departures_df: DataFrame,
    lines_df: DataFrame,
    airports: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write each departure immediately with the available weather, and update it as more arrives.

    A stream-stream join could neither wait weeks for late data nor retract an emitted match.
    Instead, flights and hourly weather are both stored, partitioned by UTC month and station
    bucket. A partition is rejoined only if the weather for one of its flights has changed.
    """
    parsed_df = schedule.add_minute_of_day(
        parse_records(raw_departures_df), "sched_dep_time"
    )
    departures_df = parsed_df.select(
        "row_id", "airport", "flight_date", "minute_of_day"
    )
    observations_df = weather.parse_observations(lines_df)

    def join_weather(output: OutputFolder, batch_df: DataFrame) -> None:
        partition_col = station_partition(output, "hour_utc")
        updated_hours_df = _upsert_observations(
            output, batch_df.filter("row_id IS NULL").select(*observations_df.columns)
        )
        new_departures_df = batch_df.filter("row_id IS NOT NULL").select(
            *departures_df.columns
        )
        flights_df = schedule.add_utc_hour_columns(new_departures_df, airports).select(
            *_FLIGHT_HOUR_KEY
        )
        batch_partitions = collect_partitions(flights_df, partition_col)
        stale_partitions = set()
        if FLIGHT_WEATHER in output:
            updated_hours_df = updated_hours_df.selectExpr(
                "station", "ts_utc AS hour_utc"
            )
            candidates_df = output.read(
                FLIGHT_WEATHER, collect_partitions(updated_hours_df, partition_col)
            )
            stale_partitions = collect_partitions(
                candidates_df.join(
                    updated_hours_df, updated_hours_df.columns, "left_semi"
                ),
                partition_col,
            )
            flights_df = flights_df.union(
                output.read(FLIGHT_WEATHER, stale_partitions).select(*_FLIGHT_HOUR_KEY)
            )
        joined_df = weather.add_hourly_weather(
            flights_df, output.read(HOURLY_WEATHER, batch_partitions | stale_partitions)
        )
        output.append(
            FLIGHT_WEATHER, joined_df, partition_col, replacing=stale_partitions
        )

    return start_foreach_batch_query(
        union_all([departures_df, observations_df]),
        output_dir,
        join_weather,
        every,
        reread=True,
    )


def stream_departure_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream departures and weather and return them joined by hour, whichever arrives first."""
    output_dir = output_dir or new_scratch_path(spark, FLIGHT_WEATHER)
    start_departure_weather(
        stream_table(spark, data_dir, "departures"),
        stream_table(spark, data_dir, "weather_lines"),
        read_table(spark, data_dir, "airports"),
        output_dir,
        every,
    ).awaitTermination()
    flight_weather_df = OutputFolder(spark, output_dir).read(FLIGHT_WEATHER)
    return flight_weather_df.select(*_FLIGHT_HOUR_KEY, *weather.FLIGHT_MEASURES)
