"""Readers for the cleaned inputs in a data directory.

A data directory contains raw Parquet tables. If a raw table is missing, the readers fall back
to the typed flight table or hourly weather that the ingestion jobs published there.
"""

import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import weather
from offblock.operators.features import Inputs
from offblock.operators.records import union_flight_tables, parse_records
from offblock.operators.schedule import Calendar
from offblock.sources import files
from offblock.sources.export_files import read_export_files
from offblock.sources.outputs import OutputFolder
from offblock.sources.tables import empty_table, has_table, read_table, table_path
from offblock.sources.weather_files import read_weather_csv

HOURLY_WEATHER = "hourly_weather"

_FEATURE_SOURCES = ("departures", "arrivals", "cancellations")


def has_flight_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the directory contains the given flight table, raw or typed."""
    return has_table(spark, data_dir, table) or table in OutputFolder(spark, data_dir)


def read_records(
    spark: SparkSession, data_dir: str, table: str, dated: bool = True
) -> DataFrame:
    """Read a flight table as typed records. ``dated=False`` drops the date to skip parsing it."""
    unused_columns = [] if dated else ["flight_date"]
    if has_table(spark, data_dir, table):
        return parse_records(
            read_table(spark, data_dir, table).drop("loaded_at", *unused_columns)
        )
    published_tables = OutputFolder(spark, data_dir)
    if table not in published_tables:
        raise FileNotFoundError(
            f"No {table} table: {table_path(data_dir, table)} is missing."
        )
    return published_tables.read(table).drop(*unused_columns)


def read_unioned_records(
    spark: SparkSession, data_dir: str, tables: Iterable[str], dated: bool = True
) -> DataFrame:
    """Read and union the typed records of several flight tables."""
    return union_flight_tables(
        {table: read_records(spark, data_dir, table, dated) for table in tables}
    )


def read_calendar(spark: SparkSession, data_dir: str) -> Calendar:
    """Read the airport, holiday and school break reference tables."""
    table_names = ("airports", "holidays", "school_breaks")
    return Calendar(**{name: read_table(spark, data_dir, name) for name in table_names})


def read_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station and hour, or an empty DataFrame if there is no weather data."""
    if has_table(spark, data_dir, "weather_lines"):
        return weather.hourly_weather(read_table(spark, data_dir, "weather_lines"))
    published_tables = OutputFolder(spark, data_dir)
    if HOURLY_WEATHER in published_tables:
        return published_tables.read(HOURLY_WEATHER)
    return weather.hourly_weather(empty_table(spark, "weather_lines"))


def read_weather_from_path(
    spark: SparkSession, path: str, station: str | None = None
) -> DataFrame:
    """Read hourly weather from a data directory or plain CSV; warn and return no rows if missing.

    Pass ``station`` for a single-station CSV file that has no station column.
    """
    if has_table(spark, path, "weather_lines") or HOURLY_WEATHER in OutputFolder(
        spark, path
    ):
        return read_hourly_weather(spark, path)
    if files.is_file(spark, path) or any(
        ".csv" in name for name in files.list_directory(spark, path)
    ):
        return weather.get_latest_per_hour(
            read_weather_csv(spark, path, weather.MEASURES, station)
        )
    warnings.warn(
        f"There is no weather at {path}; the weather features stay null.", stacklevel=2
    )
    return weather.hourly_weather(empty_table(spark, "weather_lines"))


def read_inputs(
    spark: SparkSession,
    data_dir: str,
    weather_path: str | None = None,
    exports_dir: str | None = None,
    station: str | None = None,
) -> Inputs:
    """Read all inputs for feature engineering, by default from a single data directory.

    ``weather_path`` overrides the weather source. If ``exports_dir`` is given, flights are read
    directly from the export files under it.
    """
    if exports_dir:
        raw_tables = read_export_files(spark, exports_dir, _FEATURE_SOURCES)
        flight_tables = {
            table: parse_records(raw_df) for table, raw_df in raw_tables.items()
        }
    else:
        flight_tables = {
            table: read_records(spark, data_dir, table) for table in _FEATURE_SOURCES
        }
    if weather_path:
        hourly = read_weather_from_path(spark, weather_path, station)
    else:
        hourly = read_hourly_weather(spark, data_dir)
    return Inputs(
        **flight_tables, calendar=read_calendar(spark, data_dir), hourly_weather=hourly
    )
