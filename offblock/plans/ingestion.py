"""Ingestion and data quality audits for flight exports and weather files."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offblock.operators import audits, weather
from offblock.operators.keyed import union_all
from offblock.operators.records import cast_fields, parse_records
from offblock.plans.inputs import HOURLY_WEATHER, read_hourly_weather, read_records
from offblock.runtime import checkpoint_rows, run_concurrently, materialize_as_table
from offblock.sources.export_files import read_export_files
from offblock.sources.outputs import OutputFolder, collect_partitions, publish_table
from offblock.sources.schemas import FLIGHT_TABLES
from offblock.sources.tables import has_table, read_table
from offblock.sources.weather_files import list_weather_files, read_weather_files

PROCESSED_WEATHER_FILES = "finished_weather_files"

# Spark readers take paths as a list, so a backlog is read in batches of roughly this many files.
_FILES_AT_ONCE = 10_000


def load_exports(
    spark: SparkSession, exports_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Load the export files of all airports into four typed tables and return the tables.

    Flights are not deduplicated, even across overlapping yearly files. Nothing is written unless
    every export type has a file, and a rerun replaces all four tables atomically.
    """
    raw_tables = read_export_files(spark, exports_dir, FLIGHT_TABLES)
    output = OutputFolder(spark, output_dir)
    run_concurrently(
        spark,
        lambda table: output.write(table, parse_records(raw_tables[table])),
        raw_tables,
    )
    output.publish()
    return {table: output.read(table) for table in FLIGHT_TABLES}


def write_hourly_weather(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write observation lines as a CSV table with one row per station and hour, and return it."""
    hourly = weather.hourly_weather(lines).select(*weather.HOUR_KEY, *weather.MEASURES)
    return publish_table(hourly, output_dir, HOURLY_WEATHER, "csv")


def load_weather(spark: SparkSession, weather_dir: str, output_dir: str) -> DataFrame:
    """Build the hourly weather table from the files of all stations and years."""
    return write_hourly_weather(read_weather_files(spark, weather_dir), output_dir)


def station_partition(output: OutputFolder, hour: str = "ts_utc") -> Column:
    """Return the partition expression for tables keyed by station and hour."""
    return output.by_month_and_bucket(hour, "station")


def merge_hours(output: OutputFolder, hours: DataFrame) -> DataFrame:
    """Upsert one row per station and hour into the weather table and return the upserted rows.

    A row that is superseded by a stored row does not trigger a rewrite.
    """
    if "file_name" not in hours.columns:
        # Without source file and line metadata, the later delivery takes precedence.
        hours = hours.selectExpr(
            "*", "'' AS file_name", f"{output.version}L AS line_id"
        )
    partition_expr = station_partition(output)
    if not output.parts(HOURLY_WEATHER):
        return output.read(
            HOURLY_WEATHER, output.append(HOURLY_WEATHER, hours, partition_expr)
        )
    hours = materialize_as_table(hours)
    existing_hours = output.read(
        HOURLY_WEATHER, collect_partitions(hours, partition_expr)
    )
    upserts = materialize_as_table(weather.get_hours_to_upsert(hours, existing_hours))
    output.merge(HOURLY_WEATHER, upserts, partition_expr, weather.last_per_hour)
    return upserts


def load_new_weather(
    spark: SparkSession, weather_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally load unprocessed weather files into the stored hourly table.

    The result does not depend on file arrival order. Each row records its ``file_name`` and
    the ``load_run`` that ingested that file. The hourly rows and the list of processed files
    are published atomically, so an interrupted run is safe to retry.
    """
    output = OutputFolder(spark, output_dir)
    load_run = lit(output.version + 1).cast("long")
    pending_files = list_weather_files(spark, weather_dir)
    if PROCESSED_WEATHER_FILES in output:
        pending_files = pending_files.join(
            output.read(PROCESSED_WEATHER_FILES), ["station", "file_name"], "left_anti"
        )
    elif HOURLY_WEATHER in output:
        raise ValueError(
            f"{output_dir} holds a weather table that does not list its files."
        )
    pending_files = checkpoint_rows(pending_files.withColumn("load_run", load_run))

    n_batches = max(
        math.ceil(pending_files.count() / _FILES_AT_ONCE), HOURLY_WEATHER not in output
    )
    for batch_index in range(n_batches):
        batch_files = pending_files.filter(
            f"pmod(xxhash64(path), {n_batches:d}) = {batch_index}"
        )
        lines = read_weather_files(
            spark, weather_dir, [file.path for file in batch_files.collect()]
        )
        merge_hours(
            output, weather.hourly_weather(lines).withColumn("load_run", load_run)
        )
    output.append(PROCESSED_WEATHER_FILES, pending_files, col("load_run"))
    output.publish()
    return output.read(HOURLY_WEATHER).drop("line_id")


def type_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned departure records with typed dates, flight numbers and minutes."""
    return read_records(spark, data_dir, "departures")


def type_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned arrival records with typed dates, flight numbers and minutes."""
    return read_records(spark, data_dir, "arrivals")


def type_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union cancellations and diversions into one typed event table, tagged by ``table_name``."""
    return union_all(
        read_records(spark, data_dir, table).select(lit(table).alias("table_name"), "*")
        for table in ("cancellations", "diversions")
    )


def departure_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw departure rows per airport by drop reason or assigned split."""
    departures = cast_fields(read_table(spark, data_dir, "departures"))
    return audits.outcomes_per_airport(audits.count_outcomes(departures))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's record count, date range, out-of-year days and file overlap."""
    return audits.export_file_report(read_table(spark, data_dir, "export_lines"))


def weather_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, invalid, superseded and retained lines in each weather file."""
    return audits.weather_file_report(read_table(spark, data_dir, "weather_lines"))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's date range, value ranges and total rainfall as a sanity check."""
    return weather.summarize_station_coverage(read_hourly_weather(spark, data_dir))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each station's weather data, to assess coverage and choose a cutoff date."""
    if has_table(spark, data_dir, "weather_lines"):
        return weather.find_outages(
            weather.parse_observations(read_table(spark, data_dir, "weather_lines"))
        )
    return weather.find_outages(read_hourly_weather(spark, data_dir))
