"""Readers for yearly files of hourly weather observations, plain or gzip-compressed.

Each file is either in a folder named after its station, or directly in the weather folder with
a name like ``hourly_<station>_<year>.txt``. Already decoded weather data can be read from CSV.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    when,
)

from offblock.runtime import create_small_dataframe
from offblock.sources import files

_LINES_SCHEMA = "station string, file_name string, line_id struct<block:bigint,line:bigint>, line_text string"
_LISTING_SCHEMA = "station string, file_name string, path string"
_STATION_NAME_PATTERN = r"([^_]+)_\d{4}(?:[_.]\D*)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\s*(\d{4}-\d\d-\d\d(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?)?)"
    r"\s*(?:Z|UTC|([+-])(\d\d):?(\d\d)?)?\s*\z"
)


def _file_identity_columns(spark: SparkSession, folder: str) -> list[Column]:
    segments = files.relative_path_segments(spark, folder, col("_metadata.file_path"))
    file_name = col("_metadata.file_name")
    station_from_name = regexp_extract(file_name, _STATION_NAME_PATTERN, 1)
    return [
        files.percent_decode(
            when(size(segments) > 1, segments[0]).otherwise(station_from_name)
        ).alias("station"),
        # Strip .gz so that compressing a file changes neither its identity nor its sort order.
        files.percent_decode(regexp_replace(file_name, r"\.gz\z", "")).alias(
            "file_name"
        ),
    ]


def list_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the station, name and path of every weather file without reading its contents."""
    if not files.exists(spark, folder):
        return create_small_dataframe(spark, [], _LISTING_SCHEMA)
    listing_df = spark.read.load(
        files.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    return listing_df.select(*_file_identity_columns(spark, folder), "path")


def read_weather_files(
    spark: SparkSession, folder: str, paths: list[str] | None = None
) -> DataFrame:
    """Read the lines of every file in a folder, or only of ``paths`` if given.

    Returns an empty DataFrame if there are no files. ``line_id`` preserves the line order
    within each file, even when the file is split across several tasks.
    """
    if paths is None:
        paths = [folder] if files.exists(spark, folder) else []
    if not paths:
        return create_small_dataframe(spark, [], _LINES_SCHEMA)
    lines_df = spark.read.text(
        [files.escape_glob(p) for p in paths], recursiveFileLookup=True
    )
    line_id = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    return lines_df.select(
        *_file_identity_columns(spark, folder),
        line_id.alias("line_id"),
        col("value").alias("line_text"),
    )


def _parse_utc_timestamp(column_name: str) -> Column:
    """Parse an ISO timestamp to UTC, ignoring the session time zone. No offset means UTC."""
    local_time, sign, hours, minutes = (
        regexp_extract(column_name, _ISO_TIMESTAMP_PATTERN, n) for n in range(1, 5)
    )
    hours, minutes = (
        concat(sign, lit("0"), digits).cast("int") for digits in (hours, minutes)
    )
    return local_time.try_cast("timestamp_ntz") - make_dt_interval(
        lit(0), hours, minutes
    )


def read_weather_csv(
    spark: SparkSession, path: str, measures: Sequence[str], station: str | None = None
) -> DataFrame:
    """Read ``station``, ``observed_at`` and the given measures from CSV files with a header.

    Columns are matched by name, and the timestamp comes from ``ts_utc``. Missing, unparseable
    or non-finite measures become null. ``station`` is the fallback if that column is missing.
    """
    escaped_path = files.escape_glob(path)
    raw_df = spark.read.csv(escaped_path, header=True, escape='"', enforceSchema=False)
    if "ts_utc" not in raw_df.columns or not ("station" in raw_df.columns or station):
        raise ValueError(f"The weather in {path} needs a ts_utc column, and a station.")

    def parse_measure(name: str) -> Column:
        value = (col(name) if name in raw_df.columns else lit(None)).try_cast("double")
        return when(F.abs(value) < float("inf"), value).alias(name)

    return raw_df.select(
        (
            col("station")
            if "station" in raw_df.columns
            else lit(station).alias("station")
        ),
        _parse_utc_timestamp("ts_utc").alias("observed_at"),
        *map(parse_measure, measures),
    )
