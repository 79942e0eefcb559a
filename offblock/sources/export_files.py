"""Read on-time export files: CSV with a free-text preamble, a header and a footer.

Files are stored at any depth under one directory per airport, and are named
``[YEAR_]Detailed_Statistics_<kind>.csv``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    size,
    substring_index,
    when,
)

from offblock.sources import files
from offblock.sources.schemas import EXPORT_FIELDS, string_columns_ddl

# Maps each flight table to the export kind used in its file names.
EXPORT_KINDS = {
    "departures": "Departures",
    "arrivals": "Arrivals",
    "cancellations": "Cancellation",
    "diversions": "Diversion",
}

_FILE_NAME_PREFIX = "Detailed_Statistics_"
_MAX_FIELDS = 2048
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "maxColumns": str(_MAX_FIELDS)}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,]*+,?'


def parse_export_kind(file_path: Column) -> Column:
    """Extract the export kind from a file name, or null if the file is not an export."""
    pattern = rf"{_FILE_NAME_PREFIX}({'|'.join(EXPORT_KINDS.values())})\.csv\z"
    return nullif(regexp_extract(file_path, pattern, 1), lit(""))


def parse_file_year(file_path: Column) -> Column:
    """Extract the year prefix from a file name, or null if there is none."""
    prefix = regexp_extract(substring_index(file_path, "/", -1), r"\A(\d{4})_", 1)
    return nullif(prefix, lit("")).cast("int")


def split_export_line(line: Column, fields: Sequence[str]) -> Column:
    """Parse the leading fields of an export line into a struct, ignoring extra fields."""
    # The CSV parser fails on too many fields, so truncate long lines to the expected ones first.
    truncated_line = regexp_extract(
        line, rf"\A(?:{_CSV_FIELD_PATTERN}){{{len(fields)}}}", 0
    )
    safe_line = when(octet_length(line) < _MAX_FIELDS, line).otherwise(truncated_line)
    return from_csv(safe_line, string_columns_ddl(fields), _CSV_OPTIONS)


def read_export_files(
    spark: SparkSession, input_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read all export lines for the given tables, using the raw flight table layout.

    Fields are mapped by position because header spellings vary: missing fields are null and
    extra fields are ignored. No lines are skipped by position, since the preamble length also
    varies; the cleaning step identifies flight records by their carrier code. Files directly
    under ``input_dir`` use that directory's name as their airport.
    """
    lines_df = spark.read.text(
        files.escape_glob(input_dir),
        pathGlobFilter=f"*{_FILE_NAME_PREFIX}*",
        recursiveFileLookup=True,
    )
    segments = files.relative_path_segments(
        spark, input_dir, col("_metadata.file_path")
    )
    dir_name = input_dir.rstrip("/").rpartition("/")[2]
    airport = when(size(segments) > 1, files.percent_decode(segments[0])).otherwise(
        dir_name
    )
    found_suffixes = {
        path[path.rindex(_FILE_NAME_PREFIX) :] for path in lines_df.inputFiles()
    }

    def parse_table_lines(table: str) -> DataFrame:
        suffix = f"{_FILE_NAME_PREFIX}{EXPORT_KINDS[table]}.csv"
        if suffix not in found_suffixes:
            raise FileNotFoundError(
                f"No {table} export: no file below {input_dir} matches *{suffix}."
            )
        parsed_df = lines_df.filter(col("_metadata.file_name").endswith(suffix)).select(
            monotonically_increasing_id().alias("row_id"),
            airport.alias("airport"),
            split_export_line(col("value"), EXPORT_FIELDS[table]).alias("fields"),
        )
        return parsed_df.select("row_id", "airport", "fields.*")

    return {table: parse_table_lines(table) for table in tables}
