"""Read input tables, each stored as a ``<name>.parquet`` file or directory under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from offblock.runtime import create_small_dataframe
from offblock.sources import files
from offblock.sources.schemas import SCHEMAS

# Split a large backlog into micro-batches so that a failure loses at most one batch of work.
_FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return files.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which the optimizer prunes from plans."""
    return create_small_dataframe(spark, [], SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up new files as they are added."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", _FILES_PER_BATCH
    )
    # A literal path must be a directory; a glob pattern also matches a single-file table.
    return reader.parquet(table_path(files.escape_glob(data_dir), f"{{{name}}}"))
