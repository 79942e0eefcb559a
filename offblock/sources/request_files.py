"""Read flight scoring requests from CSV batches or JSON messages."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from offblock.sources.schemas import REQUEST_FIELDS


def read_request_csv(
    spark: SparkSession, path: str, airport: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read requests from CSV files with a header, loading all fields as strings.

    Missing request columns are null, and ``date`` is accepted as an alias for ``flight_date``.
    IDs are generated if there is no ``request_id`` column, and ``airport`` is used if there is
    no airport column. A non-integer ID becomes null, with the raw value kept in ``given_id``.
    ``multiline`` allows line breaks in fields, but limits parallelism to one task per file.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        multiLine=multiline,
        # Fail on files with mismatched headers instead of misaligning their columns.
        enforceSchema=False,
        # Use a sentinel that matches no value; by default, a quoted empty string is read as null.
        nullValue=uuid.uuid4().hex,
    )
    if "flight_date" not in raw_df.columns:
        raw_df = raw_df.withColumnRenamed("date", "flight_date")
    input_columns = raw_df.columns
    if "airport" not in input_columns and airport is None:
        raise ValueError(
            f"The requests in {path} have no airport column; name their airport."
        )
    defaults = {
        name: lit(None).cast("string")
        for name in REQUEST_FIELDS
        if name not in input_columns
    }
    if "airport" not in input_columns:
        defaults["airport"] = lit(airport)
    if "request_id" not in input_columns:
        return raw_df.withColumns(
            {**defaults, "request_id": monotonically_increasing_id()}
        )
    raw_id = col("request_id")
    return raw_df.withColumns(
        {**defaults, "request_id": raw_id.try_cast("long"), "given_id": raw_id}
    )


def read_request_json(
    spark: SparkSession, path: str, airport: str, multiline: bool = False
) -> DataFrame:
    """Read JSON messages and assign IDs: one per line, or one per file with ``multiline``."""
    payloads_df = spark.read.text(path, wholetext=multiline).filter(
        col("value").rlike(r"\S")
    )
    return payloads_df.select(
        monotonically_increasing_id().alias("message_id"),
        lit(airport).alias("airport"),
        col("value").alias("payload"),
    )
