"""Tests that streaming matches batch results regardless of row order, batching or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from offblock.sources.tables import stream_table
from offblock.sql_definitions import get_definition
from offblock.streaming.flights import start_departure_ingest, stream_departure_ingest
from tests.helpers import assert_matches_sql, link_tables

STREAMED_TABLES = (
    "departures",
    "arrivals",
    "cancellations",
    "diversions",
    "weather_lines",
    "request_messages",
    "model_scores",
)
N_BATCHES = 3


def write_input_batch(source_dir: str, data_dir: Path, batch_id: int) -> None:
    """Write a random third of each streamed table to simulate out-of-order arrival."""
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        indices = random.Random(name).sample(range(len(table)), len(table))
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            table.take(indices[batch_id::N_BATCHES]), table_dir / f"{batch_id}.parquet"
        )


def test_ingest_writes_rows_exactly_once_after_mid_batch_failure(
    spark, awkward_dir, tmp_path
):
    data_dir = link_tables(tmp_path / "data", awkward_dir, without=STREAMED_TABLES)
    for batch_id in range(N_BATCHES):
        write_input_batch(awkward_dir, Path(data_dir), batch_id)
    # Inject a failure on one row so that one task fails while the others write their files.
    failing_df = stream_table(spark, data_dir, "departures").selectExpr(
        "if(row_id = 50, raise_error('stopped'), row_id) AS row_id", "* EXCEPT (row_id)"
    )
    queries = start_departure_ingest(failing_df, str(tmp_path / "out"))
    n_failures = 0
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException:
            n_failures += 1
    resumed_df = stream_departure_ingest(spark, data_dir, str(tmp_path / "out"))
    assert n_failures > 0
    assert_matches_sql(
        resumed_df, get_definition("stream_departure_ingest"), awkward_dir
    )


def test_quarantine_preserves_raw_rows(spark, awkward_dir, tmp_path):
    stream_departure_ingest(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    raw_df = spark.read.parquet(f"{awkward_dir}/departures.parquet")
    assert quarantine_df.drop("status").exceptAll(raw_df).isEmpty()
    reasons = {row.status for row in quarantine_df.collect()}
    assert reasons == {"not_record", "null_delay", "null_duration", "null_date"}
