"""Streaming jobs for departures, arrivals, cancellations and diversions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from offblock.operators import history, records
from offblock.operators.keyed import sum_by, union_all
from offblock.runtime import new_scratch_path
from offblock.sources.outputs import OutputFolder, partition_by_month
from offblock.sources.tables import stream_table
from offblock.streaming.sink import (
    start_foreach_batch_query,
    start_aggregate_upsert,
    build_stream_writer,
)

ROUTE_DAYS = "route_days"
AIRPORT_STATUS = "airport_status"


def split_accepted_and_quarantined(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Split raw rows into 'accepted' (typed and labelled) and 'quarantine' (left unparsed)."""
    validated_df = records.add_validation_status(raw_df)
    accepted_df = records.cast_fields(validated_df.filter("status = 'accepted'"))
    return {
        "accepted": accepted_df.withColumn(
            "delay_label", records.is_delayed().cast("long")
        ),
        "quarantine": validated_df.filter("status <> 'accepted'"),
    }


def start_departure_ingest(
    raw_df: DataFrame, output_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append raw departures to the Parquet tables ``accepted`` and ``quarantine``.

    Both tables are append-only, so Spark's built-in file sink provides exactly-once writes.
    """
    queries = []
    for name, df in split_accepted_and_quarantined(raw_df).items():
        writer = build_stream_writer(df, f"{output_dir}/_checkpoint/{name}", every)
        queries.append(writer.format("parquet").start(f"{output_dir}/{name}"))
    return queries


def stream_departure_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest departures and return each row's validation status, plus typed values if accepted."""
    output_dir = output_dir or new_scratch_path(spark, "departures")
    raw_df = stream_table(spark, data_dir, "departures")
    for query in start_departure_ingest(raw_df, output_dir, every):
        query.awaitTermination()
    accepted_df, quarantine_df = (
        spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for name, df in split_accepted_and_quarantined(raw_df).items()
    )
    common_cols = ("row_id", "airport", "status")
    value_cols = (
        "carrier_code",
        "flight_date",
        "flight_number",
        "dest_airport",
        "sched_elapsed_min",
        "departure_delay_min",
        "delay_label",
    )
    return union_all(
        [
            accepted_df.select(*common_cols, *value_cols),
            quarantine_df.select(*common_cols),
        ]
    )


def start_route_arrivals(
    raw_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate raw arrivals into stored totals per route and day."""

    def merge_route_totals(output: OutputFolder, batch_df: DataFrame) -> None:
        totals_df = batch_df.groupBy(*history.ROUTE_DAY_KEY).agg(
            count("*").alias("daily_n"),
            F.sum("arrival_delay_min").alias("daily_sum"),
            count_if(records.is_delayed("arrival_delay_min")).alias("n_delayed"),
        )
        merge_fn = partial(sum_by, keys=history.ROUTE_DAY_KEY)
        partition_col = output.by_month_and_bucket("flight_date", "airport")
        output.merge(ROUTE_DAYS, totals_df, partition_col, merge_fn)

    arrivals_df = history.filter_valid_arrivals(records.parse_records(raw_df))
    delays_df = arrivals_df.select(*history.ROUTE_DAY_KEY, "arrival_delay_min")
    return start_foreach_batch_query(delays_df, output_dir, merge_route_totals, every)


def stream_route_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream arrivals and return daily delay statistics per inbound route, including late data."""
    output_dir = output_dir or new_scratch_path(spark, ROUTE_DAYS)
    arrivals_df = stream_table(spark, data_dir, "arrivals")
    start_route_arrivals(arrivals_df, output_dir, every).awaitTermination()
    route_days_df = OutputFolder(spark, output_dir).read(ROUTE_DAYS)
    mean_expr = "daily_sum / daily_n AS daily_mean"
    return route_days_df.selectExpr(
        *history.ROUTE_DAY_KEY, "daily_n", mean_expr, "n_delayed"
    )


def start_airport_day_status(
    raw_streams: Mapping[str, DataFrame], output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per airport and day from raw departures, cancellations and diversions."""
    events_df = records.union_flight_tables(
        {name: records.parse_records(raw_df) for name, raw_df in raw_streams.items()}
    )
    status_df = (
        events_df.filter("flight_date IS NOT NULL")
        .groupBy(*history.AIRPORT_DAY_KEY)
        .agg(
            expr("count_if(table_name = 'departures') AS n_departures"),
            count_if(records.is_delayed("delay_min")).alias("n_delayed"),
            expr("count_if(table_name = 'cancellations') AS n_cancelled"),
            expr("count_if(table_name = 'diversions') AS n_diverted"),
            avg("delay_min").alias("mean_delay"),
        )
    )
    partition_col = partition_by_month("flight_date")
    return start_aggregate_upsert(
        status_df,
        output_dir,
        AIRPORT_STATUS,
        history.AIRPORT_DAY_KEY,
        partition_col,
        every,
    )


def stream_airport_day_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream flights and return daily departure, delay, cancellation and diversion stats by airport."""
    output_dir = output_dir or new_scratch_path(spark, AIRPORT_STATUS)
    table_names = ("departures", "cancellations", "diversions")
    streams = {name: stream_table(spark, data_dir, name) for name in table_names}
    start_airport_day_status(streams, output_dir, every).awaitTermination()
    return OutputFolder(spark, output_dir).read(AIRPORT_STATUS).drop("revised_in")
