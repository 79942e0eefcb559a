"""Incremental updates to route history and feature tables for late rows and new weather.

Each update processes one named batch, called a *delivery*. Its changes are published atomically
with its name, so an interrupted update leaves the tables unchanged and a repeated one is a
no-op. The ``added_in`` column records the version in which each row was inserted.

An update reads only the buckets of the affected airports and stations, and rewrites only the
monthly partitions whose values change.
"""

import operator
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from offblock.operators import features, history, weather
from offblock.operators.features import ROW_COLUMNS, Inputs
from offblock.operators.history import AIRPORT_DAY_KEY
from offblock.operators.keyed import last_by, sum_by, union_all
from offblock.operators.records import label_departures, parse_records
from offblock.operators.schedule import shift_utc_hour
from offblock.plans.ingestion import merge_hours, station_partition
from offblock.plans.inputs import HOURLY_WEATHER, read_calendar
from offblock.plans.preparation import (
    AIRPORT_DAYS,
    DEPARTURE_SLOTS,
    FLIGHT_TOTALS,
    FLIGHTS,
    ROUTE_HISTORY,
    ROUTE_MONTHS,
    SETTINGS,
    FeatureTables,
    airport_partition,
    flight_partition,
    hourly_slots,
    update_route_month_index,
    serialize_study_settings,
    write_feature_tables,
    write_route_history,
)
from offblock.runtime import new_scratch_path, run_concurrently, materialize_as_table
from offblock.settings import DEFAULT_STUDY, StudyConfig
from offblock.sources.outputs import OutputFolder, collect_partitions
from offblock.sources.tables import read_table


def _read_rows_by_keys(
    output: OutputFolder, table: str, keys: DataFrame, part: Column
) -> DataFrame:
    """Read the stored rows that match ``keys``, scanning only the partitions of those keys."""
    rows = output.read(table, collect_partitions(keys, part))
    return rows.join(keys.distinct(), keys.columns, "left_semi")


def _merge_arrivals(output: OutputFolder, arrivals: DataFrame) -> DataFrame:
    """Merge arrivals into the stored route history and return the changed route days."""
    next_version = lit(output.version + 1)
    delivered = history.aggregate_route_days(arrivals).withColumn(
        "added_in", next_version
    )
    delivered = materialize_as_table(delivered.withColumn("revised_in", next_version))

    if ROUTE_MONTHS not in output:
        update_route_month_index(output, output.parts(ROUTE_HISTORY))
    route_months = output.read(
        ROUTE_MONTHS, collect_partitions(delivered, output.by_bucket("airport"))
    )
    partitions = collect_partitions(
        history.get_months_in_window(route_months, delivered), airport_partition(output)
    )
    routes = delivered.select(*history.ROUTE_KEY).distinct()
    existing_days = output.read(ROUTE_HISTORY, partitions).join(
        routes, list(history.ROUTE_KEY), "left_semi"
    )
    merged_days = (
        union_all([existing_days, delivered])
        .groupBy(*history.ROUTE_DAY_KEY)
        .agg(
            F.sum("daily_sum").alias("daily_sum"),
            F.sum("daily_n").alias("daily_n"),
            F.min("added_in").alias("added_in"),
            F.max("revised_in").alias("revised_in"),
        )
    )
    # New data for a day also changes the rolling means of the route's next observed days.
    lookback_window = history.route_window().rowsBetween(-history.LONG_WINDOW, 0)
    changed_days = materialize_as_table(
        history.add_rolling_means(merged_days)
        .withColumn("revised_in", F.max("revised_in").over(lookback_window))
        .filter(col("revised_in") == next_version)
    )
    keep_latest = partial(last_by, keys=history.ROUTE_DAY_KEY, order=["revised_in"])
    update_route_month_index(
        output,
        output.merge(
            ROUTE_HISTORY, changed_days, airport_partition(output), keep_latest
        ),
    )
    return changed_days


def update_route_history(
    arrivals: DataFrame, output_dir: str, delivery: str
) -> DataFrame:
    """Merge a delivery of arrival records into a stored route history, and return the history.

    The history stores daily sums, so earlier deliveries never need to be reread.
    """
    output = OutputFolder(arrivals.sparkSession, output_dir)
    if not output.has_taken_in(delivery):
        ingest = _merge_arrivals if ROUTE_HISTORY in output else write_route_history
        ingest(output, arrivals)
        output.publish(delivery)
    route_days = output.read(ROUTE_HISTORY)
    return route_days.select(
        *history.ROUTE_DAY_KEY, *history.ARRIVAL_FEATURES, "added_in"
    )


def _recompute_daily_weather(
    tables: FeatureTables, slots: DataFrame, hours: DataFrame, offset_hours: int
) -> DataFrame:
    """Recompute weather means for the airport days affected by newly stored slots and hours."""
    output = tables.output
    airports = tables.calendar.airports
    bucket_expr = output.by_bucket("airport")
    hours = hours.withColumnRenamed("ts_utc", "hour_utc")
    hours = hours.join(airports, "station").withColumn(
        "hour_utc", shift_utc_hour(-offset_hours)
    )

    matched_slots = _read_rows_by_keys(
        output, DEPARTURE_SLOTS, hours.select("airport", "hour_utc"), bucket_expr
    )
    affected_days = slots.unionByName(matched_slots).select(*AIRPORT_DAY_KEY)
    slots = materialize_as_table(
        _read_rows_by_keys(output, DEPARTURE_SLOTS, affected_days, bucket_expr)
    )
    required_hours = slots.withColumn("ts_utc", shift_utc_hour(offset_hours))
    hourly = output.read(
        HOURLY_WEATHER, collect_partitions(required_hours, station_partition(output))
    )
    return materialize_as_table(
        weather.compute_observed_daily_means(slots, hourly, offset_hours)
    )


def _merge_airport_days(
    output: OutputFolder,
    cancellation_counts: DataFrame,
    updated_means: DataFrame | None,
) -> DataFrame:
    """Merge cancellation counts and any weather means into airport days; return changed keys."""
    bucket_expr = output.by_bucket("airport")
    affected_days = (
        cancellation_counts
        if updated_means is None
        else union_all([cancellation_counts, updated_means])
    )
    buckets = collect_partitions(affected_days, bucket_expr)

    existing_days = output.read(AIRPORT_DAYS, buckets)
    merged_days = sum_by(
        existing_days.select(*cancellation_counts.columns)
        .dropna()
        .union(cancellation_counts),
        AIRPORT_DAY_KEY,
    )
    if updated_means is not None:
        means = existing_days.filter("observed IS NOT NULL").select(
            *AIRPORT_DAY_KEY, "observed.*"
        )
        means = union_all(
            [
                means.join(updated_means, list(AIRPORT_DAY_KEY), "left_anti"),
                updated_means,
            ]
        )
        merged_days = features.airport_days(merged_days, means)
    output.append(AIRPORT_DAYS, merged_days, bucket_expr, replacing=buckets)
    return materialize_as_table(
        output.read(AIRPORT_DAYS, buckets)
        .subtract(existing_days)
        .select(*AIRPORT_DAY_KEY)
    )


def _merge_departures_and_weather(
    tables: FeatureTables, delivered: Inputs, study: StudyConfig
) -> tuple[DataFrame, DataFrame]:
    """Merge all inputs except arrivals; return the parsed departures and changed airport days."""
    output, spark = tables.output, tables.output.spark

    def ingest_departures() -> tuple[DataFrame, DataFrame | None]:
        departures = delivered.parsed_once().departures
        if not study.use_weather:
            return departures, None
        slots = materialize_as_table(hourly_slots(departures, tables.calendar.airports))
        output.append(DEPARTURE_SLOTS, slots, output.by_bucket("airport"))
        return departures, slots

    steps = [
        ingest_departures,
        lambda: (
            merge_hours(output, delivered.hourly_weather) if study.use_weather else None
        ),
        lambda: materialize_as_table(
            history.count_daily_cancellations(delivered.cancellations)
        ),
    ]
    (departures, slots), hours, cancellation_counts = run_concurrently(
        spark, operator.call, steps
    )

    def update_airport_days() -> DataFrame:
        offset = study.weather_offset_hours
        updated_means = (
            _recompute_daily_weather(tables, slots, hours, offset)
            if study.use_weather
            else None
        )
        return _merge_airport_days(output, cancellation_counts, updated_means)

    steps = [
        update_airport_days,
        partial(tables.add_to_totals, departures, study),
        partial(tables.add_to_manifest, departures, study),
    ]
    return departures, run_concurrently(spark, operator.call, steps)[0]


def _find_affected_flight_partitions(output: OutputFolder, keys: DataFrame) -> set[str]:
    """Return the flight partitions that contain at least one row matching ``keys``."""
    key_partitions = collect_partitions(keys, airport_partition(output))
    candidate_partitions = [
        part
        for part in output.parts(FLIGHTS)
        if part.partition("_")[2] in key_partitions
    ]
    flights = output.read(FLIGHTS, candidate_partitions).join(
        keys, keys.columns, "left_semi"
    )
    return collect_partitions(flights, flight_partition(output))


def update_feature_tables(
    delivered: Inputs,
    output_dir: str,
    delivery: str,
    study: StudyConfig = DEFAULT_STUDY,
) -> FeatureTables:
    """Incrementally update the feature tables to match a full rebuild from all deliveries.

    New flights are appended. Features of existing flights are recomputed from their stored
    columns, only in partitions where a flight changes. The tables keep their original calendar
    and study settings. An empty output directory is initialized from the delivery.
    """
    spark = delivered.departures.sparkSession
    output = OutputFolder(spark, output_dir)
    tables = FeatureTables(output)
    if output.has_taken_in(delivery):
        return tables
    if not output.version:
        return write_feature_tables(delivered, output_dir, study, delivery)
    if FLIGHT_TOTALS not in output or output.read_document(
        SETTINGS
    ) != serialize_study_settings(study):
        raise ValueError(
            f"{output.path} holds no tables prepared with the same settings."
        )

    def ingest_arrivals() -> set[str]:
        changed_days = _merge_arrivals(output, delivered.arrivals)
        route_days = changed_days.selectExpr(
            *AIRPORT_DAY_KEY, "origin_airport AS dest_airport"
        )
        return _find_affected_flight_partitions(output, route_days)

    steps = [
        partial(_merge_departures_and_weather, tables, delivered, study),
        ingest_arrivals,
    ]
    (departures, changed_airport_days), stale_partitions = run_concurrently(
        spark, operator.call, steps
    )
    stale_partitions |= _find_affected_flight_partitions(output, changed_airport_days)

    base_columns = [*ROW_COLUMNS, "sched_elapsed_min", "added_in"]
    new_flights = label_departures(departures, study).withColumn(
        "added_in", lit(output.version + 1)
    )
    flights = new_flights.select(*base_columns).union(
        output.read(FLIGHTS, stale_partitions).select(*base_columns)
    )
    history_partitions = {part.partition("_")[2] for part in stale_partitions}
    lookups = tables.lookups_for(
        history_partitions | collect_partitions(new_flights, airport_partition(output))
    )
    tables.write_flights(flights, lookups, replacing=stale_partitions)
    output.publish(delivery)
    return tables


def _read_by_load_date(
    spark: SparkSession, data_dir: str, table: str, day: date, late: bool
) -> DataFrame:
    """Read the raw rows loaded before ``day``, or on or after it if ``late`` is true."""
    return read_table(spark, data_dir, table).filter(
        f"loaded_at {'>=' if late else '<'} TIMESTAMP_NTZ '{day}'"
    )


def refresh_route_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2025, 7, 1),
) -> DataFrame:
    """Replay an incremental route history update with the arrivals loaded from ``since`` onward.

    Writes the history as of that date, merges the later arrivals, then resubmits them to
    simulate a retry. ``is_new`` flags the route days inserted by the later arrivals.
    """
    output_dir = output_dir or new_scratch_path(spark, "route-history")

    def apply_delivery(late: bool) -> DataFrame:
        arrivals = parse_records(
            _read_by_load_date(spark, data_dir, "arrivals", since, late)
        )
        return update_route_history(
            arrivals, output_dir, f"{'from' if late else 'before'} {since}"
        )

    apply_delivery(late=False)
    apply_delivery(late=True)
    return (
        apply_delivery(late=True)
        .withColumn("is_new", col("added_in") > 1)
        .drop("added_in")
    )


def refresh_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date(2025, 9, 15),
) -> DataFrame:
    """Replay an incremental feature update with flights and weather loaded from ``since`` onward.

    Writes the tables as of that date, merges the later rows, then resubmits them to simulate
    a retry. ``is_new`` flags the flights inserted by the later delivery.
    """
    output_dir = output_dir or new_scratch_path(spark, "features")

    def apply_delivery(late: bool) -> FeatureTables:
        read_delivery = partial(
            _read_by_load_date, spark, data_dir, day=since, late=late
        )
        inputs = Inputs(
            departures=parse_records(read_delivery("departures")),
            arrivals=parse_records(read_delivery("arrivals")),
            cancellations=parse_records(read_delivery("cancellations")),
            calendar=read_calendar(spark, data_dir),
            hourly_weather=weather.hourly_weather(read_delivery("weather_lines")),
        )
        return update_feature_tables(
            inputs, output_dir, f"{'from' if late else 'before'} {since}"
        )

    apply_delivery(late=False)
    apply_delivery(late=True)
    rows = apply_delivery(late=True).read(with_update=True)
    return rows.withColumn("is_new", col("added_in") > 1).drop("added_in")
