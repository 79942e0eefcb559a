"""Preparation and data quality checks for the training and validation tables."""

import operator
from collections.abc import Callable
from dataclasses import asdict, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from offblock.operators import audits, distributions, history, schedule, weather
from offblock.operators.features import (
    ROW_COLUMNS,
    Inputs,
    FeatureLookups,
    add_derived_features,
    add_lookup_features,
    airport_days,
    build_lookups,
    build_manifest,
    build_feature_rows,
    flight_totals,
)
from offblock.operators.keyed import left_join_fill_zero, last_by, sum_by
from offblock.operators.records import label_departures, filter_training_rows
from offblock.plans.ingestion import merge_hours
from offblock.plans.inputs import (
    HOURLY_WEATHER,
    read_calendar,
    read_inputs,
    read_records,
    read_unioned_records,
)
from offblock.runtime import checkpoint_rows, new_scratch_path, run_concurrently
from offblock.settings import DEFAULT_STUDY, FEATURES, TRAIN, VALIDATION, StudyConfig
from offblock.sources.outputs import PARTITION_COLUMN, OutputFolder, publish_table

FLIGHTS = "flights"
MANIFEST = "manifest"
SETTINGS = "study"
DROPPED_ROWS = "dropped_rows"
ROUTE_HISTORY = "route_history"
ROUTE_MONTHS = "route_months"
AIRPORT_DAYS = "airport_days"
DEPARTURE_SLOTS = "departure_slots"
DESTINATION_COUNTS = "destination_counts"
FLIGHT_TOTALS = "flight_totals"
CALENDAR_TABLES = ("airports", "holidays", "school_breaks")


class FeatureTables:
    """Stored training and validation tables, with their manifest and lookup tables.

    Flights are partitioned by split, month and airport bucket. The state needed to merge
    late-arriving rows is partitioned similarly. ``dest_freq`` is joined at read time, because
    a single new flight changes its value for every flight on that route.
    """

    def __init__(self, output: OutputFolder) -> None:
        self.output = output

    @classmethod
    def load(cls, spark: SparkSession, features_dir: str) -> "FeatureTables":
        """Load the latest published tables from a directory."""
        return cls(OutputFolder(spark, features_dir))

    @property
    def rows(self) -> DataFrame:
        """The rows of both splits."""
        return self.read()

    @property
    def train(self) -> DataFrame:
        """The training table."""
        return self.read(lambda split, _: split == TRAIN)

    @property
    def validation(self) -> DataFrame:
        """The validation table."""
        return self.read(lambda split, _: split == VALIDATION)

    def read(
        self,
        partition_filter: Callable[[str, date], bool] = lambda *_: True,
        with_update: bool = False,
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Read only the partitions whose split and month satisfy ``partition_filter``.

        ``with_update`` adds ``added_in``, the output version in which each row was inserted.
        ``counts`` overrides the stored ``dest_freq`` per route.
        """

        def matches_filter(partition: str) -> bool:
            split, month, *_ = partition.split("_")
            return partition_filter(split, date.fromisoformat(f"{month}-01"))

        rows = self.output.read(
            FLIGHTS, filter(matches_filter, self.output.parts(FLIGHTS))
        )
        counts = self.output.read(DESTINATION_COUNTS) if counts is None else counts
        rows = left_join_fill_zero(rows, counts, history.DESTINATION_KEY)
        return rows.select(*ROW_COLUMNS, *self.features, *["added_in"] * with_update)

    @property
    def manifest(self) -> dict[str, Any]:
        """Ordered column lists, label threshold, split date and statistics of both splits."""
        return self.output.read_document(MANIFEST)

    @property
    def features(self) -> list[str]:
        """The feature columns, in manifest order."""
        return self.manifest["feature_columns"]

    @property
    def calendar(self) -> schedule.Calendar:
        """The calendar used to prepare the tables."""
        return schedule.Calendar(
            **{name: self.output.read(name) for name in CALENDAR_TABLES}
        )

    @property
    def lookups(self) -> FeatureLookups:
        """The lookup tables that let scoring derive features without reading the flights."""
        return self.lookups_for(None)

    def lookups_for(self, parts: set[str] | None) -> FeatureLookups:
        """Return the lookup tables with the route history pruned to the given partitions."""
        return FeatureLookups(
            calendar=self.calendar,
            route_history=self.output.read(ROUTE_HISTORY, parts),
            airport_days=self.output.read(AIRPORT_DAYS).drop("observed"),
            destination_counts=self.output.read(DESTINATION_COUNTS),
        )

    def add_to_totals(self, departures: DataFrame, study: StudyConfig) -> None:
        """Add departures to the dropped-row counts and the training counts per destination."""
        outcome_counts = checkpoint_rows(audits.count_outcomes(departures, study))
        route_counts = outcome_counts.filter(col("outcome") == TRAIN).withColumnRenamed(
            "n", "dest_freq"
        )
        for name, counts, keys in (
            (
                DROPPED_ROWS,
                audits.outcomes_per_airport(outcome_counts).drop("n_not_record"),
                ["airport"],
            ),
            (
                DESTINATION_COUNTS,
                route_counts.drop("outcome", "late"),
                history.DESTINATION_KEY,
            ),
        ):
            combined_counts = (
                counts.unionByName(self.output.read(name))
                if name in self.output
                else counts
            )
            self.output.write(name, sum_by(combined_counts, keys))

    def add_to_manifest(self, departures: DataFrame, study: StudyConfig) -> None:
        """Add departures to the manifest statistics without reading the stored flights."""
        existing_totals = (
            self.output.read(FLIGHT_TOTALS) if FLIGHT_TOTALS in self.output else None
        )
        self.output.write(
            FLIGHT_TOTALS,
            flight_totals(label_departures(departures, study), existing_totals),
        )
        manifest = build_manifest(self.output.read(FLIGHT_TOTALS), study)
        self.output.write_document(MANIFEST, manifest.first().asDict())

    def write_flights(
        self,
        flights: DataFrame,
        lookups: FeatureLookups,
        replacing: set[str] = frozenset(),
    ) -> None:
        """Write labelled flights with their features, overwriting the ``replacing`` partitions."""
        columns = [*ROW_COLUMNS, *self.features, "added_in"]

        def finalize_features(enriched_flights: DataFrame) -> DataFrame:
            rows = add_derived_features(schedule.split_departure_time(enriched_flights))
            return rows.select(*columns, PARTITION_COLUMN).drop("dest_freq")

        enriched_flights = add_lookup_features(flights, lookups)
        self.output.append(
            FLIGHTS,
            enriched_flights,
            flight_partition(self.output),
            replacing,
            finalize_features,
        )


def airport_partition(output: OutputFolder) -> Column:
    """Return the partition expression for tables keyed by airport and day."""
    return output.by_month_and_bucket("flight_date", "airport")


def flight_partition(output: OutputFolder) -> Column:
    """Return the partition expression for the flights table."""
    return concat_ws("_", "split", airport_partition(output))


def serialize_study_settings(study: StudyConfig) -> dict[str, str]:
    """Serialize the study settings for storage alongside the tables."""
    return {name: str(value) for name, value in asdict(study).items()}


def hourly_slots(departures: DataFrame, airports: DataFrame) -> DataFrame:
    """Count complete departures per airport, day and UTC hour, additively across deliveries."""
    return sum_by(weather.departure_slots(departures, airports), weather.SLOT_KEY)


def update_route_month_index(output: OutputFolder, parts: set[str]) -> None:
    """Index the routes in newly written history partitions, so updates can prune their reads."""
    route_months = history.route_months(output.read(ROUTE_HISTORY, parts))
    keep_max_day_count = partial(last_by, keys=history.ROUTE_DAY_KEY, order=["n_days"])
    output.merge(
        ROUTE_MONTHS, route_months, output.by_bucket("airport"), keep_max_day_count
    )


def write_route_history(output: OutputFolder, arrivals: DataFrame) -> None:
    """Write the initial route history, including the daily sums needed for incremental updates."""
    route_days = history.aggregate_route_days(arrivals).withColumn(
        "added_in", lit(output.version + 1)
    )
    route_days = history.add_rolling_means(
        route_days.withColumn("revised_in", col("added_in"))
    )
    update_route_month_index(
        output, output.append(ROUTE_HISTORY, route_days, airport_partition(output))
    )


def _write_departure_lookups(
    tables: FeatureTables, inputs: Inputs, study: StudyConfig
) -> DataFrame:
    """Write the totals, weather and airport-day tables, and return the parsed departures."""
    output, spark = tables.output, tables.output.spark

    def write_slots(departures: DataFrame, study: StudyConfig) -> None:
        if study.use_weather:
            slots = hourly_slots(departures, inputs.calendar.airports)
            output.append(DEPARTURE_SLOTS, slots, output.by_bucket("airport"))

    def write_departure_aggregates() -> DataFrame:
        departures = inputs.parsed_once().departures
        writers = [write_slots, tables.add_to_totals, tables.add_to_manifest]
        run_concurrently(spark, lambda writer: writer(departures, study), writers)
        return departures

    steps = [write_departure_aggregates]
    steps += [partial(merge_hours, output, inputs.hourly_weather)] * study.use_weather
    departures = run_concurrently(spark, operator.call, steps)[0]

    daily_stats = history.count_daily_cancellations(inputs.cancellations)
    if study.use_weather:
        slots = output.read(DEPARTURE_SLOTS)
        hourly = output.read(HOURLY_WEATHER)
        weather_means = weather.compute_observed_daily_means(
            slots, hourly, study.weather_offset_hours
        )
        daily_stats = airport_days(daily_stats, weather_means)
    output.append(AIRPORT_DAYS, daily_stats, output.by_bucket("airport"))
    return departures


def write_feature_tables(
    inputs: Inputs,
    output_dir: str,
    study: StudyConfig = DEFAULT_STUDY,
    delivery: str | None = None,
) -> FeatureTables:
    """Write both splits, their manifest, the lookup tables and the dropped-departure counts.

    Each raw table is parsed once. The lookups are written first so that Spark knows their actual
    size when planning the joins, and shuffles the flights only for lookups that are too large to
    broadcast. Passing a ``delivery`` name prevents a later refresh from ingesting it again.
    """
    spark = inputs.departures.sparkSession
    output = OutputFolder.replacing(spark, output_dir)
    tables = FeatureTables(output)
    steps = [
        partial(_write_departure_lookups, tables, inputs, study),
        partial(write_route_history, output, inputs.arrivals),
        *[
            partial(output.write, name, getattr(inputs.calendar, name))
            for name in CALENDAR_TABLES
        ],
    ]
    departures = run_concurrently(spark, operator.call, steps)[0]

    flights = label_departures(departures, study).withColumn(
        "added_in", lit(output.version + 1)
    )
    tables.write_flights(flights, tables.lookups)
    output.write_document(SETTINGS, serialize_study_settings(study))
    output.publish(delivery)
    return tables


def prepared_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: StudyConfig = DEFAULT_STUDY,
    weather_path: str | None = None,
    exports_dir: str | None = None,
    station: str | None = None,
) -> FeatureTables:
    """Build feature tables from a data directory. Weather features are null if weather is missing.

    With user-supplied export files and hourly weather CSV, ``data_dir`` provides only the calendar.
    """
    inputs = read_inputs(spark, data_dir, weather_path, exports_dir, station)
    return write_feature_tables(
        inputs, output_dir or new_scratch_path(spark, "features"), study
    )


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the labelled training and validation rows with all 24 features."""
    return prepared_tables(spark, data_dir, output_dir).rows


def prepare_features_no_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled rows without the four weather features, as the control of an A/B run."""
    study = replace(DEFAULT_STUDY, use_weather=False)
    return prepared_tables(spark, data_dir, output_dir, study).rows


def _compute_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature rows without storing them, for single-pass reports."""
    inputs = read_inputs(spark, data_dir).parsed_once()
    return build_feature_rows(
        label_departures(inputs.departures), build_lookups(inputs), FEATURES
    )


def dataset_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table manifest from the departures alone, without building the tables."""
    flights = label_departures(read_records(spark, data_dir, "departures"))
    manifest = build_manifest(flight_totals(flights))
    return publish_table(
        manifest, output_dir or new_scratch_path(spark, MANIFEST), MANIFEST, "json"
    )


def split_sanity_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a per-airport comparison of training and validation to detect an imbalanced split."""
    flights = label_departures(read_records(spark, data_dir, "departures"))
    route_history = history.route_history(read_records(spark, data_dir, "arrivals"))
    flights = history.add_arrival_features(flights, route_history)
    flights = schedule.add_calendar_features(flights, read_calendar(spark, data_dir))
    output_dir = output_dir or new_scratch_path(spark, "split-check")
    return publish_table(
        audits.split_comparison(flights), output_dir, "split_comparison", "json"
    )


def unseen_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that appear in the validation split but not in the training split."""
    return audits.unseen_routes(
        label_departures(read_records(spark, data_dir, "departures"))
    )


def disrupted_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled flights that were cancelled or diverted, and report their labels.

    Exports often record a delay of 0 for cancelled flights, so a model learns them as on time.
    """
    flights = label_departures(read_records(spark, data_dir, "departures"))
    disruptions = read_unioned_records(spark, data_dir, ("cancellations", "diversions"))
    return audits.labels_by_disruption(flights, disruptions)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and validation splits."""
    return distributions.drift_between_splits(
        _compute_feature_rows(spark, data_dir), FEATURES
    )


def training_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's imputation value, mean and scale from the training rows."""
    return distributions.compute_scaling_stats(
        filter_training_rows(_compute_feature_rows(spark, data_dir)), FEATURES
    )


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's training median in a single pass with bounded memory."""
    return distributions.approx_medians(
        filter_training_rows(_compute_feature_rows(spark, data_dir)), FEATURES
    )
