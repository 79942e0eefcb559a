"""Feature assembly, shared by training and scoring so that both use the same definitions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from offblock.functions.numeric import or_zero, percent
from offblock.operators import history, weather
from offblock.operators.keyed import attach, left_join_fill_zero, count_by
from offblock.operators.records import label_departures, filter_training_rows
from offblock.operators.schedule import (
    Calendar,
    add_time_of_day_features,
    add_date_parts,
    add_days_off_flags,
    split_departure_time,
)
from offblock.runtime import materialize_as_table
from offblock.settings import (
    DEFAULT_STUDY,
    METADATA_COLUMNS,
    TRAIN,
    VALIDATION,
    WEATHER_FEATURES,
    StudyConfig,
)

ROW_COLUMNS = ("row_id", "airport", "split", *METADATA_COLUMNS)


@dataclass(frozen=True)
class Inputs:
    """Source data for features: typed flight records, calendars and hourly weather."""

    departures: DataFrame
    arrivals: DataFrame
    cancellations: DataFrame
    calendar: Calendar
    hourly_weather: DataFrame

    def parsed_once(self) -> "Inputs":
        """Return a copy with the required departure columns materialized.

        Building the features reads the departures three times.
        """
        required_cols = {*ROW_COLUMNS, "sched_elapsed_min"}
        columns = [name for name in self.departures.columns if name in required_cols]
        return replace(
            self, departures=materialize_as_table(self.departures.select(*columns))
        )


@dataclass(frozen=True)
class FeatureLookups:
    """Lookup tables that supply features for both historical and planned flights."""

    calendar: Calendar
    route_history: DataFrame
    airport_days: DataFrame
    destination_counts: DataFrame


def destination_counts(flights: DataFrame) -> DataFrame:
    """Count labelled flights per route as ``dest_freq``, using training rows only."""
    return count_by(filter_training_rows(flights), history.DESTINATION_KEY, "dest_freq")


def airport_days(
    cancellation_counts: DataFrame, observed_means: DataFrame
) -> DataFrame:
    """Combine cancellations and weather per airport and day, so flights need only one join.

    The ``observed`` struct preserves each day's unfilled means so gap filling can be rerun.
    """
    observed_df = observed_means.withColumn("observed", struct(*WEATHER_FEATURES)).drop(
        "n_flights"
    )
    filled_df = weather.fill_short_gaps(observed_df, WEATHER_FEATURES)
    return cancellation_counts.join(filled_df, list(history.AIRPORT_DAY_KEY), "full")


def build_airport_days(inputs: Inputs, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Build :func:`airport_days` from the inputs, or only cancellations if weather is disabled."""
    cancellation_counts = history.count_daily_cancellations(inputs.cancellations)
    if not study.use_weather:
        return cancellation_counts
    slots = weather.departure_slots(inputs.departures, inputs.calendar.airports)
    means = weather.compute_observed_daily_means(
        slots, inputs.hourly_weather, study.weather_offset_hours
    )
    return airport_days(cancellation_counts, means)


def build_lookups(inputs: Inputs, study: StudyConfig = DEFAULT_STUDY) -> FeatureLookups:
    """Build the lookup tables. History and weather use all dates, even after the cut-off."""
    return FeatureLookups(
        calendar=inputs.calendar,
        route_history=history.route_history(inputs.arrivals),
        airport_days=build_airport_days(inputs, study),
        destination_counts=destination_counts(
            label_departures(inputs.departures, study)
        ),
    )


def add_lookup_features(flights: DataFrame, lookups: FeatureLookups) -> DataFrame:
    """Join the lookup features on each flight's airport, destination and date.

    The joins that may shuffle come first, while the rows are still narrow.
    """
    flights = history.add_arrival_features(flights, lookups.route_history)
    flights = left_join_fill_zero(
        flights, lookups.destination_counts, history.DESTINATION_KEY
    )
    flights = attach(flights, lookups.airport_days, history.AIRPORT_DAY_KEY)
    flights = flights.fillna(0, ["cancellations_on_day"])
    return add_days_off_flags(flights, lookups.calendar)


def add_derived_features(flights: DataFrame) -> DataFrame:
    """Add date and time features to :func:`add_lookup_features` rows with an hour and minute."""
    return add_time_of_day_features(add_date_parts(flights))


def add_features(flights: DataFrame, lookups: FeatureLookups) -> DataFrame:
    """Add every feature to flights with an airport, destination, date, hour and minute."""
    return add_derived_features(add_lookup_features(flights, lookups))


def build_feature_rows(
    flights: DataFrame, lookups: FeatureLookups, features: Sequence[str]
) -> DataFrame:
    """Build feature table rows from labelled flights: metadata first, then the features.

    Selecting by name prevents target leakage from actual times, taxi times and delay causes.
    """
    return add_features(split_departure_time(flights), lookups).select(
        *ROW_COLUMNS, *features
    )


def add_request_features(
    requests: DataFrame,
    lookups: FeatureLookups,
    features: Sequence[str],
    recent_arrivals: DataFrame | None = None,
    fill_values: Mapping[str, float | None] | None = None,
) -> DataFrame:
    """Add the features to normalized requests as doubles, imputing missing values.

    A missing feature, such as weather for a future flight, takes its fill value (0 by default)
    and is listed in ``defaulted``. If ``recent_arrivals`` is given, flights with no route
    history for their date fall back to the airport's arrival delays from the previous day.
    """
    features_df = add_features(requests, lookups)
    if recent_arrivals is not None:
        features_df = history.apply_prior_day_fallback(features_df, recent_arrivals)
    available_cols = set(features_df.columns)
    exprs = {
        name: name if name in available_cols else "NULL" for name in sorted(features)
    }
    missing_sql = ", ".join(
        f"if({expr} IS NULL, '{name}', NULL)" for name, expr in exprs.items()
    )
    defaults = dict.fromkeys(features, 0.0) | dict(fill_values or {})
    defaults = {
        name: "NULL" if value is None else f"{value!r}D"
        for name, value in defaults.items()
    }
    return features_df.withColumns(
        {
            "defaulted": F.expr(
                f"array_except(array({missing_sql}), array(string(NULL)))"
            )
        }
        | {
            name: F.expr(f"coalesce(double({exprs[name]}), {defaults[name]})")
            for name in features
        }
    )


def flight_totals(
    flights: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate labelled flights for the manifest, merging in any ``previous_totals``."""
    keys = ("split", "dest_airport", "flight_number")
    per_flight_df = flights.selectExpr(
        *keys,
        "1L AS n",
        "delay_label AS n_delayed",
        "flight_date AS min",
        "flight_date AS max",
    )
    agg_fns = {"n": F.sum, "n_delayed": F.sum, "min": F.min, "max": F.max}
    combined_df = (
        per_flight_df
        if previous_totals is None
        else per_flight_df.unionByName(previous_totals)
    )
    return combined_df.groupBy(*keys).agg(
        *[fn(name).alias(name) for name, fn in agg_fns.items()]
    )


def build_manifest(totals: DataFrame, study: StudyConfig = DEFAULT_STUDY) -> DataFrame:
    """Build the manifest from the output of :func:`flight_totals`.

    The manifest holds column lists, settings and split statistics.
    """
    split_filters = {"train": col("split") == TRAIN, "val": col("split") == VALIDATION}

    def when_split(split: str, column: str) -> Column:
        return when(split_filters[split], col(column))

    return totals.agg(
        lit(len(study.features)).cast("long").alias("n_features"),
        lit(len(METADATA_COLUMNS)).cast("long").alias("n_metadata"),
        lit(study.features).alias("feature_columns"),
        lit(list(METADATA_COLUMNS)).alias("metadata_columns"),
        lit(study.delay_threshold_min).cast("long").alias("delay_threshold_min"),
        lit(study.split_date).alias("split_date"),
        *[
            or_zero(F.sum(when_split(name, "n"))).alias(f"n_{name}")
            for name in split_filters
        ],
        *[
            percent(
                F.sum(when_split(name, "n_delayed")), F.sum(when_split(name, "n"))
            ).alias(f"{name}_delayed_pct")
            for name in split_filters
        ],
        count_distinct(when_split("train", "dest_airport")).alias(
            "n_unique_destinations"
        ),
        count_distinct(when_split("train", "flight_number")).alias(
            "n_unique_flight_numbers"
        ),
        *[
            agg_fn(when_split(name, bound)).alias(f"date_{name}_{bound}")
            for name in split_filters
            for bound, agg_fn in (("min", F.min), ("max", F.max))
        ],
    )
