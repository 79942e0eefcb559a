"""Historical airport features: inbound delays, cancellations and flight frequencies.

Flights are always aggregated by day before a window function runs, so a window partition
holds at most one row per calendar day, however busy its route or airport is.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, trunc, unix_date

from offblock.operators.keyed import attach, left_join_fill_zero, count_by
from offblock.operators.ordered import asof_join
from offblock.runtime import checkpoint_rows

ROUTE_KEY = ("airport", "origin_airport")
ROUTE_DAY_KEY = (*ROUTE_KEY, "flight_date")
AIRPORT_DAY_KEY = ("airport", "flight_date")
DESTINATION_KEY = ("airport", "dest_airport")
DESTINATION_DAY_KEY = (*DESTINATION_KEY, "flight_date")
FLIGHT_NUMBER_KEY = ("airport", "carrier_code", "flight_number")
SCHEDULED_FLIGHT_KEY = (*FLIGHT_NUMBER_KEY, "dest_airport")

# Lengths of the trailing windows, counting only days with arrivals.
LONG_WINDOW = 7
SHORT_WINDOW = 3

# Maps route history columns to feature names.
ARRIVAL_FEATURES = {
    "daily_mean": "origin_daily_arrival_delay_mean",
    "daily_n": "origin_daily_arrival_n",
    "mean_7d": "origin_7d_arrival_delay_mean",
    "n_7d": "origin_7d_arrival_n",
    "mean_3d": "dest_3d_arrival_delay_mean",
}

# Maps each same-day feature to its replacement when only earlier days are available.
DAY_AHEAD_FEATURES = {
    "origin_daily_arrival_delay_mean": "last_1_mean",
    "dest_3d_arrival_delay_mean": "last_3_mean",
    "origin_7d_arrival_delay_mean": "last_7_mean",
    "cancellations_on_day": "prior_cancellations",
}


def route_window() -> WindowSpec:
    """Return a window partitioned by inbound route and ordered by date."""
    return Window.partitionBy(*ROUTE_KEY).orderBy("flight_date")


def filter_valid_arrivals(arrivals: DataFrame) -> DataFrame:
    """Drop arrivals with a missing origin, date or delay."""
    return arrivals.dropna(
        subset=["origin_airport", "flight_date", "arrival_delay_min"]
    )


def aggregate_route_days(arrivals: DataFrame) -> DataFrame:
    """Sum and count arrival delays per route and day. The totals are additive across batches."""
    return (
        filter_valid_arrivals(arrivals)
        .groupBy(*ROUTE_DAY_KEY)
        .agg(F.sum("arrival_delay_min").alias("daily_sum"), count("*").alias("daily_n"))
    )


def add_rolling_means(route_days: DataFrame) -> DataFrame:
    """Add each day's mean, and the means over the route's previous seven and three days.

    Only days with arrivals count, regardless of gaps between them. Days are weighted
    equally, and the current day is excluded.
    """
    long_window = route_window().rowsBetween(-LONG_WINDOW, -1)
    short_window = route_window().rowsBetween(-SHORT_WINDOW, -1)
    return route_days.withColumn("daily_mean", expr("daily_sum / daily_n")).withColumns(
        {
            "mean_7d": avg("daily_mean").over(long_window),
            "n_7d": F.sum("daily_n").over(long_window),
            "mean_3d": avg("daily_mean").over(short_window),
        }
    )


def route_history(arrivals: DataFrame) -> DataFrame:
    """Return the daily arrival delay and rolling statistics for every inbound route."""
    return add_rolling_means(aggregate_route_days(arrivals)).select(
        *ROUTE_DAY_KEY, *ARRIVAL_FEATURES
    )


def route_months(route_days: DataFrame) -> DataFrame:
    """Count ``n_days`` with arrivals per route and month; ``flight_date`` is the month start."""
    monthly_df = route_days.withColumn("flight_date", trunc("flight_date", "month"))
    return count_by(monthly_df, ROUTE_DAY_KEY, "n_days")


def get_months_in_window(months: DataFrame, route_days: DataFrame) -> DataFrame:
    """Return the route months covering ``route_days`` and seven observed days on either side.

    ``months`` is the output of :func:`route_months`.
    """
    month = trunc("flight_date", "month")
    month_ranges = route_days.groupBy(*ROUTE_KEY).agg(
        F.min(month).alias("first"), F.max(month).alias("last")
    )
    following_window = route_window().rowsBetween(1, Window.unboundedFollowing)
    preceding_window = route_window().rowsBetween(Window.unboundedPreceding, -1)
    n_between = coalesce(
        F.sum(expr("if(flight_date < first, n_days, NULL)")).over(following_window),
        F.sum(expr("if(flight_date > last, n_days, NULL)")).over(preceding_window),
        lit(0),
    )
    joined_df = months.join(month_ranges, list(ROUTE_KEY)).withColumn(
        "n_between", n_between
    )
    return joined_df.filter(col("n_between") < LONG_WINDOW).select(*ROUTE_DAY_KEY)


def add_arrival_features(flights: DataFrame, history: DataFrame) -> DataFrame:
    """Add same-day and rolling delays of arrivals from the flight's destination; 0 if none.

    The same-day values cover the whole day, so they include arrivals after the departure.
    """
    lookup = history.selectExpr(
        *AIRPORT_DAY_KEY,
        "origin_airport AS dest_airport",
        *[f"{column} AS {feature}" for column, feature in ARRIVAL_FEATURES.items()],
    )
    return left_join_fill_zero(flights, lookup, DESTINATION_DAY_KEY)


def build_airport_history(arrivals: DataFrame) -> DataFrame:
    """Compute each airport's daily arrival delay over all origins, with rolling statistics.

    The seven-day window includes the current day.
    """
    long_window = (
        Window.partitionBy("airport")
        .orderBy("flight_date")
        .rowsBetween(1 - LONG_WINDOW, 0)
    )
    daily_df = (
        arrivals.filter("flight_date IS NOT NULL")
        .groupBy(*AIRPORT_DAY_KEY)
        .agg(
            avg("arrival_delay_min").alias("daily_mean"),
            count("arrival_delay_min").alias("daily_n"),
        )
    )
    return daily_df.withColumns(
        {
            "mean_7d": avg("daily_mean").over(long_window),
            "n_7d": F.sum("daily_n").over(long_window),
        }
    )


def count_daily_cancellations(cancellations: DataFrame) -> DataFrame:
    """Count cancellations per airport and day, over all routes, as ``cancellations_on_day``."""
    valid_df = cancellations.filter("flight_date IS NOT NULL")
    return count_by(valid_df, AIRPORT_DAY_KEY, "cancellations_on_day")


def add_cancellations(flights: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Add the full-day cancellation count for the flight's airport and date."""
    return left_join_fill_zero(
        flights, count_daily_cancellations(cancellations), AIRPORT_DAY_KEY
    )


def _build_prior_day_history(arrivals: DataFrame) -> DataFrame:
    """Build the airport history with dates shifted forward one day, for prior-day joins."""
    short_window = (
        Window.partitionBy("airport")
        .orderBy("flight_date")
        .rowsBetween(1 - SHORT_WINDOW, 0)
    )
    daily_df = build_airport_history(arrivals).withColumn(
        "prior_3d_mean", avg("daily_mean").over(short_window)
    )
    return daily_df.selectExpr(
        "airport",
        "date_add(flight_date, 1) AS flight_date",
        "daily_mean AS prior_mean",
        "daily_n AS prior_n",
        "mean_7d AS prior_7d_mean",
        "n_7d AS prior_7d_n",
        "prior_3d_mean",
    )


def add_prior_day_features(
    flights: DataFrame, arrivals: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Add the airport's arrival history for the prior calendar day, and same-day cancellations."""
    daily_df = _build_prior_day_history(arrivals).join(
        count_daily_cancellations(cancellations), list(AIRPORT_DAY_KEY), "full"
    )
    return left_join_fill_zero(flights, daily_df.drop("prior_3d_mean"), AIRPORT_DAY_KEY)


def apply_prior_day_fallback(flights: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Fall back to the airport's prior-day history where a route has no same-day arrivals.

    Expects flights with their arrival features and adds ``history_source``: 'route',
    'prior_day', or 'none' if the features stay 0.
    """
    fallback_cols = {
        "origin_daily_arrival_delay_mean": "prior_mean",
        "origin_daily_arrival_n": "prior_n",
        "origin_7d_arrival_delay_mean": "prior_7d_mean",
        "origin_7d_arrival_n": "prior_7d_n",
        "dest_3d_arrival_delay_mean": "prior_3d_mean",
    }
    source = expr(
        "if(origin_daily_arrival_n > 0, 'route', if(prior_n > 0, 'prior_day', 'none'))"
    )
    feature_exprs = {
        feature: expr(f"if(history_source = 'prior_day', {fallback_col}, {feature})")
        for feature, fallback_col in fallback_cols.items()
    }
    joined_df = attach(flights, _build_prior_day_history(arrivals), AIRPORT_DAY_KEY)
    with_source = joined_df.withColumn("history_source", source)
    return with_source.withColumns(feature_exprs).drop(*fallback_cols.values())


def add_day_ahead_features(
    flights: DataFrame, history: DataFrame, airport_days: DataFrame
) -> DataFrame:
    """Add point-in-time features as of the day before each flight, defaulting to 0.

    These are the means of the route's last one, three and seven days with arrivals, with no
    lookback limit, and the airport's cancellations on the previous calendar day.
    """
    epoch_day = unix_date("flight_date").alias("day_no")
    means = [
        avg("daily_mean")
        .over(route_window().rowsBetween(1 - n, 0))
        .alias(f"last_{n}_mean")
        for n in (1, SHORT_WINDOW, LONG_WINDOW)
    ]
    route_means = history.select(
        "airport", col("origin_airport").alias("dest_airport"), epoch_day, *means
    )
    joined_df = asof_join(
        flights.select("*", epoch_day), route_means, DESTINATION_KEY, "day_no", "known"
    )
    joined_df = joined_df.select(*flights.columns, "known.*").drop("day_no")
    prior_cancellations = airport_days.selectExpr(
        "airport",
        "date_add(flight_date, 1) AS flight_date",
        "cancellations_on_day AS prior_cancellations",
    )
    return attach(joined_df, prior_cancellations, AIRPORT_DAY_KEY).fillna(
        0, list(DAY_AHEAD_FEATURES.values())
    )


def add_frequency_encoding(
    flights: DataFrame, fit_df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one column per entry in ``keys`` with the count of the flight's key in ``fit_df``.

    Unseen keys and keys containing a null get 0. ``fit_df`` is aggregated once, by all key
    columns together, and each frequency is rolled up from those counts.
    """
    all_key_cols = list(
        dict.fromkeys(column for key in keys.values() for column in key)
    )
    counts = checkpoint_rows(count_by(fit_df, all_key_cols, "n"))
    for name, key in keys.items():
        flights = left_join_fill_zero(
            flights, counts.groupBy(*key).agg(F.sum("n").alias(name)), key
        )
    return flights
