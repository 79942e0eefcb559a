"""Data profiling for the flight tables."""

from pyspark.sql import DataFrame, SparkSession

from offblock.operators import profiling
from offblock.operators.profiling import TABLES_WITH_DELAYS
from offblock.plans.inputs import has_flight_table, read_records, read_unioned_records
from offblock.runtime import new_scratch_path
from offblock.sources.outputs import publish_table
from offblock.sources.schemas import FLIGHT_TABLES
from offblock.sources.tables import read_table


def profile_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write row counts, date ranges, carriers, delays and missing values per table and airport.

    Arrivals are often requested later than the other exports, so they are skipped if missing.
    """
    tables = [
        t
        for t in FLIGHT_TABLES
        if t != "arrivals" or has_flight_table(spark, data_dir, t)
    ]
    profile = profiling.build_table_profile(
        read_unioned_records(spark, data_dir, tables)
    )
    return publish_table(
        profile, output_dir or new_scratch_path(spark, "profile"), "profile", "json"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing values and inferred type of each export column, and the date range."""
    return profiling.build_field_profile(
        {t: read_table(spark, data_dir, t) for t in FLIGHT_TABLES}
    )


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent destinations and origins for each airport."""
    flights = read_unioned_records(spark, data_dir, TABLES_WITH_DELAYS, dated=False)
    return profiling.get_top_connections(flights)


def edge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last three records per table and airport, to verify the date range."""
    return profiling.get_first_and_last_records(
        read_unioned_records(spark, data_dir, FLIGHT_TABLES)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of departure and arrival delays per airport."""
    flights = read_unioned_records(spark, data_dir, TABLES_WITH_DELAYS, dated=False)
    return profiling.estimate_delay_quantiles(flights)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network's distinct aircraft, routes and flights, by month and overall."""
    return profiling.estimate_network_size(read_records(spark, data_dir, "departures"))
