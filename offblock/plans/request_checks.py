"""Standalone plans for the scoring steps before prediction: validation, echoes and lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from offblock.operators import history, requests
from offblock.operators.features import add_request_features, build_lookups
from offblock.operators.records import label_departures, filter_training_rows
from offblock.operators.requests import NORMALIZED_FIELDS
from offblock.plans.inputs import read_inputs, read_records
from offblock.settings import FEATURES
from offblock.sources.tables import read_table, table_path


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.get_valid_requests(read_table(spark, data_dir, "flight_requests"))


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all messages. Redeliveries are exact duplicates, so callers apply ``distinct``."""
    return requests.parse_payloads(read_table(spark, data_dir, "request_messages"))


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to flight requests and report an error for any that cannot be scored."""
    normalized_df = requests.normalize(read_table(spark, data_dir, "flight_requests"))
    return normalized_df.select("request_id", "airport", *NORMALIZED_FIELDS, "error")


def parse_request_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON messages into validated, typed and deduplicated requests."""
    normalized_df = requests.normalize_messages(_read_parsed_messages(spark, data_dir))
    return normalized_df.select(
        "message_id", "airport", *NORMALIZED_FIELDS, "error"
    ).distinct()


def request_weather_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather fields supplied in each JSON request."""
    parsed_df = _read_parsed_messages(spark, data_dir).filter("members IS NOT NULL")
    return (
        requests.add_weather_echo(parsed_df)
        .select("message_id", "weather_echo.*")
        .distinct()
    )


def drop_post_hoc_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove post-hoc fields from each JSON request and list the kept and dropped keys."""
    parsed_df = _read_parsed_messages(spark, data_dir).filter("members IS NOT NULL")
    echo_df = requests.add_request_echo(parsed_df)
    return echo_df.select(
        "message_id", "input_json", "kept_keys", "dropped_keys"
    ).distinct()


def cancelled_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the requests' optional cancellation flag by airport and day."""
    # Infer the schema from the files, because the flag column may be missing.
    requests_df = spark.read.parquet(table_path(data_dir, "flight_requests"))
    return requests.aggregate_cancellation_flags(requests_df)


def request_frequency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the training-set frequency of each request's flight number and destination."""
    train_df = filter_training_rows(
        label_departures(read_records(spark, data_dir, "departures"))
    )
    train_df = train_df.withColumn("dest_airport", upper("dest_airport"))
    keys = {
        "flight_freq": history.FLIGHT_NUMBER_KEY,
        "dest_freq": history.DESTINATION_KEY,
    }
    encoded_df = history.add_frequency_encoding(
        _read_valid_requests(spark, data_dir), train_df, keys
    )
    return encoded_df.select("request_id", *keys)


def prior_day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up prior-day arrivals and same-day cancellations at each request's airport."""
    requests_df = _read_valid_requests(spark, data_dir).select(
        "request_id", *history.AIRPORT_DAY_KEY
    )
    enriched_df = history.add_prior_day_features(
        requests_df,
        read_records(spark, data_dir, "arrivals"),
        read_records(spark, data_dir, "cancellations"),
    )
    added_columns = [
        name for name in enriched_df.columns if name not in requests_df.columns
    ]
    return enriched_df.select("request_id", "flight_date", *added_columns)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24 model features for requests, using the same definitions as training."""
    lookups = build_lookups(read_inputs(spark, data_dir).parsed_once())
    features_df = add_request_features(
        _read_valid_requests(spark, data_dir), lookups, FEATURES
    )
    return features_df.select("request_id", *FEATURES, "defaulted")


def request_history_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's arrival features and their source, with a prior-day fallback."""
    arrivals_df = read_records(spark, data_dir, "arrivals")
    requests_df = _read_valid_requests(spark, data_dir)
    requests_df = history.add_arrival_features(
        requests_df, history.route_history(arrivals_df)
    )
    filled_df = history.apply_prior_day_fallback(requests_df, arrivals_df)
    return filled_df.select(
        "request_id", "history_source", *history.ARRIVAL_FEATURES.values()
    )
