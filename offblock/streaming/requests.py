"""Streaming jobs for the queue of JSON flight requests, which has at-least-once delivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from offblock.models.fitting import LOGISTIC
from offblock.operators.keyed import count_by, sum_by
from offblock.operators.requests import normalize_messages, parse_payloads
from offblock.plans.scoring import PREDICTIONS, Scorer, freshly_trained_scorer
from offblock.runtime import new_scratch_path
from offblock.sources.outputs import OutputFolder, partition_by_day, collect_partitions
from offblock.sources.tables import stream_table
from offblock.streaming.sink import start_foreach_batch_query

HOURLY_TRAFFIC = "hourly_traffic"

_SEEN_MESSAGES_TABLE = "seen_messages"


def _flag_new_messages(
    messages_df: DataFrame, output: OutputFolder, table: str
) -> DataFrame:
    """Add an ``is_new`` column that is true for messages not yet stored in ``table``.

    The table is partitioned by the day of ``sent_at``. A redelivered message keeps its original
    timestamp, so only the partitions present in this batch are scanned.
    """
    if table not in output:
        return messages_df.withColumn("is_new", lit(True))
    partitions = collect_partitions(messages_df, partition_by_day("sent_at"))
    stored_ids_df = output.read(table, partitions).select(
        "message_id", lit(False).alias("is_new")
    )
    # Semi-join first so that a small batch can look up the stored IDs without shuffling them.
    duplicates_df = stored_ids_df.join(
        messages_df.select("message_id"), "message_id", "left_semi"
    )
    return messages_df.join(duplicates_df, "message_id", "left").fillna(
        True, ["is_new"]
    )


def start_request_scoring(
    messages_df: DataFrame, scorer: Scorer, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages and score each one exactly once with a preloaded model."""

    def score_batch(output: OutputFolder, batch_df: DataFrame) -> None:
        unscored_df = _flag_new_messages(
            batch_df.distinct(), output, PREDICTIONS
        ).filter("is_new")
        predictions_df = scorer.score(
            normalize_messages(parse_payloads(unscored_df))
        ).select("message_id", "airport", "sent_at", "prob_delay", "label", "error")
        output.append(PREDICTIONS, predictions_df, partition_by_day("sent_at"))

    return start_foreach_batch_query(
        messages_df, output_dir, score_batch, every, reread=True
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Stream requests and return one prediction for each, using the logistic model by default."""
    output_dir = output_dir or new_scratch_path(spark, PREDICTIONS)
    scorer = scorer or freshly_trained_scorer(spark, data_dir, LOGISTIC)
    messages_df = stream_table(spark, data_dir, "request_messages")
    start_request_scoring(messages_df, scorer, output_dir, every).awaitTermination()
    return OutputFolder(spark, output_dir).read(PREDICTIONS)


def start_request_monitor(
    messages_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count deliveries, unique messages and validation errors per airport and hour sent."""
    hour_start = expr(
        """make_timestamp_ntz(
        year(sent_at), month(sent_at), day(sent_at), hour(sent_at), 0, 0) AS hour_start"""
    )
    validated_df = normalize_messages(parse_payloads(messages_df))
    validated_df = validated_df.select("message_id", "airport", "sent_at", "error")

    def merge_traffic_counts(output: OutputFolder, batch_df: DataFrame) -> None:
        flagged_df = _flag_new_messages(
            count_by(batch_df, batch_df.columns, "n_copies"),
            output,
            _SEEN_MESSAGES_TABLE,
        )
        traffic_df = flagged_df.groupBy("airport", hour_start).agg(
            expr("sum(n_copies) AS n_deliveries"),
            expr("count_if(is_new) AS n_messages"),
            expr("count_if(is_new AND error IS NULL) AS n_valid"),
            expr("count_if(is_new AND error = 'bad_json') AS n_bad_json"),
            expr("count_if(is_new AND error <> 'bad_json') AS n_bad_field"),
        )
        merge_fn = partial(sum_by, keys=["airport", "hour_start"])
        output.merge(
            HOURLY_TRAFFIC, traffic_df, partition_by_day("hour_start"), merge_fn
        )
        new_messages_df = flagged_df.filter("is_new").select("message_id", "sent_at")
        output.append(
            _SEEN_MESSAGES_TABLE, new_messages_df, partition_by_day("sent_at")
        )

    return start_foreach_batch_query(
        validated_df, output_dir, merge_traffic_counts, every, reread=True
    )


def stream_request_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream requests and return hourly delivery, unique message and error counts per airport."""
    output_dir = output_dir or new_scratch_path(spark, HOURLY_TRAFFIC)
    messages_df = stream_table(spark, data_dir, "request_messages")
    start_request_monitor(messages_df, output_dir, every).awaitTermination()
    return OutputFolder(spark, output_dir).read(HOURLY_TRAFFIC)
