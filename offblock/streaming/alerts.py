"""Streaming alert quality metrics for scored flights with a known outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, date_sub, expr, weekday
from pyspark.sql.streaming import StreamingQuery

from offblock.operators.evaluation import filter_valid_scores
from offblock.runtime import new_scratch_path
from offblock.settings import ALERT_THRESHOLD
from offblock.sources.outputs import OutputFolder, partition_by_month
from offblock.sources.tables import stream_table
from offblock.streaming.sink import start_aggregate_upsert

WEEKLY_QUALITY = "weekly_quality"

_MODEL_WEEK_KEY = ("run_name", "model_name", "week_start")


def start_alert_quality(
    scores_df: DataFrame,
    output_dir: str,
    every: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Upsert the confusion matrix, rates and Brier score per model and week (starting Monday)."""
    is_flagged = col("score") >= threshold
    is_delayed = col("label") == 1
    weekly_metrics_df = (
        filter_valid_scores(scores_df)
        .filter("flight_date IS NOT NULL")
        .withColumn("week_start", date_sub("flight_date", weekday("flight_date")))
        .groupBy(*_MODEL_WEEK_KEY)
        .agg(
            count_if(is_flagged & is_delayed).alias("tp"),
            count_if(is_flagged & ~is_delayed).alias("fp"),
            count_if(~is_flagged & is_delayed).alias("fn"),
            count_if(~is_flagged & ~is_delayed).alias("tn"),
            expr("avg(pow(score - label, 2)) AS brier"),
        )
        .selectExpr(
            "* EXCEPT (brier)",
            "try_divide(tp, tp + fn) AS tpr",
            "try_divide(fp, fp + tn) AS fpr",
            "brier",
        )
    )
    partition_col = partition_by_month("week_start")
    return start_aggregate_upsert(
        weekly_metrics_df,
        output_dir,
        WEEKLY_QUALITY,
        _MODEL_WEEK_KEY,
        partition_col,
        every,
    )


def stream_alert_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream model scores and return each model's weekly TPR, FPR and Brier score."""
    output_dir = output_dir or new_scratch_path(spark, WEEKLY_QUALITY)
    scores_df = stream_table(spark, data_dir, "model_scores")
    start_alert_quality(scores_df, output_dir, every).awaitTermination()
    return OutputFolder(spark, output_dir).read(WEEKLY_QUALITY).drop("revised_in")
