"""Reconciliation reports for raw rows and lines, and data quality checks on the prepared splits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)

from offblock.functions.numeric import or_zero, percent
from offblock.functions.text import parsed_once, us_date
from offblock.operators.history import DESTINATION_KEY, SCHEDULED_FLIGHT_KEY
from offblock.operators.keyed import attach, count_by
from offblock.operators.records import is_delayed, is_flight_record, assign_split
from offblock.operators.weather import HOUR_KEY, parse_lines
from offblock.settings import DEFAULT_STUDY, TRAIN, VALIDATION, StudyConfig
from offblock.sources.export_files import (
    parse_export_kind,
    parse_file_year,
    split_export_line,
)


def _weighted_count_if(condition: Column | str) -> Column:
    """Count rows matching ``condition`` in pre-aggregated data by summing their ``n`` column."""
    condition = expr(condition) if isinstance(condition, str) else condition
    return or_zero(F.sum(when(condition, col("n"))))


def count_outcomes(
    departures: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Count rows as ``n`` by route, ``outcome`` and ``late`` flag.

    Expects departures with typed fields, which may include lines that are not flight records.
    The outcome is the first matching drop reason, or the row's split if none applies.
    """
    outcome = (
        when(~is_flight_record(), "not_record")
        .when(isnull("departure_delay_min"), "null_delay")
        .when(isnull("sched_elapsed_min"), "null_duration")
        .when(isnull("flight_date"), "null_date")
        .otherwise(coalesce(assign_split(study), lit("after_cutoff")))
    )
    late = is_delayed(threshold=study.delay_threshold_min)
    classified = departures.withColumns({"outcome": outcome, "late": late})
    return count_by(classified, [*DESTINATION_KEY, "outcome", "late"], "n")


def outcomes_per_airport(outcomes: DataFrame) -> DataFrame:
    """Return one row per airport with row counts for each drop reason and each split."""
    drop_reasons = (
        "not_record",
        "null_delay",
        "null_duration",
        "null_date",
        "after_cutoff",
    )
    splits = {"train": TRAIN, "val": VALIDATION}
    return outcomes.groupBy("airport").agg(
        F.sum("n").alias("n_raw"),
        *[
            _weighted_count_if(f"outcome = '{reason}'").alias(f"n_{reason}")
            for reason in drop_reasons
        ],
        *[
            _weighted_count_if(f"outcome = '{s}'").alias(f"n_{name}")
            for name, s in splits.items()
        ],
        *[
            _weighted_count_if(f"outcome = '{split}' AND late").alias(
                f"n_{name}_delayed"
            )
            for name, split in splits.items()
        ],
    )


def export_file_report(lines: DataFrame) -> DataFrame:
    """Report each export file's line and record counts, date range and overlap with other files."""
    leading_fields = split_export_line(
        col("line_text"), ["carrier_code", "flight_date"]
    )
    is_loaded = col("kind").isNotNull() & is_flight_record()
    parsed = (
        lines.withColumns(
            {
                "kind": parse_export_kind(col("file_path")),
                "fields": parsed_once(leading_fields),
            }
        )
        .select("file_path", "airport", "kind", "line_text", "fields.*")
        .withColumn("record", when(is_loaded, col("line_text")))
        .withColumn("day", when(isnotnull("record"), us_date("flight_date")))
    )
    # Deduplicate within each file first so that the window counts a record once per file.
    per_file = count_by(parsed, ["airport", "kind", "record", "day", "file_path"], "n")
    n_files = count("*").over(Window.partitionBy("airport", "kind", "record"))
    return (
        per_file.withColumn("n_files", n_files)
        .groupBy("file_path", "kind")
        .agg(
            F.sum("n").alias("n_lines"),
            _weighted_count_if("record IS NOT NULL").alias("n_records"),
            _weighted_count_if("record IS NOT NULL AND day IS NULL").alias(
                "n_null_dates"
            ),
            F.min("day").alias("date_min"),
            F.max("day").alias("date_max"),
            _weighted_count_if(year("day") != parse_file_year(col("file_path"))).alias(
                "n_other_year"
            ),
            _weighted_count_if("record IS NOT NULL AND n_files > 1").alias("n_shared"),
        )
    )


def weather_file_report(lines: DataFrame) -> DataFrame:
    """Count each weather file's malformed, invalid-timestamp, superseded and retained lines."""
    per_hour = count_by(
        parse_lines(lines), [*HOUR_KEY, "file_name", "is_well_formed"], "n"
    )
    last_file = F.max("file_name").over(Window.partitionBy(*HOUR_KEY))
    n_kept = expr("count_if(ts_utc IS NOT NULL AND file_name = last_file)")
    return (
        per_hour.withColumn("last_file", last_file)
        .groupBy("station", "file_name")
        .agg(
            F.sum("n").alias("n_lines"),
            _weighted_count_if("NOT is_well_formed").alias("n_malformed"),
            _weighted_count_if("is_well_formed AND ts_utc IS NULL").alias("n_bad_time"),
            (_weighted_count_if("ts_utc IS NOT NULL") - n_kept).alias("n_replaced"),
            n_kept.alias("n_kept"),
        )
    )


def unseen_routes(flights: DataFrame) -> DataFrame:
    """Return the routes of labelled flights that appear in validation but not in training."""
    routes = flights.groupBy(*DESTINATION_KEY).agg(
        count_if(col("split") == TRAIN).alias("n_train"),
        count_if(col("split") == VALIDATION).alias("n_flights"),
        F.min("flight_date").alias("first_date"),
    )
    airport_total = F.sum("n_flights").over(Window.partitionBy("airport"))
    return (
        routes.withColumn("share_pct", percent("n_flights", airport_total))
        .filter("n_train = 0 AND dest_airport IS NOT NULL")
        .drop("n_train")
    )


def split_comparison(flights: DataFrame) -> DataFrame:
    """Report label rate, days off, history coverage and unseen destinations per airport and split.

    Expects labelled flights with calendar and arrival features.
    """
    conditions = {
        "delayed": "delay_label = 1",
        "weekend": "is_weekend = 1",
        "holiday": "is_holiday = 1",
        "school_break": "is_school_break = 1",
        "free_day": "is_free_day = 1",
        "daily_history": "origin_daily_arrival_n > 0",
        "history_7d": "origin_7d_arrival_n > 0",
    }
    routes = flights.groupBy(*DESTINATION_KEY, "split").agg(
        count("*").alias("n"),
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ],
        F.sum("origin_7d_arrival_delay_mean").alias("history_sum"),
        F.max("origin_7d_arrival_delay_mean").alias("history_max"),
    )
    seen_in_train = bool_or(col("split") == TRAIN).over(
        Window.partitionBy(*DESTINATION_KEY)
    )
    n_rows = F.sum("n")
    n_unseen = _weighted_count_if("is_unseen")
    return (
        routes.withColumn("is_unseen", isnotnull("dest_airport") & ~seen_in_train)
        .groupBy("airport", "split")
        .agg(
            n_rows.alias("n_rows"),
            count("dest_airport").alias("n_destinations"),
            *[percent(F.sum(name), n_rows).alias(f"{name}_pct") for name in conditions],
            (F.sum("history_sum") / n_rows).alias("history_7d_mean"),
            F.max("history_max").alias("history_7d_max"),
            count_if("is_unseen").alias("unseen_destinations"),
            n_unseen.alias("unseen_flights"),
            percent(n_unseen, n_rows).alias("unseen_pct"),
        )
    )


def labels_by_disruption(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Compare the delay labels of cancelled, diverted and operated flights.

    ``events`` is the union of cancellations and diversions, joined to flights on airport, date,
    carrier, flight number and destination. A flight in both tables counts as cancelled.
    """
    join_keys = [*SCHEDULED_FLIGHT_KEY, "flight_date"]
    status = expr(
        "if(bool_or(table_name = 'cancellations'), 'cancelled', 'diverted') AS fate"
    )
    disruptions = (
        events.withColumnRenamed("other_airport", "dest_airport")
        .groupBy(*join_keys)
        .agg(status)
    )
    return (
        attach(flights, disruptions, join_keys)
        .fillna("operated", ["fate"])
        .groupBy("airport", "split", "fate")
        .agg(
            count("*").alias("n_flights"),
            avg("delay_label").alias("delay_rate"),
            expr("count_if(departure_delay_min = 0) AS n_zero_delay"),
        )
    )
