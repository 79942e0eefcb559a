"""Parse raw export rows into typed flight records, and assign labels and splits."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from offblock.functions.text import (
    WHITESPACE_PATTERN,
    parsed_once,
    stripped,
    us_date,
    whole_number,
)
from offblock.operators.keyed import union_all
from offblock.settings import (
    DEFAULT_STUDY,
    DELAY_THRESHOLD_MIN,
    TRAIN,
    VALIDATION,
    StudyConfig,
)
from offblock.sources.schemas import EXPORT_FIELDS

_CARRIER_CODE_PATTERN = rf"\A{WHITESPACE_PATTERN}[A-Z0-9]{{2,3}}{WHITESPACE_PATTERN}\z"
_ALL_FIELDS = {field for fields in EXPORT_FIELDS.values() for field in fields}

# Maps departure- and arrival-specific columns to common names for comparison across tables.
_UNIFIED_COLUMN_NAMES = {
    "dest_airport": "other_airport",
    "origin_airport": "other_airport",
    "sched_dep_time": "sched_time",
    "sched_arr_time": "sched_time",
    "departure_delay_min": "delay_min",
    "arrival_delay_min": "delay_min",
}


def is_flight_record() -> Column:
    """Return whether a raw row is a flight. Preamble, header and footer lack a carrier code."""
    return expr(
        f"carrier_code IS NOT NULL AND carrier_code RLIKE r'{_CARRIER_CODE_PATTERN}'"
    )


def _cast_field(field: str) -> Column:
    if field == "flight_date":
        return parsed_once(us_date(field))
    if field == "flight_number" or field.endswith("_min"):
        return whole_number(field)
    return stripped(field)


def cast_fields(raw_df: DataFrame) -> DataFrame:
    """Cast the export fields that are present to their types; other columns pass through."""
    return raw_df.withColumns(
        {name: _cast_field(name) for name in raw_df.columns if name in _ALL_FIELDS}
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Filter raw rows to flights and cast them. Unparseable values become null; the row is kept."""
    return cast_fields(raw_df.filter(is_flight_record()))


def union_flight_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union flight tables, recording each row's source in ``table_name``.

    Destination and origin are renamed to ``other_airport``. The departure and arrival
    variants of scheduled time and delay are renamed to ``sched_time`` and ``delay_min``.
    """
    return union_all(
        records.withColumnsRenamed(_UNIFIED_COLUMN_NAMES).withColumn(
            "table_name", lit(name)
        )
        for name, records in tables.items()
    )


def filter_complete_departures(departures: DataFrame) -> DataFrame:
    """Keep departures usable for training: those with a delay and a scheduled duration."""
    return departures.dropna(subset=["departure_delay_min", "sched_elapsed_min"])


def is_delayed(
    delay_col: str = "departure_delay_min", threshold: int = DELAY_THRESHOLD_MIN
) -> Column:
    """Return whether the delay is at least the threshold; null if the delay is null."""
    return col(delay_col) >= threshold


def assign_split(study: StudyConfig = DEFAULT_STUDY) -> Column:
    """Assign the train or validation split by date; null if undated or after the cutoff."""
    flight_date = col("flight_date")
    split = when(flight_date < study.split_date, TRAIN).otherwise(VALIDATION)
    return when(flight_date <= study.cutoff_date, split)


def label_departures(
    departures: DataFrame, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Return the complete departures in the study period with ``split`` and ``delay_label``.

    The split is chronological rather than random, so models are evaluated on later data.
    """
    label = is_delayed(threshold=study.delay_threshold_min).cast("long")
    flights = filter_complete_departures(departures).withColumns(
        {"split": assign_split(study), "delay_label": label}
    )
    return flights.filter("split IS NOT NULL")


def filter_training_rows(flights: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return flights.filter(col("split") == TRAIN)


def filter_validation_rows(flights: DataFrame) -> DataFrame:
    """Return the rows in the validation split."""
    return flights.filter(col("split") == VALIDATION)


def add_validation_status(raw_departures: DataFrame) -> DataFrame:
    """Add ``status`` to raw departure rows: the first rejection reason, or 'accepted'."""
    status = (
        when(~is_flight_record(), "not_record")
        .when(whole_number("departure_delay_min").isNull(), "null_delay")
        .when(whole_number("sched_elapsed_min").isNull(), "null_duration")
        .when(us_date("flight_date").isNull(), "null_date")
        .otherwise("accepted")
    )
    return raw_departures.withColumn("status", parsed_once(status))
