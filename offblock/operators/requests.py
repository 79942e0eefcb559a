"""Validate prediction requests from CSV or JSON. An invalid request never fails the batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    regexp_replace,
    struct,
    to_json,
    upper,
    when,
)

from offblock.functions import json_objects
from offblock.functions.clock import clock_hour, clock_minute
from offblock.functions.numeric import or_zero
from offblock.functions.text import (
    decimal_number,
    leading_iso_date,
    parsed_once,
    stripped,
    whole_number,
)
from offblock.sources.schemas import REQUEST_FIELDS

# Defaults for null or empty request fields. Only the date has no default.
REQUEST_DEFAULTS = {
    "carrier_code": "UA",
    "flight_number": "0",
    "dest_airport": "UNK",
    "sched_dep_time": "12:00",
    "sched_elapsed_min": "120",
}

# Fields that are known only after a flight, and so are never echoed with a prediction.
POST_HOC_FIELDS = (
    "departure_delay_min",
    "delay_label",
    "is_cancelled",
    "cancellation_code",
    "actual_elapsed_time",
    "arrival_delay_min",
    "wheels_off",
    "wheels_on",
    "taxi_out",
    "taxi_in",
)

# Fields of a request's weather object that are echoed back, grouped by JSON type.
WEATHER_STRING_FIELDS = ("source", "hour_utc")
WEATHER_NUMERIC_FIELDS = ("temp_c", "wind_kts", "vis_m", "precip_mm", "pressure_hpa")

NORMALIZED_FIELDS = (
    "carrier_code",
    "flight_date",
    "flight_number",
    "dest_airport",
    "sched_dep_hour",
    "sched_dep_minute",
    "sched_elapsed_min",
)


def normalize(requests: DataFrame, numeric_time_col: str = "string(NULL)") -> DataFrame:
    """Apply defaults, cast request fields, and record the first validation failure in ``error``.

    An unparseable field becomes null without affecting the others. Accepted time formats are
    ``H:M``, ``H:M:S`` and ``HHMM``. Columns other than the request fields pass through.
    ``numeric_time_col`` optionally names a column with the digits of times sent as integers.
    These have no leading zeros, so 5 means 00:05.
    """
    padded_time = f"concat('00', {numeric_time_col})"
    numeric_hour = expr(
        f"try_cast(left({padded_time}, length({numeric_time_col})) AS BIGINT)"
    )
    numeric_minute = expr(f"bigint(right({padded_time}, 2))")
    with_defaults = requests.withColumns(
        {
            name: expr(f"if({name} <> '', {name}, '{default}')")
            for name, default in REQUEST_DEFAULTS.items()
        }
    )
    time_with_colon = regexp_replace(
        stripped("sched_dep_time"), r"\A(\d\d?)(\d\d)\z", "$1:$2"
    )
    typed_requests = with_defaults.withColumn(
        "sched_dep_time", time_with_colon
    ).withColumns(
        {
            "carrier_code": upper("carrier_code"),
            "flight_date": leading_iso_date("flight_date"),
            "flight_number": whole_number("flight_number"),
            "dest_airport": upper("dest_airport"),
            "sched_dep_hour": coalesce(numeric_hour, clock_hour("sched_dep_time")),
            "sched_dep_minute": coalesce(
                numeric_minute, clock_minute("sched_dep_time")
            ),
            "sched_elapsed_min": decimal_number("sched_elapsed_min"),
        }
    )
    hour = col("sched_dep_hour")
    minute = col("sched_dep_minute")
    has_time = hour.isNotNull() & minute.isNotNull()
    error = (
        when(isnull("flight_date"), "bad_date")
        .when(~has_time, "bad_time")
        .when(isnull("sched_elapsed_min"), "bad_duration")
    )
    return typed_requests.drop("sched_dep_time").withColumns(
        {
            "sched_dep_hour": when(has_time, hour),
            "sched_dep_minute": when(has_time, minute),
            "error": parsed_once(error),
        }
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Normalize requests and keep those that pass validation."""
    return normalize(requests).filter("error IS NULL")


def request_fields_to_json() -> Column:
    """Serialize the six request fields, unmodified, as a JSON object."""
    return to_json(struct(*REQUEST_FIELDS), {"ignoreNullFields": "false"})


def aggregate_cancellation_flags(flights: DataFrame) -> DataFrame:
    """Aggregate ``is_cancelled`` per airport and day; return no rows if the column is absent."""
    if "is_cancelled" not in flights.columns:
        flights = flights.withColumn("is_cancelled", lit(None).cast("string")).filter(
            "false"
        )
    return (
        flights.select(
            "airport",
            parsed_once(leading_iso_date("flight_date")).alias("flight_date"),
            whole_number("is_cancelled").alias("flag"),
        )
        .filter("flight_date IS NOT NULL")
        .groupBy("airport", "flight_date")
        .agg(
            count("*").alias("n_rows"),
            count("flag").alias("n_flagged"),
            or_zero(F.sum("flag")).alias("n_cancelled"),
        )
    )


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with its parsed ``members``; null unless it is a single JSON object."""
    members = parsed_once(json_objects.parse_object(col("payload")))
    return messages.withColumn("members", members).drop("payload")


def normalize_messages(parsed_messages: DataFrame) -> DataFrame:
    """Apply :func:`normalize` to parsed messages; non-object payloads get the error 'bad_json'."""
    members = col("members")
    json_keys = {name: name for name in REQUEST_FIELDS} | {"flight_date": "date"}
    extracted = parsed_messages.withColumns(
        {name: json_objects.get_member(members, k) for name, k in json_keys.items()}
    )

    text_columns = {name: json_objects.text_value(col(name)) for name in REQUEST_FIELDS}
    numeric_time = json_objects.number_text(col("sched_dep_time"))
    text_columns["numeric_time"] = when(numeric_time.rlike(r"\A\d++\z"), numeric_time)

    normalized = normalize(extracted.withColumns(text_columns), "numeric_time").drop(
        "numeric_time"
    )
    return normalized.withColumns(
        {
            **{
                name: expr(f"if(members IS NULL, NULL, {name})")
                for name in NORMALIZED_FIELDS
            },
            "error": expr("if(members IS NULL, 'bad_json', error)"),
        }
    )


def add_request_echo(parsed_messages: DataFrame) -> DataFrame:
    """Add ``input_json`` (the message without post-hoc fields) and the kept and dropped keys."""
    members = col("members")
    post_hoc_keys = lit(list(POST_HOC_FIELDS))
    keys = json_objects.sorted_keys(members)
    return parsed_messages.withColumns(
        {
            "input_json": json_objects.to_json_text(
                members, lambda k: ~k.isin(*POST_HOC_FIELDS)
            ),
            "kept_keys": array_except(keys, post_hoc_keys),
            "dropped_keys": array_intersect(keys, post_hoc_keys),
        }
    )


def add_weather_echo(parsed_messages: DataFrame) -> DataFrame:
    """Add the ``weather_echo`` struct of client-supplied weather, which is never a model input.

    For a JSON object, the known fields are extracted, each null unless it has the expected
    JSON type. Any other value is kept as ``raw_text``.
    """
    request_weather = col("sent_weather")
    weather_members = col("weather_members")
    is_object = json_objects.is_object(request_weather)
    parsers = dict.fromkeys(
        WEATHER_STRING_FIELDS, json_objects.string_value
    ) | dict.fromkeys(WEATHER_NUMERIC_FIELDS, json_objects.number_value)
    weather_kind = (
        when(request_weather.isNull(), "none")
        .when(is_object, "object")
        .otherwise("raw")
    )
    weather_echo = struct(
        weather_kind.alias("weather_kind"),
        *[
            parse(json_objects.get_member(weather_members, key)).alias(key)
            for key, parse in parsers.items()
        ],
        when(~is_object, json_objects.text_value(request_weather)).alias("raw_text"),
    )
    return (
        parsed_messages.withColumn(
            "sent_weather", json_objects.get_member(col("members"), "weather")
        )
        .withColumn("weather_members", json_objects.object_value(request_weather))
        .withColumn("weather_echo", weather_echo)
        .drop("sent_weather", "weather_members")
    )
