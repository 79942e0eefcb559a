"""Schemas of the input tables."""

from collections.abc import Iterable

# The positional fields of the on-time exports, in file order.
_FLIGHT_FIELDS = ("carrier_code", "flight_date", "flight_number", "tail_number")
_DELAY_CAUSE_FIELDS = (
    "delay_carrier_min",
    "delay_weather_min",
    "delay_nas_min",
    "delay_security_min",
    "delay_late_aircraft_min",
)
EXPORT_FIELDS = {
    "departures": (
        *_FLIGHT_FIELDS,
        "dest_airport",
        "sched_dep_time",
        "actual_dep_time",
        "sched_elapsed_min",
        "actual_elapsed_min",
        "departure_delay_min",
        "wheels_off_time",
        "taxi_out_min",
        *_DELAY_CAUSE_FIELDS,
    ),
    "arrivals": (
        *_FLIGHT_FIELDS,
        "origin_airport",
        "sched_arr_time",
        "actual_arr_time",
        "sched_elapsed_min",
        "actual_elapsed_min",
        "arrival_delay_min",
        "wheels_on_time",
        "taxi_in_min",
        *_DELAY_CAUSE_FIELDS,
    ),
    "cancellations": (*_FLIGHT_FIELDS, "dest_airport"),
    "diversions": (*_FLIGHT_FIELDS, "dest_airport"),
}

FLIGHT_TABLES = tuple(EXPORT_FIELDS)

# The fields of a flight scoring request.
REQUEST_FIELDS = (
    "carrier_code",
    "flight_date",
    "flight_number",
    "dest_airport",
    "sched_dep_time",
    "sched_elapsed_min",
)


def string_columns_ddl(column_names: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in column_names)


SCHEMAS = {
    **{
        table: f"row_id bigint, airport string, {string_columns_ddl(fields)}, loaded_at timestamp_ntz"
        for table, fields in EXPORT_FIELDS.items()
    },
    "export_lines": "line_id bigint, airport string, file_path string, line_text string",
    "weather_lines": (
        "line_id bigint, station string, file_name string, line_text string, "
        "loaded_at timestamp_ntz"
    ),
    "flight_requests": (
        f"request_id bigint, airport string, {string_columns_ddl(REQUEST_FIELDS)}, "
        "departure_delay_min string, is_cancelled string"
    ),
    "request_messages": "message_id bigint, airport string, sent_at timestamp_ntz, payload string",
    "model_scores": (
        "run_name string, model_name string, airport string, flight_date date, "
        "was_delayed int, score double"
    ),
    "airports": string_columns_ddl(
        ["airport", "airport_name", "station", "time_zone", "school_region"]
    ),
    "holidays": "holiday_date date, holiday_name string",
    "school_breaks": "school_region string, district string, start_date date, end_date date",
}
