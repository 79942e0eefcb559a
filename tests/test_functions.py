"""Test column expressions on hand-picked values."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from offblock.functions import clock, text
from offblock.operators import requests, schedule
from tests.awkward_rows import PAYLOADS
from tests.helpers import make_df

PARSER_CASES = {
    text.stripped: {
        " a b\t": "a b",
        "\u00a0é\u3000": "é",
        "~": "~",
        " \n": None,
        "": None,
    },
    text.whole_number: {
        "0493": 493,
        "+7": 7,
        "\u00a0-12.00 ": -12,
        "999999999": 999_999_999,
        "1000000000": None,
        "12.5": None,
        "12.": None,
        "NaN": None,
        "١٢": None,
    },
    text.decimal_number: {
        " 182.5": 182.5,
        "-3": -3.0,
        ".5": None,
        "1e3": None,
        "NaN": None,
    },
    text.us_date: {
        "1/6/2024": date(2024, 1, 6),
        " 02/29/2024\t": date(2024, 2, 29),
        "02/30/2024": None,
        "1/6/24": None,
        "01/06/2024 x": None,
        "01/01/0000": None,
    },
    text.leading_iso_date: {
        "2025-08-06T23:30:00-08:00": date(2025, 8, 6),
        "2025-08-061": date(2025, 8, 6),
        " 2025-08-06": None,
        "2025-8-6": None,
        "2025-02-29": None,
    },
    clock.clock_hour: {"8:05": 8, "24:00": 24, "0805": 805, "--:--": None},
    clock.clock_minute: {"8:05": 5, "18:30:59": 30, "0805": None, "8:": None},
}


@pytest.mark.parametrize(
    "function", PARSER_CASES, ids=lambda function: function.__name__
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_return_parsed_value_or_null(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = PARSER_CASES[function] | {None: None}
    input_df = make_df(spark, "cell string", [(cell,) for cell in expected])
    assert dict(input_df.select("cell", function("cell")).collect()) == expected


def test_day_part_buckets_hours(spark):
    expected = {5: 0, 6: 1, 12: 2, 17: 2, 18: 3, 24: 3, None: -1}
    hours_df = make_df(spark, "hour long", [(hour,) for hour in expected])
    assert (
        dict(hours_df.select("hour", clock.day_part(col("hour"))).collect()) == expected
    )


def test_congestion_flag_follows_three_valued_logic(spark):
    monday = date(2024, 12, 30)
    saturday = date(2024, 12, 28)
    cases = [
        (monday, 14, False),
        (monday, 15, True),
        (monday, 17, True),
        (monday, 18, False),
        (monday, None, None),
        (saturday, 16, False),
        (saturday, None, False),
        (None, 16, None),
        (None, 9, False),
    ]
    times_df = make_df(spark, "day date, hour long, expected boolean", cases)
    flag = clock.in_congestion_window(col("day"), col("hour"))
    assert times_df.select("day", "hour", flag).collect() == cases


def _expected_utc_hour(local_time: datetime, zone: ZoneInfo) -> datetime | None:
    def to_utc_instants(time: datetime) -> set[datetime]:
        candidates = (
            time.replace(tzinfo=zone, fold=fold).astimezone(UTC) for fold in (0, 1)
        )
        return {
            instant
            for instant in candidates
            if instant.astimezone(zone).replace(tzinfo=None) == time
        }

    if len(to_utc_instants(local_time)) == 2:
        return None
    while not to_utc_instants(local_time):
        local_time += timedelta(minutes=1)
    return to_utc_instants(local_time).pop().replace(minute=0, tzinfo=None)


def test_utc_hours_across_time_zone_transitions(spark):
    transitions = {
        "America/New_York": ["2024-03-10", "2024-11-03"],
        "America/St_Johns": ["2024-03-10", "2024-11-03"],
        "America/Santiago": ["2024-04-06", "2024-09-08"],
        "Australia/Lord_Howe": ["2024-04-07", "2024-10-06"],
        "Antarctica/Troll": ["2024-03-31", "2024-10-27"],
        "Pacific/Chatham": ["2024-04-07", "2024-09-29"],
        "Pacific/Apia": ["2011-12-30"],
        "EST": ["2024-03-10"],
    }
    rows = [
        (zone, date.fromisoformat(day) + timedelta(offset), minute)
        for zone, days in transitions.items()
        for day in days
        for offset in (-1, 0, 1)
        for minute in [*range(0, 1440, 15), 119, 179, 1439]
    ]
    flights_df = make_df(
        spark, "airport string, flight_date date, minute_of_day long", rows
    )
    airport_rows = [(zone, None, zone) for zone in transitions]
    airports_df = make_df(
        spark, "airport string, station string, time_zone string", airport_rows
    )
    for row in schedule.add_utc_hour_columns(flights_df, airports_df).collect():
        assert row.hour_utc == _expected_utc_hour(
            row.sched_local, ZoneInfo(row.airport)
        ), row


def _as_written(number: str) -> tuple[str, str]:
    return "number", number


def _parse_json_object(payload: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(
            payload,
            parse_constant=reject_constant,
            parse_float=_as_written,
            parse_int=_as_written,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_request_echo_matches_json_parser_on_corrupted_payloads(spark):
    # Fuzz synthetic payloads by truncating them and by deleting or inserting characters.
    rng = random.Random(3)
    seed_payloads = [payload for payload in PAYLOADS if payload]
    payloads = [
        *PAYLOADS,
        '{"a": 1, "a": {"b": 1, "b": 2}}',
        json.dumps({"note": '"\\' * 50_000}),
    ]
    for payload in rng.choices(seed_payloads, k=3000):
        index = rng.randrange(len(payload))
        suffix = rng.choice([payload[index:], payload[index + 1 :], ""])
        payloads.append(
            payload[:index] + rng.choice(["", *'"\\{}[],: ~10-.e#\n']) + suffix
        )

    parsed_df = requests.parse_payloads(
        make_df(spark, "id long, payload string", enumerate(payloads))
    )
    for row in requests.add_request_echo(parsed_df).drop("members").collect():
        request_fields = _parse_json_object(payloads[row.id])
        if request_fields is None:
            assert row.input_json is None, payloads[row.id]
            continue
        expected_fields = {
            key: value
            for key, value in request_fields.items()
            if key not in requests.POST_HOC_FIELDS
        }
        assert json.dumps(_parse_json_object(row.input_json)) == json.dumps(
            expected_fields
        )
        assert row.kept_keys == sorted(expected_fields)
        assert row.dropped_keys == sorted(set(request_fields) - set(expected_fields))


def test_json_number_literals_are_preserved(spark):
    # Synthetic JSON members with numbers that a cast to double or decimal would alter.
    cases = [
        ('"dest_airport":1.50', "dest_airport", "1.50"),
        ('"carrier_code":12345678.5', "carrier_code", "12345678.5"),
        ('"carrier_code":"#1"', "carrier_code", "#1"),
        ('"flight_number":12.0000000000000000001', "flight_number", None),
        ('"sched_dep_time":123456789012', "sched_dep_hour", 1234567890),
        ('"sched_dep_time":123456789012', "error", None),
        ('"sched_dep_time":922337203685477580799', "sched_dep_minute", 99),
        ('"sched_dep_time":922337203685477580800', "error", "bad_time"),
        (
            '"sched_elapsed_min":123456789012345678901.5',
            "sched_elapsed_min",
            1.2345678901234568e20,
        ),
        ('"weather":18.50', "raw_text", "18.50"),
        (
            '"weather":[12345678.5, 0.0001, 1.10, "#2"]',
            "raw_text",
            '[12345678.5,0.0001,1.10,"#2"]',
        ),
        ('"weather":{"temp_c":-0.50}', "temp_c", -0.5),
        (
            '"n":12345678901234567.5',
            "input_json",
            '{"date":"2025-06-21","n":12345678901234567.5}',
        ),
        ('"n":[1e400, -0]', "input_json", '{"date":"2025-06-21","n":[1e400,-0]}'),
    ]
    payloads = [f'{{"date":"2025-06-21",{member}}}' for member, *_ in cases]
    parsed_df = requests.parse_payloads(
        make_df(spark, "id long, payload string", enumerate(payloads))
    )
    echoed_df = requests.add_weather_echo(requests.add_request_echo(parsed_df))
    normalized_df = requests.normalize_messages(echoed_df)
    rows = (
        schedule.add_time_of_day_features(normalized_df)
        .select("*", "weather_echo.*")
        .orderBy("id")
        .collect()
    )
    assert [
        (member, name, row[name]) for (member, name, _), row in zip(cases, rows)
    ] == cases
