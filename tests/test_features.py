"""Test feature engineering on worked examples and check for data leakage."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from offblock.operators import distributions, history, requests, schedule, weather
from offblock.operators.features import ROW_COLUMNS
from offblock.plans import preparation, profiles
from offblock.plans.preparation import DROPPED_ROWS, FeatureTables, prepared_tables
from offblock.settings import DEFAULT_STUDY, FEATURES, WEATHER_FEATURES, StudyConfig
from tests.helpers import assert_same_rows, make_df, link_tables, write_tables


def make_departure(day="06/02/2025", delay="0", **overrides):
    flight = {
        "airport": "AAA",
        "carrier_code": "UA",
        "flight_number": "1",
        "dest_airport": "X1",
    }
    times = {"flight_date": day, "sched_dep_time": "08:30", "sched_elapsed_min": "90"}
    return flight | times | {"departure_delay_min": delay} | overrides


def make_weather_observation(hour, temperature):
    line = f"2025 06 02 {hour} {temperature} 0 10000 0 0 0 -1 -9999"
    return {"station": "S1", "file_name": "hourly_S1_2025.txt", "line_text": line}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        airports=[{"airport": "AAA", "station": "S1", "time_zone": "America/New_York"}],
        weather_lines=[
            make_weather_observation(11, -1),
            make_weather_observation(12, 100),
            make_weather_observation(20, 400),
        ],
        departures=[
            make_departure(delay="14"),
            make_departure(delay="15", taxi_out_min="99", actual_dep_time="23:00"),
            make_departure(delay="-5", sched_dep_time="16:10"),
            make_departure("07/01/2025"),
            make_departure("08/26/2025", dest_airport="X2"),
            make_departure("08/27/2025"),
            make_departure(delay="n/a", sched_elapsed_min=None),
            make_departure(sched_elapsed_min=""),
        ],
    )


def test_prepared_tables_match_worked_example(spark, example_dir, tmp_path):
    prepared_tables(spark, example_dir, str(tmp_path))
    tables = FeatureTables.load(spark, str(tmp_path))
    train = sorted(tables.train.collect())
    validation = sorted(tables.validation.collect())

    assert tables.train.columns == [*ROW_COLUMNS, *FEATURES]
    assert [row.delay_label for row in train] == [0, 1, 0]
    assert [row.temp_c for row in train] == [20, 20, 20]
    assert [row.dest_freq for row in validation] == [3, 0]
    assert [train[0][name] for name in FEATURES] == [
        train[1][name] for name in FEATURES
    ]
    drop_counts = tables.output.read(DROPPED_ROWS).first()
    assert (
        drop_counts.n_null_delay,
        drop_counts.n_null_duration,
        drop_counts.n_after_cutoff,
    ) == (1, 1, 1)
    assert tables.features == list(FEATURES)
    assert (tables.manifest["n_train"], tables.manifest["date_val_max"]) == (
        3,
        "2025-08-26",
    )


def test_rerun_with_different_config_overwrites_tables(spark, example_dir, tmp_path):
    initial_tables = prepared_tables(
        spark, example_dir, str(tmp_path), StudyConfig(use_weather=False)
    )
    assert len(initial_tables.features) == 20

    study = replace(
        DEFAULT_STUDY,
        delay_threshold_min=10,
        cutoff_date=date(2025, 7, 1),
        weather_offset_hours=-1,
    )
    prepared_tables(spark, example_dir, str(tmp_path), study)
    rows = sorted(FeatureTables.load(spark, str(tmp_path)).rows.collect())
    assert [row.delay_label for row in rows] == [1, 1, 0, 0]
    assert rows[0].temp_c == pytest.approx(-0.1)


def test_weather_features_are_null_without_weather_table(spark, example_dir, tmp_path):
    data_dir = link_tables(tmp_path, example_dir, without=["weather_lines"])
    features_df = preparation.prepare_features(spark, data_dir).select(
        *WEATHER_FEATURES
    )
    assert features_df.collect() == [(None,) * 4] * 5


def test_profile_runs_without_arrivals(spark, small_dir, tmp_path):
    profile_df = profiles.profile_tables(
        spark, link_tables(tmp_path, small_dir, ["arrivals"])
    )
    table_names = {row.table_name for row in profile_df.collect()}
    assert table_names == {"departures", "cancellations", "diversions"}


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No departures table"):
        preparation.prepare_features(spark, str(tmp_path))


def test_trailing_means_use_observed_days_and_exclude_current_day(spark):
    delays = {1: [10, 20], 2: [0], 10: [30], 11: [-6, None], 30: [12]}
    rows = [
        ("A", "X", date(2024, 1, day), delay) for day in delays for delay in delays[day]
    ]
    schema = "airport string, origin_airport string, flight_date date, arrival_delay_min long"
    daily_rows = sorted(history.route_history(make_df(spark, schema, rows)).collect())
    assert [day.mean_3d for day in daily_rows] == [None, 15, 7.5, 15, 8]
    assert [day.n_7d for day in daily_rows] == [None, 2, 3, 4, 5]


def test_gaps_are_forward_filled_then_backfilled_up_to_seven_rows(spark):
    values = [1.0, *[None] * 16, 9.0]
    rows = [
        ("A", date(2024, 1, 1) + timedelta(3 * i), value)
        for i, value in enumerate(values)
    ]
    daily_df = make_df(spark, "airport string, flight_date date, x double", rows)
    filled_rows = sorted(weather.fill_short_gaps(daily_df, ["x"]).collect())
    assert [day.x for day in filled_rows] == [1] * 8 + [None] * 2 + [9] * 8


def test_school_break_flag_matches_date_ranges_of_any_length(spark):
    days = [date(1969, 9, 1) + timedelta(offset) for offset in range(400)]
    spans = [
        (0, 0),
        (57, 58),
        (121, 122),
        (130, 320),
        (300, 330),
        (377, 378),
        (390, 385),
    ]
    breaks = [("north", days[first], days[last]) for first, last in spans]
    calendar = schedule.Calendar(
        airports=make_df(
            spark, "airport string, school_region string", [("A", "north")]
        ),
        holidays=make_df(spark, "holiday_date date", [(days[1],)]),
        school_breaks=make_df(
            spark, "school_region string, start_date date, end_date date", breaks
        ),
    )
    flights_df = make_df(
        spark, "airport string, flight_date date", [("A", day) for day in days]
    )
    flagged_df = schedule.add_calendar_features(flights_df, calendar)
    assert sorted(flagged_df.select("flight_date", "is_school_break").collect()) == [
        (day, any(start <= day <= end for _, start, end in breaks)) for day in days
    ]


def test_computes_imputation_and_scaling_stats(spark):
    data = [(1.0, 7.0, None, 0.0), (2.0, 7.0, None, None), (3.0, 7.0, None, 1.0)]
    data = make_df(
        spark, "a double, b double, c double, d double", [*data, (10.0, 7.0, None, 6.0)]
    )
    assert_same_rows(
        distributions.compute_scaling_stats(data, data.columns).collect(),
        [
            ("a", 0, 2.5, 4.0, 12.5**0.5),
            ("b", 0, 7.0, 7.0, 1.0),
            ("c", 4, None, None, None),
            ("d", 1, 1.0, 2.0, 5.5**0.5),
        ],
    )


def test_cancellation_totals_are_empty_without_flag_column(spark):
    flights_df = make_df(
        spark, "airport string, flight_date string", [("A", "2025-06-21")]
    )
    totals_df = requests.aggregate_cancellation_flags(flights_df)
    assert totals_df.columns == [
        "airport",
        "flight_date",
        "n_rows",
        "n_flagged",
        "n_cancelled",
    ]
    assert totals_df.isEmpty()
