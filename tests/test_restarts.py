"""Refreshes and the study continue correctly after a stop, and redo no more than they must."""

import threading
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from offblock.operators.features import ROW_COLUMNS
from offblock.operators.history import get_months_in_window, route_months
from offblock.plans import refresh
from offblock.plans.inputs import read_inputs, read_records
from offblock.plans.preparation import FLIGHTS, FeatureTables, prepared_tables
from offblock.settings import StudyConfig
from offblock.sources.outputs import OutputFolder
from offblock.sql_definitions import get_definition
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    stopping_before_publish,
    write_tables,
)

AIRPORTS = [{"airport": "AAA", "station": "S1", "time_zone": "UTC"}]


def flight(row_id, day, delay=0):
    route = {
        "airport": "AAA",
        "carrier_code": "UA",
        "dest_airport": "X1",
        "origin_airport": "X1",
    }
    times = {"flight_date": day, "sched_dep_time": "08:30", "sched_elapsed_min": "90"}
    delays = dict.fromkeys(["departure_delay_min", "arrival_delay_min"], str(delay))
    return {"row_id": row_id} | route | times | delays


def test_a_late_arrival_repairs_the_next_seven_observed_days_and_no_others(
    spark, tmp_path
):
    def deliver(name, rows):
        arrivals = read_records(
            spark, write_tables(tmp_path / name, arrivals=rows), "arrivals"
        )
        return refresh.update_route_history(arrivals, str(tmp_path / "out"), name)

    def stored_folders():
        return set(
            OutputFolder(spark, tmp_path / "out").table_paths(refresh.ROUTE_HISTORY)
        )

    monthly = [flight(month, f"{month}/1/2024", month) for month in range(1, 13)]
    late = [flight(13, "2/1/2024", 100)]
    deliver("first", monthly)
    before = stored_folders()
    with stopping_before_publish():
        deliver("late", late)
    assert stored_folders() == before

    deliver("late", late)
    history = deliver("late", late).drop("added_in")
    everything = write_tables(tmp_path / "all", arrivals=monthly + late)
    assert_matches_sql(history, get_definition("route_arrival_history"), everything)
    assert sorted(path[-4:-2] for path in stored_folders() & before) == [
        "01",
        "10",
        "11",
        "12",
    ]


def test_an_update_looks_only_as_far_as_seven_observed_days(spark):
    def route_days(days):
        rows = [("AAA", "X1", date(2024, month, day)) for month, day in days]
        return make_df(
            spark, "airport string, origin_airport string, flight_date date", rows
        )

    n_days = {1: 9, 2: 1, 4: 6, 6: 2, 7: 7, 8: 1}
    months = route_months(
        route_days((m, day + 1) for m, n in n_days.items() for day in range(n))
    )
    needed = get_months_in_window(months, route_days([(6, 15)])).collect()
    assert sorted(row.flight_date.month for row in needed) == [2, 4, 6, 7]


def test_each_kind_of_late_row_reaches_the_stored_features(spark, tmp_path):
    line = "2025 06 01 08 215 0 10000 0 0 0 0 0"
    deliveries = [
        {
            "departures": [
                flight(1, "5/1/2025"),
                flight(2, "6/1/2025"),
                flight(3, "7/1/2025"),
            ]
        },
        {
            "arrivals": [flight(1, "6/1/2025", 30)],
            "cancellations": [flight(1, "7/1/2025")],
        },
        {"weather_lines": [{"station": "S1", "file_name": "a", "line_text": line}]},
        {"departures": [flight(4, "4/1/2025", 20)]},
    ]
    output_dir, so_far, folders_of_may = str(tmp_path / "out"), {}, []
    for number, rows in enumerate(deliveries):
        delivery_dir = write_tables(
            tmp_path / f"new{number}", airports=AIRPORTS, **rows
        )
        inputs = read_inputs(spark, delivery_dir)
        if number == len(deliveries) - 1:
            before = FeatureTables.load(spark, output_dir).rows.collect()
            with stopping_before_publish():
                refresh.update_feature_tables(inputs, output_dir, str(number))
            assert_same_rows(
                FeatureTables.load(spark, output_dir).rows.collect(), before
            )
        tables = refresh.update_feature_tables(inputs, output_dir, str(number))

        so_far |= {name: so_far.get(name, []) + new for name, new in rows.items()}
        everything = write_tables(
            tmp_path / f"all{number}", airports=AIRPORTS, **so_far
        )
        assert_matches_sql(tables.rows, get_definition("prepare_features"), everything)
        assert tables.manifest["n_train"] == tables.train.count()
        folders_of_may.append(
            [p for p in tables.output.table_paths(FLIGHTS) if "2025-05" in p]
        )

    assert folders_of_may[0] == folders_of_may[1] != folders_of_may[2]
    with pytest.raises(ValueError, match="same settings"):
        refresh.update_feature_tables(
            inputs, output_dir, "other", StudyConfig(delay_threshold_min=5)
        )


def test_one_late_row_rewrites_only_its_own_prepared_partitions(
    spark, configure, tmp_path
):
    configure({"spark.offblock.buckets": "4"})
    codes = [f"A{number:02d}" for number in range(12)]
    airports = [
        {"airport": code, "station": code, "time_zone": "UTC"} for code in codes
    ]
    days = [
        (code, month, day)
        for code in codes
        for month in (5, 6, 7)
        for day in range(1, 21)
    ]

    def hour(code, month, day, file_name="m", temperature=100):
        text = f"2025 {month} {day} 08 {temperature} 0 10000 0 0 0 0 0"
        return {"station": code, "file_name": file_name, "line_text": text}

    flights = [
        flight(n, f"{m}/{d}/2025", d) | {"airport": a}
        for n, (a, m, d) in enumerate(days)
    ]
    rows = {
        "departures": flights,
        "arrivals": flights,
        "weather_lines": [hour(*d) for d in days],
    }
    output_dir = str(tmp_path / "out")
    prepared_tables(
        spark, write_tables(tmp_path / "first", airports=airports, **rows), output_dir
    )

    def deliver(name, table, row):
        """How many partitions of flights, route history and weather were dropped and added."""
        names = FLIGHTS, refresh.ROUTE_HISTORY, refresh.HOURLY_WEATHER
        before = [
            set(OutputFolder(spark, output_dir).table_paths(table)) for table in names
        ]
        folder = write_tables(tmp_path / name, airports=airports, **{table: [row]})
        output = refresh.update_feature_tables(
            read_inputs(spark, folder), output_dir, name
        ).output
        rows[table] = [*rows[table], row]
        after = [set(output.table_paths(table)) for table in names]
        assert all(len(paths) >= 9 for paths in after)
        return [(len(old - new), len(new - old)) for old, new in zip(before, after)]

    late = flight(9999, "6/5/2025", 40) | {"airport": "A03"}
    assert deliver("flight", "departures", late) == [(0, 1), (0, 0), (0, 0)]
    assert deliver("arrival", "arrivals", late) == [(2, 1), (1, 1), (0, 0)]
    assert deliver("loses", "weather_lines", hour("A03", 6, 5, "a", 7)) == [(0, 0)] * 3
    assert deliver("wins", "weather_lines", hour("A03", 6, 5, "z", 7)) == [
        (1, 1),
        (0, 0),
        (1, 1),
    ]

    tables = FeatureTables.load(spark, output_dir)
    everything = write_tables(tmp_path / "all", airports=airports, **rows)
    assert_matches_sql(tables.rows, get_definition("prepare_features"), everything)
    assert tables.manifest == prepared_tables(spark, everything).manifest


def test_preparing_scans_each_raw_table_once(spark, configure, small_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    frame_type, written = type(spark.range(0)), []

    def watched(kind, name):
        def note(self, *args, original=getattr(kind, name), **options):
            written.append(self._df if kind is DataFrameWriter else self)
            return original(self, *args, **options)

        return patch.object(kind, name, note)

    with watched(DataFrameWriter, "save"), watched(DataFrameWriter, "parquet"):
        with watched(frame_type, "checkpoint"):
            prepared_tables(spark, small_dir)
    plans = "".join(
        rows._jdf.queryExecution().sparkPlan().toString() for rows in written
    )
    tables = ("departures", "arrivals", "cancellations", "weather_lines")
    assert [plans.count(f"/{table}.parquet") for table in tables] == [1] * 4


def test_features_that_follow_from_a_row_are_not_shuffled_with_it(
    spark, feature_tables
):
    tables = FeatureTables.load(spark, feature_tables.output.path)
    flights = tables.read(with_update=True).select(
        *ROW_COLUMNS, "sched_elapsed_min", "added_in"
    )
    with (
        patch.object(
            DataFrameWriter, "save", autospec=True, side_effect=InterruptedError
        ) as save,
        pytest.raises(InterruptedError),
    ):
        tables.write_flights(flights, tables.lookups)
    plan = save.call_args.args[0]._df._jdf.queryExecution().optimizedPlan().toString()
    after, _, shuffled = plan.partition("RebalancePartitions")
    assert "SIN(" in after and shuffled and "SIN(" not in shuffled


def test_an_update_takes_in_arrivals_departures_and_weather_at_once(
    spark, feature_tables, awkward_dir
):
    all_begun = threading.Barrier(3, timeout=20)

    def meet(*_):
        all_begun.wait()
        raise InterruptedError

    delivered = read_inputs(spark, awkward_dir)
    with (
        patch.multiple(
            refresh, _merge_arrivals=meet, hourly_slots=meet, merge_hours=meet
        ),
        pytest.raises(InterruptedError),
    ):
        refresh.update_feature_tables(
            delivered, feature_tables.output.path, "late rows"
        )
