"""Test ingestion of export and weather files. All file contents are synthetic."""

import gzip
from datetime import date, datetime

import pytest

from offblock.plans import ingestion, profiles
from offblock.plans.inputs import HOURLY_WEATHER, read_weather_from_path
from offblock.sources.export_files import EXPORT_KINDS
from offblock.sources.outputs import OutputFolder
from offblock.sources.schemas import EXPORT_FIELDS
from tests.helpers import stopping_before_publish, write_file

SAMPLE_EXPORT_CSV = """Detailed Statistics
Origin Airport: Somewhere, XX
Month(s): January, February

Carrier Code,Date (MM/DD/YYYY),Flight Number,Tail Number,Destination Airport
"UA","01/06/2024","0493","N1, ""old"" one","X1","08:30","08:40","90","95","10"
" UA ","1/7/2026","12.0","","X2"
B6X,02/30/2024,abc,N2,X1,1,2,3,4,5,6,7,8,9,10,11,12,13,14

 SOURCE: made up"""


@pytest.fixture
def exports_dir(tmp_path):
    raw_dir = tmp_path / "raw [exports] +1"
    for kind in EXPORT_KINDS.values():
        write_file(
            raw_dir / "AAA" / "UA" / f"2024_Detailed_Statistics_{kind}.csv",
            SAMPLE_EXPORT_CSV,
        )
    write_file(
        raw_dir / "B B" / "Detailed_Statistics_Departures.csv",
        SAMPLE_EXPORT_CSV.replace("\n", "\r\n"),
    )
    write_file(
        raw_dir / "AAA" / "UA" / "Detailed_Statistics_Departures.csv.bak",
        SAMPLE_EXPORT_CSV,
    )
    return raw_dir


def test_loads_exports_into_four_typed_tables(spark, exports_dir, tmp_path):
    tables = ingestion.load_exports(spark, str(exports_dir), str(tmp_path / "out"))

    for name, fields in EXPORT_FIELDS.items():
        assert tables[name].columns == ["row_id", "airport", *fields]
    departures_df = tables["departures"]
    columns = [
        "carrier_code",
        "flight_date",
        "flight_number",
        "tail_number",
        "departure_delay_min",
    ]
    expected = {
        ("UA", date(2024, 1, 6), 493, 'N1, "old" one', 10),
        ("UA", date(2026, 1, 7), 12, None, None),
        ("B6X", None, None, "N2", 5),
    }
    loaded_rows = departures_df.select("airport", *columns).collect()
    assert set(loaded_rows) == {
        (airport, *row) for airport in ("AAA", "B B") for row in expected
    }
    assert departures_df.select("row_id").distinct().count() == len(loaded_rows) == 6


def test_rerun_overwrites_tables_and_reports_can_read_them(
    spark, exports_dir, tmp_path
):
    for _ in range(2):
        ingestion.load_exports(spark, str(exports_dir), str(tmp_path / "out"))
    profile_df = profiles.profile_tables(spark, str(tmp_path / "out"))
    assert [row.n_rows for row in profile_df.collect()] == [3] * 5


def test_missing_export_type_fails_before_writing_output(spark, tmp_path):
    write_file(
        tmp_path / "raw" / "AAA" / "Detailed_Statistics_Departures.csv",
        SAMPLE_EXPORT_CSV,
    )
    with pytest.raises(FileNotFoundError, match="No arrivals export"):
        ingestion.load_exports(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def make_weather_line(hour, temperature):
    return f"2024 03 10 {hour:02d} {temperature} -9999 10132 270 50 4 -1 12\n"


def test_merges_plain_and_gzip_weather_files_into_csv_table(spark, tmp_path):
    weather_dir = tmp_path / "weather"
    write_file(
        weather_dir / "hourly_S1_2024.txt",
        make_weather_line(2, 215)
        + make_weather_line(3, 1)
        + "# note\n"
        + make_weather_line(24, 1),
    )
    (weather_dir / "hourly_S1_2024_late.txt.gz").write_bytes(
        gzip.compress(make_weather_line(3, -1).encode())
    )
    write_file(
        weather_dir / "S2" / "any name",
        make_weather_line(2, 5) + make_weather_line(2, -9999),
    )

    hourly_df = ingestion.load_weather(spark, str(weather_dir), str(tmp_path / "out"))

    common_values = (None, pytest.approx(9.7192), 270, 1013.2, 0, 1.2, 4)
    assert sorted(hourly_df.collect()) == [
        ("S1", datetime(2024, 3, 10, 2), 21.5, *common_values),
        ("S1", datetime(2024, 3, 10, 3), -0.1, *common_values),
        ("S2", datetime(2024, 3, 10, 2), None, *common_values),
    ]
    csv_lines_df = spark.read.text(
        OutputFolder(spark, tmp_path / "out").table_paths(HOURLY_WEATHER)
    )
    assert csv_lines_df.first().value.startswith("station,ts_utc,temp_c")
    assert (
        csv_lines_df.filter("value LIKE 'S1,2024-03-10T02:00:00Z,21.5,%'").count() == 1
    )


def test_deduplication_keeps_last_line_when_file_spans_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    write_file(
        tmp_path / "in" / "S1" / "a",
        "".join(make_weather_line(n % 2, n) for n in range(500)),
    )
    hourly_df = ingestion.load_weather(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert sorted(row.temp_c for row in hourly_df.collect()) == [49.8, 49.9]


@pytest.mark.parametrize("load", [ingestion.load_weather, ingestion.load_new_weather])
@pytest.mark.parametrize("folder", [".", "missing"])
def test_returns_empty_table_without_weather_files(
    spark, tmp_path_factory, load, folder
):
    weather_dir = tmp_path_factory.mktemp("in") / folder
    hourly_df = load(spark, str(weather_dir), str(tmp_path_factory.mktemp("out")))
    assert "temp_c" in hourly_df.columns and hourly_df.isEmpty()


def test_plain_csv_keeps_latest_reading_per_utc_hour(spark, tmp_path):
    lines = [
        "note,temp_c,ts_utc,wind_kts",
        "earlier,1,2024-03-10 05:10:00+00:00,3",
        "latest,2,2024-03-10T11:20+05:30,NaN",
        "no offset,,2024-03-10 06:00:00,n/a",
        "west,4,2024-03-09 23:45:00-0330,5.5",
        "no time,9,2024-02-30 05:00,9",
    ]
    path = write_file(tmp_path / "hourly [1].txt", "\n".join(lines))
    hourly_df = read_weather_from_path(spark, path, station="S1")
    assert sorted(
        hourly_df.select("ts_utc", "temp_c", "wind_kts", "pressure_hpa").collect()
    ) == [
        (datetime(2024, 3, 10, 3), 4, 5.5, None),
        (datetime(2024, 3, 10, 5), 2, None, None),
        (datetime(2024, 3, 10, 6), None, None, None),
    ]
    with pytest.raises(ValueError, match="and a station"):
        read_weather_from_path(spark, path)
    with pytest.warns(UserWarning, match="no weather at"):
        assert read_weather_from_path(spark, str(tmp_path / "mistyped.csv")).isEmpty()


@pytest.mark.parametrize("at_once", [1, 100])
def test_incremental_load_skips_processed_files_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch, at_once
):
    monkeypatch.setattr(ingestion, "_FILES_AT_ONCE", at_once)

    def write_input_file(name, text):
        write_file(tmp_path / "in" / "S1" / name, text)

    def run_load():
        hourly_df = ingestion.load_new_weather(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return [
            (row.ts_utc.hour, row.temp_c, row.load_run)
            for row in sorted(hourly_df.collect())
        ]

    write_input_file("b", make_weather_line(1, 10) + make_weather_line(2, 10))
    assert run_load() == [(1, 1, 1), (2, 1, 1)]

    write_input_file("b", make_weather_line(1, 99))
    write_input_file("a", make_weather_line(1, 20) + make_weather_line(3, 20))
    write_input_file("c [late]", make_weather_line(2, 30))
    with stopping_before_publish():
        run_load()
    assert run_load() == run_load() == [(1, 1, 1), (2, 3, 2), (3, 2, 2)]
