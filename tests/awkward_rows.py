"""Small edge-case tables covering dirty values, ties, duplicates and boundary dates.

All data is synthetic, and many of the strings are deliberately malformed.
"""

import json
import random
from datetime import date, datetime, timedelta

from offblock.sources.export_files import EXPORT_KINDS
from offblock.sources.schemas import EXPORT_FIELDS

AIRPORTS = [
    ("AAA", "S1", "America/New_York", "north"),
    ("BBB", "S1", "America/St_Johns", "south"),
    ("CCC", "S2", "Australia/Lord_Howe", None),
    ("DDD", None, "Asia/Kathmandu", "north"),
    ("EEE", "S2", "Nowhere/Unknown", "unlisted"),
]
AIRPORT_CHOICES = ["AAA"] * 5 + ["BBB", "BBB", "CCC", "CCC", "DDD", "EEE", "not listed"]

# DST transitions in the zones above, a year boundary, both split boundaries, and extreme years.
SPECIAL_DAYS = (
    "2024-02-29 2024-03-10 2024-04-07 2024-10-06 2024-11-03 2024-12-30 2025-08-26"
)
DAYS = [
    *map(date.fromisoformat, SPECIAL_DAYS.split()),
    *(date(2025, 6, 20) + timedelta(offset) for offset in range(14)),
    date(2025, 8, 27),
    date(1500, 3, 1),
    date(9998, 12, 31),
]
LOAD_TIMES = [datetime(2025, 3, 1), datetime(2025, 7, 1), datetime(2025, 9, 15)]

BAD_DATES = [
    "02/30/2024",
    "2025-06-21",
    "6/21/25",
    "13/01/2025",
    "01/01/0000",
    "6/21/2025 x",
]
BAD_NUMBERS = ["12.5", "NaN", "n/a", "1e3", "1234567890", "12.", "+", "١٢", "1 2"]
VALID_TIMES = [
    "01:30",
    "01:45",
    "02:15",
    "02:45",
    "8:05",
    "15:00",
    "17:59:30",
    "18:00",
    "23:59",
    "0:0",
]
BAD_TIMES = [
    "24:00",
    "0805",
    "--:--",
    "7: 5",
    "-1:30",
    "12:60",
    ":30",
    "16:",
    "+3.0:07",
    "9999:0",
]
WHITESPACE_CHARS = [" ", "\t", "\u00a0", "\u3000", "\u2003 "]

EDGE_CASE_EXPORT_LINES = [
    '"UA","1/6/2024","1","""quoted"" start and ""end""",""""',
    '"UA","","","back\\slash\\","#"',
    "UA,1/6/2024,2,N1,X1" + ",surplus" * 25_000,
    "," * 25_000,
    "#UA,1/6/2024",
]

PAYLOADS = [
    None,
    "",
    "null",
    "17",
    '"text"',
    "{}",
    ' \n{ "date" : "2025-06-21" }\t',
    '[{"date": "2025-06-21"}]',
    '{"date": "2025-06-21"',
    '{"date": "2025-06-2',
    '{"date": "2025-06-21"} trailing',
    '{"date": "2025-06-21"}{"date": "2025-06-22"}',
    '{"date": "2025-06-21"},{"end":1}]',
    '{"date": "2025-06-21",}',
    "{'date': '2025-06-21'}",
    '{"date": "2025-06-21", "sched_elapsed_min": NaN}',
    '{"date": "2025-06-21", "flight_number": 007}',
    '{"Date": "2025-06-21", "Weather": 1, "Taxi_out": 2}',
    '{"d\\u0061te": "2025-06-21", "dest_airport": "x\\u0031", " key": " value"}',
    '{"date": "2025-06-21", "sched_dep_time": 5, "flight_number": 12345678.0}',
    '{"date": "2025-06-21", "sched_dep_time": "5", "sched_elapsed_min": 0.25}',
    '{"date": "2025-06-21", "sched_dep_time": 123456, "carrier_code": 77}',
    '{"date": 20250621, "note": {"taxi_out": "stays", "date": "2025-06-21"}, "taxi_out": null}',
    '{"weather": {}, "delay_label": 1, "é": [1.0, "a \\"b\\" \\\\", null], "😀": true}',
    '{"weather": {"source": 5, "hour_utc": "x", "temp_c": "18", "vis_m": -3, "precip_mm": 0.0}}',
    '{"weather": {"source": {"a": 1}, "wind_kts": true, "pressure_hpa": 1.5e3}}',
    '{"weather": "{\\"temp_c\\": 1}"}',
    '{"weather": "gusty,\\n12 \\u00b0C"}',
    '{"weather": ""}',
    '{" date": " 2025-06-21", "weather": [" padded ", ""]}',
    '{"weather": [ 4 , {"b": "x y", "a": 2.0} ]}',
    '{"weather": false}',
    '{"weather": null}',
]


class _DirtyDataGenerator(random.Random):
    def spoil(self, text: str, invalid_values: list[str]) -> str | None:
        """Return the text unchanged most of the time; otherwise padded, invalid, blank or null."""
        padded = self.choice(WHITESPACE_CHARS) + text + self.choice(WHITESPACE_CHARS)
        options = [
            text,
            padded,
            self.choice(invalid_values),
            self.choice(["", " "]),
            None,
        ]
        return self.choices(options, weights=[80, 8, 6, 2, 4])[0]

    def number(self, values: list[int]) -> str | None:
        number_format = self.choice(["{}", "{}", "{:04d}", "{:+d}", "{}.0"])
        return self.spoil(number_format.format(self.choice(values)), BAD_NUMBERS)

    def field(self, name: str) -> str | None:
        if name == "carrier_code":
            return self.spoil(
                self.choice(["UA", "UA", "B6X"]), ["ua", "U", "Carrier", "U-A"]
            )
        if name == "flight_date":
            day = self.choice(DAYS)
            date_strings = [f"{day:%m/%d/%Y}", f"{day.month}/{day.day}/{day.year}"]
            return self.spoil(self.choice(date_strings), BAD_DATES)
        if name == "flight_number":
            return self.number([0, 7, 493])
        if name == "tail_number":
            return self.spoil(
                self.choice(["N1", "N2", "N3"]), ["n1", 'see "log", twice ' * 200]
            )
        if name.endswith("_airport"):
            rare_codes = ["x1", "É1", "~", *(f"R{i}" for i in range(20))]
            return self.spoil(self.choice(["X1", "X1", "X2"]), rare_codes)
        if name.endswith("_time"):
            return self.spoil(self.choice(VALID_TIMES), BAD_TIMES)
        return self.number(
            [-900, -20, -1, 0, 0, 14, 15, 15, 59, 60, 1500] * 9 + [999_999_999]
        )

    def flight(self, table: str) -> dict:
        fields = {name: self.field(name) for name in EXPORT_FIELDS[table]}
        return {
            "airport": self.choice(AIRPORT_CHOICES),
            "loaded_at": self.choice(LOAD_TIMES),
            **fields,
        }

    def export_line(self, table: str) -> str:
        cells = [self.field(name) or "" for name in EXPORT_FIELDS[table]] + ["extra"]
        cells = cells[: self.choice([1, 3, len(cells)] + [len(cells) - 1] * 7)]
        quote_all = self.random() < 0.8
        return ",".join(
            '"' + cell.replace('"', '""') + '"' if quote_all or "," in cell else cell
            for cell in cells
        )

    def weather_line(self) -> str | None:
        day = self.choice(DAYS[:6] + DAYS[-4:])
        hour = self.choice([4, 5, 6, 7, 12, 15, 19, 20, 22, 23])
        values = [self.choice([-9999, -1, 0, 15, 215, 10132]) for _ in range(8)]
        fields = [day.year, f"{day.month:02d}", day.day, hour, *values]
        line = self.choice([" ", "\t", "   "]).join(map(str, fields))
        irregular_lines = [
            f" {line}",
            f"{line}E",
            f"{line}{'0' * 30} 7 x",
            f"# {line}",
            line[:20],
            "",
            None,
        ]
        bad_timestamp_lines = [
            f"2024 {month_day_hour} 1 2 3 4 5 6 7 8"
            for month_day_hour in ("2 30 1", "13 1 1", "1 1 24")
        ]
        return self.choice([line] * 30 + irregular_lines + bad_timestamp_lines)

    def request(self) -> dict:
        date_string = self.choice(DAYS).isoformat() + self.choice(
            ["", "", "T23:30:00-08:00", " x"]
        )
        return {
            "carrier_code": self.field("carrier_code"),
            "flight_date": self.spoil(
                date_string, ["2025-02-30", "tomorrow", "2025-6-21", "0000-01-01"]
            ),
            "flight_number": self.field("flight_number"),
            "dest_airport": self.field("dest_airport"),
            "sched_dep_time": self.spoil(
                self.choice([*VALID_TIMES, "805", "1730"]),
                [*BAD_TIMES, "5", "12345", "6:15pm"],
            ),
            "sched_elapsed_min": self.spoil(
                self.choice(["90", "182.5", "-3"]), BAD_NUMBERS
            ),
        }


def _generate_export_lines(generator: _DirtyDataGenerator) -> list[dict]:
    rows = []
    for table, kind in EXPORT_KINDS.items():
        line_pool = [generator.export_line(table) for _ in range(40)]
        name = f"Detailed_Statistics_{kind}.csv"
        file_names = [name, f"2024_{name}", f"2025_{name}", f"{name}.bak", name.lower()]
        for path in [*(f"AAA/UA/{name}" for name in file_names), f"B B/UA/2024_{name}"]:
            lines = ["Detailed Statistics, by airport", "", "Carrier,Date"]
            lines += [
                *generator.choices(line_pool, k=20),
                *EDGE_CASE_EXPORT_LINES,
                None,
                " SOURCE: made up",
            ]
            rows += [
                {"airport": path[:3], "file_path": path, "line_text": line}
                for line in lines
            ]
    return rows


def _generate_weather_lines(generator: _DirtyDataGenerator) -> list[dict]:
    return [
        {
            "station": station,
            "file_name": f"hourly_{station}_{suffix}.txt",
            "line_text": generator.weather_line(),
            "loaded_at": generator.choice(load_times),
        }
        for station in ("S1", "S2", "S3")
        for suffix, load_times in [
            ("2024", LOAD_TIMES),
            ("2025_late", LOAD_TIMES[2:]),
            ("2025", LOAD_TIMES[:2]),
        ]
        for _ in range(60)
    ]


def _generate_messages(generator: _DirtyDataGenerator) -> list[dict]:
    generated_payloads = [
        json.dumps(generator.request()).replace("flight_date", "date")
        for _ in range(60)
    ]
    messages = [
        {
            "message_id": message_id,
            "airport": generator.choice(AIRPORT_CHOICES),
            "sent_at": datetime(2025, 10, 4, 22)
            + timedelta(seconds=generator.uniform(0, 30_000)),
            "payload": payload,
        }
        for message_id, payload in enumerate(PAYLOADS + generated_payloads)
    ]
    return messages + generator.choices(messages, k=40)


def _generate_scores(generator: _DirtyDataGenerator) -> list[dict]:
    tied_scores = [0.0, 0.25, 0.5, 0.5, 0.75, 1.0]
    groups = [
        ("run0", "logistic", [None, 2], tied_scores, 5),
        (
            "run1",
            "forest",
            [0, 0, 1, None],
            [*tied_scores, -1.0, 1.5, float("nan"), None],
            200,
        ),
        ("run1", "boosted", [0, 1], [generator.random() for _ in range(300)], 201),
        ("run2", "logistic", [0], tied_scores, 20),
        ("run2", "other", [1], tied_scores, 11),
        ("run2", "boosted", [1], [0.3], 7),
        ("run2", "forest", [1], [0.1], 1),
        ("run3", "boosted", [0], [0.2, 0.4], 2),
    ]
    return [
        {
            "run_name": run,
            "model_name": model,
            "airport": generator.choice([*AIRPORT_CHOICES, None]),
            "flight_date": generator.choice([*DAYS, None]),
            "was_delayed": generator.choice(labels),
            "score": generator.choice(scores),
        }
        for run, model, labels, scores, row_count in groups
        for _ in range(row_count)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for all twelve tables, keyed by table name."""
    generator = _DirtyDataGenerator(seed)
    tables = {}
    for table, row_count in zip(EXPORT_FIELDS, (1500, 900, 200, 100)):
        flights = [generator.flight(table) for _ in range(row_count)]
        tables[table] = flights + generator.choices(flights, k=row_count // 10)
    school_breaks = [
        ("north", date(2025, 6, 21), date(2025, 6, 25)),
        ("north", date(2025, 6, 25), date(2025, 6, 26)),
        ("north", date(2025, 7, 2), date(2025, 6, 30)),
        ("south", date(2024, 2, 29), date(2024, 2, 29)),
        ("south", date(2025, 6, 20), None),
        ("south", date(2025, 7, 2), date.max),
    ]
    return tables | {
        "airports": [
            dict(zip(("airport", "station", "time_zone", "school_region"), row))
            for row in AIRPORTS
        ],
        "holidays": [{"holiday_date": day} for day in (DAYS[5], DAYS[10], DAYS[10])],
        "school_breaks": [
            dict(zip(("school_region", "start_date", "end_date"), row))
            for row in school_breaks
        ],
        "export_lines": _generate_export_lines(generator),
        "weather_lines": _generate_weather_lines(generator),
        "flight_requests": [
            {
                "airport": generator.choice(AIRPORT_CHOICES),
                "is_cancelled": generator.number([0, 1]),
                **generator.request(),
            }
            for _ in range(400)
        ],
        "request_messages": _generate_messages(generator),
        "model_scores": _generate_scores(generator),
    }
