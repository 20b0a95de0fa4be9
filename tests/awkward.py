"""Generate random tables dense with edge cases: nulls, ties, duplicates, midnights, DST changes and malformed text.

All data is synthetic. Values are drawn from short lists so that collisions are frequent.
"""

from __future__ import annotations

import csv
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from skytally.months import Month
from skytally.schema import DELAY_CAUSES, FLIGHT_KEY, RAW_COLUMNS, RAW_FIELDS
from tests.tables import HEADER, make_archive_tables, csv_line, write_tables

# Holidays, year boundaries, a leap day, both DST transitions, and adjacent days.
VALID_DATES = (
    *(
        (2023, 1, 1),
        (2023, 1, 9),
        (2023, 3, 11),
        (2023, 3, 12),
        (2023, 11, 5),
        (2023, 11, 10),
        (2023, 12, 31),
    ),
    *((2024, 1, 1), (2024, 2, 29), (2024, 3, 1), (2024, 7, 4), (2024, 12, 31)),
)
EDGE_CASE_DATES = (
    *(
        (2022, 12, 26),
        (2025, 1, 20),
        (2023, 2, 29),
        (2024, 6, 31),
        (2023, 13, 1),
        (2023, 0, 5),
        (2023, -1, 5),
    ),
    *(
        (2023, 123, 5),
        (2024, 8, 0),
        (2024, 7, None),
        (2023, None, 5),
        (None, 5, 5),
        (None, None, None),
    ),
)
AIRPORT_IDS = {
    "JFK": 1,
    "LGA": 2,
    "EWR": 3,
    "AAA": 4,
    "BBB": 5,
    "CCC": 6,
    "DDD": 7,
    "EEE": 8,
}
ROUTES = (
    *[("JFK", "AAA"), ("AAA", "JFK")] * 4,
    *(("LGA", "AAA"), ("BBB", "LGA"), ("EWR", "JFK"), ("JFK", "JFK")),
    *(("AAA", "BBB"), ("BBB", "CCC"), ("CCC", "DDD"), ("DDD", "AAA"), ("DDD", "EEE")),
)
EDGE_CASE_CODES = (
    None,
    "",
    "jfk",
    " LGA",
    "EWR ",
    "JFK\t",
    "JF\N{KELVIN SIGN}",
    "1 A",
    "\N{AIRPLANE DEPARTURE}",
    "Ａ",
)
EDGE_CASE_TIMES = (None, -5, 0, 1, 130, 230, 1275, 2359, 2400, 2401, 9999)
EDGE_CASE_NUMBERS = (
    *(
        "N/A",
        " 5",
        "5 ",
        "1e3",
        "12d",
        "NaN",
        "Infinity",
        "0x10",
        "\N{ARABIC-INDIC DIGIT FIVE}",
        "1,000",
        "1.2.3",
    ),
    *(
        "+7",
        "-0",
        "0800",
        "5.",
        ".5",
        ".",
        "-",
        "2147483648",
        "9223372036854775808",
        "9" * 400,
    ),
)
EDGE_CASE_LINES = ("", "   ", "\t", "# JFK", ",", '""', "JFK")
EDGE_CASE_FILE_NAMES = (
    "A [1] {a,b}*%20+é.csv",
    "_first.csv",
    ".hidden",
    "at 10:30.csv",
    "old.csv.gz",
    "UPPER.CSV",
)


class _RandomGenerator(random.Random):
    def mostly(self, default, edge_cases, probability: float = 0.06):
        """Return one of ``edge_cases`` with the given probability, otherwise ``default``."""
        return self.choice(edge_cases) if self.random() < probability else default

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = _RandomGenerator(seed)
    records = rng.with_repeats([_make_record(rng) for _ in range(2500)])
    ids = rng.sample(range(-(2**40), 2**60), len(records))
    flights = [
        record | {"record_id": i, "source_file": _pick_source_file(rng, record)}
        for i, record in zip(ids, records)
    ]
    return write_tables(
        output_dir,
        flights=flights,
        flight_corrections=rng.with_repeats(
            [_make_correction(rng, i, records) for i in range(400)]
        ),
        wide_records=[_make_wide_record(rng) for _ in range(300)],
        airports=_make_airports(),
        carriers=[
            {"carrier_code": "X1", "dot_id": 1, "carrier_name": "Example Air"},
            {"carrier_code": "Z0(1)", "dot_id": 2},
        ],
        weather_readings=rng.with_repeats(
            [_make_weather_reading(rng, i) for i in range(160)]
        ),
        **make_archive_tables(_make_deliveries(rng)),
        **make_archive_tables(_make_wide_deliveries(rng), "wide_drop"),
        bronze_snapshot=flights[:300],
    )


def _make_record(rng: _RandomGenerator) -> dict:
    year, month, day = rng.mostly(rng.choice(VALID_DATES), EDGE_CASE_DATES)
    departure = 15 * rng.randrange(96) + rng.mostly(0, (1, 14), 0.3)
    arrival = (departure + rng.choice((-181, -180, -30, 45, 60, 120))) % 1440
    record = {
        "year": year,
        "month": month,
        "day_of_month": day,
        "op_unique_carrier": rng.mostly(
            rng.choice(("X1", "X1", "Z0(1)")), (None, "", "x1", "Q9")
        ),
        "tail_num": rng.mostly(
            f"T-{rng.randrange(12)}", (None, "", "Ａ", "\N{AIRPLANE DEPARTURE}")
        ),
        "op_carrier_fl_num": rng.mostly(rng.randrange(6), (None, -1)),
        "crs_dep_time": rng.mostly(
            departure // 60 * 100 + departure % 60, EDGE_CASE_TIMES, 0.1
        ),
        "crs_arr_time": rng.mostly(
            arrival // 60 * 100 + arrival % 60, EDGE_CASE_TIMES, 0.1
        ),
        "dep_time": rng.choice((None, 755.0, 2400.0, 1e12)),
        "dep_delay_new": rng.mostly(
            rng.choice((0, 0, 14.99, 15, 31, 200)),
            (None, -0.5, -40, 10080, 10080.5),
            0.2,
        ),
        "arr_delay_new": rng.mostly(
            rng.choice((0, 14.99, 15, 16, 60, 181)), (None, -0.0, -0.5, -20, 5000), 0.2
        ),
        "taxi_out": rng.mostly(
            rng.choice((15, 29.9, 30, 120)), (None, 0.5, 1, 1440, 1440.5), 0.2
        ),
        "cancelled": rng.mostly(0, (None, 1, 1, 2), 0.15),
        "cancellation_code": rng.choice((None, "", "A", "B", "b")),
        "diverted": rng.mostly(0, (None, 1)),
        "crs_elapsed_time": rng.mostly(
            120, (None, 0.9, 1, 61.9, 1440.9, 1441, 1e300), 0.3
        ),
        "distance": rng.mostly(800, (None, -1, 250, 2500, 1e15), 0.3),
        **{cause: rng.choice((None, 0, 0, -3, 7.5, 15)) for cause in DELAY_CAUSES},
    }
    for endpoint, code in zip(("origin", "dest"), rng.choice(ROUTES)):
        record[endpoint] = rng.mostly(code, EDGE_CASE_CODES)
        record[f"{endpoint}_airport_id"] = rng.mostly(
            AIRPORT_IDS[code], (None, 99, 2**60, 2**60 + 1)
        )
        record[f"{endpoint}_city_name"] = rng.mostly(
            "Town, XA", (None, " ", '"', 'The ""Old"" \\', "é," * 3000), 0.1
        )
    if rng.random() < 0.05:
        # Restrict a few aircraft to rare flight numbers to create aircraft pools of different sizes.
        record |= {
            "tail_num": f"R-{rng.randrange(70)}",
            "op_carrier_fl_num": 100 + rng.randrange(12),
        }
    return record


def _pick_source_file(rng: _RandomGenerator, record: dict) -> str:
    has_valid_date = (
        record["year"],
        record["month"],
        record["day_of_month"],
    ) in VALID_DATES
    file_month = (
        Month(record["year"], record["month"]) if has_valid_date else Month(2023, 1)
    )
    edge_case_names = (
        Month(2024, 1).file_name,
        "T_ONTIME_REPORTING-13_23.csv",
        f"{file_month.file_name}\n",
        "",
    )
    return rng.mostly(file_month.file_name, edge_case_names)


def _make_correction(
    rng: _RandomGenerator, correction_id: int, records: list[dict]
) -> dict:
    target = rng.mostly(rng.choice(records[:150]), [_make_record(rng)], 0.2)
    key = {name: target[name] for name in FLIGHT_KEY}
    date_parts = (key["year"], key["month"], key["day_of_month"])
    flight_date = (
        datetime(*date_parts) if date_parts in VALID_DATES else datetime(2024, 1, 1)
    )
    issued_at = flight_date + timedelta(
        days=rng.choice((0, 3, 3, 61)), seconds=rng.choice((-1, 0))
    )
    change_kind = rng.choice(("upsert", "upsert", "upsert", "delete", "DELETE"))
    payload = {} if change_kind == "delete" else _make_record(rng)
    return (
        payload
        | key
        | {
            "correction_id": correction_id,
            "issued_at": issued_at,
            "change_kind": change_kind,
        }
    )


def _make_wide_record(rng: _RandomGenerator) -> dict:
    record = _make_record(rng)
    wide_record = {
        field.publisher_name.lower(): record.get(field.name.lower())
        for field in RAW_FIELDS
    }
    wide_record |= {
        "quarter": rng.choice((None, 1, 4)),
        "dayofweek": rng.choice((None, 1, 7)),
        "flightdate": rng.choice((None, "20230101", "2023-01-01")),
        "distancegroup": rng.choice((None, 0, 2, 4, 11)),
    }
    for short_prefix, long_prefix in (("dep", "departure"), ("arr", "arrival")):
        wide_record[f"{short_prefix}delay"] = rng.choice(
            (None, -31, -15, -0.5, 14.99, 15, 195)
        )
        wide_record[f"{short_prefix}del15"] = rng.choice((None, 0, 1))
        wide_record[f"{long_prefix}delaygroups"] = rng.choice((None, -2, -1, 0, 1, 12))
    for n in range(1, 6):
        wide_record[f"div{n}airport"] = rng.mostly(None, ("", "BBB", "CCC"), 0.2)
        wide_record |= {
            f"div{n}{field}": rng.choice((None, n))
            for field in ("airportid", "wheelson", "totalgtime")
        }
    return wide_record


def _make_airports() -> list[dict]:
    initial_date = date(2000, 1, 1)
    change_date = date(2023, 11, 5)
    versions = [
        ("JFK", 10, "America/New_York", initial_date),
        ("LGA", 10, "America/New_York", initial_date),
        ("EWR", 11, "America/Chicago", initial_date),
        ("EWR", 12, None, change_date),
        ("EWR", 10, "America/New_York", change_date),
        ("AAA", 20, "America/Denver", change_date),
        ("AAA", 21, "America/Phoenix", initial_date),
        ("BBB", 20, "Asia/Kathmandu", date(2024, 1, 1)),
        ("CCC", 30, "Pacific/Guam", initial_date),
        ("CCC", 30, None, date(2030, 1, 1)),
        ("DDD", 40, "Australia/Lord_Howe", initial_date),
    ]
    return [
        dict(
            airport_id=AIRPORT_IDS[code],
            airport_code=code,
            city_market_id=market_id,
            time_zone=time_zone,
            valid_from=valid_from,
        )
        for code, market_id, time_zone, valid_from in versions
    ]


def _make_weather_reading(rng: _RandomGenerator, reading_id: int) -> dict:
    observed_at = datetime(*rng.choice(VALID_DATES)) + timedelta(
        hours=3 * rng.randrange(-2, 8), microseconds=rng.choice((0, 0, -1, 1))
    )
    return {
        "reading_id": reading_id,
        "airport_code": rng.choice(("JFK", "JFK", "JFK", "LGA", "jfk")),
        "observed_at": rng.mostly(observed_at, [None]),
        "conditions": rng.choice(
            (None, [], [], [None], ["none"], ["rain", "rain"], ["Rain", None, "fog"])
        ),
        **{
            name: rng.choice((None, 0, 7.5))
            for name in ("temp_f", "wind_kt", "visibility_mi", "precip_in")
        },
    }


def _make_deliveries(rng: _RandomGenerator) -> dict[tuple[str, str], list[str]]:
    def make_records(count: int = 60) -> list[dict]:
        return rng.with_repeats([_make_record(rng) for _ in range(count)])

    def make_csv_lines(
        records: list[dict], columns=RAW_COLUMNS, quoting: int = csv.QUOTE_MINIMAL
    ) -> list[str]:
        header = csv_line(
            {column.lower(): column for column in columns}, columns, quoting
        )
        lines = []
        for record in records:
            corrupt_values = {
                rng.choice(columns).lower(): rng.choice(EDGE_CASE_NUMBERS)
                for _ in range(rng.choice((0, 0, 2)))
            }
            corrupt_values.pop("year", None)
            line = csv_line(record | corrupt_values, columns, quoting)
            lines.append(
                rng.mostly(
                    line,
                    (f"{line},", f"{line},x,y", csv_line(record, columns[:9])),
                    0.1,
                )
            )
        lines += [header, *EDGE_CASE_LINES]
        rng.shuffle(lines)
        return [header, *lines]

    def get_file_name(year: int, month: int) -> str:
        return Month(year, month).file_name

    march_records = make_records()
    october_records = [
        record | {"year": 2024, "month": 10} for record in make_records(10)
    ]
    renamed_columns = [
        {"ORIGIN": "origin", "TAXI_IN": 'A "B", C'}.get(column, column)
        for column in RAW_COLUMNS
    ]
    return {
        ("train", get_file_name(2023, 1)): make_csv_lines(make_records(200)),
        ("train", get_file_name(2023, 3)): make_csv_lines(
            march_records, quoting=csv.QUOTE_ALL
        ),
        ("train", get_file_name(2023, 4)): [HEADER],
        ("train", get_file_name(2023, 11)): make_csv_lines(
            make_records(), RAW_COLUMNS[::-1]
        ),
        ("train", get_file_name(2024, 1)): make_csv_lines(
            make_records(), ("AIR_TIME", *RAW_COLUMNS, "")
        ),
        ("train", get_file_name(2024, 2)): make_csv_lines(
            make_records(), renamed_columns
        ),
        ("train", get_file_name(2024, 5)): ["", "JFK", "2024,5,1"],
        ("train", get_file_name(2024, 10)): make_csv_lines(october_records),
        ("train", get_file_name(2024, 12)): make_csv_lines(
            make_records(), ("DEST", "MONTH", "YEAR")
        ),
        ("train", get_file_name(2022, 12)): make_csv_lines(make_records(5)),
        ("train", get_file_name(2025, 1)): make_csv_lines(make_records(5)),
        **{
            ("train", file_name): make_csv_lines(make_records(5))
            for file_name in EDGE_CASE_FILE_NAMES
        },
        ("resend", get_file_name(2023, 3)): make_csv_lines(
            march_records[10:] + make_records(10), sorted(RAW_COLUMNS)
        ),
        ("resend", get_file_name(2024, 8)): make_csv_lines(make_records()),
        ("resend", get_file_name(2024, 10)): [HEADER],
        ("resend", "notes.txt"): make_csv_lines(make_records(5)),
        ("oot", get_file_name(2025, 1)): make_csv_lines(make_records()),
        ("oot", get_file_name(2025, 2)): [HEADER],
        ("oot", get_file_name(2026, 1)): make_csv_lines(make_records(5)),
        ("other", get_file_name(2023, 1)): make_csv_lines(make_records(5)),
    }


def _make_wide_deliveries(rng: _RandomGenerator) -> dict[tuple[str, str], list[str]]:
    def make_csv_lines(
        columns: list[str], quoting: int = csv.QUOTE_MINIMAL
    ) -> list[str]:
        notes = (None, " a=b ", "0800", 'say "é", twice')
        records = [
            _make_record(rng)
            | _make_wide_record(rng)
            | {"a note": rng.choice(notes), "": "x"}
            for _ in range(30)
        ]
        lines = [
            rng.mostly(line := csv_line(record, columns, quoting), (f"{line},y",))
            for record in records
        ]
        return [
            csv_line({column.lower(): column for column in columns}, columns, quoting),
            *rng.with_repeats(lines),
            *EDGE_CASE_LINES,
        ]

    publisher_columns = [
        "FlightDate",
        "DayOfWeek",
        *(field.publisher_name for field in RAW_FIELDS),
        "Div1Airport",
    ]
    return {
        ("one", "all.csv"): make_csv_lines(publisher_columns),
        ("one", "empty.csv"): make_csv_lines(publisher_columns)[:1],
        ("one", "at 10:30"): make_csv_lines(
            [*(column.lower() for column in reversed(publisher_columns)), "A note", ""]
        ),
        ("two", "all.csv"): make_csv_lines([*RAW_COLUMNS, "A note"], csv.QUOTE_ALL),
    }
