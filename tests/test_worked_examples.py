"""Edge-case tests for queries, using small synthetic datasets and hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from skytally import Month
from skytally.catalog import QUERIES
from skytally.plans.layers import silver_build
from skytally.schema import RAW_COLUMNS
from tests.compare import assert_same_rows
from tests.tables import (
    HEADER,
    make_archive_tables,
    csv_line,
    make_flight,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, NEW_YEAR = (
    Month(*month).file_name for month in ((2023, 1), (2023, 2), (2023, 3), (2025, 1))
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs the named query on them."""
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path / name, **tables)
    )


def make_airport(airport_id, market_id=0, zone=None, since=date(2000, 1, 1)):
    return {
        "airport_id": airport_id,
        "city_market_id": market_id,
        "time_zone": zone,
        "valid_from": since,
    }


def make_correction(record, change_kind="upsert", day=1):
    return record | {"issued_at": datetime(2023, 6, day), "change_kind": change_kind}


def make_delivery(*records):
    return [HEADER, *map(csv_line, records)]


def test_bronze_overview_counts_top_ten_origins_labels_and_holidays(run):
    inbound = [make_flight(origin=f"A{letter}A", dest="JFK") for letter in "ABCDEFGHIJ"]
    outbound = [
        make_flight(day_of_month=2, arr_delay_new=15),
        make_flight(day_of_month=16, arr_delay_new=14.9),
    ]
    result = run(
        "bronze_overview", flights=[*inbound, *outbound, make_flight(origin="OUT")]
    )
    origin_rows = [
        ("origin", rank, f"A{letter}A", 1)
        for rank, letter in enumerate("ABCDEFGHI", start=2)
    ]
    label_and_holiday_rows = [
        ("label", 1, "0", 11),
        ("label", 2, "1", 1),
        ("holiday", 1, "2023-01-02", 1),
        ("holiday", 2, "2023-01-16", 1),
    ]
    assert_same_rows(
        result.collect(),
        [("origin", 1, "JFK", 2), *origin_rows, *label_and_holiday_rows],
    )


def test_correction_impact_counts_updates_inserts_deletes_and_no_ops(run):
    duplicated, deleted, rerouted = (
        make_flight(op_carrier_fl_num=number, arr_delay_new=15) for number in (1, 2, 3)
    )
    corrections = [
        make_correction(duplicated, "delete"),
        make_correction(duplicated | {"arr_delay_new": 14.9}, day=2),
        make_correction(deleted, "delete"),
        make_correction(rerouted | {"origin": "BBB"}),
        make_correction(make_flight(month=2, arr_delay_new=15)),
        make_correction(make_flight(month=2, op_carrier_fl_num=9), "delete"),
    ]
    existing_flights = [
        duplicated,
        duplicated,
        deleted,
        rerouted | {"origin": "BBB", "dest": "JFK"},
    ]
    result = run(
        "correction_impact", flights=existing_flights, flight_corrections=corrections
    )
    assert_same_rows(
        result.collect(),
        [("2023-01", 1, 0, 2, 0, -3, -4), ("2023-02", 0, 1, 0, 1, 1, 1)],
    )


def test_holiday_coverage_reports_present_missing_and_out_of_range_dates(run):
    flights = [
        make_flight(day_of_month=2),
        make_flight(day_of_month=2),
        make_flight(day_of_month=16, origin="OUT"),
        make_flight(),
    ]
    coverage = {
        day: rest
        for day, _, *rest in run("holiday_coverage", flights=flights).collect()
    }
    assert len(coverage) == 35 and coverage[date(2023, 1, 2)] == [2, "present"]
    assert (
        coverage[date(2023, 1, 1)]
        == coverage[date(2023, 1, 16)]
        == coverage[date(2024, 12, 25)]
        == [0, "missing"]
    )
    assert coverage[date(2025, 1, 1)] == [0, "outside"]


def test_reported_delays_are_checked_against_scheduled_and_actual_times(run):
    matching = {
        "exact": (800, 830, 30),
        "near": (800, 830, 30.9),
        "midnight": (2350, 10, 20),
        "early": (800, 501, 0),
    }
    matching |= {"a day on": (800, 830, 1470)}
    mismatched = {
        "off": (800, 830, 31),
        "too early": (800, 500, 0),
        "negative": (800, 755, -5),
    }
    flights = [
        make_flight(
            op_unique_carrier=name,
            crs_dep_time=scheduled,
            dep_time=actual,
            dep_delay_new=delay,
        )
        for name, (scheduled, actual, delay) in (
            matching | mismatched | {"no clock": (800, 875, 0)}
        ).items()
    ]
    expected = [(name, "departure", 1, 0, None) for name in matching]
    expected += [
        (name, "departure", 1, 1, record_id)
        for record_id, name in enumerate(mismatched, start=6)
    ]
    assert_same_rows(run("reported_delay_audit", flights=flights).collect(), expected)


def test_wide_to_bronze_recomputes_date_and_weekday_and_preserves_source_values(run):
    record = {
        "year": 2023,
        "month": 11,
        "dayofmonth": 11,
        "flightdate": "19990101",
        "dayofweek": 3,
        "origin": "AAA",
    }
    record |= {
        "dest": "EWR",
        "crsdeptime": 700,
        "crsarrtime": 900,
        "arrdelayminutes": 15,
        "arrdelay": 3,
        "tail_number": "T",
    }
    result = run("wide_to_bronze", wide_records=[record, record | {"dest": "ewr"}])
    assert result.select(
        "TAIL_NUM", "ARR_DELAY_NEW", *result.columns[-9:]
    ).collect() == [
        ("T", 15, "19990101", 3, date(2023, 11, 11), "2023-11", 900, 1, 7, 1, 1)
    ]


def test_market_scope_requires_multiple_current_airports(run):
    airports = [
        make_airport(1, 10),
        make_airport(2, 10),
        make_airport(3, 20),
        make_airport(4, 30),
        make_airport(5, 30),
    ]
    airports.append(make_airport(4, 20, since=date(2030, 1, 1)))
    flights = [
        make_flight(origin_airport_id=origin_id, dest_airport_id=dest_id)
        for origin_id, dest_id in ((1, 2), (1, 4), (5, 3), (5, None))
    ]
    result = run("market_scope_build", flights=flights, airports=airports).drop(
        "FlightDate", "is_delayed_15"
    )
    expected = [
        (10, 1, "within", 800),
        (10, 2, "out", 800),
        (20, 2, "in", 1100),
        (20, 3, "in", 1100),
    ]
    assert_same_rows(result.collect(), expected)


def test_header_drift_reports_reordered_missing_and_extra_columns(run):
    headers = {
        "quoted": [f'"{name}"' for name in RAW_COLUMNS],
        "swapped": ["MONTH", "YEAR", *RAW_COLUMNS[2:]],
        "extra": ["b", *RAW_COLUMNS[:-1], "A"],
        "lower": ["year", *RAW_COLUMNS[2:]],
    }
    result = run(
        "header_drift",
        **make_archive_tables(
            {
                ("train", file_name): [",".join(columns)]
                for file_name, columns in headers.items()
            }
        ),
    )
    assert_same_rows(
        result.drop("folder").collect(),
        [
            ("quoted", 31, "", "", "", False, "PASS"),
            ("swapped", 31, "", "", "", True, "WARNING"),
            ("extra", 32, "", "LATE_AIRCRAFT_DELAY", "A,b", False, "WARNING"),
            ("lower", 30, "MONTH,YEAR", "", "year", False, "FAIL"),
        ],
    )


def test_single_value_widens_inferred_type_and_empty_column_does_not_drift(run):
    files = {
        ("x", "1"): ["A,B,C", "+1,1,7", "A,B,C", '"08",5.,8,surplus'],
        ("x", "2"): ["A,B,C", "2,3", "3, 4,", " "],
    }
    assert_same_rows(
        run("column_type_drift", **make_archive_tables(files)).drop("folder").collect(),
        [
            ("1", "A", 2, "integer", False),
            ("1", "B", 2, "decimal", True),
            ("1", "C", 2, "integer", False),
            ("2", "A", 2, "integer", False),
            ("2", "B", 2, "text", True),
            ("2", "C", 0, "empty", False),
        ],
    )


def test_malformed_line_is_quarantined_with_first_matching_reason(run):
    header = "DISTANCE,ORIGIN,MONTH"
    valid_lines = ['5.,"a,b",13', ",,2147483647", "  "]
    malformed_lines = {
        header: ("repeated_header", None),
        "x,JFK": ("too_few_fields", None),
        "1,JFK,1,": ("too_many_fields", None),
        "1e3,JFK,x": ("bad_number", "DISTANCE"),
        "1,JFK,1.0": ("bad_number", "MONTH"),
        ",,2147483648": ("bad_number", "MONTH"),
    }
    result = run(
        "malformed_line_quarantine",
        **make_archive_tables({("x", "1"): [header, *valid_lines, *malformed_lines]}),
    )
    assert {
        row.line_text: (row.reason, row.column_name) for row in result.collect()
    } == malformed_lines


def test_resent_file_diff_compares_parsed_values_and_duplicate_counts(run):
    files = {
        ("train", "a"): [
            "ORIGIN,CRS_DEP_TIME",
            "JFK,0800",
            "JFK,0800",
            "JFK,0800",
            "OUT,N/A",
            "LGA,1",
        ],
        ("resend", "a"): [
            "CRS_DEP_TIME,ORIGIN,NOTE",
            '800,"JFK",x',
            ",OUT",
            "1,LGA",
            "1,LGA",
            "1,lga",
            "2,LGA",
        ],
        ("resend", "b"): ["ORIGIN", "JFK"],
        ("train", "c"): ["ORIGIN", "JFK"],
    }
    result = run("resent_file_diff", **make_archive_tables(files))
    assert_same_rows(result.collect(), [("a", True, 3, 3, 2), ("b", False, 0, 1, 0)])


def test_local_schedules_convert_to_utc_across_time_zones_and_dst(run):
    airports = [
        make_airport(1, zone="America/New_York"),
        make_airport(4, zone="America/Los_Angeles"),
    ]
    schedules = [
        (1, 10, 2400, 60.9),
        (3, 12, 230, 1440),
        (11, 5, 130, 1),
        (1, 10, 800, 1441),
        (1, 10, 860, 60),
    ]
    flights = [
        make_flight(
            month=month,
            day_of_month=day,
            crs_dep_time=dep_time,
            crs_elapsed_time=elapsed,
        )
        for month, day, dep_time, elapsed in schedules
    ]
    assert sorted(
        run("utc_flight_times", flights=flights, airports=airports).collect()
    ) == [
        (
            1,
            datetime(2023, 1, 11, 5),
            datetime(2023, 1, 11, 6),
            datetime(2023, 1, 10, 22),
            0,
        ),
        (
            2,
            datetime(2023, 3, 12, 7, 30),
            datetime(2023, 3, 13, 7, 30),
            datetime(2023, 3, 13, 0, 30),
            1,
        ),
        (
            3,
            datetime(2023, 11, 5, 5, 30),
            datetime(2023, 11, 5, 5, 31),
            datetime(2023, 11, 4, 22, 31),
            -1,
        ),
        (4, datetime(2023, 1, 10, 13), None, None, None),
        (5, None, None, None, None),
    ]


def test_bronze_reconcile_reports_resent_and_new_files(run):
    files = {
        ("train", JANUARY): make_delivery(make_flight(), make_flight(origin="OUT")),
        ("train", FEBRUARY): make_delivery(make_flight(month=2)),
        ("train", MARCH): make_delivery(make_flight(month=3)),
        ("resend", JANUARY): make_delivery(make_flight()),
        ("resend", FEBRUARY): make_delivery(make_flight(month=2, arr_delay_new=1)),
        ("resend", MARCH): make_delivery(),
        ("oot", NEW_YEAR): make_delivery(
            make_flight(year=2025), make_flight(year=2025)
        ),
    }
    assert_same_rows(
        run("bronze_reconcile", **make_archive_tables(files)).collect(),
        [
            (JANUARY, 1, 1, "match"),
            (FEBRUARY, 1, 1, "differs"),
            (MARCH, 0, 1, "not_delivered"),
            (NEW_YEAR, 2, 0, "not_loaded"),
        ],
    )


def test_snapshot_row_audit_detects_differences_when_row_counts_match(run):
    duplicated, missing, modified = (
        make_flight(op_carrier_fl_num=number) for number in (1, 2, 3)
    )
    snapshot_rows = [duplicated, duplicated, modified | {"taxi_in": 0}]
    result = run(
        "snapshot_row_audit",
        bronze_snapshot=snapshot_rows,
        **make_archive_tables(
            {("train", JANUARY): make_delivery(duplicated, missing, modified)}
        ),
    )
    assert result.collect() == [(JANUARY, 3, 3, 2, 2, "differs")]


def test_wide_drop_build_preserves_unmapped_fields_verbatim(run):
    lines = [
        "FlightDate,year,Month,DAYOFMONTH,Dest,A note,",
        '19990101,2023,1,2,JFK," x=0800 ",nameless,surplus',
        ",,,,LGA",
    ]
    result = run(
        "wide_drop_build",
        **make_archive_tables({("any", "name"): [*lines, ",,,,OUT"]}, "wide_drop"),
    )
    assert_same_rows(
        result.select("DEST", "FlightDate", "other_fields").collect(),
        [
            ("JFK", date(2023, 1, 2), ["A note= x=0800 ", "FlightDate=19990101"]),
            ("LGA", None, []),
        ],
    )


def test_silver_keeps_latest_version_or_quarantines_it_if_invalid(spark, tmp_path):
    restated, quarantined, corrected = (
        make_flight(op_carrier_fl_num=number, crs_elapsed_time=60)
        for number in (1, 2, 3)
    )
    flights = [
        restated,
        restated | {"arr_delay_new": 15, "nas_delay": 15},
        quarantined,
        quarantined | {"dest": "JFK"},
    ]
    flights += [corrected | {"crs_dep_time": 1275}, make_flight(op_carrier_fl_num=None)]
    tables = write_tables(
        tmp_path,
        flights=flights,
        flight_corrections=[
            make_correction(
                corrected | {"cancelled": 1, "diverted": 1, "arr_delay_new": None}
            )
        ],
        airports=[
            make_airport(1, 10, "America/New_York"),
            make_airport(4, 40, since=date(2023, 1, 11)),
        ],
        carriers=[{"carrier_code": "X1", "carrier_name": "Example Air"}],
    )
    silver_df = silver_build(spark, tables, output=str(tmp_path / "silver"))
    expected_enrichment = (
        "Example Air",
        10,
        None,
        datetime(2023, 1, 10, 13),
        datetime(2023, 1, 10, 14),
    )
    rows = silver_df.select(
        "record_id", "correction_id", *silver_df.columns[-6:]
    ).collect()
    assert_same_rows(
        rows,
        [
            (2, None, "delayed", *expected_enrichment),
            (None, 1, "cancelled", *expected_enrichment),
        ],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "silver" / "quarantine")).select(
        "record_id", "reasons"
    )
    assert sorted(quarantine_df.collect()) == [
        (4, ["same_airport"]),
        (6, ["no_flight_key"]),
    ]


def test_gold_uses_28_day_delay_and_3_hour_weather_lookback_windows(run):
    daily_delays = [(1, 15), (2, 15), (29, 0), (30, 15)]
    flights = [
        make_flight(
            day_of_month=day, arr_delay_new=delay, crs_dep_time=100, tail_num=None
        )
        for day, delay in daily_delays
    ]
    observation_times = [(29, 21, 59, 59, 999_999), (29, 22), (30, 1), (30, 1, 0, 0, 1)]
    readings = [
        {
            "reading_id": i,
            "airport_code": "JFK",
            "observed_at": datetime(2023, 1, *time_parts),
            "temp_f": 10 * i,
            "wind_kt": i,
        }
        for i, time_parts in enumerate(observation_times)
    ]
    gold_df = run(
        "gold_build", flights=flights, weather_readings=[*readings, readings[1]]
    )
    columns = (
        "record_id",
        "route_delay_share",
        "aircraft_delay_share",
        "readings",
        "mean_temp_f",
        "max_wind_kt",
    )
    assert sorted(gold_df.select(*columns).collect()) == [
        (1, None, None, 0, None, None),
        (2, 1, None, 0, None, None),
        (3, 1, None, 0, None, None),
        (4, 0.5, None, 2, 15, 2),
    ]


def test_hourly_weather_fills_gaps_and_counts_hours_since_last_reading(run):
    first_reading = {
        "reading_id": 1,
        "airport_code": "LGA",
        "observed_at": datetime(2023, 1, 1, 1),
        "conditions": ["snow", None],
    }
    second_reading = first_reading | {
        "reading_id": 2,
        "observed_at": datetime(2023, 1, 1, 1, 59, 59),
        "conditions": ["snow", "fog"],
    }
    hourly_df = run(
        "weather_bronze_build",
        weather_readings=[
            first_reading,
            first_reading,
            second_reading,
            {"reading_id": 3, "airport_code": "LGA"},
        ],
    )
    assert hourly_df.count() == 3 * 731 * 24
    lga_df = (
        hourly_df.where("airport_code = 'LGA'")
        .orderBy("hour_start")
        .select("readings", "conditions", "silent_hours")
    )
    assert lga_df.take(4) == [
        (0, [], None),
        (2, ["fog", "snow"], 0),
        (0, [], 1),
        (0, [], 2),
    ]
