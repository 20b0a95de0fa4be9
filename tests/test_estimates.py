"""Tests that approximate aggregations match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from skytally.plans.estimates import (
    approx_busiest_routes,
    approx_delay_quantiles,
    approx_distinct_aircraft,
)
from tests.compare import fetch_sql_rows
from tests.tables import make_flight, write_tables


@pytest.fixture(scope="module")
def diverse_dir(tmp_path_factory):
    """Write flights whose route, aircraft and delay cardinalities far exceed sketch capacity.

    Includes routes just above and below the heavy-hitter threshold.
    """
    hot_destinations = ["AAA"] * 20_000 + ["BBB"] * 600 + ["CCC"] * 470
    destinations = [
        *hot_destinations,
        *(f"R{i}" for i in range(60_000 - len(hot_destinations))),
    ]
    flights = [
        make_flight(
            dest=destinations[n * 7919 % 60_000],
            tail_num=f"T-{n // 3}",
            arr_delay_new=n / 9,
            month=1 + n % 2,
        )
        for n in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("diverse"), flights=flights)


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "diverse_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_group_values_within_rank_error(spark, data_dir):
    delays = """SELECT if(origin IN ('JFK', 'LGA', 'EWR'), origin, dest) AS airport,
                       unnest([strftime(try(make_date(year, month, day_of_month)), '%Y-%m'), 'all']) AS label,
                       arr_delay_new AS delay
                FROM flights
                WHERE airport IN ('JFK', 'LGA', 'EWR') AND try(make_date(year, month, day_of_month)) IS NOT NULL"""
    groups = fetch_sql_rows(
        f"SELECT airport, label, list(delay) FROM ({delays}) WHERE delay NOTNULL GROUP BY ALL",
        data_dir,
    )
    delays_by_group = {
        (airport, label): sorted(values) for airport, label, values in groups
    }
    rows = approx_delay_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(delays_by_group)
    for row in rows:
        values = delays_by_group[row[:2]]
        assert row.arrivals == len(values) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.001) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.001) * len(values) - 1
            )


def test_approx_distinct_aircraft_per_period_is_within_tolerance(spark, data_dir):
    periods = """SELECT origin, tail_num, unnest([printf('%d-%02d', year, month), year::VARCHAR, 'all']) AS label
                 FROM flights
                 WHERE origin NOTNULL AND tail_num NOTNULL AND try(make_date(year, month, day_of_month)) NOTNULL"""
    counts_sql = f"SELECT origin, label, count(*), count(DISTINCT tail_num) FROM ({periods}) GROUP BY ALL"
    counts = fetch_sql_rows(counts_sql, data_dir)
    rows = sorted(approx_distinct_aircraft(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [exact[:3] for exact in sorted(counts)]
    assert [row.aircraft for row in rows] == pytest.approx(
        [exact[3] for exact in sorted(counts)], rel=0.03, abs=1
    )


def test_approx_busiest_routes_includes_heavy_hitters_and_excludes_infrequent_routes(
    spark, data_dir
):
    routes_sql = "SELECT (origin, dest), count(*) FROM flights WHERE origin NOTNULL AND dest NOTNULL GROUP BY origin, dest"
    exact_counts = dict(fetch_sql_rows(routes_sql, data_dir))
    total = sum(exact_counts.values())
    estimates = {
        (row.origin, row.dest): row
        for row in approx_busiest_routes(spark, data_dir).collect()
    }
    assert {
        route for route, count in exact_counts.items() if 100 * count >= total
    } <= set(estimates)
    for route, row in estimates.items():
        assert exact_counts[route] >= 0.008 * total and row.total_flights == total
        assert abs(row.flights - exact_counts[route]) <= 0.001 * total
