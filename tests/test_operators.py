"""Tests for the generic operators against brute force, on random data with about half the rows on one hot key."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.operators.components import component_roots
from skytally.operators.neighbours import with_previous_value
from skytally.operators.ordering import SLICE, range_partition, with_global_row_number
from skytally.operators.pagerank import pagerank
from skytally.operators.pair_counts import count_pairs
from skytally.operators.paths import find_shortest_paths
from skytally.operators.percentiles import exact_percentiles
from skytally.plans.network import airport_importance
from skytally.session import sql_settings
from skytally.sources.tables import create_small_df
from tests.compare import assert_same_rows, fetch_sql_rows

KEYS = "hhhhabcd"


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as large ones do."""
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def stationary_distribution(edges, damping):
    """Compute the random walk's stationary distribution from the dense transition matrix."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return list(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0].tolist()))


def test_global_row_numbers_follow_sort_order(spark, dice):
    rows = [
        (dice.choice((None, 5, 5, dice.randrange(20))), row_id) for row_id in range(500)
    ]
    numbered_df = with_global_row_number(
        create_small_df(spark, rows, "value int, id int"), ["value", "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    assert_same_rows(
        numbered_df.collect(),
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_range_partition_splits_hot_key(spark):
    skewed_df = spark.range(8000).selectExpr("if(id % 2 = 0, 0, id) AS key", "id")
    assert (
        max(
            size
            for _, size in range_partition(skewed_df, ["key", "id"])
            .groupBy(SLICE)
            .count()
            .collect()
        )
        < 2000
    )


def test_percentiles_are_exact(spark, dice):
    rows = [
        (dice.choice(KEYS), dice.choice((None, 0.0, dice.uniform(-5, 99))))
        for _ in range(900)
    ] + [("one", 3.0)]
    quantiles = {"low": 0.0, "p50": 0.5, "p99": 0.99}
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    expected = [
        (
            key,
            len(values),
            float(np.mean(values)),
            max(values),
            *np.quantile(values, list(quantiles.values())).tolist(),
        )
        for key, values in values_by_key.items()
    ]
    result_df = exact_percentiles(
        create_small_df(spark, rows, "key string, value double"),
        ["key"],
        "value",
        quantiles,
    )
    assert_same_rows(result_df.collect(), expected)


def test_previous_value_is_found_across_chunks(spark, dice):
    rows = [
        (dice.choice(KEYS), time, dice.choice((None, time)))
        for time in dice.sample(range(2000), 300)
    ]
    expected, previous_by_key = [], {}
    for key, time, value in sorted(rows, key=lambda row: row[1]):
        expected.append((key, time, value, previous_by_key.get(key)))
        previous_by_key[key] = value
    df = create_small_df(spark, rows, "key string, time int, value int")
    assert_same_rows(
        with_previous_value(
            df, ["key"], F.expr("time div 50"), ["time"], F.col("value")
        ).collect(),
        expected,
    )


def test_connected_components_handle_long_chains_and_stars(spark, dice):
    nodes = dice.sample(range(1000), 260)
    chain = nodes[:128]
    star = nodes[128:258]
    pair = nodes[258:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(pair),
        (-1, -1),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        component_roots(create_small_df(spark, edges, "a int, b int")).collect(),
        expected,
    )


def test_pagerank_matches_stationary_distribution_per_network(spark, dice):
    networks = {
        "small": [(1, 2, 1), (1, 2, 2), (2, 3, 1)],
        "large": [
            (
                dice.choice((0, dice.randrange(8))),
                dice.randrange(12),
                dice.randint(1, 5),
            )
            for _ in range(40)
        ],
    }
    edges = [(name, *edge) for name, network in networks.items() for edge in network]
    edges_df = create_small_df(
        spark, edges, "network string, source bigint, target bigint, weight bigint"
    )
    scores = pagerank(edges_df, damping=0.85, tolerance=1e-6).collect()
    expected = {
        (name, node): score
        for name in networks
        for node, score in stationary_distribution(networks[name], 0.85)
    }
    assert {(name, node): score for name, node, score in scores} == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_airport_importance_matches_stationary_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges_sql = """SELECT strftime(try(make_date(year, month, day_of_month)), '%Y-%m') AS label,
                     list((origin_airport_id, dest_airport_id, 1))
              FROM flights
              WHERE label IS NOT NULL AND origin_airport_id != dest_airport_id AND cancelled IS DISTINCT FROM 1
              GROUP BY label"""
    networks = fetch_sql_rows(edges_sql, data_dir)
    expected = [
        (month, *score)
        for month, edges in networks
        for score in stationary_distribution(edges, 0.85)
    ]
    assert_same_rows(airport_importance(spark, data_dir).collect(), expected)


def test_shortest_paths_prefer_lowest_cost_then_fewest_hops(spark):
    edges_df = create_small_df(
        spark,
        [(1, 2, 1), (2, 3, 1), (3, 4, 1), (3, 1, 0), (2, 4, 2)],
        "node int, next int, price int",
    )
    initial_paths_df = create_small_df(spark, [(1, 1), (4, 9)], "node int, cost int")

    def expand_frontier(frontier_df):
        return frontier_df.join(edges_df, "node").selectExpr(
            "next AS node", "cost + price AS cost"
        )

    assert_same_rows(
        find_shortest_paths(initial_paths_df, ["node"], expand_frontier).collect(),
        [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 3)],
    )


@pytest.mark.parametrize("width", [1, 7, 136])
def test_count_pairs_matches_brute_force(spark, dice, width):
    def make_random_rows():
        levels = (float("-inf"), float("inf"), *map(float, range(8)))
        return [
            (
                dice.choice(KEYS),
                dice.choice((48, dice.randrange(300))),
                dice.choice(levels),
            )
            for _ in range(400)
        ]

    probes = make_random_rows()
    points = make_random_rows()
    in_range_counts = Counter()
    qualifying_counts = Counter()
    for (key, start_slot, min_level), (point_key, slot, level) in itertools.product(
        probes, points
    ):
        if key == point_key and start_slot <= slot < start_slot + width:
            in_range_counts[key] += 1
            qualifying_counts[key] += level >= min_level
    input_dfs = (
        create_small_df(spark, rows, "key string, slot int, level double")
        for rows in (probes, points)
    )
    expected = [
        (key, in_range_counts[key], qualifying_counts[key]) for key in in_range_counts
    ]
    assert_same_rows(count_pairs(*input_dfs, ["key"], width).collect(), expected)
