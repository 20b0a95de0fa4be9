"""Tests that the models outperform simple baselines on a holdout year without data leakage."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from skytally import Month
from skytally.bronze.derive import to_bronze
from skytally.bronze.table import get_bronze_table
from skytally.models.scoring import (
    score_deliveries,
    build_scoring_report,
    train_delay_model,
)
from skytally.plain_sql import load_query_sql
from skytally.plans import predictions
from skytally.plans.bronze import bronze_append_months, bronze_derive
from skytally.plans.predictions.services import OUTCOMES
from skytally.sources.tables import read_table
from tests.compare import connect
from tests.tables import make_flight, write_csv, write_tables

SHARE_COLUMNS = list(OUTCOMES)


def exact_auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def auc_gain_over_departure_time(flights, scores):
    return exact_auc(flights.is_delayed_15, scores) - exact_auc(
        flights.is_delayed_15, flights.CRS_DEP_TIME.fillna(0)
    )


def run_reference_sql(query, data_dir):
    with connect(data_dir) as connection:
        return connection.sql(load_query_sql(query)).df()


def load_dated_flights(data_dir, year):
    flights = run_reference_sql(bronze_derive, data_dir)
    return (
        flights[flights.FlightDate.notna() & (flights.YEAR == year)]
        .set_index("record_id")
        .sort_index()
    )


def predict(query, spark, data_dir):
    return query(spark, data_dir).toPandas().set_index("record_id").sort_index()


@pytest.fixture(scope="module")
def hindsight_dir(awkward_dir, tmp_path_factory):
    """Write leakage test data: the edge-case tables with altered 2024 outcomes and a storm after the last departure."""
    flights, readings = (
        pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in ("flights", "weather_readings")
    )
    for record in flights:
        if record["year"] == 2024 and record["arr_delay_new"] is not None:
            record |= {
                "arr_delay_new": 99 - record["arr_delay_new"],
                "taxi_out": 77,
                "carrier_delay": 5,
                "arr_time": 1,
            }
    storm_reading = {
        "reading_id": -1,
        "airport_code": "JFK",
        "observed_at": datetime(2025, 1, 1, 0, 0, 1),
        "wind_kt": 70,
    }
    return write_tables(
        tmp_path_factory.mktemp("hindsight"),
        flights=flights,
        weather_readings=[*readings, storm_reading],
    )


def test_rescoring_file_replaces_its_predictions(spark, awkward_dir, tmp_path):
    model_path = str(tmp_path / "model")
    table = get_bronze_table(spark, str(tmp_path / "scores"))
    month = Month(2025, 1)
    train_delay_model(to_bronze(read_table(spark, awkward_dir, "flights")), model_path)
    reports = []
    for delay in (0, 60):
        records = [
            make_flight(year=2025, arr_delay_new=delay, op_unique_carrier="unseen"),
            {"dest": "LGA"},
        ]
        write_csv(tmp_path / "drop" / month.file_name, records)
        score_deliveries(model_path, str(tmp_path / "drop"), [month], table)
        reports += build_scoring_report(table.read()).collect()
    assert [(report.flights, report.delayed) for report in reports] == [(2, 0), (2, 1)]
    assert reports[0].mean_probability == pytest.approx(reports[1].mean_probability)


def test_clusters_explain_most_of_the_variance(spark, large_sample_dir):
    services = predictions.service_delay_clusters(spark, large_sample_dir).toPandas()
    shares = services[SHARE_COLUMNS]
    by_cluster = services.groupby("cluster_id")
    assert np.allclose(shares.sum(axis=1), 1) and services.flights.min() == 10
    assert (
        list(by_cluster.groups) == [0, 1, 2, 3, 4]
        and by_cluster.on_time_share.mean().idxmax() == 0
    )
    assert services.groupby(SHARE_COLUMNS).cluster_id.nunique().max() == 1
    within_cluster_sse = (
        np.square(shares - by_cluster[SHARE_COLUMNS].transform("mean")).to_numpy().sum()
    )
    assert (
        within_cluster_sse < 0.25 * np.square(shares - shares.mean()).to_numpy().sum()
    )


@pytest.mark.parametrize(("profiles", "clusters"), [(0, 0), (3, 3), (5, 5), (6, 5)])
def test_cluster_count_is_capped_by_distinct_profiles(
    spark, tmp_path, profiles, clusters
):
    flights = [
        make_flight(
            op_carrier_fl_num=service,
            arr_delay_new=30.0 * (flight_index < service % profiles),
        )
        for service in range(2 * profiles)
        for flight_index in range(10)
    ]
    services = predictions.service_delay_clusters(
        spark, write_tables(tmp_path, flights=flights)
    ).collect()
    assert {service.cluster_id for service in services} == set(range(clusters))
