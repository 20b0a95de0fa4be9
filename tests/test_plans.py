"""Tests for physical plans: scan pushdown, shuffles, and partial aggregation or splitting of hot keys."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skytally.catalog import QUERIES
from skytally.operators.totals import aggregate_for_skew_join
from skytally.plain_sql import load_query_sql
from skytally.plans import operations, punctuality, quality
from skytally.session import sql_settings
from skytally.sources.drop import LandingZone
from skytally.sources.workspace import ScratchFolder, get_checkpoint_dir
from tests.compare import assert_matches_sql
from tests.tables import make_flight, write_csv

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [*quality.__all__, *punctuality.__all__, *operations.__all__]
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert "Physical Plan" in plan and not any(
        operator in plan for operator in SLOW_OPERATORS
    )


def test_bronze_derive_avoids_shuffle_and_pushes_down_airport_filter(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["bronze_derive"](spark, sample_dir), "formatted")
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        "PushedFilters: [Or(In(origin, [EWR,JFK,LGA]),In(dest, [EWR,JFK,LGA]))]" in plan
    )


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["top_origins"](spark, sample_dir), "formatted")
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<origin:string,dest:string>"]


def test_files_with_different_headers_share_one_scan(spark, tmp_path, plan_of):
    write_csv(tmp_path / "a.csv", [make_flight()])
    write_csv(tmp_path / "b.csv", [make_flight()], ["DEST", "ORIGIN"])
    landing_zone = LandingZone(spark, str(tmp_path))
    plan = plan_of(landing_zone.records(landing_zone.files()))
    assert plan.count("FileScan csv") == 1 and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("name", "thinning"),
    [
        ("bronze_keep_latest", "partial_max_by"),
        ("worst_delays_per_route", "row_number(), 5, Partial"),
        ("knock_on_delay_chains", "row_number(), 1, Partial"),
        ("route_rolling_delays", "partial_count"),
    ],
)
def test_hot_keys_are_reduced_map_side_before_first_shuffle(
    spark, sample_dir, plan_of, name, thinning
):
    assert (
        thinning in plan_of(QUERIES[name](spark, sample_dir)).rpartition("Exchange")[2]
    )


def test_resent_file_diff_pushes_down_file_id_filter(spark, sample_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(file_id",
        plan_of(QUERIES["resent_file_diff"](spark, sample_dir), "formatted"),
    )


def test_bronze_validate_leaves_no_temporary_files(spark, sample_dir):
    scratch_root = Path(get_checkpoint_dir(spark), "skytally")
    paths_before = set(scratch_root.glob("*"))
    QUERIES["bronze_validate"](spark, sample_dir)
    assert set(scratch_root.glob("*")) == paths_before


def test_join_with_aggregate_uses_aqe_skew_join(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "id"
    )
    with sql_settings(spark, skew_join_conf):
        joined_df = df.join(
            aggregate_for_skew_join(df, ["key"], F.max("id").alias("last")), "key"
        ).where("id >= last")
        assert len(joined_df.collect()) == 25_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name", ["bronze_global_order", "aircraft_pools", "earliest_arrivals"]
)
def test_checkpointed_results_survive_executor_loss(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert_matches_sql(result_df, load_query_sql(QUERIES[name]), awkward_dir)


def test_jobs_restore_session_config_and_stop_streams(spark, sample_dir):
    conf_before = spark.conf.getAll
    QUERIES["bronze_build"](spark, sample_dir)
    QUERIES["stream_file_monitor"](spark, sample_dir)
    assert spark.conf.getAll == conf_before and not spark.streams.active


def test_scratch_folder_is_under_checkpoint_dir_and_removed_on_error(spark):
    with pytest.raises(ZeroDivisionError), ScratchFolder(spark, "test") as scratch_dir:
        assert Path(scratch_dir).is_dir() and scratch_dir.startswith(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise ZeroDivisionError
    assert not Path(scratch_dir).exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
