import collections
import datetime
import os
from types import SimpleNamespace

import pytest

from oddsmith import cli, workspace
from oddsmith.jobs import all_jobs
from oddsmith.operators import lookups
from oddsmith.plans import betting, betting_sql
from tests.support import assert_same_rows, get_query_plan, rows_of, run_sql

# Jobs that output a fixed grid of ensemble members, bins, regularization strengths or features for any input.
FIXED_ROW_COUNTS = {
    "ensemble_weights": 4,
    "ensemble_ablation": 15,
    "reliability_bins": 100,
    "calibration_fit": 100,
    "calibration_report": 45,
    "logistic_path": 10,
    "coefficient_ranking": 49,
    "model_suite": 5,
}


def test_lookups_over_size_limit_are_not_broadcast(
    spark, small_dir, monkeypatch, request
):
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in get_query_plan(
        betting.fixture_features(spark, small_dir)
    )

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 100)
    result = betting.fixture_features(spark, small_dir)
    assert "Broadcast" not in get_query_plan(result)
    assert_same_rows(rows_of(result), run_sql(small_dir, betting_sql.FIXTURE_FEATURES))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(spark, monkeypatch, how):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.enabled": False,
        "shuffle.partitions": 30,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(9000).selectExpr(
        "id", "case id % 3 when 0 then 0 when 1 then null else id end as team"
    )
    teams_df = session.range(0, 9000, 2).selectExpr("id as team", "-id as value")

    result = lookups.join_materialized(skewed_df, teams_df, ["team"], how=how)
    joined_rows = rows_of(result.selectExpr("*", "spark_partition_id() as task"))

    assert (
        max(collections.Counter(row.pop("task") for row in joined_rows).values()) < 1000
    )
    assert_same_rows(joined_rows, rows_of(skewed_df.join(teams_df, "team", how)))


def test_output_defaults_to_unique_subfolder_of_shared_folder(spark):
    first, second = (workspace.resolve_output_folder(spark, None) for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_options_match_job_parameters():
    arguments = "daily_prediction_run tables --start-date 2020-01-02 --members logit,knn --reuse-log --season 2024"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.data_dir, options.start_date, options.season) == (
        "tables",
        datetime.date(2020, 1, 2),
        2024,
    )
    assert (options.members, options.reuse_log, options.out_dir) == (
        ["logit", "knn"],
        True,
        None,
    )


def test_cli_help_lists_all_jobs():
    assert set(all_jobs()) <= set(cli.build_parser().format_help().split())


def test_cli_saves_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["reliability_bins", small_dir, "--bins", "5", "--save", str(tmp_path / "bins")]
    )
    assert spark.read.parquet(str(tmp_path / "bins")).count() == 20
