"""Streaming job that monitors the accuracy of settled forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from oddsmith.functions.dates import utc_week
from oddsmith.plans.forecasts import unpivot_member_forecasts
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.tables import stream_table
from oddsmith.streaming.runner import upsert_stream
from oddsmith.workspace import resolve_output_folder


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``forecast_monitor``: each member's weekly accuracy, Brier score, and predicted vs. actual win rate."""
    path = f"{resolve_output_folder(spark, out_dir)}/forecast_monitor"
    table = KeyedTable(spark, path, ["member", "week_start"], "year(week_start)")
    forecasts = stream_table(spark, data_dir, "game_forecasts").withColumn(
        "week_start", utc_week("issued_at")
    )
    weekly_metrics = (
        unpivot_member_forecasts(forecasts, "week_start")
        .groupBy("member", "week_start")
        .agg(
            count("*").alias("n_rows"),
            expr("avg(int(int(probability > 0.5D) = label)) as accuracy"),
            avg("probability").alias("mean_probability"),
            avg("label").alias("win_rate"),
            expr("avg(pow(probability - label, 2)) as brier"),
        )
    )
    return upsert_stream(weekly_metrics, table, every)
