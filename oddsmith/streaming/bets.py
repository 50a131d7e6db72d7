"""Streaming jobs that detect value bets in scraped quotes and settle them as results arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from oddsmith.functions.odds import payout, settled_profit
from oddsmith.operators.asof import asof_join
from oddsmith.operators.lookups import distinct_keys, join_lookup
from oddsmith.operators.quotes import usable_quotes
from oddsmith.operators.valuation import value_bets
from oddsmith.plans.forecasts import calibration_apply
from oddsmith.schemas import SIDE_KEY
from oddsmith.sources.game_store import GameStore
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.tables import (
    extract_table_rows,
    read_table,
    stream_table,
    stream_tables,
)
from oddsmith.streaming.runner import run_stream
from oddsmith.workspace import materialize, resolve_output_folder

_BET = ("quote_id", *SIDE_KEY, "bookmaker", "quoted_at", "odds", "avg_profit")

# Ids aren't time-ordered, so partition bets by periods of about three months. New bets land in the latest partition.
_BY_TIME = "shiftright(unix_seconds(quoted_at), 23)"


def stream_value_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append to ``value_alerts``, exactly once, each quote with positive expected profit under its as-of forecast."""
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/value_alerts",
        ["quoted_at", "quote_id"],
        _BY_TIME,
    )
    forecasts = _materialize_forecasts(spark, data_dir, table.path)
    output_cols = (
        "quote_id",
        "forecast_id",
        *SIDE_KEY,
        "bookmaker",
        "quoted_at",
        "odds",
        "prob",
        "avg_profit",
        "profit_std",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(_value_alerts(batch_df, forecasts).select(*output_cols), batch_id)

    return run_stream(
        usable_quotes(stream_table(spark, data_dir, "odds_quotes")),
        table,
        process_batch,
        every,
    )


def stream_bet_settlement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``bet_ledger``: one bet per value alert, settled by the team's latest record for that game.

    A bet is 'won' on 'W', 'lost' on 'L' and otherwise 'open', so a correction can reverse or reopen it.
    ``update_id`` identifies the update that settled it, and is null if the result came from the stored game log.
    The output is the same whether a quote or its result arrives first.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/bet_ledger"
    ledger = KeyedTable(
        spark, path, ["quoted_at", "game_id", "quote_id"], _BY_TIME, order=["game_id"]
    )
    results = GameStore(spark, f"{path}/results")
    forecasts = _materialize_forecasts(spark, data_dir, path)
    if not results.exists():
        results.create(read_table(spark, data_dir, "game_log"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates = materialize(extract_table_rows(batch_df, "game_updates"))
        results.apply(results.changes(updates))

        bets = _value_alerts(
            usable_quotes(extract_table_rows(batch_df, "odds_quotes")), forecasts
        ).select(*_BET)
        if ledger.exists():
            bets = bets.union(
                ledger.find(distinct_keys(updates, SIDE_KEY)).select(*_BET)
            ).dropDuplicates(["quote_id"])
        bets = materialize(bets)
        outcomes = results.find(distinct_keys(bets, SIDE_KEY)).select(
            *SIDE_KEY, "update_id", "wl"
        )
        has_won = expr("case wl when 'W' then true when 'L' then false end")
        ledger.upsert(
            join_lookup(bets, outcomes, SIDE_KEY).select(
                *_BET,
                "update_id",
                when(has_won, "won")
                .when(~has_won, "lost")
                .otherwise("open")
                .alias("status"),
                settled_profit(payout(col("odds")), has_won).alias("profit"),
            )
        )

    return run_stream(
        stream_tables(spark, data_dir, ["odds_quotes", "game_updates"]),
        ledger,
        process_batch,
        every,
    )


def _materialize_forecasts(spark: SparkSession, data_dir: str, path: str) -> KeyedTable:
    """Calibrate the forecasts once at startup, and store them sorted by ``game_id`` for per-batch lookups."""
    table = KeyedTable(spark, f"{path}/forecasts", SIDE_KEY, order=["game_id"])
    calibrated = calibration_apply(spark, data_dir)
    table.overwrite(
        calibrated.selectExpr(
            *SIDE_KEY, "issued_at", "forecast_id", "calibrated as prob"
        )
    )
    return table


def _value_alerts(quotes: DataFrame, forecasts: KeyedTable) -> DataFrame:
    quotes = materialize(quotes)
    matching_forecasts = forecasts.find(distinct_keys(quotes, SIDE_KEY))
    joined = asof_join(
        quotes,
        matching_forecasts,
        SIDE_KEY,
        col("quoted_at"),
        ["issued_at", "forecast_id"],
    )
    return value_bets(joined).filter("avg_profit > 0")
