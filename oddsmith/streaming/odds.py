"""Streaming jobs over provider responses and scraped quotes. Ids are deduplicated using Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
    window,
)

from oddsmith.operators import names, prices
from oddsmith.operators.lookups import distinct_keys
from oddsmith.operators.quotes import usable_quotes
from oddsmith.plans.names import build_name_resolver
from oddsmith.schemas import SIDE_KEY
from oddsmith.sources import polls
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.tables import stream_table
from oddsmith.streaming.runner import upsert_stream, run_stream
from oddsmith.workspace import materialize, resolve_output_folder

_BOARD_VALUES = ("home_team", "away_team", "bookmaker", "home_odds", "away_odds")


def stream_latest_odds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preferred: str = prices.PREFERRED_BOOKMAKER,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``odds_board``: the latest odds for each game, and the number of polls that priced it.

    Failed and malformed polls leave the board unchanged and go to the dead-letter table ``odds_board/rejected_polls``.
    """
    board = KeyedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/odds_board", ["fixture_id"]
    )
    rejected = KeyedTable(spark, f"{board.path}/rejected_polls", ["poll_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(batch_df)
        rejected.upsert(polls.rejected_polls(parsed))
        games = prices.priced_games(polls.polled_games(parsed), preferred).filter(
            "fixture_id is not null"
        )
        latest_record = F.max(
            struct("fetched_at", "poll_id", "game_pos", *_BOARD_VALUES)
        ).alias("newest")
        updates = games.groupBy("fixture_id").agg(
            latest_record, count_distinct("poll_id").alias("n_polls")
        )
        if board.exists():
            existing = board.read(only=distinct_keys(games, board.key))
            # Counts are additive, so skip a batch that has already been applied to avoid double-counting.
            if not existing.filter(col("batch") == batch_id).isEmpty():
                return
            merge_aggs = F.max("newest").alias("newest"), F.sum("n_polls").alias(
                "n_polls"
            )
            updates = (
                updates.union(existing.drop("batch"))
                .groupBy("fixture_id")
                .agg(*merge_aggs)
            )
        board.upsert(updates.withColumn("batch", lit(batch_id)))

    stream = polls.parse_polls(stream_table(spark, data_dir, "odds_polls"))
    output_cols = (
        f"newest.{name}" for name in ("poll_id", "fetched_at", *_BOARD_VALUES)
    )
    return run_stream(stream, board, process_batch, every).select(
        "fixture_id", *output_cols, "n_polls"
    )


def stream_unmapped_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``open_names``: polled names that match no alias or team, with counts and first/last seen times."""
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/open_names",
        ["raw_name"],
        "pmod(hash(raw_name), 4)",
    )
    resolver = build_name_resolver(spark, data_dir)
    games = polls.polled_games(
        polls.parse_polls(stream_table(spark, data_dir, "odds_polls"))
    )
    name_stats = (
        names.unpivot_team_names(games, "fetched_at")
        .groupBy("raw_name")
        .agg(
            count("*").alias("n_mentions"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            resolver.exact(batch_df)
            .filter(col("tier") == names.UNRESOLVED_TIER)
            .select(batch_df.columns)
        )

    return run_stream(name_stats, table, process_batch, every)


def stream_line_moves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``line_moves``: the open, close, min and max payout per game and team in six-hour tumbling windows."""
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/line_moves",
        [*SIDE_KEY, "window_start"],
    )
    sort_key = struct("quoted_at", "quote_id")
    window_stats = (
        usable_quotes(stream_table(spark, data_dir, "odds_quotes"))
        .groupBy(
            *SIDE_KEY, window("quoted_at", "6 hours")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("n_quotes"),
            min_by("payout", sort_key).alias("open_payout"),
            max_by("payout", sort_key).alias("close_payout"),
            F.min("payout").alias("min_payout"),
            F.max("payout").alias("max_payout"),
        )
    )
    return upsert_stream(window_stats, table, every)
