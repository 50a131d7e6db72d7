"""Streaming job that joins the two sides of each game.

A correction can affect any past game, so the latest version of each side is stored, and the games affected by a
micro-batch are rejoined from that store. This makes replaying a batch idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators.cleaning import with_flags, with_season
from oddsmith.operators.corrections import get_latest_updates
from oddsmith.operators.lookups import distinct_keys
from oddsmith.operators.matchups import join_opponents
from oddsmith.schemas import MATCHUP_KEY
from oddsmith.sources.game_store import GameStore
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.tables import stream_table
from oddsmith.streaming.runner import run_stream
from oddsmith.workspace import materialize, resolve_output_folder


def stream_game_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``game_pairs``: each side's latest record joined to its opponent's, however far apart they arrive.

    A game is ``settled`` once one side has won and the other has lost. The table is partitioned by season.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/game_pairs",
        ["season", "game_id"],
        "season",
    )
    store = GameStore(spark, f"{table.path}/games")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates = materialize(batch_df)
        if not store.exists():
            store.create(updates.limit(0))
        existing = materialize(store.find(distinct_keys(updates, ["game_id"])))
        sides = with_season(with_flags(get_latest_updates(updates.union(existing))))
        pairs = join_opponents(sides, ("update_id", "wl", "pts")).selectExpr(
            *MATCHUP_KEY,
            "update_id",
            "opp_update_id",
            "game_date",
            "home",
            "wl",
            "opp_wl",
            "pts",
            "opp_pts",
            "(wl = 'W' and opp_wl = 'L' or wl = 'L' and opp_wl = 'W') is true as settled",
            "season",
        )
        table.upsert(pairs, clear=with_season(existing))
        store.apply(store.changes(updates, existing))

    return run_stream(
        stream_table(spark, data_dir, "game_updates"), table, process_batch, every
    ).drop("season")
