"""Idempotent, order-independent upserts of new games and late-arriving corrections into a game log."""

from pyspark.sql import DataFrame

from oddsmith.operators.lookups import broadcast_if_small
from oddsmith.operators.picks import latest_per_key
from oddsmith.schemas import GAME_LOG_COLUMNS, SIDE_KEY

VERSION_COLUMNS = ("fetched_at", "update_id")


def with_null_version(game_log: DataFrame) -> DataFrame:
    """Convert the stored log to the update schema, with a null version that any update supersedes."""
    return game_log.selectExpr(
        "bigint(null) as update_id", "timestamp(null) as fetched_at", *GAME_LOG_COLUMNS
    )


def get_latest_updates(
    updates: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Return the latest update per game and team, unless ``applied`` already has the same or a newer version."""
    latest = latest_per_key(updates, SIDE_KEY, VERSION_COLUMNS)
    if applied is None:
        return latest
    version = f"struct({', '.join(VERSION_COLUMNS)})"
    applied_versions = applied.filter("update_id is not null").selectExpr(
        *SIDE_KEY, f"{version} as applied"
    )
    joined = latest.join(applied_versions, list(SIDE_KEY), "left")
    return joined.filter(f"applied is null or applied < {version}").selectExpr(
        *updates.columns
    )


def apply_corrections(game_log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert whole rows into the log. ``corrections`` must be materialized and have at most one row per game and team."""
    unchanged = game_log.join(
        broadcast_if_small(corrections.select(*SIDE_KEY)), list(SIDE_KEY), "left_anti"
    )
    return unchanged.selectExpr(*GAME_LOG_COLUMNS).union(
        corrections.selectExpr(*GAME_LOG_COLUMNS)
    )
