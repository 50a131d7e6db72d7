"""Job that backfills missing games in the stored history from archive files."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from oddsmith.operators.cleaning import START_DATE, clean_games, filter_regular_season
from oddsmith.operators.form import TEAM_SEASON, pregame_form
from oddsmith.operators.lookups import distinct_keys, filter_by_keys
from oddsmith.operators.matchups import join_opponents
from oddsmith.plans.history import archived_games, game_log_since
from oddsmith.schemas import FORM_FEATURES, GAME_LOG_COLUMNS, SIDE_KEY
from oddsmith.sources.game_store import Changes, GameStore
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.landing import landing_folder
from oddsmith.workspace import run_concurrently, materialize, resolve_output_folder

# Rows backfilled from an archive have a fetch timestamp but no update id.
_IS_ADDED = "(fetched_at is not null and update_id is null)"


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
    start_date: datetime.date = START_DATE,
) -> DataFrame:
    """Backfill missing games from a directory of CSV files and return a report of the changes.

    Files are read from ``archive_dir``, by default ``landing/game_extracts``. The first run writes the game log of
    known teams to ``game_history`` and its features to ``history_features``. Existing games are never overwritten,
    and features are recomputed only for team seasons that gain a game. Invalid records go to ``quarantine``. Games
    are written last, so an interrupted run is redone on retry, and reloading the same files is idempotent.

    The report has one row per regular season and team: counts of existing and added games, counts of new and
    restated feature rows (those now based on more games), the largest restated feature change, and the matchup count.
    """
    out_dir, archive_dir = resolve_output_folder(
        spark, out_dir
    ), archive_dir or landing_folder(data_dir, "game_extracts")
    store = GameStore(spark, f"{out_dir}/game_history")
    features = KeyedTable(
        spark, f"{out_dir}/history_features", TEAM_SEASON, "season", hot_keys=True
    )

    def initialize_tables() -> None:
        if not store.exists():
            store.create(game_log_since(spark, data_dir, start_date))
        if not features.exists():
            initial_features = pregame_form(clean_games(store.read()), by_season=True)
            features.overwrite(
                initial_features.selectExpr(
                    "*", "false as is_new", "double(null) as shift"
                ),
                gathered=True,
            )

    def read_archive() -> DataFrame:
        games = archived_games(spark, data_dir, out_dir, start_date, archive_dir)
        return materialize(
            games.selectExpr(
                "bigint(null) as update_id", "fetched_at", *GAME_LOG_COLUMNS
            )
        )

    _, archive = run_concurrently(spark, [initialize_tables, read_archive])
    existing_games = store.find(archive.select(*SIDE_KEY))
    new_games = materialize(
        archive.join(existing_games, list(SIDE_KEY), "left_anti").select(
            archive.columns
        )
    )
    if not new_games.isEmpty():
        affected_keys = distinct_keys(filter_regular_season(new_games), TEAM_SEASON)
        stored_games = store.read(
            row.season for row in affected_keys.select("season").distinct().collect()
        )
        affected_games = materialize(
            filter_by_keys(
                filter_regular_season(stored_games.union(new_games)), affected_keys
            )
        )
        features.upsert(_recompute_features(affected_games), gathered=True)
        store.apply(Changes(new_games, new_games.limit(0)))
    return _build_backfill_report(store.read(), features.read())


def _recompute_features(game_log: DataFrame) -> DataFrame:
    """Recompute features for whole team seasons, adding ``is_new`` and, for restated rows, the largest ``shift``."""
    games = game_log.drop("season_type", "season")
    old_features = pregame_form(clean_games(games.filter(f"not {_IS_ADDED}")))
    new_features = pregame_form(clean_games(games))
    # A single shuffle both clusters rows by season and places each old row before its new version.
    versions = old_features.withColumn("version", lit(0)).union(
        new_features.withColumn("version", lit(1))
    )
    previous = f"lag(struct(n_prior, {', '.join(FORM_FEATURES)})) over (partition by season, team_id, game_id order by version)"
    paired = versions.repartitionByRange(*TEAM_SEASON, "game_id").selectExpr(
        "*", f"{previous} as old"
    )
    max_change = (
        f"greatest({', '.join(f'abs({name} - old.{name})' for name in FORM_FEATURES)})"
    )
    return paired.filter("version = 1").selectExpr(
        *new_features.columns,
        "old is null as is_new",
        f"if(n_prior <> old.n_prior, {max_change}, null) as shift",
    )


def _build_backfill_report(game_log: DataFrame, features: DataFrame) -> DataFrame:
    def agg_by_team_season(df: DataFrame, *aggregates: str) -> DataFrame:
        return df.groupBy(*TEAM_SEASON).agg(*map(expr, aggregates))

    sides = materialize(features.select(*TEAM_SEASON, "game_id", "is_new", "shift"))
    game_aggs = (
        f"count_if(not {_IS_ADDED}) as n_stored",
        f"count_if({_IS_ADDED}) as n_added",
    )
    change_aggs = (
        "count_if(is_new) as n_new",
        "count(shift) as n_restated",
        "max(shift) as max_shift",
    )
    return (
        agg_by_team_season(filter_regular_season(game_log), *game_aggs)
        .join(agg_by_team_season(sides, *change_aggs), list(TEAM_SEASON), "left")
        .join(
            agg_by_team_season(join_opponents(sides, ()), "count(*) as n_matchups"),
            list(TEAM_SEASON),
            "left",
        )
        .fillna(0, ["n_new", "n_restated", "n_matchups"])
    )
