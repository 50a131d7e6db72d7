"""Streaming jobs that incrementally update team form as results and corrections arrive.

Each micro-batch adds new games to a small per-team state and retracts superseded versions from it, so new games
don't require reading a team's history. The state records its batch id and the game store is written last,
which makes replaying a batch idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from oddsmith.operators import form_state
from oddsmith.operators.cleaning import (
    CURRENT_SEASON,
    clean_games,
    filter_regular_season,
)
from oddsmith.operators.corrections import apply_corrections
from oddsmith.operators.form import latest_form_by_code, postgame_form
from oddsmith.operators.lookups import distinct_keys, filter_by_keys
from oddsmith.sources.game_store import GameStore
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.tables import read_table, stream_table
from oddsmith.streaming.runner import run_stream
from oddsmith.workspace import materialize, resolve_output_folder

# Number of hash partitions for per-team tables. A batch that affects few teams can prune most of them.
TEAM_PARTITIONS = 16


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: int = CURRENT_SEASON,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``team_form``: each team's 24 features for one season, from the game log and all updates so far."""
    table = _team_partitioned_table(
        spark, f"{resolve_output_folder(spark, out_dir)}/team_form", "team_id"
    )

    def initialize(_: DataFrame, state: DataFrame) -> None:
        table.overwrite(form_state.form_from_state(state))

    def write_update(update: _BatchUpdate) -> None:
        table.upsert(form_state.form_from_state(update.after), clear=update.teams)

    return _run_team_state_stream(
        table, data_dir, season, initialize, write_update, every
    )


def stream_current_form(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: int = CURRENT_SEASON,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``current_form``, each team's features after every game of the season, and ``latest_form`` by code.

    New games add rows to ``current_form``. A correction or late-arriving game invalidates all subsequent rows, so
    that team's rows are recomputed from its games of the season.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = _team_partitioned_table(
        spark, f"{out_dir}/current_form", "team_id", "game_id"
    )
    snapshot = _team_partitioned_table(
        spark, f"{out_dir}/latest_form", "team_abbreviation"
    )

    def initialize(games: DataFrame, _: DataFrame) -> None:
        table.overwrite(postgame_form(games))
        snapshot.overwrite(latest_form_by_code(table.read()))

    def write_update(update: _BatchUpdate) -> None:
        rows = form_state.incremental_postgame_form(
            update.before, materialize(filter_by_keys(update.added, update.continued))
        )
        teams_to_rebuild = materialize(update.teams.subtract(update.continued))
        stale_rows = materialize(table.read(only=teams_to_rebuild))
        rows = materialize(
            rows
            if teams_to_rebuild.isEmpty()
            else rows.union(postgame_form(update.games_of(teams_to_rebuild)))
        )

        # A team code that loses rows may fall back to an older row, even another team's. Other codes only advance.
        stale_codes, affected_codes = (
            distinct_keys(df, snapshot.key)
            for df in (stale_rows, rows.union(stale_rows))
        )
        fallback_rows = table.read(
            partitions=[] if stale_codes.isEmpty() else None
        ).join(teams_to_rebuild, "team_id", "left_anti")
        valid_latest = snapshot.read(only=affected_codes).join(
            stale_codes, snapshot.key, "left_anti"
        )
        candidates = rows.unionByName(
            filter_by_keys(fallback_rows, stale_codes)
        ).unionByName(valid_latest, allowMissingColumns=True)
        snapshot.upsert(latest_form_by_code(candidates), clear=stale_codes)
        table.upsert(rows, clear=stale_rows)

    return _run_team_state_stream(
        table, data_dir, season, initialize, write_update, every
    )


def stream_latest_form(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: int = CURRENT_SEASON,
    every: str | None = None,
) -> DataFrame:
    """Run :func:`stream_current_form` and return the snapshot by team code that is used to score upcoming games."""
    out_dir = resolve_output_folder(spark, out_dir)
    stream_current_form(spark, data_dir, out_dir, season, every)
    return _team_partitioned_table(
        spark, f"{out_dir}/latest_form", "team_abbreviation"
    ).read()


@dataclass(frozen=True)
class _BatchUpdate:
    """A micro-batch's changes: the affected ``teams``, their state ``before`` and ``after``, and the games ``added``.

    ``continued`` holds the teams that only append later games. ``games_of`` reads the given teams' up-to-date games.
    """

    teams: DataFrame
    continued: DataFrame
    before: DataFrame
    after: DataFrame
    added: DataFrame
    games_of: Callable[[DataFrame], DataFrame]


def _team_partitioned_table(spark: SparkSession, path: str, *key: str) -> KeyedTable:
    return KeyedTable(spark, path, key, f"pmod(xxhash64({key[0]}), {TEAM_PARTITIONS})")


def _run_team_state_stream(
    table: KeyedTable,
    data_dir: str,
    season: int,
    start: Callable[[DataFrame, DataFrame], None],
    write_update: Callable[[_BatchUpdate], None],
    every: str | None,
) -> DataFrame:
    """Maintain per-team state for ``table``. ``start`` gets the initial games and state, ``write_update`` each update."""
    store = GameStore(table.spark, f"{table.path}/games")
    state_table = _team_partitioned_table(table.spark, f"{table.path}/state", "team_id")
    if not state_table.exists():
        store.create(
            filter_regular_season(read_table(table.spark, data_dir, "game_log"), season)
        )
        games = materialize(clean_games(store.read()))
        initial_state = materialize(form_state.build_team_state(games))
        start(games, initial_state)
        state_table.overwrite(initial_state.withColumn("batch", lit(-1).cast("long")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = store.changes(materialize(batch_df))

        def read_games(teams: DataFrame) -> DataFrame:
            return materialize(
                filter_by_keys(
                    clean_games(
                        apply_corrections(store.read([season]), changes.fresh), season
                    ),
                    teams,
                )
            )

        added, retracted = (clean_games(df, season) for df in changes)
        teams = distinct_keys(added.union(retracted), state_table.key)
        before = materialize(state_table.read(only=teams))
        if before.filter(col("batch") == batch_id).isEmpty():
            updated = materialize(
                form_state.update_team_state(before, added, retracted)
            )
            after = updated.filter("streak is not null").drop("is_continued")
            to_rebuild = updated.filter("streak is null")
            if not to_rebuild.isEmpty():
                after = materialize(
                    after.unionByName(
                        form_state.build_team_state(
                            read_games(to_rebuild.select("team_id"))
                        )
                    )
                )
            write_update(
                _BatchUpdate(
                    teams,
                    updated.filter("is_continued").select("team_id"),
                    before,
                    after,
                    added,
                    read_games,
                )
            )
            state_table.upsert(
                after.withColumn("batch", lit(batch_id).cast("long")), clear=teams
            )
        store.apply(changes)

    return run_stream(
        stream_table(table.spark, data_dir, "game_updates"), table, process_batch, every
    )
