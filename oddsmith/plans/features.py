"""Jobs that compute season-to-date team features from the game log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oddsmith.functions.dates import utc_date
from oddsmith.operators import form
from oddsmith.operators.asof import asof_join
from oddsmith.operators.cleaning import (
    CURRENT_SEASON,
    clean_games,
    filter_regular_season,
    regular_season_id,
    with_flags,
)
from oddsmith.operators.corrections import apply_corrections, get_latest_updates
from oddsmith.operators.lookups import distinct_keys, filter_by_keys
from oddsmith.operators.matchups import join_opponents
from oddsmith.operators.training_sets import labelled_form
from oddsmith.schemas import FORM_FEATURES, MATCHUP_KEY, MEAN_FEATURES, SIDE_KEY
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.tables import read_table
from oddsmith.workspace import materialize, resolve_output_folder

_STREAKS = ("win_streak", "loss_streak")


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season-to-date features before each game.

    The 24 features are the means of the 20 statistics, the win rate, both streaks and the home win rate. The game
    itself is excluded to avoid target leakage; season openers have no prior games and produce no row.
    """
    return form.pregame_form(clean_games(read_table(spark, data_dir, "game_log")))


def pregame_spread_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-game features with the game's point margin as the ``spread`` label."""
    return labelled_form(clean_games(read_table(spark, data_dir, "game_log")))


def prior_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each statistic over a team's prior games in the season."""
    return pregame_features(spark, data_dir).select(
        *SIDE_KEY, "n_prior", *MEAN_FEATURES
    )


def prior_win_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win rate over its prior games in the season."""
    return pregame_features(spark, data_dir).select(*SIDE_KEY, "n_prior", "win_pct")


def prior_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win and loss streaks before each game; both are 0 at the start of a season."""
    return _pregame_record(spark, data_dir).select(*SIDE_KEY, *_STREAKS)


def prior_home_win_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win rate over its prior home games in the season, or 0 if there are none."""
    return _pregame_record(spark, data_dir).selectExpr(
        *SIDE_KEY, "coalesce(home_win_pct, 0D) as home_win_pct"
    )


def streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win and loss streaks before and after each game, for all season types.

    Unlike in the model features, a result other than 'W' or 'L' resets both streaks.
    """
    streaks_df = form.with_streaks(
        read_table(spark, data_dir, "game_log"), ["season_id", "team_id"]
    )
    prior_cols = (f"prior_{name}" for name in _STREAKS)
    return streaks_df.select(
        "season_id", "team_id", "game_id", "game_date", *_STREAKS, *prior_cols
    )


def generic_prior_features(
    spark: SparkSession,
    data_dir: str,
    group: Sequence[str] = ("season_id", "team_id"),
    order: Sequence[str] = form.GAME_ORDER,
    statistics: Sequence[str] = ("pts", "fg3_pct", "reb", "ast", "plus_minus"),
) -> DataFrame:
    """Compute averages of ``statistics`` over the prior games in each ``group``, for feature experimentation.

    All season types are included and nulls are not imputed, so a game appears only once every statistic has a prior
    non-null value. Ties in ``order`` are broken by game id and team id.
    """
    games = with_flags(read_table(spark, data_dir, "game_log"))
    return form.prior_means_without_imputation(
        games, group, order, statistics
    ).selectExpr(
        *dict.fromkeys([*group, "team_id", "game_id"]),
        "n_games as n_prior",
        *(f"{name}_avg" for name in statistics),
        "win_pct",
        *_STREAKS,
    )


def current_form(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Compute each team's 24 running features for one season, including the current row's game.

    Rows start at a team's first home game, because its home win rate is undefined until then.
    """
    return form.postgame_form(
        clean_games(read_table(spark, data_dir, "game_log"), season)
    )


def latest_form(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return the form of each team code as of its latest game in the season.

    Odds identify teams by code, so a renamed team appears under each of its codes, and teams that share a code
    produce a single row.
    """
    return form.latest_form_by_code(current_form(spark, data_dir, season))


def opponent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build matchups by joining each team's pre-game features and result to its opponent's features.

    Each game produces one row per team, and is dropped if either team has no prior game that season.
    """
    return join_opponents(pregame_features(spark, data_dir)).selectExpr(
        *MATCHUP_KEY,
        "season",
        "game_date",
        "home",
        "win",
        *FORM_FEATURES,
        *(f"opp_{name}" for name in FORM_FEATURES),
    )


def form_at_quote_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team's point-in-time form for each quote, using an as-of join.

    Uses the form after the team's last regular-season game before the quote's UTC date, or nulls if there is none.
    """
    games = clean_games(read_table(spark, data_dir, "game_log"))
    form_cols = ("season", "n_games", "pts_avg", "plus_minus_avg", "win_pct", *_STREAKS)
    form_history = form.running_form(
        games, before=False, statistics=("pts", "plus_minus")
    )
    quotes_with_form = asof_join(
        events=read_table(spark, data_dir, "odds_quotes")
        .select("quote_id", "team_id", "quoted_at")
        .distinct(),
        states=form_history.select("team_id", *form.GAME_ORDER, *form_cols),
        key=["team_id"],
        event_time=utc_date("quoted_at"),
        state_order=form.GAME_ORDER,
        strict=True,
    )
    return quotes_with_form.selectExpr(
        "quote_id", "team_id", "game_id as last_game_id", *form_cols
    )


def pregame_features_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``pregame_features`` table with newly fetched and corrected games.

    The first run writes features for the full game log. After that, only team seasons in which an update adds,
    changes or removes a game are recomputed. Updates are recorded in ``applied_updates`` last, so an interrupted
    run is redone on retry.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    game_log = read_table(spark, data_dir, "game_log")
    features = KeyedTable(
        spark, f"{out_dir}/pregame_features", form.TEAM_SEASON, "season", hot_keys=True
    )
    updates_table = KeyedTable(spark, f"{out_dir}/applied_updates", SIDE_KEY)
    applied_updates = updates_table.read() if updates_table.exists() else None
    base_log = (
        game_log
        if applied_updates is None
        else apply_corrections(game_log, applied_updates)
    )
    if not features.exists():
        features.overwrite(form.pregame_form(clean_games(base_log)))

    new_updates = materialize(
        get_latest_updates(read_table(spark, data_dir, "game_updates"), applied_updates)
    )
    replaced_rows = filter_by_keys(base_log, new_updates.select(*SIDE_KEY))
    old_and_new_keys = replaced_rows.select("season_id", "team_id").union(
        new_updates.select("season_id", "team_id")
    )
    affected_keys = distinct_keys(
        filter_regular_season(old_and_new_keys), form.TEAM_SEASON
    )
    season_ids = [
        regular_season_id(row.season)
        for row in affected_keys.select("season").distinct().collect()
    ]
    games = filter_by_keys(
        clean_games(
            apply_corrections(base_log, new_updates).filter(
                col("season_id").isin(season_ids)
            )
        ),
        affected_keys,
    )

    features.upsert(form.pregame_form(materialize(games)), clear=affected_keys)
    updates_table.upsert(new_updates)
    return features.read()


def _pregame_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win/loss record before each cleaned game, including season openers. A null result counts as a loss."""
    return form.running_form(
        clean_games(read_table(spark, data_dir, "game_log")), before=True, statistics=()
    )
