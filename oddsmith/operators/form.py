"""Season-to-date team form features: running means, win rates and streaks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from oddsmith.functions.numbers import finite_or_default
from oddsmith.operators.cleaning import GAME_COLUMNS
from oddsmith.operators.lookups import join_materialized
from oddsmith.operators.picks import latest_per_key
from oddsmith.operators.running import with_running_measures, run_length, total
from oddsmith.schemas import FORM_FEATURES, SIDE_KEY, STATISTICS
from oddsmith.workspace import materialize

TEAM_SEASON = ("season", "team_id")

# Game ids are not chronological; they only break ties between games on the same date.
GAME_ORDER = ("game_date", "game_id")


def running_form(
    games: DataFrame,
    before: bool,
    partition_by: Sequence[str] = TEAM_SEASON,
    order_by: Sequence[str] = GAME_ORDER,
    statistics: Sequence[str] = STATISTICS,
    in_ranges: bool = False,
) -> DataFrame:
    """Add running form features within each ``partition_by`` group, excluding the current game if ``before`` is set.

    ``games`` must have ``home`` and ``win`` flags. Ties in ``order_by`` are broken by game and team id, and games
    are deduplicated. The new columns are ``n_games``, an ``_avg`` for each statistic, ``win_pct``, both streaks
    and ``home_win_pct``. A null statistic adds nothing to the sum but its game still counts; a feature with no
    underlying data is null.
    """
    measures = {
        **{f"{name}_sum": total(name, before) for name in statistics},
        "wins": total("win", before),
        "home_games": total("home", before),
        "home_wins": total("home * win", before),
        "wins_in_a_row": run_length("win = 1", before),
        "losses_in_a_row": run_length("win = 0", before),
    }
    totals = with_running_measures(
        games,
        partition_by,
        _total_order(partition_by, order_by),
        measures,
        drop_repeats=True,
        in_ranges=in_ranges,
    )
    return totals.selectExpr("*", f"position - {int(before)} as n_games").selectExpr(
        *games.columns,
        "n_games",
        *(f"try_divide({name}_sum, n_games) as {name}_avg" for name in statistics),
        "try_divide(wins, n_games) as win_pct",
        "int(wins_in_a_row) as win_streak",
        "int(losses_in_a_row) as loss_streak",
        "try_divide(home_wins, home_games) as home_win_pct",
    )


def pregame_form(
    games: DataFrame, extra_exprs: Sequence[str] = (), by_season: bool = False
) -> DataFrame:
    """Compute the 24 features for each cleaned game from strictly earlier games, to avoid target leakage.

    Season openers have no history and are dropped. The home win rate is 0 until a home game has been
    played. ``extra_exprs`` adds expressions over the game's own columns, such as a label. With ``by_season``,
    the data is range-partitioned so that each task holds only a few seasons.
    """
    form = running_form(games, before=True, in_ranges=by_season).filter("n_games > 0")
    features = (
        "coalesce(home_win_pct, 0D) as home_win_pct" if name == "home_win_pct" else name
        for name in FORM_FEATURES
    )
    return form.selectExpr(*GAME_COLUMNS, "n_games as n_prior", *features, *extra_exprs)


def postgame_form(games: DataFrame, require_home_game: bool = True) -> DataFrame:
    """Compute the 24 features after each cleaned game, which are used to score the team's next game.

    Games before the first home game are dropped, or get a home win rate of 0 if ``require_home_game`` is false.
    """
    form = running_form(games, before=False).selectExpr(
        *GAME_COLUMNS, "n_games", *FORM_FEATURES
    )
    return (
        form.filter("home_win_pct is not null")
        if require_home_game
        else form.fillna({"home_win_pct": 0.0})
    )


def season_form(games: DataFrame) -> DataFrame:
    """Compute each team's 24 features, ``n_games`` and ``last_game_id`` from all its cleaned, deduplicated ``games``.

    Uses only aggregations, which combine map-side: a streak is the number of games since the last opposite result.
    """
    sort_key = f"struct({', '.join(GAME_ORDER)})"
    last_win, last_loss = (
        f"max(if(win = {result}, {sort_key}, null))" for result in (1, 0)
    )
    agg_exprs = (
        *(f"avg({name}) as {name}_avg" for name in STATISTICS),
        *(
            "count(*) as n_games",
            "avg(win) as win_pct",
            "avg(if(home = 1, win, null)) as home_win_pct",
        ),
        *(
            f"max({sort_key}).game_id as last_game_id",
            f"max_by(win, {sort_key}) as last_result",
        ),
        f"if(min(win) = max(win), null, least({last_win}, {last_loss})) as broken_at",
    )
    totals = materialize(games.groupBy("team_id").agg(*map(expr, agg_exprs)))
    joined = join_materialized(
        games, totals.select("team_id", "broken_at"), ["team_id"]
    )
    streak_lengths = (
        joined.filter(f"broken_at is null or {sort_key} > broken_at")
        .groupBy("team_id")
        .count()
    )
    streak_exprs = (
        "int(count * last_result) as win_streak",
        "int(count * (1 - last_result)) as loss_streak",
    )
    return (
        totals.join(streak_lengths, "team_id")
        .selectExpr("*", *streak_exprs)
        .select("team_id", "last_game_id", "n_games", *FORM_FEATURES)
    )


def latest_form_by_code(form: DataFrame) -> DataFrame:
    """Return the latest :func:`postgame_form` row per team abbreviation, which is how the odds identify teams."""
    snapshot = form.selectExpr(
        "team_abbreviation",
        "team_id",
        "game_id",
        "game_date",
        "n_games",
        *FORM_FEATURES,
    )
    return latest_per_key(snapshot, ["team_abbreviation"], [*GAME_ORDER, "team_id"])


def prior_means_without_imputation(
    games: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    statistics: Sequence[str],
) -> DataFrame:
    """Compute pre-game form for ``statistics`` without imputation, keeping games where every mean is non-null."""
    select_exprs = (
        f"{finite_or_default(name)} as {name}" if name in statistics else name
        for name in games.columns
    )
    form = running_form(
        games.selectExpr(*select_exprs), True, partition_by, order_by, statistics
    )
    return form.filter(
        " and ".join(
            ["n_games > 0", *(f"{name}_avg is not null" for name in statistics)]
        )
    )


def with_streaks(
    game_log: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str] = GAME_ORDER,
) -> DataFrame:
    """Compute win and loss streaks before and after each game. Any ``wl`` other than 'W' or 'L' resets both."""
    conditions = {"win_streak": "wl = 'W'", "loss_streak": "wl = 'L'"}
    postgame = {name: run_length(condition) for name, condition in conditions.items()}
    pregame = {
        f"prior_{name}": run_length(condition, before=True)
        for name, condition in conditions.items()
    }
    order_by = _total_order(partition_by, order_by)
    streaks = with_running_measures(
        game_log.select(*partition_by, *order_by, "wl"),
        partition_by,
        order_by,
        postgame | pregame,
        drop_repeats=True,
    )
    return streaks.selectExpr(
        *partition_by,
        *order_by,
        *(f"int({name}) as {name}" for name in postgame),
        *(f"if(position > 1, int({name}), null) as {name}" for name in pregame),
    )


def _total_order(partition_by: Sequence[str], order_by: Sequence[str]) -> list[str]:
    """Append tie-breakers to ``order_by`` so that only duplicate rows tie within a group."""
    return [
        *order_by,
        *(name for name in SIDE_KEY if name not in (*partition_by, *order_by)),
    ]
