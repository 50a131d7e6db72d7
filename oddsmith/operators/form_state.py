"""Incremental maintenance of a season's team form, using a compact state that supports inserts and retractions.

The state has one row per team: its totals, its streak and its most recent results. Totals can be updated for any
change, however old. The streak is derived from the recent results, unless it extends beyond them and an older game
has changed. A team needs a full recompute only in that case, or when a retracted value is large enough to have
caused floating-point precision loss in the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, expr, sort_array

from oddsmith.operators.cleaning import GAME_COLUMNS
from oddsmith.operators.form import GAME_ORDER, running_form, season_form
from oddsmith.operators.lookups import join_lookup
from oddsmith.operators.picks import top_n_per_key
from oddsmith.schemas import STATISTICS
from oddsmith.workspace import materialize

RECENT_GAMES = 32

_LARGEST_RETRACTION = 1e4
_TERMS = {
    "n_games": "1L",
    "wins": "win",
    "home_games": "home",
    "home_wins": "home * win",
} | {f"{name}_sum": name for name in STATISTICS}
_PLACE = f"struct({', '.join(GAME_ORDER)})"
_RESULT = f"struct({_PLACE} as place, win)"
_MEANS = (
    *(f"{name}_sum / n_games as {name}_avg" for name in STATISTICS),
    "wins / n_games as win_pct",
)
_HOME_RATE = "try_divide(home_wins, home_games) as home_win_pct"


def build_team_state(games: DataFrame) -> DataFrame:
    """Build each team's state from all its cleaned, deduplicated ``games``."""
    streaks = season_form(games).selectExpr(
        "team_id", "bigint(win_streak + loss_streak) as streak"
    )
    recent = _newest(games.selectExpr("team_id", f"{_RESULT} as result"))
    return (
        _sum_terms_by_team(_signed_terms(games, "1"))
        .join(streaks, "team_id")
        .join(recent, "team_id")
    )


def update_team_state(
    state: DataFrame, added: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Apply ``added`` and ``retracted`` cleaned games to the stored ``state`` without reading any other games.

    ``streak`` is null for teams that need a full recompute. ``is_continued`` flags teams whose only changes are
    games appended after their latest one. Every step reduces its data map-side, so skew towards one team is safe.
    """
    changes = materialize(
        added.selectExpr("*", "1 as sign").union(
            retracted.selectExpr("*", "-1 as sign")
        )
    )
    totals = _sum_terms_by_team(
        state.select("team_id", *_TERMS).union(_signed_terms(changes, "sign"))
    )
    previous = state.selectExpr(
        "team_id",
        "if(size(recent) < n_games, element_at(recent, -1).place, null) as known_from",
        "recent[0] as newest",
        "if(streak >= size(recent), streak - size(recent), null) as older_streak",
    )

    # A correction that changes neither the date nor the result cancels out here.
    stored_results = state.selectExpr(
        "team_id", "explode(recent) as result", "1 as sign"
    )
    net_results = (
        stored_results.union(changes.selectExpr("team_id", _RESULT, "sign"))
        .groupBy("team_id", "result")
        .sum("sign")
    )
    results = join_lookup(
        net_results.filter("`sum(sign)` <> 0"),
        previous.select("team_id", "known_from"),
        ["team_id"],
        ["result"],
    )
    results = materialize(
        results.selectExpr(
            "team_id", "result", "(result.place < known_from) is true as is_older"
        )
    )
    recent_results = results.filter("not is_older")
    older_changes = results.groupBy("team_id").agg(
        expr("any(is_older) as older_changed")
    )
    max_abs_stat = f"greatest({', '.join(f'abs({name})' for name in STATISTICS)})"
    change_summary = changes.groupBy("team_id").agg(
        expr(
            f"any(sign < 0 and {max_abs_stat} > {_LARGEST_RETRACTION}D) as lost_digits"
        ),
        expr(f"if(min(sign) > 0, min({_PLACE}), null) as only_adds_from"),
    )

    streak_expr = """case
        when lost_digits then null
        when is_broken or run = n_games then run
        when not older_changed and recent[0].win = newest.win then run + older_streak end"""
    joined = totals.filter("n_games > 0")
    for team_df in (
        _newest(recent_results),
        _trailing_streaks(recent_results),
        older_changes,
        change_summary,
        previous,
    ):
        joined = joined.join(team_df, "team_id", "left")
    is_continued = "only_adds_from is not null and (newest is null or only_adds_from > newest.place) as is_continued"
    return joined.selectExpr(
        "team_id", *_TERMS, f"{streak_expr} as streak", "recent", is_continued
    )


def form_from_state(state: DataFrame) -> DataFrame:
    """Derive each team's 24 features, ``n_games`` and ``last_game_id`` from its state."""
    streak_exprs = (
        "int(streak * recent[0].win) as win_streak",
        "int(streak * (1 - recent[0].win)) as loss_streak",
    )
    last_game_id = "recent[0].place.game_id as last_game_id"
    return state.selectExpr(
        "team_id", last_game_id, "n_games", *_MEANS, *streak_exprs, _HOME_RATE
    )


def incremental_postgame_form(state: DataFrame, games: DataFrame) -> DataFrame:
    """Compute post-game form for materialized ``games``, which must be later than all those in their team's ``state``.

    As in :func:`~oddsmith.operators.form.postgame_form`, games before a team's first home game are dropped.
    """
    batch_form = running_form(
        games, before=False, statistics=(*STATISTICS, "home")
    ).withColumnRenamed("n_games", "n_new")
    means = {"n_games": "1", "wins": "win_pct", "home_games": "home_avg"}
    means |= {"home_wins": "home_avg * nvl(home_win_pct, 0)"} | {
        f"{name}_sum": f"{name}_avg" for name in STATISTICS
    }
    streak_exprs = (
        f"int({name} + if({name} = n_new and last_win = win, streak, 0)) as {name}"
        for name in ("win_streak", "loss_streak")
    )
    previous = state.selectExpr(
        "team_id", *_TERMS, "streak", "recent[0].win as last_win"
    )
    totals = join_lookup(batch_form, previous, ["team_id"]).selectExpr(
        *GAME_COLUMNS,
        *(f"nvl({name}, 0) + n_new * {mean} as {name}" for name, mean in means.items()),
        *streak_exprs,
    )
    form = totals.selectExpr(
        *GAME_COLUMNS, "n_games", *_MEANS, "win_streak", "loss_streak", _HOME_RATE
    )
    return form.filter("home_win_pct is not null")


def _signed_terms(games: DataFrame, sign: str) -> DataFrame:
    return games.selectExpr(
        "team_id", *(f"{sign} * {term} as {name}" for name, term in _TERMS.items())
    )


def _sum_terms_by_team(terms: DataFrame) -> DataFrame:
    return terms.groupBy("team_id").agg(
        *(expr(f"sum({name}) as {name}") for name in _TERMS)
    )


def _trailing_streaks(results: DataFrame) -> DataFrame:
    """Return each team's current streak length (``run``) and whether an opposite result precedes it (``is_broken``)."""
    latest_by_outcome = results.groupBy("team_id", "result.win").agg(
        F.max("result.place").alias("end")
    )
    streak_breaks = latest_by_outcome.groupBy("team_id").agg(
        expr("if(count(*) = 2, min(end), null) as broken_at")
    )
    streak_games = join_lookup(results, streak_breaks, ["team_id"], ["result"]).filter(
        "broken_at is null or result.place > broken_at"
    )
    return streak_games.groupBy("team_id").agg(
        count("*").alias("run"), expr("any(broken_at is not null) as is_broken")
    )


def _newest(results: DataFrame) -> DataFrame:
    """Collect each team's latest ``RECENT_GAMES`` results into a ``recent`` array, newest first."""
    latest = top_n_per_key(results, ["team_id"], [desc("result")], RECENT_GAMES)
    return latest.groupBy("team_id").agg(
        sort_array(collect_list("result"), asc=False).alias("recent")
    )
