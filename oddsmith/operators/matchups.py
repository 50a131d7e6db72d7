"""Combine team and opponent form features: past games for training, upcoming fixtures for scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oddsmith.functions.numbers import feature_array
from oddsmith.operators.lookups import join_materialized
from oddsmith.schemas import FORM_FEATURES, MODEL_FEATURES
from oddsmith.workspace import materialize

# Baseline predictor: the team's win rate minus its opponent's, computed from unscaled features.
FORM_GAP = "features[{}] - features[{}] as form_gap".format(
    *map(MODEL_FEATURES.index, ("win_pct", "opp_win_pct"))
)


def join_opponents(
    team_games: DataFrame, opponent_columns: tuple[str, ...] = FORM_FEATURES
) -> DataFrame:
    """Add the opponent's ``team_id`` and ``opponent_columns`` to each row, prefixed with ``opp_``.

    ``team_games`` has one row per game and team. Each game yields two mirrored rows, or none if a team is missing.
    Unlike a self-join, this evaluates and shuffles ``team_games`` only once.
    """
    opponent_fields = ", ".join(
        f"{name} as opp_{name}" for name in ("team_id", *opponent_columns)
    )
    with_sides = team_games.selectExpr(
        "*",
        f"collect_list(struct({opponent_fields})) over (partition by game_id) as _sides",
    )
    return with_sides.selectExpr(*team_games.columns, "inline(_sides)").filter(
        "team_id <> opp_team_id"
    )


def with_fixture_features(
    fixtures: DataFrame, form: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the model's 49 unscaled ``features`` from the home team's perspective; null if either team has no form.

    ``fixtures`` has ``home_code`` and ``away_code``; ``form`` has one row per team code. Its ``team_id`` and
    ``extra_columns`` are added for both teams, prefixed with ``home_`` and ``away_``.
    """
    snapshot = materialize(
        form.select("team_abbreviation", "team_id", *extra_columns, *FORM_FEATURES)
    )
    joined, added_columns = fixtures, []
    for side, prefix in (("home", ""), ("away", "opp_")):
        side_columns = [f"{side}_{name}" for name in ("team_id", *extra_columns)]
        renamed = [
            f"{side}_code",
            *side_columns,
            *(prefix + name for name in FORM_FEATURES),
        ]
        joined = join_materialized(joined, snapshot, [f"{side}_code"], renamed=renamed)
        added_columns = added_columns + side_columns
    array_sql = feature_array(
        "1" if name == "home" else name for name in MODEL_FEATURES
    )
    features_sql = f"if(home_team_id is null or away_team_id is null, null, {array_sql}) as features"
    return joined.selectExpr(*fixtures.columns, *added_columns, features_sql)
