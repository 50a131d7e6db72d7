"""DuckDB SQL equivalents of the training set jobs. Queries run on views named after the input tables."""

from collections.abc import Sequence

from oddsmith.plans.features_sql import LATEST_FORM, OPPONENT_PAIRS
from oddsmith.plans.history_sql import CLEAN_GAME_LOG
from oddsmith.schemas import FORM_FEATURES, MODEL_FEATURES


def _unpivot_features_sql(rows: str, id_cols: str, features: Sequence[str]) -> str:
    values = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"SELECT {id_cols}, unnest([{values}]) AS raw, unnest(range({len(features)}))::INT AS feature_pos FROM ({rows})"


_SPLIT = (
    "CASE WHEN md5('420:' || game_id) < '3333' THEN 'test' ELSE 'train' END AS split"
)
_MOMENTS = "feature_pos, avg(raw) AS mean, CASE WHEN min(raw) = max(raw) THEN 1 ELSE stddev_pop(raw) END AS scale"

_SCALED_CELLS = f"""
WITH cells AS MATERIALIZED (
    {_unpivot_features_sql(OPPONENT_PAIRS, f"game_id, team_id, opp_team_id, {_SPLIT}, win AS label", MODEL_FEATURES)})
SELECT *, (raw - mean) / scale AS z
FROM cells JOIN (SELECT {_MOMENTS} FROM cells WHERE split = 'train' GROUP BY feature_pos) USING (feature_pos)"""

TRAINING_TABLE = f"""
SELECT game_id, team_id, opp_team_id, split, label, list(z ORDER BY feature_pos) AS features
FROM ({_SCALED_CELLS}) GROUP BY ALL"""

FEATURE_SCALER = f"""
SELECT feature_pos, {list(MODEL_FEATURES)}[feature_pos + 1] AS feature, mean, scale,
       avg(z) FILTER (split = 'test') AS test_mean, stddev_pop(z) FILTER (split = 'test') AS test_std
FROM ({_SCALED_CELLS}) GROUP BY feature_pos, mean, scale"""

SPREAD_TRAINING_TABLE = f"""
SELECT game_id, team_id, opp_team_id, split, plus_minus AS spread,
       features || flatten(list_transform(features, lambda x, i: list_transform(features[i:], lambda y: x * y)))
           AS terms
FROM ({TRAINING_TABLE}) JOIN ({CLEAN_GAME_LOG}) USING (game_id, team_id)"""

RBF_KERNEL_JOIN = f"""
WITH anchors AS MATERIALIZED (
    SELECT * FROM kernel_anchors
    WHERE len(features) = 49 AND len(list_filter(features, lambda x: isfinite(x))) = 49)
SELECT game_id, team_id, opp_team_id, anchor_id,
       exp(-pow(list_distance(matchups.features, anchors.features), 2) / 49) AS kernel
FROM ({TRAINING_TABLE}) matchups, anchors"""

SIMILAR_TEAMS = f"""
WITH cells AS MATERIALIZED ({_unpivot_features_sql(LATEST_FORM, "team_abbreviation", FORM_FEATURES)}),
teams AS (
    SELECT team_abbreviation, list((raw - mean) / scale ORDER BY feature_pos) AS features
    FROM cells JOIN (SELECT {_MOMENTS} FROM cells GROUP BY feature_pos) USING (feature_pos) GROUP BY ALL),
gaps AS (
    SELECT own.team_abbreviation, other.team_abbreviation AS other_abbreviation,
           pow(list_distance(own.features, other.features), 2) AS gap
    FROM teams own JOIN teams other ON own.team_abbreviation <> other.team_abbreviation)
SELECT team_abbreviation,
       (row_number() OVER (PARTITION BY team_abbreviation ORDER BY gap, other_abbreviation))::INT AS rank,
       other_abbreviation, exp(-gap / 24) AS kernel
FROM gaps QUALIFY rank <= 5"""
