"""DuckDB SQL for model predictions: brute-force k-nearest neighbours and scoring with exported trees."""

from oddsmith.plans.training_sql import TRAINING_TABLE

KNN_CLASSIFIER = f"""
WITH matchups AS MATERIALIZED ({TRAINING_TABLE}),
nearest AS (
    SELECT test.game_id, test.team_id, test.opp_team_id, test.label,
           min(struct_pack(
               distance := list_distance(test.features, train.features), game_id := train.game_id,
               team_id := train.team_id, opp_team_id := train.opp_team_id, label := train.label), 150) AS found
    FROM matchups test JOIN matchups train ON test.split = 'test' AND train.split = 'train'
    GROUP BY ALL)
SELECT game_id, team_id, opp_team_id, label, list_avg(list_transform(found, lambda it: it.label)) AS probability,
       (probability > 0.5)::INT AS prediction, found[-1].distance AS radius
FROM nearest"""

# Computes each matchup's win probability. Requires a ``boosted_trees`` view over the exported node table.
SCORES_FROM_TREES = f"""
WITH RECURSIVE matchups AS MATERIALIZED (SELECT *, row_number() OVER () AS matchup FROM ({TRAINING_TABLE})),
visits AS (
    SELECT matchup, tree_no, node FROM matchups, boosted_trees WHERE node = 1
    UNION ALL
    SELECT matchup, tree_no, 2 * node + (features[feature_pos + 1] > threshold)::INT
    FROM visits JOIN boosted_trees USING (tree_no, node) JOIN matchups USING (matchup)
    WHERE feature_pos IS NOT NULL),
scores AS (
    SELECT matchup, any_value(base_score) + sum(learning_rate * value) AS score
    FROM visits JOIN boosted_trees USING (tree_no, node) GROUP BY matchup)
SELECT game_id, team_id, opp_team_id, 1 / (1 + exp(-score)) AS probability FROM matchups JOIN scores USING (matchup)"""
