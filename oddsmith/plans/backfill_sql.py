"""DuckDB reference SQL for the backfill report. The ``game_extracts`` view represents the archive files."""

from oddsmith.plans.features_sql import form_before_games
from oddsmith.plans.history_sql import GAME_HISTORY_INGEST, GAME_LOG_SINCE
from oddsmith.schemas import FORM_FEATURES

BACKFILL_REPORT = f"""
WITH old_log AS MATERIALIZED (SELECT DISTINCT * FROM ({GAME_LOG_SINCE})),
new_log AS MATERIALIZED (
    SELECT *, false AS is_added FROM old_log
    UNION ALL
    SELECT *, true FROM ({GAME_HISTORY_INGEST}) ANTI JOIN old_log USING (game_id, team_id)),
after AS (SELECT *, count(*) OVER (PARTITION BY game_id) - 1 AS n_opponents FROM ({form_before_games("new_log")})),
before AS ({form_before_games("old_log")})
SELECT season_id - 20000 AS season, team_id,
       count(*) FILTER (NOT is_added) AS n_stored, count(*) FILTER (is_added) AS n_added,
       count(after.n_prior) FILTER (before.n_prior IS NULL) AS n_new,
       count(*) FILTER (after.n_prior <> before.n_prior) AS n_restated,
       max(greatest({", ".join(f"abs(after.{name} - before.{name})" for name in FORM_FEATURES)}))
           FILTER (after.n_prior <> before.n_prior) AS max_shift,
       coalesce(sum(n_opponents), 0)::BIGINT AS n_matchups
FROM new_log LEFT JOIN after USING (game_id, team_id) LEFT JOIN before USING (game_id, team_id)
WHERE season_id BETWEEN 20000 AND 29999
GROUP BY season_id, team_id"""
