"""DuckDB SQL equivalents of the history jobs, run against views named after the input tables."""

from oddsmith.schemas import GAME_LOG_COLUMNS, GAME_LOG_HEADERS, STATISTICS
from oddsmith.sources.extracts import REQUIRED_COLUMNS

_LOG = ", ".join(GAME_LOG_COLUMNS)
_READ_BACK = {
    "string": "nullif({0}, '') AS {0}",
    "double": "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}",
}


def clean_games(source: str = "game_log") -> str:
    """Return SQL for the cleaned regular-season games in ``source``, a table name or parenthesised subquery."""
    filled_stats = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} ELSE 0 END AS {name}"
        for name in STATISTICS
    )
    return f"""
SELECT season_id - 20000 AS season, team_id, team_abbreviation, game_id, game_date,
       (matchup NOT LIKE '%@%')::INT AS home, (wl IS NOT DISTINCT FROM 'W')::INT AS win, {filled_stats}
FROM (SELECT DISTINCT * FROM {source})
WHERE season_id BETWEEN 20000 AND 29999"""


CLEAN_GAME_LOG = clean_games()

GAME_LOG_CSV = f"""
SELECT {", ".join(_READ_BACK.get(dtype, "{0}").format(name) for name, dtype in GAME_LOG_COLUMNS.items())}
FROM game_log"""

GAME_LOG_SINCE = """
SELECT * FROM game_log
WHERE game_date >= DATE '1994-10-01' AND team_id IN (SELECT team_id FROM team_catalog)"""

_PATTERNS = {
    "date": r"\d{4}-\d\d-\d\d",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)",
    "string": ".+",
}
_FIELD = '("(?:[^"]|"")*"|[^,"][^,]*|),'


def _cast_field_sql(name: str, kind: str) -> str:
    field_expr = f"fields[list_position(header, '{GAME_LOG_HEADERS[name]}')]"
    return f"if({field_expr} SIMILAR TO '{_PATTERNS.get(kind, r"\d+")}', try_cast({field_expr} AS {kind}), NULL) AS {name}"


_EXTRACT_LINES = rf"""
WITH lines AS (
    SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT * EXCLUDE (body), regexp_split_to_array(body, '\r?\n|\r$') AS parts FROM game_extracts)),
cut AS (
    SELECT * EXCLUDE (parts),
           [if(it LIKE '"%', replace(it[2:-2], '""', '"'), it) FOR it IN regexp_extract_all(line || ',', '{_FIELD}', 1)]
               AS fields
    FROM lines WHERE line <> '' AND line || ',' SIMILAR TO '({_FIELD})+')
SELECT extract_id, line_no, {", ".join(_cast_field_sql(name, dtype) for name, dtype in GAME_LOG_COLUMNS.items())},
       fetched_at, cut.team_id AS asked_for
FROM cut JOIN (SELECT extract_id, fields AS header FROM cut WHERE line_no = 1) USING (extract_id)
WHERE line_no > 1 AND len(fields) = len(header)"""

UNION_GAME_LOGS = f"SELECT * EXCLUDE (fetched_at, asked_for) FROM ({_EXTRACT_LINES})"

GAME_HISTORY_INGEST = f"""
SELECT {_LOG} FROM ({_EXTRACT_LINES})
WHERE asked_for IN (SELECT team_id FROM team_catalog) AND game_date >= DATE '1994-10-01'
      AND {" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)}
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC, extract_id DESC, line_no DESC) = 1"""

NEWEST_UPDATES = """
SELECT * FROM game_updates
QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY fetched_at DESC, update_id DESC) = 1"""

GAME_LOG_UPSERT = f"""
SELECT {_LOG}, update_id FROM ({NEWEST_UPDATES})
UNION ALL
SELECT DISTINCT {_LOG}, NULL FROM game_log ANTI JOIN game_updates USING (game_id, team_id)"""

GAME_LOG_AUDIT = f"""
WITH sides AS (SELECT *, count(*) AS copies FROM game_log GROUP BY ALL),
games AS (
    SELECT game_id, count(*) AS n_teams, sum(copies)::BIGINT AS n_rows,
           count(*) FILTER (matchup LIKE '%@%') AS away,
           count(*) FILTER (wl = 'W') AS won, count(*) FILTER (wl = 'L') AS lost,
           count(*) FILTER ({" AND ".join(f"isfinite({name})" for name in STATISTICS)}) AS filled,
           count(*) FILTER (team_id IN (SELECT team_id FROM team_catalog)) AS known
    FROM sides GROUP BY game_id)
SELECT game_id, issue, n_teams, n_rows
FROM games, LATERAL (VALUES
    ('repeated_row', n_rows > n_teams),
    ('side_count', n_teams <> 2),
    ('venue', n_teams = 2 AND away <> 1),
    ('result', n_teams = 2 AND (won <> 1 OR lost <> 1)),
    ('missing_statistic', filled < n_teams),
    ('unknown_team', known < n_teams)) AS checks(issue, applies)
WHERE applies"""

SEASON_DECODE = """
SELECT game_id, team_id, season_id, season_id // 10000 AS season_type, season_id % 10000 AS season FROM game_log"""

REGULAR_SEASON = """
SELECT * EXCLUDE (season_id, team_name, matchup), season_id - 20000 AS season
FROM game_log WHERE season_id BETWEEN 20000 AND 29999"""

HOME_WIN_FLAGS = """
SELECT game_id, team_id, (matchup NOT LIKE '%@%')::INT AS home, (wl IS NOT DISTINCT FROM 'W')::INT AS win
FROM game_log"""
