"""DuckDB SQL equivalents of the name resolution jobs. Queries run on views named after the input tables."""

_SPACE = r"\p{Z}\t\n\v\f\r\x{85}"


def _key(text: str) -> str:
    cleaned_expr = (
        rf"regexp_replace(lower({text}), '[^\p{{L}}\p{{N}}{_SPACE}]', '', 'g')"
    )
    return f"regexp_replace({cleaned_expr}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')"


_OFFERED_KEYS = f"""
SELECT {_key("spelling")} AS name_key, team_id, abbreviation AS code
FROM team_catalog,
     unnest([full_name, nickname, nullif(city, '') || ' ' || nullif(nickname, ''), abbreviation]) AS t(spelling)
WHERE abbreviation <> '' AND spelling <> ''"""

_ALIAS_KEYS = f"SELECT *, {_key('alias_name')} AS name_key FROM name_aliases WHERE code IS NOT NULL"

TEAM_LOOKUP = f"""
SELECT name_key, max(team_id) AS team_id, arg_max(code, team_id) AS code FROM ({_OFFERED_KEYS}) GROUP BY name_key"""

_PREVAILING = f"""
SELECT name_key, coalesce(aliased.code, listed.code) AS code,
       CASE WHEN aliased.code IS NULL THEN 'catalog' ELSE 'alias' END AS source
FROM (SELECT name_key, arg_min(code, alias_id) AS code FROM ({_ALIAS_KEYS}) GROUP BY name_key) aliased
FULL JOIN ({TEAM_LOOKUP}) listed USING (name_key)"""

NAME_KEY_CLASHES = f"""
WITH claims AS (SELECT name_key, code FROM ({_ALIAS_KEYS}) UNION SELECT name_key, code FROM ({_OFFERED_KEYS}))
SELECT name_key, n_codes, code, source
FROM (SELECT name_key, count(*) AS n_codes FROM claims GROUP BY name_key) JOIN ({_PREVAILING}) USING (name_key)
WHERE n_codes > 1"""

NAME_KEYS = f"""
SELECT raw_name, {_key("raw_name")} AS name_key
FROM (SELECT home_team AS raw_name FROM odds_feed UNION SELECT away_team FROM odds_feed)
WHERE raw_name IS NOT NULL"""

RESOLVE_NAMES_EXACT = f"""
SELECT raw_name, coalesce(spelt.code, keyed.code, raw_name) AS code,
       CASE WHEN spelt.code IS NOT NULL THEN 'alias' WHEN source = 'alias' THEN 'alias_key'
            ELSE coalesce(source, 'none') END AS tier
FROM ({NAME_KEYS})
LEFT JOIN (SELECT alias_name, arg_min(code, alias_id) AS code FROM ({_ALIAS_KEYS}) GROUP BY alias_name) spelt
    ON raw_name = alias_name
LEFT JOIN ({_PREVAILING}) keyed USING (name_key)"""
