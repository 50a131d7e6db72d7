"""Resolve bookmakers' team names to the team codes used in the game log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, max_by, min_by, when

from oddsmith.functions.similarity import EDIT, GESTALT, Similarity
from oddsmith.functions.text import name_key
from oddsmith.operators.lookups import join_materialized
from oddsmith.operators.match_memory import cached_best_matches
from oddsmith.operators.picks import earliest_per_key, latest_per_key
from oddsmith.operators.similarity_join import best_matches
from oddsmith.workspace import materialize

SIMILARITY_CUTOFF = 0.6
UNRESOLVED_TIER = "none"
SIDES = ("home", "away")


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Generate name keys for each team that has a code: full name, nickname, city plus nickname, and the code."""
    name_variants = "full_name, nickname, if(city <> '' and nickname <> '', city || ' ' || nickname, null), abbreviation"
    return (
        catalog.filter("abbreviation <> ''")
        .selectExpr(
            "team_id",
            "abbreviation as code",
            f"explode(array({name_variants})) as text",
        )
        .filter("text <> ''")
        .select(name_key("text").alias("name_key"), "team_id", "code")
    )


def build_alias_map(aliases: DataFrame) -> DataFrame:
    """Deduplicate aliases by name, keeping the first entry with a non-null code."""
    return earliest_per_key(
        aliases.filter("code is not null"), ["alias_name"], ["alias_id"]
    )


def upsert_aliases(alias_map: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert alias-file entries into the map and label each alias's ``change``. The latest file takes precedence."""
    updates = latest_per_key(entries, ["alias_name"], ["file_id"]).selectExpr(
        "alias_name", "code as edited"
    )
    return alias_map.join(updates, "alias_name", "full").selectExpr(
        "alias_name",
        "coalesce(edited, code) as code",
        "code as previous_code",
        "case when code is null then 'inserted' when edited <> code then 'updated' else 'unchanged' end"
        " as change",
        "alias_id",
    )


def ordered_aliases(upserted: DataFrame, code_col: str = "code") -> DataFrame:
    """Convert an upserted map to aliases whose ``alias_id`` sorts existing ones in order, then new ones by name."""
    sort_key = "struct(isnull(alias_id) as is_new, alias_id, alias_name)"
    return upserted.selectExpr(
        f"{sort_key} as alias_id", "alias_name", f"{code_col} as code"
    )


def key_candidates(aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all candidate mappings from name key to code, each with its source ``alias_id`` or ``team_id``."""
    alias_keys = aliases.filter("code is not null").select(
        name_key("alias_name").alias("name_key"), "alias_id", "code"
    )
    return alias_keys.unionByName(catalog_keys(catalog), allowMissingColumns=True)


def find_key_conflicts(candidates: DataFrame) -> DataFrame:
    """Return name keys that map to multiple codes, with the code that takes precedence and its source."""
    n_codes = count_distinct("code").alias("n_codes")
    return (
        candidates.groupBy("name_key")
        .agg(n_codes, *_candidate_code_aggregates())
        .filter("n_codes > 1")
        .selectExpr(
            "name_key",
            "n_codes",
            "coalesce(first_alias_code, catalog_code) as code",
            "if(first_alias_code is null, 'catalog', 'alias') as source",
        )
    )


def unpivot_team_names(games: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot games to one row per non-null team name, with ``extra_columns``, ``side`` and ``raw_name``."""
    stack_sql = "stack(2, 'home', home_team, 'away', away_team) as (side, raw_name)"
    return games.selectExpr(*extra_columns, stack_sql).filter("raw_name is not null")


def distinct_names(games: DataFrame) -> DataFrame:
    """Return the distinct raw team names, so each is resolved once regardless of how many games use it."""
    return unpivot_team_names(games).select("raw_name").distinct()


def with_team_codes(games: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add ``<side>_code`` and ``<side>_tier`` from the materialized ``resolved`` names; null for a null name."""
    lookup = resolved.select("raw_name", "code", "tier")
    for side in SIDES:
        games = join_materialized(
            games,
            lookup,
            [f"{side}_team"],
            renamed=[f"{side}_team", f"{side}_code", f"{side}_tier"],
        )
    return games


def summarize_unresolved_names(
    games: DataFrame, resolved: DataFrame, time_col: str
) -> DataFrame:
    """Count home and away games per unresolved name, with its earliest occurrence as ``first_<time_col>``."""
    count_exprs = [
        count_if(col("side") == side).alias(f"{side}_count") for side in SIDES
    ]
    usage = (
        unpivot_team_names(games, time_col)
        .groupBy("raw_name")
        .agg(*count_exprs, F.min(time_col).alias(f"first_{time_col}"))
    )
    return usage.join(
        resolved.filter(col("tier") == UNRESOLVED_TIER), "raw_name", "left_semi"
    )


class NameResolver:
    """Map a ``raw_name`` column to team codes, trying cheap exact matches before fuzzy matching.

    If ``cache_dir`` is set, fuzzy matches are cached there and later runs compare only new names and keys.
    """

    def __init__(
        self, aliases: DataFrame, catalog: DataFrame, cache_dir: str | None = None
    ):
        self._memory = cache_dir
        self._aliases = build_alias_map(aliases).selectExpr(
            "alias_name as raw_name", "code as alias_code"
        )
        self._keys = materialize(
            key_candidates(aliases, catalog)
            .groupBy("name_key")
            .agg(*_candidate_code_aggregates())
        )

    def exact(self, names: DataFrame) -> DataFrame:
        """Add ``code`` and the first ``tier`` that matched: 'alias', 'alias_key', 'catalog' or 'none'.

        For unmatched names, ``code`` falls back to ``raw_name``.
        """
        return (
            names.withColumn("name_key", name_key("raw_name"))
            .join(self._aliases, "raw_name", "left")
            .join(self._keys, "name_key", "left")
            .selectExpr(
                *names.columns,
                "coalesce(alias_code, first_alias_code, catalog_code, raw_name) as code",
                "case when alias_code is not null then 'alias'"
                " when first_alias_code is not null then 'alias_key'"
                " when catalog_code is not null then 'catalog'"
                f" else '{UNRESOLVED_TIER}' end as tier",
            )
        )

    def fuzzy(
        self,
        names: DataFrame,
        cutoff: float = SIMILARITY_CUTOFF,
        measure: Similarity = GESTALT,
        normalise: bool = False,
    ) -> DataFrame:
        """Resolve distinct names by exact match, falling back to the code of the most similar key.

        Fuzzy matches can be wrong, so they get tier 'fuzzy' and a ``score``. Unless ``normalise`` is set, the
        raw name is compared, so uppercase letters and punctuation lower the score.
        """
        resolved = self._with_open_text(names, normalise)
        matches = self._matches(resolved, measure, cutoff, count=1)
        fuzzy_results = (
            resolved.filter("text is not null")
            .join(matches, "text", "left")
            .selectExpr(
                "raw_name",
                "coalesce(catalog_code, last_alias_code, code) as code",
                "if(score is null, tier, 'fuzzy') as tier",
                "score",
            )
        )
        return fuzzy_results.unionByName(
            resolved.filter("text is null").drop("text"), allowMissingColumns=True
        )

    def suggestions(
        self, names: DataFrame, cutoff: float = SIMILARITY_CUTOFF, count: int = 3
    ) -> DataFrame:
        """Return the closest known keys by edit distance for each distinct name without an exact match."""
        resolved = self._with_open_text(names, normalise=True)
        return resolved.join(
            self._matches(resolved, EDIT, cutoff, count), "text"
        ).selectExpr(
            "raw_name",
            "rank",
            "key as name_key",
            "coalesce(first_alias_code, catalog_code) as code",
            "levenshtein(text, key) as distance",
            "score",
        )

    def _with_open_text(self, names: DataFrame, normalise: bool) -> DataFrame:
        text = name_key("raw_name") if normalise else col("raw_name")
        return materialize(
            self.exact(names).withColumn(
                "text", when(col("tier") == UNRESOLVED_TIER, text)
            )
        )

    def _matches(
        self, resolved: DataFrame, measure: Similarity, cutoff: float, count: int
    ) -> DataFrame:
        texts = resolved.select("text").distinct()
        keys = self._keys.withColumnRenamed("name_key", "key")
        if self._memory and count == 1:
            return cached_best_matches(texts, keys, measure, cutoff, self._memory).join(
                keys, "key"
            )
        return best_matches(texts, keys, measure, cutoff, count).join(keys, "key")


def _candidate_code_aggregates() -> list[Column]:
    return [
        min_by("code", "alias_id").alias("first_alias_code"),
        max_by("code", "alias_id").alias("last_alias_code"),
        max_by("code", "team_id").alias("catalog_code"),
    ]
