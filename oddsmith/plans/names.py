"""Jobs that maintain the alias map and resolve the odds provider's team names."""

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.text import name_key
from oddsmith.operators import names
from oddsmith.operators.picks import latest_per_key
from oddsmith.sources.alias_files import parse_alias_files
from oddsmith.sources.csv_files import write_csv
from oddsmith.sources.keyed_table import KeyedTable
from oddsmith.sources.landing import landed_aliases
from oddsmith.sources.tables import read_table
from oddsmith.workspace import materialize, resolve_output_folder


def alias_map_scan(
    spark: SparkSession, data_dir: str, aliases_dir: str | None = None
) -> DataFrame:
    """Parse the manually edited alias files. Files that aren't valid JSON objects produce no rows.

    Reads from ``aliases_dir`` if given, otherwise from the ``alias_files`` table.
    """
    files = (
        landed_aliases(spark, aliases_dir)
        if aliases_dir
        else read_table(spark, data_dir, "alias_files")
    )
    return parse_alias_files(files)


def alias_map_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the alias files into the current aliases and write the result to the ``alias_map`` table.

    The latest file takes precedence for each alias. Each row includes its previous code and whether it changed.
    """
    return materialize_alias_map(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    ).drop("alias_id")


def name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized lookup key for each of the provider's team names."""
    return _load_feed_names(spark, data_dir).withColumn(
        "name_key", name_key("raw_name")
    )


def team_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from normalized catalog names to team codes.

    Keys are derived from the full name, the nickname with and without the city, and the code. On a key conflict,
    the highest ``team_id`` takes precedence.
    """
    return latest_per_key(
        names.catalog_keys(read_table(spark, data_dir, "team_catalog")),
        ["name_key"],
        ["team_id"],
    )


def name_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name keys that map to more than one team code across the aliases and the catalog.

    Name resolution silently picks one code, so this reports the selected code and its source (alias or
    catalog).
    """
    aliases, catalog = (
        read_table(spark, data_dir, name) for name in ("name_aliases", "team_catalog")
    )
    return names.find_key_conflicts(names.key_candidates(aliases, catalog))


def resolve_names_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each team name in the odds feed by exact alias, then normalized alias, then catalog lookup.

    ``tier`` records which lookup matched. Unmatched names have tier 'none' and use the raw name as their code.
    """
    return build_name_resolver(spark, data_dir).exact(_load_feed_names(spark, data_dir))


def resolve_names_fuzzy(
    spark: SparkSession,
    data_dir: str,
    cutoff: float = names.SIMILARITY_CUTOFF,
    normalise: bool = False,
) -> DataFrame:
    """Resolve the feed's team names, falling back to fuzzy matching to handle typos.

    A fuzzy match must score at least ``cutoff``. It is returned with tier 'fuzzy' and its similarity score so
    that it can be reviewed.
    """
    return build_name_resolver(spark, data_dir).fuzzy(
        _load_feed_names(spark, data_dir), cutoff, normalise=normalise
    )


def unmapped_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report team names that remain unresolved after fuzzy matching and need an alias.

    Each row includes the home and away game counts and the earliest start time. The report is also written to
    ``unmapped_names``.
    """
    feed = read_table(spark, data_dir, "odds_feed")
    report = materialize(
        names.summarize_unresolved_names(
            feed, resolve_names_fuzzy(spark, data_dir), "commence_time"
        )
    )
    write_csv(report, f"{resolve_output_folder(spark, out_dir)}/unmapped_names")
    return report


def alias_suggestions(
    spark: SparkSession,
    data_dir: str,
    cutoff: float = names.SIMILARITY_CUTOFF,
    count: int = 3,
) -> DataFrame:
    """Suggest aliases for each unresolved name: the ``count`` closest known names by edit distance."""
    return build_name_resolver(spark, data_dir).suggestions(
        _load_feed_names(spark, data_dir), cutoff, count
    )


def materialize_alias_map(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Write the upserted aliases to ``alias_map`` and read them back. New aliases have a null ``alias_id``."""
    current_aliases = names.build_alias_map(read_table(spark, data_dir, "name_aliases"))
    table = KeyedTable(spark, f"{out_dir}/alias_map", ["alias_name"], "0")
    table.overwrite(
        names.upsert_aliases(current_aliases, alias_map_scan(spark, data_dir))
    )
    return table.read()


def build_name_resolver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> names.NameResolver:
    """Build a resolver from the current aliases and the catalog. Matches are cached in ``out_dir``, if given."""
    aliases, catalog = (
        read_table(spark, data_dir, name) for name in ("name_aliases", "team_catalog")
    )
    return names.NameResolver(aliases, catalog, out_dir and f"{out_dir}/name_matches")


def build_updated_name_resolver(
    spark: SparkSession, data_dir: str, out_dir: str
) -> names.NameResolver:
    """Like :func:`build_name_resolver`, but first upsert the alias files and use the resulting alias map."""
    aliases = names.ordered_aliases(materialize_alias_map(spark, data_dir, out_dir))
    return names.NameResolver(
        aliases, read_table(spark, data_dir, "team_catalog"), f"{out_dir}/name_matches"
    )


def resolve_and_report(
    resolver: names.NameResolver, games: DataFrame, time_col: str, out_dir: str
) -> DataFrame:
    """Resolve the team names in ``games`` and write the unresolved ones to ``unmapped_names``."""
    resolved_names = materialize(resolver.fuzzy(names.distinct_names(games)))
    write_csv(
        names.summarize_unresolved_names(games, resolved_names, time_col),
        f"{out_dir}/unmapped_names",
    )
    return resolved_names


def _load_feed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.distinct_names(read_table(spark, data_dir, "odds_feed"))
