"""Cache each text's best fuzzy match across runs so that matching is incremental."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from oddsmith.functions.similarity import Similarity
from oddsmith.operators.picks import top_n_per_key
from oddsmith.operators.similarity_join import best_matches
from oddsmith.sources import files
from oddsmith.workspace import materialize


def cached_best_matches(
    texts: DataFrame, keys: DataFrame, measure: Similarity, cutoff: float, path: str
) -> DataFrame:
    """Return each text's best ``key`` and ``score``, with the same results as :func:`best_matches`.

    A text cached under ``path`` is compared only with newly added keys, unless its best key has been removed.
    Unmatched texts, which are the most expensive to compare, are cached as well.
    """
    spark = texts.sparkSession
    path = f"{path}/{measure.name}-{cutoff}"
    input_texts = texts.select("text").filter("text <> ''")
    keys = keys.select("key")

    def find_best_matches(
        query_texts: DataFrame, candidate_keys: DataFrame
    ) -> DataFrame:
        return best_matches(
            query_texts, candidate_keys, measure, cutoff, count=1
        ).select("text", "key", "score")

    if cache_path := files.latest_version_path(spark, path):
        cached_keys, cached_matches = (
            spark.read.parquet(f"{cache_path}/{name}") for name in ("keys", "matches")
        )
        valid_matches = cached_matches.filter("key is not null").join(
            keys, "key", "left_semi"
        )
        valid_entries = materialize(
            cached_matches.filter("key is null").unionByName(valid_matches)
        )
        new_matches = find_best_matches(
            materialize(input_texts.join(valid_entries, "text", "left_anti")), keys
        )
        candidates = valid_entries.filter("key is not null").unionByName(
            find_best_matches(valid_entries, materialize(keys.subtract(cached_keys)))
        )
        matches = (
            top_n_per_key(candidates, ["text"], [desc("score"), desc("key")], 1)
            .drop("rank")
            .unionByName(new_matches)
        )
        all_texts = input_texts.union(valid_entries.select("text")).distinct()
    else:
        matches = find_best_matches(input_texts, keys)
        all_texts = input_texts

    output_path = files.next_version_path(spark, path, "matches")
    keys.write.parquet(f"{output_path}/keys")
    all_texts.join(matches, "text", "left").write.parquet(f"{output_path}/matches")
    files.mark_complete(spark, output_path)
    return (
        spark.read.parquet(f"{output_path}/matches")
        .filter("key is not null")
        .join(input_texts, "text", "left_semi")
    )
