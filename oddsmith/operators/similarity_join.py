"""Exact top-k string similarity join that avoids scoring the full cross product.

A pair can only reach a score threshold if it shares enough characters. With the characters of every text sorted
rarest first, such a pair must share a character in its prefix (prefix filtering: Chaudhuri et al., 2006), so
candidates come from an equi-join on length band and rare character. Inside the join, character and bigram bitmaps
prune most candidates, and the rest are scored only for the rarest character that they share. Higher thresholds
produce fewer candidates, so on large inputs each text first gets a score lower bound (``floor``) from a few
heuristic candidates. The lower bound never changes the result.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, xxhash64

from oddsmith.functions.numbers import literal
from oddsmith.functions.similarity import Similarity
from oddsmith.operators.picks import top_n_per_key
from oddsmith.workspace import get_parallelism, create_small_df

# Above this cross product size, computing per-text score lower bounds is worth the extra pass.
FLOOR_ABOVE_PAIRS = 4_000_000

# Salt texts and keys to limit skew: each join key gets at most roughly this many rows from either side.
ROWS_PER_SALT = 20_000

_BAND_RATIO = 1.2
_BITMAP_WORDS = 2
_GRAM_LENGTH = 6
_KEYS_PER_GRAM = 8


def best_matches(
    texts: DataFrame, keys: DataFrame, measure: Similarity, cutoff: float, count: int
) -> DataFrame:
    """Return the top ``count`` keys scoring at least ``cutoff`` for each text, as ``text, key, score, rank``.

    ``texts`` must have distinct values in column ``text``, and ``keys`` in column ``key``; both are scanned more
    than once. Ties are broken by key, descending. Empty texts and keys never match.
    """
    if not 0 < cutoff <= 1:
        raise ValueError(f"cutoff must be above 0 and at most 1, not {cutoff}")
    texts = texts.select("text").filter("text <> ''")
    keys = keys.select("key").filter("key <> ''")
    n_texts, n_keys = texts.count(), keys.count()
    if not n_texts * n_keys:
        return create_small_df(
            texts.sparkSession, [], "text string, key string, score double, rank int"
        )
    salt_counts = tuple(
        max(1, math.ceil(n_rows / ROWS_PER_SALT)) for n_rows in (n_texts, n_keys)
    )
    # The join is compute-heavy relative to its input size, so set the partition count explicitly.
    n_partitions = max(get_parallelism(texts.sparkSession), math.prod(salt_counts))

    thresholds = texts.withColumn("floor", lit(cutoff))
    if n_texts * n_keys > FLOOR_ABOVE_PAIRS:
        texts = texts.repartition(n_partitions, "text")
        keys = keys.repartition(n_partitions, "key")
        candidates = (
            _heuristic_candidate_pairs(texts, keys, 2 * count)
            .repartition(n_partitions, "text")
            .withColumn("floor", lit(cutoff))
        )
        kth_best = _rank_pairs(candidates, measure, count).filter(col("rank") == count)
        thresholds = texts.join(kth_best, "text", "left").select(
            "text", coalesce("score", lit(cutoff)).alias("floor")
        )

    return _rank_pairs(
        _exhaustive_candidate_pairs(
            thresholds, keys, measure, cutoff, *salt_counts, n_partitions
        ),
        measure,
        count,
    )


def _rank_pairs(pairs: DataFrame, measure: Similarity, count: int) -> DataFrame:
    max_edits = measure.edits.format(floor="floor", a="length(text)", b="length(key)")
    candidates = pairs.filter(f"levenshtein(text, key, int({max_edits} + 1e-9)) >= 0")
    scored = candidates.withColumn(
        "score", measure.score(col("text"), col("key"), col("floor"))
    )
    return top_n_per_key(
        scored.filter("score >= floor").drop("floor"),
        ["text"],
        [desc("score"), desc("key")],
        count,
    )


def _heuristic_candidate_pairs(
    texts: DataFrame, keys: DataFrame, count: int
) -> DataFrame:
    """Return a few keys per text by n-gram overlap. Cost is linear; missed matches do not affect correctness."""

    def explode_ngrams(rows: DataFrame, name: str) -> DataFrame:
        starts = f"sequence(1, greatest(length({name}) - {_GRAM_LENGTH - 1}, 1))"
        ngrams = f"transform({starts}, start -> substr(lowered, start, {_GRAM_LENGTH}))"
        return rows.selectExpr(name, f"lower({name}) as lowered").selectExpr(
            name, f"explode({ngrams}) as gram"
        )

    index = top_n_per_key(
        explode_ngrams(keys, "key"), ["gram"], [xxhash64("gram", "key")], _KEYS_PER_GRAM
    )
    overlap_counts = (
        explode_ngrams(texts, "text")
        .join(index.hint("merge"), "gram")
        .groupBy("text", "key")
        .count()
    )
    return top_n_per_key(
        overlap_counts, ["text"], [desc("count"), F.length("key"), "key"], count
    ).select("text", "key")


def _char_tokens_sql(name: str) -> str:
    """Build SQL that encodes each (character, occurrence number) as an integer, so the tokens form a set."""
    occurrences = f"sequence(1L, length({name}) - length(replace({name}, letter)))"
    encode_char = (
        f"letter -> transform({occurrences}, nth -> shiftleft(nth, 21) + ascii(letter))"
    )
    return f"flatten(transform(array_distinct(split({name}, '')), {encode_char}))"


def _with_signatures(
    rows: DataFrame, name: str, frequent_tokens: list[int]
) -> DataFrame:
    """Add the string's length, its ``tokens`` sorted rarest first, and token and bigram bitmaps as long columns.

    A token in ``frequent_tokens`` is renumbered by its rank in that list and gets a dedicated bit. Other tokens keep
    their much larger ids and are hashed to shared bits. A bit set in only one of two strings implies at least one
    token or bigram that they do not share.
    """
    frequent_array = (
        f"array({', '.join(f'{token}L' for token in frequent_tokens or [0])})"
    )
    rarity = (
        f"token -> coalesce(nullif(array_position({frequent_array}, token), 0), token)"
    )
    token_bit = f"if(token <= {len(frequent_tokens)}, token - 1, pmod(hash(token), {64 * _BITMAP_WORDS}))"
    bigram_bit = f"start -> pmod(hash(substr(concat(' ', {name}, ' '), start, 2)), {64 * _BITMAP_WORDS})"
    bigrams = f"transform(sequence(1, length({name}) + 1), {bigram_bit}) as bigrams"
    bitmap_words = (
        f"aggregate(filter({kind}, bit -> bit div 64 = {word}), 0L, (mask, bit) -> mask | shiftleft(1L, bit % 64))"
        f" as {name}_{kind}{word}"
        for kind in ("bits", "bigrams")
        for word in range(_BITMAP_WORDS)
    )
    return (
        rows.selectExpr(
            "*",
            f"sort_array(transform({_char_tokens_sql(name)}, {rarity}), false) as tokens",
        )
        .selectExpr(
            "*", f"transform(tokens, token -> int({token_bit})) as bits", bigrams
        )
        .selectExpr(
            *rows.columns, "tokens", f"length({name}) as {name}_length", *bitmap_words
        )
    )


def _exhaustive_candidate_pairs(
    texts: DataFrame,
    keys: DataFrame,
    measure: Similarity,
    cutoff: float,
    n_text_salts: int,
    n_key_salts: int,
    n_partitions: int,
) -> DataFrame:
    """Return every pair that can reach the text's ``floor`` score, plus some false positives."""
    frequencies = (
        keys.selectExpr(f"explode({_char_tokens_sql('key')}) as token")
        .groupBy("token")
        .count()
    )
    frequent_tokens = [
        row.token
        for row in frequencies.orderBy(desc("count"), "token").take(64 * _BITMAP_WORDS)
    ]

    def band_sql(length: str) -> str:
        return f"int(ln({length}) / ln({literal(_BAND_RATIO)}))"

    def min_length_sql(length: str, threshold: str) -> str:
        return f"greatest(ceil({length} * {threshold} / (2 - {threshold}) - 1e-9), 1)"

    def min_overlap_sql(key_length: str) -> str:
        return f"ceil({measure.overlap.format(floor='floor', a='text_length', b=key_length)} - 1e-9)"

    def missing_bits_sql(name: str, other: str, kind: str = "bits") -> str:
        return " + ".join(
            f"bit_count({name}_{kind}{word} & ~{other}_{kind}{word})"
            for word in range(_BITMAP_WORDS)
        )

    def shared_rarer_bits_sql(word: int) -> str:
        rarer_mask = f"if(token < {64 * word + 64}, shiftleft(-1L, int(greatest(token - {64 * word}, 0))), 0L)"
        return f"(text_bits{word} & key_bits{word} & {rarer_mask})"

    def build_postings(rows: DataFrame, name: str, min_overlap: str) -> DataFrame:
        prefix = (
            f"slice(tokens, 1, int(greatest({name}_length - {min_overlap} + 1, 0)))"
        )
        has_exact_bitmap = f"tokens[0] <= {len(frequent_tokens)} as {name}_owns_bits"
        return rows.selectExpr(
            "*", has_exact_bitmap, f"posexplode({prefix}) as ({name}_skipped, token)"
        ).drop("tokens")

    # Probe every key length band that could reach the text's floor, sizing the prefix for the band's shortest key.
    min_length = min_length_sql("text_length", "floor")
    max_length = "text_length * (2 - floor) / floor + 1e-9"
    banded = _with_signatures(texts, "text", frequent_tokens).selectExpr(
        "*",
        f"explode(sequence({band_sql(min_length)}, {band_sql(max_length)})) as band",
    )
    probes = build_postings(
        banded,
        "text",
        min_overlap_sql(
            f"greatest({min_length}, floor(pow({literal(_BAND_RATIO)}, band)))"
        ),
    )
    index = build_postings(
        _with_signatures(keys, "key", frequent_tokens),
        "key",
        min_length_sql("key_length", literal(cutoff)),
    )

    # Replicate each side across the other side's salts, so a text and a key join on exactly one salt pair.
    probes = probes.selectExpr(
        "*",
        f"pmod(hash(text), {n_text_salts}) as text_salt",
        f"explode(sequence(0, {n_key_salts - 1})) as key_salt",
    )
    index = index.selectExpr(
        "*",
        f"{band_sql('key_length')} as band",
        f"explode(sequence(0, {n_text_salts - 1})) as text_salt",
        f"pmod(hash(key), {n_key_salts}) as key_salt",
    )

    join_keys = ["band", "token", "text_salt", "key_salt"]
    joined = probes.repartition(n_partitions, *join_keys).join(
        index.repartition(n_partitions, *join_keys).hint("shuffle_hash"), join_keys
    )
    max_overlap = (
        f"least(text_length - greatest(text_skipped, {missing_bits_sql('text', 'key')}),"
        f" key_length - greatest(key_skipped, {missing_bits_sql('key', 'text')}))"
    )
    # A single edit changes at most two bigrams.
    max_edits = f"int({measure.edits.format(floor='floor', a='text_length', b='key_length')} + 1e-9)"
    missing_bigrams = f"greatest({missing_bits_sql('text', 'key', 'bigrams')}, {missing_bits_sql('key', 'text', 'bigrams')})"
    is_duplicate = f"text_owns_bits and key_owns_bits and ({' | '.join(map(shared_rarer_bits_sql, range(_BITMAP_WORDS)))}) <> 0"
    is_candidate = f"{missing_bigrams} <= 2 * {max_edits} and {max_overlap} >= {min_overlap_sql('key_length')} and not ({is_duplicate})"
    pairs = joined.filter(
        f"if({is_candidate}, levenshtein(text, key, {max_edits}), -1) >= 0"
    ).select("text", "key", "floor")
    # Deduplicate by aggregating: Spark would push later score filters through distinct(), ahead of the cheap checks.
    return (
        pairs.repartition(n_partitions, "text", "key")
        .groupBy("text", "key")
        .agg(F.max("floor").alias("floor"))
    )
