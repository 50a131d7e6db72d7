"""Detect benchmark contamination in a corpus using spaced seeds, tolerating word substitutions.

A seed is the hash of the words selected by a fixed mask; words in the mask's gaps are ignored. Documents and
benchmark items are joined on seeds, and each hit is verified by comparing the surrounding words. Seeds are
pre-filtered during the scan with a Bloom filter built from the benchmark, so no text is shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count_if,
    expr,
    flatten,
    shiftrightunsigned,
    size,
)

from oddsmith.llm.corpus import (
    to_list_array,
    map_text_scores,
    slice_text_batches,
    select_texts,
    exclude_documents,
)
from oddsmith.llm.words import Words, split_words, top_bits
from oddsmith.operators.lookups import join_materialized
from oddsmith.workspace import materialize

# Cap the Bloom filter at 2 ** 22 64-bit blocks. Overfilling it adds false positives but never false negatives.
_MAX_FILTER_BITS = 22
_MARK_SHIFTS = (12, 18, 24, 30)
_SEEDS_AT_ONCE = 20_000
_SEEDS = (
    "doc_id long, text_hash long, n_words long, word long, seed long, rule_window long,"
    "context array<long>, starts array<long>, ends array<long>"
)


@dataclass(frozen=True)
class OverlapRule:
    """A rule under which texts overlap if ``window`` consecutive words have at most ``substitutions`` mismatches.

    In a mask, ``#`` marks a hashed word and ``-`` an ignored one. The masks must be lossless: for any placement
    of the substitutions, at least one mask must fit in the window without hashing a substituted word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-#-###", "####--##")

    def __post_init__(self) -> None:
        if any(
            len(mask) != self.span or mask[0] + mask[-1] != "##" for mask in self.masks
        ):
            raise ValueError("masks must be equally long, and begin and end with #")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.reach + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(hashed.isdisjoint(substituted) for hashed in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    @property
    def span(self) -> int:
        """The length of each mask."""
        return len(self.masks[0])

    @property
    def reach(self) -> int:
        """The maximum number of words a window can extend on either side of a seed it contains."""
        return self.window - self.span

    @property
    def offsets(self) -> list[list[int]]:
        """The hashed positions of each mask."""
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]


# Shorter items allow fewer substitutions.
RULES = (
    OverlapRule(),
    OverlapRule(8, 1, ("###-##", "##-###")),
    OverlapRule(5, 0, ("#####",)),
)


class _RuleSet:
    """Rules sorted by descending window size. ``reach`` is the furthest any window can start before a seed."""

    def __init__(self, rules: Sequence[OverlapRule]) -> None:
        self.rules = sorted(rules, key=lambda rule: -rule.window)
        self.window = self.rules[0].window
        self.reach = max(
            [
                self.rules[0].reach,
                *(
                    longer.window - 1 - rule.span
                    for longer, rule in pairwise(self.rules)
                ),
            ]
        )
        if self.window + self.reach > 62:
            raise ValueError("the window is too long for these masks")

    def setting(self, name: str, n_words: str) -> str:
        """Build a SQL CASE expression for attribute ``name`` of the rule that applies to an item of ``n_words``."""
        cases = (
            f"when {n_words} >= {rule.window} then {getattr(rule, name)}"
            for rule in self.rules
        )
        return f"case {' '.join(cases)} end"


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: Sequence[OverlapRule] = RULES
) -> DataFrame:
    """Return one row per passage that a document shares with an item of ``benchmark`` (``item_id``, ``text``).

    Case, punctuation and whitespace are ignored. A passage is a run of overlapping windows, with substituted words
    trimmed from both ends. ``start`` and ``end`` are its zero-based code point offsets in the document (end
    exclusive), ``item_word`` is the index of its first word in the item, and ``item_coverage`` is the fraction of
    the item it covers.

    Each item uses the rule with the longest window that fits in it. An item shorter than the longest window overall
    must match in full, within its rule's substitution limit. Items too short for any rule are not distinctive enough
    to indicate leakage; :func:`find_short_items` lists them. Duplicate documents or items do not produce duplicate
    passages, and the result is empty if either input is empty.
    """
    rule_set = _RuleSet(rules)
    seeds = _extract_seeds(
        _item_texts(benchmark), rule_set.rules, rule_set, _select_all_seeds
    )
    item_seeds = seeds.filter(f"rule_window = {rule_set.setting('window', 'n_words')}")
    renamed_cols = (
        "doc_id as item_id",
        "text_hash as item_hash",
        "n_words as item_words",
        "word as seed_word",
    )
    item_seeds = materialize(
        item_seeds.selectExpr(
            "seed", "rule_window", *renamed_cols, "context as item_context"
        )
    )
    window_sizes = {
        row.rule_window for row in item_seeds.select("rule_window").distinct().collect()
    }
    active_rules = [rule for rule in rule_set.rules if rule.window in window_sizes]

    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    candidates = _extract_seeds(
        select_texts(docs),
        active_rules,
        rule_set,
        lambda seeds: _probe_bloom_filter(seeds, bloom.value),
    )
    return _merge_windows(
        _verify_hits(
            join_materialized(
                candidates,
                item_seeds,
                ["seed", "rule_window"],
                ["doc_id", "word"],
                "inner",
            ),
            rule_set,
        )
    )


def find_short_items(
    benchmark: DataFrame, rules: Sequence[OverlapRule] = RULES
) -> DataFrame:
    """Return the ``item_id``, ``text`` and ``n_words`` of the distinct items that are too short for any rule."""
    n_words = (
        map_text_scores(lambda batch: np.diff(split_words(batch).bounds))
        .cast("long")
        .alias("n_words")
    )
    word_counts = _item_texts(benchmark).select(
        col("doc_id").alias("item_id"), "text", n_words
    )
    return word_counts.filter(col("n_words") < min(rule.window for rule in rules))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: Sequence[OverlapRule] = RULES
) -> DataFrame:
    """Drop documents that share a passage with the benchmark, preserving all columns.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and an empty benchmark drops nothing.
    """
    return exclude_documents(docs, find_overlaps(docs, benchmark, rules))


def _item_texts(benchmark: DataFrame) -> DataFrame:
    return select_texts(benchmark.selectExpr("item_id as doc_id", "text")).distinct()


def _extract_seeds(
    rows: DataFrame,
    rules: Sequence[OverlapRule],
    rule_set: _RuleSet,
    select_seeds: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the selected seeds of each text with their context words, null-padded beyond the text boundaries."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            for rule, offsets in (
                (rule, offsets) for rule in rules for offsets in rule.offsets
            ):
                seeds = words.grams(offsets)
                positions = words.in_one_text(select_seeds(seeds), rule.span)
                for chunk in np.array_split(
                    positions, len(positions) // _SEEDS_AT_ONCE + 1
                ):
                    yield _build_context_batch(
                        batch, words, chunk, seeds[chunk], rule, rule_set
                    )

    return rows.mapInArrow(scan_partition, _SEEDS)


def _build_context_batch(
    batch: pa.RecordBatch,
    words: Words,
    positions: np.ndarray,
    seeds: np.ndarray,
    rule: OverlapRule,
    rule_set: _RuleSet,
) -> pa.RecordBatch:
    text_idx = words.text_of(positions)
    low = words.bounds[text_idx]
    high = words.bounds[text_idx + 1]
    text_offset = words.text_starts[text_idx, None]
    context_idx = positions[:, None] + np.arange(-rule_set.reach, rule_set.window)
    clipped_idx = context_idx.clip(low[:, None], high[:, None] - 1)
    sizes = np.full(len(positions), context_idx.shape[1])
    context = pa.array(
        words.hashes[clipped_idx].view(np.int64).ravel(),
        mask=(context_idx != clipped_idx).ravel(),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(text_idx),
            "text_hash": batch["text_hash"].take(text_idx),
            "n_words": high - low,
            "word": positions - low,
            "seed": seeds.view(np.int64),
            "rule_window": np.full(len(positions), rule.window),
            "context": to_list_array(context, sizes),
            "starts": to_list_array(
                (words.starts[clipped_idx] - text_offset).ravel(), sizes
            ),
            "ends": to_list_array(
                (words.ends[clipped_idx] - text_offset).ravel(), sizes
            ),
        }
    )


def _select_all_seeds(seeds: np.ndarray) -> np.ndarray:
    return np.arange(len(seeds))


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's top bits select a block, and four groups of low bits each set one bit."""
    index_bits = min((16 * item_seeds.count() + 16).bit_length(), _MAX_FILTER_BITS)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _MARK_SHIFTS
    )
    blocks = item_seeds.groupBy(
        shiftrightunsigned("seed", 64 - index_bits).alias("slot")
    ).agg(expr(f"bit_or({bitmask}) as marks"))
    bloom = np.zeros(2**index_bits, np.uint64)
    blocks = blocks.toArrow()
    bloom[blocks["slot"].to_numpy()] = blocks["marks"].to_numpy().view(np.uint64)
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    blocks = bloom.take(top_bits(seeds, len(bloom).bit_length() - 1))
    candidates = np.flatnonzero(blocks)
    for shift in _MARK_SHIFTS:
        candidates = candidates[
            blocks[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _verify_hits(hits: DataFrame, rule_set: _RuleSet) -> DataFrame:
    """Verify every window around each seed hit. Bit ``i`` of a bitmask corresponds to word ``i`` of both contexts."""
    positions = range(rule_set.reach + rule_set.window)
    match_mask = " | ".join(
        f"if(context[{i}] = item_context[{i}], {2**i}L, 0L)" for i in positions
    )
    padding_mask = " | ".join(
        f"if(context[{i}] is null or item_context[{i}] is null, {2**i}L, 0L)"
        for i in positions
    )
    min_matches = f"least(item_words, {rule_set.window}) - {rule_set.setting('substitutions', 'item_words')}"
    first_window = f"shiftleft(1L, int(least(item_words, {rule_set.window}))) - 1"
    accepted_mask = " | ".join(
        f"if((outside & {window}) = 0 and bit_count(same & {window}) >= {min_matches}, same & {window}, 0L)"
        for window in (
            f"shiftleft(first_window, {i})" for i in range(rule_set.reach + 1)
        )
    )
    matched = (
        hits.selectExpr(
            "*",
            f"{match_mask} as same",
            f"{padding_mask} as outside",
            f"{first_window} as first_window",
        )
        # Use explode instead of a filter so the optimiser can't push the bitmask expressions into the join condition.
        .selectExpr(
            "*", f"explode(array_remove(array({accepted_mask}), 0L)) as matched"
        ).selectExpr(
            "*",
            "bit_count((matched & -matched) - 1) as first",
            "length(bin(matched)) - 1 as last",
        )
    )
    return matched.selectExpr(
        *(
            "doc_id",
            "text_hash",
            "item_id",
            "item_hash",
            "item_words",
            "word - seed_word as shift",
        ),
        f"seed_word + first - {rule_set.reach} as item_start",
        f"seed_word + last + 1 - {rule_set.reach} as item_end",
        "starts[first] as start",
        "ends[last] as end",
        "transform(filter(sequence(first, last), i -> getbit(same, i) = 0), i -> seed_word + i) as replaced",
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into passages. Each alignment partition is bounded by the item length."""
    alignment_cols = [
        "doc_id",
        "text_hash",
        "item_id",
        "item_hash",
        "item_words",
        "shift",
    ]
    window_spec = Window.partitionBy(*alignment_cols).orderBy("item_start", "item_end")
    prev_max_end = F.max("item_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = (
        windows.distinct()
        .withColumn("opens", col("item_start") > prev_max_end)
        .withColumn("passage", count_if("opens").over(window_spec))
    )
    length = F.max("item_end") - F.min("item_start")
    passages = numbered.groupBy(*alignment_cols, "passage").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("item_start").alias("item_word"),
        length.alias("n_words"),
        size(array_distinct(flatten(collect_set("replaced")))).alias("n_substituted"),
        (length / col("item_words")).alias("item_coverage"),
    )
    return passages.drop("item_hash", "item_words", "shift", "passage")
