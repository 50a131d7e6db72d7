"""Two string similarity metrics, each with bounds that let a fuzzy join prune candidate pairs."""

import difflib
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, length, levenshtein


@dataclass(frozen=True)
class Similarity:
    """A string similarity metric with scores in [0, 1].

    ``score(text, key, floor)`` may return null instead of a score below ``floor``. ``overlap`` and ``edits``
    are SQL templates for the minimum number of shared characters and the maximum edit distance at which
    strings of lengths ``a`` and ``b`` can still score ``floor``.
    """

    name: str
    score: Callable[[Column, Column, Column], Column]
    overlap: str
    edits: str


def _lcs_length(left: str, right: str) -> int:
    """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001)."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matched = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()


def gestalt(text: str, key: str, floor: float) -> float | None:
    """Return the gestalt similarity of two strings, or None if its upper bound is below ``floor``."""
    # The matching blocks form a common subsequence, so the LCS gives an upper bound at a tenth of the cost.
    if 2 * _lcs_length(text, key) / (len(text) + len(key)) < floor:
        return None
    return difflib.SequenceMatcher(None, key, text, autojunk=False).ratio()


def _gestalt_score(text: Column, key: Column, floor: Column) -> Column:
    def score(texts: pa.Array, keys: pa.Array, floors: pa.Array) -> pa.Array:
        return pa.array(
            map(gestalt, texts.to_pylist(), keys.to_pylist(), floors.to_pylist()),
            pa.float64(),
        )

    # Mark the UDF nondeterministic so that Spark doesn't evaluate it again for a filter on the score.
    return arrow_udf(score, "double").asNondeterministic()(text, key, floor)


def _edit_score(text: Column, key: Column, _floor: Column) -> Column:
    max_length = greatest(length(text), length(key))
    return (max_length - levenshtein(text, key)) / max_length


# Ratcliff/Obershelp similarity: twice the number of characters in matching blocks, divided by the total length.
GESTALT = Similarity(
    "gestalt",
    _gestalt_score,
    "{floor} * ({a} + {b}) / 2",
    "(1 - {floor}) * ({a} + {b})",
)

# Normalised Levenshtein similarity: 1 minus the edit distance divided by the length of the longer string.
EDIT = Similarity(
    "edit",
    _edit_score,
    "{floor} * greatest({a}, {b})",
    "(1 - {floor}) * greatest({a}, {b})",
)
