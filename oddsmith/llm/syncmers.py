"""Document fingerprints from closed syncmers (Edgar, 2021), as Spark SQL expressions.

A k-mer is a sequence of ``k`` consecutive words. It is a closed syncmer if its first or last s-mer has the
smallest hash of all its s-mers. That depends only on the k-mer itself, so a shared passage has the same anchors in
every document, regardless of context. Any ``2k - s - 1`` consecutive words contain at least one anchor.

A fingerprint is a struct of two parallel arrays: the anchors' zero-based word ``positions`` and their ``hashes``.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from oddsmith.llm.corpus import select_texts

K, S = 5, 2

# Words are split on whitespace. Kana and Han are written without it, so each of their characters counts as a word.
_WORD_PATTERN = r"[\u3040-\u9FFF]|[^\x00-\x20\u3040-\u9FFF]+"
# For sorting, an anchor is packed into a long: part of its hash, its side, and its position in the low bits.
_SIDE_BIT = 30


def fingerprint_documents(docs: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Return each row's ``doc_id`` and :func:`fingerprint`, in a single pass with no shuffle.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    return select_texts(docs).select(
        "doc_id", fingerprint(col("text"), k, s).alias("fingerprint")
    )


def fingerprint(text: Column, k: int = K, s: int = S) -> Column:
    """Return the closed syncmers of a whole text. Ties for the smallest hash go to the first or last s-mer.

    A text too short to have any gets a single anchor covering all its words. Null is treated as an empty text.
    """
    if not 1 <= s <= k - 2:
        raise ValueError("s must be from 1 to k - 2")

    def select_anchors(word_hashes: Column) -> Column:
        def ngram_hasher(size: int) -> Callable[[Column], Column]:
            return lambda i: xxhash64(F.slice(word_hashes, i + 1, size))

        def find_syncmers(smer_hashes: Column) -> Column:
            def has_minimum_at_edge(i: Column) -> Column:
                interior_min = reduce(
                    least, (smer_hashes[i + offset] for offset in range(1, k - s))
                )
                return least(smer_hashes[i], smer_hashes[i + (k - s)]) <= interior_min

            return F.filter(
                _indices(F.size(word_hashes) - (k - 1)), has_minimum_at_edge
            )

        def build_fingerprint(starts: Column) -> Column:
            positions = when(F.size(starts) > 0, starts).otherwise(array(lit(0)))
            hashes = when(
                F.size(starts) > 0, transform(starts, ngram_hasher(k))
            ).otherwise(array(xxhash64(word_hashes)))
            return struct(positions.alias("positions"), hashes.alias("hashes"))

        return _let(
            _let(
                transform(_indices(F.size(word_hashes) - (s - 1)), ngram_hasher(s)),
                find_syncmers,
            ),
            build_fingerprint,
        )

    words = regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)
    return _let(transform(words, lambda word: xxhash64(word)), select_anchors)


def fingerprint_to_hex(anchors: Column) -> Column:
    """Format a fingerprint for display or export: eight hex digits of each anchor's hash, in text order."""
    digits = transform(
        anchors["hashes"],
        lambda value: lpad(F.hex(shiftrightunsigned(value, 32)), 8, "0"),
    )
    return lower(array_join(digits, ""))


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor sets: 1 for identical texts, 0 for unrelated ones."""
    hash_sets = left["hashes"], right["hashes"]
    return F.size(array_intersect(*hash_sets)) / F.size(array_union(*hash_sets))


def shared_passages(left: Column, right: Column, k: int = K) -> Column:
    """Return matching passages as an array of (``left_word``, ``right_word``, ``n_words``), sorted by ``left_word``.

    Anchors that occur exactly once in each text are matched. Adjacent or overlapping matches with the same offset
    are merged into a passage, which may omit the first and last few words that the texts actually share.
    """

    def pack_anchors(anchors: Column, side: int) -> Column:
        def pack(anchor_hash: Column, position: Column) -> Column:
            return shiftleft(anchor_hash, _SIDE_BIT + 1).bitwiseOR(
                position + side * 2**_SIDE_BIT
            )

        return zip_with(anchors["hashes"], anchors["positions"], pack)

    def match_anchors(packed: Column) -> Column:
        def xor_with_neighbour(i: Column, step: int) -> Column:
            return shiftrightunsigned(
                packed[i].bitwiseXOR(get(packed, i + step)), _SIDE_BIT
            )

        def is_unique_pair(i: Column) -> Column:
            return (xor_with_neighbour(i, 1) == 1) & (
                least(xor_with_neighbour(i, -1), xor_with_neighbour(i, 2), lit(2)) > 1
            )

        def pack_offset_and_position(i: Column) -> Column:
            return shiftleft(packed[i + 1] - packed[i], 32) + packed[i].bitwiseAND(
                2**_SIDE_BIT - 1
            )

        return sort_array(
            transform(
                F.filter(_indices(F.size(packed) - 1), is_unique_pair),
                pack_offset_and_position,
            )
        )

    def merge_matches(matches: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                matches,
                lambda pair, i: coalesce(
                    F.abs(get(matches, i + step) - pair) > k, lit(True)
                ),
            )

        def build_passage(first: Column, last: Column) -> Column:
            left_word = first.bitwiseAND(2**_SIDE_BIT - 1)
            right_word = left_word + shiftright(first, 32) - 2**_SIDE_BIT
            return struct(
                left_word.alias("left_word"),
                right_word.alias("right_word"),
                (last - first + k).alias("n_words"),
            )

        return sort_array(
            zip_with(find_boundaries(-1), find_boundaries(1), build_passage)
        )

    return _let(
        _let(
            sort_array(concat(pack_anchors(left, 0), pack_anchors(right, 1))),
            match_anchors,
        ),
        merge_matches,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once and pass it to ``body``, so lambdas that reference it don't recompute it per element."""
    return transform(array(value), body)[0]


def _indices(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
