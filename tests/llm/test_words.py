import re
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from oddsmith.llm.corpus import slice_bounds, select_texts
from oddsmith.llm.words import MAX_WORD_LENGTH, split_words
from tests.llm.support import measure_peak_memory, random_text


@settings(deadline=None)
@given(
    strategies.lists(strategies.text("abÉ1 \n.!中 ", max_size=12), max_size=5),
    strategies.booleans(),
)
def test_words_and_offsets_match_regex_tokenizer(batch, keep_symbols):
    pattern = "[abé1]+|中" + "|[.!]+" * keep_symbols
    expected = [
        (n, *match.span(), match[0])
        for n, text in enumerate(batch)
        for match in re.finditer(pattern, text.lower())
    ]

    words = split_words(pa.array(batch, pa.string()), keep_symbols)

    text_indices = words.text_of(np.arange(len(words.hashes)))
    text_offsets = words.text_starts[text_indices]
    assert list(
        zip(text_indices, words.starts - text_offsets, words.ends - text_offsets)
    ) == [word[:3] for word in expected]
    tokens = [word[3] for word in expected]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize(
    "text",
    [
        "हिन्दी भाषा",
        "தமிழ் மொழி",
        "كَتَبَ الوَلَدُ",
        unicodedata.normalize("NFD", "résumé déçu"),
    ],
)
def test_combining_marks_do_not_split_words(text):
    for keep_symbols in (False, True):
        words = split_words(pa.array([text]), keep_symbols)
        assert [
            text[start - 1 : end - 1] for start, end in zip(words.starts, words.ends)
        ] == text.split()


def test_overlong_word_is_split_without_truncation():
    max_word = "x" * MAX_WORD_LENGTH
    unspaced, spaced = (
        split_words(
            pa.array([f"a {sep.join([max_word, max_word, 'rest'])} {max_word}"])
        )
        for sep in ("", " ")
    )
    assert (
        unspaced.hashes.tolist() == spaced.hashes.tolist() and len(unspaced.hashes) == 5
    )


def test_long_text_hashes_match_its_parts_with_bounded_memory():
    part = random_text(1, 1000)
    batch = pa.array([" ".join([part] * 300)])
    assert np.array_equal(
        split_words(batch).hashes, np.tile(split_words(pa.array([part])).hashes, 300)
    )
    assert measure_peak_memory(lambda: split_words(batch)) < 15 * 300 * len(part)


def test_slices_cover_all_rows_without_splitting_oversized_row():
    assert list(slice_bounds(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(slice_bounds(np.array([], int), 10)) == []


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("select 1 as doc_id, cast(x'61ff62' as string) as text")
    assert select_texts(corrupt_df).first().text == "a�b"
