"""Detect licence texts and notices in documents, with the coverage and span of each match.

Winnowing (Schleimer et al., 2003) selects a subset of each template's word trigrams as fingerprints. Every
document trigram is looked up in an inverted index of these fingerprints. Hits that agree on the template's
start position form a candidate, which is verified by a banded local alignment around that position. The scan
takes a single pass and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from oddsmith.llm.corpus import ragged_range, slice_text_batches, select_texts
from oddsmith.llm.license_templates import TEMPLATES, Template
from oddsmith.llm.words import Words, split_words, top_bits

GRAM_OFFSETS = (0, 1, 2)
# Any six consecutive words of a template contain a fingerprint. Short templates use a narrower window.
WINNOWING_WINDOW = 4
MAX_BAND = 32
MATCH, MISMATCH, GAP = 2, -1, -1
# The index is serialized with the task closure, so its size is capped.
MAX_TEMPLATE_WORDS = 16_000
MAX_INDEX_WORDS = 2_000_000

# Minimum fraction of a template's fingerprints that must fall within a candidate's band.
_MIN_VOTES = 0.1
_CELLS_PER_BATCH = 100_000
_PREFILTER_BITS = 20
# Each alignment is bit-packed into one integer, so taking the maximum selects the best. From high to low bits:
# score, matched word count, and the template row and band column where the alignment starts.
_SCORE, _MATCHED, _ROW = 2**40, 2**24, 2**8
_SCHEMA = (
    "doc_id long, license string, kind string, coverage double, matched_words long, start long, end long,"
    " identity double"
)


class Match(NamedTuple):
    """An alignment of a template with the words ``first .. last`` of a batch."""

    score: int
    coverage: float
    template: int
    matched: int
    first: int
    last: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return one row per document span that matches at least ``min_coverage`` of a template's words, in order.

    Case, punctuation and whitespace are ignored. ``start`` and ``end`` are zero-based code point offsets, end
    exclusive, and ``identity`` is the fraction of words in the span that match. The licence name must appear
    contiguously in the span. When matches mostly overlap, the one with the highest alignment score is kept; ties
    are broken by higher coverage, then by template order. Documents without a match, including empty ones, produce
    no rows, and duplicate rows produce duplicate matches. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    index = TemplateIndex(templates)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            if matches := index.best_matches(words, min_coverage):
                _, coverage, template_ids, n_matched, first, last = map(
                    np.array, zip(*matches, strict=True)
                )
                text_indices = words.text_of(first)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(text_indices),
                        "license": [
                            templates[template_id].license
                            for template_id in template_ids
                        ],
                        "kind": [
                            templates[template_id].kind for template_id in template_ids
                        ],
                        "coverage": coverage,
                        "matched_words": n_matched,
                        "start": words.starts[first] - words.text_starts[text_indices],
                        "end": words.ends[last] - words.text_starts[text_indices],
                        "identity": n_matched / (last - first + 1),
                    }
                )

    return (
        select_texts(docs).select("doc_id", "text").mapInArrow(scan_partition, _SCHEMA)
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on a tie."""
    reversed_windows = sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows)) + window - 1 - reversed_windows.argmin(axis=1)
    )


class TemplateIndex:
    """The templates' word hashes, and an inverted index from fingerprint to template and position."""

    def __init__(self, templates: Sequence[Template]) -> None:
        tokenized = [split_words(pa.array([template.text])) for template in templates]
        self.words = [words.hashes for words in tokenized]
        self.required = [
            [split_words(pa.array([phrase])).hashes for phrase in template.required]
            for template in templates
        ]
        lengths = np.array([len(words) for words in self.words])
        if (
            not 0 < lengths.sum() <= MAX_INDEX_WORDS
            or lengths.min() < len(GRAM_OFFSETS)
            or lengths.max() > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"templates need {len(GRAM_OFFSETS)} to {MAX_TEMPLATE_WORDS} words, {MAX_INDEX_WORDS} in all"
            )

        self.bands = (lengths // 4).clip(1, MAX_BAND)
        ngrams = [words.grams(GRAM_OFFSETS) for words in tokenized]
        positions = [
            winnow(hashes, np.clip(len(hashes) // 4, 1, WINNOWING_WINDOW))
            for hashes in ngrams
        ]
        self.n_fingerprints = np.array([len(selected) for selected in positions])
        fingerprints = np.concatenate(
            [
                hashes[selected]
                for hashes, selected in zip(ngrams, positions, strict=True)
            ]
        )
        order = np.argsort(fingerprints, kind="stable")
        self.fingerprints = fingerprints[order]
        self.places = np.concatenate(positions)[order]
        self.templates = np.repeat(np.arange(len(templates)), self.n_fingerprints)[
            order
        ]

    def best_matches(self, words: Words, min_coverage: float) -> list[Match]:
        """Return the matches in a batch of texts, dropping those mostly covered by better matches."""
        accepted = []
        is_covered = np.zeros(len(words.hashes), bool)
        for match in sorted(
            self._matches(words, min_coverage),
            key=lambda match: (-match.score, -match.coverage),
        ):
            span = slice(match.first, match.last + 1)
            phrases, span_bytes = (
                self.required[match.template],
                words.hashes[span].tobytes(),
            )
            if is_covered[span].mean() < 0.5 and all(
                phrase.tobytes() in span_bytes for phrase in phrases
            ):
                is_covered[span] = True
                accepted.append(match)
        return sorted(accepted, key=lambda match: match.first)

    def _matches(self, words: Words, min_coverage: float) -> Iterator[Match]:
        for template_id, text_indices, starts in self._candidates(words):
            template_words = self.words[template_id]
            band = self.bands[template_id]
            for chunk in np.array_split(
                np.arange(len(text_indices)),
                len(text_indices) * (2 * band + 1) // _CELLS_PER_BATCH + 1,
            ):
                alignments = align(
                    template_words, words, text_indices[chunk], starts[chunk], band
                )
                for score, n_matched, first, last in alignments[
                    alignments[:, 1] / len(template_words) >= min_coverage
                ].tolist():
                    yield Match(
                        score,
                        n_matched / len(template_words),
                        template_id,
                        n_matched,
                        first,
                        last,
                    )

    def _candidates(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each template that has candidates, with their text indices and estimated start positions."""
        ngrams = words.grams(GRAM_OFFSETS)
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[top_bits(self.fingerprints, _PREFILTER_BITS)] = True
        probes = words.in_one_text(
            np.flatnonzero(prefilter.take(top_bits(ngrams, _PREFILTER_BITS))),
            len(GRAM_OFFSETS),
        )
        low, high = (
            self.fingerprints.searchsorted(ngrams[probes], side)
            for side in ("left", "right")
        )
        postings = ragged_range(low, high - low)
        hits = np.repeat(probes, high - low)

        for template_id in np.unique(self.templates[postings]).tolist():
            mask = self.templates[postings] == template_id
            text_indices = words.text_of(hits[mask])
            starts = hits[mask] - self.places[postings[mask]]
            diagonals = text_indices * 2**40 + starts
            unique_diagonals, first_indices = np.unique(diagonals, return_index=True)
            sorted_diagonals = np.sort(diagonals)
            band = self.bands[template_id]
            votes = sorted_diagonals.searchsorted(
                unique_diagonals + band, "right"
            ) - sorted_diagonals.searchsorted(unique_diagonals - band)
            selected = first_indices[
                votes >= _MIN_VOTES * self.n_fingerprints[template_id]
            ]
            if len(selected):
                yield template_id, text_indices[selected], starts[selected]


def align(
    template_words: np.ndarray,
    words: Words,
    text_indices: np.ndarray,
    starts: np.ndarray,
    band: int,
) -> np.ndarray:
    """Run Smith-Waterman alignment vectorized over candidates, each within ``band`` words of its diagonal.

    Returns one row per candidate: the score, the matched word count, and the first and last matched positions.
    """
    columns = np.arange(2 * band + 1)
    text_start = words.bounds[text_indices, None]
    text_end = words.bounds[text_indices + 1, None]
    gap_penalties = GAP * _SCORE * columns
    cells = np.zeros((len(text_indices), len(columns)), np.int64)
    best, last = np.zeros((2, len(text_indices)), np.int64)
    for row, word in enumerate(template_words):
        positions = starts[:, None] + (row - band) + columns
        is_match = (
            (words.hashes.take(positions, mode="clip") == word)
            & (text_start <= positions)
            & (positions < text_end)
        )
        base_cells = np.where(cells >= _SCORE, cells, row * _ROW + columns)
        next_cells = base_cells + np.where(
            is_match, MATCH * _SCORE + _MATCHED, MISMATCH * _SCORE
        )
        np.maximum(
            next_cells[:, :-1], cells[:, 1:] + GAP * _SCORE, out=next_cells[:, :-1]
        )
        cells = (
            np.maximum.accumulate(next_cells - gap_penalties, axis=1) + gap_penalties
        )
        row_best = cells.max(axis=1)
        last = np.where(row_best > best, positions[:, 0] + cells.argmax(axis=1), last)
        best = np.maximum(best, row_best)
    first = starts + best % _MATCHED // _ROW - band + best % _ROW
    return np.stack([best // _SCORE, best % _SCORE // _MATCHED, first, last], axis=1)
