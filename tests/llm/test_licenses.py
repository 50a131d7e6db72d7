import random

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm.license_templates import TEMPLATES, Template
from oddsmith.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    TemplateIndex,
    align,
    scan_licenses,
    winnow,
)
from oddsmith.llm.words import split_words
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_null_safe, random_text
from tests.support import get_query_plan


def test_detects_each_template_with_correct_span(spark):
    rows = [
        (n, f"{random_text(n, 30)}\n{template.text}\n{random_text(-n, 9)}")
        for n, template in enumerate(TEMPLATES)
    ]
    result = scan_licenses(documents(spark, rows))
    matches = sorted(result.collect())
    assert [(row.license, row.kind, row.coverage) for row in matches] == [
        (t.license, t.kind, 1) for t in TEMPLATES
    ]
    assert [rows[row.doc_id][1][row.start : row.end] for row in matches] == [
        t.text.strip(" \n./") for t in TEMPLATES
    ]
    assert "Exchange" not in get_query_plan(result)


def test_edited_license_matches_full_span_with_lower_coverage(spark):
    words = random_text(1, 100).split()
    edited = " * ".join(
        [
            *words[:20],
            "an",
            "owner",
            "named",
            "here",
            *words[20:50],
            *words[57:80],
            "x",
            *words[81:],
        ]
    )
    rows = [(1, f"see: {edited.upper()} end"), (2, " ".join(words[:50]))]
    matches = scan_licenses(
        documents(spark, rows), [Template("Own", "text", " ".join(words))]
    ).collect()
    assert matches == [(1, "Own", "text", 0.92, 92, 5, 5 + len(edited), 92 / 97)]


def test_handles_edge_cases_and_ignores_near_misses(spark):
    notice = "All rights reserved."
    long_text = random_text(1, 40_000)
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, f"{notice} {notice}")] * 2,
        (20, f"{long_text} {notice}"),
        (
            21,
            "Released under the Other License. Licensed under the Apache License, Version 1.1.",
        ),
        (22, "ends with all rights"),
        (23, "reserved seats"),
    ]
    matches = (
        scan_licenses(documents(spark, rows).coalesce(1))
        .select("doc_id", "start")
        .collect()
    )
    assert sort_null_safe(matches) == sort_null_safe(
        [(None, 0), (None, 21)] * 2 + [(20, len(long_text) + 1)]
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_distinguishes_similar_licenses(spark):
    expected = {
        "Licensed under the GNU Lesser General Public License, version 2.": [
            "LGPL-2.0"
        ],
        "Licensed under the GNU Lesser General Public License, version 2.1.": [
            "LGPL-2.1"
        ],
        "Licensed under the GNU Imaginary General Public License, version 2.": [],
        "GNU LIBRARY GENERAL PUBLIC LICENSE\n  Version 2, June 1991": ["LGPL-2.0"],
        "MOZILLA PUBLIC LICENSE\n  Version 1.1": ["MPL-1.1"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "This text is available under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
    }
    matches = scan_licenses(documents(spark, enumerate(expected))).collect()
    assert [
        [row.license for row in matches if row.doc_id == n]
        for n in range(len(expected))
    ] == list(expected.values())


def test_breaks_ties_by_template_order(spark):
    templates = [
        Template(name, "notice", "use as you like") for name in ("First", "Second")
    ]
    (row,) = scan_licenses(
        documents(spark, [(1, "Use as you like.")]), templates
    ).collect()
    assert row.license == "First"


def test_candidate_recall_is_at_least_90_percent():
    rng = random.Random(2)
    index = TemplateIndex(TEMPLATES)

    def perturb(text):
        return " ".join(
            rng.choices([word, "", "other", f"{word} more"], [88, 4, 4, 4])[0]
            for word in text.split()
        )

    words = split_words(
        pa.array([perturb(template.text) for template in TEMPLATES * 2])
    )
    doc_indices = np.arange(2 * len(TEMPLATES))
    actual = index.best_matches(words, 0.6)
    index.bands[:] = 100
    index._candidates = lambda _: (
        (template_id, doc_indices, words.bounds[:-1])
        for template_id in range(len(TEMPLATES))
    )
    expected = index.best_matches(words, 0.6)
    assert len(set(actual) & set(expected)) >= 0.9 * len(expected) > 100


def test_wide_band_alignment_matches_full_smith_waterman():
    rng = random.Random(5)
    template, *batch = (
        " ".join(rng.choices("abc", k=rng.randint(3, 12))) for _ in range(60)
    )
    words = split_words(pa.array(batch))
    alignments = align(
        split_words(pa.array([template])).hashes,
        words,
        np.arange(len(batch)),
        words.bounds[:-1],
        band=12,
    )
    for text, score in zip(batch, alignments[:, 0]):
        dp = np.zeros((13, 13))
        for i, template_word in enumerate(template.split(), 1):
            for j, doc_word in enumerate(text.split(), 1):
                pair_score = MATCH if template_word == doc_word else MISMATCH
                dp[i, j] = max(
                    0,
                    dp[i - 1, j - 1] + pair_score,
                    dp[i - 1, j] + GAP,
                    dp[i, j - 1] + GAP,
                )
        assert score == dp.max()


def test_winnowing_selects_rightmost_minimum_per_window():
    assert winnow(np.array([7, 4, 2, 1, 9, 5, 1, 9, 8, 8]), 4).tolist() == [3, 6]


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="templates need"):
        scan_licenses(documents(spark, []), [Template("Short", "notice", "two words")])
