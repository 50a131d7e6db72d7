import random
import re
from itertools import product

import pytest

from oddsmith.llm import decontamination
from oddsmith.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from oddsmith.operators import lookups
from oddsmith.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    random_text,
    collect_retained_docs,
)

MATCH_COLUMNS = (
    "doc_id",
    "item_id",
    "start",
    "end",
    "item_word",
    "n_words",
    "n_substituted",
)


def make_benchmark_df(spark, items):
    return create_small_df(
        spark, [(*item, 7) for item in items], "item_id long, text string, doc_id int"
    )


def brute_force_alignments(text, item):
    """Yield matching spans by checking every window at every offset of the benchmark item in the text."""
    doc_words = list(re.finditer(r"\w+", text.lower()))
    item_words = re.findall(r"\w+", item.lower())
    window, max_mismatches = (
        (13, 2)
        if len(item_words) >= 13
        else (len(item_words), int(len(item_words) >= 8))
    )
    for offset in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 5 else ()
    ):
        overlap = range(max(0, -offset), min(len(item_words), len(doc_words) - offset))
        matches = {i for i in overlap if doc_words[i + offset][0] == item_words[i]}
        spans = []
        for window_start in range(overlap.start, overlap.stop - window + 1):
            window_matches = matches.intersection(
                range(window_start, window_start + window)
            )
            if len(window_matches) < window - max_mismatches:
                continue
            if spans and min(window_matches) <= spans[-1][1] + 1:
                spans[-1][1] = max(window_matches)
            else:
                spans.append([min(window_matches), max(window_matches)])
        for first, last in spans:
            n_substituted = len(set(range(first, last)) - matches)
            yield doc_words[first + offset].start(), doc_words[
                last + offset
            ].end(), first, last - first + 1, n_substituted


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_overlaps_match_brute_force(spark, monkeypatch, large_benchmark):
    if large_benchmark:
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 3)
    rng = random.Random(3)
    items = [
        *(random_text(size, size) for size in (5, 8, 11, 13, 14, 30, 60)),
        "la " * 15,
    ]
    items += [random_text(size, size) for size in (4, 7, 12)]

    def perturb(item):
        rate = rng.choice([0, 0.1, 0.2, 0.3])
        words = item.split()[rng.choice([0, 0, 3]) :]
        return rng.choice([" ", ",\n"]).join(
            "swap" if rng.random() < rate else word.upper() for word in words
        )

    def make_filler():
        return random_text(rng.random(), rng.choice([0, 2, 20]))

    rows = [
        (
            n,
            f"{make_filler()} {perturb(rng.choice(items))} {make_filler()} {perturb(rng.choice(items))}",
        )
        for n in range(70)
    ]
    rows += enumerate(items, 100)
    for words in map(str.split, (items[1], items[2], items[-1])):
        rows += [
            (200, " ".join([*words[:index], "swap", *words[index + 1 :]]))
            for index in range(len(words))
        ]
    result = find_overlaps(
        documents(spark, rows + rows[:9]),
        make_benchmark_df(spark, [*enumerate(items), (6, items[6])]),
    )

    pairs = product(rows, enumerate(items))
    expected = [
        (doc_id, n, *span)
        for (doc_id, text), (n, item) in pairs
        for span in brute_force_alignments(text, item)
    ]
    assert sort_null_safe(result.select(*MATCH_COLUMNS).collect()) == sort_null_safe(
        expected
    )
    assert {0, 1, 2, 6, 7, 9, 10} <= {row[1] for row in expected} and max(
        row[-1] for row in expected
    ) > 2


def test_drops_only_contaminated_rows(spark):
    suffix = " ".join(random_text(10, 40_000).split()[-13:])
    items = make_benchmark_df(
        spark,
        [
            (1, random_text(7, 20)),
            (None, random_text(8, 50)),
            (2, suffix),
            (3, None),
            (4, "word"),
        ],
    )
    contaminated_texts = {
        random_text(7, 45),
        random_text(8, 50),
        random_text(10, 40_000),
    }
    clean_df = drop_contaminated(documents(spark, EDGE_CASE_ROWS), items)
    assert collect_retained_docs(clean_df) == sort_null_safe(
        row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts
    )
    assert sorted(decontamination.find_short_items(items).collect()) == [
        (3, "", 0),
        (4, "word", 1),
    ]


def test_empty_input_returns_no_overlaps(spark):
    assert (
        find_overlaps(
            documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
    assert (
        find_overlaps(
            documents(spark, []), make_benchmark_df(spark, [(1, random_text(1, 20))])
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("######",))
