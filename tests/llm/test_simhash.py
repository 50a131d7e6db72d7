import random
import re

import numpy as np
import pytest
import xxhash

from oddsmith.llm import components, simhash
from oddsmith.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    measure_peak_memory,
    random_text,
    collect_retained_docs,
)
from tests.support import get_query_plan


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    fingerprint = sum(
        2**bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )
    return fingerprint - 2**64 * (fingerprint >= 2**63)


def brute_force_close_pairs(fingerprints, distance):
    bits = np.array(fingerprints).view(np.uint64)
    return [
        (fingerprints[i], fingerprints[j])
        for i, j in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= distance)
    ]


def component_roots(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    parent = {}

    def find(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        if low != high:
            parent[high] = low
    return {node: find(node) for node in parent}


@pytest.fixture(scope="module")
def corpus():
    """Return ``(doc_id, text, fingerprint, root)`` for edge-case rows and a chain of successively edited near-duplicates."""
    rows = list(EDGE_CASE_ROWS)
    words = random_text(1, 300).split()
    rng = random.Random(2)
    for doc_id in range(80, 20, -1):
        words[rng.randrange(300)] = "Edited"
        rows.append((doc_id, " ".join(words)))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = component_roots(brute_force_close_pairs(fingerprints, 3))
    assert len(roots) > 20
    return [
        (doc_id, text, fp, roots.get(fp, fp))
        for (doc_id, text), fp in zip(rows, fingerprints)
    ]


def smallest_id(corpus, root):
    return min(
        (
            doc_id
            for doc_id, _, _, group in corpus
            if group == root and doc_id is not None
        ),
        default=None,
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    result = simhash.near_duplicate_groups(
        documents(spark, [row[:2] for row in corpus])
    )
    expected = [
        (doc_id, fp, smallest_id(corpus, root)) for doc_id, _, fp, root in corpus
    ]
    assert sort_null_safe(result.collect()) == sort_null_safe(expected)


def test_deduplication_retains_one_row_per_group(spark, corpus):
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, [row[:2] for row in corpus])
    )
    expected = {
        (doc_id, text)
        for doc_id, text, _, root in corpus
        if doc_id == smallest_id(corpus, root)
    }
    assert get_query_plan(deduplicated_df).count("Exchange hashpartitioning(key") == 2
    assert collect_retained_docs(deduplicated_df) == sort_null_safe(expected)


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(1, 4096), (3, 4096), (3, 16), (5, 4096)]
)
def test_hamming_links_preserve_connected_components(
    spark, monkeypatch, request, distance, block_rows
):
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(300)] + [0] * 100
    neighbours = [
        fp ^ sum(2**bit for bit in rng.sample(range(64), distance + n % 2))
        for n, fp in enumerate(centres)
    ]
    fingerprints = [fp - 2**63 for fp in centres + neighbours]

    edges_df = simhash.hamming_links(
        create_small_df(spark, [[fp] for fp in fingerprints], "fingerprint long"),
        distance,
    )

    assert component_roots(edges_df.distinct().collect()) == component_roots(
        brute_force_close_pairs(fingerprints, distance)
    )


def test_connected_components_handles_long_paths_and_star_graph(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 200)
    shuffled = random.Random(1).sample(range(-900, -500), 400)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled, shuffled[1:]),
        *((9999, n) for n in range(1000, 1400)),
    ]
    edges_df = create_small_df(
        spark, [*edges, *edges[:9], (77_777, 77_777)], "node long, link long"
    )
    assert sort_null_safe(
        components.connected_components(edges_df).collect()
    ) == sort_null_safe(component_roots(edges).items())


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("n_words", range(6))
def test_shingles_span_long_whitespace_runs_and_long_words(n_words):
    for text in (
        (" " * 70_000).join("ABCDE"[:n_words]),
        "\n".join(letter * 70_000 for letter in "ABCDE"[:n_words]),
    ):
        assert simhash.simhash(
            f"{text}{' ' * 70_000}".encode()
        ) == reference_fingerprint(text)


def test_peak_memory_is_below_input_size_for_long_text():
    text = " ".join([random_text(1, 999)] * 400)
    encoded = text.encode()
    assert simhash.simhash(encoded) == reference_fingerprint(text)
    assert measure_peak_memory(lambda: simhash.simhash(encoded)) < len(encoded)
