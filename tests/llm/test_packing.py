import os
from itertools import accumulate

import pytest
from hypothesis import given, settings, strategies

from oddsmith.llm import packing
from oddsmith.llm.packing import END_OF_TEXT, best_fit_pack, pack_documents
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_null_safe, random_text

COSTS = {4: 6, 10: 11, 16: 20}


def test_best_fit_opens_lowest_cost_per_token_bins_then_downsizes():
    # 13 needs the expensive large bin, 7 and 4 each open a cheap bin, 3 ties between two, and the last bin is downsized.
    assert best_fit_pack([3, 13, 4, 7, 2], COSTS) == ([0, 0, 2, 1, 1], [16, 10, 4])


@settings(deadline=None)
@given(strategies.lists(strategies.integers(1, 16), max_size=40))
def test_best_fit_matches_brute_force(lengths):
    assignments, bin_sizes, loads = {}, [], []
    for item, length in sorted(enumerate(lengths), key=lambda pair: -pair[1]):
        candidates = [
            (size - load, n)
            for n, (size, load) in enumerate(zip(bin_sizes, loads))
            if size - load >= length
        ]
        if not candidates:
            bin_sizes, loads = [*bin_sizes, 10 if length <= 10 else 16], [*loads, 0]
        assignments[item] = min(candidates)[1] if candidates else len(loads) - 1
        loads[assignments[item]] += length
    capacities = [min(size for size in COSTS if size >= load) for load in loads]
    assert best_fit_pack(lengths, COSTS) == (
        [assignments[item] for item in sorted(assignments)],
        capacities,
    )


@pytest.mark.parametrize("pool_tokens", [packing.POOL_TOKENS, 8000])
def test_packs_each_token_once_regardless_of_order_and_partitioning(
    spark, monkeypatch, encode, pool_tokens
):
    monkeypatch.setattr(packing, "ENCODE_BYTES", 5000)
    options = {"docs_per_shard": 200, "pool_tokens": pool_tokens}
    rows = EDGE_CASE_ROWS + [(n, random_text(n, n * 7 % 90)) for n in range(20, 500)]
    costs = {64: 80, 128: 130, 256: 290}

    sequences = pack_documents(documents(spark, rows), costs, **options).collect()

    actual = [
        (doc_id, offset, row.token_ids[end - length : end])
        for row in sequences
        for doc_id, offset, length, end in zip(
            row.doc_ids, row.doc_offsets, row.lengths, accumulate(row.lengths)
        )
    ]
    tokens = [(doc_id, [*encode(text), END_OF_TEXT]) for doc_id, text in rows]
    expected = [
        (doc_id, offset, ids[offset : offset + 256])
        for doc_id, ids in tokens
        for offset in range(0, len(ids), 256)
    ]
    assert sort_null_safe(actual) == sort_null_safe(expected)
    assert all(
        row.capacity == min(size for size in costs if size >= len(row.token_ids))
        for row in sequences
    )
    assert sum(row.n_tokens for row in sequences) > 0.9 * sum(
        row.capacity for row in sequences
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert (
        pack_documents(
            documents(spark, rows[::-1]).repartition(5), costs, **options
        ).collect()
        == sequences
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_rejects_out_of_vocabulary_end_id(spark):
    with pytest.raises(ValueError, match="no id 50256"):
        pack_documents(
            documents(spark, []),
            tokenizer_path=f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )
