import collections
import random
from itertools import product

import numpy as np
import pytest

from oddsmith.llm import jobs
from oddsmith.llm.chat_repair import (
    COUNT_COLUMNS,
    repair_conversations,
    explode_repaired_turns,
)
from oddsmith.llm.path_ranking import Chains
from oddsmith.llm.turn_edits import EditCosts
from oddsmith.operators import lookups
from oddsmith.workspace import materialize, create_small_df
from tests.llm.repairs_by_hand import reference_repair
from tests.support import load, get_query_plan, rows_of

# All chat turns in this module are synthetic test data.
ROLES = [
    *["user", "assistant"] * 4,
    "system",
    "system",
    "tool",
    "User",
    "unknown",
    "",
    None,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\n",
    "Yes.",
    "Yes.",
    "Why? \r\n",
    "so that",
    "Done. ",
    "é!",
]


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string, key string, count string, piece string, turns string"
    return create_small_df(spark, [(*row, "a", "b", "c", None) for row in rows], schema)


def generate_turns(seed, lengths):
    rng, rows = random.Random(seed), []
    for conv_id, length in zip([None, *range(len(lengths))], lengths):
        for index in range(length):
            turn = rng.choice([index, index, index, index + 1, 3 * index, None])
            text = (
                rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.3 else f"Turn {index}."
            )
            rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1] * 9 + [2]
            )
    rng.shuffle(rows)
    return rows


def reference_repairs(rows, costs=EditCosts()):
    grouped = collections.defaultdict(list)
    for conv_id, *fields in rows:
        grouped[conv_id].append(fields)
    return {
        conv_id: reference_repair(conv_rows, costs)
        for conv_id, conv_rows in grouped.items()
    }


def joined(repairs_df):
    merged = {}
    for row in sorted(rows_of(repairs_df), key=lambda row: row["piece"]):
        row["turns"] = [(turn["role"], turn["text"]) for turn in row["turns"]]
        acc = merged.get(
            row["conv_id"], dict.fromkeys(COUNT_COLUMNS, 0) | {"audit": "", "turns": []}
        )
        merged[row["conv_id"]] = {
            name: value + row[name] for name, value in acc.items()
        }
    return merged


@pytest.mark.parametrize("seed", range(20))
def test_path_ranking_selects_lexicographically_smallest_min_cost_path(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([1, 5, 2, 6])
    labels = rng.permuted(np.tile(np.arange(3), (14, 3, 1)), axis=2)
    arcs = np.stack([rng.random((14, 3, 3)) < 0.2, labels], axis=3).astype(float)
    src_states, dst_states = Chains(arcs, lengths).least_paths(
        np.ones((4, 3), bool), np.zeros(4, int)
    )
    for layers in np.split(np.arange(14), np.cumsum(lengths)[:-1]):
        paths = [
            arcs[layers, states, (*states[1:], 0)]
            for states in product(range(3), repeat=len(layers))
        ]
        expected = min(paths, key=lambda path: (path[:, 0].sum(), *path[:, 1]))
        actual = arcs[layers, src_states[layers], dst_states[layers]]
        assert (actual[:, 0].sum(), *actual[:, 1]) == (
            expected[:, 0].sum(),
            *expected[:, 1],
        )
        assert dst_states[layers].tolist() == [*src_states[layers][1:], 0]


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("assistant", "As I was"),
    ]
    repairs_df = repair_conversations(
        make_turns_df(spark, [(7, 2 * turn, *msg) for turn, msg in enumerate(messages)])
    )
    (row,) = repairs_df.collect()
    assert (row.is_whole, [row[name] for name in COUNT_COLUMNS], row.audit) == (
        True,
        [4, 0, 1, 1, 2, 5],
        "KKDRD",
    )
    assert row.turns == [
        (0, "system", "Be brief."),
        (2, "user", "Hi!"),
        (6, "assistant", "Hello."),
    ]
    assert (
        get_query_plan(
            repair_conversations(make_turns_df(spark, [(7, 0, "user", "Hi!")]))
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(3, 4, 1, 0), EditCosts(1, 1, 1, 1), EditCosts(0, 0, 1, 0)],
)
def test_repairs_match_reference(spark, costs):
    rows = [
        *generate_turns(1, [1 + n % 11 for n in range(600)]),
        (-1, 0, "user", "x" * 2_000_000 + "."),
    ]
    assert joined(
        repair_conversations(make_turns_df(spark, rows), costs)
    ) == reference_repairs(rows, costs)


@pytest.mark.parametrize(
    ("piece_turns", "costs"), [(3, EditCosts(1, 1, 1, 1)), (16, EditCosts())]
)
def test_chunked_repair_of_long_conversations_matches_reference(
    spark, monkeypatch, cut_groups_above, piece_turns, costs
):
    cut_groups_above(100)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 2000)
    rows = generate_turns(2, [40, 200, *range(1, 30)])
    repairs_df = materialize(
        repair_conversations(make_turns_df(spark, rows), costs, piece_turns)
    )
    expected = reference_repairs(rows, costs)
    assert joined(repairs_df) == expected
    assert (
        max(len(row.audit.replace("I", "")) for row in repairs_df.collect())
        == piece_turns
    )
    turns = [
        (conv_id, turn, *msg)
        for conv_id, repair in expected.items()
        for turn, msg in enumerate(repair["turns"])
    ]
    assert collections.Counter(
        map(tuple, explode_repaired_turns(repairs_df).collect())
    ) == collections.Counter(turns)


def test_job_repairs_every_conversation(spark, small_dir):
    rows = [tuple(row.values()) for row in load(small_dir, "conversations")]
    assert joined(jobs.conversation_repairs(spark, small_dir)) == reference_repairs(
        rows
    )


def test_handles_empty_input_and_extreme_turn_numbers(spark):
    assert repair_conversations(make_turns_df(spark, [])).collect() == []
    (row,) = repair_conversations(
        make_turns_df(
            spark, [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "user", "B.")]
        )
    ).collect()
    assert (row.gaps, row.audit) == (None, "KR")


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)
