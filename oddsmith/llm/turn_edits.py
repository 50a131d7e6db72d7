"""Edits that repair a conversation's role order, modelled as chains of layers for :mod:`path_ranking`.

A valid conversation is either empty, or an optional system turn followed by one or more user/assistant pairs.
Roles are matched by their first letter. Each turn is one layer, as is the end of the conversation; an arc is
zero or more inserts followed by one edit of the turn itself.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_position, arrow_udf, left, lit, when

from oddsmith.llm.corpus import to_list_array, slice_bounds
from oddsmith.llm.path_ranking import Chains

# Each state is named after the turn it expects next. A conversation starts in SYSTEM or USER, and ends in USER.
_SYSTEM, _FIRST_USER, _ASSISTANT, _USER = _STATES = range(4)
_EXPECTED_ROLE = ("system", "user", "assistant", "user")
_NEXT_STATE = (_FIRST_USER, _ASSISTANT, _USER, _ASSISTANT)

# A turn kind is a (condition, role initial) pair, with '?' for any other initial. An extra kind marks the end.
_KINDS = list(product(("sound", "truncated", "unusable"), "?sua"))
END_KIND = len(_KINDS)

_LAYER_SHAPE = (len(_STATES), len(_STATES), 2)
_LAYERS_PER_SLICE = 2**15


@dataclass(frozen=True)
class EditCosts:
    """Non-negative integer edit costs. Keeping a turn is free; a ``truncated`` turn costs extra unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                f"costs must not be negative, and an insert must cost something: {self}"
            )


class _Arc(NamedTuple):
    """A sequence of edits: its cost, one-letter edit codes, and each output turn's role (None if unchanged)."""

    cost: float = np.inf
    audit: str = ""
    roles: tuple[str | None, ...] = ()


def encode_turn_kind(role: Column, fault: Column) -> Column:
    """Encode a turn's kind as an integer. The kind alone determines the turn's possible edits."""
    condition = when(fault.isNull(), 0).when(fault == "truncated", 1).otherwise(2)
    return (4 * condition + array_position(lit(list("sua")), left(role, lit(1)))).cast(
        "int"
    )


def best_edits(
    costs: EditCosts, kinds: Column, entry_state: Column, exit_state: Column
) -> Column:
    """Find the minimum-cost edits for ``kinds`` between two states; null means the conversation's start or end.

    Returns a struct of ``cost``, ``audit`` and the output turns in ``made``. Each turn has its new ``role`` (null
    if unchanged) and its ``source``, a zero-based index into ``kinds`` (null for an insert).
    """
    arc_table, arcs = _build_arc_table(costs)
    audits = pa.array([arc.audit for arc in arcs])
    roles = pa.array([arc.roles for arc in arcs], pa.list_(pa.string()))
    insert_masks = pa.array(
        [[op == "I" for op in arc.audit.removesuffix("D")] for arc in arcs],
        pa.list_(pa.bool_()),
    )

    def compute_edits(
        kind_lists: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        flat_kinds = kind_lists.flatten().to_numpy()
        chains = _chains_from_kinds(kind_lists, arc_table)
        arc_ids = np.ravel_multi_index(
            (flat_kinds, *_best_path_states(chains, entry_states, exit_states)),
            arc_table.shape[:3],
        )
        output_roles = roles.take(arc_ids)
        chain_offsets = np.cumsum(chains.lengths) - chains.lengths
        turn_counts = output_roles.value_lengths().to_numpy()
        sources = pa.array(
            np.repeat(chains.steps(), turn_counts),
            pa.int32(),
            np.asarray(insert_masks.take(arc_ids).flatten()),
        )
        output_turns = pa.StructArray.from_arrays(
            [output_roles.flatten(), sources], ["role", "source"]
        )
        fields = {
            "cost": np.add.reduceat(
                arc_table[..., 0].ravel()[arc_ids], chain_offsets
            ).astype(np.int64),
            "audit": pc.binary_join(
                to_list_array(audits.take(arc_ids), chains.lengths), ""
            ),
            "made": to_list_array(
                output_turns, np.add.reduceat(turn_counts, chain_offsets)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return_type = (
        "cost long, audit string, made array<struct<role: string, source: int>>"
    )
    return _sliced_udf(compute_edits, return_type)(kinds, entry_state, exit_state)


def kinds_to_layer(costs: EditCosts, kinds: Column) -> Column:
    """Collapse a list of kinds into one layer with the cost and rank of the best edits for each pair of states."""
    arc_table, _ = _build_arc_table(costs)
    return _sliced_udf(
        lambda kind_lists: _collapse_chains(_chains_from_kinds(kind_lists, arc_table)),
        "array<double>",
    )(kinds)


def compose_layers(layers: Column) -> Column:
    """Compose a list of consecutive layers into a single layer."""
    return _sliced_udf(
        lambda layer_lists: _collapse_chains(_chains_from_layers(layer_lists)),
        "array<double>",
    )(layers)


def layer_boundary_states(
    layers: Column, entry_state: Column, exit_state: Column
) -> Column:
    """Return each layer's ``entry`` and ``exit`` state along the best path between two states."""

    def trace_path(
        layer_lists: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        chains = _chains_from_layers(layer_lists)
        return to_list_array(
            pa.StructArray.from_arrays(
                _best_path_states(chains, entry_states, exit_states), ["entry", "exit"]
            ),
            chains.lengths,
        )

    return _sliced_udf(trace_path, "array<struct<entry: long, exit: long>>")(
        layers, entry_state, exit_state
    )


def _sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that passes it a bounded number of layers per call."""

    def apply_in_slices(lists: pa.Array, *other_args: pa.Array) -> pa.Array:
        bounds = slice_bounds(lists.value_lengths().to_numpy(), _LAYERS_PER_SLICE)
        return pa.concat_arrays(
            [
                func(*(arg[low:high] for arg in (lists, *other_args)))
                for low, high in bounds
            ]
        )

    return arrow_udf(apply_in_slices, return_type)


def _chains_from_kinds(kind_lists: pa.Array, arc_table: np.ndarray) -> Chains:
    return Chains(
        arc_table[kind_lists.flatten().to_numpy()],
        kind_lists.value_lengths().to_numpy(),
    )


def _chains_from_layers(layer_lists: pa.Array) -> Chains:
    return Chains(
        layer_lists.flatten().flatten().to_numpy().reshape(-1, *_LAYER_SHAPE),
        layer_lists.value_lengths().to_numpy(),
    )


def _collapse_chains(chains: Chains) -> pa.Array:
    return to_list_array(
        chains.as_layers().ravel(), np.full(len(chains.lengths), np.prod(_LAYER_SHAPE))
    )


def _best_path_states(
    chains: Chains, entry_states: pa.Array, exit_states: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    start_masks = np.vstack(
        [np.eye(len(_STATES), dtype=bool), np.isin(_STATES, (_SYSTEM, _USER))]
    )
    return chains.least_paths(
        start_masks[entry_states.fill_null(-1).to_numpy()],
        exit_states.fill_null(_USER).to_numpy(),
    )


def _build_arc_table(costs: EditCosts) -> tuple[np.ndarray, list[_Arc]]:
    """Return each kind's layer and the arcs in matching order. A layer's audits are prefix-free, so ranks can replace them."""
    arcs = []
    for kind, from_state in product(range(END_KIND + 1), _STATES):
        candidates = list(_transitions(kind, from_state, costs))
        arcs += [
            min((arc for state, arc in candidates if state == to_state), default=_Arc())
            for to_state in _STATES
        ]
    audit_ranks = np.unique([arc.audit for arc in arcs], return_inverse=True)[1]
    return (
        np.column_stack([[arc.cost for arc in arcs], audit_ranks]).reshape(
            -1, *_LAYER_SHAPE
        ),
        arcs,
    )


def _transitions(kind: int, state: int, costs: EditCosts) -> Iterator[tuple[int, _Arc]]:
    """Yield the next state and arc of each candidate transition for a turn. A third insert would only form a cycle."""
    inserted = ()
    for _ in range(1 if state == _SYSTEM else 3):
        cost = costs.insert * len(inserted)
        audit = "I" * len(inserted)
        role = _EXPECTED_ROLE[state]
        if kind == END_KIND:
            if state == _USER:
                yield state, _Arc(cost, audit, inserted)
        else:
            condition, initial = _KINDS[kind]
            yield state, _Arc(cost + costs.delete, audit + "D", inserted)
            cost += costs.truncated * (condition == "truncated")
            if condition != "unusable" and role.startswith(initial):
                yield _NEXT_STATE[state], _Arc(cost, audit + "K", (*inserted, None))
            if condition != "unusable" and state != _SYSTEM:
                yield _NEXT_STATE[state], _Arc(
                    cost + costs.rerole, audit + "R", (*inserted, role)
                )
        state = _NEXT_STATE[state]
        inserted = (*inserted, role)
