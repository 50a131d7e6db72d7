"""Find the minimum-cost path through a chain of layers, breaking ties by the lexicographically smallest labels.

A layer has an arc between every pair of states, with a label and a cost that is infinite for a disallowed
transition. Arcs leaving the same state have distinct labels. Multiple chains are concatenated in the same arrays.

A backward pass computes each node's cost-to-go, which determines the optimal arcs. Nodes are then ranked by the
first 1, 2, 4, ... labels of their lexicographically smallest optimal path. Each round ranks the pairs of a node's
rank and the rank of the node it points to, then doubles the distance of every pointer (prefix doubling: Karp,
Miller and Rosenberg, 1972). Label sequences are never compared directly. The final ranks break ties between start
states, and the jump pointers give the node at any step of the selected path.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _RankedPaths(NamedTuple):
    """The best path's cost and rank per chain and start state, and each node's jump pointer per power of two."""

    costs: np.ndarray
    ranks: np.ndarray
    jumps: list[np.ndarray]


@dataclass(frozen=True)
class Chains:
    """``arcs[layer, source, target]`` holds a cost and a label; ``lengths`` is each chain's layer count, at least 1."""

    arcs: np.ndarray
    lengths: np.ndarray

    def least_paths(
        self, start_mask: np.ndarray, end_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the states before and after each layer on each chain's best path from an allowed start to its end."""
        n_states = self.arcs.shape[1]
        ranked = self._ranked(end_states)
        costs = np.where(start_mask, ranked.costs, np.inf)
        start_states = np.where(
            costs == costs.min(axis=1, keepdims=True), ranked.ranks, np.inf
        ).argmin(axis=1)
        first_layers = np.cumsum(self.lengths) - self.lengths
        nodes = np.repeat(first_layers * n_states + start_states, self.lengths)
        steps = self.steps()
        for power, jump in enumerate(ranked.jumps):
            nodes = np.where(steps >> power & 1, jump[nodes], nodes)
        return nodes % n_states, ranked.jumps[0][nodes] % n_states

    def as_layers(self) -> np.ndarray:
        """Collapse each chain into a single layer whose arcs are the chain's best paths, labelled by rank."""
        n_states = self.arcs.shape[1]
        chains_per_end_state = Chains(
            np.concatenate([self.arcs] * n_states), np.tile(self.lengths, n_states)
        )
        ranked = chains_per_end_state._ranked(
            np.repeat(np.arange(n_states), len(self.lengths))
        )
        return (
            np.dstack([ranked.costs, ranked.ranks])
            .reshape(n_states, -1, n_states, 2)
            .transpose(1, 2, 0, 3)
        )

    def steps(self) -> np.ndarray:
        """Return each layer's zero-based index within its chain."""
        return np.arange(len(self.arcs)) - np.repeat(
            np.cumsum(self.lengths) - self.lengths, self.lengths
        )

    def _ranked(self, end_states: np.ndarray) -> _RankedPaths:
        """Rank the optimal paths. A state before a layer is node ``layer * n_states + state``; end nodes come last."""
        costs = self.arcs[..., 0]
        labels = self.arcs[..., 1]
        (n_layers, n_states, _), ends = costs.shape, np.cumsum(self.lengths)
        next_layers = np.arange(1, n_layers + 1)
        next_layers[ends - 1] = n_layers + np.arange(len(ends))

        cost_to_go = np.full((n_layers + len(ends), n_states), np.inf)
        cost_to_go[next_layers[ends - 1], end_states] = 0
        for steps_from_end in range(1, self.lengths.max() + 1):
            layers = ends[self.lengths >= steps_from_end] - steps_from_end
            cost_to_go[layers] = (
                costs[layers] + cost_to_go[next_layers[layers], None]
            ).min(axis=2)
        optimal_labels = np.where(
            costs + cost_to_go[next_layers, None] == cost_to_go[:n_layers, :, None],
            labels,
            np.inf,
        )

        end_nodes = np.arange(n_layers * n_states, cost_to_go.size)
        jumps = [
            np.append(
                next_layers[:, None] * n_states + optimal_labels.argmin(axis=2),
                end_nodes,
            )
        ]
        ranks = _dense_ranks(
            np.append(optimal_labels.min(axis=2), np.full(len(end_nodes), -1))
        )
        for _ in range(int(self.lengths.max() - 1).bit_length()):
            ranks = _dense_ranks(ranks * len(ranks) + ranks[jumps[-1]])
            jumps.append(jumps[-1][jumps[-1]])
        return _RankedPaths(
            cost_to_go[ends - self.lengths],
            ranks.reshape(-1, n_states)[ends - self.lengths],
            jumps,
        )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]
