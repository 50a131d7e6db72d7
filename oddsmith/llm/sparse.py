"""Sparse count matrices in compressed sparse row (CSR) format, multiplied with Gustavson's algorithm (1978)."""

from dataclasses import dataclass

import numpy as np

from oddsmith.llm.corpus import ragged_range, slice_bounds

# Approximate number of product terms held in memory at once. A single row with more terms is not split.
TERMS_PER_BATCH = 2**17


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row ``i`` is the slice ``starts[i]:starts[i + 1]`` of ``columns`` (ascending) and ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> "Csr":
        """Build the incidence matrix of consecutive runs: row ``i`` has a 1 in each of the next ``lengths[i]`` columns."""
        starts = np.append(0, np.cumsum(lengths))
        return cls(
            starts,
            np.arange(starts[-1]),
            np.ones(starts[-1], np.int64),
            int(starts[-1]),
        )

    @classmethod
    def of_pairs(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> "Csr":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        return cls._of_cells(
            *np.unique(rows.astype(np.int64) * width + columns, return_counts=True),
            height,
            width
        )

    @property
    def height(self) -> int:
        """The number of rows."""
        return len(self.starts) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def transposed(self) -> "Csr":
        """Return the transpose."""
        order = np.argsort(self.columns, kind="stable")
        return Csr(
            _row_pointers(self.columns, self.width),
            self.rows()[order],
            self.values[order],
            self.height,
        )

    def __matmul__(self, right: "Csr") -> "Csr":
        """Multiply row by row: each output row sums the rows of ``right``, weighted by the left row's values."""
        row_idx = self.rows()
        n_terms = np.diff(right.starts)[self.columns]
        cells = [np.empty(0, np.int64)]
        sums = [np.empty(0, np.int64)]
        for start, end in slice_bounds(
            np.diff(np.append(0, np.cumsum(n_terms))[self.starts]), TERMS_PER_BATCH
        ):
            left_idx = slice(self.starts[start], self.starts[end])
            right_idx = ragged_range(
                right.starts[self.columns[left_idx]], n_terms[left_idx]
            )
            term_cells = (
                np.repeat(row_idx[left_idx] * right.width, n_terms[left_idx])
                + right.columns[right_idx]
            )
            batch_cells, batch_sums = sum_by_key(
                term_cells,
                np.repeat(self.values[left_idx], n_terms[left_idx])
                * right.values[right_idx],
            )
            cells.append(batch_cells)
            sums.append(batch_sums)
        return self._of_cells(
            np.concatenate(cells), np.concatenate(sums), self.height, right.width
        )

    @classmethod
    def _of_cells(
        cls, cells: np.ndarray, values: np.ndarray, height: int, width: int
    ) -> "Csr":
        rows = cells // max(width, 1)
        return cls(_row_pointers(rows, height), cells - rows * width, values, width)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the sum of ``values`` for each. Keys must be non-negative."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    group_starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    return sorted_keys[group_starts], np.add.reduceat(values[order], group_starts)


def _row_pointers(rows: np.ndarray, height: int) -> np.ndarray:
    return np.append(0, np.cumsum(np.bincount(rows, minlength=height)))
