"""Deterministic train/test splits based on a seed and row keys, independent of row order and cluster size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, shiftright, struct, when, xxhash64

from oddsmith.schemas import MATCHUP_KEY

SEED = 420
TEST_SHARE = 0.2

_UNITS = {"game": ("game_id",), "row": MATCHUP_KEY}
_BITS_PER_PASS = 12
SORTABLE_ROWS = 10_000


@dataclass(frozen=True)
class Split:
    """Hash-based split holding out about ``test_share`` of rows. Unit 'game' keeps mirrored rows together; 'row' doesn't."""

    unit: str = "game"
    test_share: float = TEST_SHARE
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.unit not in _UNITS:
            raise ValueError(
                f"unit must be one of {', '.join(_UNITS)}, not {self.unit!r}"
            )
        if not 0 <= self.test_share < 1:
            raise ValueError(
                f"test_share must be at least 0 and below 1, not {self.test_share}"
            )

    def __str__(self) -> str:
        return f"{self.unit}:{self.test_share}:{self.seed}"

    @classmethod
    def parse(cls, text: str) -> "Split":
        """Parse a split specification such as ``game:0.2:420``."""
        unit, test_share, seed = text.split(":")
        return cls(unit, float(test_share), int(seed))

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add a ``split`` column with the value 'train' or 'test'."""
        hash_input = f"concat_ws(':', '{self.seed}', {', '.join(_UNITS[self.unit])})"
        return rows.selectExpr(
            "*",
            f"if(md5({hash_input}) < '{int(self.test_share * 16**4):04x}', 'test', 'train') as split",
        )


def split_by_game(
    rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column that holds out about ``test_share`` of the games, keeping mirrored rows together."""
    return Split("game", test_share, seed).apply(rows)


def split_exact_size(
    rows: DataFrame, key: Sequence[str], test_size: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column that holds out an exact number of uniformly sampled rows.

    A ``test_size`` below 1 is a fraction of the rows, rounded up; otherwise it is a row count. Each row's unique
    key is hashed and the lowest hashes are held out. The threshold is found from histograms, so the input is
    neither sorted nor shuffled, but it is scanned more than once and should be materialized.
    """
    if test_size < 0:
        raise ValueError(f"test_size must not be negative, not {test_size}")
    row_hash = xxhash64(lit(seed), *key).alias("ticket")
    n_rows = rows.count()
    n_test = (
        math.ceil(n_rows * Fraction(str(test_size)))
        if test_size < 1
        else min(int(test_size), n_rows)
    )
    if not n_test:
        return rows.withColumn("split", lit("train"))
    threshold = _select_nth_smallest(rows.select(row_hash, *key), n_test)
    is_test = struct(row_hash, *key) <= struct(
        *(lit(value).alias(name) for name, value in threshold.asDict().items())
    )
    return rows.withColumn("split", when(is_test, "test").otherwise("train"))


def _select_nth_smallest(hashes: DataFrame, rank: int) -> Row:
    """Return the row at 1-based ``rank``, using radix selection on the hash until few enough rows remain to sort."""
    shift = 64
    while rank > SORTABLE_ROWS and shift >= _BITS_PER_PASS:
        shift -= _BITS_PER_PASS
        hash_prefix = shiftright("ticket", shift)
        for bucket, count in sorted(hashes.groupBy(hash_prefix).count().collect()):
            if rank <= count:
                hashes = hashes.filter(hash_prefix == bucket)
                break
            rank -= count
    return hashes.orderBy(*hashes.columns).take(rank)[-1]
