"""Synthetic test documents, including edge cases."""

import random
import tracemalloc

from oddsmith.workspace import create_small_df

# Extra columns whose names collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "score",
    "text_hash",
    "fingerprint",
    "number",
    "count",
    "noise",
    "_salt",
    "part",
)
EDGE_CASE_SCHEMA = ", ".join(
    ["doc_id long", "text string", *(f"{name} string" for name in COLLIDING_COLUMNS)]
)


def random_text(seed, n_words):
    """Generate random words so that texts with different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "tur",
        "ven",
        "sa",
        "é",
        "dor",
        "pli",
        "nu",
        "ö",
        "ber",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "Word"),
    (5, "İstanbul ΣΟΦΟΣ straße 中文字符 \N{BASKETBALL AND HOOP} x\x00y\r\nz"),
    (6, random_text(6, 60)),
    (6, random_text(6, 60)),
    (6, random_text(7, 45)),
    (None, random_text(8, 50)),
    (None, None),
    (-(2**63), random_text(9, 30)),
    (2**63 - 1, random_text(6, 60)),
    (10, random_text(10, 40_000)),
    (11, "x" * 30_000),
]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding the colliding columns."""
    return create_small_df(
        spark, [(*row, *COLLIDING_COLUMNS[:-1], None) for row in rows], EDGE_CASE_SCHEMA
    )


def sort_null_safe(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def measure_peak_memory(func):
    """Return the peak bytes allocated by Python and NumPy while calling ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def collect_retained_docs(df):
    """Return the sorted ``(doc_id, text)`` rows retained by a filter, asserting that other columns are unchanged."""
    assert df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    rows = df.collect()
    assert all(row[2:] == (*COLLIDING_COLUMNS[:-1], None) for row in rows)
    return sort_null_safe(row[:2] for row in rows)
