"""Numeric SQL fragments. Plans with dozens of columns build much faster from SQL strings than from Columns."""

from collections.abc import Iterable


def literal(value: float) -> str:
    """Return an exact SQL double literal; a bare ``0.05`` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def array_literal(values: Iterable[float]) -> str:
    """Return an exact SQL literal for an array of doubles."""
    return f"array({', '.join(map(literal, values))})"


def finite_or_default(column: str, otherwise: str = "null") -> str:
    """Return SQL that replaces null, NaN and infinite values in the column with ``otherwise``."""
    return f"if(abs({column}) < double('inf'), {column}, {otherwise})"


def feature_array(columns: Iterable[str]) -> str:
    """Return SQL that assembles the columns into an array of doubles."""
    return f"array({', '.join(f'double({name})' for name in columns)})"


def dot(left: str, right: str) -> str:
    """Return SQL for the dot product of two arrays."""
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"
