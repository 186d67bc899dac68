"""Predicates and conversion helpers for scalar values."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce
from operator import and_, or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, translate, trim

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def null_safe_isin(value: ColumnOrName, candidates: Collection) -> Column:
    """Like ``isin`` but never null, so every row matches either the predicate or its negation.

    ``None`` in ``candidates`` matches null.
    """
    if isinstance(candidates, str):
        raise TypeError(f"pass a collection of values, not the text {candidates!r}")
    value = as_column(value)
    non_null_candidates = [
        candidate for candidate in candidates if candidate is not None
    ]
    if len(non_null_candidates) < len(candidates):
        return value.isNull() | value.isin(non_null_candidates)
    return value.isNotNull() & value.isin(non_null_candidates)


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or space-only strings."""
    return coalesce(trim(text) == "", lit(True))


def is_finite(number: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Spark sorts NaN above infinity."""
    number = as_column(number)
    return number.isNotNull() & (number > float("-inf")) & (number < float("inf"))


def is_positive(number: ColumnOrName) -> Column:
    """Return true for finite numbers greater than zero, and false otherwise."""
    return is_finite(number) & (as_column(number) > 0)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only ASCII letters, regardless of locale."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase only ASCII letters, regardless of locale."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def sum_of(left: Column, right: Column) -> Column:
    """Add two columns, ignoring null operands as the ``sum`` aggregate does."""
    return coalesce(left + right, right, left)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
