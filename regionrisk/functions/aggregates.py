"""Aliased aggregate expressions. With no non-null input, a sum is 0 and a mean or maximum is null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    count_if,
    element_at,
    expr,
    lit,
)

from regionrisk.functions.sql_text import quoted


def total(column: str, name: str | None = None) -> Column:
    """Return the sum of ``column``, aliased to ``name`` (default: the column name)."""
    return expr(f"coalesce(sum({quoted(column)}), 0) AS {quoted(name or column)}")


def mean(column: str, name: str | None = None) -> Column:
    """Return the mean of ``column``, aliased to ``name`` (default: the column name)."""
    return expr(f"avg({quoted(column)}) AS {quoted(name or column)}")


def maximum(column: str, name: str | None = None) -> Column:
    """Return the maximum of ``column``, aliased to ``name`` (default: the column name)."""
    return expr(f"max({quoted(column)}) AS {quoted(name or column)}")


def most_frequent(label: Column, labels: Sequence[str]) -> Column:
    """Return the most frequent label in a group, breaking ties by the order of ``labels``."""
    counts = array(*[count_if(label == candidate) for candidate in labels])
    return element_at(
        lit(list(labels)), array_position(counts, array_max(counts)).cast("int")
    )
