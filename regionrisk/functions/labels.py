"""Expressions that bin values into labels and map labels to text, colours or positions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    isnan,
    lit,
    lower,
    map_from_arrays,
    translate,
    try_element_at,
    when,
)


def band(
    value: Column, edges: Sequence[float], labels: Sequence, *, edge_goes_up: bool
) -> Column:
    """Bin the value by ascending ``edges`` and return the bin's label. Null and NaN return null.

    A value equal to an edge falls in the upper bin if ``edge_goes_up`` is true, otherwise in the lower bin.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    case_expr = when(value.isNull() | isnan(value), None)
    for edge, label in zip(edges, labels):
        case_expr = case_expr.when(
            value < edge if edge_goes_up else value <= edge, label
        )
    return case_expr.otherwise(labels[-1])


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up the key in a constant mapping, returning null if it is not found."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def label_position(label: Column, labels: Sequence[str]) -> Column:
    """Return the 1-based position of the label in ``labels``, or null if it is not found."""
    return lookup(label, {name: position for position, name in enumerate(labels, 1)})


def slugify(name: Column) -> Column:
    """Lowercase a name and replace spaces and slashes with underscores, for use in file names."""
    return translate(lower(name), " /", "__")


def display_name(column_name: Column) -> Column:
    """Convert a column name to title case: 'rainy_days' becomes 'Rainy Days'."""
    return initcap(translate(column_name, "_", " "))
