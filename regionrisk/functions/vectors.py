"""Vector arithmetic between feature columns and constant vectors, using native expressions that support codegen."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_min, expr, lit, struct

from regionrisk.functions.sql_text import double_literal, quoted


def dot_product(features: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the feature columns."""
    pairs = zip(features, weights, strict=True)
    return expr(
        " + ".join(
            f"{quoted(name)} * {double_literal(weight)}" for name, weight in pairs
        )
    )


def squared_distance(features: Sequence[str], point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from the row's features to a constant point."""
    pairs = zip(features, point, strict=True)
    return expr(
        " + ".join(
            f"power({quoted(name)} - {double_literal(value)}, 2)"
            for name, value in pairs
        )
    )


def find_nearest(features: Sequence[str], points: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the nearest point's ``squared_distance`` and ``index``, breaking ties by lowest index."""
    candidates = [
        struct(
            squared_distance(features, point).alias("squared_distance"),
            lit(index).alias("index"),
        )
        for index, point in enumerate(points)
    ]
    return array_min(array(*candidates))
