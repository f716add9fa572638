"""Cluster cohesion and separation metrics, computed from cluster centroids in two passes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, pmod, xxhash64

from regionrisk.functions.sql_text import quoted
from regionrisk.operators.joins import join_group_stats
from regionrisk.runtime import materialize_with_count

GROUP_KEYS = ("grouping", "label")
MEANS_PER_BLOCK = 1_024

# For scaled features, a distance this small is rounding error from averaging equal values and is treated as 0.
DISTANCE_EPSILON = 1e-12


@dataclass(frozen=True)
class ClusterQuality:
    """A grouping's within-cluster sum of squares, and two indices that are None unless ``has_valid_group_count``."""

    row_count: int
    group_count: int
    wcss: float
    calinski_harabasz: float | None
    davies_bouldin: float | None


def has_valid_group_count(row_count: int, group_count: int) -> bool:
    """Return whether there are at least two groups and at least one of them has more than one point."""
    return 2 <= group_count <= row_count - 1


def unpivot_groupings(
    points: DataFrame, features: Sequence[str], groupings: Sequence[str]
) -> DataFrame:
    """Return one row per point and grouping, with the ``grouping`` index, the point's ``label`` and its features."""
    labels_sql = ", ".join(f"string({quoted(name)})" for name in groupings)
    return points.selectExpr(
        f"posexplode(array({labels_sql})) AS (grouping, label)", *map(quoted, features)
    )


def group_block_id(num_blocks: int) -> Column:
    """Return a column that hashes each group into one of ``num_blocks`` blocks."""
    return pmod(xxhash64(*GROUP_KEYS), lit(num_blocks))


def measure_quality(
    points: DataFrame, features: Sequence[str], groupings: Sequence[str]
) -> dict[str, ClusterQuality]:
    """Compute ``ClusterQuality`` for each grouping (a column of non-null labels), in two passes shared by all."""
    members = unpivot_groupings(points, features, groupings)
    centre_sql = ", ".join(f"avg({quoted(name)})" for name in features)
    centres = members.groupBy(*GROUP_KEYS).agg(
        expr("count(*) AS size"), expr(f"array({centre_sql}) AS centre")
    )
    sq_dist_sql = " + ".join(
        f"power({quoted(name)} - centre[{axis}], 2)"
        for axis, name in enumerate(features)
    )
    group_stats = (
        join_group_stats(members, centres, GROUP_KEYS, "size")
        .groupBy(*GROUP_KEYS, "size", "centre")
        .agg(
            expr(f"sum({sq_dist_sql}) AS squares"),
            expr(f"avg(sqrt({sq_dist_sql})) AS radius"),
        )
    )
    totals = (
        _with_separation(group_stats, len(features))
        .groupBy("grouping")
        .agg(
            F.sum("size"),
            count("*"),
            expr(f"sum(IF(radius > {DISTANCE_EPSILON}, squares, 0))"),
            expr("sum(size * squared_gaps) / (2 * sum(size))"),
            avg("overlap"),
        )
    )
    metrics = {
        grouping: _build_quality_metrics(*values)
        for grouping, *values in totals.collect()
    }
    return {
        name: metrics.get(index, ClusterQuality(0, 0, 0.0, None, None))
        for index, name in enumerate(groupings)
    }


def _with_separation(group_stats: DataFrame, num_features: int) -> DataFrame:
    """Add the separation metrics ``overlap`` and ``squared_gaps`` to each group.

    ``overlap`` is the maximum Davies-Bouldin ratio to another group, and ``squared_gaps`` is the size-weighted sum of
    squared distances to all centroids. Groups are compared one block at a time, so neither all pairs nor all centroids
    have to be held in memory at once.
    """
    group_stats, group_count = materialize_with_count(group_stats)
    num_blocks = max(math.ceil(group_count / MEANS_PER_BLOCK), 1)
    by_block = group_stats.groupBy(
        "grouping", group_block_id(num_blocks).alias("block")
    )
    centre_blocks = by_block.agg(
        expr("collect_list(struct(size, centre, radius)) AS others")
    )
    dist_sql = (
        "sqrt("
        + " + ".join(
            f"power(centre[{axis}] - other.centre[{axis}], 2)"
            for axis in range(num_features)
        )
        + ")"
    )
    overlap_sql = (
        f"IF({dist_sql} > {DISTANCE_EPSILON}, (radius + other.radius) / {dist_sql}, 0)"
    )
    return (
        group_stats.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
        )
        .join(centre_blocks, ["grouping", "block"])
        .groupBy(*GROUP_KEYS, "size", "squares", "radius")
        .agg(
            expr(
                f"max(array_max(transform(others, other -> {overlap_sql}))) AS overlap"
            ),
            expr(
                f"sum(aggregate(others, 0D, (total, other) -> total + other.size * power({dist_sql}, 2))) squared_gaps"
            ),
        )
    )


def _build_quality_metrics(
    row_count: int, group_count: int, wcss: float, bcss: float, mean_overlap: float
) -> ClusterQuality:
    if not has_valid_group_count(row_count, group_count):
        return ClusterQuality(row_count, group_count, wcss, None, None)
    variance_ratio = (
        (bcss / (group_count - 1)) / (wcss / (row_count - group_count)) if wcss else 1.0
    )
    return ClusterQuality(row_count, group_count, wcss, variance_ratio, mean_overlap)
