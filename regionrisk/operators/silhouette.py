"""Silhouette scores using Euclidean distance. MLlib's evaluator uses squared distance, which gives different results.

A point's score is (b - a) / max(a, b), where a is its mean distance to the rest of its group and b is its smallest
mean distance to another group. The score is 0 for a singleton group, or if a and b are both 0.

The exact and approximate methods both score every point and return one row per group: its ``grouping`` index, its
``label`` as a string, its ``size`` and the mean ``silhouette`` of its points. Groups are processed in blocks of bounded
size, so any number of groups is supported.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, least, lit

from regionrisk.operators.cluster_quality import (
    GROUP_KEYS,
    unpivot_groupings,
    group_block_id,
    has_valid_group_count,
)
from regionrisk.operators.distance_totals import with_distance_totals
from regionrisk.operators.group_cells import sample_anchors, mean_distances
from regionrisk.operators.shape import union_by_name
from regionrisk.runtime import materialize, materialize_with_count

CELLS_PER_GROUP = 128
GROUPS_PER_BLOCK = 256


class Silhouette(NamedTuple):
    """Mean silhouette score over all points of a grouping. ``overall`` is None if ``has_valid_group_count`` fails."""

    row_count: int
    group_count: int
    overall: float | None


def estimate_silhouettes(
    points_df: DataFrame,
    features: Sequence[str],
    label_cols: Sequence[str],
    cells_per_group: int = CELLS_PER_GROUP,
    groups_per_block: int = GROUPS_PER_BLOCK,
) -> DataFrame:
    """Approximate per-group silhouette scores for several groupings, each given as a column of non-null labels.

    Points are scored against a summary of each group: weighted cells built from all its points (see ``group_cells``).
    The cost is linear in the number of points, no points are shuffled, and the error is typically a few thousandths.
    """
    members_df = unpivot_groupings(points_df, features, label_cols).selectExpr(
        "*", "1D weight", "double(NULL) a", "double(NULL) b"
    )
    anchors_df, group_count = materialize_with_count(
        sample_anchors(members_df, features, cells_per_group)
    )
    block_count = math.ceil(group_count / groups_per_block)
    for block_id in range(block_count):
        members_df = materialize(members_df) if block_id else members_df
        distances = mean_distances(
            members_df,
            features,
            anchors_df.filter(group_block_id(block_count) == block_id).collect(),
        )
        members_df = members_df.withColumns(
            {
                "a": coalesce("a", distances.own),
                "b": least("b", distances.nearest_other),
            }
        )
    return _aggregate_group_silhouettes(members_df)


def compute_exact_silhouettes(
    points_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    groups_per_block: int = GROUPS_PER_BLOCK,
) -> DataFrame:
    """Compute exact scores from all pairwise distances. Takes quadratic time, but never materialises pairs as rows."""
    members_df = unpivot_groupings(points_df, features, [label_col])
    # Deduplicate identical points into one weighted row so that duplicates cannot overflow a tile.
    weighted_df = members_df.groupBy("label", *features).agg(
        expr("double(count(*)) AS weight")
    )
    distinct_df = weighted_df.select(array(*features).alias("point"), "label", "weight")
    groups_df = materialize(
        members_df.groupBy(*GROUP_KEYS).agg(expr("count(*) AS size"))
    )
    group_count, point_count = groups_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()

    def compute_block_distances(block_df: DataFrame) -> DataFrame:
        sizes = dict(block_df.select("label", "size").collect())
        targets_df = (
            distinct_df
            if len(sizes) == group_count
            else distinct_df.filter(col("label").isin(*sizes))
        )
        totals_df = with_distance_totals(
            distinct_df, targets_df, point_count, sum(sizes.values()), list(sizes)
        )
        label_array = lit([*sizes]).cast("array<string>")
        size_array = lit([*sizes.values()]).cast("array<long>")
        return totals_df.withColumns(
            {"labels": label_array, "sizes": size_array}
        ).selectExpr(
            *distinct_df.columns,
            "array_min(transform(totals, (sum, at) -> IF(labels[at] = label, try_divide(sum, sizes[at] - 1), NULL))) a",
            "array_min(transform(totals, (sum, at) -> IF(labels[at] = label, NULL, sum / sizes[at]))) b",
        )

    block_count = max(math.ceil(group_count / groups_per_block), 1)
    partials_df = union_by_name(
        compute_block_distances(groups_df.filter(group_block_id(block_count) == i))
        for i in range(block_count)
    )
    distances_df = partials_df.groupBy(distinct_df.columns).agg(
        F.min("a").alias("a"), F.min("b").alias("b")
    )
    return _aggregate_group_silhouettes(distances_df.withColumn("grouping", lit(0)))


def collect_overall_silhouettes(
    group_scores_df: DataFrame, grouping_count: int = 1
) -> list[Silhouette]:
    """Collect one ``Silhouette`` per grouping from exact or approximate per-group scores."""
    summary_df = group_scores_df.groupBy("grouping").agg(
        F.sum("size"), count("*"), expr("sum(size * silhouette) / sum(size)")
    )
    silhouettes = {
        grouping: Silhouette(
            row_count,
            group_count,
            mean if has_valid_group_count(row_count, group_count) else None,
        )
        for grouping, row_count, group_count, mean in summary_df.collect()
    }
    return [
        silhouettes.get(grouping, Silhouette(0, 0, None))
        for grouping in range(grouping_count)
    ]


def _aggregate_group_silhouettes(distances_df: DataFrame) -> DataFrame:
    return distances_df.groupBy(*GROUP_KEYS).agg(
        expr("bigint(sum(weight)) AS size"),
        expr(
            "sum(weight * coalesce(try_divide(b - a, greatest(a, b)), 0)) / sum(weight) AS silhouette"
        ),
    )
