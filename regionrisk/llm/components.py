"""Connected components for distributed graphs and for small in-memory graphs within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least

from regionrisk.llm.frames import (
    join_salted,
    salt,
    collect_salts,
    checkpoint_and_clean_up,
    checkpoint_with_metric,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes themselves are omitted.

    ``edges`` has a ``node`` and a smaller ``root`` of any orderable type, and should be cheap to read. Large-star and
    small-star steps (Kiveris et al., 2014) alternate until the graph is a star forest. No step increases the edge count
    or collects a node's adjacency list, and long chains shrink geometrically.
    """
    while True:
        reversed_edges = edges.select(
            col("root").alias("node"), col("node").alias("root")
        )
        symmetric_edges = (
            edges.select("node", "root").union(reversed_edges).select("*", salt("root"))
        )
        neighbour_stats = symmetric_edges.groupBy("node").agg(
            expr("min(root) low"), expr("max(root) high"), collect_salts()
        )
        is_unconverged = (col("low") < col("node")) & (col("low") != col("high"))
        neighbour_stats, num_unconverged = checkpoint_with_metric(
            neighbour_stats, count_if(is_unconverged)
        )
        if not num_unconverged:
            return neighbour_stats.filter("low < node").select(
                "node", col("low").alias("root")
            )
        larger_neighbours = join_salted(
            symmetric_edges.filter("root > node"), neighbour_stats, ["node"]
        )
        edges = checkpoint_and_clean_up(
            _small_star(
                larger_neighbours.select(
                    col("root").alias("node"), least("node", "low").alias("root")
                )
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    salted = edges.select("*", salt("root"))
    joined = join_salted(
        salted,
        salted.groupBy("node").agg(F.min("root").alias("low"), collect_salts()),
        ["node"],
    )
    return joined.selectExpr(
        "IF(root = low, node, root) AS node", "low AS root"
    ).distinct()


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the components of each (src, dst) edge in place. ``labels[i]`` is the smallest node connected to ``i``."""
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]
