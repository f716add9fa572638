"""Euclidean k-means with multiple restarts that share the same passes over the data.

MLlib fits one restart at a time and does not accept initial centres, so twenty restarts for eight cluster counts would
scan the data thousands of times. Here one pass assigns every row for every unconverged restart, and Spark aggregates
the per-cluster sums. Restarts that reach identical centres are computed only once from then on.

Each restart samples its initial centres from all rows with k-means++ (Arthur and Vassilvitskii, 2007), using one pass
per centre for all restarts. Only centres and per-cluster sums are collected from the executors.

Features must be scaled, non-null double columns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from regionrisk.functions.sql_text import to_ddl
from regionrisk.operators.blocks import (
    RowBlocks,
    snap_to_grid,
    packed,
    exponential_sampling_keys,
)

COST_DIGITS = 11

# A squared shift this small is floating-point error from summation order: no row has changed cluster.
MIN_SQUARED_SHIFT = 1e-24


@dataclass(frozen=True)
class KMeansParams:
    """K-means hyperparameters. A restart converges once its centres' total squared shift is within ``tolerance``."""

    starts: int = 20
    seed: int = 42
    max_iterations: int = 300
    tolerance: float = 1e-4


@dataclass(frozen=True)
class Clustering:
    """The result of assigning each row to the nearest of ``centres``; the other fields describe that assignment.

    ``cost`` is the sum of squared distances to the cluster ``means``. An empty cluster's mean is its centre.
    ``iterations`` is the number of assignment passes.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float
    iterations: int = 1

    @property
    def shift(self) -> float:
        """The total squared distance that the next iteration would move the centres."""
        return float(((self.means - self.centres) ** 2).sum())


def fit_restarts(
    points: DataFrame,
    features: Sequence[str],
    cluster_counts: Sequence[int],
    params: KMeansParams = KMeansParams(),
) -> dict[int, list[Clustering]]:
    """Fit all restarts for each cluster count. With fewer distinct points than clusters, each point is a cluster."""
    with packed(points, features) as blocks:
        sampled_centres = sample_initial_centres(blocks, max(cluster_counts), params)
        initial_centres = [
            centres[:k] for k in cluster_counts for centres in sampled_centres
        ]
        fits = iter(
            _run_lloyd(blocks, initial_centres, params.max_iterations, params.tolerance)
        )
    return {k: [next(fits) for _ in range(params.starts)] for k in cluster_counts}


def sample_initial_centres(
    blocks: RowBlocks, k: int, params: KMeansParams = KMeansParams()
) -> np.ndarray:
    """Sample up to ``k`` distinct centres per restart. Any prefix is a valid initialisation for fewer clusters.

    Each is sampled from all distinct points, weighted by squared distance to the restart's nearest existing centre.
    """
    centres, shape = np.empty((params.starts, 0, blocks.width)), (
        params.starts,
        1 + blocks.width,
    )

    def sample_candidates(rows: np.ndarray) -> np.ndarray:
        rows, step = snap_to_grid(rows), centres.shape[1]
        sampling_keys = exponential_sampling_keys(
            rows,
            np.random.default_rng([params.seed, step]).integers(
                1 << 63, size=params.starts
            ),
        )
        for restart, chosen_centres in enumerate(centres if step else ()):
            sq_distances = (
                ((rows - chosen_centres[:, None]) ** 2).sum(axis=2).min(axis=0)
            )
            sampling_keys[restart] = np.divide(
                sampling_keys[restart],
                sq_distances,
                out=np.full(len(rows), np.inf),
                where=sq_distances > 0,
            )
        return np.column_stack(
            [sampling_keys.min(axis=1), rows[sampling_keys.argmin(axis=1)]]
        )

    def merge_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left.reshape(shape)
        right = right.reshape(shape)
        return np.where(left[:, :1] <= right[:, :1], left, right).ravel()

    for _ in range(k):
        selected = blocks.total(sample_candidates, add=merge_candidates)
        if selected is None:
            raise ValueError("There are no rows to cluster")
        if np.isinf(selected[0]):
            break
        centres = np.concatenate(
            [centres, selected.reshape(shape)[:, None, 1:]], axis=1
        )
    return centres


def best_restart_index(restarts: Sequence[Clustering]) -> int:
    """Return the index of the lowest-cost restart, breaking ties by lowest index."""
    return min(range(len(restarts)), key=lambda index: restarts[index].cost)


def refine_centres(
    points: DataFrame,
    features: Sequence[str],
    initial_centres: Sequence[np.ndarray],
    max_iterations: int = KMeansParams.max_iterations,
    tolerance: float = MIN_SQUARED_SHIFT,
) -> list[Clustering]:
    """Run Lloyd's algorithm over all rows from each set of initial centres, with one shared pass per iteration."""
    with packed(points, features) as blocks:
        return _run_lloyd(blocks, initial_centres, max_iterations, tolerance)


def with_clusters(
    points: DataFrame, features: Sequence[str], fits: Mapping[str, Clustering]
) -> DataFrame:
    """Add a cluster ID column named after each fit. For many centres, a UDF outperforms a huge generated expression."""
    centre_sets = {name: fit.centres for name, fit in fits.items()}

    def assign_clusters(*columns: pa.Array) -> pa.Array:
        rows = np.column_stack([column.to_numpy() for column in columns])
        cluster_ids = [
            _nearest_centre_indices(rows, centres).astype(np.int32)
            for centres in centre_sets.values()
        ]
        return pa.StructArray.from_arrays(cluster_ids, list(centre_sets))

    clusters = arrow_udf(assign_clusters, to_ddl(dict.fromkeys(fits, "int")))(*features)
    return (
        points.withColumn("_clusters", clusters)
        .select("*", "_clusters.*")
        .drop("_clusters")
    )


def _run_lloyd(
    blocks: RowBlocks,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float,
) -> list[Clustering]:
    unconverged = dict(enumerate(initial_centres))
    fits: dict[int, Clustering] = {}
    for iteration in range(1, max_iterations + 1):
        distinct_centres = {
            centres.tobytes(): centres for centres in unconverged.values()
        }
        fits_by_centres = dict(
            zip(distinct_centres, _assign_all(blocks, list(distinct_centres.values())))
        )
        for restart, centres in unconverged.items():
            fits[restart] = replace(
                fits_by_centres[centres.tobytes()], iterations=iteration
            )
        unconverged = {
            restart: fits[restart].means
            for restart in unconverged
            if fits[restart].shift > tolerance
        }
        if not unconverged:
            break
    return [fits[restart] for restart in range(len(initial_centres))]


def _assign_all(blocks: RowBlocks, centre_sets: list[np.ndarray]) -> list[Clustering]:
    """Assign all rows in one pass, aggregating the row count, coordinate sums and sum of squares per centre."""

    def compute_cluster_sums(rows: np.ndarray) -> np.ndarray:
        terms = np.column_stack([np.ones(len(rows)), rows, (rows**2).sum(axis=1)])
        return np.vstack(
            [_membership_matrix(rows, centres) @ terms for centres in centre_sets]
        )

    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    totals = blocks.total(compute_cluster_sums).reshape(end_offsets[-1], -1)
    return [
        _build_clustering(centres, sums)
        for centres, sums in zip(centre_sets, np.split(totals, end_offsets[:-1]))
    ]


def _build_clustering(centres: np.ndarray, totals: np.ndarray) -> Clustering:
    sizes = totals[:, 0]
    sums = totals[:, 1:-1]
    sum_squares = totals[:, -1]
    means = np.divide(
        sums, sizes[:, None], out=centres.astype(float), where=sizes[:, None] > 0
    )
    cost = max(math.fsum(sum_squares - (sums * means).sum(axis=1)), 0.0)
    # Round the cost so that restarts with the same clusters tie exactly, regardless of Spark's summation order.
    return Clustering(
        centres, means, sizes.astype(np.int64), float(f"{cost:.{COST_DIGITS}g}")
    )


def _nearest_centre_indices(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    return ((centres**2).sum(axis=1) + rows @ (-2 * centres.T)).argmin(axis=1)


def _membership_matrix(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a one-hot centres-by-rows matrix that marks each row's nearest centre."""
    return (
        _nearest_centre_indices(rows, centres) == np.arange(len(centres))[:, None]
    ).astype(float)
