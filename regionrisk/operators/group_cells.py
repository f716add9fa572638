"""Approximate mean distances from points to groups, by summarising each group as a few weighted Voronoi cells.

Anchors are sampled from a group's own points, and every point of the group is assigned to the cell of its nearest
anchor. Each cell stores the count, mean and variance of its points. These give the exact mean *squared* distance from
any point to the cell's points, from which the mean distance is approximated to second order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    collect_list,
    concat_ws,
    expr,
    lit,
    sort_array,
    struct,
    var_pop,
)

from regionrisk.operators.blocks import snap_to_grid, exponential_sampling_keys
from regionrisk.operators.cluster_quality import GROUP_KEYS
from regionrisk.operators.ranking import top_n_per_key

ANCHOR_SEED = 42

# Distances are computed in chunks of about this size, which fit in the CPU cache.
_DISTANCES_PER_CHUNK = 1 << 15


def sample_anchors(
    members: DataFrame, features: Sequence[str], max_anchors: int
) -> DataFrame:
    """Return one row per group, with up to ``max_anchors`` of its distinct points as ``anchors``.

    Sampling depends only on the points' values and is weighted towards outlying points, which would otherwise inflate
    a cell's variance. Each task emits only its local top candidates.
    """

    def select_top_candidates(candidates: pa.Table) -> pa.Table:
        columns = ["name", *GROUP_KEYS, "time", *features]
        ranked = candidates.group_by(columns, use_threads=False).aggregate([])
        ranked = ranked.sort_by([("name", "ascending"), ("time", "ascending")])
        group_ids = (
            ranked["name"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        return ranked.filter(
            np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
            < max_anchors
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = snap_to_grid(_to_matrix(batch.select(features).columns))
            sampling_keys = exponential_sampling_keys(points, [ANCHOR_SEED])[0] / (
                len(features) + (points**2).sum(axis=1)
            )
            candidates = {name: batch[name] for name in ("name", *GROUP_KEYS)} | dict(
                zip(features, points.T), time=sampling_keys
            )
            yield from select_top_candidates(pa.table(candidates)).to_batches()

    candidates = members.select(
        _group_name().alias("name"), *GROUP_KEYS, lit(0.0).alias("time"), *features
    )
    sampled = top_n_per_key(
        candidates.mapInArrow(sample_partition, candidates.schema).distinct(),
        ["name"],
        ["time"],
        max_anchors,
    )
    ranked = sort_array(collect_list(struct("time", array(*features).alias("point"))))
    return sampled.groupBy("name", *GROUP_KEYS).agg(ranked["point"].alias("anchors"))


def mean_distances(
    members: DataFrame, features: Sequence[str], groups: Sequence[Row]
) -> Column:
    """Summarise ``groups`` (rows from ``sample_anchors``) in one pass and return a struct of each member's distances.

    ``own`` is the mean distance to the rest of the member's group, and ``nearest_other`` is the smallest mean distance
    to another group in the same grouping. Either is null if ``groups`` has no such group.
    """
    group_names = pa.array([group.name for group in groups], pa.string())
    grouping_ids = np.array([g.grouping for g in groups])
    cells = _summarise_cells(
        members, features, group_names, [np.array(group.anchors) for group in groups]
    )
    slots, weights, variances = (
        cells[name].to_numpy() for name in ("slot", "weight", "variance")
    )
    means = _to_matrix(cells.select(features).columns)

    def estimate_mean_distances(
        name: pa.Array, grouping: pa.Array, *columns: pa.Array
    ) -> pa.Array:
        points = _to_matrix(columns)
        own_slots = pc.index_in(name, group_names).fill_null(-1).to_numpy()
        min_distances = np.full((2, len(points)), np.inf)
        for grouping_id in np.unique(grouping_ids):
            cell_idx = np.flatnonzero(grouping_ids[slots] == grouping_id)
            row_idx = np.flatnonzero(grouping.to_numpy() == grouping_id)
            group_slots, offsets = np.unique(slots[cell_idx], return_index=True)
            sizes = np.add.reduceat(weights[cell_idx], offsets)
            cell_stats = (means[cell_idx], variances[cell_idx], weights[cell_idx])
            for chunk in np.array_split(
                row_idx, len(row_idx) * len(cell_idx) // _DISTANCES_PER_CHUNK + 1
            ):
                totals = np.add.reduceat(
                    _estimate_distance_sums(points[chunk], *cell_stats), offsets, axis=1
                )
                is_own = own_slots[chunk, None] == group_slots
                distances = np.divide(
                    totals,
                    sizes - is_own,
                    out=np.full_like(totals, np.inf),
                    where=sizes > is_own,
                )
                min_distances[:, chunk] = [
                    distances.min(axis=1, where=mask, initial=np.inf)
                    for mask in (is_own, ~is_own)
                ]
        arrays = [pa.array(values, mask=np.isinf(values)) for values in min_distances]
        return pa.StructArray.from_arrays(arrays, ["own", "nearest_other"])

    return arrow_udf(estimate_mean_distances, "own double, nearest_other double")(
        _group_name(), "grouping", *features
    )


def _summarise_cells(
    members: DataFrame,
    features: Sequence[str],
    group_names: pa.Array,
    anchors: list[np.ndarray],
) -> pa.Table:
    """Return cell statistics for the given groups, sorted by ``slot`` (the group's index in ``group_names``)."""

    def assign_cells(name: pa.Array, *columns: pa.Array) -> pa.Array:
        points = _to_matrix(columns)
        slots = pc.index_in(name, group_names).fill_null(-1).to_numpy()
        cell_ids = np.zeros(len(points), np.int32)
        for slot in np.unique(slots[slots >= 0]):
            cell_ids[slots == slot] = _squared_distances(
                points[slots == slot], anchors[slot]
            ).argmin(axis=1)
        return pa.StructArray.from_arrays([slots, cell_ids], ["slot", "cell"])

    assigned = members.select(
        arrow_udf(assign_cells, "slot int, cell int")(_group_name(), *features).alias(
            "place"
        ),
        *features,
    )
    cells = assigned.groupBy("place.slot", "place.cell").agg(
        expr("double(count(*)) AS weight"),
        sum(map(var_pop, features)).alias("variance"),
        *[avg(name).alias(name) for name in features],
    )
    return (
        cells.toArrow()
        .filter(pc.field("slot") >= 0)
        .sort_by([("slot", "ascending"), ("cell", "ascending")])
    )


def _estimate_distance_sums(
    points: np.ndarray, means: np.ndarray, variances: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each point's total distance to each cell's points from the RMS, bias-corrected for a spherical cell."""
    sq_distances = _squared_distances(points, means)
    mean_square = sq_distances + variances
    bias_numerator = variances * (2 * sq_distances + variances) / (4 * points.shape[1])
    bias = np.divide(
        bias_numerator,
        mean_square**2,
        out=np.zeros_like(bias_numerator),
        where=bias_numerator > 0,
    )
    return np.sqrt(mean_square) * (1 - bias) * weights


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    # Shrink the norms slightly so that the distance between equal points clips to exactly 0.
    norms = (1 - 1e-14) * ((points**2).sum(axis=1)[:, None] + (others**2).sum(axis=1))
    return np.maximum(norms - 2 * points @ others.T, 0)


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in columns])


def _group_name() -> Column:
    return concat_ws(":", *GROUP_KEYS)
