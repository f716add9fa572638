"""Sums of Euclidean distances from probe points to groups of points, without materializing a row per pair.

Probes and points are hashed into blocks of bounded size, regardless of their group. A task processes a tile (one probe
block paired with one point block) and returns one row of totals per probe.

Both tables have distinct rows of ``point`` (the coordinates), ``label`` (the point's group) and ``weight`` (the number
of points that the row represents).
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regionrisk.functions.sql_text import to_ddl

MIN_BLOCK_ROWS = 2_048
MAX_BLOCK_ROWS = 32_768
TILES_PER_CORE = 8
MAX_TILES_PER_TASK = 8

# Within a tile, distances are computed in chunks that fit in the CPU cache.
PROBES_PER_CHUNK = 128
POINTS_PER_CHUNK = 256

_KEY_SCHEMA = {"point": "array<double>", "label": "string", "weight": "double"}
_TILE_KEYS = ("probe_block", "point_block")


def with_distance_totals(
    probes: DataFrame,
    points: DataFrame,
    probe_count: int,
    point_count: int,
    labels: Sequence[str],
) -> DataFrame:
    """Add ``totals`` to each probe: the weighted sum of its distances to the points of each label in ``labels``.

    The counts are only used to size the blocks. If ``probes`` and ``points`` are the same object, the distance matrix
    is symmetric and only its upper-triangular tiles are computed, which halves the work.
    """
    is_symmetric = probes is points
    target_tiles = TILES_PER_CORE * points.sparkSession.sparkContext.defaultParallelism
    block_rows = min(
        max(math.sqrt(probe_count * point_count / target_tiles), MIN_BLOCK_ROWS),
        MAX_BLOCK_ROWS,
    )
    num_point_blocks = max(math.ceil(point_count / block_rows), 1)
    num_probe_blocks = (
        num_point_blocks
        if is_symmetric
        else max(math.ceil(probe_count / block_rows), 1)
    )
    num_tiles = (
        math.comb(num_point_blocks + 1, 2)
        if is_symmetric
        else num_probe_blocks * num_point_blocks
    )
    # Tiles are small in bytes but slow to compute, so Spark must not coalesce their partitions by size.
    num_partitions = max(min(num_tiles, target_tiles), num_tiles // MAX_TILES_PER_TASK)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ) -> GroupedData:
        replicated = df.selectExpr(
            *_KEY_SCHEMA,
            f"pmod(xxhash64(point, label), {num_blocks}) AS {block_col}",
            f"explode(sequence(0L, {num_other_blocks - 1}L)) AS {other_col}",
        )
        tile_rows = (
            replicated.where("probe_block <= point_block")
            if is_symmetric
            else replicated
        )
        return tile_rows.repartition(num_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    total_cols = [f"total_{index}" for index in range(len(labels))]
    schema = StructType.fromDDL(
        to_ddl(_KEY_SCHEMA | dict.fromkeys(total_cols, "double"))
    )
    arrow_schema = to_arrow_schema(schema)

    def process_tile(
        tile_key: tuple[pa.Scalar, ...], probe_rows: pa.Table, point_rows: pa.Table
    ) -> pa.Table:
        tile_totals = _compute_tile_totals(
            probe_rows,
            point_rows,
            labels,
            both_ways=is_symmetric and tile_key[0] != tile_key[1],
        )
        tables = [
            pa.table(
                [*rows.select(list(_KEY_SCHEMA)).columns, *totals.T],
                schema=arrow_schema,
            )
            for rows, totals in zip((probe_rows, point_rows), tile_totals)
        ]
        return pa.concat_tables([arrow_schema.empty_table(), *tables])

    probe_tiles = group_by_tile(
        probes, "probe_block", num_probe_blocks, "point_block", num_point_blocks
    )
    point_tiles = group_by_tile(
        points, "point_block", num_point_blocks, "probe_block", num_probe_blocks
    )
    totals_expr = expr(
        f"array({', '.join(f'sum({name})' for name in total_cols)}) AS totals"
    )
    return (
        probe_tiles.cogroup(point_tiles)
        .applyInArrow(process_tile, schema)
        .groupBy(*_KEY_SCHEMA)
        .agg(totals_expr)
    )


def _compute_tile_totals(
    probe_rows: pa.Table, point_rows: pa.Table, labels: Sequence[str], both_ways: bool
) -> list[np.ndarray]:
    """Return the probe-to-point distance totals and, if ``both_ways`` is set, the point-to-probe totals."""
    if not len(probe_rows) or not len(point_rows):
        return []
    probes = _to_matrix(probe_rows["point"])
    points = _to_matrix(point_rows["point"])
    probe_weights = _label_weights(probe_rows, labels)
    point_weights = _label_weights(point_rows, labels)
    probe_totals = np.zeros_like(probe_weights)
    point_totals = np.zeros_like(point_weights)

    # Compute |x - y|^2 = |x|^2 + |y|^2 - 2xy as one matrix product. Shrinking the norms makes equal points clip to 0.
    norm_scale = 1 - 1e-14
    left = np.column_stack(
        [probes, norm_scale * (probes**2).sum(axis=1), np.ones(len(probes))]
    )
    right = np.column_stack(
        [-2 * points, np.ones(len(points)), norm_scale * (points**2).sum(axis=1)]
    )
    for point_slice in _chunk_slices(len(points), POINTS_PER_CHUNK):
        right_chunk = np.ascontiguousarray(right[point_slice].T)
        for probe_slice in _chunk_slices(len(probes), PROBES_PER_CHUNK):
            distances = left[probe_slice] @ right_chunk
            np.sqrt(distances.clip(0, np.inf, out=distances), out=distances)
            probe_totals[probe_slice] += distances @ point_weights[point_slice]
            if both_ways:
                point_totals[point_slice] += distances.T @ probe_weights[probe_slice]
    return [probe_totals, point_totals] if both_ways else [probe_totals]


def _label_weights(rows: pa.Table, labels: Sequence[str]) -> np.ndarray:
    label_indices = (
        pc.index_in(rows["label"], pa.array(labels, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    return (label_indices[:, None] == np.arange(len(labels))) * rows[
        "weight"
    ].to_numpy()[:, None]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _chunk_slices(length: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]
