"""Pack feature rows into cached matrix blocks for iterative algorithms."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MAX_COLLECTED_PARTIALS = 128
GRID_STEPS_PER_UNIT = 1e6

_SCHEMA = "numbers binary"


@dataclass(frozen=True)
class RowBlocks:
    """Wraps a DataFrame in which each row holds one Arrow batch of feature rows as a serialized matrix."""

    frame: DataFrame
    width: int
    partitions: int

    def total(
        self,
        map_fn: Callable[[np.ndarray], np.ndarray],
        max_partials: int = MAX_COLLECTED_PARTIALS,
        add: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    ) -> np.ndarray | None:
        """Apply ``map_fn`` to each block and reduce the results with ``add``. Return None if there are no rows.

        ``map_fn`` must return a fixed-size array, which is flattened, and ``add`` must be commutative and associative.
        Each task aggregates its own blocks. With more than ``max_partials`` partitions, a second stage merges the
        partial aggregates so that the amount collected to the driver stays bounded.
        """
        width = self.width
        partials_df = _sum_per_partition(
            self.frame, lambda values: map_fn(values.reshape(-1, width)).ravel(), add
        )
        if self.partitions > max_partials:
            partials_df = _sum_per_partition(
                partials_df.repartition(max_partials), lambda values: values, add
            )
        partial_sums = [np.frombuffer(row.numbers) for row in partials_df.collect()]
        return reduce(add, partial_sums) if partial_sums else None


@contextmanager
def packed(points: DataFrame, features: Sequence[str]) -> Iterator[RowBlocks]:
    """Pack non-null double columns into ``RowBlocks``, cached until the context exits. Lost blocks are recomputed."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_record_batch(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )

    features_df = points.select(*features)
    blocks_df = features_df.mapInArrow(pack_batches, _SCHEMA).persist()
    try:
        yield RowBlocks(blocks_df, len(features), features_df.rdd.getNumPartitions())
    finally:
        blocks_df.unpersist()


def snap_to_grid(rows: np.ndarray) -> np.ndarray:
    """Round values to a fine grid to suppress floating-point noise from distributed sums."""
    return np.rint(rows * GRID_STEPS_PER_UNIT) / GRID_STEPS_PER_UNIT + 0.0


def exponential_sampling_keys(rows: np.ndarray, seeds: Sequence[int]) -> np.ndarray:
    """Return an exponentially distributed key for each seed and row, derived only from the seed and the row's values.

    Dividing the keys by row weights and taking the minimum samples a row with probability proportional to its weight.
    Each task can compute a local minimum, and the overall result is independent of row order, partitioning and retries.
    """
    row_hashes = reduce(
        lambda acc, bits: _splitmix64(acc + bits), rows.view(np.uint64).T, np.uint64(0)
    )
    random_bits = _splitmix64(
        row_hashes + _splitmix64(np.array(seeds, np.uint64))[:, None]
    )
    return -np.log(((random_bits >> np.uint64(12)) + 0.5) / 2**52)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value with the SplitMix64 finalizer."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(multiplier)
    return mixed ^ mixed >> np.uint64(31)


def _sum_per_partition(
    df: DataFrame, map_fn: Callable[[np.ndarray], np.ndarray], add: Callable
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            map_fn(np.frombuffer(block.as_py()))
            for batch in batches
            for block in batch["numbers"]
        )
        if (first := next(partials, None)) is not None:
            yield _to_record_batch(reduce(add, partials, first))

    return df.mapInArrow(reduce_partition, df.schema)


def _to_record_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([[values.tobytes()]], names=["numbers"])
