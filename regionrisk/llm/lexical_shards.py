"""Partition a corpus into equal-sized shards, so that documents with the same terms tend to be co-located.

Each shard is a tiny fraction of a large corpus, so with random assignment it would hold none of a document's nearest
neighbours. Instead, documents are sorted by the MinHashes of their terms and split whenever a shard is full. Two
documents share each MinHash with probability equal to the Jaccard similarity of their terms, regardless of corpus size.

Boundaries are computed from three numbers per document (sketch, key and size). A bounded list of boundaries then routes
each text directly to its *range* of consecutive shards, so the texts are shuffled only once.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    rank,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from regionrisk.llm.batches import splitmix64, iter_slices, to_bytes
from regionrisk.llm.frames import checkpoint_with_metric, share

# Each document counts as at least this many bytes, which bounds the number of documents per shard.
MIN_DOCUMENT_BYTES = 1_024
# Limits the data collected and broadcast, at 24 bytes per range. With 100 TB of text, each range holds about 100 MB.
MAX_RANGES = 1 << 20

_SORT_COLUMNS = ["sketch", "key"]
_MIN_HASHES, _BITS_PER_HASH = 3, 21
_PERMUTATION_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = (string.whitespace + string.punctuation).encode()
_NORMALISATION_TABLE = bytes.maketrans(_SEPARATORS, bytes(len(_SEPARATORS))).lower()


def assign_shards(
    df: DataFrame, shard_bytes: int, max_ranges: int = MAX_RANGES
) -> DataFrame:
    """Add ``range_start`` and ``shard`` columns to a DataFrame of ``doc_id`` and non-null ``text``.

    A shard exceeds ``shard_bytes`` by less than the size of its last document, so a large group of duplicates spans
    several shards. Only rows with the same id and text are guaranteed to stay together. Shard assignment is independent
    of ``max_ranges`` and of input order and partitioning. Grouping by both new columns needs no additional shuffle.
    """
    doc_bytes = greatest(octet_length("text"), lit(MIN_DOCUMENT_BYTES)).cast("long")
    keyed_df = df.withColumns({"key": xxhash64("doc_id", "text"), "bytes": doc_bytes})
    sketch = arrow_udf(lambda texts: pa.array(_sketch_in_slices(texts)), "long")("text")
    boundaries = share(
        df.sparkSession,
        _compute_range_boundaries(
            keyed_df.withColumn("sketch", sketch), shard_bytes, max_ranges
        ),
    )

    def lookup_range(texts: pa.Array, keys: pa.Array) -> pa.Array:
        (lower_bounds, start_offsets), sketches = boundaries.value, _sketch_in_slices(
            texts
        )
        range_ids = (
            np.searchsorted(
                lower_bounds, np.rec.fromarrays([sketches, keys.to_numpy()]), "right"
            )
            - 1
        )
        return pa.StructArray.from_arrays(
            [sketches, start_offsets[range_ids]], ["sketch", "range_start"]
        )

    range_info = arrow_udf(lookup_range, "sketch long, range_start long")("text", "key")
    ranged_df = keyed_df.withColumn("place", range_info).select(
        *keyed_df.columns, "place.*"
    )
    range_window = Window.partitionBy("range_start").orderBy(*_SORT_COLUMNS)
    cumulative_bytes = F.sum("bytes").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    occurrence_number = row_number().over(range_window) - rank().over(range_window) + 1
    offset_df = ranged_df.withColumn(
        "before",
        col("range_start") + cumulative_bytes - occurrence_number * col("bytes"),
    )
    return offset_df.selectExpr(
        "doc_id", "text", "range_start", f"before div {shard_bytes:d} AS shard"
    )


def term_sketches(texts: pa.Array) -> np.ndarray:
    """Pack the low bits of several MinHashes of each text's terms into one integer. Texts with no terms get 0."""
    stems, bounds = _encode_stems(texts)
    hashes = splitmix64(stems)
    non_empty = np.flatnonzero(np.diff(bounds))
    sketches = np.zeros(len(texts), np.int64)
    for _ in range(_MIN_HASHES):
        hashes *= _PERMUTATION_MULTIPLIER
        min_hashes = np.minimum.reduceat(hashes, bounds[non_empty]).view(np.int64)
        sketches[non_empty] = sketches[non_empty] << _BITS_PER_HASH | min_hashes % (
            1 << _BITS_PER_HASH
        )
    return sketches


def _sketch_in_slices(texts: pa.Array) -> np.ndarray:
    return np.concatenate([term_sketches(chunk) for chunk in iter_slices(texts)])


def _encode_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word as an integer and return the encoded words with each text's offsets into them.

    Words are split on ASCII whitespace and punctuation, lowercased and truncated to eight bytes. Those bytes are read
    as a single integer, so no vocabulary is needed.
    """
    data, bounds = to_bytes(texts)
    normalised = np.insert(
        np.frombuffer(
            data.tobytes().translate(_NORMALISATION_TABLE) + bytes(8), np.uint8
        ),
        bounds,
        0,
    )
    word_boundaries = np.flatnonzero(np.diff(normalised != 0))
    starts = word_boundaries[::2] + 1
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    uint64_windows = np.ndarray(len(normalised) - 7, "<u8", normalised, strides=(1,))
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
    return uint64_windows[starts] << unused_bits, np.searchsorted(
        starts, bounds + np.arange(len(bounds))
    )


def _compute_range_boundaries(
    sketched_df: DataFrame, shard_bytes: int, max_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (sketch, key) lower bounds and byte offsets of at most ``max_ranges`` ranges of whole shards."""
    key_sizes_df = (
        sketched_df.groupBy(*_SORT_COLUMNS)
        .agg(F.sum("bytes").alias("bytes"))
        .orderBy(*_SORT_COLUMNS)
    )
    sorted_df, total_bytes = checkpoint_with_metric(
        key_sizes_df.withColumn("part", spark_partition_id()), F.sum("bytes")
    )
    range_bytes = shard_bytes * (total_bytes // (shard_bytes * max_ranges) + 1)
    by_range = _with_byte_offsets(sorted_df).groupBy(
        expr(f"before div {range_bytes:d}")
    )
    lower_bounds_df = by_range.agg(
        F.min(struct(*_SORT_COLUMNS, "before")).alias("first")
    ).select("first.*")
    sketches, keys, start_offsets = (
        column.to_numpy()
        for column in lower_bounds_df.toArrow().sort_by("before").columns
    )
    return np.rec.fromarrays([sketches, keys]), start_offsets


def _with_byte_offsets(sorted_df: DataFrame) -> DataFrame:
    """Add ``before``, the sum of ``bytes`` over all preceding rows.

    Only one row per sorted partition (``part``) goes through the global window.
    """
    partition_sizes = sorted_df.groupBy("part").agg(F.sum("bytes").alias("bytes"))
    partition_offsets = partition_sizes.select(
        "part",
        (F.sum("bytes").over(Window.orderBy("part")) - col("bytes")).alias(
            "part_start"
        ),
    )
    local_offset = F.sum("bytes").over(
        Window.partitionBy("part").orderBy(*_SORT_COLUMNS)
    ) - col("bytes")
    return sorted_df.join(broadcast(partition_offsets), "part").withColumn(
        "before", col("part_start") + local_offset
    )
