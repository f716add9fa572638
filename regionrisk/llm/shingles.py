"""Encode texts as sorted sets of 64-bit word shingle tokens, using a global ordering with rare shingles first."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from regionrisk.llm.batches import (
    TokenizedTexts,
    iter_slices,
    split_words,
    to_numpy,
    rolling_hashes,
)

# Word counts are hashed into a fixed-size counter table, which is aggregated row by row.
_COUNTER_ROWS, _COUNTER_COLUMNS = 16, 1 << 16
_COUNTERS = _COUNTER_ROWS * _COUNTER_COLUMNS
_COUNT_SCHEMA = "row long, counts binary"
_COMMONNESS_BITS = 9


@dataclass(frozen=True)
class Shingler:
    """Builds shingles of ``width`` words, splitting on ASCII whitespace and lowercasing ASCII letters.

    A token's high bits hold the summed ``commonness`` (log frequency) of its words, and the remaining bits hold their
    hash. Any ordering would yield the same similar pairs; this one keeps frequent shingles out of each set's prefix.
    """

    width: int
    commonness: np.ndarray

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct tokens in ascending order.

        A text with fewer than ``width`` words yields a single shingle, and a text with no words yields an empty set.
        """
        words, hashes = _hash_words(texts)
        hashes, log_freqs = (
            hashes[words.ids],
            self.commonness[hashes % _COUNTERS][words.ids],
        )
        tokens = _build_shingle_tokens(hashes, log_freqs, self.width)
        return [
            (
                _sorted_unique(tokens[start : end - self.width + 1])
                if end - start >= self.width
                else _build_shingle_tokens(
                    hashes[start:end], log_freqs[start:end], max(end - start, 1)
                )
            )
            for start, end in pairwise(words.bounds.tolist())
        ]


def fit_shingler(texts: DataFrame, width: int) -> Shingler:
    """Fit a ``Shingler`` on word counts of the ``text`` column. Shuffle and collect sizes are bounded per task."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for words, hashes in map(_hash_words, iter_slices(batch["text"])):
                np.add.at(
                    counts,
                    hashes % _COUNTERS,
                    np.bincount(words.ids, minlength=len(hashes)),
                )
        yield from _counts_to_batches(counts.reshape(_COUNTER_ROWS, -1))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counts_to_batches(_sum_count_batches(batches))

    totals_df = (
        texts.mapInArrow(count_words, _COUNT_SCHEMA)
        .repartition("row")
        .mapInArrow(merge_counts, _COUNT_SCHEMA)
    )
    counts = _sum_count_batches(totals_df.toArrow().to_batches()).ravel()
    return Shingler(width, np.rint(2 * np.log2(counts + 1)).astype(np.uint8))


def _counts_to_batches(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for row in np.flatnonzero(counts.any(axis=1)):
        yield pa.record_batch({"row": [row], "counts": [counts[row].tobytes()]})


def _sum_count_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros((_COUNTER_ROWS, _COUNTER_COLUMNS), np.int64)
    for batch in batches:
        for row, row_counts in zip(batch["row"].to_pylist(), batch["counts"]):
            counts[row] += np.frombuffer(row_counts.as_buffer(), np.int64)
    return counts


def _hash_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    vocabulary = to_numpy(words.vocabulary.cast(pa.large_binary()))
    return words, np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )


def _build_shingle_tokens(
    hashes: np.ndarray, log_freqs: np.ndarray, width: int
) -> np.ndarray:
    shingle_hashes = rolling_hashes(hashes, width)
    sums = sum(
        log_freqs[shift : shift + len(shingle_hashes)].astype(np.uint16)
        for shift in range(width)
    )
    high_bits = np.minimum(sums, (1 << _COMMONNESS_BITS) - 1).astype(
        np.uint64
    ) << np.uint64(64 - _COMMONNESS_BITS)
    return high_bits | shingle_hashes >> np.uint64(_COMMONNESS_BITS)


def _sorted_unique(tokens: np.ndarray) -> np.ndarray:
    sorted_tokens = np.sort(tokens)
    return sorted_tokens[
        np.concatenate([[True], sorted_tokens[1:] != sorted_tokens[:-1]])
    ]
