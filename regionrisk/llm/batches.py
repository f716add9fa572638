"""Executor-side helpers shared by the corpus operators for slicing and tokenizing Arrow batches of text."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Bytes of text to process at a time. Limits task memory, as intermediate arrays are a few dozen times the input size.
SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's tokens, given one integer per vocabulary entry."""
        return segment_sums(values[self.ids], self.bounds)


def make_text_udf(
    batch_fn: Callable[[pa.Array], dict | list], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for a non-null text column.

    ``batch_fn`` receives a slice of texts and returns one value per text or, for a struct type, one array per field.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow_array(result: dict | list) -> pa.Array:
        if isinstance(result, list):
            return pa.array(result, arrow_type)
        children = [pa.array(result[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(children, fields=list(arrow_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_arrow_array(batch_fn(text_slice)) for text_slice in iter_slices(texts)]
        )

    return arrow_udf(process_batch, spark_type)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each. An individual text is never split."""
    starts = lengths_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts[start:end]


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc otherwise retain it, even while a worker is idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releasing(results: Iterable) -> Iterator:
    """Yield a task's results, then release the memory used to compute them."""
    yield from results
    release_memory()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    bounds = token_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        np.delete(ids, empty_indices).astype(np.intp),
        bounds - np.searchsorted(empty_indices, bounds),
        encoded.dictionary,
    )


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    data: np.ndarray | bytes, bounds: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array from bytes and offsets (the inverse of ``to_bytes``).

    ``kind`` defaults to ``large_string`` and can be another Arrow type with 64-bit offsets.
    """
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind or pa.large_string(), len(bounds) - 1, buffers)


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, allowing the copy needed for strings (as Python objects) and booleans."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last one."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each consecutive segment. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=np.int64)
    return sums


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to well-distributed 64-bit hashes using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` well-distributed hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(32)
        combined += hashes[offset : offset + num_windows]
    return combined
