"""Detect documents that contain an exact or near-exact copy of a benchmark item.

A sliding window of each item size starts at every word of a document. Windows are hashed using random-walk embeddings
(``cgk``), and each collision with an item is verified by exact edit distance to the full item. A window with too few
benchmark bigrams provably cannot match and is skipped before embedding.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from regionrisk.llm.batches import (
    TokenizedTexts,
    lengths_to_bounds,
    from_bytes,
    split_words,
    make_text_udf,
    to_bytes,
)
from regionrisk.llm.cgk import FIRST_SYMBOL, UNKNOWN, CgkIndex, find_closest_match
from regionrisk.llm.frames import (
    as_long_id,
    row_key,
    share,
    as_valid_text,
    unique_column_name,
)
from regionrisk.operators.shape import union_by_name

_LEAKS_SCHEMA = "array<struct<item_id: long, edits: long, end_word: long>>"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII quotation marks, dashes and spaces.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\xA0\xA1\xAB\xBB\xBF\x{2000}-\x{206F}\x{3000}-\x{3002}]"
)
_PAIR_BITS = 24


@dataclass(frozen=True)
class LeakRules:
    """Settings for matching documents against benchmark items.

    Matching ignores case and punctuation. A passage may differ from an item by insertions, deletions and substitutions
    of up to ``max_edit_percent`` of the item's words. ``recall`` is the fraction of passages detected at that limit;
    exact matches are always detected. Items shorter than ``min_item_words`` are ignored as common phrases.
    The benchmark is indexed and broadcast in blocks of about ``block_bytes``, with one pass over the corpus per block.
    """

    max_edit_percent: int = 20
    recall: float = 0.98
    min_item_words: int = 5
    block_bytes: int = 8 << 20
    seed: int = 0


class BenchmarkIndex:
    """Search index over one block of benchmark items, with hash tables for each window size."""

    def __init__(self, item_ids: list[int | None], texts: pa.Array, rules: LeakRules):
        self._vocabulary = _split_normalised_words(texts).vocabulary.unique()
        symbols, bounds = self._symbols(texts)
        self._item_ids = item_ids
        self._items = np.split(symbols, bounds[1:-1])
        self._max_edits = [
            rules.max_edit_percent * len(item) // 100 for item in self._items
        ]
        self._pair_shift = np.uint32(
            32 - min(len(symbols).bit_length() + 7, _PAIR_BITS)
        )
        self._known_pairs = np.zeros(1 << (32 - self._pair_shift), bool)
        self._known_pairs[self._pair_hashes(symbols)] = True

        indices_by_size = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            if len(item) >= max(rules.min_item_words, 1):
                indices_by_size[_window_size(len(item))].append(item_idx)
        self._tables = []
        for size, item_indices in indices_by_size.items():
            max_edits = [self._max_edits[i] for i in item_indices]
            index = CgkIndex(
                [self._items[i] for i in item_indices],
                max_edits,
                size,
                rules.recall,
                rules.seed,
            )
            # Each edit removes at most two of the item's bigrams from a window.
            self._tables.append((index, item_indices, size - 1 - 2 * max(max_edits)))

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return (item id, edits, end word) for the closest match to every item it contains."""
        symbols, bounds = self._symbols(texts)
        best_matches: list[dict] = [{} for _ in range(len(texts))]
        for item_idx, text_idx, start, end in self._suspects(symbols, bounds):
            edits, match_end = find_closest_match(
                self._items[item_idx].tolist(), symbols[start:end].tolist()
            )
            if edits <= self._max_edits[item_idx]:
                match = edits, start + match_end - bounds[text_idx]
                best_matches[text_idx][item_idx] = min(
                    match, best_matches[text_idx].get(item_idx, match)
                )
        return [
            [(self._item_ids[item_idx], *match) for item_idx, match in leaks.items()]
            for leaks in best_matches
        ]

    def _suspects(self, symbols: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield [item index, text index, start, end] candidate regions around hash collisions, merging overlaps."""
        max_window_size = max((index.size for index, _, _ in self._tables), default=0)
        is_known_bigram = np.pad(
            self._known_pairs.take(self._pair_hashes(symbols)), (0, max_window_size)
        )
        prefix_sums = lengths_to_bounds(is_known_bigram).astype(np.int32)
        for index, item_indices, min_bigrams in self._tables:
            bigram_counts = (
                prefix_sums[index.size - 1 :][: len(symbols)]
                - prefix_sums[: len(symbols)]
            )
            starts = np.flatnonzero(bigram_counts >= min_bigrams)
            collisions = index.candidates(
                symbols, starts, bounds[np.searchsorted(bounds, starts, "right")]
            )
            text_indices = np.searchsorted(bounds, collisions[:, 1], "right") - 1
            regions: list[list[int]] = []
            for (seq_id, window_start), text_idx in zip(
                collisions.tolist(), text_indices.tolist()
            ):
                item_idx = item_indices[seq_id]
                margin = len(self._items[item_idx]) // 2 + self._max_edits[item_idx]
                start = max(window_start - margin, bounds[text_idx])
                end = min(
                    window_start + len(self._items[item_idx]) + margin,
                    bounds[text_idx + 1],
                )
                if (
                    regions
                    and regions[-1][:2] == [item_idx, text_idx]
                    and start <= regions[-1][3]
                ):
                    regions[-1][3] = end
                else:
                    regions.append([item_idx, text_idx, start, end])
            yield from regions

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _split_normalised_words(texts)
        vocab_indices = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(UNKNOWN - FIRST_SYMBOL)
            .to_numpy()
        )
        return (vocab_indices + FIRST_SYMBOL).astype(np.uint32)[words.ids], words.bounds

    def _pair_hashes(self, symbols: np.ndarray) -> np.ndarray:
        hashes = symbols * np.uint32(0x9E3779B1)
        return (
            (hashes[:-1] >> 7 ^ hashes[1:]) * np.uint32(0x85EBCA6B)
        ) >> self._pair_shift


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each input row, listing the ``benchmark`` items (``item_id``, ``text``) in it.

    Each leak holds the ``item_id``, the edit distance (``edits``) to the closest passage and that passage's end offset
    in words (``end_word``); ties go to the first passage. Leaks are sorted. Null or empty texts and items never match,
    and duplicate benchmark rows count once. Null and duplicate ids are preserved.
    """
    normalised_docs = docs.select(
        as_long_id(id_column).alias("doc_id"), as_valid_text(text_column).alias("text")
    )
    return _with_leaks(
        normalised_docs, "leaks", benchmark, rules, "doc_id", "text"
    ).select("doc_id", "leaks")


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no leaks, with all columns unchanged."""
    leaks_column = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, leaks_column, benchmark, rules, id_column, text_column)
        .filter(F.size(leaks_column) == 0)
        .drop(leaks_column)
    )


def _with_leaks(
    docs: DataFrame,
    leaks_column: str,
    benchmark: DataFrame,
    rules: LeakRules,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add the leaks column. The first block is searched inline, the rest in separate passes so a task holds one index."""
    items = benchmark.select(
        as_long_id("item_id").alias("item_id"), as_valid_text("text").alias("text")
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / rules.block_bytes
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    first_block_leaks, *other_block_leaks = (
        _search_benchmark_block(
            items.filter(block_id == i).distinct(), rules, as_valid_text(text_column)
        )
        for i in range(num_blocks)
    )
    if not other_block_leaks:
        return docs.withColumn(leaks_column, sort_array(first_block_leaks))
    join_key = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(join_key, row_key(id_column, text_column))
    matches = union_by_name(
        keyed_docs.select(join_key, explode(leaks).alias(leaks_column))
        for leaks in other_block_leaks
    )
    joined = keyed_docs.join(
        matches.groupBy(join_key).agg(collect_set(leaks_column).alias(leaks_column)),
        join_key,
        "left",
    )
    return joined.withColumn(
        leaks_column,
        sort_array(concat(first_block_leaks, coalesce(leaks_column, array()))),
    ).drop(join_key)


def _search_benchmark_block(items: DataFrame, rules: LeakRules, text: Column) -> Column:
    block = items.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    index = BenchmarkIndex(
        block["item_id"].to_pylist(), block["text"].combine_chunks(), rules
    )
    broadcast_index = share(items.sparkSession, index)
    return make_text_udf(
        lambda texts: broadcast_index.value.search(texts), _LEAKS_SCHEMA
    )(text)


def _split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words without punctuation. The vocabulary may contain duplicates."""
    data, bounds = to_bytes(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    )
    words = split_words(
        from_bytes(data.tobytes().translate(_PUNCTUATION_TO_SPACE), bounds)
    )
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary))


def _window_size(length: int) -> int:
    """Round the length down to three significant bits, so that items of similar length share a window size."""
    dropped_bits = max(length.bit_length() - 3, 0)
    return length >> dropped_bits << dropped_bits
