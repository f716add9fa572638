"""Encode text to token ids with a ``tokenizers`` file, caching the result for each distinct word."""

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from regionrisk.llm.batches import (
    TokenizedTexts,
    lengths_to_bounds,
    from_bytes,
    ranges,
    to_bytes,
    to_numpy,
)

MEMO_BYTES = 96 << 20
_CHUNKS_PER_STRING = 128

_SPACES, _STOPS = b" \n", b",.!"
# The penultimate UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_PENULTIMATE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it, so texts are split at those
    boundaries and only uncached chunks are tokenized. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level_bpe(json.loads(self._tokenizer.to_str()))
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._memo = _ChunkCache()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the bounds of each text."""
        # The cache is copied when it grows, so budget for twice its size.
        if 2 * self._memo.size() > MEMO_BYTES:
            self.forget()
        chunks = self._cut(texts)
        starts, lengths = self._memo.locate(chunks.vocabulary, self._tokenize)
        ids = self._memo.ids[ranges(starts[chunks.ids], lengths[chunks.ids])]
        token_counts = chunks.totals(lengths)
        return np.insert(ids, np.cumsum(token_counts), end_id), lengths_to_bounds(
            token_counts + 1
        )

    def forget(self) -> None:
        """Clear the chunk cache."""
        self._memo = _ChunkCache()

    def _cut(self, texts: pa.Array) -> TokenizedTexts:
        data, bounds = to_bytes(texts)
        is_split = self._safe_cuts(data)
        is_split[bounds] = True
        split_offsets = np.flatnonzero(is_split)
        chunks = from_bytes(data, split_offsets).dictionary_encode()
        return TokenizedTexts(
            chunks.indices.to_numpy().astype(np.intp),
            np.searchsorted(split_offsets, bounds),
            chunks.dictionary,
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where splitting is guaranteed not to change the tokenization."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._by_word:
            penultimate = data[:-2]
            last = data[1:-1]
            following = data[2:]
            after_word = (last > ord(" ")) & ~(
                (last >= 0x80) & _isin(penultimate, _UNICODE_SPACE_PENULTIMATE_BYTES)
            )
            after_letter = (last | 0x20) - ord("a") < 26
            is_split[2:-1] = after_word & _isin(
                following, _SPACES
            ) | after_letter & _isin(following, _STOPS)
        return is_split

    def _tokenize(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks' token ids and bounds. Tokenizer calls are expensive, so chunks are concatenated if safe."""
        data, bounds = to_bytes(chunks)
        is_break = ~self._safe_cuts(data)[bounds]
        is_break[::_CHUNKS_PER_STRING] = True
        strings = to_numpy(from_bytes(data, bounds[is_break]))
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in strings
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        if self._by_word:
            id_bounds = np.searchsorted(
                lengths_to_bounds(self._token_bytes[ids]), bounds
            )
        else:
            id_bounds = lengths_to_bounds(np.fromiter(map(len, id_lists), np.int64))
        return ids, id_bounds

    def __setstate__(self, state: dict) -> None:
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.__dict__.update(state)


class _ChunkCache:
    """Caches chunks and their ``ids`` in flat arrays, which are a third the size of Python objects and freed at once."""

    def __init__(self):
        # Seed the cache with the empty chunk, so that lookups always have a row to compare against.
        self._chunks = pa.array([""], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self._bounds = lengths_to_bounds([0])
        # Sorted keys, each with a chunk's hash in the upper 32 bits and its row index in the lower 32.
        self._keys = np.zeros(1, np.uint64)

    def size(self) -> int:
        return (
            self._chunks.nbytes
            + self.ids.nbytes
            + self._bounds.nbytes
            + self._keys.nbytes
        )

    def locate(
        self, chunks: pa.Array, tokenize: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's offset and length in ``ids``, caching any misses. A hash collision counts as a miss."""
        keys = (
            np.fromiter(
                map(xxhash.xxh32_intdigest, to_numpy(chunks)), np.uint64, len(chunks)
            )
            << 32
        )
        order = np.argsort(keys)
        rows = np.empty(len(chunks), np.uint32)
        rows[order] = self._keys.take(
            np.searchsorted(self._keys, keys[order]), mode="clip"
        )
        misses = np.flatnonzero(to_numpy(pc.not_equal(self._chunks.take(rows), chunks)))
        rows[misses] = len(self._chunks) + np.arange(len(misses))

        new_chunks = chunks.take(misses)
        new_keys = np.sort(keys[misses] | rows[misses])
        new_ids, new_bounds = tokenize(new_chunks)
        self._bounds = np.append(self._bounds, len(self.ids) + new_bounds[1:])
        self.ids = np.append(self.ids, new_ids)
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._keys = np.insert(
            self._keys, np.searchsorted(self._keys, new_keys), new_keys
        )
        return self._bounds[rows], self._bounds[rows + 1] - self._bounds[rows]


def _isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == value for value in values])


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether the config describes a plain byte-level BPE, whose tokens reproduce the text byte for byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and all(
            set(token["content"].encode()).isdisjoint(_SPACES + _STOPS)
            for token in config["added_tokens"]
        )
    )
