"""Locality-sensitive hashing for edit distance, using the embedding of Chakraborty, Goldenberg and Koucký (2016).

A random walk copies a sequence one symbol at a time, and a random bit derived from the step and the symbol decides
whether the pointer advances. After an edit, the walks over two sequences diverge until they realign, and then stay in
sync. A small edit distance thus maps to a small Hamming distance, and sampled embedding positions form a hash key.
"""

from collections.abc import Sequence

import numpy as np

from regionrisk.llm.batches import ranges

# A walk never advances past padding. Real symbols start at FIRST_SYMBOL.
PADDING, UNKNOWN, FIRST_SYMBOL = 0, 1, 2

SAMPLED_POSITIONS = 4
KEYS_PER_WALK = 4
MAX_WALKS = 2_048

_WALKS_PER_GROUP = 8
_RECALL_TRIALS = 1_000
_CHUNK_SYMBOLS = 1 << 18
_PREFILTER_BITS = 22


class RandomWalks:
    """A group of random walks over windows of ``size`` symbols, each with several sets of sampled positions."""

    def __init__(self, size: int, rng: np.random.Generator):
        # A walk takes two steps per symbol on average; later steps would mostly copy padding.
        num_steps = 2 * size
        shape = (SAMPLED_POSITIONS, _WALKS_PER_GROUP * KEYS_PER_WALK)
        self._coins = rng.integers(
            1 << 32, size=(num_steps, _WALKS_PER_GROUP, 1), dtype=np.uint32
        )
        self._positions = (
            rng.random((max(num_steps, shape[0]), shape[1])).argsort(axis=0)[: shape[0]]
            % num_steps
        )
        self._factors = rng.integers(1 << 64, size=(*shape, 1), dtype=np.uint64)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings, indexed by (step, walk, window). Each window must end in padding."""
        symbols = windows.ravel()
        pointers = np.tile(
            np.arange(0, len(symbols), windows.shape[1]), (_WALKS_PER_GROUP, 1)
        )
        embeddings = np.empty((len(self._coins), *pointers.shape), np.uint32)
        for multipliers, step_symbols in zip(self._coins, embeddings):
            symbols.take(pointers, out=step_symbols, mode="clip")
            pointers += (step_symbols * multipliers) >> 31
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash key for each (sample, window)."""
        embeddings = self.embed(windows)
        walk_ids = np.arange(self._positions.shape[1]) // KEYS_PER_WALK
        return sum(
            embeddings[positions, walk_ids] * factors
            for positions, factors in zip(self._positions, self._factors)
        )


class CgkIndex:
    """LSH index over sequences of similar length, queried with windows of ``size`` symbols.

    Walks are added until the index reaches the target ``recall`` on trial sequences, each mutated with its maximum
    allowed number of edits. Recall is higher for matches with fewer edits, and exact matches are always found.
    """

    def __init__(
        self,
        sequences: Sequence[np.ndarray],
        max_edits: Sequence[int],
        size: int,
        recall: float,
        seed: int,
    ):
        rng = np.random.default_rng([seed, size])
        windows = _to_windows(sequences, size)
        source_ids = rng.integers(len(sequences), size=_RECALL_TRIALS)
        trials = _to_windows(
            [apply_random_edits(sequences[i], max_edits[i], rng) for i in source_ids],
            size,
        )
        self.size, self.groups, tables = size, [], []
        while not tables or len(trials) > (1 - recall) * _RECALL_TRIALS:
            if len(tables) * _WALKS_PER_GROUP >= MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks do not reach a recall of {recall}; allow fewer edits"
                )
            self.groups.append(RandomWalks(size, rng))
            tables.append(self.groups[-1].keys(windows))
            is_missed = (self.groups[-1].keys(trials) != tables[-1][:, source_ids]).all(
                axis=0
            )
            trials, source_ids = trials[is_missed], source_ids[is_missed]

        keys = np.concatenate(tables).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._sequences = (order % len(sequences)).astype(np.int32)
        # Most lookups miss, and prefiltering on the key's top bits is much cheaper than a binary search.
        prefilter_bits = min(len(keys).bit_length() + 5, _PREFILTER_BITS)
        self._sieve = np.zeros(1 << prefilter_bits, bool)
        self._shift = np.uint64(64 - prefilter_bits)
        self._sieve[keys >> self._shift] = True

    def candidates(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the distinct (sequence, start) pairs that share a hash key. Windows are truncated at ``ends``."""
        packed_pairs = [np.empty(0, np.int64)]
        chunk_size = max(_CHUNK_SYMBOLS // self.size, 1)
        for offset in range(0, len(starts), chunk_size):
            chunk_starts = starts[offset : offset + chunk_size]
            positions = chunk_starts[:, None] + np.arange(self.size + 1)
            window_ends = np.minimum(
                ends[offset : offset + chunk_size], chunk_starts + self.size
            )
            windows = symbols.take(positions, mode="clip") * (
                positions < window_ends[:, None]
            )
            for walks in self.groups:
                keys = walks.keys(windows).ravel()
                hits = np.flatnonzero(self._sieve[(keys >> self._shift).view(np.int64)])
                low, high = (
                    np.searchsorted(self._keys, keys[hits], side)
                    for side in ("left", "right")
                )
                seq_ids = self._sequences[ranges(low, high - low)].astype(np.int64)
                packed_pairs.append(
                    np.unique(
                        seq_ids << 32
                        | np.repeat(chunk_starts[hits % len(chunk_starts)], high - low)
                    )
                )
        return np.column_stack(
            np.divmod(np.unique(np.concatenate(packed_pairs)), 1 << 32)
        )


def apply_random_edits(
    sequence: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy of the sequence with ``num_edits`` random insertions, deletions or substitutions."""
    edited = sequence.tolist()
    for relative_pos, edit_type in rng.random((num_edits, 2)).tolist():
        pos = int(relative_pos * len(edited))
        edited[pos : pos + (edit_type > 1 / 3)] = [UNKNOWN] * (edit_type < 2 / 3)
    return edited


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the first such match's end.

    Uses Myers's bit-parallel algorithm, which stores the vertical deltas of each distance matrix column as bit vectors.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = ((match_or_neg & v_pos) + v_pos ^ v_pos) | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _to_windows(sequences: Sequence[Sequence[int]], size: int) -> np.ndarray:
    windows = np.full((len(sequences), size + 1), PADDING, np.uint32)
    for window, sequence in zip(windows, sequences):
        window[: min(len(sequence), size)] = sequence[:size]
    return windows
