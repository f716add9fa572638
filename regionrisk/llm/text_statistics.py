"""Compute per-document counts and per-line features for a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from regionrisk.llm.batches import (
    lengths_to_bounds,
    segment_ids,
    segment_sums,
    splitmix64,
    split_words,
    to_bytes,
    to_numpy,
    rolling_hashes,
)
from regionrisk.llm.line_crf import PRIOR_WEIGHTS

COUNTED_SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_NON_PROSE_SYMBOLS = "".join(
    character for character in string.punctuation if character not in ".,;:?!'\"()-"
)
_SENTENCE_TERMINATORS = pa.array(list(".?!\"')”’。！？।"))


class TextStatistics:
    """Statistics for texts split into lines on line feeds and words on ASCII whitespace. Blank lines are ignored."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        words = split_words(lines.flatten())
        has_words = np.diff(words.bounds) > 0
        self._lines = lines.flatten().filter(has_words)
        self._words = words._replace(
            bounds=lengths_to_bounds(np.diff(words.bounds)[has_words])
        )
        self.line_bounds = lengths_to_bounds(has_words)[lines.offsets.to_numpy()]
        self.line_numbers = (
            np.flatnonzero(has_words)
            - lines.offsets.to_numpy()[segment_ids(self.line_bounds)]
        )
        self.line_chars = self._words.totals(
            pc.utf8_length(words.vocabulary).to_numpy()
        )
        self._is_repeated_line = self._repeated_lines()

    def counts(self) -> dict[str, np.ndarray]:
        """Return the per-text counts used by the quality rules."""
        word_bounds = self._words.bounds[self.line_bounds]
        return {
            "n_words": np.diff(word_bounds),
            "word_chars": segment_sums(self.line_chars, self.line_bounds),
            "n_symbols": segment_sums(
                self._words.totals(self._per_word(COUNTED_SYMBOLS)), self.line_bounds
            ),
            "n_dup_lines": segment_sums(self._is_repeated_line, self.line_bounds),
            "n_repeat_words": segment_sums(
                _repeated_window_mask(self._words.ids, word_bounds), word_bounds
            ),
        }

    def line_features(self) -> np.ndarray:
        """Return a feature matrix with one row per line and columns in ``PRIOR_WEIGHTS`` order."""
        words = self._words
        n_words = np.diff(self._words.bounds)
        # A single exclamation mark is normal prose, so only additional ones in a word count as symbols.
        symbol_counts = self._per_word(_NON_PROSE_SYMBOLS) + np.maximum(
            self._per_word("!") - 1, 0
        )
        is_upper = to_numpy(pc.utf8_is_upper(words.vocabulary)) & (
            self._per_word(string.ascii_uppercase) > 1
        )
        equals_previous_word = np.diff(words.ids, prepend=-1) == 0
        equals_previous_word[words.bounds[:-1]] = False
        last_words = words.vocabulary.take(words.ids[words.bounds[1:] - 1])
        features = {
            "bias": np.ones(len(n_words)),
            "symbol_characters": words.totals(symbol_counts) / self.line_chars,
            "words_with_symbols": words.totals(symbol_counts > 0) / n_words,
            "digit_characters": words.totals(self._per_word(string.digits))
            / self.line_chars,
            "upper_case_words": words.totals(is_upper) / n_words,
            "words_like_the_one_before": segment_sums(
                equals_previous_word, words.bounds
            )
            / n_words,
            "shortness": 1 / n_words,
            "ends_like_a_sentence": to_numpy(
                pc.is_in(pc.utf8_slice_codeunits(last_words, -1), _SENTENCE_TERMINATORS)
            ),
            "repeats_an_earlier_line": self._is_repeated_line,
        }
        return np.column_stack([features[name] for name in PRIOR_WEIGHTS])

    def _per_word(self, characters: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each vocabulary word."""
        data, bounds = to_bytes(self._words.vocabulary)
        mask = data.tobytes().translate(
            bytes(chr(code) in characters for code in range(256))
        )
        word_ids = (
            np.searchsorted(bounds, np.flatnonzero(np.frombuffer(mask, bool)), "right")
            - 1
        )
        return np.bincount(word_ids, minlength=len(bounds) - 1)

    def _repeated_lines(self) -> np.ndarray:
        keys = (
            segment_ids(self.line_bounds) << 32
            | self._lines.dictionary_encode().indices.to_numpy()
        )
        is_repeated = np.ones(len(keys), bool)
        is_repeated[np.unique(keys, return_index=True)[1]] = False
        return is_repeated


def _repeated_window_mask(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that repeat within their text. N-grams are compared by 64-bit hash."""
    text_ids = segment_ids(bounds)
    hashes = rolling_hashes(splitmix64(text_ids << 32 | word_ids), REPEAT_WINDOW)
    starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[REPEAT_WINDOW - 1 :])
    starts = starts[np.argsort(hashes[starts])]
    duplicate_idx = np.flatnonzero(np.diff(hashes[starts]) == 0)
    repeated_starts = starts[np.concatenate([duplicate_idx, duplicate_idx + 1])]
    mask = np.zeros(len(word_ids), bool)
    for shift in range(REPEAT_WINDOW):
        mask[repeated_starts + shift] = True
    return mask
