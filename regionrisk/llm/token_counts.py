"""Count tokens under a unigram model without materializing the token sequences.

The distinct pre-tokens of the input are inserted into a trie. A prefix's forward (Viterbi) score, the score of its
best segmentation, depends only on that prefix, so it is computed once when the node is created and reused by every
pre-token that shares the prefix. A pre-token's terminal node stores its token count.
"""

import math
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from regionrisk.llm.batches import split_words, make_text_udf, to_numpy
from regionrisk.llm.frames import as_long_id, share, as_valid_text

WORD_START = "▁"
# Scores are fixed-point integers (millionths of a nat), so sums and ties do not depend on summation order.
SCORE_UNIT = 1e-6
# The trie is reset once it exceeds this many nodes, which bounds memory without affecting the counts.
MAX_TRIE_NODES = 1_000_000

# Byte fallback penalty in nats, relative to the rarest piece, for each byte of an out-of-vocabulary character.
_FALLBACK_PENALTY = 10


@dataclass(frozen=True)
class UnigramVocabulary:
    """Log-probabilities, in ``SCORE_UNIT``, of each piece and of each UTF-8 byte of an out-of-vocabulary character."""

    scores: dict[str, int]
    byte_score: int

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the vocabulary from a SentencePiece model.

        Unigram models provide log-probabilities directly. BPE models store integer ranks instead, so probabilities
        are estimated with Zipf's law and the resulting counts only approximate those of true BPE tokenization.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        ids.sort(key=model.get_score, reverse=True)
        scores = [model.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            ranks = np.arange(1, len(ids) + 1)
            scores = (-np.log(ranks) - math.log(np.sum(1 / ranks))).tolist()
        piece_scores = {
            model.id_to_piece(piece_id): round(score / SCORE_UNIT)
            for piece_id, score in zip(ids, scores)
        }
        return cls(piece_scores, round((scores[-1] - _FALLBACK_PENALTY) / SCORE_UNIT))


class PretokenTrie:
    """Trie of pre-tokens that caches each prefix's best score and the minimum token count that achieves it."""

    def __init__(self, vocabulary: UnigramVocabulary, max_nodes: int = MAX_TRIE_NODES):
        self._vocabulary = vocabulary
        self._max_nodes = max_nodes
        self._piece_endings = {
            piece[start:] for piece in vocabulary.scores for start in range(len(piece))
        }
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pretoken: str) -> tuple[int, int]:
        """Insert a pre-token and return its token count and score. Only prefixes not yet in the trie are scored."""
        if len(self._children) > self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in pretoken:
            edge = node << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pretoken, path)
            path.append(node)
        return self._counts[node], self._scores[node]

    def _add_node(self, pretoken: str, path: list[int]) -> int:
        """Add a node that extends ``path`` by one character, score it from its ancestors and return its id."""
        piece_scores = self._vocabulary.scores
        scores = self._scores
        counts = self._counts
        end = len(path)
        last_char = pretoken[end - 1]
        n_tokens = 1 if last_char in piece_scores else len(last_char.encode())
        best = (
            scores[path[-1]]
            + piece_scores.get(last_char, n_tokens * self._vocabulary.byte_score),
            -counts[path[-1]] - n_tokens,
        )
        for start in range(end - 2, -1, -1):
            suffix = pretoken[start:end]
            if suffix not in self._piece_endings:
                break
            if suffix in piece_scores:
                best = max(
                    best,
                    (
                        scores[path[start]] + piece_scores[suffix],
                        -counts[path[start]] - 1,
                    ),
                )
        scores.append(best[0])
        counts.append(-best[1])
        return len(scores) - 1

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("q", [0]), array("q", [0])


def count_tokens(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, ``n_tokens`` and the best segmentation's ``log_prob`` for each input row.

    A pre-token is a word delimited by ASCII whitespace and prefixed with ``WORD_START``. Ties between segmentations
    go to the one with the fewest tokens. Null, empty or blank text yields zeros, and null and duplicate ids are passed
    through. Each worker reuses its trie across tasks, so no shuffle is needed.
    """
    trie = share(docs.sparkSession, PretokenTrie(vocabulary))

    def count_batch(texts: pa.Array) -> dict:
        words = split_words(texts)
        insert = trie.value.insert
        word_stats = np.array(
            [insert(WORD_START + word) for word in to_numpy(words.vocabulary)], np.int64
        )
        counts, scores = word_stats.reshape(-1, 2).T
        return {
            "n_pretokens": np.diff(words.bounds),
            "n_tokens": words.totals(counts),
            "log_prob": words.totals(scores) * SCORE_UNIT,
        }

    counts_col = make_text_udf(
        count_batch, "n_pretokens long, n_tokens long, log_prob double"
    )(as_valid_text(text_column))
    return docs.select(
        as_long_id(id_column).alias("doc_id"), counts_col.alias("counted")
    ).select("doc_id", "counted.*")
