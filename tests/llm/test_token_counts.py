"""Tests that trie-based token counts match an exhaustive search over each word's segmentations."""

from functools import cache

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from regionrisk.llm import queries
from regionrisk.llm.encoding import get_tokenizer_path
from regionrisk.llm.token_counts import (
    SCORE_UNIT,
    WORD_START,
    PretokenTrie,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.corpora import make_documents_df, sort_rows, edge_case_rows, words_of


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(queries.PIECE_VOCABULARY_FILE)
    )


def piece_cost(piece, vocabulary):
    if piece in vocabulary.scores:
        return -vocabulary.scores[piece], 1
    return (
        (-vocabulary.byte_score * len(piece.encode()), len(piece.encode()))
        if len(piece) == 1
        else None
    )


def all_segmentations(word, vocabulary):
    if not word:
        yield 0, 0
    for split_index in range(1, len(word) + 1):
        if prefix_cost := piece_cost(word[:split_index], vocabulary):
            for cost, count in all_segmentations(word[split_index:], vocabulary):
                yield prefix_cost[0] + cost, prefix_cost[1] + count


def reference_token_counts(rows, vocabulary):
    max_piece_length = max(map(len, vocabulary.scores))

    @cache
    def run_viterbi(word):
        best_costs = [(0, 0)]
        for end in range(1, len(word) + 1):
            candidates = [
                (best_costs[start], piece_cost(word[start:end], vocabulary))
                for start in range(max(end - max_piece_length, 0), end)
            ]
            best_costs.append(
                min(
                    (prefix[0] + step[0], prefix[1] + step[1])
                    for prefix, step in candidates
                    if step
                )
            )
        return best_costs[-1]

    for doc_id, text in rows:
        word_costs = [run_viterbi(WORD_START + word) for word in words_of(text)]
        yield doc_id, len(word_costs), sum(count for _, count in word_costs), -sum(
            cost for cost, _ in word_costs
        ) * SCORE_UNIT


@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=4), st.integers(-4, -1)),
    st.lists(st.text("abé", max_size=8), max_size=10),
    st.sampled_from([3, 1_000]),
)
def test_counts_and_tie_breaking_match_exhaustive_search(scores, words, max_nodes):
    vocabulary = UnigramVocabulary(scores, -3)
    trie = PretokenTrie(vocabulary, max_nodes)
    for word in words:
        cost, count = min(all_segmentations(word, vocabulary))
        assert trie.insert(word) == (count, -cost)


def test_shared_prefix_is_scored_once(vocabulary):
    trie = PretokenTrie(vocabulary)
    for word in ("flood", "floods", "flooded", "flood", "flo"):
        trie.insert(word)
    assert len(trie) == len("flood" + "s" + "ed")


def test_edge_case_rows(spark, vocabulary):
    actual = count_tokens(
        make_documents_df(spark, edge_case_rows()), vocabulary
    ).collect()
    assert sort_rows(actual) == sort_rows(
        reference_token_counts(edge_case_rows(), vocabulary)
    )
    assert count_tokens(
        make_documents_df(spark, [(1, None)], 1), vocabulary
    ).collect() == [(1, 0, 0, 0.0)]
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []


def test_shared_corpus_matches_reference(spark, medium_folder, shared_rows, vocabulary):
    actual = sorted(queries.unigram_token_counts(spark, medium_folder).collect())
    assert actual == sorted(reference_token_counts(shared_rows, vocabulary))
    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_VOCABULARY_FILE)
    )
    bpe_token_count = sum(
        len(bpe_tokenizer.encode(" ".join(words_of(text)))) for _, text in shared_rows
    )
    assert sum(row.n_tokens for row in actual) == pytest.approx(
        bpe_token_count, rel=0.1
    )
