"""Tests that sequence packing preserves every token, leaves no gaps and groups related documents."""

import math
import random
import tracemalloc
import weakref
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from regionrisk.llm import frames, packing, queries
from regionrisk.llm.bm25 import K1, B, Bm25Index, count_terms
from regionrisk.llm.packing import assemble_sequences, fill_windows, pack_by_retrieval
from tests.llm.corpora import make_documents_df, sort_rows, edge_case_rows, make_prose


def sequence_lengths(pieces) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


def reference_scores(texts) -> np.ndarray:
    bags = [
        Counter(word.strip(",.") for word in text.lower().split()) for text in texts
    ]
    mean_length = sum(bag.total() for bag in bags) / len(bags)
    doc_freqs = Counter(term for bag in bags for term in bag)

    def score_term(term, bag):
        idf = math.log(
            1 + (len(bags) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * bag[term]
            * (K1 + 1)
            / (bag[term] + K1 * (1 - B + B * bag.total() / mean_length))
        )

    return np.array(
        [[sum(score_term(term, bag) for term in seed) for bag in bags] for seed in bags]
    )


def test_scores_match_bm25_formula(spark):
    texts = [
        "Rain, rain and flood.",
        "rain in the hills",
        "flood",
        "",
        "the dry season and the sun",
    ]
    index = Bm25Index(
        spark.sparkContext.parallelize([(0, count_terms(pa.array(texts)))], 1),
        {0: np.arange(5)},
    )
    (docs,), (scores,) = index.search(np.array([0]), np.ones(5, bool), 5)
    assert scores[np.argsort(docs)][1:] == pytest.approx(reference_scores(texts)[0, 1:])


def test_seeds_retrieve_best_unused_neighbors_across_shards(spark, tokenizer_path):
    rng = random.Random(1)
    words = make_prose(1, 600).split()
    zipf_weights = [1 / rank for rank in range(1, 601)]
    texts = [
        " ".join(rng.choices(words, zipf_weights, k=rng.randint(1, 30)))
        for _ in range(150)
    ]
    pieces_df = pack_by_retrieval(
        make_documents_df(spark, enumerate(texts)),
        tokenizer_path,
        1,
        400,
        shard_bytes=20_000,
    )
    scores = reference_scores(texts)
    unused = set(range(150))
    for piece in sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        if piece.offset == 0:
            seed_scores = scores[piece.doc_id]
        else:
            assert piece.seed_score == pytest.approx(seed_scores[piece.doc_id])
            assert piece.seed_score == pytest.approx(seed_scores[list(unused)].max())
        unused.discard(piece.doc_id)
    assert not unused


def test_lowest_weight_term_of_long_seed_affects_score(spark, tokenizer_path):
    texts = [
        f"{make_prose(1, 60)} {make_prose(1, 60)} rain",
        make_prose(1, 60),
        "dry season",
        "light rain",
    ]
    pieces = (
        pack_by_retrieval(make_documents_df(spark, enumerate(texts)), tokenizer_path, 1)
        .orderBy("offset")
        .collect()
    )
    assert [piece.doc_id for piece in pieces] == [0, 1, 3, 2]
    assert [piece.seed_score for piece in pieces[1:]] == pytest.approx(
        reference_scores(texts)[0, [1, 3, 2]]
    )


def test_seed_is_requeried_when_hits_are_exhausted(monkeypatch):
    monkeypatch.setattr(packing, "SEEDS_PER_PASS", 8)
    monkeypatch.setattr(packing, "HITS_PER_PASS", 16)
    rng = np.random.default_rng(1)
    sizes = rng.geometric(1 / 40, 300)
    scores = rng.random((300, 300)) + 5 * rng.random(300)

    def search(seeds, allowed, count):
        docs = np.argsort(-scores[seeds] * allowed)[:, : min(count, allowed.sum())]
        return docs, np.take_along_axis(scores[seeds], docs, 1)

    packed_tokens = np.zeros(300, int)
    window_lengths = Counter()
    seed_by_sequence = {}
    for pieces in fill_windows(sizes, 100, search):
        for doc, start, length, sequence, offset, _ in pieces:
            assert (start, offset) == (packed_tokens[doc], window_lengths[sequence])
            seed = seed_by_sequence.setdefault(sequence, doc)
            assert (
                offset == 0 or doc == (scores[seed] * (packed_tokens < sizes)).argmax()
            )
            packed_tokens[doc], window_lengths[sequence] = (
                start + length,
                offset + length,
            )
    assert (packed_tokens == sizes).all() and set(
        sorted(window_lengths.values())[1:]
    ) == {100}


def test_search_hits_are_freed_before_next_pass(monkeypatch):
    monkeypatch.setattr(packing, "SEEDS_PER_PASS", 4)
    hit_refs = []

    def search(seeds, allowed, count):
        assert all(ref() is None for ref in hit_refs)
        docs = np.array([np.flatnonzero(allowed)] * len(seeds))
        hit_refs.append(weakref.ref(docs))
        return docs, np.ones(docs.shape)

    assert len(list(fill_windows(np.full(60, 7), 10, search))) == len(hit_refs) > 1


def test_model_memory_is_released_after_broadcast(spark, monkeypatch):
    models, freed = [np.arange(3)], []
    model_ref = weakref.ref(models[0])
    monkeypatch.setattr(
        frames,
        "release_memory",
        lambda: freed.append(model_ref() is None),
        raising=False,
    )
    broadcast = frames.share(spark, models.pop())
    assert freed == [True] and broadcast.value.tolist() == [0, 1, 2]


def test_placements_are_stored_in_bounded_batches(spark, tokenizer_path, monkeypatch):
    docs_df = make_documents_df(
        spark, [(doc_id, make_prose(doc_id % 7, 10)) for doc_id in range(40)]
    )
    expected = pack_by_retrieval(docs_df, tokenizer_path, 1, 100).collect()
    batch_sizes = []
    original_create_df = spark.createDataFrame
    monkeypatch.setattr(packing, "PIECES_IN_HAND", 16)
    monkeypatch.setattr(
        spark,
        "createDataFrame",
        lambda table: batch_sizes.append(len(table)) or original_create_df(table),
    )
    assert sort_rows(
        pack_by_retrieval(docs_df, tokenizer_path, 1, 100).collect()
    ) == sort_rows(expected)
    assert max(batch_sizes) == 16 and sum(batch_sizes) == len(expected)


def test_indexing_task_does_not_retain_words_in_memory(
    spark, tokenizer_path, monkeypatch
):
    docs_df = make_documents_df(spark, [])
    num_words = 50_000
    map_funcs = []
    original_map_in_arrow = type(docs_df).mapInArrow
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda df, func, schema: map_funcs.append(func)
        or original_map_in_arrow(df, func, schema),
    )
    monkeypatch.setattr(packing, "share", lambda _, model: SimpleNamespace(value=model))
    pack_by_retrieval(docs_df, tokenizer_path, 1)

    def index_text(text):
        assert (
            sum(
                map(
                    len,
                    map_funcs[0](
                        [pa.record_batch({"id": [1], "hash": [1], "text": [text]})]
                    ),
                )
            )
            == 1
        )

    index_text("warm up")
    tracemalloc.start()
    index_text(" ".join(f"w{i}" for i in range(num_words)))
    retained_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert retained_bytes < 2 * num_words


def test_shared_corpus_can_be_reconstructed_from_pieces(
    spark, medium_folder, shared_rows, plain_ids
):
    pieces = queries.packed_pieces(spark, medium_folder).collect()
    token_ids = {
        doc_id: np.array([*plain_ids(text), 1], "<u4") for doc_id, text in shared_rows
    }
    packed_tokens = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_tokens[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_tokens[piece.doc_id] += piece.length
    assert packed_tokens == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert set(sequence_lengths(pieces)[1:]) == {2_048}


def test_sequences_group_documents_by_topic(spark, tokenizer_path):
    rng = random.Random(1)
    topics = [make_prose(topic, 40).split() for topic in range(6)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 6], k=20)))
        for doc_id in range(180)
    ]
    topics_by_sequence = defaultdict(set)
    for piece in pack_by_retrieval(
        make_documents_df(spark, rows), tokenizer_path, 1, window=300
    ).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 6)
    assert len(topics_by_sequence) > 40
    assert sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values()) <= 5


def test_edge_case_rows_across_multiple_shards(spark, tokenizer_path, plain_ids):
    def run_packing(partitions):
        return pack_by_retrieval(
            make_documents_df(spark, edge_case_rows(), partitions),
            tokenizer_path,
            1,
            512,
            shard_bytes=200_000,
        )

    pieces = run_packing(3).collect()
    assert sort_rows(pieces) == sort_rows(run_packing(1).collect())
    assert sum(length < 512 for length in sequence_lengths(pieces)) <= 3
    actual = Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.token_bytes, "<u4").tolist(), piece.start
        )
    )
    assert actual == Counter(
        (doc_id, *entry)
        for doc_id, text in edge_case_rows()
        for entry in enumerate([*plain_ids(text), 1])
    )


def test_heavily_duplicated_row_fills_all_but_one_sequence(spark, tokenizer_path):
    docs_df = spark.range(25_000).selectExpr(
        "bigint(NULL) AS doc_id", "string(NULL) AS text"
    )
    lengths = sequence_lengths(
        pack_by_retrieval(docs_df, tokenizer_path, 1, shard_bytes=1 << 20).collect()
    )
    assert sum(lengths) == 25_000 and sum(length < 2_048 for length in lengths) == 1


def test_sequences_are_assembled_and_padded(spark, tokenizer_path, plain_ids):
    pieces_df = pack_by_retrieval(
        make_documents_df(spark, [(1, "a b c"), (2, "d e")]),
        tokenizer_path,
        1,
        window=5,
    )
    a, b, c, d, e = plain_ids("a b c") + plain_ids("d e")
    actual = [
        (row.doc_ids, row.n_tokens, np.frombuffer(row.token_bytes, "<u4").tolist())
        for row in assemble_sequences(pieces_df, 9, window=5)
        .orderBy("sequence_id")
        .collect()
    ]
    assert actual == [([1, 2], 5, [a, b, c, 1, d]), ([2], 2, [e, 1, 9, 9, 9])]


def test_plan_has_one_shuffle_and_no_joins(spark, medium_folder, capsys):
    queries.packed_pieces(spark, medium_folder).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1
        and plan.count("ArrowEvalPython") == 1
        and "Join" not in plan
    )


def test_empty_input(spark, tokenizer_path):
    assert (
        pack_by_retrieval(make_documents_df(spark, []), tokenizer_path, 1).collect()
        == []
    )
