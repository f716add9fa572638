"""Test that the BM25 index matches the reference scores and that searches use little driver memory."""

import pickle
import random
import tracemalloc
from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from regionrisk.llm import bm25, query_bundles
from regionrisk.llm.batches import lengths_to_bounds, ranges
from regionrisk.llm.bm25 import Bm25Index, count_terms
from regionrisk.llm.query_bundles import assign_bundles
from tests.llm.corpora import make_prose
from tests.llm.test_packing import reference_scores


def build_index(spark, texts, num_shards):
    doc_ids_by_shard = {
        shard_id: np.arange(shard_id, len(texts), num_shards)
        for shard_id in range(num_shards)
    }
    term_counts = [
        (shard_id, count_terms(pa.array(texts[shard_id::num_shards])))
        for shard_id in doc_ids_by_shard
    ]
    return closing(
        Bm25Index(
            spark.sparkContext.parallelize(term_counts, num_shards), doc_ids_by_shard
        )
    )


def test_top_hits_match_reference_across_vocabularies(spark):
    rng = random.Random(1)
    vocabularies = [make_prose(seed, 200).split() for seed in range(3)]
    zipf_weights = [1 / rank**1.5 for rank in range(1, 201)]
    texts = [
        " ".join(rng.choices(vocabularies[i % 3], zipf_weights, k=rng.randint(1, 40)))
        for i in range(390)
    ]
    texts += [
        f"{first} {second}" for first, second in zip(texts[:20], texts[1:])
    ] + texts[:1] * 10
    # The index drops terms that occur in only one document, which would change a seed's score against itself.
    texts += [" ".join(word for words in vocabularies for word in words), ""]
    allowed_mask = np.arange(len(texts)) % 7 > 0
    with build_index(spark, texts, 1) as unsharded, build_index(
        spark, texts, 4
    ) as sharded:
        (docs, scores), sharded_result = (
            index.search(np.arange(len(texts)), allowed_mask, 5)
            for index in (unsharded, sharded)
        )
    expected = np.where(allowed_mask, reference_scores(texts), -1)
    assert scores == pytest.approx(-np.sort(-expected)[:, :5])
    assert scores == pytest.approx(np.take_along_axis(expected, docs, 1))
    assert np.array_equal((docs, scores), sharded_result) and docs[-1].tolist() == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_large_vocabulary_is_aggregated_in_multiple_tasks(spark, monkeypatch):
    task_counts = []
    original_corpus_terms = bm25._corpus_terms
    monkeypatch.setattr(
        bm25,
        "_corpus_terms",
        lambda rdd, num_tasks: task_counts.append(num_tasks)
        or original_corpus_terms(rdd, num_tasks),
    )
    texts = ["w1 w2 w3 w4", "w1 w2 w3", "w4", " ".join(f"w{i}" for i in range(600_000))]
    with build_index(spark, texts, 1) as index:
        (docs,), (scores,) = index.search(np.array([0]), np.ones(4, bool), 4)
    assert task_counts == [2]
    assert docs.tolist() == [0, 1, 3, 2] and scores.min() > 0


def test_similar_queries_share_a_bundle():
    sketches = np.array(
        [0xFFFFFFFF << 32 * (i % 3 == 0) ^ 1 << i % 64 for i in range(600)], np.uint64
    )
    assert assign_bundles(sketches).tolist() == [1, 0, 0] * 200


def test_long_seeds_use_few_bytes_of_driver_memory_per_term(spark):
    num_seeds, num_terms = 250, 4_000
    with build_index(spark, [make_prose(1, num_terms)] * num_seeds, 2) as index:
        tracemalloc.start()
        docs, _ = index.search(np.arange(num_seeds), np.ones(num_seeds, bool), 2)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert docs.tolist() == [[0, 1]] * num_seeds
    assert peak_bytes < 8 * num_seeds * num_terms


@pytest.mark.parametrize(
    ("terms", "count"), [(1_000, 2), (5, 250)], ids=["long queries", "many hits"]
)
def test_search_collects_only_small_values(spark, monkeypatch, terms, count):
    num_seeds = 250
    pickled_sizes = []
    original_collect = RDD.collect

    def collect_spy(rdd):
        values = original_collect(rdd)
        pickled_sizes.extend(len(pickle.dumps(value)) for value in values)
        return values

    with build_index(spark, [make_prose(1, terms)] * num_seeds, 2) as index:
        monkeypatch.setattr(RDD, "collect", collect_spy)
        docs, _ = index.search(np.arange(num_seeds), np.ones(num_seeds, bool), count)
    assert docs.tolist() == [list(range(count))] * num_seeds
    assert max(pickled_sizes) < 100_000


def test_long_queries_are_scored_exactly_with_far_fewer_lookups_than_matches(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    num_docs = 600
    lookups = []
    has_term = rng.random((num_docs, 2_000)) < np.repeat(
        [0.9, 0.3, 0.08, 0.003], [20, 80, 1_500, 400]
    )
    weights = (has_term * rng.uniform(0.5, 9, has_term.shape)).astype(np.float32)
    shard = {
        "numbers": np.arange(num_docs),
        "bounds": lengths_to_bounds(has_term.sum(axis=1)),
    }
    shard |= {"terms": has_term.nonzero()[1], "weights": weights[has_term]}
    queries = [
        term_deltas
        for _, term_deltas in bm25._extract_seed_queries(shard, np.arange(num_docs))
    ]

    def ranges_spy(starts, lengths):
        lookups.append(lengths.sum())
        return ranges(starts, lengths)

    monkeypatch.setattr(query_bundles, "ranges", ranges_spy)
    ((_, hits),) = bm25._search_top_hits(
        [shard], [queries], np.ones(num_docs, bool), num_docs
    )
    docs, scores = bm25._rank_hits(hits)
    expected = (has_term @ weights.T.astype(float)).astype(np.float32)
    assert np.array_equal(docs, np.argsort(-expected, kind="stable"))
    assert np.array_equal(scores, np.take_along_axis(expected, docs, 1))
    # Storing a hit also counts as one lookup, so subtract those.
    assert sum(lookups) - hits.size < (has_term[:, 100:].sum(axis=0) ** 2).sum() / 4


def test_skewed_shards_are_balanced_across_partitions(spark):
    num_partitions = spark.sparkContext.defaultParallelism
    shard_sizes = [50, 1] * num_partitions
    doc_ids_by_shard = dict(
        enumerate(
            np.split(np.arange(sum(shard_sizes)), lengths_to_bounds(shard_sizes)[1:-1])
        )
    )
    term_counts = [
        (shard_id, count_terms(pa.array(["light rain"] * size)))
        for shard_id, size in enumerate(shard_sizes)
    ]
    with closing(
        Bm25Index(
            spark.sparkContext.parallelize(term_counts, num_partitions),
            doc_ids_by_shard,
        )
    ) as index:
        partition_sizes = index._shards.mapPartitions(
            lambda shards: [sum(len(shard["numbers"]) for shard in shards)]
        ).collect()
    assert partition_sizes == [51] * num_partitions
