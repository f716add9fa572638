"""An exact BM25 index over a full corpus, using the corpus's own documents as queries.

Postings are stored in shards of bounded size. Document frequencies and the mean document length are computed
globally, and every query runs against all shards, so results do not depend on how documents are sharded.
"""

import math
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import RDD, StorageLevel

from regionrisk.llm.batches import (
    lengths_to_bounds,
    segment_ids,
    ranges,
    releasing,
    split_words,
    to_numpy,
)
from regionrisk.llm.query_bundles import (
    DOC_MASK,
    TopKHits,
    Scorer,
    best_of,
    assign_bundles,
)

# Standard BM25 parameters for term-frequency saturation and length normalization.
K1, B = 1.2, 0.75

# These limit per-task memory and control which seed queries are scored together. They do not affect scores.
_DOCS_AT_ONCE = 256
_TERMS_AT_ONCE = 1 << 19
_SHARDS_AT_ONCE = 4
_SKETCH_TERMS = 256
# Repeatedly collecting large values makes the driver JVM accumulate off-heap memory, so queries are collected
# as individual records and hits in chunks of about this size.
_HITS_PER_CHUNK = 1 << 13

Shard = dict[str, np.ndarray]


def count_terms(texts: pa.Array) -> Shard:
    """Build postings for the texts, grouped by term.

    A term is the hash of a lowercased token with leading and trailing punctuation stripped.
    """
    tokens = split_words(texts)
    normalized = to_numpy(
        pc.utf8_lower(pc.ascii_trim(tokens.vocabulary, string.punctuation))
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized), np.uint64, len(normalized)
    )
    terms, token_to_term = np.unique(hashes, return_inverse=True)
    posting_keys, term_freqs = np.unique(
        token_to_term[tokens.ids] << 32 | segment_ids(tokens.bounds), return_counts=True
    )
    return {
        "terms": terms,
        "holders": np.bincount(posting_keys >> 32, minlength=len(terms)).astype(
            np.int32
        ),
        "docs": (posting_keys & DOC_MASK).astype(np.min_scalar_type(len(texts))),
        "frequencies": term_freqs.astype(np.min_scalar_type(term_freqs.max(initial=0))),
        "lengths": np.diff(tokens.bounds),
    }


class Bm25Index:
    """A sharded BM25 index.

    ``counted`` is an RDD of (shard id, ``count_terms`` result) pairs, and ``numbers`` maps each shard id to the
    global ids of its documents.
    """

    def __init__(self, counted: RDD, numbers: dict[int, np.ndarray]):
        self._context = counted.context
        num_docs = sum(map(len, numbers.values()))
        num_tokens, num_terms = (
            counted.values()
            .map(lambda shard: np.array([shard["lengths"].sum(), len(shard["terms"])]))
            .sum()
        )
        mean_length = int(num_tokens) / num_docs
        num_tasks = min(len(numbers), self._context.defaultParallelism)
        term_stats = _corpus_terms(
            counted, max(num_tasks, int(num_terms) // _TERMS_AT_ONCE + 1)
        )
        grouped = _balance_shards(
            counted.mapValues(_replace_terms_with_sketches),
            term_stats,
            numbers,
            num_tasks,
        )

        def build_weighted_shard(group: tuple) -> Shard:
            (shard,), parts = group
            shard_doc_ids, *parts = (
                part for _, part in sorted(parts, key=lambda kv: kv[0])
            )
            metadata = {"numbers": shard_doc_ids, "sketches": shard["sketches"]}
            return (
                _weight_postings(shard, *np.hstack(parts), num_docs, mean_length)
                | metadata
            )

        # Materialize the cogroup shuffle so the term aggregation's shuffle files can be deleted to free disk space.
        grouped.map(len).first()
        term_stats.cleanShuffleDependencies(blocking=True)
        self._shards = (
            grouped.map(build_weighted_shard)
            .mapPartitions(releasing)
            .coalesce(num_tasks)
            .persist(StorageLevel.DISK_ONLY)
        )
        self._sketches = np.zeros(num_docs, np.uint64)
        for doc_ids, sketches in self._shards.map(
            lambda shard: (shard["numbers"], shard["sketches"])
        ).collect():
            self._sketches[doc_ids] = sketches

    def search(
        self, seed_ids: np.ndarray, allowed_mask: np.ndarray, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the ``top_k`` documents per seed, among those selected by ``allowed_mask``.

        ``seed_ids`` are document ids in ascending order, and each seed's query consists of all its terms. Results have
        one row per seed, sorted by descending score with ties broken by lowest id. Query lookup and hit merging run
        on the executors.
        """
        top_k, bundle_ids = min(top_k, int(allowed_mask.sum())), assign_bundles(
            self._sketches[seed_ids]
        )
        bundle_rows = [
            np.flatnonzero(bundle_ids == bundle_id)
            for bundle_id in np.unique(bundle_ids)
        ]
        queries = self._shards.flatMap(
            lambda shard: _extract_seed_queries(shard, seed_ids)
        ).collectAsMap()
        request = self._context.broadcast(
            ([[queries[row] for row in rows] for rows in bundle_rows], allowed_mask)
        )
        partial_hits = self._shards.mapPartitions(
            lambda shards: releasing(_search_top_hits(shards, *request.value, top_k))
        )
        merged_hits = (
            partial_hits.flatMap(_iter_hit_chunks)
            .reduceByKey(best_of, partial_hits.getNumPartitions())
            .mapValues(_rank_hits)
        )
        doc_ids = np.empty((len(seed_ids), top_k), np.uint32)
        scores = np.empty((len(seed_ids), top_k), np.float32)
        for (bundle_id, start, end), hits in _collect_and_clean_up(merged_hits).items():
            rows = bundle_rows[bundle_id][start:end]
            doc_ids[rows], scores[rows] = hits
        request.destroy()
        return doc_ids, scores

    def close(self) -> None:
        """Unpersist the postings and delete their shuffle files."""
        self._shards.unpersist()
        self._shards.cleanShuffleDependencies()


def _collect_and_clean_up(pair_rdd: RDD) -> dict:
    """Collect a pair RDD as a dict and delete its shuffle files, which would otherwise accumulate across searches."""
    collected = pair_rdd.mapPartitions(releasing).collectAsMap()
    pair_rdd.cleanShuffleDependencies()
    return collected


def _iter_hit_chunks(found: tuple[int, np.ndarray]) -> Iterator[tuple]:
    """Yield a query bundle's hits in chunks of rows, keyed by (bundle id, start row, end row)."""
    bundle_id, hits = found
    rows_per_chunk = _HITS_PER_CHUNK // (hits.shape[1] + 1) + 1
    for start in range(0, len(hits), rows_per_chunk):
        yield (bundle_id, start, start + rows_per_chunk), hits[
            start : start + rows_per_chunk
        ]


def _rank_hits(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row of packed hits by descending score and unpack it into document ids and scores."""
    ranked = np.sort(hits)[:, ::-1]
    return ~ranked.astype(np.uint32), (ranked >> 32).astype(np.int32).view(np.float32)


def _corpus_terms(counted: RDD, parts: int) -> RDD:
    """Compute a compact global id and the document frequency of each term, using ``parts`` term partitions.

    Returns (shard id, (partition id, term statistics)) pairs.
    """
    range_bounds = np.array(
        [(partition_id << 64) // parts for partition_id in range(1, parts)], np.uint64
    )

    def partition_terms(keyed_shard: tuple[int, Shard]) -> Iterator[tuple]:
        shard_id, shard = keyed_shard
        splits = np.searchsorted(shard["terms"], range_bounds)
        for partition_id, (terms, doc_freqs) in enumerate(
            zip(np.split(shard["terms"], splits), np.split(shard["holders"], splits))
        ):
            yield partition_id, (shard_id, terms, doc_freqs)

    def aggregate_term_stats(group: tuple[int, Iterable[tuple]]) -> Iterator[tuple]:
        partition_id, (shard_ids, terms, doc_freqs) = group[0], zip(*group[1])
        term_indices = np.unique(np.concatenate(terms), return_inverse=True)[1]
        global_doc_freqs = np.bincount(term_indices, np.concatenate(doc_freqs))
        term_stats = np.array(
            [np.cumsum(global_doc_freqs > 1) * parts + partition_id, global_doc_freqs],
            np.uint32,
        )
        for shard_id, (start, end) in zip(
            shard_ids, pairwise(lengths_to_bounds(list(map(len, terms))))
        ):
            yield shard_id, (partition_id, term_stats[:, term_indices[start:end]])

    return (
        counted.flatMap(partition_terms).groupByKey(parts).flatMap(aggregate_term_stats)
    )


def _balance_shards(
    shards: RDD, parts: RDD, numbers: dict[int, np.ndarray], num_tasks: int
) -> RDD:
    """Cogroup each shard with its term statistics (``parts``) and its document ids (``numbers``, added as part -1).

    Every search waits for its slowest task, so shards are distributed round-robin in size order to avoid skew, with
    the same number of partitions per task.
    """
    ranks = {
        shard_id: rank
        for rank, shard_id in enumerate(
            sorted(numbers, key=lambda shard_id: -len(numbers[shard_id]))
        )
    }
    parts += shards.context.parallelize(
        [(shard_id, (-1, doc_ids)) for shard_id, doc_ids in numbers.items()], num_tasks
    )
    shards, parts = (
        rdd.map(lambda kv: (ranks[kv[0]], kv[1])) for rdd in (shards, parts)
    )
    return shards.cogroup(
        parts, num_tasks * math.ceil(len(numbers) / (num_tasks * _SHARDS_AT_ONCE))
    ).values()


def _weight_postings(
    shard: Shard,
    terms: np.ndarray,
    holders: np.ndarray,
    num_docs: int,
    mean_length: float,
) -> Shard:
    """Compute BM25 weights and group the postings by document.

    ``holders`` is the global document frequency of each term. In the result, the postings of document ``i`` are at
    ``bounds[i]:bounds[i + 1]``.
    """
    idf = np.log1p((num_docs - holders + 0.5) / (holders + 0.5))
    length_norm = K1 * (1 - B + B * shard["lengths"] / (mean_length or 1))
    docs = shard["docs"]
    term_freqs = shard["frequencies"]
    weights = (
        np.repeat(idf, shard["holders"])
        * term_freqs
        * (K1 + 1)
        / (term_freqs + length_norm[docs])
    )
    # Drop terms that occur in only one document, since they cannot match any other.
    posting_indices = np.flatnonzero(np.repeat(holders > 1, shard["holders"]))
    posting_indices = posting_indices[np.argsort(docs[posting_indices], kind="stable")]
    return {
        "bounds": lengths_to_bounds(
            np.bincount(docs[posting_indices], minlength=len(length_norm))
        ),
        "terms": np.repeat(terms, shard["holders"])[posting_indices],
        "weights": weights[posting_indices].astype(np.float32),
    }


def _replace_terms_with_sketches(shard: Shard) -> Shard:
    """Return the shard with ``sketches`` in place of its term hashes, which are not needed downstream."""
    return {key: values for key, values in shard.items() if key != "terms"} | {
        "sketches": _sketches(shard)
    }


def _sketches(shard: Shard) -> np.ndarray:
    """Compute each document's SimHash from its frequencies of the shard's most common terms."""
    top_terms = np.argsort(shard["holders"])[-_SKETCH_TERMS:]
    postings = ranges(
        lengths_to_bounds(shard["holders"])[top_terms], shard["holders"][top_terms]
    )
    term_freqs = np.zeros((len(shard["lengths"]), len(top_terms)))
    term_freqs[
        shard["docs"][postings],
        segment_ids(lengths_to_bounds(shard["holders"][top_terms])),
    ] = shard["frequencies"][postings]
    signs = (
        np.unpackbits(shard["terms"][top_terms].view(np.uint8)).reshape(-1, 64) - 0.5
    )
    return np.packbits(term_freqs @ signs > 0).view(np.uint64)


def _extract_seed_queries(shard: Shard, seed_ids: np.ndarray) -> Iterator[tuple]:
    """Yield (index in ``seed_ids``, delta-encoded sorted term ids) for each seed document in this shard."""
    _, rows, docs = np.intersect1d(
        seed_ids, shard["numbers"], assume_unique=True, return_indices=True
    )
    for row, start, end in zip(
        rows.tolist(), shard["bounds"][docs], shard["bounds"][docs + 1]
    ):
        deltas = np.diff(np.sort(shard["terms"][start:end]), prepend=0)
        yield row, deltas.astype(np.min_scalar_type(deltas.max(initial=0)))


def _search_top_hits(
    shards: Iterable[Shard],
    query_bundles: list[list[np.ndarray]],
    allowed_mask: np.ndarray,
    top_k: int,
) -> list[tuple]:
    """Return (bundle id, top-k hits per query) pairs, searching only the allowed documents in these shards."""
    scorer = Scorer(
        [
            [deltas.cumsum(dtype=np.uint32) for deltas in bundle]
            for bundle in query_bundles
        ]
    )
    bounds = lengths_to_bounds(list(map(len, query_bundles)))
    hits = TopKHits(bounds[-1], top_k)
    for shard in shards:
        candidates = np.flatnonzero(allowed_mask[shard["numbers"]])
        lengths = np.diff(shard["bounds"])
        candidates = candidates[np.argsort(-lengths[candidates])]
        for start in range(0, len(candidates), _DOCS_AT_ONCE):
            batch = candidates[start : start + _DOCS_AT_ONCE]
            postings = ranges(shard["bounds"][batch], lengths[batch])
            scores = scorer.scores(
                lengths[batch], shard["terms"][postings], shard["weights"][postings]
            )
            hits.note(shard["numbers"][batch], scores)
    return list(enumerate(np.split(hits.best(), bounds[1:-1])))
