"""Task-level BM25 search: score a task's documents against *bundles* (clusters) of similar queries.

Queries in the same language share their common terms, and only documents in that language contain many of them. Those
terms are scored with a small dense matrix product, and the rest term by term. Every query-document pair is fully
scored either way, so the bundling and the constants below affect runtime and memory use, but not the scores.
"""

from itertools import chain, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from regionrisk.llm.batches import lengths_to_bounds, segment_ids, segment_sums, ranges

# A hit is packed into one integer: the score in the high bits and the bitwise-inverted document index in these low
# bits, so that score ties favour the smaller index.
DOC_MASK = 0xFFFFFFFF

_ALIKE_BITS = 16
_LEAST_BUNDLE = 96
_QUERIES_PER_LEADER = 8
_MATRIX_TERMS = 2_048
_MATRIX_SHARE = 1 / 8
_MATRIX_SPEEDUP = 50
# Number of a bundle's most frequent terms used to decide whether a document is similar to its queries.
_DISCRIMINATIVE_TERMS = 64
_ASKERS_PER_RUN, _RUNS_AT_ONCE = 16, 1 << 15


def assign_bundles(sketches: np.ndarray) -> np.ndarray:
    """Assign each query to the nearest leader by SimHash distance. Leaders are queries with many near neighbours."""
    candidates = sketches[::_QUERIES_PER_LEADER, None]
    leaders = []
    is_similar = np.bitwise_count(candidates ^ sketches) <= _ALIKE_BITS
    while (
        neighbour_counts := is_similar.sum(axis=1)
    ).max() >= _LEAST_BUNDLE or not leaders:
        leaders.append(neighbour_counts.argmax())
        is_similar &= ~is_similar[leaders[-1]]
    return np.bitwise_count(candidates[leaders] ^ sketches).argmin(axis=0)


def best_of(best: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Merge both arrays and return the top k hits per row, unordered, where k is the width of ``best``."""
    merged = np.hstack([best, hits])
    merged.partition(hits.shape[1])
    return merged[:, hits.shape[1] :]


class Scorer:
    """Scores documents against bundles of queries, using an inverted index from terms to query ids.

    Each query is given as its distinct terms. A term that is common in any bundle gets one posting list per bundle,
    which is the fallback for postings that the matrix product does not cover.
    """

    def __init__(self, bundles: list[list[np.ndarray]]):
        queries = list(chain(*bundles))
        self._bounds = lengths_to_bounds(list(map(len, bundles)))
        query_range = np.arange(
            len(queries), dtype=np.min_scalar_type(len(queries) + _ASKERS_PER_RUN)
        )
        terms, counts = np.unique(np.concatenate(queries), return_counts=True)
        term_query_keys = np.concatenate(queries, dtype=np.int64)
        term_query_keys *= len(queries)
        term_query_keys += np.repeat(query_range, list(map(len, queries)))
        term_query_keys.sort()

        bundle_sizes = np.diff(self._bounds)
        frequent_terms = terms[counts > _MATRIX_SHARE * bundle_sizes.min()].astype(
            np.int64
        )
        offsets = np.searchsorted(
            term_query_keys, frequent_terms * len(queries) + self._bounds[:, None]
        )
        query_ids = np.remainder(
            term_query_keys, len(queries), out=term_query_keys
        ).astype(query_range.dtype)
        del term_query_keys
        is_common = (
            np.diff(offsets, axis=0) > _MATRIX_SHARE * bundle_sizes[:, None]
        ).any(axis=0)
        common_terms, offsets = frequent_terms[is_common], offsets[:, is_common]
        self._bundles = [
            _QueryBundle(*list_bounds, query_ids, *query_bounds)
            for list_bounds, query_bounds in zip(
                pairwise(offsets), pairwise(self._bounds)
            )
        ]
        self._common_count = len(common_terms)
        starts = np.append(offsets[:-1], lengths_to_bounds(counts)[:-1])
        self._lists = _PostingLists(
            starts, np.append(np.diff(offsets, axis=0), counts), query_ids, len(queries)
        )
        # Map each term to its posting list (the first bundle's for a common term), or to -1 if no query contains it.
        self._list_of = np.full(int(terms.max(initial=0)) + 2, -1, np.int32)
        self._list_of[terms] = len(bundles) * len(common_terms) + np.arange(len(terms))
        self._list_of[common_terms] = np.arange(len(common_terms))

    def scores(
        self, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return a document-by-query score matrix, given concatenated postings with ``lengths`` per document."""
        # Accumulate the float32 weights in float64, so that summation order does not affect the scores.
        docs = segment_ids(lengths_to_bounds(lengths))
        list_ids = self._list_of.take(terms, mode="clip")
        weights = weights.astype(float)
        scores = np.zeros((len(lengths), self._bounds[-1] + _ASKERS_PER_RUN))
        is_rare = list_ids >= self._common_count
        rare_indices = np.flatnonzero(is_rare)
        common_indices = np.flatnonzero(~is_rare & (list_ids >= 0))
        unscored = [rare_indices]
        unscored_list_ids = [list_ids[rare_indices]]
        postings = (
            docs[common_indices],
            list_ids[common_indices].astype(np.intp),
            weights[common_indices],
        )
        for bundle_id, (bundle, bundle_scores) in enumerate(
            zip(self._bundles, np.hsplit(scores, self._bounds[1:]))
        ):
            unscored.append(common_indices[bundle.multiply(*postings, bundle_scores)])
            unscored_list_ids.append(
                list_ids[unscored[-1]] + bundle_id * self._common_count
            )

        unscored = np.concatenate(unscored)
        unscored_list_ids = np.concatenate(unscored_list_ids, dtype=np.intp)
        order = np.argsort(unscored, kind="stable")
        unscored = unscored[order]
        self._lists.add(
            docs[unscored], unscored_list_ids[order], weights[unscored], scores
        )
        return scores[:, : self._bounds[-1]].astype(np.float32)


class TopKHits:
    """Tracks the running top ``k`` hits for each of ``size`` queries."""

    def __init__(self, size: int, k: int):
        self._size = size
        self._count = k
        self._hits = np.full((size, k), -1)
        self._filled = np.zeros(size, np.int64)
        self._least = np.zeros(size, np.float32)

    def note(self, numbers: np.ndarray, scores: np.ndarray) -> None:
        """Record the hits that meet each query's threshold, given one row of scores per document in ``numbers``."""
        flat_indices = np.flatnonzero(scores >= self._least)
        docs = flat_indices // self._size
        query_ids = flat_indices - docs * self._size
        hit_counts = np.bincount(query_ids, minlength=self._size)
        if (extra_columns := 2 * self._count + len(numbers) - self._hits.shape[1]) > 0:
            self._hits = np.pad(
                self._hits, ((0, 0), (0, extra_columns)), constant_values=-1
            )
        hits = np.left_shift(
            scores.take(flat_indices).view(np.int32), 32, dtype=np.int64
        )
        hits |= (~numbers & DOC_MASK)[docs]
        hits = hits[
            np.argsort(query_ids.astype(np.min_scalar_type(self._size)), kind="stable")
        ]
        self._hits.ravel()[
            ranges(
                np.arange(self._size) * self._hits.shape[1] + self._filled, hit_counts
            )
        ] = hits
        self._filled += hit_counts
        if self._filled.max() > 2 * self._count:
            best = self.best()
            (
                self._hits[:, : self._count],
                self._hits[:, self._count :],
                self._filled[:],
            ) = (best, -1, self._count)
            self._least = (
                (np.maximum(best[:, 0], 0) >> 32).astype(np.int32).view(np.float32)
            )

    def best(self) -> np.ndarray:
        """Return each query's top hits, with the lowest in column 0. Pads with -1 if there are too few documents."""
        return np.partition(
            self._hits[:, : max(self._filled.max(), self._count)], -self._count
        )[:, -self._count :]


class _QueryBundle:
    """The queries from ``start`` to ``end``. Common term ``i`` occurs in ``query_ids[starts[i]:ends[i]]``."""

    def __init__(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        query_ids: np.ndarray,
        start: int,
        end: int,
    ):
        counts, self._size = ends - starts, end - start
        top_terms = np.flatnonzero(counts > _MATRIX_SHARE * self._size)
        top_terms = top_terms[np.argsort(-counts[top_terms])[:_MATRIX_TERMS]]
        self._ranks = np.full(len(counts), len(top_terms))
        self._ranked_counts = counts[top_terms]
        self._ranks[top_terms] = np.arange(len(top_terms))
        self._is_asked, self._telling = counts > 0, counts * (
            self._ranks < min(_DISCRIMINATIVE_TERMS, len(top_terms))
        )

        local_query_ids = (
            query_ids[ranges(starts[top_terms], self._ranked_counts)] - start
        )
        self._wanted = np.zeros((len(top_terms), self._size))
        self._wanted[
            segment_ids(lengths_to_bounds(self._ranked_counts)), local_query_ids
        ] = 1

    def multiply(
        self,
        docs: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Fill ``scores`` by matrix product where that is faster, and return indices of the postings left to score."""
        matches = segment_sums(
            self._telling[terms], np.searchsorted(docs, np.arange(len(scores) + 1))
        )
        is_similar = matches * _MATRIX_SPEEDUP > _DISCRIMINATIVE_TERMS * self._size
        ranks = np.where(is_similar[docs], self._ranks[terms], len(self._wanted))
        # For short documents only the most frequent terms justify a matrix column; for long ones, many more do.
        matches = (
            np.bincount(ranks, minlength=len(self._wanted) + 1)[:-1]
            * self._ranked_counts
        )
        width = lengths_to_bounds(
            matches * _MATRIX_SPEEDUP - is_similar.sum() * self._size
        ).argmax()
        # The last column is a dummy slot for postings excluded from the product.
        matrix = np.zeros((len(scores), width + 1))
        matrix.ravel()[docs * (width + 1) + np.minimum(ranks, width)] = weights
        scores[is_similar] = matrix[is_similar, :width] @ self._wanted[:width]
        return np.flatnonzero((ranks >= width) & self._is_asked[terms])


class _PostingLists:
    """Posting lists of query ids, split into fixed-length *runs* that are each fetched as a block.

    List ``i`` holds ``counts[i]`` entries of ``query_ids``, beginning at ``starts[i]``. Its last run is padded with
    dummy query ids from ``size`` upwards, whose scores are discarded.
    """

    def __init__(
        self, starts: np.ndarray, counts: np.ndarray, query_ids: np.ndarray, size: int
    ):
        self._bounds = lengths_to_bounds(-(-counts // _ASKERS_PER_RUN))
        list_ids = segment_ids(self._bounds)
        slots = np.arange(_ASKERS_PER_RUN, dtype=query_ids.dtype)
        run_offsets = (
            np.arange(len(list_ids)) - self._bounds[list_ids]
        ) * _ASKERS_PER_RUN
        self._runs = sliding_window_view(np.append(query_ids, slots), _ASKERS_PER_RUN)[
            starts[list_ids] + run_offsets
        ]
        np.copyto(
            self._runs,
            size + slots,
            where=slots >= (counts[list_ids] - run_offsets)[:, None],
        )

    def add(
        self,
        docs: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Add each weight to its document's score for every query in its posting list. ``docs`` must be ascending."""
        starts = self._bounds[list_ids]
        run_counts = self._bounds[list_ids + 1] - starts
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(run_counts) // _RUNS_AT_ONCE) > 0) + 1
        )
        for batch in zip(
            *(
                np.split(values, split_points)
                for values in (docs, starts, run_counts, weights)
            )
        ):
            self._add_runs(*batch, scores)

    def _add_runs(
        self,
        docs: np.ndarray,
        starts: np.ndarray,
        run_counts: np.ndarray,
        weights: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        run_ids = ranges(starts, run_counts)
        run_bounds = lengths_to_bounds(run_counts)
        counts = run_counts * _ASKERS_PER_RUN
        for start, end in pairwise(
            np.flatnonzero(np.diff(docs, prepend=-1, append=-1) != 0).tolist()
        ):
            query_ids = self._runs.take(
                run_ids[run_bounds[start] : run_bounds[end]], axis=0
            )
            np.add.at(
                scores[docs[start]],
                query_ids.ravel(),
                weights[start:end].repeat(counts[start:end]),
            )
