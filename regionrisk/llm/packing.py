"""Pack topically related documents into training sequences using BM25 retrieval.

Each sequence starts with a seed document. A BM25 index ranks all unused documents in the corpus against the seed, and
the top hits fill the context window. The document that overflows is split, and its remainder seeds the next sequence
of the same *chain*.

Many chains are extended together, so one pass over the index serves all their seeds. A seed whose hits are exhausted
is queried again in the next pass, so it always gets the best unused document. Only as many sequences are opened as the
total token count requires; after that, the remainder of a split document counts as unused. As a result, at most one
sequence is padded.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    inline,
    isnull,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from regionrisk.llm.batches import (
    lengths_to_bounds,
    from_bytes,
    release_memory,
    releasing,
    iter_slices,
)
from regionrisk.llm.bm25 import Bm25Index, count_terms
from regionrisk.llm.encoding import Encoder
from regionrisk.llm.frames import (
    NULL_ID_SENTINEL,
    as_long_id,
    checkpoint_and_clean_up,
    share,
    as_valid_text,
)
from regionrisk.runtime import new_scratch_path, create_small_dataframe

# Maximum seeds and hits per pass over the index. These bound memory use, not which documents a seed can retrieve.
SEEDS_PER_PASS, HITS_PER_PASS = 2_048, 1 << 20
# Number of placements the driver buffers before flushing them to storage.
PIECES_IN_HAND = 1 << 16
# Minimum size attributed to a document when sharding, which bounds the number of documents per shard.
_MIN_DOCUMENT_BYTES = 1_024

_PLACEMENT_COLUMNS = ["start", "length", "sequence_id", "offset", "score"]
_PIECE_DTYPE = np.dtype(
    [
        (name, float if name == "score" else np.int64)
        for name in ["doc", *_PLACEMENT_COLUMNS]
    ]
)
_PLACEMENT_SCHEMA = "id long, hash long, start long, length long, sequence_id long, offset long, score double"
_SHARD_SCHEMA = "rows array<struct<id: long, hash: long, size: long>>, postings binary"


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2_048,
    shard_bytes: int = 6 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every token is in exactly one piece.

    A piece covers ``length`` tokens from ``start`` in a document of ``doc_tokens`` tokens, whose last token is
    ``end_id``. It is placed at ``offset`` in sequence ``sequence_id``. ``token_bytes`` holds its token ids as
    little-endian uint32, and ``seed_score`` is its BM25 score against the sequence's seed (null for the seed itself).

    All terms of a seed are scored against every unused document, so runtime is quadratic in corpus size. Placements
    are computed on the driver, which holds a few numbers per document but no text.

    Each index shard covers about ``shard_bytes`` of text. The result is independent of shard size, row order and
    partitioning. Ties are broken by the smaller id.
    Null or empty text encodes to just ``end_id``. Duplicate rows and null ids are packed like any other row.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token")
    encoder = share(docs.sparkSession, Encoder(tokenizer_path))

    def encode_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text_slice in iter_slices(texts):
            yield encoder.value.encode(text_slice, end_id)
            release_memory()

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_bounded_tables(batches, shard_bytes):
            ids, hashes, texts = (
                shard[name].combine_chunks() for name in ("id", "hash", "text")
            )
            sizes = np.concatenate(
                [np.diff(bounds) for _, bounds in encode_slices(texts)]
            )
            doc_metadata = pa.StructArray.from_arrays(
                [ids, hashes, sizes], ["id", "hash", "size"]
            )
            shard_rows = pa.ListArray.from_arrays([0, len(shard)], doc_metadata)
            yield pa.record_batch(
                {"rows": shard_rows, "postings": [pickle.dumps(count_terms(texts))]}
            )
        # Release the tokenizer, since this worker stays alive while other workers search the index.
        encoder.value.forget()

    def encode_to_bytes(texts: pa.Array) -> pa.Array:
        chunks = [
            from_bytes(ids.astype("<u4"), 4 * bounds)
            for ids, bounds in encode_slices(texts)
        ]
        return pa.concat_arrays(chunks).cast(pa.binary())

    rows = docs.select(
        as_long_id(id_column).alias("doc_id"), as_valid_text(text_column).alias("text")
    )
    keys = {
        "id": coalesce("doc_id", lit(NULL_ID_SENTINEL)),
        "hash": xxhash64(isnull("doc_id"), "text"),
    }
    keyed = rows.withColumns(keys)
    placements = _places(
        checkpoint_and_clean_up(
            keyed.mapInArrow(
                lambda batches: releasing(index_shards(batches)), _SHARD_SCHEMA
            )
        ),
        window,
    )
    release_memory()

    combined = keyed.unionByName(
        placements.select(*keys, struct(*_PLACEMENT_COLUMNS).alias("place")),
        allowMissingColumns=True,
    )
    doc_columns = [first(name, ignorenulls=True).alias(name) for name in rows.columns]
    placed_docs = combined.groupBy(*keys).agg(
        *doc_columns, collect_list("place").alias("places")
    )
    encoded = placed_docs.select(
        "doc_id", "places", arrow_udf(encode_to_bytes, "binary")("text").alias("tokens")
    )
    return encoded.select("doc_id", "tokens", inline("places")).selectExpr(
        "doc_id",
        "start",
        "length",
        "octet_length(tokens) div 4 AS doc_tokens",
        "sequence_id",
        "offset",
        "if(offset > 0, score, NULL) AS seed_score",
        "substring(tokens, int(4 * start + 1), int(4 * length)) AS token_bytes",
    )


def fill_windows(
    sizes: np.ndarray, window: int, search: Callable
) -> Iterator[list[tuple]]:
    """Yield the pieces placed in each search pass as (document, start, length, sequence, offset, seed score)."""
    remaining, unallocated = sizes.copy(), int(sizes.sum())
    chains, chain_ids = [], count()

    def place_document(chain: _ChainState, doc: int, score: float) -> Iterator[tuple]:
        nonlocal unallocated
        while remaining[doc] and (chain.room or unallocated):
            if not chain.room:
                chain.seed, chain.sequence, chain.offset, chain.room = (
                    doc,
                    chain.sequence + 1,
                    0,
                    min(window, unallocated),
                )
                unallocated -= chain.room
            length = min(int(remaining[doc]), chain.room)
            yield doc, sizes[doc] - remaining[
                doc
            ], length, chain.sequence, chain.offset, float(score)
            remaining[doc], chain.offset, chain.room = (
                remaining[doc] - length,
                chain.offset + length,
                chain.room - length,
            )

    def extend_chain(
        chain: _ChainState, hits: dict[int, Iterator[tuple]]
    ) -> Iterator[tuple]:
        while (
            (chain.room or unallocated)
            and chain.seed in hits
            and (hit := next(hits[chain.seed], None))
        ):
            yield from place_document(chain, *hit)

    def iter_unused_hits(docs: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        is_unused = remaining[docs] > 0
        yield from zip(docs[is_unused], scores[is_unused])

    while remaining.any():
        release_memory()
        new_seeds = (
            np.flatnonzero(remaining)[: SEEDS_PER_PASS - len(chains)].tolist()
            if unallocated
            else []
        )
        seeds = np.unique([chain.seed for chain in chains] + new_seeds)
        hits = dict(
            zip(
                seeds.tolist(),
                map(
                    iter_unused_hits,
                    *search(seeds, remaining > 0, HITS_PER_PASS // len(seeds)),
                ),
            )
        )
        pieces = [piece for chain in chains for piece in extend_chain(chain, hits)]
        for seed in new_seeds:
            if remaining[seed] and unallocated:
                chains.append(chain := _ChainState(seed, (next(chain_ids) << 32) - 1))
                pieces += [*place_document(chain, seed, 0), *extend_chain(chain, hits)]
        chains = [chain for chain in chains if chain.room or unallocated]
        hits.clear()
        yield pieces


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = 2_048
) -> DataFrame:
    """Return one row per sequence with ordered ``doc_ids``, unpadded ``n_tokens`` and padded ``token_bytes``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_bytes")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    concatenated = aggregate(
        "parts.token_bytes", lit(b""), lambda acc, part: concat(acc, part)
    )
    padded = rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little")))
    doc_ids = col("parts.doc_id").alias("doc_ids")
    return sequences.select(
        "sequence_id", doc_ids, "n_tokens", padded.alias("token_bytes")
    )


@dataclass
class _ChainState:
    """State of a chain's current sequence: ``offset`` is the tokens placed and ``room`` the remaining capacity."""

    seed: int
    sequence: int
    offset: int = 0
    room: int = 0


def _places(shards: DataFrame, window: int) -> DataFrame:
    """Compute the placement of each piece, keyed by the ``id`` and ``hash`` of its document."""
    shard_rows = shards.select("rows").toArrow()["rows"].combine_chunks()
    if not len(shard_rows):
        return create_small_dataframe(shards.sparkSession, [], _PLACEMENT_SCHEMA)
    ids, hashes, sizes = (
        column.to_numpy() for column in shard_rows.flatten().flatten()
    )
    order = np.lexsort((hashes, ids))
    doc_indices_by_shard = dict(
        enumerate(np.split(np.argsort(order), shard_rows.offsets.to_numpy()[1:-1]))
    )
    postings_rdd = (
        shards.select("postings")
        .rdd.zipWithIndex()
        .map(lambda pair: (pair[1], pickle.loads(pair[0].postings)))
    )
    spark = shards.sparkSession
    scratch_path = new_scratch_path(spark, "places")
    with closing(Bm25Index(postings_rdd, doc_indices_by_shard)) as index:
        piece_iter = (
            piece
            for pieces in fill_windows(sizes[order], window, index.search)
            for piece in pieces
        )
        while len(
            pieces := np.fromiter(islice(piece_iter, PIECES_IN_HAND), _PIECE_DTYPE)
        ):
            docs = order[pieces["doc"]]
            table = pa.table(
                {"id": ids[docs], "hash": hashes[docs]}
                | {name: pieces[name] for name in _PLACEMENT_COLUMNS}
            )
            spark.createDataFrame(table).write.parquet(scratch_path, "append")
    return spark.read.schema(_PLACEMENT_SCHEMA).parquet(scratch_path)


def _iter_bounded_tables(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables whose text exceeds ``max_bytes`` by less than the size of their last document."""
    buffered, current_table_id, byte_offset = [], 0, 0
    for batch in filter(len, batches):
        bounds = byte_offset + lengths_to_bounds(
            np.maximum(pc.binary_length(batch["text"]).to_numpy(), _MIN_DOCUMENT_BYTES)
        )
        table_ids = bounds[:-1] // max_bytes
        byte_offset = bounds[-1]
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(table_ids)) + 1, len(batch)]
        ):
            if table_ids[start] != current_table_id:
                yield pa.Table.from_batches(buffered)
                buffered, current_table_id = [], table_ids[start]
            buffered.append(batch[start:end])
    if buffered:
        yield pa.Table.from_batches(buffered)
