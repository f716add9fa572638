"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

1. Deduplicate documents with identical shingle sets, so a group of exact duplicates costs the same as one document.
2. Apply prefix filtering: similar sets share several of their rarest shingles. Sets that share one go to the same
   *block*, identified by the minimum hash of the sets with that shingle. Near-duplicates share many shingles but few
   blocks, and most documents are in no block. In a large corpus sets also share blocks by chance, so a bitmap filter
   removes a set from any block in which it has no candidate match.
3. Split large blocks into *tiles* of bounded size. Each task builds the signature trees of two tiles and traverses them
   together (``signature_tree``). A single tree over the whole corpus would not work: its upper bitmaps would saturate.
4. Emit a link count and a spanning edge per set instead of every pair. The edges define the connected components.

The *core* of a large block is a group of near-duplicates that need no pairwise comparison: they are already known to be
connected or, when links are counted, to form a clique (``find_tight_groups``). A core of any size costs one pass over
its tiles. Only non-core sets are joined with all tiles, in batches that limit the data replicated on disk.

No sampling or capping is applied. Shingles are compared by hash, and whole sets by a 128-bit hash.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
)

from regionrisk.llm.batches import (
    lengths_to_bounds,
    splitmix64,
    make_text_udf,
    to_numpy,
)
from regionrisk.llm.components import connected_components, merge_labels
from regionrisk.llm.frames import (
    NULL_ID_SENTINEL,
    join_salted,
    row_key,
    salt,
    collect_salts,
    checkpoint_and_clean_up,
    checkpoint_with_metric,
    share,
    as_valid_text,
    unique_column_name,
)
from regionrisk.llm.shingles import fit_shingler
from regionrisk.llm.signature_tree import (
    count_set_bits,
    build_tree,
    shared_token_bitmaps,
    find_similar_pairs,
)
from regionrisk.llm.tight_groups import find_tight_groups
from regionrisk.operators.joins import split_by_bloom_filter
from regionrisk.operators.ranking import top_n_per_key
from regionrisk.operators.shape import union_by_name
from regionrisk.runtime import materialize_columns

# Each set counts as at least this many shingles when sizing tiles, which bounds the number of sets per tile.
_MIN_TILE_SHARE = 256
# Add one extra probe for every this many shingles that a similar set may be missing.
_MISSES_PER_SPARE_PROBE = 8
# Each batch of tile pairs shuffles about this fraction of the corpus's shingles or this many tiles, whichever is more.
_TURN_SHARE, _LEAST_TURN_TILES = 1 / 4, 64

_TILE_ID_SQL = "pmod(xxhash64(node), tiles)"
_NODE_SCHEMA = "struct<id: long, hash: long>"


class JaccardJoin:
    """Similarity self-join that links two documents when 100 * intersection >= ``min_percent`` * union.

    A text with fewer than ``width`` words has one shingle. Null, empty and blank texts have no shingles and never
    match. Every row is treated as a separate document, even if its id or the whole row is duplicated; null ids sort
    last. ``tile_shingles`` bounds memory per task and does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        min_percent: int = 80,
        tile_shingles: int = 1 << 18,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "The width must be positive, and the similarity between 1 and 100 percent"
            )
        self._docs = docs
        self._key = row_key(id_column, text_column)
        texts = docs.select(
            self._key.alias("key"), as_valid_text(text_column).alias("text")
        )
        shingler = share(docs.sparkSession, fit_shingler(texts.select("text"), width))
        self._rows = checkpoint_and_clean_up(
            _compute_signatures(texts, shingler, min_percent)
        )
        self._sets, total_shingles = checkpoint_with_metric(
            _deduplicate_sets(self._rows), F.sum("size")
        )
        memberships = _filter_candidate_memberships(
            _assign_blocks(self._sets, min_percent), min_percent, tile_shingles
        )
        self._placed = _place(texts, memberships, shingler, tile_shingles)
        self._turn_shingles = max(
            int(_TURN_SHARE * total_shingles), _LEAST_TURN_TILES * tile_shingles
        )
        self._min_percent = min_percent

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

        ``component_id`` is the minimum ``doc_id`` in the document's connected component, including its own. ``n_links``
        is the number of other rows it matches directly, including exact duplicates.
        """
        edges = _find_links_with_counts(
            self._placed, self._min_percent, self._turn_shingles
        )
        roots = connected_components(edges.filter("node != root"))
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        sets = self._sets.select("digest", "node", "copies", "salts")
        sets = sets.join(link_counts.join(roots, "node", "left"), "node", "left")
        return join_salted(self._rows, sets, ["digest"], "left").selectExpr(
            f"nullif(key.id, {NULL_ID_SENTINEL}) AS doc_id",
            "size AS n_shingles",
            f"nullif(coalesce(root, node, key).id, {NULL_ID_SENTINEL}) AS component_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        )

    def one_per_component(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the minimum id in each component with all columns unchanged."""
        edges = _find_spanning_links(
            self._placed, self._min_percent, self._turn_shingles
        )
        roots = connected_components(edges.filter("node != root"))
        representatives = self._sets.select("node").join(roots, "node", "left_anti")
        retained_keys = representatives.union(
            self._rows.filter("size = 0").select("key")
        )
        key_column = unique_column_name(self._docs, "key")
        keyed_docs = self._docs.withColumn(key_column, self._key)
        return (
            keyed_docs.join(retained_keys.toDF(key_column), key_column, "left_semi")
            .dropDuplicates([key_column])
            .drop(key_column)
        )


def _compute_signatures(
    texts: DataFrame, shingler: Broadcast, min_percent: int
) -> DataFrame:
    """Compute the ``size``, ``digest``, prefix tokens (``probes``) and ``parities`` of each row's shingle set.

    The prefix length is the number of tokens a similar set may be missing, plus one, plus some extra probes. Two
    similar sets therefore share more probes than the smaller set has extra probes.

    ``parities`` holds one bitmap per size class the set can be compared in, descending from its own. Each token flips
    one bit, so the Hamming distance of two bitmaps is a lower bound on the symmetric difference of their sets.
    """

    def compute_probes(tokens: np.ndarray) -> np.ndarray:
        # Sizes are bucketed by powers of two. A pair is compared in the size class of its smaller set.
        min_overlap = -(-min_percent * len(tokens) // 100)
        size_classes = np.arange(
            min_overlap.bit_length(), len(tokens).bit_length() + 1, dtype=np.uint64
        )
        extra_probes = (
            (100 - min_percent) * len(tokens) // (100 * _MISSES_PER_SPARE_PROBE)
        )
        return (
            (
                tokens[: len(tokens) - min_overlap + 1 + extra_probes]
                + size_classes[:, None]
            )
            .ravel()
            .view(np.int64)
        )

    def compute_parities(tokens: np.ndarray) -> list[np.ndarray]:
        min_overlap = -(-min_percent * len(tokens) // 100)
        widths = [
            max(1 << power, 128)
            for power in range(
                len(tokens).bit_length(), min_overlap.bit_length() - 1, -1
            )
        ]
        flip_counts = [
            np.bincount(tokens.view(np.int64) & width - 1, minlength=width)
            for width in widths
        ]
        return [
            np.packbits(counts.astype(np.uint8) & 1).view(np.int64)
            for counts in flip_counts
        ]

    def compute_batch_signatures(batch: pa.Array) -> dict:
        sets = shingler.value.sets(batch)
        return {
            "size": list(map(len, sets)),
            "digest": list(map(xxhash.xxh3_128_digest, sets)),
            "probes": list(map(compute_probes, sets)),
            "parities": list(map(compute_parities, sets)),
        }

    schema = "size long, digest binary, probes array<long>, parities array<array<long>>"
    signature = make_text_udf(compute_batch_signatures, schema)(col("text"))
    return texts.select("key", signature.alias("summary")).select(
        "key", salt("key"), "summary.*"
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its minimum document key as ``node``."""
    first_aggs = [first(name).alias(name) for name in ("size", "probes", "parities")]
    by_digest = rows.filter("size > 0").groupBy("digest")
    return by_digest.agg(
        F.min("key").alias("node"),
        count("*").alias("copies"),
        collect_salts(),
        *first_aggs,
    )


def _assign_blocks(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per set and block. Only probes shared by multiple sets produce a block.

    Each set is pruned from the blocks where it has the fewest probes, dropping at most half as many probes as the
    smallest set it could match has extra probes. Similar sets still share a block, but a quotation or a coincidental
    phrase no longer pulls a long document into one.
    """
    # A collision between these hashes would only add a set to more blocks.
    hashed_sets = sets.withColumn("name", col("node.hash"))
    postings = hashed_sets.select(
        "name", salt("name"), explode("probes").alias("probe")
    )
    probes = postings.groupBy("probe").agg(
        F.min("name").alias("block"), F.max("name").alias("last"), collect_salts()
    )
    shared_probes = checkpoint_and_clean_up(probes.filter("block != last").drop("last"))
    probe_counts = (
        join_salted(postings, shared_probes, ["probe"]).groupBy("name", "block").count()
    )
    count_window = Window.partitionBy("name", "node").orderBy("count", "block")
    ranked = (
        hashed_sets.drop("probes")
        .join(probe_counts, "name")
        .withColumn("so_far", F.sum("count").over(count_window))
    )
    min_extra_probes = f"({100 - min_percent} * ({min_percent} * size DIV 100)) DIV {100 * _MISSES_PER_SPARE_PROBE}"
    blocks = collect_list("block").over(Window.partitionBy("name", "node"))
    retained = ranked.filter(f"2 * so_far > {min_extra_probes}").withColumn(
        "blocks", blocks
    )
    lower_blocks = expr("filter(blocks, other -> other < block) AS elsewhere")
    return checkpoint_and_clean_up(
        retained.select(
            "node", "size", "copies", "block", salt("name"), "parities", lower_blocks
        )
    )


def _filter_candidate_memberships(
    memberships: DataFrame, min_percent: int, tile_shingles: int
) -> DataFrame:
    """Keep memberships with a candidate match that passes the size and parity filters and shares no lower block id.

    Every matching pair keeps at least one block in common. Blocks with more sets than fit in a tile are left
    unfiltered, so no single task has to compare all of their pairs.
    """
    block_sizes = memberships.groupBy("block").agg(
        count("*").alias("sets"), collect_salts()
    )
    oversized_blocks = materialize_columns(
        block_sizes.filter(col("sets") * _MIN_TILE_SHARE > tile_shingles)
    )
    small_blocks = join_salted(memberships, oversized_blocks, ["block"], "left_anti")
    left_parity, right_parity = (
        f"get({side}.parities, length(bin({side}.size)) - length(bin(least(one.size, other.size))))"
        for side in ("one", "other")
    )
    hamming_distance = f"aggregate(zip_with({left_parity}, {right_parity}, (a, b) -> bit_count(a ^ b)), 0L, (total, bits) -> total + bits)"
    join_condition = f"""
        one.block = other.block AND one.node != other.node
        AND 100 * least(one.size, other.size) >= {min_percent} * greatest(one.size, other.size)
        AND NOT arrays_overlap(one.elsewhere, other.elsewhere)
        AND {100 + min_percent} * {hamming_distance} <= {100 - min_percent} * (one.size + other.size)
    """
    candidates = small_blocks.alias("one").join(
        small_blocks.alias("other"), expr(join_condition), "left_semi"
    )
    retained = candidates.unionByName(
        join_salted(memberships, oversized_blocks, ["block"], "left_semi")
    )
    return checkpoint_and_clean_up(retained.drop("parities", "elsewhere"))


def _place(
    texts: DataFrame, memberships: DataFrame, shingler: Broadcast, tile_shingles: int
) -> DataFrame:
    """Return one row per set and ``block``, with the set's ``tokens`` and the block's number of ``tiles``.

    ``elsewhere`` lists the set's lower block ids, since a pair that shares several blocks is counted in the lowest.
    """
    num_tiles = ceil(F.sum(greatest("size", lit(_MIN_TILE_SHARE))) / tile_shingles)
    blocks = memberships.groupBy("block").agg(
        least(num_tiles, count("*")).alias("tiles"), collect_salts()
    )
    by_node = join_salted(memberships, blocks, ["block"]).groupBy("node")
    members = by_node.agg(
        expr("first(copies) AS copies"),
        expr("collect_list(struct(block, tiles)) AS places"),
    )
    candidate_texts, _ = split_by_bloom_filter(
        texts.withColumnRenamed("key", "node"), memberships, ["node"]
    )
    member_texts = candidate_texts.join(members, "node").dropDuplicates(["node"])

    def serialize_tokens(batch: pa.Array) -> list[bytes]:
        return [tokens.tobytes() for tokens in shingler.value.sets(batch)]

    tokens = make_text_udf(serialize_tokens, "binary")(col("text")).alias("tokens")
    block_members = member_texts.select("node", "copies", "places", tokens).select(
        "*", inline("places")
    )
    lower_blocks = "filter(places.block, other -> other < block) AS elsewhere"
    return block_members.selectExpr(
        "node", "copies", "tokens", lower_blocks, "block", "tiles"
    )


def _explode_tile_pairs(
    block_members: DataFrame, tile_sql: str, other_tiles_sql: str
) -> DataFrame:
    """Replicate each row per (``low``, ``high``) pair of its tile, ``tile_sql``, and a tile in ``other_tiles_sql``."""
    exploded = block_members.selectExpr("*", f"{tile_sql} AS tile").selectExpr(
        "*", f"explode({other_tiles_sql}) AS other"
    )
    pair_key = ["block", "least(tile, other) AS low", "greatest(tile, other) AS high"]
    return exploded.selectExpr(
        *pair_key, "tile", "node", "copies", "elsewhere", "tokens"
    )


def _pair_non_core_tiles(large_blocks: DataFrame) -> DataFrame:
    """Build tile pairs that cover every pair of sets in a block, except pairs within its core (largest ``group``)."""
    salted = large_blocks.select("*", salt("node"))
    group_stats = salted.groupBy("block", "group").agg(
        expr("count(*) AS sets"),
        expr("count(group) AS grouped"),
        expr("max(tiles) AS tiles"),
        collect_salts(),
    )
    tile_counts = group_stats.groupBy("block").agg(
        expr("max(struct(grouped, group)).group AS core"),
        expr("ceil(max(tiles) * max(grouped) / sum(sets)) AS core_tiles"),
        expr(
            "ceil(max(tiles) * (sum(sets) - max(grouped)) / sum(sets)) AS loose_tiles"
        ),
        expr("bit_or(salts) AS salts"),
    )
    return _explode_tile_pairs(
        join_salted(salted, tile_counts.filter("loose_tiles > 0"), ["block"]),
        "IF(group = core, loose_tiles + pmod(xxhash64(node), core_tiles), pmod(xxhash64(node), loose_tiles))",
        "sequence(0, loose_tiles + IF(group = core, 0, core_tiles) - 1)",
    )


def _find_links_with_counts(
    block_members: DataFrame, min_percent: int, batch_shingles: int
) -> DataFrame:
    """Return (``node``, ``root``, ``links``) edges that span every component and count each of a node's links once."""
    block_members, max_tiles = checkpoint_with_metric(block_members, F.max("tiles"))
    if max_tiles <= 1:
        return checkpoint_and_clean_up(
            _link(
                _explode_tile_pairs(block_members, _TILE_ID_SQL, "array(tile)"),
                min_percent,
            )
        )

    groups = find_tight_groups(
        block_members.filter("tiles > 1").selectExpr("*", f"{_TILE_ID_SQL} AS tile"),
        min_percent,
    )
    # A group reuses a block's id but counts only some of that block's links, so it needs a distinct exclusion id.
    exclusion_ids = expr(
        "IF(group IS NULL, elsewhere, array_append(elsewhere, ~group))"
    )
    maybe_grouped, ungrouped = split_by_bloom_filter(block_members, groups, ["node"])
    tagged = maybe_grouped.join(
        groups.select("node", "group"), "node", "left"
    ).withColumn("elsewhere", exclusion_ids)
    tagged = tagged.unionByName(ungrouped, allowMissingColumns=True)
    single_tile_pairs = _explode_tile_pairs(
        tagged.filter("tiles = 1"), _TILE_ID_SQL, "array(tile)"
    )
    multi_tile_edges = _link_in_batches(
        _pair_non_core_tiles(checkpoint_and_clean_up(tagged.filter("tiles > 1"))),
        min_percent,
        batch_shingles,
    )
    edges = checkpoint_and_clean_up(_link(single_tile_pairs, min_percent)).union(
        multi_tile_edges
    )
    return edges.select("node", "root", "links").union(
        groups.select("node", "root", "links")
    )


def _find_spanning_links(
    block_members: DataFrame, min_percent: int, batch_shingles: int
) -> DataFrame:
    """Return enough ``_link`` edges to span every component.

    Each tile is first joined only with itself and its block's pivot, the set with the minimum ``node``. Sets connected
    to the pivot form the block's core, so only the non-core sets still need to be compared with the other tiles.
    """
    # Links aren't counted here, so finding the same link in several blocks is harmless.
    block_members, max_tiles = checkpoint_with_metric(
        block_members.withColumn("elsewhere", array().cast("array<long>")),
        F.max("tiles"),
    )
    large_blocks = block_members.filter("tiles > 1")
    pivots = top_n_per_key(large_blocks, ["block"], ["node"]).selectExpr(
        "*", "explode(sequence(0, tiles - 1)) AS host"
    )
    pivot_replicas = _explode_tile_pairs(
        pivots.filter(f"host != {_TILE_ID_SQL}"), "host", "array(tile)"
    )
    intra_tile_edges = checkpoint_and_clean_up(
        _link(
            _explode_tile_pairs(block_members, _TILE_ID_SQL, "array(tile)").union(
                pivot_replicas
            ),
            min_percent,
        )
    )
    if max_tiles <= 1:
        return intra_tile_edges

    core_members = intra_tile_edges.filter("is_core").selectExpr(
        "block", "node", "block AS group"
    )
    non_core_pairs = _pair_non_core_tiles(
        large_blocks.join(core_members, ["block", "node"], "left")
    )
    return intra_tile_edges.union(
        _link_in_batches(non_core_pairs, min_percent, batch_shingles)
    )


def _link_in_batches(
    tile_pairs: DataFrame, min_percent: int, batch_shingles: int
) -> DataFrame:
    """Run ``_link`` in batches to limit shuffle size, since tile pairs grow quadratically with block size."""
    total_shingles = checkpoint_and_clean_up(
        tile_pairs.selectExpr("coalesce(sum(length(tokens)), 0) DIV 8")
    ).first()[0]
    num_batches = total_shingles // batch_shingles + 1
    batches = (
        tile_pairs.filter(
            f"pmod(xxhash64(block, low, high), {num_batches}) = {batch_id}"
        )
        for batch_id in range(num_batches)
    )
    return union_by_name(
        checkpoint_and_clean_up(_link(batch, min_percent)) for batch in batches
    )


def _link(tile_pairs: DataFrame, min_percent: int) -> DataFrame:
    """Return the matched sets of each tile pair, with their ``links`` count and minimum connected node (``root``).

    ``is_core`` is true when ``root`` is the minimum node of the whole tile pair.
    """

    def link_tiles(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node").combine_chunks().to_batches()[0]
        labels, link_counts = _link_sets(rows, min_percent)
        nodes = rows["node"].cast(pa.struct({"id": pa.int64(), "hash": pa.int64()}))
        columns = {
            "node": nodes,
            "root": nodes.take(labels),
            "is_core": labels == 0,
            "links": link_counts,
        }
        return pa.table({"block": rows["block"], **columns}).filter(link_counts > 0)

    schema = f"block long, node {_NODE_SCHEMA}, root {_NODE_SCHEMA}, is_core boolean, links long"
    return tile_pairs.groupBy("block", "low", "high").applyInArrow(link_tiles, schema)


def _link_sets(rows: pa.RecordBatch, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's component label and link count, skipping pairs that share an ``elsewhere`` entry."""
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    tile_ids = rows["tile"].to_numpy()
    copies = rows["copies"].to_numpy()
    packed_tokens = to_numpy(rows["tokens"])
    sizes = np.fromiter(map(len, packed_tokens), np.int64) // 8
    tokens = np.frombuffer(b"".join(packed_tokens), np.uint64)
    bounds = lengths_to_bounds(sizes)
    bitmaps = shared_token_bitmaps(tokens, bounds)
    labels = np.arange(len(rows))
    link_counts = np.zeros(len(rows), np.int64)

    # Sort by MinHash so similar sets tend to be adjacent, which keeps their ancestors' bitmaps sparse.
    leaves = np.lexsort([sizes, np.minimum.reduceat(splitmix64(tokens), bounds[:-1])])
    leaves = leaves[(100 * count_set_bits(bitmaps) >= min_percent * sizes)[leaves]]
    left_leaves = leaves[tile_ids[leaves] == low]
    right_leaves = leaves[tile_ids[leaves] == high]
    if not len(left_leaves) or not len(right_leaves):
        return labels, link_counts
    left_tree = build_tree(bitmaps[left_leaves], sizes[left_leaves])
    right_tree = (
        left_tree
        if low == high
        else build_tree(bitmaps[right_leaves], sizes[right_leaves])
    )

    exclusion_ids = rows["elsewhere"]
    exclusion_bitmaps = shared_token_bitmaps(
        exclusion_ids.flatten().to_numpy(),
        lengths_to_bounds(exclusion_ids.value_lengths().to_numpy()),
    )
    for left_idx, right_idx in find_similar_pairs(left_tree, right_tree, min_percent):
        left_idx = left_leaves[left_idx]
        right_idx = right_leaves[right_idx]
        is_new = ~(exclusion_bitmaps[left_idx] & exclusion_bitmaps[right_idx]).any(
            axis=1
        )
        left_idx = left_idx[is_new]
        right_idx = right_idx[is_new]
        np.add.at(link_counts, left_idx, copies[right_idx])
        np.add.at(link_counts, right_idx, copies[left_idx])
        merge_labels(labels, left_idx, right_idx)
    return labels, link_counts
