"""Find cliques of near-duplicate sets whose links can be counted without pairwise comparison.

Jaccard distance satisfies the triangle inequality, so all sets within half the distance threshold of a common *centre*
are linked to each other, and each has one link per other member. The counts are correct for any centre. A majority
vote over the tokens of one tile gives a good centre because it approximates the original text that was duplicated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from regionrisk.llm.batches import to_numpy
from regionrisk.llm.frames import (
    join_salted,
    salt,
    collect_salts,
    checkpoint_and_clean_up,
)
from regionrisk.runtime import materialize_columns


def find_tight_groups(tiled_df: DataFrame, min_percent: int) -> DataFrame:
    """Return each grouped ``node`` with its ``group``, ``root`` (the group's smallest node) and in-group ``links``.

    ``tiled_df`` has one row per set and ``block``, with the set's ``node``, ``copies``, ``tokens`` and ``tile`` index,
    and the block's tile count in ``tiles``. A set near the centres of several blocks is assigned to the largest block.
    """

    def is_near_centre_batch(token_sets: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = zip(to_numpy(token_sets), to_numpy(centres))
        return pa.array(
            [_is_near_centre(tokens, centre, min_percent) for tokens, centre in pairs],
            pa.bool_(),
        )

    first_tiles = (
        tiled_df.filter("tile = 0").select("block", "tiles", "tokens").groupBy("block")
    )
    centres_df = first_tiles.applyInArrow(
        _compute_majority_centre, "block long, tiles long, centre binary"
    ).filter("length(centre) > 0")
    tile_centres_df = materialize_columns(
        centres_df.selectExpr(
            "block", "explode(sequence(0, tiles - 1)) AS tile", "centre"
        )
    )
    candidates_df = tiled_df.join(tile_centres_df, ["block", "tile"]).filter(
        arrow_udf(is_near_centre_batch, "boolean")("tokens", "centre")
    )

    largest_block = F.max(struct("tiles", col("block").alias("group"), "copies")).alias(
        "choice"
    )
    members_df = checkpoint_and_clean_up(
        candidates_df.groupBy("node")
        .agg(largest_block)
        .select("node", "choice.group", "choice.copies", salt("node"))
    )
    groups_df = members_df.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total"), collect_salts()
    )
    link_counts_df = join_salted(members_df, groups_df, ["group"]).selectExpr(
        "node", "group", "root", "total - copies AS links"
    )
    # Materialize so that Spark knows the size and can broadcast a small result instead of shuffling the tokens.
    return materialize_columns(link_counts_df)


def _compute_majority_centre(tile: pa.Table) -> pa.Table:
    tokens, counts = np.unique(
        np.frombuffer(b"".join(tile["tokens"].to_pylist()), np.uint64),
        return_counts=True,
    )
    centre = tokens[2 * counts > len(tile)].tobytes()
    return pa.table(
        {"block": tile["block"][:1], "tiles": tile["tiles"][:1], "centre": [centre]}
    )


def _is_near_centre(tokens: bytes, centre: bytes, min_percent: int) -> bool:
    set_tokens = np.frombuffer(tokens, np.uint64)
    centre_tokens = np.frombuffer(centre, np.uint64)
    overlap = len(np.intersect1d(set_tokens, centre_tokens, assume_unique=True))
    return 200 * overlap >= (100 + min_percent) * (
        len(set_tokens) + len(centre_tokens) - overlap
    )
