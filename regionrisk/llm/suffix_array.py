"""Distributed suffix array over multiple integer sequences, with longest common prefix (LCP) intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    monotonically_increasing_id,
    shiftright,
)

from regionrisk.llm.frames import (
    join_salted,
    salt,
    collect_salts,
    checkpoint_and_clean_up,
)

# Scan the suffix array in blocks of 2 ** BLOCK_BITS entries so that a large LCP interval never lands in a single task.
BLOCK_BITS = 12


def build_suffix_array(symbols_df: DataFrame, depth: int) -> DataFrame:
    """Add a ``place`` column that orders the suffixes starting at each row by their first ``depth`` symbols.

    Each input row is a ``symbol`` (a non-negative long) at an ``offset`` in a ``sequence``. Prefix doubling ranks the
    prefixes of length 2n by the ranks of their two halves. Only distinct rank pairs are sorted, so very frequent
    prefixes do not skew the sort. A suffix sorts before any longer suffix that starts with it.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    rank_cols = ["rank", "next_rank"]
    suffixes_df = symbols_df.select(
        "*", col("symbol").alias("rank"), salt("sequence", "offset")
    )
    length = 1
    while True:
        pairs_df = checkpoint_and_clean_up(
            suffixes_df.withColumn(
                "next_rank", lead("rank", length, -1).over(sequence_window)
            )
        )
        length *= 2
        if length >= depth:
            return _with_ordered_id(
                pairs_df, [*rank_cols, "sequence", "offset"], "place"
            ).drop(*rank_cols, "salt")
        ranks_df = _with_ordered_id(
            pairs_df.groupBy(*rank_cols).agg(collect_salts()), rank_cols, "new_rank"
        )
        suffixes_df = (
            join_salted(pairs_df, ranks_df, rank_cols)
            .drop(*rank_cols)
            .withColumnRenamed("new_rank", "rank")
        )


def find_repeated_prefixes(
    suffixes_df: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return the ``position`` and ``length`` of every suffix prefix that also occurs at an earlier position.

    ``suffixes_df`` contains ``place`` (suffix array order), ``position`` (any orderable type), ``head`` (the leading
    symbols) and ``min_length`` (the shortest prefix to report). For each length, adjacent suffixes whose LCP is at
    least that long form an interval, in which every position except the smallest is a repeat. Intervals are computed
    per block; those that touch a block boundary, at most two per length, are then merged by prefix.
    """
    block_window = Window.partitionBy("block").orderBy("place")
    adjacent_df = suffixes_df.withColumn(
        "block", shiftright("place", block_bits)
    ).select(
        "*",
        lag("head").over(block_window).alias("previous"),
        lead("place").over(block_window).alias("next"),
    )
    prefixes_df = adjacent_df.selectExpr(
        "block",
        "place",
        "position",
        "head",
        "previous IS NULL OR next IS NULL AS at_edge",
        "coalesce(array_position(zip_with(head, previous, (a, b) -> a <=> b) || array(false), false) - 1, 0) AS lcp",
        "explode(sequence(min_length, size(head))) AS length",
    )
    length_window = Window.partitionBy("block", "length").orderBy("place")
    intervals_df = prefixes_df.withColumn(
        "interval", count_if(col("lcp") < col("length")).over(length_window)
    )
    interval_window = Window.partitionBy("block", "length", "interval")
    flagged_df = intervals_df.select(
        "position",
        "length",
        F.slice("head", 1, "length").alias("prefix"),
        (col("position") > F.min("position").over(interval_window)).alias("is_later"),
        F.max("at_edge").over(interval_window).alias("is_open"),
    )
    flagged_df = checkpoint_and_clean_up(flagged_df.filter("is_later OR is_open"))
    global_min_position = F.min("position").over(Window.partitionBy("prefix"))
    cross_block_df = flagged_df.filter("NOT is_later").withColumn(
        "is_later", col("position") > global_min_position
    )
    return (
        flagged_df.union(cross_block_df).filter("is_later").select("position", "length")
    )


def _with_ordered_id(df: DataFrame, sort_cols: list[str], id_column: str) -> DataFrame:
    """Sort by a total order, add a monotonically increasing (non-consecutive) id and checkpoint the result."""
    return checkpoint_and_clean_up(
        df.orderBy(*sort_cols).withColumn(id_column, monotonically_increasing_id())
    )
