"""Joins for building a panel and for handling heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit, pmod, xxhash64

from regionrisk.functions.aggregates import maximum
from regionrisk.operators.shape import reorder_columns, union_by_name
from regionrisk.runtime import materialize_with_count

MAX_BROADCAST_GROUPS = 100_000
NUM_SALTS = 4_096
# Filter size for ``split_by_bloom_filter``, in 64-bit words. With a million keys, the false positive rate is 2%.
FILTER_WORDS = 1 << 18


def enrich(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join facts to a dimension table, with the dimension's columns first. Unmatched facts get nulls.

    The dimension grows with the data, so it has no broadcast hint: Spark broadcasts it automatically while it is small.
    """
    return reorder_columns(facts.join(dimension, key, "left"), dimension.columns)


def full_outer_join_all(sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full-outer-join tables that have one row per key and no other column in common.

    Chained outer joins would reshuffle the growing result at each step; a union needs only one aggregation.
    """
    unioned = union_by_name(sources)
    return unioned.groupBy(*keys).agg(
        *[maximum(name) for name in unioned.columns if name not in keys]
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` (SQL expressions) may occur in ``lookup`` and those that cannot match.

    A Bloom filter of bounded size is broadcast to avoid shuffling ``rows``. The false positive rate grows with the
    number of keys in ``lookup``, but rows with the same key always end up on the same side. Null keys never match.
    """
    not_null_sql = " AND ".join(f"({key}) IS NOT NULL" for key in keys)
    hash_sql = f"IF({not_null_sql}, xxhash64({', '.join(keys)}), NULL)"
    word_sql = f"pmod({hash_sql} >> 12, {FILTER_WORDS})"
    bitmask_sql = f"(shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(({hash_sql} >> 6) & 63)))"
    bloom_filter = broadcast(
        lookup.groupBy(expr(f"{word_sql} AS _word")).agg(
            expr(f"bit_or({bitmask_sql}) AS _bits")
        )
    )
    might_contain = expr(f"_word = {word_sql} AND ({bitmask_sql} & ~_bits) = 0")
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def salted_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join distinct ``rows`` to a lookup table that has one large row per key and must never be broadcast.

    Rows are salted with a hash of their values to spread each key across tasks. A lookup row is replicated only for
    the salts that occur, so rare keys add no overhead.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64("*"), lit(NUM_SALTS)))
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup.hint("merge"), list(keys))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )


def join_group_stats(
    rows: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    size: str,
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Inner-join ``rows`` to ``stats``, which has one narrow row per group and the group's weight in ``size``.

    ``stats`` is counted, and broadcast if it has at most ``max_broadcast`` rows. Otherwise, only the ``max_broadcast``
    largest groups are broadcast, so their rows avoid a shuffle. The rest use a sort-merge join, where skew is bounded
    because no remaining group can hold more than 1 / ``max_broadcast`` of the total weight.
    """
    keys = list(keys)
    stats, group_count = materialize_with_count(stats)
    if group_count <= max_broadcast:
        return rows.join(broadcast(stats), keys)
    hot_key_stats = broadcast(stats.orderBy(desc(size), *keys).limit(max_broadcast))
    remaining_rows = rows.join(hot_key_stats, keys, "left_anti")
    return rows.join(hot_key_stats, keys).unionByName(
        remaining_rows.join(stats.hint("merge"), keys)
    )
