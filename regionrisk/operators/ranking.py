"""Ranking, top-N selection, deduplication by version and moving averages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    dense_rank,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    when,
)

from regionrisk.functions.aggregates import total
from regionrisk.functions.labels import label_position


def dense_rank_within(partition_col: str, measure: str) -> Column:
    """Return the descending dense rank of ``measure`` within each partition, or null where the measure is null.

    Intended for panel data, where each entity has one row per period regardless of its raw row count.
    """
    window = Window.partitionBy(partition_col).orderBy(desc_nulls_last(measure))
    return when(isnotnull(measure), dense_rank().over(window))


def top_n_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    numbered: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, adding a 1-based row number column named ``numbered`` if given.

    Spark applies the rank limit in each task before the shuffle, so a hot key shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = frame.withColumn("_place", row_number).filter(f"_place <= {n}")
    return (
        top_df.withColumnRenamed("_place", numbered)
        if numbered
        else top_df.drop("_place")
    )


def latest_versions(
    frame: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns. Nulls are treated as oldest."""
    return top_n_per_key(frame, keys, [desc_nulls_last(name) for name in version])


def top_n_groups(
    frame: DataFrame, key: str, measure: str, alias: str, n: int
) -> DataFrame:
    """Return the ``n`` non-null keys with the largest totals, with their rank in ``place``. Ties are broken by key."""
    order_by = [desc(alias), key]
    top_df = (
        frame.filter(isnotnull(key))
        .groupBy(key)
        .agg(total(measure, alias))
        .orderBy(*order_by)
        .limit(n)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), key, alias
    )


def sum_by_period(
    frame: DataFrame, period_col: str, measures: Mapping[str, Column | str]
) -> DataFrame:
    """Sum each named measure per non-null period. A measure with only nulls sums to 0."""
    sum_aggs = [
        coalesce(F.sum(measure), lit(0)).alias(name)
        for name, measure in measures.items()
    ]
    return frame.filter(isnotnull(period_col)).groupBy(period_col).agg(*sum_aggs)


def with_moving_averages(
    totals_df: DataFrame, period_col: str, measures: Sequence[str], window_size: int
) -> DataFrame:
    """Add ``ma_<measure>``, the trailing average over ``window_size`` rows. Expects one row per period."""
    window = Window.orderBy(period_col).rowsBetween(1 - window_size, 0)
    return totals_df.withColumns(
        {f"ma_{name}": avg(name).over(window) for name in measures}
    )


def sort_by_labels(frame: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Sort rows by their label's position in ``labels``, with unknown labels last."""
    return frame.orderBy(label_position(col(column), labels).asc_nulls_last())
