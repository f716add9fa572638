"""Missing-value profiling: nulls per column, nulls per period, and columns that are null together."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    expr,
    from_json,
    get,
    inline,
    lit,
    size,
)

from regionrisk.functions.sql_text import quoted
from regionrisk.operators.shape import COLUMN_NAME
from regionrisk.runtime import create_small_dataframe


def null_counts(df: DataFrame) -> DataFrame:
    """Return the null count of each column that contains nulls, in descending order."""
    counts = df.agg(*_null_count_exprs(df)).unpivot([], None, COLUMN_NAME, "null_count")
    return counts.filter("null_count > 0").orderBy(desc("null_count"), COLUMN_NAME)


def missing_by_period(df: DataFrame, period_col: str) -> DataFrame:
    """Return the percentage of nulls per column and period, for the columns that have a null in any period."""
    counts = (
        df.groupBy(col(period_col).alias("_period"))
        .agg(expr("count(*) AS _rows"), *_null_count_exprs(df))
        .unpivot(["_period", "_rows"], None, COLUMN_NAME, "_nulls")
    )
    with_nulls = counts.withColumn(
        "_worst", F.max("_nulls").over(Window.partitionBy(COLUMN_NAME))
    ).filter("_worst > 0")
    return with_nulls.selectExpr(
        COLUMN_NAME,
        f"_period AS {quoted(period_col)}",
        "100D * _nulls / _rows AS missing_pct",
    )


def nullity_patterns(df: DataFrame) -> DataFrame:
    """Return each set of columns that are null together, as sorted comma-separated names, with its row count."""
    null_columns = F.filter(
        lit(sorted(df.columns)), lambda _, index: get("mask", index)
    )
    return _count_null_masks(df).select(
        array_join(null_columns, ",").alias("null_columns"),
        size(null_columns).alias("null_column_count"),
        "row_count",
    )


def nullity_distance(df: DataFrame) -> DataFrame:
    """For each column pair, return the number of rows in which exactly one is null, and its square root.

    The square root is the Euclidean distance between the two null indicators. Rows are aggregated by null pattern
    first, so the column pairs are exploded per pattern rather than per row.
    """
    columns = sorted(df.columns)
    # A zero-count placeholder pattern keeps every pair in the result when the table is empty.
    placeholder_df = create_small_dataframe(
        df.sparkSession,
        [([False] * len(columns), 0)],
        "mask array<boolean>, row_count bigint",
    )
    pairs_json = ", ".join(
        f'{{"a": {a}, "b": {b}}}' for a, b in combinations(range(len(columns)), 2)
    )
    return (
        _count_null_masks(df)
        .unionByName(placeholder_df)
        .select(
            "*",
            inline(from_json(lit(f"[{pairs_json}]"), "array<struct<a: int, b: int>>")),
        )
        .groupBy("a", "b")
        .agg(expr("sum(if(mask[a] = mask[b], 0, row_count)) AS mismatch_count"))
        .withColumn("names", lit(columns))
        .selectExpr(
            "names[a] AS column_a",
            "names[b] AS column_b",
            "mismatch_count",
            "sqrt(mismatch_count) distance",
        )
    )


def _null_count_exprs(df: DataFrame) -> list[Column]:
    return [
        expr(f"count(*) - count({quoted(name)}) AS {quoted(name)}")
        for name in df.columns
    ]


def _count_null_masks(df: DataFrame) -> DataFrame:
    null_flags_sql = ", ".join(f"{quoted(name)} IS NULL" for name in sorted(df.columns))
    return (
        df.selectExpr(f"array({null_flags_sql}) AS mask")
        .groupBy("mask")
        .agg(expr("count(*) AS row_count"))
    )
