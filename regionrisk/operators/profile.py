"""One-pass summaries of an entity-by-period panel."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from regionrisk.functions.sql_text import quoted
from regionrisk.operators.shape import union_by_name
from regionrisk.runtime import create_small_dataframe


def overview(panel: DataFrame, entity_col: str, period_col: str) -> DataFrame:
    """Return one row with the panel's row, column and entity counts and its first and last period."""
    return panel.selectExpr(
        "count(*) AS row_count",
        f"{len(panel.columns)} AS column_count",
        f"count(DISTINCT {quoted(entity_col)}) AS entity_count",
        f"min({quoted(period_col)}) AS first_period",
        f"max({quoted(period_col)}) AS last_period",
    )


def zero_inflation(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a column's zero and null counts, and each as a percentage of all rows."""
    counts = df.selectExpr(
        "count(*) AS row_count",
        f"count_if({quoted(column)} = 0) AS zero_count",
        f"count_if({quoted(column)} IS NULL) AS null_count",
    )
    return counts.selectExpr(
        "*",
        "try_divide(100D * zero_count, row_count) AS zero_pct",
        "try_divide(100D * null_count, row_count) AS null_pct",
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation for each column pair, over the rows where both are non-null.

    The result is null if either column is constant on those rows, a case in which Spark's built-in ``corr`` would fail.
    """
    structs_sql = ", ".join(
        f"struct(double({quoted(a)}) AS x, double({quoted(b)}) AS y)" for a, b in pairs
    )
    non_null_df = (
        df.selectExpr(f"posexplode(array({structs_sql})) AS (pair, sides)")
        .select("pair", "sides.*")
        .dropna()
    )
    pair_ids_df = create_small_dataframe(
        df.sparkSession, [[index] for index in range(len(pairs))], "pair int"
    )
    correlation_sql = (
        "greatest(-1D, least(1D, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y))))"
    )
    return (
        union_by_name([non_null_df, pair_ids_df])
        .groupBy("pair")
        .agg(
            get(lit([a for a, _ in pairs]), "pair").alias("column_a"),
            get(lit([b for _, b in pairs]), "pair").alias("column_b"),
            expr("count(x) AS pair_count"),
            expr(
                f"CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN {correlation_sql} END AS correlation"
            ),
        )
        .drop("pair")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the symmetric correlation matrix in long format, computing the upper triangle and mirroring it."""
    upper_triangle = correlations(df, list(combinations_with_replacement(columns, 2)))
    symmetric_pairs_sql = "array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))"
    return upper_triangle.selectExpr(
        f"inline(array_distinct({symmetric_pairs_sql}))", "pair_count", "correlation"
    )
