"""Data quality checks. Each returns one row with ``observed`` and ``passed`` so a report can list every failure."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, isnotnull, lit

from regionrisk.functions.sql_text import quoted
from regionrisk.operators.shape import find_missing_columns, union_by_name
from regionrisk.runtime import create_small_dataframe

REPORT_SCHEMA = "check_no int, check_name string, observed bigint, passed boolean"


class CheckFailed(Exception):
    """Raised when a data quality check fails in strict mode."""


def find_unmatched_keys(df: DataFrame, dimension_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null key is missing from the dimension table. Deduplicate ``df`` by key first."""
    return df.filter(isnotnull(key)).join(dimension_df.select(key), key, "left_anti")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and ``surplus`` (extra rows). Nulls compare equal."""
    counts_df = df.groupBy(*keys).agg(
        expr("count(*) AS row_count"), expr("count(*) - 1 AS surplus")
    )
    return counts_df.filter("surplus > 0")


def check_required_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Check that all required columns exist. ``observed`` is the number of missing columns."""
    missing = find_missing_columns(df, required)
    return create_small_dataframe(
        df.sparkSession,
        [(len(missing), not missing)],
        "observed bigint, passed boolean",
    )


def check_distinct_count(df: DataFrame, column: str, expected: int) -> DataFrame:
    """Check that a column has exactly ``expected`` distinct non-null values. ``observed`` is the actual count."""
    return _evaluate_check(
        df, f"count(DISTINCT {quoted(column)})", f"= {int(expected)}"
    )


def check_referential_integrity(
    df: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Check that all non-null keys exist in the dimension table. ``observed`` counts the distinct unmatched keys."""
    return _evaluate_check(
        find_unmatched_keys(df.select(key).distinct(), dimension_df, key),
        "count(*)",
        "= 0",
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check that rows are unique by ``keys``. ``observed`` is the number of rows beyond the first for each key."""
    return _evaluate_check(
        find_duplicate_keys(df, keys), "coalesce(sum(surplus), 0)", "= 0"
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check that the columns contain no nulls. ``observed`` is the number of rows with a null in any of them."""
    return _evaluate_check(
        df, f"count(*) - count({', '.join(map(quoted, columns))})", "= 0"
    )


def check_populated(df: DataFrame, column: str) -> DataFrame:
    """Check that a column has at least one non-null value. ``observed`` is the non-null count."""
    return _evaluate_check(df, f"count({quoted(column)})", "> 0")


def report(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named check results into one DataFrame, numbered in the given order."""
    return union_by_name(
        result_df.select(
            lit(check_no).alias("check_no"),
            lit(name).alias("check_name"),
            "observed",
            "passed",
        )
        for check_no, (name, result_df) in enumerate(checks.items(), 1)
    )


def raise_first_failure(results: Iterable[Row]) -> None:
    """Raise ``CheckFailed`` for the lowest-numbered failed check in the rows of a ``report``, if any."""
    for result in sorted(results, key=lambda row: row.check_no):
        if not result.passed:
            raise CheckFailed(
                f"Check {result.check_no} ({result.check_name}) failed: observed {result.observed}"
            )


def _evaluate_check(df: DataFrame, metric_expr: str, condition: str) -> DataFrame:
    return df.selectExpr(f"{metric_expr} AS observed").selectExpr(
        "observed", f"observed {condition} AS passed"
    )
