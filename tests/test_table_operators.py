"""Tests for the reshaping, row validation, join, ranking and data quality operators."""

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from regionrisk.operators import checks, joins, ranking, screening, shape
from regionrisk.runtime import collect_bounded, create_small_dataframe
from tests.support import assert_same_rows, collect_sorted_tuples


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="lat, lon"):
        shape.require_columns(spark.range(1), ["lat", "id", "lon"])


def test_reorder_columns_puts_preferred_first_and_preserves_remaining_order(spark):
    df = create_small_dataframe(spark, [], "z int, `No. Urut` int, b int, a int")
    assert shape.reorder_columns(df, ["a", "absent", "b"]).columns == [
        "a",
        "b",
        "z",
        "No. Urut",
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = shape.with_default_columns(
        create_small_dataframe(spark, [[None]], "a int"), {"a": lit(0), "b": lit(0)}
    )
    assert collect_sorted_tuples(df) == [(None, 0)]


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    narrow_df = create_small_dataframe(spark, [[1], [1]], "a int")
    wide_df = create_small_dataframe(spark, [["x", 2]], "b string, a int")
    assert collect_sorted_tuples(shape.union_by_name([narrow_df, wide_df])) == [
        (1, None),
        (1, None),
        (2, "x"),
    ]


def test_rows_are_valid_or_rejected_with_first_failed_rule(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (None, None), (-1, 1), (1, None)], "a int, b int"
    )
    rules = {"bad a": col("a") > 0, "no b": isnotnull("b")}
    assert collect_sorted_tuples(screening.filter_valid_rows(df, rules)) == [(1, 1)]
    assert collect_sorted_tuples(screening.filter_rejected_rows(df, rules)) == [
        (None, None, "bad a"),
        (-1, 1, "bad a"),
        (1, None, "no b"),
    ]


def test_full_outer_join_all_matches_chained_joins(spark):
    a, b, c = (
        spark.range(start, start + 4).selectExpr("id", f"-id AS from_{start}")
        for start in (0, 2, 5)
    )
    assert_same_rows(
        joins.full_outer_join_all([a, b, c], ["id"]),
        a.join(b, "id", "full").join(c, "id", "full"),
    )


@pytest.mark.parametrize("max_broadcast", [1_000, 3])
def test_join_group_stats_matches_inner_join(spark, max_broadcast):
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, 0, id % 50) AS key")
    stats_df = df.groupBy("key").count()
    joined_df = joins.join_group_stats(df, stats_df, ["key"], "count", max_broadcast)
    assert_same_rows(joined_df, df.join(stats_df, "key"))


def test_dense_rank_skips_nulls(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1, 5), ("a", 2, None), ("a", 3, 5), ("a", 4, 1)],
        "key string, year int, n int",
    )
    ranked_df = df.select("year", ranking.dense_rank_within("key", "n"))
    assert collect_sorted_tuples(ranked_df) == [(1, 1), (2, None), (3, 1), (4, 2)]


def test_top_n_groups_breaks_ties_by_key_at_cutoff(spark):
    df = create_small_dataframe(
        spark, [("c", 2), ("b", 1), ("b", 1), ("z", 9), (None, 99)], "key string, n int"
    )
    assert collect_sorted_tuples(ranking.top_n_groups(df, "key", "n", "total", 2)) == [
        (1, "z", 9),
        (2, "b", 2),
    ]


def test_unknown_labels_sort_last(spark):
    df = create_small_dataframe(spark, [["odd"], ["high"], ["low"]], "tier string")
    sorted_rows = ranking.sort_by_labels(df, "tier", ["low", "high"]).collect()
    assert [row.tier for row in sorted_rows] == ["low", "high", "odd"]


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "groups")) == 3
    with pytest.raises(ValueError, match="More than 3 groups"):
        collect_bounded(spark.range(4), 3, "groups")


def test_checks_pass_on_valid_data_and_fail_on_invalid_data(spark):
    schema = "code string, lat double"
    valid_df = create_small_dataframe(spark, [("a", 1.0), ("b", 2.0)], schema)
    invalid_df = create_small_dataframe(
        spark,
        [("x", None), ("x", None), ("x", None), (None, None), (None, None)],
        schema,
    )

    def run_checks(df, required_columns):
        report_df = checks.report(
            {
                "columns": checks.check_required_columns(df, required_columns),
                "distinct": checks.check_distinct_count(df, "code", 2),
                "known": checks.check_referential_integrity(df, valid_df, "code"),
                "unique": checks.check_unique(df, ["code"]),
                "complete": checks.check_not_null(df, ["code", "lat"]),
                "populated": checks.check_populated(df, "lat"),
            }
        )
        return sorted(report_df.collect())

    passed = run_checks(valid_df, ["lat"])
    failed = run_checks(invalid_df, ["lat", "lon"])
    assert [(row.observed, row.passed) for row in passed] == [
        (count, True) for count in (0, 2, 0, 0, 0, 2)
    ]
    assert [(row.observed, row.passed) for row in failed] == [
        (count, False) for count in (1, 1, 1, 3, 5, 0)
    ]
    checks.raise_first_failure(passed)
    with pytest.raises(checks.CheckFailed, match=r"Check 1 \(columns\)"):
        checks.raise_first_failure(reversed(failed))
