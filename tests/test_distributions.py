"""Tests of quantiles, box plots, histograms, densities, correlations and null patterns against NumPy and known values."""

import numpy as np
import pytest

from regionrisk.operators import distributions, nullity, profile
from regionrisk.operators.quantiles import QUARTILES, exact_quantiles, compute_quantiles
from regionrisk.operators.shape import unpivot_columns
from regionrisk.queries import profiling
from regionrisk.queries.statements import build_statement
from regionrisk.runtime import create_small_dataframe
from tests import brute_force
from tests.support import run_sql, collect_sorted_tuples


def make_long_format_df(spark, groups, data_type="double"):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_small_dataframe(spark, rows, f"key string, value {data_type}")


@pytest.mark.parametrize("accuracy", [10, 300, 10_000])
def test_exact_quantiles_do_not_depend_on_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(1)
    groups = {
        "hot": rng.lognormal(0, 3, 60_001),
        "mostly zero": rng.poisson(0.3, 5_000).astype(float),
        "two values": np.repeat([-1.0, 1.0], 2_000),
        "narrow": 1e9 + rng.random(3_000),
        **{f"{size} values": rng.normal(size=size) for size in range(1, 40)},
    }
    probabilities = {"lowest": 0.0, "p1": 0.01, **QUARTILES, "highest": 1.0}
    result = exact_quantiles(
        make_long_format_df(spark, groups).repartition(7),
        ["key"],
        probabilities,
        accuracy=accuracy,
    ).collect()
    assert len(result) == len(groups)
    for key, count, *actual_quantiles in result:
        assert count == len(groups[key])
        assert actual_quantiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values())), rel=1e-14
        )


@pytest.mark.parametrize("exact", [True, False])
def test_quantiles_keep_all_null_groups_and_drop_null_keys(spark, exact):
    df = make_long_format_df(
        spark, {"none": [None, None], "one": [None, 4.0], None: [1.0]}
    )
    assert collect_sorted_tuples(
        compute_quantiles(df, ["key"], QUARTILES, exact=exact)
    ) == [
        ("none", 0, None, None, None),
        ("one", 1, 4.0, 4.0, 4.0),
    ]


def test_one_pass_summary_handles_single_value_and_all_null_columns(spark):
    df = create_small_dataframe(
        spark, [("a", 4, None), ("a", None, None)], "key string, one int, none double"
    )
    assert collect_sorted_tuples(
        distributions.describe_in_one_pass(df, ["one", "none"], ["key"])
    ) == [
        ("a", "none", 0, *[None] * 7),
        ("a", "one", 1, 4.0, None, *[4.0] * 5),
    ]


def test_box_stats_and_outliers_for_small_groups(spark):
    df = make_long_format_df(
        spark,
        {"a": [1, 2, 3, 10], "none": [None], "on the fence": [0, 2, 3, 4, 7]},
        "bigint",
    )
    assert collect_sorted_tuples(distributions.box_stats(df, ["key"])) == [
        ("a", 4, 1.75, 2.5, 4.75, 1.0, 3.0, 1, 10),
        ("none", 0, None, None, None, None, None, 0, None),
        ("on the fence", 5, 2.0, 3.0, 4.0, 0.0, 7.0, 0, 7),
    ]
    assert collect_sorted_tuples(
        distributions.find_outliers(df, ["key"]), "key", "value"
    ) == [("a", 10)]


def test_skewness_is_bias_adjusted(spark):
    df = make_long_format_df(
        spark, {"a": [1.0, 2.0, 3.0, 10.0], "equal": [0.1] * 7, "two": [1.0, 5.0, None]}
    )
    assert collect_sorted_tuples(distributions.sample_skewness(df, ["key"])) == [
        ("a", 4, pytest.approx(1.763633)),
        ("equal", 7, 0.0),
        ("two", 2, None),
    ]


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_histogram_bin_edges(spark, kind):
    df = make_long_format_df(
        spark, {"wide": [0, 1, 10], "flat": [4, 4], "none": [None]}, kind
    )
    bins_df = distributions.histogram(df, ["key"])
    assert collect_sorted_tuples(bins_df.groupBy("key").count()) == [
        ("flat", 30),
        ("wide", 30),
    ]
    assert collect_sorted_tuples(
        bins_df.where("value_count > 0"), "key", "bin_no", "bin_low", "value_count"
    ) == [
        ("flat", 15, 4.0, 2),
        ("wide", 0, 0.0, 1),
        ("wide", 3, 1.0, 1),
        ("wide", 29, pytest.approx(29 / 3), 1),
    ]


@pytest.mark.parametrize("values", [[], [3.0, 3.0, None]])
def test_kernel_density_is_empty_with_fewer_than_two_distinct_values(spark, values):
    assert (
        distributions.kernel_density(
            make_long_format_df(spark, {"a": values}), "value"
        ).collect()
        == []
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1, 1, 0.1), (2, None, 0.1), (3, 2, 0.1), (4, 9, 0.1)]
    correlations_df = profile.correlations(
        create_small_dataframe(spark, rows, "x int, y int, flat double"),
        [("x", "y"), ("x", "flat")],
    )
    assert collect_sorted_tuples(correlations_df) == [
        ("x", "flat", 4, None),
        ("x", "y", 3, pytest.approx(0.826033)),
    ]


def test_profiles_of_empty_table_include_all_columns(spark):
    empty_df = create_small_dataframe(spark, [], "b int, a double")
    summary_df = distributions.describe(
        unpivot_columns(empty_df, ["a", "b"]), ["column_name"]
    )
    assert collect_sorted_tuples(summary_df) == [
        (name, 0, *[None] * 7) for name in "ab"
    ]
    assert collect_sorted_tuples(nullity.nullity_distance(empty_df)) == [
        ("a", "b", 0, 0.0)
    ]
    assert collect_sorted_tuples(profile.correlation_matrix(empty_df, ["a", "b"])) == [
        (x, y, 0, None) for x in "ab" for y in "ab"
    ]
    assert collect_sorted_tuples(profile.zero_inflation(empty_df, "a")) == [
        (0, 0, 0, None, None)
    ]
    assert collect_sorted_tuples(profile.overview(empty_df, "a", "b")) == [
        (0, 2, 0, None, None)
    ]


def test_approx_weather_summary_has_quartiles_within_tolerance_and_other_stats_exact(
    spark, medium_folder
):
    daily_pdf = run_sql(build_statement("weather_daily"), medium_folder).to_pandas(
        date_as_object=False
    )
    yearly_groups = daily_pdf.groupby(daily_pdf.tanggal.dt.year)
    summary = profiling.approx_weather_describe(spark, medium_folder).collect()
    assert len(summary) == 6 * len(yearly_groups)
    for row in summary:
        values = yearly_groups.get_group(row.tahun)[row.column_name].dropna().to_numpy()
        expected_stats = (
            len(values),
            values.mean(),
            values.std(ddof=1),
            values.min(),
            values.max(),
        )
        assert (
            row.value_count,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ) == pytest.approx(expected_stats)
        assert all(
            brute_force.is_near_quantile(row[name], values, probability)
            for name, probability in QUARTILES.items()
        )


def test_approx_report_box_stats_count_outliers_exactly_for_estimated_quartiles(
    spark, medium_folder
):
    reports_pdf = run_sql(build_statement("flood_reports"), medium_folder).to_pandas()
    losses_pdf = reports_pdf.melt(
        "tahun", ["menderita_mengungsi", "rumah_terendam"]
    ).query("value > 0")
    groups = {
        key: rows.value.to_numpy()
        for key, rows in losses_pdf.groupby(["tahun", "variable"])
    }
    box_stats = profiling.approx_report_box_stats(spark, medium_folder).collect()
    assert len(box_stats) == len(groups)
    for row in box_stats:
        values, fence_offset = groups[row.tahun, row.column_name], 1.5 * (
            row.q3 - row.q1
        )
        assert (row.value_count, row.max_value) == (len(values), values.max())
        assert (
            row.outlier_count
            == (
                (values < row.q1 - fence_offset) | (values > row.q3 + fence_offset)
            ).sum()
        )
        assert all(
            brute_force.is_near_quantile(row[name], values, probability)
            for name, probability in QUARTILES.items()
        )
