"""Tests for scaling, k-means, cluster quality metrics and PCA on data with known results."""

from dataclasses import astuple

import numpy as np
import pytest

from regionrisk.operators.blocks import packed
from regionrisk.operators.cluster_quality import measure_quality
from regionrisk.operators.kmeans import (
    KMeansParams,
    best_restart_index,
    sample_initial_centres,
    fit_restarts,
    refine_centres,
)
from regionrisk.operators.pca import fit_components
from regionrisk.operators.scaling import (
    ScalerParams,
    fit_scalers,
    build_z_score_columns,
)
from regionrisk.operators.silhouette import (
    estimate_silhouettes,
    compute_exact_silhouettes,
    collect_overall_silhouettes,
)
from regionrisk.runtime import materialize, create_small_dataframe
from tests import brute_force
from tests.support import collect_sorted_tuples

XY_COLUMNS = ["x", "y"]


def make_points_df(spark, points, labels=None):
    labels = [0] * len(points) if labels is None else labels
    rows = [(float(x), float(y), int(label)) for (x, y), label in zip(points, labels)]
    return create_small_dataframe(spark, rows, "x double, y double, label int")


def make_collinear_points_df(spark, *groups):
    labels = [label for label, group in enumerate(groups) for _ in group]
    return make_points_df(spark, [(x, 0.3) for group in groups for x in group], labels)


def make_blobs(sizes, spread):
    labels = np.repeat(range(len(sizes)), sizes)
    centres = np.array([[-1.0, -1.0], [1.0, 0.0], [0.0, 2.0]])
    return (
        centres[labels] + np.random.default_rng(3).normal(0, spread, (len(labels), 2)),
        labels,
    )


def test_scalers_use_interpolated_median_and_population_stddev(spark):
    rows = [
        (1, 1, 0.1, None),
        (2, None, 0.1, None),
        (3, 4, None, None),
        (10, 10, 0.1, None),
    ]
    df = create_small_dataframe(
        spark, rows, "whole int, gap int, flat double, none double"
    )
    scalers = fit_scalers(df, df.columns)
    assert astuple(scalers["whole"]) == pytest.approx((0, 2.5, 4.0, 3.535534))
    assert astuple(scalers["gap"]) == pytest.approx(
        (1, 4.0, 4.75, np.std([1, 4, 4, 10]))
    )
    assert scalers["flat"] == ScalerParams(1, 0.1, 0.1, 0.0)
    assert scalers["none"] == ScalerParams(4, None, None, None)
    assert (
        collect_sorted_tuples(
            df.select(build_z_score_columns({"flat": scalers["flat"]})["flat"])
        )
        == [(0.0,)] * 4
    )
    with pytest.raises(ValueError, match="none"):
        build_z_score_columns(scalers)


@pytest.mark.parametrize("max_partials", [128, 2])
def test_block_totals_include_all_rows_with_one_or_two_stage_aggregation(
    spark, max_partials
):
    points_df = (
        spark.range(30_000, numPartitions=5)
        .filter("id >= 6000")
        .selectExpr("double(id) AS x", "1D AS y")
    )
    with packed(points_df, XY_COLUMNS) as blocks:
        assert list(blocks.total(lambda block: block.sum(axis=0), max_partials)) == [
            sum(range(6_000, 30_000)),
            24_000,
        ]
    assert not blocks.frame.is_cached


def test_kmeans_recovers_blobs_regardless_of_row_order_and_partitioning(spark):
    points, labels = make_blobs([600, 300, 5], 0.05)
    input_dfs = [
        make_points_df(spark, points),
        materialize(make_points_df(spark, points[::-1]).repartition(3)),
    ]
    fits, shuffled_fits = (fit_restarts(df, XY_COLUMNS, [3])[3] for df in input_dfs)
    assert sorted(fits[best_restart_index(fits)].sizes) == [5, 300, 600]
    assert fits[best_restart_index(fits)].cost == pytest.approx(
        brute_force.wcss(points, labels)
    )
    assert best_restart_index(fits) == best_restart_index(shuffled_fits)
    assert [list(fit.sizes) for fit in fits] == [
        list(fit.sizes) for fit in shuffled_fits
    ]


def test_refine_centres_matches_lloyds_algorithm(spark):
    points, _ = make_blobs([60, 60, 60], 0.7)
    initializations = [points[:3], np.array([[0.0, 0.0], [50.0, 50.0], [1.0, 1.0]])]
    for fit, initial_centres in zip(
        refine_centres(
            make_points_df(spark, points).coalesce(2), XY_COLUMNS, initializations
        ),
        initializations,
    ):
        labels, centres = brute_force.run_lloyd(points, initial_centres)
        assert fit.means == pytest.approx(centres)
        assert list(fit.sizes) == list(np.bincount(labels, minlength=3))


def test_each_restart_has_distinct_initial_centres_and_own_iteration_count(spark):
    points = make_blobs([90, 70, 40], 0.9)[0]
    params = KMeansParams()
    df = make_points_df(spark, points).repartition(2)
    with packed(df, XY_COLUMNS) as blocks:
        initializations = sample_initial_centres(blocks, 3, params)
    assert len({centres.tobytes() for centres in initializations}) == params.starts
    assert (
        brute_force.pairwise_distances(initializations.reshape(-1, 2), points)
        .min(axis=1)
        .max()
        < 1e-6
    )
    iterations, costs = zip(
        *(
            brute_force.lloyd_iterations_and_cost(points, centres, params.tolerance)
            for centres in initializations
        )
    )
    fits = fit_restarts(df, XY_COLUMNS, [3], params)[3]
    assert [fit.iterations for fit in fits] == list(iterations) and len(
        set(iterations)
    ) > 3
    assert [fit.cost for fit in fits] == pytest.approx(costs)


def test_unconverged_fit_reports_cost_of_last_assignment(spark):
    points, _ = make_blobs([60, 60, 60], 0.7)
    (fit,) = refine_centres(
        make_points_df(spark, points), XY_COLUMNS, [points[:3]], max_iterations=2
    )
    labels = brute_force.pairwise_distances(fit.centres, points).argmin(axis=0)
    assert fit.iterations == 2
    assert fit.cost == pytest.approx(brute_force.wcss(points, labels))


def test_rare_points_among_many_duplicates_get_own_clusters(spark):
    df = make_points_df(spark, [(0.5, 0.5)] * 5_000 + [(0.5, 0.501), (0.0, 0.0)])
    fits_by_k = fit_restarts(df, XY_COLUMNS, [3, 5], KMeansParams(starts=2))
    assert [sorted(restarts[0].sizes) for restarts in fits_by_k.values()] == [
        [1, 1, 5_000]
    ] * 2


def test_kmeans_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no rows"):
        fit_restarts(make_points_df(spark, []), XY_COLUMNS, [3])


@pytest.mark.parametrize(
    ("groups", "quality", "silhouette"),
    [
        ([[0, 1], [4, 6]], (4, 2, 2.5, 16.2, 1 / 3), 0.653734),
        ([[0, 2], [9]], (3, 2, 2.0, 64 / 3, 1 / 8), (7 / 9 + 5 / 7) / 3),
        ([[0.1] * 3, [0.7] * 3], (6, 2, 0.0, 1.0, 0.0), 1.0),
        ([[0.1] * 3, [0.1] * 3], (6, 2, 0.0, 1.0, 0.0), 0.0),
        ([[0, 2]], (2, 1, 2.0, None, None), None),
        ([[0], [2]], (2, 2, 0.0, None, None), None),
        ([], (0, 0, 0.0, None, None), None),
    ],
    ids=[
        "two pairs",
        "a lone point",
        "no spread",
        "one spot",
        "one group",
        "only lone points",
        "no points",
    ],
)
def test_quality_metrics_on_small_clusterings(spark, groups, quality, silhouette):
    points_df = make_collinear_points_df(spark, *groups)
    assert astuple(
        measure_quality(points_df, XY_COLUMNS, ["label"])["label"]
    ) == pytest.approx(quality)
    for groups in (
        compute_exact_silhouettes(points_df, XY_COLUMNS, "label"),
        estimate_silhouettes(points_df, XY_COLUMNS, ["label"]),
    ):
        assert collect_overall_silhouettes(groups)[0] == pytest.approx(
            (*quality[:2], silhouette)
        )


def collect_group_silhouettes(silhouettes_df):
    return dict(
        silhouettes_df.filter("grouping = 0").select("label", "silhouette").collect()
    )


def reference_group_means(values, labels):
    return {str(label): values[labels == label].mean() for label in np.unique(labels)}


def test_exact_and_estimated_silhouettes_match_brute_force_across_blocks(spark):
    points, labels = make_blobs([4_000, 1_500, 12], 0.6)
    points[:1_800] = points[0]
    df = make_points_df(spark, points, labels).selectExpr("*", "x > 0 AS side")
    label_scores, side_scores = (
        brute_force.silhouette_values(points, assignments)
        for assignments in (labels, points[:, 0] > 0)
    )
    expected = reference_group_means(label_scores, labels)

    assert collect_group_silhouettes(
        compute_exact_silhouettes(df, XY_COLUMNS, "label", groups_per_block=1)
    ) == pytest.approx(expected, abs=1e-9)
    assert collect_overall_silhouettes(
        compute_exact_silhouettes(df, XY_COLUMNS, "side")
    )[0].overall == pytest.approx(side_scores.mean())

    input_dfs = (df, df.repartition(3))
    estimate_df, repartitioned_estimate_df = (
        materialize(estimate_silhouettes(input_df, XY_COLUMNS, ["label", "side"]))
        for input_df in input_dfs
    )
    assert collect_group_silhouettes(estimate_df) == pytest.approx(expected, abs=0.03)
    overall = [
        silhouette.overall for silhouette in collect_overall_silhouettes(estimate_df, 2)
    ]
    assert overall == pytest.approx([label_scores.mean(), side_scores.mean()], abs=0.02)
    assert collect_group_silhouettes(repartitioned_estimate_df) == pytest.approx(
        collect_group_silhouettes(estimate_df), abs=1e-12
    )


@pytest.mark.parametrize(
    "sizes",
    [[70, 25, 2], [18_000, 2_500, 140]],
    ids=["under 100 rows", "over 20,000 rows"],
)
def test_silhouette_estimate_is_accurate_on_small_and_large_heavy_tailed_data(
    spark, sizes
):
    points, labels = make_blobs(sizes, 0.3)
    points += 0.3 * np.random.default_rng(4).standard_t(2, points.shape)
    scores = brute_force.silhouette_values(points, labels)
    estimate_df = materialize(
        estimate_silhouettes(
            make_points_df(spark, points, labels), XY_COLUMNS, ["label"]
        )
    )
    assert collect_group_silhouettes(estimate_df) == pytest.approx(
        reference_group_means(scores, labels), abs=0.03
    )
    assert collect_overall_silhouettes(estimate_df)[0] == pytest.approx(
        (sum(sizes), 3, scores.mean()), abs=0.02
    )


def test_quality_metrics_when_cluster_count_exceeds_block_size(spark):
    labels = np.arange(1_100).repeat(2)
    points = np.column_stack(np.divmod(labels, 30)) + np.random.default_rng(5).normal(
        0, 0.2, (len(labels), 2)
    )
    df = make_points_df(spark, points, labels)
    quality = measure_quality(df, XY_COLUMNS, ["label"])["label"]
    wcss = brute_force.wcss(points, labels)
    variance_ratio = ((points.var(axis=0).sum() * len(points) - wcss) / 1_099) / (
        wcss / 1_100
    )
    expected = (
        2_200,
        1_100,
        wcss,
        variance_ratio,
        brute_force.davies_bouldin(points, labels),
    )
    assert astuple(quality) == pytest.approx(expected)
    expected = reference_group_means(
        brute_force.silhouette_values(points, labels), labels
    )
    assert collect_group_silhouettes(
        estimate_silhouettes(df, XY_COLUMNS, ["label"])
    ) == pytest.approx(expected, abs=1e-6)


def test_pca_projections_are_centred_with_deterministic_sign(spark):
    points_df = make_points_df(spark, [(1, -1), (2, -2), (3, -3)])
    components = fit_components(points_df, XY_COLUMNS, 1)
    assert components.variance_shares == pytest.approx([1.0])
    projections = [
        row[0] for row in points_df.select(components.coordinates()).collect()
    ]
    assert projections == pytest.approx([-(2**0.5), 0, 2**0.5])
