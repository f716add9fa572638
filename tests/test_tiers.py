"""Compare the model-fitting queries with brute-force references on the shared and edge-case datasets."""

from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest

from regionrisk.plans import diagnostics, scoring, tier_reports, tiers
from regionrisk.plans.tables import FEATURES, MODEL_INPUT_SCHEMA, PANEL_KEY
from regionrisk.queries import modelling
from regionrisk.queries.catalog import discover_queries
from regionrisk.queries.statements import has_statement, build_statement
from regionrisk.runtime import run_concurrently
from tests import brute_force
from tests.support import make_df, run_sql, collect_sorted_tuples

TIERS = ["Rendah", "Sedang", "Tinggi"]
ESTIMATE_TOLERANCE = 0.005
FEATURE_SIGNS = np.array([-1 if name.startswith("et0") else 1 for name in FEATURES])


def in_key_order(table):
    pdf = table.to_pandas()
    return (
        pdf.sort_values(PANEL_KEY, ignore_index=True)
        if set(PANEL_KEY) <= set(pdf)
        else pdf
    )


def to_feature_matrix(pdf):
    return pdf[list(FEATURES)].to_numpy(dtype=float)


@pytest.fixture(scope="module", params=["medium_folder", "odd_folder"])
def fit(request, spark):
    """Return each model-fitting query's result by name, along with reference inputs.

    ``rows`` holds the training rows computed in SQL and ``points`` their z-scores computed in NumPy.
    Each query fits its model independently, so tests that compare two queries also verify reproducibility.
    """
    folder = request.getfixturevalue(request.param)
    model_queries = {
        name: q
        for name, q in discover_queries().items()
        if hasattr(modelling, name) and not has_statement(name)
    }
    results = run_concurrently(
        spark,
        [
            partial(lambda q: q(spark, folder).toArrow(), q)
            for q in model_queries.values()
        ],
    )
    panel = in_key_order(run_sql(build_statement("feature_panel"), folder))
    training_rows = panel.query("2015 <= tahun <= 2023").reset_index(drop=True)
    fit = SimpleNamespace(
        **dict(zip(model_queries, map(in_key_order, results))),
        panel=panel,
        rows=training_rows,
    )
    fit.points = brute_force.z_scores(to_feature_matrix(training_rows))
    fit.labels = fit.vulnerability_report.cluster_label.to_numpy(dtype=str)
    return fit


def test_tiers_preserve_raw_features_and_are_ordered_by_score(fit):
    report = fit.vulnerability_report
    assert report[PANEL_KEY].equals(fit.rows[PANEL_KEY])
    np.testing.assert_allclose(to_feature_matrix(report), to_feature_matrix(fit.rows))
    np.testing.assert_allclose(
        report.skor_kerentanan, (fit.points * FEATURE_SIGNS).mean(axis=1), atol=1e-12
    )
    mean_scores = (
        report.groupby(["cluster_label", "cluster_color", "cluster_id_raw"])
        .skor_kerentanan.mean()
        .sort_values()
    )
    assert [key[:2] for key in mean_scores.index] == list(
        zip(TIERS, ["#FEE8C8", "#FDBB84", "#E34A33"])
    )


def test_tier_clustering_is_near_optimal_and_converged(fit):
    assert brute_force.wcss(fit.points, fit.labels) <= 1.01 * brute_force.best_wcss(
        fit.points, 3
    )
    nearest = brute_force.pairwise_distances(
        fit.points, brute_force.cluster_centroids(fit.points, fit.labels)
    ).argmin(axis=1)
    assert (np.array(TIERS)[nearest] == fit.labels).mean() >= 0.99


def test_best_restart_matches_reported_clustering(fit):
    restarts = fit.kmeans_restarts
    assert list(restarts.start_no) == list(range(1, 21))
    assert restarts["rounds"].between(2, 300).all() and restarts["rounds"].nunique() > 1
    assert list(restarts.index[restarts.is_best]) == [restarts.wcss.idxmin()]
    best = restarts[restarts.is_best].iloc[0]
    cluster_sizes = np.unique(fit.labels, return_counts=True)[1]
    assert best.wcss == pytest.approx(brute_force.wcss(fit.points, fit.labels))
    assert (best.smallest_cluster, best.largest_cluster) == (
        cluster_sizes.min(),
        cluster_sizes.max(),
    )


def test_region_summary(fit):
    by_region = fit.vulnerability_report.dropna(
        subset=["nama_clean", "lat", "lon"]
    ).groupby("kode_kemendagri")
    summary = fit.region_summary
    assert summary.skor_kerentanan_rata2.is_monotonic_decreasing
    summary = summary.sort_values("kode_kemendagri")
    assert list(summary.cluster_label) == [
        max(TIERS, key=list(rows.cluster_label).count) for _, rows in by_region
    ]
    np.testing.assert_allclose(
        summary.skor_kerentanan_rata2, by_region.skor_kerentanan.mean()
    )
    np.testing.assert_allclose(
        summary.avg_jumlah_sampah_ton_per_tahun,
        by_region.jumlah_sampah_ton_per_tahun.mean(),
    )


def test_tier_profile(fit):
    by_tier = fit.rows.groupby(fit.labels)
    profile = fit.tier_profile
    assert list(profile.cluster_label) == TIERS
    assert list(profile.jumlah_observasi) == list(by_tier.size())
    np.testing.assert_allclose(
        profile.avg_et0, by_tier.et0_fao_evapotranspiration_mm_avg.mean()
    )
    np.testing.assert_allclose(
        profile.avg_kelembaban_tanah, by_tier.avg_kelembaban_tanah.mean()
    )
    avg_features = [name for name in FEATURES if f"avg_{name}" in profile]
    assert len(avg_features) == 6
    np.testing.assert_allclose(
        profile[[f"avg_{name}" for name in avg_features]], by_tier[avg_features].mean()
    )
    mean_scores = brute_force.cluster_centroids(
        (fit.points * FEATURE_SIGNS).mean(axis=1), fit.labels
    )
    np.testing.assert_allclose(profile.avg_skor_kerentanan, mean_scores)
    assert list(profile.cluster_color) == ["#FEE8C8", "#FDBB84", "#E34A33"]
    assert list(profile.interpretasi) == [
        "Kerentanan relatif rendah berdasarkan kombinasi banjir, hujan ekstrem, dan sampah.",
        "Kerentanan menengah dengan beberapa indikator risiko meningkat.",
        "Kerentanan tinggi dengan kombinasi histori banjir, tekanan cuaca, dan sampah lebih berat.",
    ]
    exact_silhouette = brute_force.silhouette_values(fit.points, fit.labels).mean()
    np.testing.assert_allclose(
        profile.silhouette_score, exact_silhouette, atol=ESTIMATE_TOLERANCE
    )


def test_tier_z_profile(fit):
    means = fit.tier_z_profile.pivot(
        index="tier_no", columns="feature", values="mean_z"
    )
    np.testing.assert_allclose(
        to_feature_matrix(means),
        brute_force.cluster_centroids(fit.points, fit.labels),
        atol=1e-12,
    )


def test_tier_box_stats(fit):
    assert len(fit.tier_box_stats) == 9
    for tier, feature, *box_stats in fit.tier_box_stats.itertuples(index=False):
        values = fit.rows[feature][fit.labels == tier].dropna().to_numpy()
        expected = (
            brute_force.boxplot_stats(values) if len(values) else (0, *[np.nan] * 5, 0)
        )
        np.testing.assert_allclose(box_stats, expected)


def test_saved_model_predicts_tiers_for_new_years(fit):
    new_features = to_feature_matrix(fit.panel.query("tahun > 2023"))
    points = brute_force.z_scores(new_features, to_feature_matrix(fit.rows))
    distances = brute_force.pairwise_distances(
        points, brute_force.cluster_centroids(fit.points, fit.labels)
    )
    predictions = fit.tier_new_years
    assert list(predictions.filled_count) == list(np.isnan(new_features).sum(axis=1))
    assert list(predictions.cluster_label) == [
        TIERS[index] for index in distances.argmin(axis=1)
    ]
    np.testing.assert_allclose(predictions.centre_distance, distances.min(axis=1))
    np.testing.assert_allclose(
        predictions.skor_kerentanan, (points * FEATURE_SIGNS).mean(axis=1)
    )


def test_kmeans_from_bands_matches_lloyds_algorithm(fit):
    flood_counts = fit.rows.jumlah_banjir
    band_masks = [
        flood_counts <= 3,
        (flood_counts > 3) & (flood_counts <= 10),
        flood_counts > 10,
    ]
    labels, centroids = brute_force.run_lloyd(
        fit.points, np.array([fit.points[mask].mean(axis=0) for mask in band_masks])
    )
    actual = fit.kmeans_from_bands
    assert list(actual.cluster_id) == list(labels)
    assert list(actual.cluster_label) == list(
        np.array(TIERS)[(centroids @ FEATURE_SIGNS).argsort().argsort()][labels]
    )
    np.testing.assert_allclose(
        actual.centre_distance,
        np.linalg.norm(fit.points - centroids[labels], axis=1),
        atol=1e-12,
    )


def test_k_sweep(fit):
    sweep = fit.k_sweep.set_index("k")
    row_count = len(fit.points)
    assert list(sweep.index) == list(range(1, 9)) and set(sweep.row_count) == {
        row_count
    }
    total_ss = sweep.wcss[1]
    assert (
        total_ss == pytest.approx(11 * row_count)
        and sweep.loc[1, "silhouette":].isna().all()
    )
    for k, row in sweep.loc[2:].iterrows():
        assert row.wcss <= 1.05 * brute_force.best_wcss(fit.points, k)
        assert row.calinski_harabasz == pytest.approx(
            ((total_ss - row.wcss) / (k - 1)) / (row.wcss / (row_count - k))
        )
    exact_silhouette = brute_force.silhouette_values(fit.points, fit.labels).mean()
    assert sweep.silhouette[3] == pytest.approx(
        exact_silhouette, abs=ESTIMATE_TOLERANCE
    )
    assert sweep.davies_bouldin[3] == pytest.approx(
        brute_force.davies_bouldin(fit.points, fit.labels)
    )


def test_frequency_band_silhouettes(fit):
    bands = fit.rows.kategori_intensitas_banjir.to_numpy(dtype=str)
    silhouettes = brute_force.silhouette_values(fit.points, bands)
    assert tuple(fit.silhouette_exact.iloc[0]) == pytest.approx(
        (len(bands), len(set(bands)), silhouettes.mean())
    )
    assert len(fit.silhouette_estimate) == len(set(bands))
    for band, *estimate in fit.silhouette_estimate.itertuples(index=False):
        expected = [
            (bands == band).sum(),
            silhouettes[bands == band].mean(),
            silhouettes.mean(),
        ]
        assert estimate == pytest.approx(expected, abs=ESTIMATE_TOLERANCE)


def test_principal_components(fit):
    components, variance_ratios = brute_force.components(fit.points)
    loadings = fit.pca_variance.pivot(
        index="component", columns="feature", values="loading"
    )
    np.testing.assert_allclose(to_feature_matrix(loadings), components, atol=1e-9)
    np.testing.assert_allclose(
        fit.pca_variance.groupby("component").variance_share.first(), variance_ratios
    )
    np.testing.assert_allclose(
        fit.pca_project[["pca_1", "pca_2"]], fit.points @ components.T, atol=1e-9
    )


def test_cluster_diagnostics_match_labels_scores_and_pca_coordinates(fit):
    report = fit.cluster_diagnostics_report
    assert list(report.cluster_label) == list(fit.labels)
    np.testing.assert_allclose(
        report.skor_kerentanan, fit.vulnerability_report.skor_kerentanan, atol=1e-12
    )
    np.testing.assert_allclose(
        report[["pca_1", "pca_2"]], fit.pca_project[["pca_1", "pca_2"]], atol=1e-9
    )


def test_scaling_stats_are_exact_after_approx_median_imputation(fit):
    assert list(fit.approx_feature_scaling.feature) == list(FEATURES)
    for feature, null_count, median, mean, std in fit.approx_feature_scaling.itertuples(
        index=False
    ):
        values = fit.rows[feature]
        assert brute_force.is_near_quantile(median, values.dropna().to_numpy(), 0.5)
        imputed = values.fillna(median)
        assert (null_count, mean, std) == pytest.approx(
            (values.isna().sum(), imputed.mean(), imputed.std(ddof=0))
        )


def test_constant_features_yield_one_tier_and_no_principal_components(spark):
    rows = [
        {"kode_kemendagri": "0701", "tahun": year, **dict.fromkeys(FEATURES, 3)}
        for year in range(2015, 2019)
    ]
    scored = scoring.score_panel(make_df(spark, MODEL_INPUT_SCHEMA, rows))
    profile_df = tier_reports.tier_z_profile(tiers.fit_tiers(scored).rows)
    assert set(
        collect_sorted_tuples(profile_df, "cluster_label", "row_count", "mean_z")
    ) == {
        ("Rendah", 4, 0.0),
        ("Sedang", 0, None),
        ("Tinggi", 0, None),
    }
    assert collect_sorted_tuples(diagnostics.k_sweep(scored, [1, 2])) == [
        (1, 4, 0.0, None, None, None),
        (2, 4, *[None] * 4),
    ]
    components = diagnostics.fit_plot_pca(scored)
    assert diagnostics.build_loadings_table(spark, components).collect() == []
    assert set(
        collect_sorted_tuples(
            diagnostics.with_pca_coordinates(scored.rows, components), "pca_1", "pca_2"
        )
    ) == {(0.0, 0.0)}
