"""Clustering diagnostics for the risk tiers: a sweep over k, stability across restarts and a 2-D PCA projection."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from regionrisk.operators.cluster_quality import measure_quality
from regionrisk.operators.kmeans import (
    KMeansParams,
    best_restart_index,
    fit_restarts,
    with_clusters,
)
from regionrisk.operators.pca import PrincipalComponents, fit_components
from regionrisk.operators.silhouette import (
    estimate_silhouettes,
    compute_exact_silhouettes,
    collect_overall_silhouettes,
)
from regionrisk.plans.scoring import Z_COLUMNS, ScoredPanel, score_panel
from regionrisk.plans.tables import FEATURES, NAME, PANEL_KEY, SCORE, TIER, YEARLY_TIERS
from regionrisk.plans.tier_reports import tier_box_stats, tier_z_profile
from regionrisk.plans.tiers import fit_tier_restarts
from regionrisk.runtime import run_concurrently, materialize, create_small_dataframe
from regionrisk.sources.table_files import write_tables

DIAGNOSTICS_FOLDER = "diagnostics"
CLUSTER_COUNTS = range(1, 9)
PLOT_AXES = ("pca_1", "pca_2")


def k_sweep(
    scored: ScoredPanel,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    search: KMeansParams = KMeansParams(),
) -> DataFrame:
    """Return four quality metrics for the best fit at each k, or nulls if there are too few distinct points.

    All values of k share the same passes over the data, for both fitting and evaluation.
    """
    restarts_by_k = fit_restarts(scored.rows, Z_COLUMNS, cluster_counts, search)
    best_fits = {
        f"k{k}": restarts[best_restart_index(restarts)]
        for k, restarts in restarts_by_k.items()
    }
    points_df = materialize(
        with_clusters(scored.rows.select(*Z_COLUMNS), Z_COLUMNS, best_fits)
    )
    metric_tasks = [
        lambda: measure_quality(points_df, Z_COLUMNS, list(best_fits)),
        lambda: collect_overall_silhouettes(
            estimate_silhouettes(points_df, Z_COLUMNS, list(best_fits)), len(best_fits)
        ),
    ]
    qualities, silhouettes = run_concurrently(points_df.sparkSession, metric_tasks)

    rows = []
    for k, fit, quality, silhouette in zip(
        cluster_counts, best_fits.values(), qualities.values(), silhouettes
    ):
        metrics = (
            quality.wcss,
            silhouette.overall,
            quality.calinski_harabasz,
            quality.davies_bouldin,
        )
        rows.append(
            (
                k,
                quality.row_count,
                *(metrics if len(fit.centres) == k else [None] * len(metrics)),
            )
        )
    schema = "k int, row_count bigint, wcss double, silhouette double, calinski_harabasz double, davies_bouldin double"
    return create_small_dataframe(points_df.sparkSession, rows, schema)


def summarize_restarts(
    scored: ScoredPanel, search: KMeansParams = KMeansParams()
) -> DataFrame:
    """Return one row per restart of the tier fit, with its full-data iterations, WCSS and min and max cluster sizes."""
    restarts = fit_tier_restarts(scored, search)
    best_index = best_restart_index(restarts)
    rows = [
        (
            index + 1,
            fit.iterations,
            fit.cost,
            int(fit.sizes[fit.sizes > 0].min()),
            int(fit.sizes.max()),
            index == best_index,
        )
        for index, fit in enumerate(restarts)
    ]
    schema = "start_no int, rounds int, wcss double, smallest_cluster bigint, largest_cluster bigint, is_best boolean"
    return create_small_dataframe(scored.rows.sparkSession, rows, schema)


def compute_cluster_quality(points_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row of compactness and separation metrics for the scored rows, grouped by ``label_col``."""
    quality = measure_quality(points_df, Z_COLUMNS, [label_col])[label_col]
    schema = "row_count bigint, group_count int, wcss double, calinski_harabasz double, davies_bouldin double"
    return create_small_dataframe(points_df.sparkSession, [astuple(quality)], schema)


def build_exact_silhouette_table(points_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the exact silhouette score of the scored rows, computed from all pairwise distances."""
    rows = collect_overall_silhouettes(
        compute_exact_silhouettes(points_df, Z_COLUMNS, label_col)
    )
    return create_small_dataframe(
        points_df.sparkSession,
        rows,
        "row_count bigint, group_count int, silhouette double",
    )


def build_group_silhouette_table(points_df: DataFrame, label_col: str) -> DataFrame:
    """Return approximate per-group and overall silhouette scores, at a cost linear in the row count."""
    group_scores_df = materialize(
        estimate_silhouettes(points_df, Z_COLUMNS, [label_col])
    )
    overall_score = lit(collect_overall_silhouettes(group_scores_df)[0].overall).cast(
        "double"
    )
    return group_scores_df.select(
        col("label").alias(label_col),
        col("size").alias("row_count"),
        when(overall_score.isNotNull(), col("silhouette")).alias("silhouette"),
        overall_score.alias("overall_silhouette"),
    )


def fit_plot_pca(scored: ScoredPanel) -> PrincipalComponents:
    """Fit the first two principal components of the z-scores."""
    return fit_components(scored.rows, Z_COLUMNS, len(PLOT_AXES))


def build_loadings_table(
    spark: SparkSession, components: PrincipalComponents
) -> DataFrame:
    """Return each component's feature loadings and explained variance ratio. Empty if all features are constant."""
    rows = [
        (component_no, feature, float(loading), float(variance_ratio))
        for component_no, (loadings, variance_ratio) in enumerate(
            zip(components.loadings, components.variance_shares), 1
        )
        if loadings.any()
        for feature, loading in zip(FEATURES, loadings)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "component int, feature string, loading double, variance_share double",
    )


def with_pca_coordinates(
    scored_df: DataFrame, components: PrincipalComponents
) -> DataFrame:
    """Add each scored row's projection onto the principal components."""
    return scored_df.withColumns(dict(zip(PLOT_AXES, components.coordinates())))


def publish_diagnostics(
    spark: SparkSession, output_dir: str, search: KMeansParams = KMeansParams()
) -> DataFrame:
    """Run diagnostics on the yearly tiers stored under ``output_dir``, using their existing labels.

    Writes the k sweep, the PCA loadings, two tier profiles and the scatter plot data as Parquet, and returns the
    scatter plot data.
    """
    scored = score_panel(YEARLY_TIERS.read(spark, output_dir))
    components = fit_plot_pca(scored)
    scatter_df = with_pca_coordinates(scored.rows, components).select(
        *PANEL_KEY, NAME, SCORE, TIER, *PLOT_AXES
    )
    builders = {
        "k_sweep": lambda: k_sweep(scored, search=search),
        "pca_variance": lambda: build_loadings_table(spark, components),
        "tier_z_profile": lambda: tier_z_profile(scored.rows),
        "tier_box_stats": lambda: tier_box_stats(scored.rows),
        "scatter": lambda: scatter_df,
    }
    write_tables(spark, builders, f"{output_dir}/{DIAGNOSTICS_FOLDER}", "parquet")
    return scatter_df
