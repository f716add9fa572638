"""Vulnerability scores, tiers and their diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from regionrisk.plans import diagnostics, exposure, scoring, tier_reports, tiers
from regionrisk.plans.features import frequency_band
from regionrisk.plans.tables import (
    CODE,
    FEATURE_PANEL,
    FEATURES,
    FLOOD_BAND,
    FLOODS,
    NAME,
    PANEL_KEY,
    SCORE,
    YEAR,
    YEARLY_TIERS,
)
from regionrisk.queries import inputs
from regionrisk.runtime import new_scratch_path, materialize
from regionrisk.sources.raw import RawTables


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifier columns and eleven features of the vulnerability model for the model years."""
    return inputs.load_model_input(spark, data_dir)


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation value, centre and scale of each feature."""
    return scoring.build_scaling_table(model_input(spark, data_dir))


def approx_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``feature_scaling`` in a single pass using approximate medians."""
    return scoring.build_scaling_table(model_input(spark, data_dir), exact=False)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features as z-scores, with missing values imputed by the median."""
    z_score_exprs = (
        f"{z_column} AS {feature}"
        for z_column, feature in zip(scoring.Z_COLUMNS, FEATURES)
    )
    return inputs.load_scored_panel(spark, data_dir).rows.selectExpr(
        *PANEL_KEY, *z_score_exprs
    )


def vulnerability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vulnerability score per region-year."""
    return inputs.load_scored_panel(spark, data_dir).rows.select(
        *PANEL_KEY, NAME, SCORE
    )


def zero_fill_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the scores change when region-years without disaster reports are treated as having zero events."""
    return scoring.compute_zero_fill_sensitivity(model_input(spark, data_dir))


def hazard_exposure_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each region's flood hazard exposure to its yearly scores."""
    raw = RawTables(spark, data_dir)
    region_exposure = exposure.aggregate_region_exposure(
        raw["hazard_exposure"], raw["region_master"]
    )
    return vulnerability_score(spark, data_dir).join(region_exposure, CODE, "left")


def flood_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate yearly flood counts with weather, reported events, waste and the risk index."""
    return exposure.compute_flood_correlations(
        model_input(spark, data_dir), RawTables(spark, data_dir)["risk_index"]
    )


def vulnerability_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature panel, publish the tiers fitted on it and return the published yearly table."""
    output_dir = output_dir or new_scratch_path(spark, "tiers")
    FEATURE_PANEL.write(materialize(inputs.panel(spark, data_dir)), output_dir)
    tier_reports.publish_tiers(
        spark, f"{output_dir}/{FEATURE_PANEL.folder}", output_dir
    )
    return YEARLY_TIERS.read(spark, output_dir)


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's means over the model years and its dominant tier, most vulnerable first."""
    return tier_reports.region_summary(_load_tiered_rows(spark, data_dir))


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's size, raw feature means, colour and interpretation, with the overall silhouette score."""
    tiered = materialize(_load_tiered_rows(spark, data_dir))
    return tier_reports.tier_profile(
        tiered, tier_reports.estimate_tier_silhouette(tiered)
    )


def tier_z_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean z-score per tier and feature."""
    return tier_reports.tier_z_profile(_load_tiered_rows(spark, data_dir))


def tier_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for floods, extreme-rain days and waste in each tier."""
    return tier_reports.tier_box_stats(materialize(_load_tiered_rows(spark, data_dir)))


def tier_new_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the model, then reload it to score and label the years after the training window."""
    model_dir = (
        f"{output_dir or new_scratch_path(spark, 'tiers')}/{tier_reports.MODEL_FOLDER}"
    )
    first_year, last_year = scoring.MODEL_YEARS
    features_df = materialize(
        scoring.select_model_columns(inputs.panel(spark, data_dir)).filter(
            col(YEAR) >= first_year
        )
    )
    tiers.fit_tiers(
        scoring.score_panel(features_df.filter(col(YEAR) <= last_year))
    ).model.save(spark, model_dir)
    return tiers.TierModel.load(spark, model_dir).place(
        features_df.filter(col(YEAR) > last_year)
    )


def kmeans_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all twenty k-means restarts to show whether the selected fit is stable."""
    return diagnostics.summarize_restarts(inputs.load_scored_panel(spark, data_dir))


def kmeans_from_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three tiers initialized from the flood frequency bands, which is reproducible without a random seed."""
    return tiers.fit_tiers_from_bands(inputs.load_scored_panel(spark, data_dir))


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one to eight clusters on four metrics to support choosing k manually."""
    return diagnostics.k_sweep(inputs.load_scored_panel(spark, data_dir))


def grouping_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the compactness and separation of the flood frequency bands as a baseline for the learned tiers."""
    return diagnostics.compute_cluster_quality(
        _load_banded_rows(spark, data_dir), FLOOD_BAND
    )


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of the flood frequency bands."""
    return diagnostics.build_exact_silhouette_table(
        _load_banded_rows(spark, data_dir), FLOOD_BAND
    )


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of each flood frequency band in time linear in the row count."""
    return diagnostics.build_group_silhouette_table(
        _load_banded_rows(spark, data_dir), FLOOD_BAND
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two principal components of the z-scores with their explained variance ratios."""
    return diagnostics.build_loadings_table(
        spark, diagnostics.fit_plot_pca(inputs.load_scored_panel(spark, data_dir))
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each region-year onto the first two principal components."""
    scored = inputs.load_scored_panel(spark, data_dir)
    projected = diagnostics.with_pca_coordinates(
        scored.rows, diagnostics.fit_plot_pca(scored)
    )
    return projected.select(*PANEL_KEY, *diagnostics.PLOT_AXES)


def cluster_diagnostics_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the yearly tiers, publish their diagnostics and return the scatter plot data."""
    output_dir = output_dir or new_scratch_path(spark, "diagnostics")
    YEARLY_TIERS.write(
        materialize(_load_tiered_rows(spark, data_dir).select(*YEARLY_TIERS.schema)),
        output_dir,
    )
    return diagnostics.publish_diagnostics(spark, output_dir)


def _load_tiered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiers.fit_tiers(inputs.load_scored_panel(spark, data_dir)).rows


def _load_banded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_scored_panel(spark, data_dir).rows.withColumn(
        FLOOD_BAND, frequency_band(col(FLOODS))
    )
