"""Queries that build and publish the clean tables and panels from the raw sources."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from regionrisk.plans import bundle, exposure, facts, features, panel, weather
from regionrisk.plans.clean_layer import publish_clean_layer
from regionrisk.plans.refresh import refresh
from regionrisk.plans.tables import DASHBOARD_PANEL, FEATURE_PANEL, MASTER_PANEL
from regionrisk.queries import inputs
from regionrisk.runtime import new_scratch_path, materialize, create_small_dataframe
from regionrisk.sources.raw import RawTables


def flood_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total flood count per region and year."""
    raw = RawTables(spark, data_dir)
    return facts.with_region_names(
        facts.aggregate_flood_totals(raw["flood_counts"]), raw["region_master"]
    )


def waste_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total waste per region, year and unit."""
    raw = RawTables(spark, data_dir)
    return facts.with_region_names(
        facts.aggregate_waste_totals(raw["waste_amounts"]), raw["region_master"]
    )


def impact_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total flood events, casualties and damage per region and year."""
    raw = RawTables(spark, data_dir)
    return facts.with_region_names(
        facts.impact_totals(raw["disaster_reports"]), raw["region_master"]
    )


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the weather documents into daily rows, each with its mean soil moisture."""
    return weather.explode_daily(RawTables(spark, data_dir)["weather_docs"])


def weather_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten weather measures per region and month."""
    return weather.aggregate_monthly(weather_daily(spark, data_dir))


def weather_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten weather measures per region and year."""
    return weather.aggregate_yearly(weather_monthly(spark, data_dir))


def master_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flood, weather, impact and waste data by region and year, preserving missing values."""
    return panel.master_panel(inputs.load_clean_tables(spark, data_dir))


def risk_index_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master panel with the published disaster risk index as a fifth source."""
    risk_index = exposure.aggregate_yearly_risk_index(
        RawTables(spark, data_dir)["risk_index"]
    )
    return panel.master_panel(inputs.load_clean_tables(spark, data_dir), risk_index)


def clean_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the five clean tables and return the row, column and rejected-row counts of each."""
    table_stats = publish_clean_layer(
        RawTables(spark, data_dir), output_dir or new_scratch_path(spark, "clean")
    )
    schema = (
        "table_name string, row_count bigint, column_count int, rejected_count bigint"
    )
    return create_small_dataframe(spark, map(astuple, table_stats), schema)


def feature_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the master panel, publish the feature panel derived from it and return the dashboard copy."""
    output_dir = output_dir or new_scratch_path(spark, "features")
    MASTER_PANEL.write(materialize(master_panel(spark, data_dir)), output_dir)
    features.publish_feature_panel(
        spark, f"{output_dir}/{MASTER_PANEL.folder}", output_dir
    )
    return DASHBOARD_PANEL.read(spark, output_dir)


def bundle_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten tables of the bundle and return their index."""
    clean_tables = inputs.load_clean_tables(spark, data_dir).materialized()
    derived_tables = {
        **clean_tables.as_published(),
        FEATURE_PANEL: features.feature_panel(panel.master_panel(clean_tables)),
    }
    tables = bundle.build_bundle_tables(RawTables(spark, data_dir), derived_tables)
    return bundle.build_bundle_index(
        spark,
        bundle.publish_bundle(
            spark, tables, output_dir or new_scratch_path(spark, "bundle")
        ),
    )


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh that stops after the feature panel, resume it in a second run and return the stage results."""
    raw = RawTables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "refresh")
    refresh(raw, output_dir, stop_after="feature_panel")
    schema = "stage_no int, stage_name string, row_count bigint, failed_checks int, finished_in_run int"
    return create_small_dataframe(spark, map(astuple, refresh(raw, output_dir)), schema)
