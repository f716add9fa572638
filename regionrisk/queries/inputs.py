"""Intermediate tables shared by many queries, built from the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regionrisk.plans.features import feature_panel
from regionrisk.plans.panel import CleanTables, master_panel
from regionrisk.plans.scoring import (
    MODEL_YEARS,
    ScoredPanel,
    prepare_model_input,
    score_panel,
)
from regionrisk.plans.tables import FEATURE_PANEL
from regionrisk.runtime import run_concurrently, materialize
from regionrisk.sources.raw import RawTables


def load_clean_tables(spark: SparkSession, data_dir: str) -> CleanTables:
    """Return the clean tables as lazy DataFrames."""
    return CleanTables.from_raw(RawTables(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature panel as a single lazy plan, so Spark can prune whatever a query does not use."""
    return feature_panel(master_panel(load_clean_tables(spark, data_dir)))


def load_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input. No feature depends on other years, so the year filter is pushed down to the sources."""
    return prepare_model_input(
        feature_panel(
            master_panel(load_clean_tables(spark, data_dir).in_years(*MODEL_YEARS))
        )
    )


def load_scored_panel(spark: SparkSession, data_dir: str) -> ScoredPanel:
    """Return the model input with z-scores and vulnerability scores."""
    return score_panel(load_model_input(spark, data_dir))


def write_analysis_tables(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the four clean tables and the feature panel for downstream jobs."""
    clean_tables = load_clean_tables(spark, data_dir).materialized()

    def write_panel() -> None:
        FEATURE_PANEL.write(
            materialize(feature_panel(master_panel(clean_tables))), output_dir
        )

    write_actions = [
        partial(table.write, df, output_dir)
        for table, df in clean_tables.as_published().items()
    ]
    run_concurrently(spark, [write_panel, *write_actions])
