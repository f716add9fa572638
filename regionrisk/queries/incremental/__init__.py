"""Queries that update tables incrementally by merge or streaming instead of rebuilding them. Each returns the stored table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from regionrisk.operators.screening import split_by_date
from regionrisk.plans import facts, updates
from regionrisk.plans.panel_updates import CurrentPanel
from regionrisk.runtime import new_scratch_path
from regionrisk.sources.raw import RawTables
from regionrisk.streaming import tables

WEATHER_UPDATE_FROM = date(2026, 3, 1)
REPORT_BATCH_FROM = date(2024, 1, 1)


def weather_update_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    update_from: date = WEATHER_UPDATE_FROM,
) -> DataFrame:
    """Load the daily weather fetched before ``update_from``, then upsert the rows fetched on or after it."""
    history = updates.weather_history(spark, _resolve_output_dir(spark, output_dir))
    for documents in split_by_date(
        RawTables(spark, data_dir)["weather_docs"], "fetched_at", update_from
    ):
        updates.merge_weather(documents, history)
    return updates.read_weather_history(history)


def impact_late_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_from: date = REPORT_BATCH_FROM,
) -> DataFrame:
    """Load the totals of the reports filed before ``batch_from``, then merge the later reports as one batch."""
    raw = RawTables(spark, data_dir)
    totals = updates.impact_totals(spark, _resolve_output_dir(spark, output_dir))
    initial_reports, new_reports = split_by_date(
        raw["disaster_reports"], "reported_at", batch_from
    )
    updates.merge_reports(initial_reports, totals, f"filed before {batch_from}")
    updates.merge_reports(new_reports, totals, f"filed since {batch_from}")
    return updates.read_impact_totals(totals, raw["region_master"])


def panel_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the panel without the recent weather and reports, apply those as one update and return the change log."""
    raw = RawTables(spark, data_dir)
    panel = CurrentPanel(spark, _resolve_output_dir(spark, output_dir))
    regions = raw["region_master"]
    initial_documents, new_documents = split_by_date(
        raw["weather_docs"], "fetched_at", WEATHER_UPDATE_FROM
    )
    initial_reports, new_reports = split_by_date(
        raw["disaster_reports"], "reported_at", REPORT_BATCH_FROM
    )
    floods = facts.aggregate_flood_totals(raw["flood_counts"])
    waste = facts.aggregate_waste_totals(raw["waste_amounts"])
    panel.build(regions, floods, waste, initial_documents, initial_reports)
    return panel.update(regions, new_documents, new_reports, "recent")


def stream_weather_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream unprocessed weather documents into the monthly table under ``output_dir``."""
    raw = RawTables(spark, data_dir)
    table_dir = f"{_resolve_output_dir(spark, output_dir)}/weather_monthly"
    tables.keep_weather_monthly(raw, table_dir).awaitTermination()
    return tables.read_weather_monthly(raw, table_dir)


def stream_impact_yearly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream unprocessed disaster reports into the yearly impact totals under ``output_dir``."""
    raw = RawTables(spark, data_dir)
    table_dir = f"{_resolve_output_dir(spark, output_dir)}/impact_yearly"
    tables.keep_impact_yearly(raw, table_dir).awaitTermination()
    return tables.read_impact_yearly(raw, table_dir)


def stream_flood_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream unprocessed flood counts into the yearly totals, ranks and bands under ``output_dir``."""
    raw = RawTables(spark, data_dir)
    table_dir = f"{_resolve_output_dir(spark, output_dir)}/flood_features"
    tables.keep_flood_features(raw, table_dir).awaitTermination()
    return tables.read_flood_features(raw, table_dir)


def stream_flood_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream unprocessed API responses into the table of deduplicated flood records under ``output_dir``."""
    raw = RawTables(spark, data_dir)
    table_dir = f"{_resolve_output_dir(spark, output_dir)}/flood_records"
    tables.keep_flood_records(raw, table_dir).awaitTermination()
    return tables.read_flood_records(raw, table_dir)


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "incremental")
