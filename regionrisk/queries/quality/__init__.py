"""Release checks and the audit tables used to diagnose their results."""

from pyspark.sql import DataFrame, SparkSession

from regionrisk.operators.checks import REPORT_SCHEMA
from regionrisk.operators.shape import union_by_name
from regionrisk.plans import (
    audit,
    daily_history,
    exposure,
    facts,
    losses,
    source_check,
    weather,
)
from regionrisk.plans.panel import master_panel
from regionrisk.plans.validation import EXPECTED_REGION_COUNT, validate_release
from regionrisk.queries import inputs
from regionrisk.runtime import new_scratch_path, create_small_dataframe
from regionrisk.sources.raw import RawTables
from regionrisk.sources.schemas import (
    CASUALTIES,
    DISASTER_HEADERS,
    get_required_columns,
)


def validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_regions: int = EXPECTED_REGION_COUNT,
) -> DataFrame:
    """Write the clean tables and the feature panel, run the ten release checks on them and return the results."""
    output_dir = output_dir or new_scratch_path(spark, "release")
    inputs.write_analysis_tables(spark, data_dir, output_dir)
    check_results = validate_release(
        RawTables(spark, data_dir), output_dir, expected_regions
    ).verdicts
    return create_small_dataframe(spark, check_results, REPORT_SCHEMA)


def source_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each aggregated raw table and each disaster export has all the columns its totals depend on."""
    raw = RawTables(spark, data_dir)
    required_columns = {
        name: get_required_columns(name)
        for name in ("flood_counts", "waste_amounts", "disaster_reports")
    }
    required_columns["disaster_reports"] += CASUALTIES
    table_checks = [
        source_check.check_source(spark, name, *raw.locate(name), columns)
        for name, columns in required_columns.items()
    ]
    required_export_columns = set(losses.EXPORT_COLUMNS) & set(
        required_columns["disaster_reports"]
    )
    headers = [
        header
        for header, column in DISASTER_HEADERS.items()
        if column in required_export_columns
    ]
    return union_by_name(
        [
            *table_checks,
            source_check.check_exports(
                "disaster_files", raw["disaster_files"], headers
            ),
        ]
    )


def distinct_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated disaster reports and return the number of duplicates removed per year."""
    path = f"{output_dir or new_scratch_path(spark, 'reports')}/distinct_reports"
    return audit.publish_deduplicated_reports(
        RawTables(spark, data_dir)["disaster_reports"], path
    )


def region_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and spellings of each region code per raw fact table, and whether the code is known."""
    return audit.audit_region_codes(RawTables(spark, data_dir))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by the clean layer, by source and reason."""
    return audit.rejection_summary(RawTables(spark, data_dir))


def unknown_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's region codes that are missing from the region dimension."""
    clean_tables = inputs.load_clean_tables(spark, data_dir)
    return audit.find_unknown_region_codes(
        master_panel(clean_tables), clean_tables.regions
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the panel and the clean tables."""
    return audit.duplicate_keys(
        inputs.load_clean_tables(spark, data_dir).materialized()
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage of the loaded weather history for each region."""
    raw = RawTables(spark, data_dir)
    return audit.compute_weather_coverage(
        raw["region_master"],
        weather.aggregate_monthly(weather.explode_daily(raw["weather_docs"])),
    )


def weather_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one backfill request per gap in each region's daily weather history."""
    raw = RawTables(spark, data_dir)
    return daily_history.build_backfill_plan(
        raw["region_master"], weather.explode_daily(raw["weather_docs"])
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions covered by each source per year."""
    raw = RawTables(spark, data_dir)
    return audit.compute_source_coverage(
        facts.aggregate_flood_totals(raw["flood_counts"]),
        weather.aggregate_monthly(weather.explode_daily(raw["weather_docs"])),
        facts.impact_totals(raw["disaster_reports"]),
        facts.aggregate_waste_totals(raw["waste_amounts"]),
    )


def hazard_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the names in the hazard exposure table to region codes, and report unmatched and ambiguous names."""
    raw = RawTables(spark, data_dir)
    return exposure.match_region_names(raw["hazard_exposure"], raw["region_master"])
