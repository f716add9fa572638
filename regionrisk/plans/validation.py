"""Data quality checks that a release of the clean tables and the feature panel must pass."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from regionrisk.operators import checks
from regionrisk.plans.profile import panel_overview
from regionrisk.plans.tables import (
    CODE,
    FEATURE_PANEL,
    FLOOD_YEARLY,
    MONTH,
    RAINFALL,
    REGION_YEAR,
    WASTE_YEARLY,
    WEATHER_MONTHLY,
    YEAR,
)
from regionrisk.runtime import run_concurrently, materialize, create_small_dataframe
from regionrisk.sources.raw import RawTables
from regionrisk.sources.table_files import write_table

log = logging.getLogger(__name__)

VALIDATION_FOLDER = "validation"

# West Java has 27 regencies and cities.
EXPECTED_REGION_COUNT = 27
WEATHER_HISTORY_YEARS = (2012, 2023)
COORDINATE_COLUMNS = ("lat", "lon")
REQUIRED_COLUMNS = ("is_sampah_missing",)


@dataclass(frozen=True)
class ValidationResult:
    """The ordered check results and a summary of the validated panel."""

    verdicts: list[Row]
    overview: Row

    @property
    def failed_count(self) -> int:
        """The number of failed checks."""
        return sum(not result.passed for result in self.verdicts)


def run_release_checks(
    regions: DataFrame,
    floods: DataFrame,
    waste: DataFrame,
    monthly_weather: DataFrame,
    panel: DataFrame,
    expected_regions: int = EXPECTED_REGION_COUNT,
) -> DataFrame:
    """Return the observed value and pass/fail status of each of the ten release checks."""
    in_history = col(YEAR).between(*WEATHER_HISTORY_YEARS)
    return checks.report(
        {
            "region_count": checks.check_distinct_count(
                regions, CODE, expected_regions
            ),
            "unknown_codes": checks.check_referential_integrity(panel, regions, CODE),
            "panel_surplus": checks.check_unique(panel, REGION_YEAR),
            "flood_surplus": checks.check_unique(floods, REGION_YEAR),
            "waste_surplus": checks.check_unique(waste, REGION_YEAR),
            "weather_surplus": checks.check_unique(
                monthly_weather, [*REGION_YEAR, MONTH]
            ),
            "weather_regions": checks.check_distinct_count(
                monthly_weather.filter(in_history), CODE, expected_regions
            ),
            "missing_coordinates": checks.check_not_null(panel, COORDINATE_COLUMNS),
            "missing_columns": checks.check_required_columns(panel, REQUIRED_COLUMNS),
            "rainfall_values": checks.check_populated(
                panel.filter(in_history), RAINFALL
            ),
        }
    )


def validate_release(
    raw: RawTables,
    output_dir: str,
    expected_regions: int = EXPECTED_REGION_COUNT,
    *,
    strict: bool = False,
) -> ValidationResult:
    """Validate the tables stored under ``output_dir`` and write the check results there as CSV.

    With ``strict``, raise an error for the first failed check after the results are written.
    """
    panel = FEATURE_PANEL.read_as_found(raw.spark, output_dir)
    clean_dfs = [
        table.read(raw.spark, output_dir)
        for table in (FLOOD_YEARLY, WASTE_YEARLY, WEATHER_MONTHLY)
    ]
    floods, waste, monthly_weather = clean_dfs
    month_keys, checked_panel = _materialize_checked_columns(monthly_weather, panel)
    report_df = run_release_checks(
        raw["region_master"], floods, waste, month_keys, checked_panel, expected_regions
    )
    summary_df = panel_overview(checked_panel).withColumn(
        "column_count", lit(len(panel.columns))
    )
    results, overview = run_concurrently(
        raw.spark, [report_df.collect, summary_df.first]
    )
    validation = ValidationResult(sorted(results), overview)
    results_df = create_small_dataframe(
        raw.spark, validation.verdicts, checks.REPORT_SCHEMA
    )
    write_table(results_df, f"{output_dir}/{VALIDATION_FOLDER}", "csv")
    log.info(
        "%d of %d checks failed; panel: %s",
        validation.failed_count,
        len(results),
        overview.asDict(),
    )
    if strict:
        checks.raise_first_failure(results)
    return validation


def _materialize_checked_columns(
    monthly_weather: DataFrame, panel: DataFrame
) -> list[DataFrame]:
    """Materialize only the checked columns of both tables, so that each check does not re-parse the wide CSV."""
    present_columns = [name for name in REQUIRED_COLUMNS if name in panel.columns]
    dfs = [
        monthly_weather.select(*REGION_YEAR, MONTH),
        panel.select(*REGION_YEAR, *COORDINATE_COLUMNS, RAINFALL, *present_columns),
    ]
    return run_concurrently(
        panel.sparkSession, [partial(materialize, df) for df in dfs]
    )
