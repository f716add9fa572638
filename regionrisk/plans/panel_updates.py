"""Incrementally update the dashboard panel with new weather documents and disaster reports, and log the changes.

The intermediate aggregates are stored alongside the panel, so an update does not need any historical raw data.
"""

from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, isnotnull, isnull, lit

from regionrisk.operators.ranking import latest_versions
from regionrisk.operators.shape import COLUMN_NAME, get_numeric_columns
from regionrisk.plans import facts, updates, weather
from regionrisk.plans.features import feature_panel
from regionrisk.plans.panel import CleanTables, master_panel
from regionrisk.plans.tables import (
    CODE,
    FLOODS,
    IMPACT_MEASURES,
    PANEL_KEY,
    REGION_YEAR,
    UNIT,
    WASTE,
    YEAR,
)
from regionrisk.runtime import run_concurrently, materialize
from regionrisk.sources.stored_table import StoredTable
from regionrisk.sources.table_files import read_table, write_table

PANEL_FOLDER = "current_panel"
INITIAL_BATCH_ID = "first build"
# Relative tolerance, well above the floating-point error caused by a different summation order.
TOLERANCE = 1e-9

CHANGE_SCHEMA = {
    CODE: "string",
    YEAR: "int",
    UNIT: "string",
    COLUMN_NAME: "string",
    "is_new_row": "boolean",
    "old_value": "double",
    "new_value": "double",
}


@dataclass(frozen=True)
class CurrentPanel:
    """The feature panel stored under ``output_dir``, with its monthly weather sums, impact totals and change logs."""

    spark: SparkSession
    output_dir: str

    def build(
        self,
        regions: DataFrame,
        floods: DataFrame,
        waste: DataFrame,
        documents: DataFrame,
        reports: DataFrame,
    ) -> None:
        """Build the initial panel from yearly flood and waste totals, raw weather documents and raw disaster reports.

        Does nothing if the panel has already been built.
        """
        if not self._panel.has_batch(INITIAL_BATCH_ID):
            self._add_to_sums(documents, reports, INITIAL_BATCH_ID)
            clean_tables = CleanTables(regions, floods, *self._read_sums(), waste)
            self._store(feature_panel(master_panel(clean_tables)), INITIAL_BATCH_ID)

    def update(
        self,
        regions: DataFrame,
        documents: DataFrame,
        reports: DataFrame,
        batch_id: str,
    ) -> DataFrame:
        """Apply a batch exactly once and return its change log, read back from storage.

        Each table records the ``batch_id`` and the panel is committed last, so a run that fails at any point is safe
        to retry. Replaying a batch only returns its existing change log.
        """
        change_log_path = f"{self._folder}/changes/batch-{quote(batch_id, safe='')}"
        if not self._panel.has_batch(batch_id):
            before_df = self.read()
            affected_keys = self._add_to_sums(documents, reports, batch_id)
            after_df = materialize(self._rebuilt(before_df, regions, affected_keys))
            write_table(
                diff_numeric_values(before_df, after_df), change_log_path, "parquet"
            )
            self._store(after_df, batch_id)
        return read_table(self.spark, change_log_path, CHANGE_SCHEMA, "parquet")

    def read(self) -> DataFrame:
        """Read the current panel."""
        return self._panel.read().drop("version")

    def compact(self) -> None:
        """Compact the panel and its aggregate tables."""
        run_concurrently(
            self.spark,
            [table.compact for table in (self._panel, self._weather, self._impact)],
        )

    @property
    def _folder(self) -> str:
        return f"{self.output_dir}/{PANEL_FOLDER}"

    @property
    def _panel(self) -> StoredTable:
        keep_latest = partial(latest_versions, keys=PANEL_KEY, version=["version"])
        return StoredTable(
            self.spark, f"{self._folder}/panel", REGION_YEAR, keep_latest
        )

    @property
    def _weather(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self._folder}/weather_sums", REGION_YEAR, weather.add_up
        )

    @property
    def _impact(self) -> StoredTable:
        return updates.impact_totals(self.spark, self._folder)

    def _add_to_sums(
        self, documents: DataFrame, reports: DataFrame, batch_id: str
    ) -> DataFrame:
        """Idempotently merge a batch into the stored aggregates and return the affected region-years."""
        monthly_partials = materialize(
            weather.aggregate_monthly_partials(weather.explode_daily(documents))
        )
        merges = [
            partial(self._weather.merge, monthly_partials),
            partial(updates.merge_reports, reports, self._impact),
        ]
        run_concurrently(self.spark, [partial(merge, batch_id) for merge in merges])
        return (
            monthly_partials.select(REGION_YEAR)
            .union(facts.flood_reports(reports).select(REGION_YEAR))
            .distinct()
        )

    def _read_sums(self) -> tuple[DataFrame, DataFrame]:
        return weather.finalize_monthly_measures(
            self._weather.read()
        ), self._impact.read().select(*REGION_YEAR, *IMPACT_MEASURES)

    def _rebuilt(
        self, before_df: DataFrame, regions: DataFrame, affected_keys: DataFrame
    ) -> DataFrame:
        """Recompute the panel rows of the affected region-years. Flood counts, their ranks and waste are unchanged."""
        affected_keys = materialize(affected_keys)
        region_history = before_df.join(affected_keys, CODE, "left_semi")
        floods = (
            region_history.filter(isnotnull(FLOODS))
            .select(*REGION_YEAR, FLOODS)
            .distinct()
        )
        waste = before_df.filter(isnotnull(UNIT)).select(*PANEL_KEY, WASTE)
        other_sources = (
            df.join(affected_keys, REGION_YEAR, "left_semi")
            for df in (*self._read_sums(), waste)
        )
        panel = feature_panel(
            master_panel(CleanTables(regions, floods, *other_sources))
        )
        return panel.join(affected_keys, REGION_YEAR, "left_semi").select(panel.columns)

    def _store(self, df: DataFrame, batch_id: str) -> None:
        self._panel.merge(
            df.withColumn("version", lit(self._panel.merge_count() + 1)), batch_id
        )


def diff_numeric_values(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row per numeric value in ``after_df`` that is new or changed compared with ``before_df``."""
    numeric_columns = [name for name in get_numeric_columns(after_df) if name != YEAR]
    values_array = array(*[col(name).cast("double") for name in numeric_columns])
    old_df = before_df.select(
        *REGION_YEAR, col(UNIT).alias("old_unit"), values_array.alias("old")
    ).alias("before")
    new_df = after_df.select(*PANEL_KEY, values_array.alias("new")).alias("after")
    join_condition = expr(
        f"before.{CODE} = after.{CODE} AND before.{YEAR} = after.{YEAR} AND old_unit <=> {UNIT}"
    )
    exploded_df = new_df.join(old_df, join_condition, "left").selectExpr(
        "after.*", "old", "posexplode(new) AS (place, new_value)"
    )
    comparison_df = exploded_df.select(
        *PANEL_KEY,
        get(lit(numeric_columns), "place").alias(COLUMN_NAME),
        isnull("old").alias("is_new_row"),
        get("old", "place").alias("old_value"),
        "new_value",
    )
    exceeds_tolerance = f"abs(new_value - old_value) > {TOLERANCE} * greatest(abs(old_value), abs(new_value))"
    return comparison_df.filter(
        f"coalesce({exceeds_tolerance}, NOT old_value <=> new_value)"
    )
