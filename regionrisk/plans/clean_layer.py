"""Job that builds and publishes the clean tables from the raw sources."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from regionrisk.operators.screening import filter_rejected_rows
from regionrisk.plans import facts, weather
from regionrisk.plans.panel import CleanTables, master_panel
from regionrisk.plans.source_check import check_raw_tables, require_checks_passed
from regionrisk.plans.tables import MASTER_PANEL
from regionrisk.runtime import run_concurrently
from regionrisk.sources.raw import RawTables
from regionrisk.sources.table_files import TableShape, write_table

QUARANTINE = "quarantine"
AGGREGATED_SOURCES = ("flood_counts", "waste_amounts", "disaster_reports")
SOURCES = (*AGGREGATED_SOURCES, "weather_docs", "region_master")


@dataclass(frozen=True)
class CleanTableReport:
    """Row and column counts for a published table, and the number of source rows quarantined."""

    table_name: str
    row_count: int
    column_count: int
    rejected_count: int


def get_rejected_rows(raw: RawTables) -> dict[str, DataFrame]:
    """Return each source's rejected rows with their original columns plus ``source`` and ``reason``.

    Sources are listed in the same order as the clean tables.
    """
    rejected_by_source = {
        "flood_counts": filter_rejected_rows(
            raw["flood_counts"], facts.open_data_rules()
        ),
        "weather_docs": filter_rejected_rows(
            raw["weather_docs"], weather.document_rules()
        ),
        "disaster_reports": filter_rejected_rows(
            facts.filter_flood_type(raw["disaster_reports"]), facts.report_rules()
        ),
        "waste_amounts": filter_rejected_rows(
            raw["waste_amounts"], facts.waste_rules()
        ),
    }
    return {
        source: df.withColumn("source", lit(source))
        for source, df in rejected_by_source.items()
    }


def publish_clean_layer(raw: RawTables, output_dir: str) -> list[CleanTableReport]:
    """Write the four clean tables and the master panel as sorted CSV, and the rejected rows as Parquet.

    Reruns overwrite the previous output. Nothing is written if any file of an aggregated source is missing a column.
    """
    require_checks_passed(check_raw_tables(raw, AGGREGATED_SOURCES))

    def publish_tables() -> dict[str, TableShape]:
        clean = CleanTables.from_raw(raw).materialized()
        tables = {**clean.as_published(), MASTER_PANEL: master_panel(clean)}
        shapes = run_concurrently(
            raw.spark,
            [partial(table.write, df, output_dir) for table, df in tables.items()],
        )
        return {table.name: shape for table, shape in zip(tables, shapes)}

    quarantine_tasks = [
        partial(write_table, df, f"{output_dir}/{QUARANTINE}/{source}", "parquet")
        for source, df in get_rejected_rows(raw).items()
    ]
    table_shapes, *quarantine_shapes = run_concurrently(
        raw.spark, [publish_tables, *quarantine_tasks]
    )
    rejected_counts = [*(shape.row_count for shape in quarantine_shapes), 0]
    return [
        CleanTableReport(name, *shape, count)
        for (name, shape), count in zip(table_shapes.items(), rejected_counts)
    ]
