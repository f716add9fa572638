"""Export the raw, dimension, clean and master tables as a single bundle for analysts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regionrisk.plans.tables import (
    CLEAN_TABLES,
    FEATURE_PANEL,
    FLOOD_YEARLY,
    IMPACT_YEARLY,
    WASTE_YEARLY,
    WEATHER_MONTHLY,
)
from regionrisk.runtime import run_concurrently, create_small_dataframe
from regionrisk.sources.raw import RawTables
from regionrisk.sources.table_files import CsvTable, TableShape, write_table

BUNDLE_FOLDER = "bundle"
INDEX_NAME = "INDEX"

# Excel's sheet name limit, so that any bundle table can be loaded into a workbook under its own name.
MAX_NAME_LENGTH = 31


def build_bundle_tables(
    raw: RawTables, derived_tables: Mapping[CsvTable, DataFrame]
) -> dict[str, DataFrame]:
    """Return the ten bundle tables keyed by their user-facing names. The raw weather entry holds monthly data."""
    return {
        "RAW_banjir_kejadian": raw["flood_counts"],
        "RAW_cuaca_harian": derived_tables[WEATHER_MONTHLY],
        "RAW_dampak_bnpb": raw["disaster_reports"],
        "RAW_sampah_tahunan": raw["waste_amounts"],
        "REF_master_wilayah": raw["region_master"],
        "CLEAN_banjir_tahunan": derived_tables[FLOOD_YEARLY],
        "CLEAN_cuaca_bulanan": derived_tables[WEATHER_MONTHLY],
        "CLEAN_dampak": derived_tables[IMPACT_YEARLY],
        "CLEAN_sampah_tahunan": derived_tables[WASTE_YEARLY],
        "MASTER_MERGED": derived_tables[FEATURE_PANEL],
    }


def build_bundle_index(
    spark: SparkSession, shapes: Mapping[str, TableShape]
) -> DataFrame:
    """List the published tables in order, with their row and column counts."""
    rows = [
        (table_no, name, *shape)
        for table_no, (name, shape) in enumerate(shapes.items(), 1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "table_no int, table_name string, row_count bigint, column_count int",
    )


def publish_bundle(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, TableShape]:
    """Write each table in full, then write the index. Uses Parquet so that codes keep their string type."""
    tables_by_short_name = {name[:MAX_NAME_LENGTH]: df for name, df in tables.items()}
    if len(tables_by_short_name) < len(tables):
        raise ValueError(
            f"Table names must differ within their first {MAX_NAME_LENGTH} characters"
        )
    bundle_dir = f"{output_dir}/{BUNDLE_FOLDER}"
    write_tasks = [
        partial(write_table, df, f"{bundle_dir}/{name}", "parquet")
        for name, df in tables_by_short_name.items()
    ]
    shapes = dict(zip(tables_by_short_name, run_concurrently(spark, write_tasks)))
    write_table(
        build_bundle_index(spark, shapes), f"{bundle_dir}/{INDEX_NAME}", "parquet"
    )
    return shapes


def publish_stored_bundle(raw: RawTables, output_dir: str) -> dict[str, TableShape]:
    """Bundle the raw tables with those stored under ``output_dir``. Fails before writing if any table is missing."""
    stored_tables = {
        table: table.read(raw.spark, output_dir)
        for table in (*CLEAN_TABLES, FEATURE_PANEL)
    }
    return publish_bundle(
        raw.spark, build_bundle_tables(raw, stored_tables), output_dir
    )
