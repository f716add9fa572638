"""Build the feature panel: the master panel with its analysis column names and eight derived columns."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from regionrisk.functions.labels import band
from regionrisk.functions.numbers import sum_ignoring_nulls, safe_divide, positive_flag
from regionrisk.operators.ranking import dense_rank_within
from regionrisk.operators.shape import (
    reorder_columns,
    require_columns,
    with_default_columns,
)
from regionrisk.plans.tables import (
    ANALYSIS_NAMES,
    ANNUAL_WASTE,
    CODE,
    DASHBOARD_PANEL,
    FEATURE_PANEL,
    FLOOD_BAND,
    FLOODS,
    MASTER_PANEL,
    RAINFALL,
    WASTE,
    YEAR,
)
from regionrisk.runtime import run_concurrently, materialize
from regionrisk.sources.schemas import CASUALTIES, DISASTER_HEADERS
from regionrisk.sources.table_files import TableShape, read_csv_by_name

AFFECTED_PEOPLE_COLUMNS = tuple(ANALYSIS_NAMES[name] for name in CASUALTIES)

# The source labels all waste as tons per day, but in these years the values are tons per year.
YEARLY_WASTE_YEARS = (2015, 2016, 2017)
DAYS_PER_YEAR = 365

# Dashboard bands for annual rainfall in millimeters, in ascending order.
RAINFALL_EDGES = (1500, 2500, 4000)
RAINFALL_LABELS = (
    "Rendah (<1500mm)",
    "Sedang (1500-2500mm)",
    "Tinggi (2500-4000mm)",
    "Sangat Tinggi (>4000mm)",
)
RAINFALL_DECIMALS = 6

# Dashboard bands for annual flood counts, in ascending order.
NO_DATA_LABEL = "Data Null"
NO_FLOOD_LABEL = "1 - Tidak Ada Banjir"
FREQUENCY_EDGES = (3, 10)
FREQUENCY_LABELS = (
    "2 - Frekuensi Rendah (1-3x)",
    "3 - Frekuensi Sedang (4-10x)",
    "4 - Frekuensi Tinggi (>10x)",
)


def annualize_waste(
    amount: Column, year: Column, annual_unit_years: Sequence[int] = YEARLY_WASTE_YEARS
) -> Column:
    """Convert waste to tons per year. The unit is inferred from the year because the unit label is unreliable."""
    return when(year.isin(*annual_unit_years), amount).otherwise(amount * DAYS_PER_YEAR)


def rainfall_band(rainfall: Column) -> Column:
    """Bucket annual rainfall into bands, rounding first so that floating-point error cannot change the band."""
    return band(
        F.round(rainfall, RAINFALL_DECIMALS),
        RAINFALL_EDGES,
        RAINFALL_LABELS,
        edge_goes_up=True,
    )


def frequency_band(floods: Column) -> Column:
    """Bucket annual flood counts into bands, with separate labels for zero and null."""
    count_band = band(floods, FREQUENCY_EDGES, FREQUENCY_LABELS, edge_goes_up=False)
    return when(floods == 0, NO_FLOOD_LABEL).otherwise(
        coalesce(count_band, lit(NO_DATA_LABEL))
    )


def flood_features() -> dict[str, Column]:
    """Build the feature expressions that depend only on a region's annual flood counts."""
    floods = col(FLOODS)
    return {
        "rank_banjir_di_wilayah": dense_rank_within(CODE, FLOODS),
        "is_banjir": positive_flag(floods),
        FLOOD_BAND: frequency_band(floods),
    }


def feature_panel(master_df: DataFrame) -> DataFrame:
    """Rename the master panel's columns and add the derived features.

    Extra columns are kept at the end. The transformation is idempotent.
    """
    panel = require_columns(
        master_df.withColumnsRenamed(ANALYSIS_NAMES),
        [CODE, YEAR, FLOODS, RAINFALL, WASTE],
    )
    panel = with_default_columns(
        panel, dict.fromkeys(AFFECTED_PEOPLE_COLUMNS, expr("0L"))
    )
    derived_columns = {
        ANNUAL_WASTE: annualize_waste(col(WASTE), col(YEAR)),
        "is_sampah_missing": isnull(WASTE),
        "rasio_banjir_per_hujan": safe_divide(col(FLOODS), col(RAINFALL)),
        "kategori_hujan": rainfall_band(col(RAINFALL)),
        "total_terdampak": sum_ignoring_nulls(AFFECTED_PEOPLE_COLUMNS),
    }
    return reorder_columns(
        panel.withColumns(derived_columns | flood_features()), FEATURE_PANEL.schema
    )


def publish_feature_panel(
    spark: SparkSession, master_path: str, output_dir: str
) -> TableShape:
    """Read a stored master panel and write its feature panel twice: for downstream jobs and for the dashboard."""
    master_df = read_csv_by_name(
        spark,
        master_path,
        {**MASTER_PANEL.schema, **FEATURE_PANEL.schema},
        DISASTER_HEADERS,
    )
    panel = materialize(FEATURE_PANEL.ordered(feature_panel(master_df)))
    writes = [
        partial(table.write, panel, output_dir, is_ordered=True)
        for table in (FEATURE_PANEL, DASHBOARD_PANEL)
    ]
    return run_concurrently(spark, writes)[0]
