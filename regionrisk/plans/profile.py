"""Exploratory profiling of the integrated data: missing values, distributions, outliers, trends and correlations.

Each function returns the data for a chart. Functions that compute quantiles or bins scan their input more than once,
so pass them a stored or materialized table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from regionrisk.operators import distributions, nullity, profile
from regionrisk.operators.quantiles import MEDIAN, compute_quantiles
from regionrisk.operators.ranking import sum_by_period, top_n_groups
from regionrisk.operators.shape import (
    COLUMN_NAME,
    VALUE,
    get_numeric_columns,
    unpivot_columns,
)
from regionrisk.plans.features import YEARLY_WASTE_YEARS
from regionrisk.plans.tables import (
    CODE,
    FEATURE_PANEL,
    FLOOD_YEARLY,
    FLOODS,
    NAME,
    PANEL_KEY,
    WASTE,
    WASTE_YEARLY,
    YEAR,
)
from regionrisk.runtime import run_concurrently, materialize_columns
from regionrisk.sources.table_files import TableShape, write_tables

PROFILE_FOLDER = "profile"
TOP_REGIONS = 15

# Panel columns used in the distribution charts and the correlation chart, respectively.
MAIN_IMPACT_COLUMNS = ("total_terdampak", "pengungsi", "rumah_terendam")
CORRELATION_COLUMNS = (FLOODS, *MAIN_IMPACT_COLUMNS, "korban_meninggal", "rusak_berat")

# Chart labels for the actual unit of each year's waste amounts.
YEARLY_UNIT_LABEL = "ton/tahun (2015-2017)"
DAILY_UNIT_LABEL = "ton/hari (lainnya)"


def panel_overview(panel: DataFrame) -> DataFrame:
    """Return the panel's shape, region count and year range."""
    column_mapping = {
        "entity_count": "region_count",
        "first_period": "first_year",
        "last_period": "last_year",
    }
    return profile.overview(panel, CODE, YEAR).withColumnsRenamed(column_mapping)


def describe_numeric(panel: DataFrame) -> DataFrame:
    """Compute exact summary statistics for every numeric column."""
    return distributions.describe(
        unpivot_columns(panel, get_numeric_columns(panel)), [COLUMN_NAME]
    )


def compute_yearly_trend(panel: DataFrame) -> DataFrame:
    """Sum floods, people affected and people displaced per year."""
    measures = {
        "total_banjir": FLOODS,
        "total_terdampak": "total_terdampak",
        "total_pengungsi": "pengungsi",
    }
    return sum_by_period(panel, YEAR, measures)


def compute_impact_skewness(panel: DataFrame) -> DataFrame:
    """Compute the sample skewness of the main impact measures."""
    return distributions.sample_skewness(_unpivot_impacts(panel), [COLUMN_NAME])


def compute_impact_box_stats(panel: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the main impact measures."""
    return distributions.box_stats(_unpivot_impacts(panel), [COLUMN_NAME]).drop(
        "max_value"
    )


def find_impact_outliers(panel: DataFrame) -> DataFrame:
    """Return the region-years whose impact falls outside the IQR fences computed over the whole panel."""
    outliers = distributions.find_outliers(
        _unpivot_impacts(panel, *PANEL_KEY, NAME), [COLUMN_NAME]
    )
    return outliers.selectExpr(
        *PANEL_KEY, COLUMN_NAME, NAME, f"{VALUE} AS observed", "fence_low", "fence_high"
    )


def top_flood_regions(floods: DataFrame, limit: int = TOP_REGIONS) -> DataFrame:
    """Return the region names with the most floods across all years."""
    return top_n_groups(floods, NAME, FLOODS, "total_banjir", limit)


def compute_flood_histogram(floods: DataFrame) -> DataFrame:
    """Bin the zero-inflated yearly flood counts, both with zeros ('all') and without ('positive')."""
    series = floods.selectExpr(
        f"stack(2, 'all', {FLOODS}, 'positive', if({FLOODS} > 0, {FLOODS}, NULL))"
    )
    return distributions.histogram(series.toDF("series", VALUE), ["series"])


def estimate_flood_density(floods: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of the positive yearly flood counts, to overlay on their histogram."""
    return distributions.kernel_density(floods.filter(col(FLOODS) > 0), FLOODS)


def infer_waste_unit(year: Column) -> Column:
    """Infer the actual waste unit from the year, ignoring the source's unit label."""
    return when(year.isin(*YEARLY_WASTE_YEARS), YEARLY_UNIT_LABEL).otherwise(
        DAILY_UNIT_LABEL
    )


def compute_yearly_waste_stats(waste: DataFrame) -> DataFrame:
    """Summarize the unconverted waste amounts per year. The change of unit appears as a sharp drop."""
    extra_aggs = [avg(VALUE).alias("mean"), F.max(VALUE).alias("max_value")]
    summary = compute_quantiles(
        waste.selectExpr(YEAR, f"{WASTE} AS {VALUE}"), [YEAR], MEDIAN, extra_aggs
    )
    return summary.select(YEAR, "value_count", "mean", "median", "max_value")


def compute_waste_box_stats(waste: DataFrame) -> DataFrame:
    """Compute box plot statistics of the unconverted waste amounts per year, labeled with their actual unit."""
    amounts = waste.select(
        YEAR,
        infer_waste_unit(col(YEAR)).alias("kelompok_satuan"),
        col(WASTE).alias(VALUE),
    )
    return distributions.box_stats(amounts, [YEAR, "kelompok_satuan"]).drop("max_value")


def publish_profile(spark: SparkSession, output_dir: str) -> dict[str, TableShape]:
    """Profile the clean tables and feature panel stored under ``output_dir`` and write each result as Parquet."""
    input_dfs = [
        table.read_as_found(spark, output_dir)
        for table in (FEATURE_PANEL, FLOOD_YEARLY, WASTE_YEARLY)
    ]
    panel, floods, waste = run_concurrently(
        spark, [partial(materialize_columns, df) for df in input_dfs]
    )
    builders = {
        "panel_overview": lambda: panel_overview(panel),
        "null_counts": lambda: nullity.null_counts(panel),
        "describe_numeric": lambda: describe_numeric(panel),
        "zero_inflation": lambda: profile.zero_inflation(panel, FLOODS),
        "nullity_patterns": lambda: nullity.nullity_patterns(panel),
        "nullity_distance": lambda: nullity.nullity_distance(panel),
        "missing_by_year": lambda: nullity.missing_by_period(panel, YEAR),
        "correlation_matrix": lambda: profile.correlation_matrix(
            panel, CORRELATION_COLUMNS
        ),
        "flood_histogram": lambda: compute_flood_histogram(floods),
        "flood_density": lambda: estimate_flood_density(floods),
        "impact_skewness": lambda: compute_impact_skewness(panel),
        "impact_box_stats": lambda: compute_impact_box_stats(panel),
        "impact_outliers": lambda: find_impact_outliers(panel),
        "waste_year_stats": lambda: compute_yearly_waste_stats(waste),
        "waste_box_stats": lambda: compute_waste_box_stats(waste),
        "yearly_trend": lambda: compute_yearly_trend(panel),
        "top_flood_regions": lambda: top_flood_regions(floods),
    }
    return write_tables(spark, builders, f"{output_dir}/{PROFILE_FOLDER}", "parquet")


def _unpivot_impacts(panel: DataFrame, *id_columns: str) -> DataFrame:
    return unpivot_columns(
        panel,
        [name for name in MAIN_IMPACT_COLUMNS if name in panel.columns],
        id_columns,
    )
