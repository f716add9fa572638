"""Missing values, distributions, outliers, trends and correlations in the panel and its sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from regionrisk.operators import distributions, nullity
from regionrisk.operators import profile as panel_summaries
from regionrisk.operators.shape import get_numeric_columns
from regionrisk.plans import daily_history, facts, losses, profile, updates, weather
from regionrisk.plans.tables import CODE, DAY, FLOODS, NAME, PANEL_KEY, WASTE, YEAR
from regionrisk.queries import inputs
from regionrisk.runtime import (
    new_scratch_path,
    materialize,
    materialize_columns,
    create_small_dataframe,
)
from regionrisk.sources.raw import RawTables
from regionrisk.sources.schemas import DAILY_MEASURES, SOIL_MOISTURE


def panel_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean tables and the feature panel, publish their full profile and list the profile tables."""
    output_dir = output_dir or new_scratch_path(spark, "profile")
    inputs.write_analysis_tables(spark, data_dir, output_dir)
    table_shapes = [
        (name, *shape)
        for name, shape in profile.publish_profile(spark, output_dir).items()
    ]
    return create_small_dataframe(
        spark, table_shapes, "table_name string, row_count bigint, column_count int"
    )


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, region count and year range of the feature panel."""
    return profile.panel_overview(inputs.panel(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each panel column that has nulls, in descending order."""
    return nullity.null_counts(inputs.panel(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric panel column."""
    panel = inputs.panel(spark, data_dir)
    return profile.describe_numeric(
        materialize(panel.selectExpr(*get_numeric_columns(panel)))
    )


def zero_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the region-years with zero floods and those with missing flood data."""
    return panel_summaries.zero_inflation(inputs.panel(spark, data_dir), FLOODS)


def nullity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of missing panel columns."""
    return nullity.nullity_patterns(inputs.panel(spark, data_dir))


def nullity_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise distance between the null patterns of the panel columns."""
    return nullity.nullity_distance(inputs.panel(spark, data_dir))


def missing_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values per panel column and year."""
    return nullity.missing_by_period(inputs.panel(spark, data_dir), YEAR)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of flood counts and five impact measures."""
    return panel_summaries.correlation_matrix(
        inputs.panel(spark, data_dir), profile.CORRELATION_COLUMNS
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of floods, people affected and people displaced per year."""
    return profile.compute_yearly_trend(inputs.panel(spark, data_dir))


def top_flood_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen regions with the most floods across all years."""
    raw = RawTables(spark, data_dir)
    floods = facts.with_region_names(
        facts.aggregate_flood_totals(raw["flood_counts"]), raw["region_master"]
    )
    return profile.top_flood_regions(floods)


def flood_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the yearly flood counts, with and without zeros."""
    return profile.compute_flood_histogram(_load_yearly_floods(spark, data_dir))


def flood_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of the positive yearly flood counts."""
    return profile.estimate_flood_density(_load_yearly_floods(spark, data_dir))


def impact_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of the three main impact measures."""
    return profile.compute_impact_skewness(inputs.panel(spark, data_dir))


def impact_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the three main impact measures."""
    return profile.compute_impact_box_stats(
        materialize(inputs.panel(spark, data_dir).select(*profile.MAIN_IMPACT_COLUMNS))
    )


def impact_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region-years whose flood impact is an outlier."""
    impacts = inputs.panel(spark, data_dir).select(
        *PANEL_KEY, NAME, *profile.MAIN_IMPACT_COLUMNS
    )
    return profile.find_impact_outliers(materialize(impacts))


def waste_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the unconverted waste amounts per year to expose the change of unit."""
    return profile.compute_yearly_waste_stats(_load_yearly_waste(spark, data_dir))


def waste_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly box plot statistics for the unconverted waste amounts, labelled with their actual unit."""
    return profile.compute_waste_box_stats(_load_yearly_waste(spark, data_dir))


def casualty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly flood casualties with their five-year trailing means."""
    return losses.compute_casualty_trend(RawTables(spark, data_dir)["disaster_reports"])


def damage_estimate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly cost of flood damage to houses with its five-year trailing mean."""
    return losses.compute_damage_trend(RawTables(spark, data_dir)["disaster_reports"])


def flood_days_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of floods and victims on each region's dry, rainy and heavy-rain days."""
    raw = RawTables(spark, data_dir)
    versioned_days = updates.extract_versioned_days(raw["weather_docs"]).select(
        CODE, DAY, "precipitation_sum", *updates.DAY_VERSION_COLUMNS
    )
    daily_weather = updates.deduplicate_days(materialize_columns(versioned_days))
    return daily_history.aggregate_flood_days_by_rainfall(
        daily_weather, raw["disaster_reports"]
    )


def report_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual flood reports whose losses are high outliers for their region."""
    return losses.find_report_outliers(RawTables(spark, data_dir)["disaster_reports"])


def approx_report_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and outlier counts of the losses per flood report, grouped by year."""
    return losses.compute_report_box_stats(
        RawTables(spark, data_dir)["disaster_reports"]
    )


def approx_weather_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each daily weather measure by year across all regions, in one pass with approximate quartiles."""
    daily_weather = weather.explode_daily(
        RawTables(spark, data_dir)["weather_docs"]
    ).withColumn(YEAR, year(DAY))
    return distributions.describe_in_one_pass(
        daily_weather, [*DAILY_MEASURES, SOIL_MOISTURE], [YEAR]
    )


def _load_yearly_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        facts.aggregate_flood_totals(RawTables(spark, data_dir)["flood_counts"]).select(
            FLOODS
        )
    )


def _load_yearly_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        facts.aggregate_waste_totals(
            RawTables(spark, data_dir)["waste_amounts"]
        ).select(YEAR, WASTE)
    )
