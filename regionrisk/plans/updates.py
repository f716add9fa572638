"""Merge new batches into stored tables incrementally instead of rebuilding them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from regionrisk.functions.aggregates import total
from regionrisk.operators.joins import split_by_bloom_filter
from regionrisk.operators.ranking import latest_versions
from regionrisk.plans import facts, weather
from regionrisk.plans.tables import (
    CODE,
    DAY,
    IMPACT_MEASURES,
    IMPACT_YEARLY,
    NAME,
    REGION_YEAR,
)
from regionrisk.runtime import materialize_columns
from regionrisk.sources.schemas import DAILY_MEASURES, SOIL_MOISTURE
from regionrisk.sources.stored_table import StoredTable

WEATHER_HISTORY_FOLDER = "weather_history"
IMPACT_TOTALS_FOLDER = "impact_totals"

DAY_VERSION_COLUMNS = ("fetched_at", "doc_id", "entry_no")
# Batches overlap in contiguous date ranges, so duplicates are detected per 64-day bucket, whose days fit in a long bitmask.
_DAY_BUCKET_KEY = (CODE, f"unix_date({DAY}) >> 6")


def extract_versioned_days(documents: DataFrame) -> DataFrame:
    """Explode the documents into daily rows, keeping the version columns used for deduplication."""
    return weather.explode_daily(documents, keep=["doc_id", "fetched_at"])


def deduplicate_days(days_df: DataFrame) -> DataFrame:
    """Keep the most recently fetched row per region and day from the output of ``extract_versioned_days``.

    Only buckets that may contain duplicates are sorted and shuffled. ``days_df`` is read three times, so materialize it first.
    """
    has_duplicates = expr(
        f"count(*) > bit_count(bit_or(shiftleft(1L, unix_date({DAY}) & 63))) AS repeats"
    )
    buckets_df = days_df.groupBy(*map(expr, _DAY_BUCKET_KEY)).agg(
        F.min(DAY).alias(DAY), has_duplicates
    )
    possible_duplicates_df, unique_df = split_by_bloom_filter(
        days_df, buckets_df.filter("repeats"), _DAY_BUCKET_KEY
    )
    return unique_df.unionByName(
        latest_versions(possible_duplicates_df, [CODE, DAY], DAY_VERSION_COLUMNS)
    )


def weather_history(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the stored daily weather table. Merges into it are idempotent and independent of batch order."""

    def resolve_versions(versions_df: DataFrame) -> DataFrame:
        # Materialize first, or each pass of ``deduplicate_days`` would re-flatten the documents or, on read, scan all history.
        return deduplicate_days(materialize_columns(versions_df))

    return StoredTable(
        spark,
        f"{output_dir}/{WEATHER_HISTORY_FOLDER}",
        _DAY_BUCKET_KEY,
        resolve_versions,
    )


def merge_weather(documents: DataFrame, history: StoredTable) -> None:
    """Upsert the documents' daily rows into the weather history."""
    history.merge(extract_versioned_days(documents))


def read_weather_history(history: StoredTable) -> DataFrame:
    """Read the stored daily rows, each with its source document id."""
    return history.read().select(
        CODE, DAY, "doc_id", NAME, *DAILY_MEASURES, SOIL_MOISTURE
    )


def impact_totals(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the stored table of yearly impact totals, which tracks the first and last merge number of each row.

    Region names are not stored, so changes to the region dimension apply to all rows consistently.
    """

    def combine_totals(df: DataFrame) -> DataFrame:
        merge_bounds = [
            F.min("first_merge").alias("first_merge"),
            F.max("last_merge").alias("last_merge"),
        ]
        return df.groupBy(REGION_YEAR).agg(*map(total, IMPACT_MEASURES), *merge_bounds)

    return StoredTable(
        spark, f"{output_dir}/{IMPACT_TOTALS_FOLDER}", REGION_YEAR, combine_totals
    )


def merge_reports(reports: DataFrame, totals: StoredTable, batch_id: str) -> bool:
    """Add a batch of disaster reports, for any years, to the stored yearly impact totals.

    Addition is not idempotent, so the table commits the ``batch_id`` together with the new totals. A redelivered
    batch is skipped, even after a restart, and the function returns False.
    """
    merge_number_columns = dict.fromkeys(
        ["first_merge", "last_merge"], lit(totals.merge_count() + 1)
    )
    return totals.merge(
        facts.impact_totals(reports).withColumns(merge_number_columns), batch_id
    )


def read_impact_totals(totals: StoredTable, regions: DataFrame) -> DataFrame:
    """Read the stored totals with current region names and the ``merge_action`` of the latest batch for each row."""
    latest_merge = totals.merge_count()
    action = when(col("first_merge") == latest_merge, "inserted").when(
        col("last_merge") == latest_merge, "updated"
    )
    enriched_df = facts.with_region_names(totals.read(), regions)
    return enriched_df.select(
        *IMPACT_YEARLY.schema, action.otherwise("unchanged").alias("merge_action")
    )
