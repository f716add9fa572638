"""Streaming queries for the flood tables.

Each ``keep_`` function streams the files of a raw table, writes its result to a folder and returns the started query.
With an ``interval`` such as '5 minutes' it runs until stopped; without one it processes the available data and exits.
Restarting it on the same folder resumes from the checkpoint with no lost or duplicated rows. The ``read_`` functions
return the current rows, with region names looked up at read time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, isnotnull, rank
from pyspark.sql.streaming import StreamingQuery

from regionrisk.operators.ranking import latest_versions
from regionrisk.operators.shape import union_by_name
from regionrisk.plans import facts, weather
from regionrisk.plans.features import flood_features
from regionrisk.plans.flood_ingest import (
    RECORD_SCHEMA,
    parse_successful_responses,
    extract_distinct_records,
)
from regionrisk.plans.tables import CODE, REGION_YEAR
from regionrisk.sources.raw import RawTables
from regionrisk.sources.stored_table import StoredTable
from regionrisk.streaming.sinks import (
    BATCH_ID_COLUMN,
    append_deduplicated,
    merge_stream,
    read_appended_table,
)

_FILE_VERSION_COLUMNS = ("file_name", "fetched_at", "doc_id")


def keep_weather_monthly(
    raw: RawTables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the monthly weather table. A month's data may span any number of batches and be arbitrarily late.

    Rows from a Parquet source only ever add to their monthly totals. Files in a landing folder can be refetched, so
    their partial aggregates are stored per file and replaced by those of the file's next version.
    """

    def aggregate_by_month(docs_df: DataFrame) -> DataFrame:
        return weather.aggregate_monthly_partials(weather.explode_daily(docs_df))

    def aggregate_by_file_version(docs_df: DataFrame) -> DataFrame:
        partials_df = weather.aggregate_monthly_partials(
            weather.explode_daily(docs_df, _FILE_VERSION_COLUMNS), _FILE_VERSION_COLUMNS
        )
        # A version with no valid days must still supersede the previous version.
        return union_by_name([partials_df, docs_df.select(*_FILE_VERSION_COLUMNS)])

    transform = (
        aggregate_by_file_version
        if raw.is_landing_folder("weather_docs")
        else aggregate_by_month
    )
    return merge_stream(
        raw.stream("weather_docs"),
        folder,
        interval,
        _weather_sums_table(raw, folder),
        transform,
    )


def read_weather_monthly(raw: RawTables, folder: str) -> DataFrame:
    """Read the monthly weather table."""
    partials_df = _weather_sums_table(raw, folder).read()
    return weather.finalize_monthly_measures(
        weather.add_up(partials_df.filter(isnotnull(CODE)))
    )


def keep_impact_yearly(
    raw: RawTables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the yearly flood impact totals."""
    totals = facts.impact_totals(raw.stream("disaster_reports"))
    return merge_stream(
        totals, folder, interval, _latest_totals_table(raw.spark, folder)
    )


def read_impact_yearly(raw: RawTables, folder: str) -> DataFrame:
    """Read the yearly flood impact totals."""
    return facts.with_region_names(
        _latest_totals_table(raw.spark, folder).read().drop(BATCH_ID_COLUMN),
        raw["region_master"],
    )


def keep_flood_features(
    raw: RawTables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the yearly flood totals, ranks and frequency bands."""
    totals = facts.aggregate_flood_totals(raw.stream("flood_counts"))
    return merge_stream(
        totals, folder, interval, _ranked_totals_table(raw.spark, folder)
    )


def read_flood_features(raw: RawTables, folder: str) -> DataFrame:
    """Read the yearly flood totals, ranks and frequency bands."""
    return facts.with_region_names(
        _ranked_totals_table(raw.spark, folder).read().drop(BATCH_ID_COLUMN),
        raw["region_master"],
    )


def keep_flood_records(
    raw: RawTables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each source's flood records when they are first seen. Failed or invalid responses are skipped."""
    return append_deduplicated(
        extract_distinct_records(parse_successful_responses(raw.stream("flood_pages"))),
        folder,
        interval,
    )


def read_flood_records(raw: RawTables, folder: str) -> DataFrame:
    """Read the distinct flood records of each source."""
    return read_appended_table(raw.spark, folder, RECORD_SCHEMA)


def _weather_sums_table(raw: RawTables, folder: str) -> StoredTable:
    def filter_latest_versions(partials_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy("file_name").orderBy(desc("fetched_at"), desc("doc_id"))
        )
        return partials_df.withColumn("age", version_rank).filter("age = 1").drop("age")

    if raw.is_landing_folder("weather_docs"):
        return StoredTable(
            raw.spark, f"{folder}/table", ["file_name"], filter_latest_versions
        )
    return StoredTable(raw.spark, f"{folder}/table", REGION_YEAR, weather.add_up)


def _latest_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/table", REGION_YEAR, _get_latest_totals)


def _ranked_totals_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the totals table keyed by region, since a late count for one year can change the ranks of its other years."""
    return StoredTable(
        spark,
        f"{folder}/table",
        [CODE],
        lambda totals: _get_latest_totals(totals).withColumns(flood_features()),
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    return latest_versions(totals, REGION_YEAR, [BATCH_ID_COLUMN])


STREAMS = {
    "weather_monthly": keep_weather_monthly,
    "impact_yearly": keep_impact_yearly,
    "flood_features": keep_flood_features,
    "flood_records": keep_flood_records,
}
