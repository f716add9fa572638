"""Ingestion queries for paginated flood APIs, the weather API and CSV exports. API calls replay recorded responses."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from regionrisk.operators.screening import split_by_date
from regionrisk.plans import (
    facts,
    flood_ingest,
    losses,
    open_data,
    weather,
    weather_ingest,
)
from regionrisk.plans.flood_ingest import FLOOD_FIELDS, FLOOD_TABLE
from regionrisk.plans.tables import CODE, DAY, NAME
from regionrisk.runtime import new_scratch_path, materialize
from regionrisk.sources.documents import read_documents
from regionrisk.sources.envelopes import explode_records
from regionrisk.sources.paged_api import PaginationConfig, RecordedPagedApi
from regionrisk.sources.raw import RawTables
from regionrisk.sources.schemas import (
    DAILY_MEASURES,
    SOIL_MOISTURE,
    WEATHER_DOCUMENT,
    WEATHER_REQUEST,
)
from regionrisk.sources.weather_api import RecordedWeatherApi

REPLAY_PAGING = PaginationConfig(retry_waits=(0, 0), pause=0)
RECORDED_WEATHER_START = date(2025, 12, 1)
RECORDED_WEATHER_END = date(2025, 12, 31)
SECOND_LANDING_FROM = date(2026, 3, 15)


def flood_api_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all flood APIs and return the deduplicated records of completed sources, read from the published CSV."""
    return _replay_flood_ingest(spark, data_dir, output_dir).records


def flood_ingest_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: datetime | None = None,
) -> DataFrame:
    """Ingest all flood APIs and return the manifest of each completed source.

    ``clock`` defaults to the timestamp of the latest recorded response, which keeps replays deterministic.
    """
    clock = (
        clock
        or RawTables(spark, data_dir)["flood_pages"].agg(F.max("fetched_at")).first()[0]
    )
    return _replay_flood_ingest(spark, data_dir, output_dir, clock).manifests


def flood_ingest_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all flood APIs and return the failed sources with their offset and failure reason."""
    return _replay_flood_ingest(spark, data_dir, output_dir).failures


def flood_ingest_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop each flood API download after two pages, resume it, and report what each source had left to fetch."""
    api = RecordedPagedApi(RawTables(spark, data_dir)["flood_pages"])
    output_dir = output_dir or new_scratch_path(spark, "floods")
    two_page_config = replace(REPLAY_PAGING, stop_before=2 * REPLAY_PAGING.page_size)
    resumed_api = api.after(
        open_data.download_table(
            api, FLOOD_TABLE, output_dir, FLOOD_FIELDS, two_page_config
        )
    )
    return open_data.ingest_table(
        resumed_api, FLOOD_TABLE, output_dir, FLOOD_FIELDS, REPLAY_PAGING, resume=True
    ).progress()


def fetched_flood_yearly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all flood APIs and aggregate the published CSV records across sources into the clean yearly table."""
    totals = facts.aggregate_flood_totals(flood_api_ingest(spark, data_dir, output_dir))
    return facts.with_region_names(totals, RawTables(spark, data_dir)["region_master"])


def envelope_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the records and list path of each successful response. Responses without a record list are quarantined."""
    parsed = flood_ingest.parse_successful_responses(
        RawTables(spark, data_dir)["flood_pages"]
    )
    parsed = materialize(
        parsed.withColumn("body", when(isnull("list_path"), col("body")))
    )
    flood_ingest.quarantine_invalid_responses(
        parsed,
        f"{output_dir or new_scratch_path(spark, 'envelopes')}/quarantine/flood_pages",
    )
    records = explode_records(parsed, FLOOD_FIELDS, ["response_id", "list_path"])
    return records.select("response_id", "record_no", "list_path", *FLOOD_FIELDS)


def flood_page_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_run_from: date = SECOND_LANDING_FROM,
) -> DataFrame:
    """Upsert the responses into the page archive in two batches, split by fetch date, and list the archived pages."""
    responses = RawTables(spark, data_dir)["flood_pages"]
    archive = flood_ingest.get_page_archive(
        spark, output_dir or new_scratch_path(spark, "landing")
    )
    for batch in split_by_date(responses, "fetched_at", second_run_from):
        flood_ingest.upsert_pages(
            flood_ingest.parse_successful_responses(batch), archive
        )
    return archive.read().select(
        "source_url", "page_skip", "file_name", "response_id", "record_count"
    )


def weather_pending_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions that a resumed weather download still has to fetch."""
    raw = RawTables(spark, data_dir)
    return weather_ingest.find_pending_regions(
        raw["region_master"], raw["landed_files"]
    )


def weather_api_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume the interrupted weather download and return each region's outcome."""
    raw = RawTables(spark, data_dir)
    return _replay_weather_ingest(
        raw,
        _resolve_weather_folder(spark, output_dir),
        landed_before=raw["landed_files"],
    )


def weather_forced_refetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refetch the weather for all regions and return the request metadata of each landed document."""
    metadata = _refetch_documents(spark, data_dir, output_dir).select(
        "file_name", "metadata_wilayah.*"
    )
    return metadata.select(
        CODE, "file_name", *(name for name in WEATHER_REQUEST if name != CODE)
    )


def weather_json_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch the weather for all regions, read the landed documents and flatten them into daily rows."""
    daily_weather = weather.explode_daily(
        _refetch_documents(spark, data_dir, output_dir)
    )
    return daily_weather.select(
        CODE, "entry_no", NAME, DAY, *DAILY_MEASURES, SOIL_MOISTURE
    )


def impact_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the disaster CSV exports into one typed table. Use ``losses.read_exports`` to read them from a folder."""
    return losses.parse_exports(
        RawTables(spark, data_dir)["disaster_files"], ["file_id"]
    )


def _replay_flood_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    clock: datetime | None = None,
) -> open_data.IngestResult:
    api = RecordedPagedApi(RawTables(spark, data_dir)["flood_pages"])
    output_dir = output_dir or new_scratch_path(spark, "floods")
    return open_data.ingest_table(
        api, FLOOD_TABLE, output_dir, FLOOD_FIELDS, REPLAY_PAGING, clock=clock
    )


def _resolve_weather_folder(spark: SparkSession, output_dir: str | None) -> str:
    return f"{output_dir or new_scratch_path(spark, 'weather')}/weather_docs"


def _replay_weather_ingest(raw: RawTables, landing_dir: str, **options) -> DataFrame:
    api = RecordedWeatherApi(raw["weather_responses"])
    date_range = {"start": RECORDED_WEATHER_START, "end": RECORDED_WEATHER_END}
    return weather_ingest.ingest_weather(
        raw["region_master"], api, landing_dir, pause=0, **date_range, **options
    )


def _refetch_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Force a refetch and return the landed documents, excluding stale ones from regions whose fetch failed."""
    landing_dir = _resolve_weather_folder(spark, output_dir)
    fetched = _replay_weather_ingest(
        RawTables(spark, data_dir), landing_dir, force=True
    ).filter("outcome = 'fetched'")
    return read_documents(spark, landing_dir, WEATHER_DOCUMENT).join(
        fetched, "file_name", "left_semi"
    )
