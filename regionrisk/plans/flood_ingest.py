"""Extract flood records from raw API responses, quarantine invalid responses and archive the pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from regionrisk.operators.ranking import latest_versions
from regionrisk.operators.screening import filter_rejected_rows
from regionrisk.operators.shape import repartition_if_needed
from regionrisk.sources.envelopes import explode_records, parse_envelopes
from regionrisk.sources.http_client import OK
from regionrisk.sources.paged_api import PAGE_KEY
from regionrisk.sources.schemas import RAW_TABLES
from regionrisk.sources.stored_table import StoredTable
from regionrisk.sources.table_files import TableShape, write_table

FLOOD_TABLE = "flood_counts"
FLOOD_FIELDS = RAW_TABLES[FLOOD_TABLE]
RECORD_SCHEMA = {"source_url": "string", **FLOOD_FIELDS}

ARCHIVE_FOLDER = "page_archive"


def parse_successful_responses(responses: DataFrame) -> DataFrame:
    """Filter to HTTP 200 responses and parse their JSON envelopes."""
    return parse_envelopes(
        repartition_if_needed(
            responses.filter(col("http_status") == OK), "response_id"
        ),
        FLOOD_FIELDS,
    )


def extract_distinct_records(parsed_responses: DataFrame) -> DataFrame:
    """Return every record with its source URL.

    IDs are reused, so rows count as duplicates only if they match on every field.
    """
    return explode_records(parsed_responses, FLOOD_FIELDS, ["source_url"]).drop(
        "record_no"
    )


def quarantine_invalid_responses(parsed_responses: DataFrame, path: str) -> TableShape:
    """Write successful responses that have no record list to Parquet, in full and with the rejection reason."""
    invalid_df = filter_rejected_rows(
        parsed_responses,
        {"invalid JSON": col("is_json"), "no record list": isnotnull("list_path")},
    )
    return write_table(
        invalid_df.select(*RAW_TABLES["flood_pages"], "reason"), path, "parquet"
    )


def get_page_archive(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the archive table that ``upsert_pages`` writes to."""
    keep_latest = partial(
        latest_versions, keys=PAGE_KEY, version=["fetched_at", "response_id"]
    )
    return StoredTable(
        spark, f"{output_dir}/{ARCHIVE_FOLDER}", PAGE_KEY, keep_latest, "json"
    )


def upsert_pages(parsed_responses: DataFrame, archive: StoredTable) -> None:
    """Upsert the latest valid JSON response per source and offset, as one JSON line with the body verbatim.

    Archived pages that are not in ``parsed_responses`` are retained. The operation is idempotent.
    """
    pages = parsed_responses.filter("is_json").selectExpr(
        *PAGE_KEY,
        "concat('page_skip_', page_skip, '.json') AS file_name",
        "response_id",
        "record_count",
        "fetched_at",
        "body",
    )
    archive.merge(pages)
