"""Ingest a table from paginated open-data APIs: store the raw pages, then publish distinct records and a manifest."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lit,
    map_keys,
    sort_array,
    transform,
)

from regionrisk.functions.sql_text import Schema
from regionrisk.operators.joins import full_outer_join_all
from regionrisk.runtime import collect_bounded, run_concurrently, materialize
from regionrisk.sources.envelopes import explode_records, parse_envelopes
from regionrisk.sources.page_folder import PageStore
from regionrisk.sources.paged_api import PagedApi, PaginationResult, PaginationConfig
from regionrisk.sources.table_files import read_table, write_table

PAGES_FOLDER = "raw_pages"
MANIFESTS_FOLDER = "manifests"
FAILURES_FOLDER = "failed_sources"

# Records with more distinct field names than this are using their keys as data and have no tabular schema.
MAX_FIELDS = 10_000


@dataclass(frozen=True)
class IngestResult:
    """Ingestion output, read back from storage: the records and manifests of completed sources, and the failures."""

    records: DataFrame
    manifests: DataFrame
    failures: DataFrame
    download: PaginationResult

    def progress(self) -> DataFrame:
        """Summarize each source: pages reused from earlier runs, and this run's start offset, attempts and outcome."""
        reused_counts = self.download.pages.groupBy("source_url").agg(
            count("is_kept").alias("pages_kept")
        )
        requests_by_source = self.download.requests.groupBy("source_url")
        request_stats = requests_by_source.agg(
            F.min("page_skip").alias("resume_skip"),
            F.sum("attempts").alias("new_attempts"),
        )
        summaries = [
            self.download.endings,
            reused_counts,
            request_stats,
            self.manifests.select("source_url", "total_records"),
        ]
        return full_outer_join_all(summaries, ["source_url"]).selectExpr(
            "source_url",
            "coalesce(pages_kept, 0) AS pages_kept",
            "resume_skip",
            "coalesce(new_attempts, 0) AS new_attempts",
            "IF(failure IS NULL, 'finished', 'failed') AS outcome",
            "total_records",
        )


def download_table(
    api: PagedApi,
    table: str,
    output_dir: str,
    fields: Schema | None = None,
    paging: PaginationConfig = PaginationConfig(),
    *,
    resume: bool = False,
) -> PaginationResult:
    """Download and store the pages of all sources. With ``resume``, reuse stored pages that contain a record list."""
    page_store = PageStore(api.spark, f"{output_dir}/{PAGES_FOLDER}/{table}")
    reusable_pages = None
    if resume:
        stored_pages = page_store.read()
        reusable_pages = materialize(
            parse_envelopes(stored_pages, fields)
            .filter("list_path IS NOT NULL")
            .select(stored_pages.columns)
        )
    return api.download(page_store, reusable_pages, fields, paging)


def ingest_table(
    api: PagedApi,
    table: str,
    output_dir: str,
    fields: Schema | None = None,
    paging: PaginationConfig = PaginationConfig(),
    *,
    resume: bool = False,
    clock: datetime | None = None,
) -> IngestResult:
    """Download a table and publish each source's distinct records as ``TABLE.csv``, overwriting earlier output.

    Without ``fields``, every field received is kept as a string. A source that fails partway produces no records and
    no manifest, so a partial dataset is never mistaken for a complete one. The failure is recorded with its offset and
    reason, and does not affect the other sources.
    """
    download = download_table(api, table, output_dir, fields, paging, resume=resume)
    completed_pages = download.pages.filter("failure IS NULL")
    failures = download.endings.filter("failure IS NOT NULL").toDF(
        "source_url", "page_skip", "reason"
    )
    field_names = _resolve_field_names(completed_pages, fields)
    if fields is None:
        discovered_fields = collect_bounded(
            field_names.select(explode("column_names")).distinct(),
            MAX_FIELDS,
            "field names",
        )
        fields = {name: "string" for (name,) in sorted(discovered_fields)}
    distinct_records = (
        explode_records(completed_pages, fields, ["source_url"])
        .drop("record_no")
        .distinct()
    )

    def write_and_reload(df: DataFrame, folder: str, file_format: str) -> DataFrame:
        write_table(df, f"{output_dir}/{folder}", file_format)
        return read_table(
            api.spark, f"{output_dir}/{folder}", dict(df.dtypes), file_format
        )

    writes = [
        partial(write_and_reload, distinct_records, f"{table}.csv", "csv"),
        partial(write_and_reload, failures, f"{FAILURES_FOLDER}/{table}", "json"),
    ]
    records, failures = run_concurrently(api.spark, writes)
    manifests = _build_manifests(
        table, completed_pages, records, field_names, paging, clock or datetime.now()
    )
    return IngestResult(
        records,
        write_and_reload(manifests, f"{MANIFESTS_FOLDER}/{table}", "json"),
        failures,
        download,
    )


def _resolve_field_names(pages: DataFrame, fields: Schema | None) -> DataFrame:
    """Return ``column_names`` for each non-empty source: the declared fields, or else those found in its records."""
    if fields is not None:
        non_empty_sources = (
            pages.filter("record_count > 0").select("source_url").distinct()
        )
        return non_empty_sources.withColumn("column_names", lit(list(fields)))
    page_field_names = array_distinct(
        flatten(transform(array_compact("records"), map_keys))
    )
    field_names = pages.select("source_url", explode(page_field_names).alias("name"))
    return field_names.groupBy("source_url").agg(
        sort_array(collect_set("name")).alias("column_names")
    )


def _build_manifests(
    table: str,
    pages: DataFrame,
    records: DataFrame,
    field_names: DataFrame,
    paging: PaginationConfig,
    clock: datetime,
) -> DataFrame:
    received_counts = pages.groupBy("source_url").agg(
        expr("count_if(record_count > 0) AS pages"),
        expr("sum(record_count) AS received"),
    )
    distinct_counts = records.groupBy("source_url").agg(
        expr("count(*) AS total_records")
    )
    return (
        full_outer_join_all(
            [received_counts, distinct_counts, field_names], ["source_url"]
        )
        .fillna({"total_records": 0})
        .select(
            "source_url",
            lit(clock.isoformat(timespec="seconds")).alias("fetched_at"),
            lit(paging.page_size).alias("page_limit"),
            "pages",
            "total_records",
            expr("received - total_records AS duplicates_removed"),
            lit(f"{table}.csv").alias("output_csv"),
            lit(f"{PAGES_FOLDER}/{table}").alias("raw_json_dir"),
            coalesce("column_names", array()).alias("column_names"),
        )
    )
