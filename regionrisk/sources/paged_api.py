"""Fetch many offset-paginated JSON APIs in parallel.

Processing is based on an attempt log, with one row per request attempt: ``source_url``, ``page_skip``,
``response_id``, ``http_status``, ``fetched_at`` and ``body``. The log comes from crawling live APIs or from a
recording. ``follow_pages`` then determines, for all sources at once, which pages a sequential client starting at
offset 0 would have received. No step collects all pages of a source into a single task.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from regionrisk.functions.sql_text import Schema
from regionrisk.operators.joins import join_group_stats
from regionrisk.operators.ranking import top_n_per_key
from regionrisk.operators.shape import union_by_name, with_default_columns
from regionrisk.runtime import materialize, materialize_with_count
from regionrisk.sources.envelopes import parse_envelopes
from regionrisk.sources.http_client import OK, HttpResponse, HttpClient
from regionrisk.sources.page_folder import PageStore

PAGE_KEY = ("source_url", "page_skip")
NO_RESPONSE_REASON = "no usable answer"


@dataclass(frozen=True)
class PaginationConfig:
    """Pagination settings. The retry delays, the pause between pages and the timeout are in seconds.

    Offsets at or beyond ``stop_before`` are never requested; a source that reaches this limit fails as 'stopped'.
    """

    page_size: int = 100
    retry_waits: tuple[float, ...] = (2.0, 4.0)
    pause: float = 0.5
    timeout: float = 30.0
    stop_before: int = 2**62


@dataclass(frozen=True)
class PaginationResult:
    """The outcome of paginating a set of sources.

    ``endings`` has one row per source, with its final offset ``last_skip`` and a ``failure`` reason if incomplete.
    ``pages`` has the parsed responses up to that offset, joined with those two columns. ``requests`` has the pages
    up to that offset that were not reused from a previous run, with the number of ``attempts`` for each.
    """

    endings: DataFrame
    pages: DataFrame
    requests: DataFrame


class PagedApi(Protocol):
    """A set of paginated sources that feed one table."""

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the sources."""

    def download(
        self,
        store: PageStore,
        stored_pages: DataFrame | None,
        fields: Schema | None,
        config: PaginationConfig,
    ) -> PaginationResult:
        """Fetch and store all pages of every source, skipping those in the ``stored_pages`` attempt log."""


@dataclass(frozen=True)
class LivePagedApi:
    """Fetches pages over HTTP from every ``source_url`` in ``sources``."""

    sources: DataFrame
    client: HttpClient = HttpClient()

    @property
    def spark(self) -> SparkSession:
        """The Spark session of ``sources``."""
        return self.sources.sparkSession

    def download(
        self,
        store: PageStore,
        stored_pages: DataFrame | None,
        fields: Schema | None,
        config: PaginationConfig,
    ) -> PaginationResult:
        """Request pages in batches. Each task stores a fetched page before sending its next request.

        While a source returns only full pages, each batch doubles its page count, so a large source needs few batches
        and uses all connections. A total reported by the API caps the batch, but only a page that is not full ends
        a source. Each batch is materialized before it is inspected, so downstream actions never resend requests.
        """
        sources = self.sources.select("source_url").distinct()
        attempt_logs = [] if stored_pages is None else [stored_pages]
        start_offsets = sources.withColumn("last_skip", lit(0).cast("bigint"))
        if stored_pages is not None:
            start_offsets = follow_pages(
                union_by_name([stored_pages, sources]), fields, config
            ).endings.filter("failure IS NOT NULL")
        page_ranges = start_offsets.selectExpr(
            "source_url", "last_skip AS first_skip", "last_skip"
        )
        pending_sources = True
        while pending_sources:
            offsets_expr = f"explode(sequence(first_skip, last_skip, {config.page_size})) AS page_skip"
            batch_pages = page_ranges.selectExpr("source_url", offsets_expr).filter(
                col("page_skip") < config.stop_before
            )
            attempt_logs.append(
                materialize(
                    self._request(
                        _exclude_stored_pages(batch_pages, stored_pages),
                        store.lander(),
                        config,
                    )
                )
            )
            reused_pages = (
                []
                if stored_pages is None
                else [stored_pages.join(batch_pages, list(PAGE_KEY), "left_semi")]
            )
            page_ranges, pending_sources = materialize_with_count(
                _get_next_page_range(
                    union_by_name([attempt_logs[-1], *reused_pages]), config.page_size
                )
            )
        return follow_pages(union_by_name([*attempt_logs, sources]), fields, config)

    def _request(
        self,
        pages: DataFrame,
        write_page: Callable[[dict], None],
        config: PaginationConfig,
    ) -> DataFrame:
        client = self.client

        def fetch_page(page: dict) -> list[dict]:
            params = {"limit": config.page_size, "skip": page["page_skip"]}
            first_response_id = time.time_ns()
            responses = client.attempts(
                page["source_url"],
                params,
                config.timeout,
                config.retry_waits,
                _is_unusable,
            )
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            attempts = [
                {
                    "response_id": response_id,
                    "fetched_at": fetched_at,
                    **response._asdict(),
                }
                for response_id, response in enumerate(responses, first_response_id)
            ]
            if not _is_unusable(responses[-1]):
                write_page(page | attempts[-1])
            return attempts

        result_ddl = (
            "response_id bigint, fetched_at timestamp_ntz, http_status int, body string"
        )
        return client.for_each(pages, fetch_page, result_ddl, config.pause)


@dataclass(frozen=True)
class RecordedPagedApi:
    """Replays an attempt log. A page's rows, in ``response_id`` order, are the responses to its successive attempts."""

    attempts: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The Spark session of ``attempts``."""
        return self.attempts.sparkSession

    def download(
        self,
        store: PageStore,
        stored_pages: DataFrame | None,
        fields: Schema | None,
        config: PaginationConfig,
    ) -> PaginationResult:
        """Replay all requests at once, without pauses or retry delays, and store the resulting pages."""
        attempt_log = self.attempts.withColumn("is_kept", lit(None).cast("boolean"))
        result = follow_pages(
            (
                attempt_log
                if stored_pages is None
                else stored_pages.unionByName(
                    _exclude_stored_pages(attempt_log, stored_pages)
                )
            ),
            fields,
            config,
        )
        store.land(result.pages.filter("is_kept IS NULL"))
        return result

    def after(self, previous_run: PaginationResult) -> Self:
        """Return a replay of the same sources without the responses consumed by ``previous_run``."""
        requested_df = self.attempts.select(*PAGE_KEY, "response_id").join(
            previous_run.requests, list(PAGE_KEY)
        )
        attempt_no = row_number().over(
            Window.partitionBy(*PAGE_KEY).orderBy("response_id")
        )
        consumed_df = requested_df.withColumn("attempt_no", attempt_no).filter(
            "attempt_no <= attempts"
        )
        remaining_df = self.attempts.join(
            consumed_df, [*PAGE_KEY, "response_id"], "left_anti"
        )
        return type(self)(
            union_by_name([remaining_df, previous_run.endings.select("source_url")])
        )


def follow_pages(
    attempts: DataFrame, fields: Schema | None, config: PaginationConfig
) -> PaginationResult:
    """Paginate each source from offset 0 to the first page that is partial, has no record list or failed to fetch.

    Each page uses its first attempt within the retry limit that returned status 200 and valid JSON.
    """
    page_size = config.page_size
    max_attempts = 1 + len(config.retry_waits)
    flagged_df = with_default_columns(attempts, {"is_kept": lit(None).cast("boolean")})
    valid_offsets_df = flagged_df.filter(
        f"page_skip >= 0 AND page_skip < {config.stop_before} AND page_skip % {page_size} = 0"
    )
    allowed_attempts = top_n_per_key(
        valid_offsets_df, PAGE_KEY, ["response_id"], max_attempts, numbered="attempts"
    )
    valid_responses = parse_envelopes(
        allowed_attempts.filter(col("http_status") == OK), fields
    ).filter("is_json")
    pages = materialize(top_n_per_key(valid_responses, PAGE_KEY, ["response_id"]))

    # An offset is requested if it is 0 or follows a full page. The lowest one without a full page ends the source.
    offsets_df = union_by_name(
        [
            attempts.selectExpr("source_url", "0L AS page_skip", "true AS asked"),
            pages.filter(f"record_count >= {page_size}").selectExpr(
                "source_url", f"page_skip + {page_size} AS page_skip", "true AS asked"
            ),
            pages.select(*PAGE_KEY, "is_json", "record_count"),
        ]
    )
    failure_expr = f"""CASE WHEN page_skip >= {config.stop_before} THEN 'stopped' WHEN is_json IS NULL THEN '{NO_RESPONSE_REASON}'
        WHEN record_count IS NULL THEN 'no record list' END"""
    end_offsets = materialize(
        offsets_df.groupBy(*PAGE_KEY)
        .agg(
            *[F.max(name).alias(name) for name in ("asked", "is_json", "record_count")]
        )
        .filter(f"asked AND coalesce(record_count, 0) < {page_size}")
        .groupBy("source_url")
        .agg(
            expr("min(page_skip) AS last_skip"),
            expr(f"min_by({failure_expr}, page_skip) AS failure"),
        )
    )
    reachable_pages = join_group_stats(
        pages, end_offsets, ["source_url"], "last_skip"
    ).filter("page_skip <= last_skip")
    failed_requests = end_offsets.filter(col("failure") == NO_RESPONSE_REASON).select(
        "source_url", "last_skip", lit(max_attempts)
    )
    successful_requests = reachable_pages.filter("is_kept IS NULL").select(
        *PAGE_KEY, "attempts"
    )
    return PaginationResult(
        end_offsets, reachable_pages, successful_requests.union(failed_requests)
    )


def _exclude_stored_pages(
    pages: DataFrame, stored_pages: DataFrame | None
) -> DataFrame:
    return (
        pages
        if stored_pages is None
        else pages.join(stored_pages, list(PAGE_KEY), "left_anti")
    )


def _get_next_page_range(attempts: DataFrame, page_size: int) -> DataFrame:
    """Return the next ``first_skip`` and ``last_skip`` for each source whose batch contained only full pages."""
    progress_df = (
        parse_envelopes(attempts, None)
        .groupBy("source_url")
        .agg(
            expr(
                f"count_if(http_status = {OK} AND record_count >= {page_size}) * {page_size} + min(page_skip) AS reach"
            ),
            expr(f"max(page_skip) + {page_size} AS first_skip"),
            expr("max(announced_total) AS total"),
        )
    )
    last_skip_expr = f"least(2 * first_skip - {page_size}, if(total >= first_skip, total, NULL)) AS last_skip"
    return progress_df.filter("reach = first_skip").selectExpr(
        "source_url", "first_skip", last_skip_expr
    )


def _is_unusable(answer: HttpResponse) -> bool:
    try:
        answer.json()
    except ValueError:
        return True
    return False
