"""Download one weather document per region into a landing folder, resuming where an earlier run stopped."""

import json
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from regionrisk.functions.labels import slugify
from regionrisk.operators.shape import union_by_name
from regionrisk.plans.tables import CODE, NAME
from regionrisk.runtime import materialize
from regionrisk.sources.documents import LandingFolder, list_documents
from regionrisk.sources.http_client import HttpResponse
from regionrisk.sources.schemas import DAILY_MEASURES
from regionrisk.sources.weather_api import HOURLY_MEASURES, ResponseHandler, WeatherApi

HISTORY_START = date(2012, 1, 1)
HISTORY_END = date(2025, 12, 31)
PAUSE_SECONDS = 10.0
METADATA_FIELD = "metadata_wilayah"


def with_landing_status(regions: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Add each region's ``file_name`` and the ``reason`` to fetch it: 'missing', 'empty', or null if already landed."""
    sizes_df = landed_files.groupBy("file_name").agg(
        expr("max(size_bytes) AS size_bytes")
    )
    expected_df = regions.withColumn(
        "file_name", concat(CODE, lit("_"), slugify(col("nama_singkat")), lit(".json"))
    )
    reason = "CASE WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes <= 0 THEN 'empty' END AS reason"
    return expected_df.join(sizes_df, "file_name", "left").selectExpr(
        *expected_df.columns, reason
    )


def find_pending_regions(regions: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return the regions whose file is missing or empty in a listing of the landing folder."""
    return (
        with_landing_status(regions, landed_files)
        .filter("reason IS NOT NULL")
        .select(CODE, NAME, "file_name", "reason")
    )


def build_request_metadata(start: date, end: date) -> Column:
    """Build the request metadata struct for a region's document, since the API response does not identify the region."""
    return struct(
        CODE,
        NAME,
        "nama_singkat",
        "tipe",
        col("latitude").alias("latitude_request"),
        col("longitude").alias("longitude_request"),
        lit(start.isoformat()).alias("periode_start"),
        lit(end.isoformat()).alias("periode_end"),
        lit(list(DAILY_MEASURES)).alias("daily_variables_requested"),
        lit(list(HOURLY_MEASURES)).alias("hourly_variables_requested"),
    )


def inject_metadata(body: str, document: dict, metadata_json: str) -> str:
    """Return the JSON object ``body``, already parsed as ``document``, with ``METADATA_FIELD`` set to ``metadata_json``.

    The field is inserted before the closing brace to preserve the rest of the response verbatim. The object is
    re-serialized only if it is empty or already has the field.
    """
    if document and METADATA_FIELD not in document:
        return f'{body.rstrip()[:-1]},"{METADATA_FIELD}":{metadata_json}}}'
    return json.dumps(document | {METADATA_FIELD: json.loads(metadata_json)})


def ingest_weather(
    regions: DataFrame,
    api: WeatherApi,
    landing_dir: str,
    *,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    force: bool = False,
    pause: float = PAUSE_SECONDS,
    landed_before: DataFrame | None = None,
) -> DataFrame:
    """Fetch and land a document, with request metadata, for each pending region, or for every region with ``force``.

    A region is pending unless it has a non-empty file in the landing folder or in the ``landed_before`` listing. Each
    response is written before the next request on its connection, so an interrupted run loses none. A failure does not
    affect other regions and leaves any existing document in place. Returns one row per region with its ``outcome``
    ('fetched', 'failed' or 'skipped'), the number of ``attempts`` and the document's ``day_count``.
    """
    listings = [
        list_documents(regions.sparkSession, landing_dir),
        *([] if landed_before is None else [landed_before]),
    ]
    is_pending = lit(True) if force else isnotnull("reason")
    missing_coordinates = expr(
        "latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)"
    )
    plan_df = materialize(
        with_landing_status(regions, union_by_name(listings)).withColumn(
            "outcome", when(~is_pending, "skipped").when(missing_coordinates, "failed")
        )
    )

    requests = (
        plan_df.filter("outcome IS NULL")
        .drop("outcome")
        .withColumn("stamp", to_json(build_request_metadata(start, end)))
    )
    responses = api.answer(
        requests,
        start,
        end,
        pause,
        _make_landing_receiver(LandingFolder(regions.sparkSession, landing_dir)),
    )
    requested_df = materialize(
        responses.select(CODE, "file_name", "outcome", "attempts", "day_count")
    )
    not_requested_df = plan_df.filter("outcome IS NOT NULL").selectExpr(
        CODE, "file_name", "outcome", "0 AS attempts"
    )
    return union_by_name([requested_df, not_requested_df])


def _make_landing_receiver(landing: LandingFolder) -> ResponseHandler:
    def write_response(region: dict, response: HttpResponse) -> dict:
        try:
            document = response.json()
        except ValueError:
            document = None
        if not isinstance(document, dict):
            return {"outcome": "failed"}
        landing.put(
            region["file_name"],
            inject_metadata(response.body, document, region["stamp"]),
            keep_versions=True,
        )
        match document:
            case {"daily": {"time": list(days)}}:
                return {"outcome": "fetched", "day_count": len(days)}
        return {"outcome": "fetched"}

    return ResponseHandler(write_response, "outcome string, day_count int")
