"""Tests for response parsing, pagination and raw page landing. All URLs and responses are synthetic; no network is used."""

import io
import json
from collections import defaultdict
from datetime import datetime
from urllib import error, request

import pytest

from regionrisk import cli
from regionrisk.plans import flood_ingest
from regionrisk.plans.open_data import ingest_table
from regionrisk.queries import cleaning, ingest
from regionrisk.queries.statements import build_statement
from regionrisk.runtime import create_small_dataframe
from regionrisk.sources.envelopes import LIST_PATHS, explode_records
from regionrisk.sources.http_client import HttpResponse, HttpClient, http_get
from regionrisk.sources.page_folder import PageStore
from regionrisk.sources.paged_api import (
    LivePagedApi,
    PaginationConfig,
    RecordedPagedApi,
)
from regionrisk.sources.raw import RawTables
from tests.odd_tables import FLOOD_RESPONSES, REGIONS, make_attempt_log, records
from tests.support import (
    TaskLog,
    assert_same_rows,
    append_raw_file,
    make_df,
    read_raw_rows,
    run_sql,
    collect_sorted_tuples,
)


def parse_response_bodies(spark, *bodies):
    return flood_ingest.parse_successful_responses(
        make_df(
            spark, "flood_pages", make_attempt_log(("a", 0, 200, b) for b in bodies)
        )
    )


def ingest_floods(api, folder, **options):
    return ingest_table(
        api, flood_ingest.FLOOD_TABLE, str(folder), flood_ingest.FLOOD_FIELDS, **options
    )


def make_single_source_api(spark, client):
    return LivePagedApi(
        create_small_dataframe(
            spark, [["https://floods.example/long"]], "source_url string"
        ),
        client,
    )


def test_uses_first_matching_list_path(spark):
    cases = [
        ([1], "$", 1),
        ({"rows": [1, 2], "data": []}, "data", 0),
        ({"data": {"rows": [1]}, "items": [1, 2]}, "items", 2),
        (
            {"result": {"content": [1]}, "data": {"data": [1, 2], "rows": [1, 2, 3]}},
            "data.rows",
            3,
        ),
        ({"data": "[1]", "Items": [1], "items": {"rows": [1]}}, None, None),
        (17, None, None),
    ]
    actual = collect_sorted_tuples(
        parse_response_bodies(spark, *(body for body, *_ in cases)),
        "response_id",
        "list_path",
        "record_count",
    )
    assert actual == [
        (response_id, path, count) for response_id, (_, path, count) in enumerate(cases)
    ]
    assert len(LIST_PATHS) == 22


def test_type_mismatched_fields_become_null(spark):
    body = [
        {"id": "12", "kode_kabupaten_kota": 701, "tahun": 2020.0},
        {"id": 1.5, "kode_kabupaten_kota": " 07<01", "tahun": 2**40},
        {"id": True, "kode_kabupaten_kota": {"code": 701}, "tahun": [2020]},
        "not a record",
    ]
    records_df = explode_records(
        parse_response_bodies(spark, body), flood_ingest.FLOOD_FIELDS, []
    )
    assert collect_sorted_tuples(
        records_df, "record_no", "id", "kode_kabupaten_kota", "tahun"
    ) == [
        (0, 12, "701", 2020),
        (1, None, " 07<01", None),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_parses_duplicate_keys_and_exponents_with_default_session_config(spark):
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    records_json = '{"id":1e2,"kode_kabupaten_kota":3.201e3},{"id":1.2e7,"kode_kabupaten_kota":1.2e7}'
    records_json += ',{"kode_kabupaten_kota":"7.0"}'
    responses_df = parse_response_bodies(
        default_session, f'{{"data":[{records_json}],"error":0,"error":0}}'
    )
    actual = collect_sorted_tuples(
        explode_records(responses_df, flood_ingest.FLOOD_FIELDS, []),
        "id",
        "kode_kabupaten_kota",
    )
    assert actual == [(None, "7.0"), (100, "3201"), (12_000_000, "12000000")]


def test_quarantines_full_body_of_responses_without_record_list(
    spark, odd_folder, tmp_path
):
    ingest.envelope_records(spark, odd_folder, str(tmp_path))
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine/flood_pages"), "reason", "body"
    ) == [
        ("invalid JSON", '{"data": [{"id": 1'),
        ("no record list", '{"data": {"hint": "ask later"}}'),
    ]


def test_landing_is_idempotent_and_preserves_raw_bodies(spark, odd_folder, tmp_path):
    first_result = ingest.flood_page_landing(spark, odd_folder, str(tmp_path)).toArrow()
    assert_same_rows(
        ingest.flood_page_landing(spark, odd_folder, str(tmp_path)), first_result
    )
    bodies_by_id = {
        row["response_id"]: row["body"] for row in make_attempt_log(FLOOD_RESPONSES)
    }
    stored_pages = flood_ingest.get_page_archive(spark, str(tmp_path)).read().collect()
    assert all(page.body == bodies_by_id[page.response_id] for page in stored_pages)


def test_live_ingest_matches_replay_of_recorded_responses(spark, tmp_path):
    attempt_log = make_attempt_log(FLOOD_RESPONSES)
    response_queues = defaultdict(list)
    for row in attempt_log:
        response_queues[row["source_url"], row["page_skip"]].append(
            HttpResponse(row["http_status"], row["body"])
        )

    def fake_get(url, params, timeout):
        assert (params["limit"], timeout) == (100, 30)
        queue = response_queues[url, params["skip"]]
        return queue.pop(0) if queue else HttpResponse(404, None)

    attempts_df = make_df(spark, "flood_pages", attempt_log)
    sleep_log = TaskLog(tmp_path / "waits")
    live = ingest_floods(
        LivePagedApi(attempts_df, HttpClient(3, fake_get, sleep_log.add)),
        tmp_path / "live",
    )
    replay = ingest_floods(
        RecordedPagedApi(attempts_df),
        tmp_path / "replay",
        clock=datetime(2026, 5, 4, 3, 2, 1, 999),
    )

    assert_same_rows(live.records, replay.records)
    assert_same_rows(live.failures, replay.failures)
    assert set(sleep_log.entries()) == {0.5, 2.0, 4.0}
    assert [
        (url.rpartition("/")[2], *rest)
        for url, *rest in collect_sorted_tuples(live.failures)
    ] == [
        ("gap", 100, "no usable answer"),
        ("no_list", 0, "no record list"),
        ("no_start", 0, "no usable answer"),
        ("too_late", 0, "no usable answer"),
    ]
    assert collect_sorted_tuples(replay.manifests.filter("source_url LIKE '%plain'"))[
        0
    ][1:6] == ("2026-05-04T03:02:01", 100, 3, 229, 1)

    landed_df = PageStore(
        spark, f"{tmp_path}/live/{live.manifests.first().raw_json_dir}"
    ).read()
    assert collect_sorted_tuples(
        landed_df.selectExpr("substring_index(source_url, '/', -1)", "page_skip")
    ) == [
        ("empty", 0),
        ("gap", 0),
        ("no_list", 0),
        ("plain", 0),
        ("plain", 100),
        ("plain", 200),
        ("plain", 300),
        ("retried", 0),
        ("retried", 100),
        ("texts", 0),
    ]
    assert_same_rows(
        RawTables(spark, f"{tmp_path}/live")["flood_counts"],
        live.records.drop("source_url"),
    )


@pytest.mark.parametrize(("announced", "last_request"), [(21, 20), (None, 30), (3, 30)])
def test_fetches_all_pages_regardless_of_reported_total(
    spark, tmp_path, announced, last_request
):
    request_log = TaskLog(tmp_path / "requests")

    def fake_get(url, params, timeout):
        request_log.add(params["skip"])
        page = records(params["skip"], min(params["limit"], 21 - params["skip"]))
        return HttpResponse(
            200, json.dumps({"data": page, "meta": {"total_record": announced}})
        )

    result = ingest_floods(
        make_single_source_api(spark, HttpClient(2, fake_get)),
        tmp_path,
        paging=PaginationConfig(page_size=2, pause=0),
    )
    assert collect_sorted_tuples(result.records, "id") == [
        (record_id,) for record_id in range(21)
    ]
    assert sorted(request_log.entries()) == list(range(0, last_request + 1, 2))


def test_interrupted_crawl_keeps_landed_pages_and_resume_fetches_only_missing_ones(
    spark, tmp_path
):
    request_log = TaskLog(tmp_path / "requests")
    pages_dir = tmp_path / "raw_pages" / flood_ingest.FLOOD_TABLE

    def crawl(max_total_requests):
        def fake_get(url, params, timeout):
            if len(request_log.entries()) == max_total_requests:
                raise RuntimeError("stopped")
            request_log.add(params["skip"])
            return HttpResponse(
                200, json.dumps(records(params["skip"], min(2, 15 - params["skip"])))
            )

        return ingest_floods(
            make_single_source_api(spark, HttpClient(1, fake_get)),
            tmp_path,
            paging=PaginationConfig(2, pause=0),
            resume=True,
        )

    with pytest.raises(Exception, match="stopped"):
        crawl(5)
    assert len(list(pages_dir.glob("*.json"))) == 5
    # Simulate a partial write by truncating one page file.
    (third_page,) = pages_dir.glob("*_page_skip_4.json")
    third_page.write_text(third_page.read_text()[:-9])

    assert collect_sorted_tuples(crawl(99).records, "id") == [
        (record_id,) for record_id in range(15)
    ]
    assert sorted(skip for skip in request_log.entries() if skip < 15) == [
        0,
        2,
        4,
        4,
        6,
        8,
        10,
        12,
        14,
    ]
    assert collect_sorted_tuples(crawl(len(request_log.entries())).progress())[0][
        1:
    ] == (8, None, 0, "finished", 15)


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_resumed_replay_matches_sequential_pagination(request, spark, tables):
    folder = request.getfixturevalue(tables)
    record_counts = {
        row["response_id"]: row["record_count"]
        for row in run_sql(build_statement("answer_lists"), folder).to_pylist()
    }
    records_by_response = defaultdict(set)
    response_queues = defaultdict(list)
    for row in run_sql(build_statement("envelope_records"), folder).to_pylist():
        records_by_response[row["response_id"]].add(
            tuple(row[name] for name in flood_ingest.FLOOD_FIELDS)
        )
    for row in sorted(
        read_raw_rows(folder, "flood_pages"), key=lambda row: row["response_id"]
    ):
        response_queues[row["source_url"], row["page_skip"]].append(row["response_id"])

    def paginate(url, pages, end_offset):
        attempts = 0
        while 100 * len(pages) < end_offset and (
            not pages or record_counts[pages[-1]] >= 100
        ):
            for _ in range(3):
                attempts = attempts + 1
                response_id = (response_queues[url, 100 * len(pages)] or [None]).pop(0)
                if response_id in record_counts:
                    break
            if record_counts.get(response_id) is None:
                break
            pages.append(response_id)
        return attempts

    expected = []
    for url in sorted({url for url, _ in response_queues}):
        paginate(url, pages := [], 200)
        pages_before_resume, attempts = len(pages), paginate(url, pages, 10**9)
        total = (
            len(set().union(*(records_by_response[page] for page in pages)))
            if pages and record_counts[pages[-1]] < 100
            else None
        )
        outcome = "failed" if total is None else "finished"
        expected.append(
            (
                url,
                pages_before_resume,
                100 * pages_before_resume if attempts else None,
                attempts,
                outcome,
                total,
            )
        )
    assert collect_sorted_tuples(ingest.flood_ingest_resume(spark, folder)) == expected


def test_fetch_table_preserves_source_fields_through_to_clean_table(spark, tmp_path):
    waste_record = {
        "kode_kabupaten_kota": "0701",
        "jumlah_sampah": 0.25,
        "satuan": "TON",
        "tahun": 2020,
    }
    responses = [
        (
            "west",
            0,
            200,
            [waste_record | {"id": record_id} for record_id in range(100)],
        ),
        (
            "west",
            100,
            200,
            {
                "data": [
                    waste_record | {"id": 99},
                    waste_record | {"id": 99, "jumlah_sampah": 1.5e7},
                ]
            },
        ),
        (
            "east",
            0,
            200,
            [
                waste_record
                | {
                    "kode_kabupaten_kota": 771,
                    "Catatan / a.b": " 007",
                    "source_url": "theirs",
                }
            ],
        ),
    ]
    append_raw_file(tmp_path, "flood_pages", make_attempt_log(responses))
    append_raw_file(tmp_path, "region_master", REGIONS)
    cli.main(
        [
            "fetch-table",
            "waste_amounts",
            "--replay",
            str(tmp_path),
            "--output",
            str(tmp_path),
        ]
    )

    totals = collect_sorted_tuples(
        cleaning.waste_yearly(spark, str(tmp_path)),
        "kode_kemendagri",
        "jumlah_sampah_tahunan",
    )
    assert totals == [("0701", 15_000_025.0), ("0771", 0.25)]
    east_row = (
        spark.read.csv(f"{tmp_path}/waste_amounts.csv", header=True)
        .filter("id IS NULL")
        .first()
    )
    assert (east_row["Catatan / a.b"], east_row["_source_url"]) == (" 007", "theirs")
    assert collect_sorted_tuples(
        spark.read.json(f"{tmp_path}/manifests/waste_amounts"),
        "pages",
        "total_records",
        "column_names",
    ) == [
        (1, 1, sorted([*waste_record, "Catatan / a.b", "source_url"])),
        (2, 101, sorted([*waste_record, "id"])),
    ]


def test_http_get_returns_errors_as_responses(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(req, timeout):
        if "slow" in req.full_url:
            raise TimeoutError
        if "busy" in req.full_url:
            raise error.HTTPError(req.full_url, 429, "busy", None, None)
        return FakeResponse(req.full_url.encode())

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    assert http_get("https://a.example/?k=1", {"v": ("x", "y z")}, 1) == (
        200,
        "https://a.example/?k=1&v=x&v=y+z",
    )
    assert http_get("https://a.example/busy", {}, 1) == (429, None)
    assert http_get("https://a.example/slow", {}, 1) == (None, None)
