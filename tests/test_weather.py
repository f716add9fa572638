"""Tests for downloading, landing, flattening and aggregating weather data, using a fake API and synthetic responses."""

import json
import shutil
from collections import defaultdict
from datetime import date

import pytest

from regionrisk.plans import weather
from regionrisk.plans.weather_ingest import ingest_weather, inject_metadata
from regionrisk.queries import ingest
from regionrisk.queries.statements import build_statement
from regionrisk.sources.http_client import HttpResponse, HttpClient
from regionrisk.sources.raw import RawTables
from regionrisk.sources.weather_api import LiveWeatherApi, RecordedWeatherApi
from tests.odd_tables import (
    REGIONS,
    make_weather_document,
    make_region,
    weather_responses,
)
from tests.support import (
    TaskLog,
    assert_same_rows,
    append_raw_file,
    make_df,
    run_sql,
    collect_sorted_tuples,
)


def make_scripted_api(request_log, sleep_log):
    responses_by_latitude = defaultdict(list)
    for row in weather_responses():
        responses_by_latitude[row["latitude"]].append(
            HttpResponse(row["http_status"], row["body"])
        )

    def fake_get(url, params, timeout):
        request_log.add(params)
        responses = responses_by_latitude[params["latitude"]]
        return responses.pop(0) if responses else HttpResponse(None, None)

    return LiveWeatherApi(
        "https://weather.example/archive", HttpClient(2, fake_get, sleep_log.add)
    )


def make_recorded_api(spark):
    return RecordedWeatherApi(make_df(spark, "weather_responses", weather_responses()))


def test_live_download_matches_replay_and_restart_skips_fetched_regions(
    spark, tmp_path
):
    regions_df = make_df(spark, "region_master", REGIONS[1:])
    request_log = TaskLog(tmp_path / "requests")
    sleep_log = TaskLog(tmp_path / "waits")
    live_df = ingest_weather(
        regions_df,
        make_scripted_api(request_log, sleep_log),
        f"{tmp_path}/live",
        end=date(2013, 1, 1),
    )
    assert_same_rows(
        live_df,
        ingest_weather(regions_df, make_recorded_api(spark), f"{tmp_path}/replay"),
    )
    assert len(request_log.entries()) == sum(row.attempts for row in live_df.collect())
    assert set(sleep_log.entries()) == {10, 60, 120, 180, 240}
    first_request = request_log.entries()[0]
    assert (
        first_request["start_date"],
        first_request["end_date"],
        len(first_request["daily"]),
    ) == ("2012-01-01", "2013-01-01", 5)

    restart_request_log = TaskLog(tmp_path / "repeated")
    restart_df = ingest_weather(
        regions_df,
        make_scripted_api(restart_request_log, sleep_log),
        f"{tmp_path}/live",
    )
    assert collect_sorted_tuples(
        restart_df.filter("outcome = 'skipped'"), "kode_kemendagri"
    ) == [("0771",), ("3212",), ("4112",)]
    assert {params["latitude"] for params in restart_request_log.entries()} == {
        -4.0,
        -5.0,
        -6.0,
        -7.0,
        -8.0,
    }


def test_interrupted_download_persists_all_received_responses(spark, tmp_path):
    regions_df = make_df(
        spark,
        "region_master",
        [make_region(f"{i:04d}", "A", latitude=i) for i in range(27)],
    )
    landing_dir = tmp_path / "weather_docs"
    request_log = TaskLog(tmp_path / "requests")

    def download(max_total_requests):
        def fake_get(url, params, timeout):
            if len(request_log.entries()) == max_total_requests:
                raise RuntimeError("stopped")
            request_log.add(params["latitude"])
            return HttpResponse(200, "{}")

        return ingest_weather(
            regions_df,
            LiveWeatherApi("https://weather.example", HttpClient(1, fake_get)),
            str(landing_dir),
            pause=0,
        )

    with pytest.raises(Exception, match="stopped"):
        download(20)
    assert len(list(landing_dir.glob("*.json"))) == 20
    assert collect_sorted_tuples(download(99).groupBy("outcome").count()) == [
        ("fetched", 7),
        ("skipped", 20),
    ]
    assert sorted(request_log.entries()) == list(range(27))


def test_forced_refetch_result_excludes_failed_regions(spark, odd_folder, tmp_path):
    (tmp_path / "weather_docs").mkdir()
    (tmp_path / "weather_docs" / "4115_rusak.json").write_text(
        json.dumps(make_weather_document(1, [], code="4115"))
    )
    refetched_df = ingest.weather_forced_refetch(spark, odd_folder, str(tmp_path))
    assert collect_sorted_tuples(refetched_df, "kode_kemendagri") == [
        ("0701",),
        ("0771",),
        ("3212",),
        ("4112",),
    ]


def test_inject_metadata_sets_metadata_and_preserves_other_fields():
    def with_metadata(body):
        return inject_metadata(body, json.loads(body), '{"by":"é"}')

    assert (
        with_metadata('{"b": 24.0, "a": {}}\r\n')
        == '{"b": 24.0, "a": {},"metadata_wilayah":{"by":"é"}}'
    )
    assert json.loads(with_metadata("{}")) == {"metadata_wilayah": {"by": "é"}}
    overwritten = json.loads(with_metadata('{"metadata_wilayah": 1, "a": [0.1]}'))
    assert overwritten == {"metadata_wilayah": {"by": "é"}, "a": [0.1]}


def test_force_overwrites_documents_only_on_successful_fetch(spark, tmp_path):
    regions_df = make_df(spark, "region_master", REGIONS)
    landing_dir = tmp_path / "weather docs"
    landing_dir.mkdir()
    success_path = landing_dir / "0701_hulu.json"
    failure_path = landing_dir / "4115_rusak.json"
    for path in (success_path, failure_path):
        path.write_text('{"earlier": true}')

    ingest_weather(regions_df, make_recorded_api(spark), str(landing_dir))
    assert json.loads(success_path.read_text()) == {"earlier": True}

    ingest_weather(regions_df, make_recorded_api(spark), str(landing_dir), force=True)
    landed_document = json.loads(success_path.read_text(encoding="utf-8"))
    assert landed_document.pop("metadata_wilayah")["kode_kemendagri"] == "0701"
    assert landed_document == json.loads(weather_responses()[1]["body"])
    assert json.loads(failure_path.read_text()) == {"earlier": True}


def test_file_names_are_percent_encoded_unless_overwriting_non_ascii_file(
    spark, tmp_path
):
    regions_df = make_df(
        spark,
        "region_master",
        [make_region(code, "ÉLOK", latitude=-2.0) for code in ("0701", "0702")],
    )
    landing_dir = tmp_path / "weather_docs"
    landing_dir.mkdir()
    (landing_dir / "0702_élok.json").write_text("{}")
    ingest_weather(regions_df, make_recorded_api(spark), str(landing_dir), force=True)
    assert sorted(path.name for path in landing_dir.glob("*.json")) == [
        "0701_%C3%A9lok.json",
        "0702_élok.json",
    ]
    assert ("0701_élok.json",) in collect_sorted_tuples(
        RawTables(spark, str(tmp_path))["weather_docs"], "file_name"
    )


def test_region_file_names_prevent_path_traversal(spark, tmp_path):
    regions_df = make_df(
        spark, "region_master", [make_region("../up", "A:B", latitude=-2.0)]
    )
    ingest_weather(regions_df, make_recorded_api(spark), f"{tmp_path}/weather_docs")
    assert [path.name for path in tmp_path.iterdir()] == ["weather_docs"]
    assert collect_sorted_tuples(
        RawTables(spark, str(tmp_path))["weather_docs"], "file_name"
    ) == [("../up_a:b.json",)]


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_weather_json_scan_matches_daily_rows_from_api_responses(
    request, spark, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    expected_folder = tmp_path / "expected"
    shutil.copytree(
        request.getfixturevalue("odd_folder"),
        expected_folder,
        ignore=shutil.ignore_patterns("weather_d*"),
    )
    fetched_rows = [
        row
        for row in run_sql(build_statement("weather_requests"), folder).to_pylist()
        if row["document"]
    ]
    documents = [
        json.loads(row["document"]) | {"doc_id": doc_id, "metadata_wilayah": row}
        for doc_id, row in enumerate(fetched_rows)
    ]
    append_raw_file(expected_folder, "weather_docs", documents)

    daily_df = ingest.weather_json_scan(spark, folder)
    expected = run_sql(build_statement("weather_daily"), str(expected_folder)).select(
        daily_df.columns
    )
    assert len(expected) > 0
    assert_same_rows(daily_df, expected)


def aggregate_monthly_weather(spark, *documents):
    return weather.aggregate_monthly(
        weather.explode_daily(make_df(spark, "weather_docs", documents))
    )


def test_intensity_is_mean_of_daily_ratios_and_all_null_month_sums_to_zero(spark):
    days = ["2020-01-01", "2020-01-02", "2020-01-03", "2020-01-04", "2020-02-01"]
    rain = {
        "precipitation_sum": [0, 50, 10, None, None],
        "precipitation_hours": [0, 10, 1, None, None],
    }
    columns = [
        "precipitation_sum_mm",
        "rainy_days",
        "heavy_rain_days_50mm",
        "rain_intensity_mm_per_hour_avg",
    ]
    assert collect_sorted_tuples(
        aggregate_monthly_weather(spark, make_weather_document(1, days, **rain)),
        "bulan",
        *columns,
        "max_daily_precipitation_mm",
    ) == [
        (1, 60.0, 2, 1, 7.5, 50.0),
        (2, 0.0, 0, 0, None, None),
    ]


def test_yearly_mean_weights_months_equally(spark):
    days = ["2020-01-01", "2020-01-02", "2020-01-03", "2020-02-01"]
    readings = {f"{day}T12:00": value for day, value in zip(days, [1.0, 1.0, 1.0, 5.0])}
    yearly_df = weather.aggregate_yearly(
        aggregate_monthly_weather(spark, make_weather_document(1, days, readings))
    )
    assert collect_sorted_tuples(yearly_df, "soil_moisture_0_to_7cm_avg") == [(3.0,)]


def test_soil_readings_are_aggregated_per_document(spark):
    documents = [
        make_weather_document(1, ["2020-01-01"], {"2020-01-01T00:00": 0.5}),
        make_weather_document(2, ["2020-01-01"]),
    ]
    daily_df = weather.explode_daily(make_df(spark, "weather_docs", documents))
    assert collect_sorted_tuples(daily_df, "doc_id", "soil_moisture_0_to_7cm") == [
        (1, 0.5),
        (2, None),
    ]
