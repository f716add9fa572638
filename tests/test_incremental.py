"""Tests that incremental merges and streams match the batch result across input splits, restarts and replays."""

import json
import math
import os
import random
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pytest

from regionrisk import cli
from regionrisk.operators import joins
from regionrisk.plans import updates, weather
from regionrisk.plans.panel_updates import CHANGE_SCHEMA, CurrentPanel
from regionrisk.plans.tables import PANEL_KEY
from regionrisk.plans.weather_ingest import ingest_weather
from regionrisk.queries import incremental
from regionrisk.queries.statements import build_statement
from regionrisk.sources.raw import RawTables
from regionrisk.sources.schemas import RAW_TABLES
from regionrisk.sources.stored_table import StoredTable
from regionrisk.sources.weather_api import RecordedWeatherApi
from regionrisk.streaming.tables import keep_impact_yearly, read_impact_yearly
from tests.odd_tables import make_weather_document, make_region, make_weather_series
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_raw_file,
    make_df,
    read_raw_rows,
    run_sql,
    collect_sorted_tuples,
)


def split_raw_rows(folder, name):
    rows = read_raw_rows(folder, name)
    random.Random(2).shuffle(rows)
    return rows[::2], rows[1::2]


def stage_raw_tables(folder, odd_folder, name, rows):
    append_raw_file(folder, "region_master", read_raw_rows(odd_folder, "region_master"))
    append_raw_file(folder, name, rows)
    return str(folder)


def test_weather_history_is_independent_of_batch_splits_and_replays(
    spark, odd_folder, tmp_path
):
    first_batch, second_batch = split_raw_rows(odd_folder, "weather_docs")
    for batch_index, rows in enumerate([first_batch, second_batch, first_batch]):
        folder = stage_raw_tables(
            tmp_path / str(batch_index), odd_folder, "weather_docs", rows
        )
        cli.main(["merge-weather", "--input", folder, "--output", str(tmp_path)])
    history_df = updates.read_weather_history(
        updates.weather_history(spark, str(tmp_path))
    )
    assert_same_rows(
        history_df, run_sql(build_statement("weather_update_merge"), odd_folder)
    )


def test_ranks_only_days_near_a_duplicate_day(spark, tmp_path, monkeypatch):
    ranked_row_counts = []
    original_latest_versions = updates.latest_versions
    monkeypatch.setattr(
        updates,
        "latest_versions",
        lambda df, *args: ranked_row_counts.append(df.count())
        or original_latest_versions(df, *args),
    )
    days = [date(1969, 1, 1) + timedelta(offset) for offset in range(2_000)]
    date_strings = list(map(str, days))
    history = updates.weather_history(spark, str(tmp_path))
    for documents in (
        [
            make_weather_document(1, date_strings),
            make_weather_document(2, [date_strings[100]]),
        ],
        [make_weather_document(3, [date_strings[900]])],
    ):
        updates.merge_weather(make_df(spark, "weather_docs", documents), history)
    expected = [
        (day, {100: 2, 900: 3}.get(offset, 1)) for offset, day in enumerate(days)
    ]
    assert (
        collect_sorted_tuples(
            updates.read_weather_history(history), "tanggal", "doc_id"
        )
        == expected
    )
    assert ranked_row_counts == [65, 0, 65]


def test_merge_keeps_one_row_per_day_with_null_timestamps_duplicates_and_empty_batches(
    spark, tmp_path
):
    jan_1, jan_2, jan_3 = (date(2020, 1, day) for day in (1, 2, 3))
    timestamped_doc = make_weather_document(
        1, [str(jan_1), str(jan_2)], rain_sum=[1.0, None]
    ) | {"fetched_at": datetime(2026, 1, 1)}
    null_timestamp_doc = make_weather_document(
        2, [str(jan_2), str(jan_3), str(jan_3)], rain_sum=[2.0, 3.0, 4.0]
    ) | {"fetched_at": None}
    null_region_doc = make_weather_document(3, [str(jan_1)]) | {
        "metadata_wilayah": None
    }
    history = updates.weather_history(spark, str(tmp_path))
    for documents in (
        [],
        [timestamped_doc, timestamped_doc],
        [null_timestamp_doc, null_region_doc],
        [],
    ):
        updates.merge_weather(make_df(spark, "weather_docs", documents), history)
    expected = [(jan_1, 1, 1.0), (jan_2, 1, None), (jan_3, 2, 4.0)]
    assert (
        collect_sorted_tuples(
            updates.read_weather_history(history), "tanggal", "doc_id", "rain_sum"
        )
        == expected
    )
    history.compact()
    assert (
        collect_sorted_tuples(
            updates.read_weather_history(history), "tanggal", "doc_id", "rain_sum"
        )
        == expected
    )


def test_saturated_key_filter_does_not_change_merge_result(
    spark, small_folder, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    expected = run_sql(build_statement("weather_update_merge"), small_folder)
    assert_same_rows(incremental.weather_update_merge(spark, small_folder), expected)


def test_report_merge_is_idempotent_per_batch_id(spark, odd_folder, tmp_path):
    batches = dict(
        zip(["monday", "tuesday"], split_raw_rows(odd_folder, "disaster_reports"))
    )
    folders = {
        batch_id: stage_raw_tables(
            tmp_path / batch_id, odd_folder, "disaster_reports", rows
        )
        for batch_id, rows in batches.items()
    }
    for batch_id in ("monday", "tuesday", "monday", "tuesday"):
        cli.main(
            [
                "merge-reports",
                "--input",
                folders[batch_id],
                "--output",
                str(tmp_path),
                "--batch-id",
                batch_id,
            ]
        )
    cli.main(["compact", "impact_totals", "--output", str(tmp_path)])
    regions_df = RawTables(spark, odd_folder)["region_master"]
    totals_df = updates.read_impact_totals(
        updates.impact_totals(spark, str(tmp_path)), regions_df
    )
    assert_same_rows(
        totals_df.drop("merge_action"),
        run_sql(build_statement("impact_yearly"), odd_folder),
    )


@pytest.mark.parametrize(
    "query", [incremental.impact_late_merge, incremental.stream_impact_yearly]
)
def test_late_arriving_region_supplies_name_for_existing_rows(spark, tmp_path, query):
    append_raw_file(
        tmp_path,
        "disaster_reports",
        [{"kode_kabupaten": 7.02, "tahun": 2020, "jenis_bencana": "BANJIR"}],
    )
    for region_code, expected_name in [("0701", None), ("0702", "KAB BARU")]:
        append_raw_file(tmp_path, "region_master", [make_region(region_code, "BARU")])
        assert collect_sorted_tuples(
            query(spark, str(tmp_path), str(tmp_path)), "kode_kemendagri", "nama_clean"
        ) == [("0702", expected_name)]


def test_interrupted_panel_update_is_applied_exactly_once(
    spark, odd_folder, tmp_path, monkeypatch
):
    initial_dir = tmp_path / "earlier"
    update_dir = tmp_path / "later"
    for name in RAW_TABLES:
        is_split = name in ("weather_docs", "disaster_reports")
        batches = (
            split_raw_rows(odd_folder, name)
            if is_split
            else [read_raw_rows(odd_folder, name)] * 2
        )
        for folder, rows in zip((initial_dir, update_dir), batches):
            append_raw_file(folder, name, rows)
    cli.main(
        [
            "update-panel",
            "--first-build",
            "--input",
            str(initial_dir),
            "--output",
            str(tmp_path),
        ]
    )
    update_args = [
        "update-panel",
        "--batch-id",
        "May/June",
        "--input",
        str(update_dir),
        "--output",
        str(tmp_path),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(CurrentPanel, "_store", Mock(side_effect=OSError("stopped")))
        cli.main(update_args)
    cli.main(update_args)

    panel = CurrentPanel(spark, str(tmp_path))
    raw = RawTables(spark, str(update_dir))
    change_log = panel.update(
        raw["region_master"], raw["weather_docs"], raw["disaster_reports"], "May/June"
    )
    before, after = (
        run_sql(build_statement("feature_panel"), str(folder))
        for folder in (initial_dir, odd_folder)
    )
    assert_same_rows(panel.read(), after)

    old_rows_by_key = {
        tuple(row[name] for name in PANEL_KEY): row for row in before.to_pylist()
    }
    expected = []
    for row in after.to_pylist():
        key = tuple(row.pop(name) for name in PANEL_KEY)
        for name, new_value in row.items():
            old_value = old_rows_by_key.get(key, {}).get(name)
            if {type(old_value), type(new_value)} & {int, float} and (
                None in (old_value, new_value) or not math.isclose(old_value, new_value)
            ):
                expected.append(
                    dict(
                        zip(
                            CHANGE_SCHEMA,
                            (
                                *key,
                                name,
                                key not in old_rows_by_key,
                                old_value,
                                new_value,
                            ),
                        )
                    )
                )
    assert_same_rows(change_log, make_arrow_table(CHANGE_SCHEMA, expected))


@pytest.mark.parametrize(
    ("table", "source"),
    [
        ("weather_monthly", "weather_docs"),
        ("impact_yearly", "disaster_reports"),
        ("flood_features", "flood_counts"),
        ("flood_records", "flood_pages"),
    ],
)
def test_stream_resumes_from_checkpoint(spark, odd_folder, tmp_path, table, source):
    first_batch, second_batch = split_raw_rows(odd_folder, source)
    input_dir = stage_raw_tables(tmp_path / "inbox", odd_folder, source, first_batch)
    cli.main(["stream", table, "--input", input_dir, "--output", str(tmp_path)])
    append_raw_file(tmp_path / "inbox", source, second_batch)
    result_df = getattr(incremental, f"stream_{table}")(spark, input_dir, str(tmp_path))
    assert_same_rows(result_df, run_sql(build_statement(f"stream_{table}"), odd_folder))


def test_stream_picks_up_landed_file_with_old_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "weather_docs"
    landing_dir.mkdir()
    for file_name, day, mtime in [
        ("new.json", "2020-01-02", 1.7e9),
        ("old.json", "2020-01-01", 1e9),
    ]:
        (landing_dir / file_name).write_text(
            json.dumps(make_weather_document(0, [day], rain_sum=[1.5]))
        )
        os.utime(landing_dir / file_name, (mtime, mtime))
        monthly_df = incremental.stream_weather_monthly(
            spark, str(tmp_path), str(tmp_path)
        )
    assert collect_sorted_tuples(monthly_df, "bulan", "rain_sum_mm") == [(1, 3.0)]


def test_stream_matches_batch_after_each_forced_refetch(spark, tmp_path):
    regions_df = make_df(
        spark,
        "region_master",
        [make_region("0701", "É-LOK"), make_region("0702", "LAIN", latitude=-1.0)],
    )
    runs = [
        (
            {-6.5: {"2019-12-31": 9.0}, -1.0: {"2019-12-31": 4.0}},
            [("0701", 12, 9.0), ("0702", 12, 4.0)],
        ),
        (
            {-6.5: {"2019-12-31": 1.0, "2020-01-01": 2.0}},
            [("0701", 1, 2.0), ("0701", 12, 1.0), ("0702", 12, 4.0)],
        ),
        ({-6.5: {}}, [("0702", 12, 4.0)]),
    ]
    for rain_by_latitude, expected in runs:
        bodies = {
            lat: json.dumps(make_weather_series([*rain], rain_sum=[*rain.values()]))
            for lat, rain in rain_by_latitude.items()
        }
        responses = [
            {
                "latitude": lat,
                "longitude": 107.0,
                "http_status": 200,
                "body": bodies[lat],
            }
            for lat in bodies
        ]
        api = RecordedWeatherApi(make_df(spark, "weather_responses", responses))
        ingest_weather(regions_df, api, f"{tmp_path}/weather_docs", force=True)
        monthly_df = incremental.stream_weather_monthly(
            spark, str(tmp_path), str(tmp_path)
        )
        assert (
            collect_sorted_tuples(monthly_df, "kode_kemendagri", "bulan", "rain_sum_mm")
            == expected
        )
        assert_same_rows(
            monthly_df,
            weather.aggregate_monthly(
                weather.explode_daily(RawTables(spark, str(tmp_path))["weather_docs"])
            ),
        )


def test_stream_deduplicates_records_redelivered_in_a_later_run(
    spark, odd_folder, tmp_path
):
    for _ in range(2):
        append_raw_file(
            tmp_path, "flood_pages", read_raw_rows(odd_folder, "flood_pages")
        )
        records_df = incremental.stream_flood_records(
            spark, str(tmp_path), str(tmp_path)
        )
    assert_same_rows(
        records_df, run_sql(build_statement("stream_flood_records"), odd_folder)
    )


def test_micro_batch_replayed_after_merge_is_not_double_counted(
    spark, odd_folder, tmp_path, monkeypatch
):
    rate_limited_raw = RawTables(spark, odd_folder, max_batch_bytes=1)
    original_merge = StoredTable.merge
    merge_results = []

    def fail_after_second_merge(*args):
        merge_results.append(original_merge(*args))
        if len(merge_results) == 2:
            raise OSError("stopped before the progress was saved")

    monkeypatch.setattr(StoredTable, "merge", fail_after_second_merge)
    with pytest.raises(Exception, match="stopped before the progress was saved"):
        keep_impact_yearly(rate_limited_raw, str(tmp_path)).awaitTermination()
    keep_impact_yearly(rate_limited_raw, str(tmp_path)).awaitTermination()
    assert len(merge_results) == 3
    assert_same_rows(
        read_impact_yearly(rate_limited_raw, str(tmp_path)),
        run_sql(build_statement("impact_yearly"), odd_folder),
    )
