"""Tests against hand-computed results for small synthetic datasets."""

import math
from datetime import date, datetime

import pytest

from regionrisk.operators import nullity
from regionrisk.plans import daily_history, losses, profile, scoring, weather
from regionrisk.plans.tables import FEATURES, MODEL_INPUT_SCHEMA
from regionrisk.queries import cleaning, incremental, modelling, profiling, quality
from regionrisk.runtime import create_small_dataframe
from regionrisk.sources.schemas import DAILY_MEASURES, HOUSE_DAMAGE
from tests.odd_tables import NAN, make_weather_document, make_region
from tests.support import append_raw_file, make_df, collect_sorted_tuples

EARLY = datetime(2023, 1, 1)
LATE = datetime(2026, 4, 1)


def report(code, year, day=None, kind="BANJIR", **values):
    return {
        "report_id": 1,
        "kode_kabupaten": code,
        "tahun": year,
        "tanggal": day,
        "jenis_bencana": kind,
        **values,
    }


def make_export_row(code, year, **values):
    return {"id": 1, "kode_kabupaten_kota": code, "tahun": year, **values}


def make_rain_document(doc_id, rainfall_by_day, fetched_at):
    measures = dict.fromkeys(DAILY_MEASURES, [1.0] * len(rainfall_by_day)) | {
        "precipitation_sum": [*rainfall_by_day.values()]
    }
    return make_weather_document(
        doc_id,
        [*rainfall_by_day],
        {"2020-01-01T00:00": 0.5},
        fetched_at=fetched_at,
        **measures
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {
        "region_master": [
            make_region("0701", "HULU"),
            make_region("0771", "HULU", "KOTA"),
            make_region("4110", "DUA"),
            make_region("4111", "DUA"),
        ],
        "flood_counts": [
            make_export_row("701", 2020, jumlah_banjir=3),
            make_export_row("0701", 2020, jumlah_banjir=9),
            make_export_row("999", 2021, jumlah_banjir=0),
            make_export_row("junk", 2020),
            make_export_row("701", None),
        ],
        "waste_amounts": [
            make_export_row("701", 2020, jumlah_sampah=1.0, satuan="TON"),
            make_export_row("771", 2020, jumlah_sampah=1.0, satuan="TON"),
            make_export_row("771", 2020),
        ],
        "risk_index": [
            make_export_row(None, 2020),
            *[
                make_export_row("701", 2020, indeks_risiko_bencana=index)
                for index in (80.0, 100.0, NAN)
            ],
            make_export_row("701", 1999, indeks_risiko_bencana=5.0),
        ],
        "hazard_exposure": [
            {"category": "Hulu", "luas_bahaya_ha": 10, "fisik_rp_miliar": NAN},
            {"category": " HULU", "luas_bahaya_ha": 20, "fisik_rp_miliar": 2.5},
            {"category": "Kota Hulu", "luas_bahaya_ha": 7},
            *[{"category": "Dua", "luas_bahaya_ha": 99}] * 2,
            {"category": None},
        ],
        "disaster_reports": [
            *[report(7.01, 2020, date(2020, 1, 2), meninggal=1, reported_at=EARLY)] * 2,
            report(7.01, 2020, date(2020, 3, 3), meninggal=4, reported_at=LATE),
            report(7.71, 2019, hilang=2),
            report(7.71, 2011, luka_sakit=5, reported_at=LATE),
            report(7.01, 2020, date(2020, 1, 1), "LONGSOR", meninggal=100),
            report(NAN, None),
        ],
        "disaster_files": [
            {
                "file_id": 1,
                "csv_text": '\ufeff\nTahun,No. Urut,,Hilang, Meninggal\n2020,"1\n2",,0,0\n\n2021\n',
            },
            {"file_id": 2, "csv_text": "\r\n"},
        ],
        "weather_docs": [
            make_rain_document(1, {"2020-01-01": 0.0, "2020-01-02": 10.0}, EARLY),
            make_rain_document(2, {"2020-01-02": 50.0, "2020-02-01": None}, LATE),
            make_weather_document(3, None),
        ],
    }
    folder = tmp_path_factory.mktemp("by_hand")
    for name, rows in tables.items():
        append_raw_file(folder, name, rows)
    return str(folder)


def test_trends_use_five_row_window_and_skip_years_without_reports(spark):
    losses_by_year = {2010: 60, 2011: 0, 2015: 3, 2016: 1, 2017: 6, 2020: 5}
    loss_columns = ["luka_sakit", "meninggal", "hilang", *HOUSE_DAMAGE]
    rows = [
        report(7.01, year, **dict.fromkeys(loss_columns, count))
        for year, count in losses_by_year.items()
    ]
    reports_df = make_df(spark, "disaster_reports", rows)
    casualties = collect_sorted_tuples(losses.compute_casualty_trend(reports_df))
    damage = collect_sorted_tuples(losses.compute_damage_trend(reports_df))
    assert [row[4] for row in casualties] == [60, 30, 21, 16, 14, 3]
    assert casualties[-1] == (2020, 5, 10, 0, 3.0, 6.0, 0.0)
    assert damage[-1] == (2020, 300, 150, 75, 5, 530, 318.0)


def test_matches_hazard_names_to_regions(spark, folder):
    assert collect_sorted_tuples(quality.hazard_name_match(spark, folder)) == [
        (None, 1, 0, None),
        (" HULU", 1, 1, "0701"),
        ("Dua", 2, 2, None),
        ("Hulu", 1, 1, "0701"),
        ("Kota Hulu", 1, 1, "0771"),
    ]


def test_exposure_is_averaged_per_region(spark, folder):
    panel_df = modelling.hazard_exposure_panel(spark, folder)
    assert collect_sorted_tuples(
        panel_df, "kode_kemendagri", "tahun", "luas_bahaya_ha", "fisik_rp_miliar"
    ) == [
        ("0701", 2020, 15.0, 2.5),
        ("0771", 2019, 7.0, None),
        ("0771", 2020, 7.0, None),
        ("0999", 2021, None, None),
    ]


def test_risk_index_panel_averages_duplicate_keys_and_keeps_unmatched_rows(
    spark, folder
):
    panel_df = cleaning.risk_index_panel(spark, folder).where(
        "kode_kemendagri != '0771'"
    )
    expected = [(1999, None, 5.0), (2020, 12, 90.0), (2021, 0, None)]
    assert (
        collect_sorted_tuples(
            panel_df, "tahun", "jumlah_banjir", "indeks_risiko_bencana"
        )
        == expected
    )


def test_region_code_audit(spark, folder):
    assert collect_sorted_tuples(quality.region_code_audit(spark, folder)) == [
        ("disaster_reports", None, 1, 0, False),
        ("disaster_reports", "0701", 4, 1, True),
        ("disaster_reports", "0771", 2, 1, True),
        ("flood_counts", None, 1, 1, False),
        ("flood_counts", "0701", 3, 2, True),
        ("flood_counts", "0999", 1, 1, False),
        ("risk_index", None, 1, 0, False),
        ("risk_index", "0701", 4, 1, True),
        ("waste_amounts", "0701", 1, 1, True),
        ("waste_amounts", "0771", 2, 1, True),
    ]


def test_source_and_weather_coverage(spark, folder):
    assert collect_sorted_tuples(quality.source_coverage(spark, folder)) == [
        (2011, 0, 0, 1, 0, 1, 0),
        (2019, 0, 0, 1, 0, 1, 0),
        (2020, 1, 1, 1, 2, 2, 1),
        (2021, 1, 0, 0, 0, 1, 0),
    ]
    assert collect_sorted_tuples(quality.weather_coverage(spark, folder))[:2] == [
        ("0701", "KAB HULU", 2, 142, 2020, 2020, True),
        ("0771", "KOTA HULU", 0, 144, None, None, False),
    ]


def test_counts_duplicate_and_rejected_rows(spark, folder):
    expected = [(None, 1, 1, 0), (2011, 1, 1, 0), (2019, 1, 1, 0), (2020, 4, 3, 1)]
    assert collect_sorted_tuples(quality.distinct_reports(spark, folder)) == expected
    assert collect_sorted_tuples(quality.rejection_summary(spark, folder)) == [
        ("disaster_reports", "unusable region code", 1),
        ("flood_counts", "missing year", 1),
        ("flood_counts", "unusable region code", 1),
        ("waste_amounts", "missing unit", 1),
        ("weather_docs", "missing daily times", 1),
    ]


def test_zero_imputation_changes_scores(spark):
    # Event counts are 0, 2, 2, 2 with median imputation and 0, 0, 2, 2 with zero imputation. Other features are constant.
    rows = [
        {"tahun": year, **dict.fromkeys(FEATURES, 1), "jumlah_kejadian_bnpb": events}
        for year, events in enumerate([0, None, 2, 2])
    ]
    result = (
        scoring.compute_zero_fill_sensitivity(make_df(spark, MODEL_INPUT_SCHEMA, rows))
        .orderBy("tahun")
        .toPandas()
    )
    assert list(result.impact_missing) == [False, True, False, False]
    assert list(result.skor_median_fill * 11 * math.sqrt(3)) == pytest.approx(
        [-3, 1, 1, 1]
    )
    assert list(result.skor_zero_fill * 11) == pytest.approx([-1, -1, 1, 1])


def test_kernel_density_of_two_positive_flood_counts(spark):
    curve = collect_sorted_tuples(
        profile.estimate_flood_density(
            create_small_dataframe(
                spark, [[0], [None], [1], [3]], "jumlah_banjir bigint"
            )
        )
    )
    # The bandwidth is h = sqrt(2) * 2 ** -0.2; the density at each endpoint is (1 + exp(-2 / h ** 2)) / (2 * h * sqrt(2 pi)).
    assert len(curve) == 200
    assert curve[0] == pytest.approx((0, 1, 1.231144, 0.205324, 0.027377), abs=1e-6)
    assert curve[-1] == pytest.approx((199, 3, *curve[0][2:]))


def test_profiles_nulls_by_column_year_and_pattern(spark):
    rows = [
        (2020, None, None, 0),
        (2020, 0, None, 0),
        (2021, 1, "", 0),
        (2021, 1, None, 0),
    ]
    panel_df = create_small_dataframe(
        spark, rows, "tahun int, b int, a string, whole int"
    )
    assert nullity.null_counts(panel_df).collect() == [("a", 3), ("b", 1)]
    expected_by_year = [
        ("a", 2020, 100),
        ("a", 2021, 50),
        ("b", 2020, 50),
        ("b", 2021, 0),
    ]
    assert (
        collect_sorted_tuples(nullity.missing_by_period(panel_df, "tahun"))
        == expected_by_year
    )
    assert collect_sorted_tuples(nullity.nullity_patterns(panel_df)) == [
        ("", 0, 1),
        ("a", 1, 2),
        ("a,b", 2, 1),
    ]


def test_merges_weather_updates_and_late_arriving_reports(spark, folder):
    assert collect_sorted_tuples(
        incremental.weather_update_merge(spark, folder),
        "tanggal",
        "doc_id",
        "precipitation_sum",
    ) == [
        (date(2020, 1, 1), 1, 0.0),
        (date(2020, 1, 2), 2, 50.0),
        (date(2020, 2, 1), 2, None),
    ]
    assert collect_sorted_tuples(
        incremental.impact_late_merge(spark, folder),
        "tahun",
        "nama_clean",
        "meninggal",
        "merge_action",
    ) == [
        (2011, "KOTA HULU", 0, "inserted"),
        (2019, "KOTA HULU", 0, "unchanged"),
        (2020, "KAB HULU", 6, "updated"),
    ]


def test_change_log_records_updates_and_inserts(spark, folder):
    change_log_df = incremental.panel_change_log(spark, folder)
    assert collect_sorted_tuples(
        change_log_df.where("NOT is_new_row"), "column_name", "old_value", "new_value"
    ) == [
        ("korban_meninggal", 2, 6),
        ("max_hujan_harian_mm", 10, 50),
        ("precipitation_hours_total", 2, 4),
        ("rain_intensity_mm_per_hour_avg", 5, 20),
        ("rain_sum_mm", 2, 4),
        ("rainy_days", 1, 2),
        ("rasio_banjir_per_hujan", 1.2, 0.2),
        ("total_hari_hujan_ekstrem", 0, 1),
        ("total_hujan_tahunan_mm", 10, 60),
        ("total_terdampak", 2, 6),
    ]
    assert collect_sorted_tuples(
        change_log_df.where("is_new_row AND new_value != 0"),
        "tahun",
        "column_name",
        "old_value",
        "new_value",
    ) == [
        (2011, "korban_luka", None, 5),
        (2011, "lat", None, -6.5),
        (2011, "lon", None, 107),
        (2011, "total_terdampak", None, 5),
    ]


def test_floods_join_to_latest_daily_weather_record(spark, folder):
    assert collect_sorted_tuples(profiling.flood_days_by_rain(spark, folder)) == [
        ("0701", "dry", 1, 0, 0.0, 0, 0),
        ("0701", "heavy", 1, 1, 1.0, 2, 2),
        ("0701", "unknown", 1, 0, 0.0, 0, 0),
    ]


def test_backfill_plan_covers_missing_weather_date_ranges(spark):
    rainfall_by_day = {
        "2019-12-01": 1.0,
        "2020-01-01": 0.0,
        "2020-01-02": 1.0,
        "2020-02-01": None,
        "2020-03-10": 1.0,
    }
    daily_df = weather.explode_daily(
        make_df(
            spark,
            "weather_docs",
            [
                make_rain_document(1, rainfall_by_day, None),
                make_rain_document(2, rainfall_by_day, None),
            ],
        )
    )
    regions_df = make_df(
        spark,
        "region_master",
        [make_region("0701", "HULU"), make_region("0702", "HILIR", latitude=NAN)],
    )
    assert collect_sorted_tuples(
        daily_history.build_backfill_plan(
            regions_df, daily_df, date(2019, 12, 30), date(2020, 3, 10)
        )
    ) == [
        ("0701", date(2019, 12, 30), date(2019, 12, 31), 2, -6.5, 107.0),
        ("0701", date(2020, 1, 3), date(2020, 3, 9), 67, -6.5, 107.0),
        ("0702", date(2019, 12, 30), date(2020, 3, 10), 72, None, 107.0),
    ]


def test_source_column_check_reports_missing_and_unused_columns(spark, folder):
    first_file, empty_file, reports, floods, waste = collect_sorted_tuples(
        quality.source_column_check(spark, folder)
    )
    missing_columns = [
        "Jenis Bencana",
        "Jumlah Kejadian",
        "Kode Kabupaten",
        "Luka / Sakit",
        "Meninggal",
        "Rumah Terendam",
    ]
    missing_columns.append("menderita_mengungsi")
    assert first_file == (
        "disaster_files",
        1,
        missing_columns,
        [" Meninggal", "No. Urut"],
        2,
        False,
    )
    assert empty_file == (
        "disaster_files",
        2,
        sorted([*missing_columns, "Tahun", "Hilang"]),
        [],
        0,
        False,
    )
    unused_columns = ["kabupaten", "keterangan", "report_id", "reported_at", "tanggal"]
    assert reports == ("disaster_reports", None, [], unused_columns, 7, True)
    unused_columns = ["id", "kode_provinsi", "nama_kabupaten_kota", "nama_provinsi"]
    assert waste == ("waste_amounts", None, [], unused_columns, 3, True)
    assert floods == ("flood_counts", None, [], [*unused_columns, "satuan"], 5, True)
