"""Tests for the feature panel, model input and scoring, using handwritten rows."""

import pytest
from pyspark.sql.functions import lit

from regionrisk.plans import features, scoring, tier_reports
from regionrisk.plans.tables import (
    DASHBOARD_PANEL,
    FEATURE_PANEL,
    FEATURES,
    YEARLY_TIERS,
)
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    make_df,
    collect_sorted_tuples,
)


def test_rainfall_bands_include_lower_bound(spark):
    bands = evaluate_expression(
        spark,
        features.rainfall_band,
        "double",
        [1499.9, 1500 - 1e-10, 2500.0, 4000.0, None],
    )
    assert bands == [*features.RAINFALL_LABELS, None]


def test_frequency_bands_include_upper_bound(spark):
    bands = evaluate_expression(
        spark,
        features.frequency_band,
        "double",
        [None, float("nan"), 0.0, -1.0, 3.0, 3.5, 10.0, 11.0],
    )
    assert [label[0] for label in bands] == list("DD122334")


def test_waste_annualization_depends_on_year(spark):
    amounts = evaluate_expression(
        spark,
        lambda year: features.annualize_waste(lit(2.0), year),
        "int",
        [2014, 2015, 2017, 2020],
    )
    assert amounts == [730.0, 2.0, 2.0, 730.0]


def test_feature_job_preserves_unknown_columns_and_is_idempotent(spark, tmp_path):
    (tmp_path / "master.csv").write_text(
        "catatan,kode_kemendagri,tahun,jumlah_banjir,precipitation_sum_mm,Meninggal,hilang,jumlah_sampah_tahunan\n"
        "b,0701,2018,4.0,2000,2,,10\n"
        "a,0701,2017,,0,,,\n"
    )
    first_run_dir = str(tmp_path / "once")
    second_run_dir = str(tmp_path / "twice")
    assert (
        features.publish_feature_panel(
            spark, str(tmp_path / "master.csv"), first_run_dir
        ).row_count
        == 2
    )
    features.publish_feature_panel(
        spark, f"{first_run_dir}/{FEATURE_PANEL.folder}", second_run_dir
    )

    panel_df = FEATURE_PANEL.read_as_found(spark, first_run_dir)
    assert panel_df.columns[-1] == "catatan"
    columns = [
        "kode_kemendagri",
        "korban_hilang",
        "pengungsi",
        "total_terdampak",
        "rasio_banjir_per_hujan",
    ]
    assert collect_sorted_tuples(panel_df, *columns) == [
        ("0701", None, 0, 0, None),
        ("0701", None, 0, 2, 0.002),
    ]
    assert_same_rows(DASHBOARD_PANEL.read_as_found(spark, first_run_dir), panel_df)
    assert_same_rows(FEATURE_PANEL.read_as_found(spark, second_run_dir), panel_df)


def test_model_input_filters_to_model_years_and_casts_types(spark):
    schema = {
        "kode_kemendagri": "bigint",
        "nama_clean": "string",
        "tahun": "double",
        "lat": "double",
        "lon": "double",
    }
    string_features = dict.fromkeys(FEATURES, "3") | {
        "rainy_days": "many",
        "avg_kelembaban_tanah": "NaN",
    }
    rows = [
        {"kode_kemendagri": 701, "tahun": year, **string_features}
        for year in range(2014, 2025)
    ]
    model_input_df = scoring.prepare_model_input(
        make_df(spark, schema | dict.fromkeys(FEATURES, "string"), rows)
    )
    assert collect_sorted_tuples(
        model_input_df,
        "kode_kemendagri",
        "tahun",
        "jumlah_banjir",
        "rainy_days",
        "avg_kelembaban_tanah",
    ) == [("0701", year, 3, None, None) for year in range(2015, 2024)]


def test_model_input_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match="lat, rainy_days"):
        scoring.prepare_model_input(
            make_df(spark, FEATURE_PANEL.schema, []).drop("lat", "rainy_days")
        )


def test_evapotranspiration_has_negative_weight_in_score(spark):
    high_risk_z_scores = {
        name: -1.0 if "evapotranspiration" in name else 1.0
        for name in scoring.Z_COLUMNS
    }
    df = make_df(
        spark,
        dict.fromkeys(high_risk_z_scores, "double"),
        [high_risk_z_scores, {name: -z for name, z in high_risk_z_scores.items()}],
    )
    assert [row[0] for row in df.select(scoring.score()).collect()] == [1.0, -1.0]


def test_region_summary_breaks_ties_toward_lower_tier(spark):
    def make_yearly_row(code, tier, score, flood_count, lat=-6.5):
        region_fields = {
            "kode_kemendagri": code,
            "nama_clean": "A",
            "lat": lat,
            "lon": 107.0,
        }
        return {
            **region_fields,
            "cluster_label": tier,
            "skor_kerentanan": score,
            "jumlah_banjir": flood_count,
        }

    yearly_rows = [
        make_yearly_row("0701", "Rendah", -1.0, None),
        make_yearly_row("3212", "Tinggi", 2.0, 10),
        make_yearly_row("3212", "Sedang", 1.0, 8),
        make_yearly_row("4110", "Tinggi", 3.0, 1, lat=None),
    ]
    summary = tier_reports.region_summary(
        make_df(spark, YEARLY_TIERS.schema, yearly_rows)
    ).collect()
    assert [
        (row[0], row.skor_kerentanan_rata2, row.avg_jumlah_banjir, *row[-3:])
        for row in summary
    ] == [
        ("3212", 1.5, 9.0, "Sedang", "Sedang", "#FDBB84"),
        ("0701", -1.0, None, "Rendah", "Rendah", "#FEE8C8"),
    ]
