"""End-to-end tests of the batch jobs, run through the CLI against the stored output of upstream jobs."""

import csv
import shutil
from pathlib import Path

import pytest

from regionrisk import cli
from regionrisk.operators.checks import CheckFailed
from regionrisk.plans import refresh as refresh_module
from regionrisk.plans import tables
from regionrisk.plans.bundle import publish_bundle, publish_stored_bundle
from regionrisk.plans.refresh import refresh
from regionrisk.plans.tiers import TierModel
from regionrisk.plans.validation import validate_release
from regionrisk.queries.statements import build_statement
from regionrisk.sources.raw import RawTables
from tests.support import (
    assert_same_rows,
    append_raw_file,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def published(spark, odd_folder, tmp_path_factory):
    """Run a full refresh and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("published"))
    cli.main(["refresh", "--input", odd_folder, "--output", output_dir])
    return output_dir


def read_csv_records(folder):
    records = []
    for part_file in sorted(Path(folder).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.mark.parametrize(
    ("table", "name"),
    [
        (tables.FLOOD_YEARLY, "flood_yearly"),
        (tables.WEATHER_MONTHLY, "weather_monthly"),
        (tables.IMPACT_YEARLY, "impact_yearly"),
        (tables.WASTE_YEARLY, "waste_yearly"),
        (tables.MASTER_PANEL, "master_panel"),
        (tables.FEATURE_PANEL, "feature_panel"),
    ],
)
def test_stored_tables_match_reference_sql_and_are_sorted_by_key(
    spark, odd_folder, published, table, name
):
    assert_same_rows(
        table.read(spark, published), run_sql(build_statement(name), odd_folder)
    )
    records = read_csv_records(f"{published}/{table.folder}")
    keys = [
        (record["kode_kemendagri"], int(record["tahun"]), int(record.get("bulan", 0)))
        for record in records
    ]
    assert keys == sorted(keys)


def test_rejected_rows_are_quarantined(spark, odd_folder, published):
    quarantine_df = spark.read.schema("source string, reason string").parquet(
        f"{published}/quarantine/*"
    )
    counts_df = (
        quarantine_df.groupBy("source", "reason")
        .count()
        .withColumnRenamed("count", "row_count")
    )
    assert_same_rows(
        counts_df, run_sql(build_statement("rejection_summary"), odd_folder)
    )


def test_bundle_has_unchanged_raw_tables_and_accurate_index(
    spark, odd_folder, published
):
    index = spark.read.parquet(f"{published}/bundle/INDEX").collect()
    assert len(index) == 10
    for entry in index:
        table_df = spark.read.parquet(f"{published}/bundle/{entry.table_name}")
        assert (table_df.count(), len(table_df.columns)) == (
            entry.row_count,
            entry.column_count,
        )
    raw_reports_df = RawTables(spark, odd_folder)["disaster_reports"]
    assert_same_rows(
        spark.read.parquet(f"{published}/bundle/RAW_dampak_bnpb"), raw_reports_df
    )


def test_bundle_fails_before_writing_when_input_is_missing(spark, odd_folder, tmp_path):
    with pytest.raises(FileNotFoundError, match="banjir_tahunan"):
        publish_stored_bundle(RawTables(spark, odd_folder), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_bundle_truncates_long_names_and_rejects_collisions(spark, tmp_path):
    assert publish_bundle(spark, {"x" * 40: spark.range(2)}, str(tmp_path)) == {
        "x" * 31: (2, 1)
    }
    with pytest.raises(ValueError, match="31 characters"):
        publish_bundle(
            spark, {"x" * 40: spark.range(2), "x" * 41: spark.range(2)}, str(tmp_path)
        )


def test_tier_tables_are_consistent_with_saved_model(spark, published):
    yearly_df = tables.YEARLY_TIERS.read(spark, published)
    profile = read_csv_records(f"{published}/tiers/tier_profile")
    tier_sizes = [
        (record["cluster_label"], int(record["jumlah_observasi"])) for record in profile
    ]
    assert tier_sizes == collect_sorted_tuples(
        yearly_df.groupBy("cluster_label").count()
    )
    scores = [
        float(record["skor_kerentanan_rata2"])
        for record in read_csv_records(f"{published}/tiers/region_summary")
    ]
    assert scores and scores == sorted(scores, reverse=True)
    columns = [*tables.PANEL_KEY, "skor_kerentanan", "cluster_label"]
    predictions_df = TierModel.load(spark, f"{published}/tiers/model").place(yearly_df)
    assert_same_rows(predictions_df.select(columns), yearly_df.select(columns))


def test_validation_reports_on_panel_and_raises_in_strict_mode(
    spark, odd_folder, published
):
    raw = RawTables(spark, odd_folder)
    validation = validate_release(raw, published, expected_regions=11)
    assert validation.verdicts[0].passed
    stored_results = read_csv_records(f"{published}/validation")
    assert [int(record["observed"]) for record in stored_results] == [
        result.observed for result in validation.verdicts
    ]
    assert [validation.overview.asDict()] == run_sql(
        build_statement("panel_overview"), odd_folder
    ).to_pylist()
    with pytest.raises(CheckFailed, match="unknown_codes"):
        cli.main(
            [
                "validate",
                "--input",
                odd_folder,
                "--output",
                published,
                "--expected-regions",
                "11",
                "--strict",
            ]
        )


def test_profile_tables_match_reference_sql(spark, odd_folder, published):
    cli.main(["profile", "--output", published])
    folders = list(Path(published, "profile").iterdir())
    assert len(folders) == 17
    for folder in folders:
        assert_same_rows(
            spark.read.parquet(str(folder)),
            run_sql(build_statement(folder.name), odd_folder),
        )


def test_diagnostics_use_stored_cluster_labels(spark, published, tmp_path):
    relabelled_df = tables.YEARLY_TIERS.read(spark, published).replace(
        "Tinggi", "Sedang", "cluster_label"
    )
    tables.YEARLY_TIERS.write(relabelled_df, str(tmp_path))
    cli.main(["diagnose", "--output", str(tmp_path)])
    diagnostics = {
        folder.name: spark.read.parquet(str(folder))
        for folder in (tmp_path / "diagnostics").iterdir()
    }
    assert {name: df.count() for name, df in diagnostics.items()} == {
        "k_sweep": 8,
        "pca_variance": 22,
        "tier_z_profile": 33,
        "tier_box_stats": 6,
        "scatter": relabelled_df.count(),
    }


def test_restart_skips_completed_stages_and_reruns_partially_written_stage(
    spark, odd_folder, published, tmp_path, monkeypatch
):
    raw = RawTables(spark, odd_folder)
    output = str(shutil.copytree(published, tmp_path / "output"))
    baseline_stages = refresh(raw, output)
    assert [stage.finished_in_run for stage in baseline_stages] == [1] * 5

    def fail_after_partial_write(spark, master_path, output_dir):
        # Simulate a partial write by leaving a truncated part file.
        Path(output_dir, tables.FEATURE_PANEL.folder, "part-cut.csv").write_text(
            "kode_kemen"
        )
        raise OSError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(refresh_module, "publish_feature_panel", fail_after_partial_write)
        refresh(raw, output, start_over=True)
    with pytest.raises(CheckFailed):
        refresh(raw, output, strict=True)
    resumed_stages = refresh(raw, output)

    assert [stage.finished_in_run for stage in resumed_stages] == [3, 4, 4, 5, 5]
    assert [stage.row_count for stage in resumed_stages] == [
        stage.row_count for stage in baseline_stages
    ]
    assert_same_rows(
        tables.YEARLY_TIERS.read(spark, output),
        tables.YEARLY_TIERS.read(spark, published),
    )


def test_restart_does_not_reuse_stages_with_failed_checks_or_different_input(
    spark, odd_folder, published, tmp_path
):
    output = str(shutil.copytree(published, tmp_path / "output"))
    with pytest.raises(CheckFailed):
        refresh(RawTables(spark, odd_folder), output, strict=True)
    with pytest.raises(FileNotFoundError, match="flood_counts"):
        refresh(RawTables(spark, str(tmp_path / "elsewhere")), output)


def test_new_raw_data_invalidates_completed_refresh(spark, odd_folder, tmp_path):
    raw_dir = shutil.copytree(odd_folder, tmp_path / "raw")
    output = str(tmp_path / "output")

    def run_clean_layer():
        return refresh(
            RawTables(spark, str(raw_dir)), output, stop_after="clean_layer"
        )[0].finished_in_run

    assert [run_clean_layer(), run_clean_layer()] == [1, 1]
    append_raw_file(
        raw_dir,
        "flood_counts",
        [{"kode_kabupaten_kota": "701", "tahun": 2030, "jumlah_banjir": 9}],
    )
    assert run_clean_layer() == 3
    assert collect_sorted_tuples(
        tables.FLOOD_YEARLY.read(spark, output).filter("tahun = 2030"), "jumlah_banjir"
    ) == [(9,)]


def test_query_command_writes_result_of_named_query(spark, odd_folder, tmp_path):
    cli.main(
        ["query", "top_flood_regions", "--input", odd_folder, "--output", str(tmp_path)]
    )
    result_df = spark.read.parquet(f"{tmp_path}/top_flood_regions")
    assert_same_rows(
        result_df, run_sql(build_statement("top_flood_regions"), odd_folder)
    )


def test_clean_layer_reads_fetched_and_imported_sources(spark, odd_folder, tmp_path):
    raw_dir = tmp_path / "raw"
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "a.csv").write_text(
        "Tahun,Kode Kabupaten,Jenis Bencana,Jembatan Rusak\n2025,7.01,Banjir,3\n"
    )
    for name in ("region_master.parquet", "waste_amounts.parquet"):
        shutil.copytree(f"{odd_folder}/{name}", raw_dir / name)
    cli.main(["fetch-floods", "--replay", odd_folder, "--output", str(raw_dir)])
    cli.main(
        ["fetch-weather", "--replay", "--input", odd_folder, "--output", str(raw_dir)]
    )
    cli.main(["import-reports", "--input", str(exports_dir), "--output", str(raw_dir)])
    cli.main(["clean", "--input", str(raw_dir), "--output", str(tmp_path)])

    panel_df = tables.MASTER_PANEL.read(spark, str(tmp_path)).filter(
        "kode_kemendagri = '0701'"
    )
    assert set(
        collect_sorted_tuples(
            panel_df.filter("tahun = 2025"), "rain_sum_mm", "jembatan_rusak"
        )
    ) == {(1.0, 3)}
    assert set(
        collect_sorted_tuples(panel_df.filter("tahun = 2020"), "jumlah_banjir")
    ) == {(492,)}
