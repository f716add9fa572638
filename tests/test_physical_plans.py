"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest

from regionrisk.operators.ranking import latest_versions
from regionrisk.plans import updates
from regionrisk.plans.flood_ingest import (
    parse_successful_responses,
    extract_distinct_records,
)
from regionrisk.queries import (
    cleaning,
    incremental,
    ingest,
    modelling,
    profiling,
    quality,
)
from regionrisk.runtime import new_scratch_path, get_shared_folder
from regionrisk.sources.raw import RawTables


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast disabled to mimic large inputs."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield explain
    for key in conf_overrides:
        spark.conf.unset(key)


def test_daily_rows_are_partially_aggregated_before_shuffle(
    spark, small_folder, plan_of
):
    plan = plan_of(cleaning.weather_monthly(spark, small_folder))
    between_explode_and_partial_sum = plan[
        plan.index("partial_sum") : plan.rindex("Generate")
    ]
    assert "Exchange" not in between_explode_and_partial_sum
    assert not re.search("Join|Python", plan) and plan.count("FileScan") == 1


def test_soil_moisture_is_pruned_when_unused(spark, small_folder, plan_of):
    assert "sort_array" in plan_of(cleaning.weather_yearly(spark, small_folder))
    assert "sort_array" not in plan_of(quality.weather_coverage(spark, small_folder))
    assert "sort_array" not in plan_of(profiling.yearly_trend(spark, small_folder))


def test_panel_plan_has_no_forced_broadcast_or_single_partition_exchange(
    spark, small_folder, plan_of
):
    plan = plan_of(profiling.nullity_patterns(spark, small_folder))
    assert not re.search("Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan)


def test_model_input_pushes_down_year_filter_and_prunes_columns(
    spark, small_folder, plan_of
):
    scans = [
        line
        for line in plan_of(modelling.model_input(spark, small_folder)).splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 5
    assert sum("GreaterThanOrEqual(tahun,2015)" in scan for scan in scans) == 3
    assert not any("keterangan" in scan or "jembatan_rusak" in scan for scan in scans)


def test_old_versions_are_dropped_before_shuffle(spark, plan_of):
    plan = plan_of(
        latest_versions(
            spark.range(99).selectExpr("id", "id % 3 AS key"), ["key"], ["id"]
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_weather_merge_avoids_shuffle_join_on_stored_history(
    spark, small_folder, plan_of
):
    plan = plan_of(incremental.weather_update_merge(spark, small_folder))
    assert not re.search("SortMergeJoin|ShuffledHashJoin|NestedLoop", plan)


def test_stored_history_is_scanned_once_to_find_updated_days(
    spark, small_folder, tmp_path, plan_of, monkeypatch
):
    incremental.weather_update_merge(spark, small_folder, str(tmp_path))
    plans = []
    original_materialize = updates.materialize_columns
    monkeypatch.setattr(
        updates,
        "materialize_columns",
        lambda df: plans.append(plan_of(df)) or original_materialize(df),
    )
    history = updates.weather_history(spark, str(tmp_path))
    plans.append(plan_of(updates.read_weather_history(history)))
    # One scan finds the days affected by the update; the other passes the remaining days through.
    assert "".join(plans).count(history.current_folders()[0]) == 2


def test_each_response_is_parsed_once(spark, small_folder, plan_of):
    records_df = extract_distinct_records(
        parse_successful_responses(RawTables(spark, small_folder)["flood_pages"])
    )
    assert plan_of(records_df).count("parseJson") == 1
    assert "parseJson" not in plan_of(ingest.envelope_records(spark, small_folder))


def test_duplicate_key_check_does_not_rescan_raw_fact_tables(
    spark, small_folder, plan_of
):
    assert not re.search(
        "weather_docs|disaster_reports",
        plan_of(quality.duplicate_keys(spark, small_folder)),
    )


def test_csv_exports_are_parsed_without_shuffle_or_python_udfs(
    spark, small_folder, plan_of
):
    assert not re.search(
        "Exchange|Python", plan_of(ingest.impact_csv_scan(spark, small_folder))
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
