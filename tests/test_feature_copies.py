"""Tests that both published copies of the feature panel are written from a single sort."""

import csv

import pytest

from regionrisk.plans.features import publish_feature_panel
from regionrisk.plans.tables import (
    CODE,
    DASHBOARD_PANEL,
    FEATURE_PANEL,
    MASTER_PANEL,
    YEAR,
)
from regionrisk.sources import table_files
from regionrisk.sources.table_files import write_table
from tests.support import make_df

KEYS = [
    ("0101", 2019),
    ("3201", 2019),
    ("3201", 2020),
    ("3201", 2020),
    ("3201", None),
    (None, 2018),
    (None, None),
]


def publish_panel(spark, folder, keys):
    master_df = make_df(
        spark,
        MASTER_PANEL.schema,
        [{CODE: code, YEAR: year} for code, year in reversed(keys)],
    )
    write_table(master_df, f"{folder}/master", "csv")
    return publish_feature_panel(spark, f"{folder}/master", str(folder))


@pytest.fixture
def several_files(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.set(conf_key, original_value)


def test_writing_copies_does_not_shuffle(spark, tmp_path, monkeypatch, capsys):
    def explain_and_write(df, path, file_format):
        df.explain()
        return write_table(df, path, file_format)

    monkeypatch.setattr(table_files, "write_table", explain_and_write)
    publish_panel(spark, tmp_path, KEYS)
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2
    assert "Exchange" not in plans


@pytest.mark.usefixtures("several_files")
@pytest.mark.parametrize("keys", [KEYS, []])
def test_copies_are_identical_and_sorted_with_null_and_duplicate_keys(
    spark, tmp_path, keys
):
    def read_records(table):
        part_files = sorted((tmp_path / table.folder).glob("*.csv"))
        assert part_files
        return [
            record
            for part_file in part_files
            for record in csv.DictReader(part_file.read_text().splitlines())
        ]

    assert publish_panel(spark, tmp_path, keys).row_count == len(keys)
    assert read_records(FEATURE_PANEL) == read_records(DASHBOARD_PANEL)
    assert [
        (row[CODE] or None, int(row[YEAR]) if row[YEAR] else None)
        for row in read_records(FEATURE_PANEL)
    ] == keys
