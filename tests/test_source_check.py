"""The source column check only scans records when the record count is selected."""

import pytest

from regionrisk.plans.source_check import check_raw_tables
from regionrisk.sources.raw import RawTables
from tests.support import append_raw_file, collect_sorted_tuples


def test_dropping_record_count_skips_file_scan(spark, tmp_path, capsys):
    append_raw_file(tmp_path, "flood_counts", [{"id": 1}])
    results_df = check_raw_tables(RawTables(spark, str(tmp_path)), ["flood_counts"])
    results_df.explain()
    assert "FileScan parquet" in capsys.readouterr().out
    results_df.drop("record_count").explain()
    assert "FileScan parquet" not in capsys.readouterr().out


@pytest.mark.parametrize("rows", [[], [{"id": 1}, {"id": 1}, {}]])
def test_record_count_per_source_includes_nulls_and_duplicates(spark, tmp_path, rows):
    append_raw_file(tmp_path, "flood_counts", rows)
    append_raw_file(tmp_path, "waste_amounts", [{"id": 1}])
    results_df = check_raw_tables(
        RawTables(spark, str(tmp_path)), ["flood_counts", "waste_amounts"]
    )
    expected = [("flood_counts", len(rows), True), ("waste_amounts", 1, True)]
    assert (
        collect_sorted_tuples(results_df, "source_table", "record_count", "passed")
        == expected
    )
