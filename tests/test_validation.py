"""Release validation scans each stored table once and handles null keys, duplicates and empty tables."""

from regionrisk.operators import checks
from regionrisk.plans import tables
from regionrisk.plans.tables import CODE, MONTH, RAINFALL, YEAR
from regionrisk.plans.validation import validate_release
from regionrisk.sources.raw import RawTables
from tests.support import append_raw_file, make_df


def run_validation(spark, folder, panel_rows=(), monthly_rows=(), without=()):
    append_raw_file(folder, "region_master", [{CODE: "3201"}])
    rows_by_table = {
        tables.FLOOD_YEARLY: [],
        tables.WASTE_YEARLY: [],
        tables.WEATHER_MONTHLY: monthly_rows,
    }
    for table, rows in {**rows_by_table, tables.FEATURE_PANEL: panel_rows}.items():
        table.write(make_df(spark, table.schema, rows).drop(*without), str(folder))
    return validate_release(RawTables(spark, str(folder)), str(folder))


def test_checks_do_not_rescan_panel_or_weather_tables(
    spark, tmp_path, monkeypatch, capsys
):
    original_report = checks.report

    def report_with_explain(checks_by_name):
        original_report(checks_by_name).explain()
        return original_report(checks_by_name)

    monkeypatch.setattr(checks, "report", report_with_explain)
    run_validation(spark, tmp_path, [{CODE: "3201"}], [{CODE: "3201"}])
    # The flood and waste tables have one check each, so they are scanned directly from their files.
    assert capsys.readouterr().out.count("FileScan csv") == 2


def test_all_checks_account_for_null_and_duplicate_keys(spark, tmp_path):
    valid_row = {CODE: "3201", YEAR: 2020, "lat": 1.0, "lon": 2.0, RAINFALL: 3.0}
    panel_rows = [
        valid_row,
        valid_row,
        {CODE: "9999", YEAR: 2030, RAINFALL: 3.0},
        {},
        {},
    ]
    monthly_rows = [
        {CODE: "3201", YEAR: 2020, MONTH: month} for month in (1, 1, 1, 2)
    ] + [{CODE: "9999", YEAR: 2030}, {}, {}]
    validation = run_validation(spark, tmp_path, panel_rows, monthly_rows)
    assert [result.observed for result in validation.verdicts] == [
        1,
        1,
        2,
        0,
        0,
        3,
        1,
        3,
        0,
        2,
    ]
    assert tuple(validation.overview) == (
        5,
        len(tables.FEATURE_PANEL.schema),
        2,
        2020,
        2030,
    )


def test_reports_empty_panel_with_missing_column(spark, tmp_path):
    validation = run_validation(spark, tmp_path, without=["is_sampah_missing"])
    assert [result.observed for result in validation.verdicts] == [
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        0,
    ]
    assert tuple(validation.overview) == (
        0,
        len(tables.FEATURE_PANEL.schema) - 1,
        0,
        None,
        None,
    )
