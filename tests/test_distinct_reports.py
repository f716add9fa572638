"""Tests that report deduplication handles edge-case values and compares full rows only for candidate duplicates."""

import math

import pytest

from regionrisk.operators import joins
from regionrisk.plans import audit
from tests.support import assert_same_rows, make_df, collect_sorted_tuples

# Synthetic test data. Hashing skips nulls, so the two distinct reports with ID 4 produce a hash collision.
EDGE_CASE_REPORTS = [
    *[{}] * 3,
    *[{"report_id": 1, "tahun": 2020, "jumlah_kejadian": math.nan}] * 2,
    *(
        {"report_id": 2, "tahun": 2020, "keterangan": text}
        for text in (None, "", "a", "A", "a ")
    ),
    *({"report_id": 3, "tahun": 2021, "jumlah_kejadian": zero} for zero in (0.0, -0.0)),
    *({"report_id": 4, "tahun": 2021, column: 7} for column in ("meninggal", "hilang")),
    {"report_id": 5, "tahun": 2022, "jumlah_kejadian": -0.0},
]


def test_compares_only_candidate_duplicates(spark, tmp_path, monkeypatch):
    # All reports share one ID, so only their other columns distinguish them.
    rows = [
        {"report_id": 1, "tahun": 2020, "meninggal": deaths}
        for deaths in (*range(1_000), 7, 7, 8)
    ]
    reports_df = make_df(spark, "disaster_reports", rows)
    compared_row_counts = []
    original_distinct = type(reports_df).distinct
    monkeypatch.setattr(
        type(reports_df),
        "distinct",
        lambda df: compared_row_counts.append(df.count()) or original_distinct(df),
    )
    assert collect_sorted_tuples(
        audit.publish_deduplicated_reports(reports_df, f"{tmp_path}/kept")
    ) == [(2020, 1_003, 1_000, 3)]
    assert compared_row_counts == [5]


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_deduplication_matches_distinct_on_edge_cases(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    reports_df = make_df(spark, "disaster_reports", EDGE_CASE_REPORTS)
    counts_df = audit.publish_deduplicated_reports(reports_df, f"{tmp_path}/kept")
    assert collect_sorted_tuples(counts_df) == [
        (None, 3, 1, 2),
        (2020, 7, 6, 1),
        (2021, 4, 3, 1),
        (2022, 1, 1, 0),
    ]
    deduplicated_df = spark.read.parquet(f"{tmp_path}/kept")
    assert_same_rows(deduplicated_df, reports_df.distinct())
    assert deduplicated_df.filter("string(jumlah_kejadian) = '-0.0'").isEmpty()


def test_empty_input_produces_empty_table_and_no_yearly_counts(spark, tmp_path):
    reports_df = make_df(spark, "disaster_reports", [])
    assert audit.publish_deduplicated_reports(reports_df, f"{tmp_path}/kept").isEmpty()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/kept"), reports_df)
