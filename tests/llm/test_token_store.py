"""Tests for round-tripping token IDs through the token store and for its Parquet layout."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from regionrisk.llm import queries
from regionrisk.llm.token_store import StoreLayout, read_tokens, write_tokens
from tests.llm.corpora import make_documents_df, sort_rows, edge_case_rows, make_prose


def test_shared_documents_round_trip(spark, medium_folder, shared_rows, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(shared_rows):
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.stored_token_ids(spark, medium_folder).collect()) == expected


def test_stores_all_edge_case_rows_in_id_order(
    spark, tmp_path, tokenizer_path, plain_ids
):
    write_tokens(
        make_documents_df(spark, edge_case_rows()),
        str(tmp_path),
        tokenizer_path,
        0,
        shards=4,
    )
    stored = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in edge_case_rows()]
    assert sort_rows((row.doc_id, row.token_ids) for row in stored) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored] == [
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        9,
        2**62,
        None,
        None,
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(len(row.token_ids) for row in stored[:-1])]
    ).tolist()


@pytest.mark.parametrize(
    ("encoding", "expected"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, tokenizer_path, plain_ids, encoding, expected
):
    rows = [(doc_id, make_prose(doc_id, 100)) for doc_id in range(600)]
    layout = StoreLayout(encoding, 64 << 10, 4 << 10, page_rows=16)
    write_tokens(
        make_documents_df(spark, rows),
        str(tmp_path),
        tokenizer_path,
        0,
        layout,
        shards=1,
    )
    (file,) = (tmp_path / "tokens").glob("*.parquet")
    metadata = pq.read_metadata(file)
    assert metadata.num_row_groups > 2
    chunks = map(metadata.row_group(0).column, range(metadata.num_columns))
    columns = {column.path_in_schema: column for column in chunks}
    assert expected in columns["token_ids.list.element"].encodings
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert all(
        column.has_column_index and column.has_offset_index
        for column in columns.values()
    )

    filtered_df = read_tokens(spark, str(tmp_path)).filter("doc_id = 321")
    assert filtered_df.first().token_ids == [*plain_ids(make_prose(321, 100)), 0]
    plan = (
        filtered_df.select("start", "n_tokens")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,321)" in plan and "token_ids" not in plan


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path, tokenizer_path):
    write_tokens(make_documents_df(spark, []), str(tmp_path), tokenizer_path, 0)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            make_documents_df(spark, [(1, "a")]), str(tmp_path), tokenizer_path, 0
        )
