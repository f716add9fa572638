"""Tests that shards are equally sized and co-locate documents that share terms."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from regionrisk.llm.frames import as_valid_text
from regionrisk.llm.lexical_shards import (
    MIN_DOCUMENT_BYTES,
    MAX_RANGES,
    term_sketches,
    assign_shards,
)
from tests.llm.corpora import make_documents_df, sort_rows, edge_case_rows, make_prose


def collect_sharded_rows(
    spark, rows, documents_per_shard, partitions=3, max_ranges=MAX_RANGES
):
    texts_df = make_documents_df(spark, rows, partitions).select(
        "doc_id", as_valid_text("text").alias("text")
    )
    return assign_shards(
        texts_df, documents_per_shard * MIN_DOCUMENT_BYTES, max_ranges
    ).collect()


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sketch_depends_only_on_term_set():
    sketches = term_sketches(
        pa.array(["", "Rain, rain and flood.", " \n", "flood AND rain", "dry season"])
    ).tolist()
    assert sketches[0] == sketches[2] == 0 and sketches[1] == sketches[3] != sketches[4]
    assert term_sketches(pa.array(["dry season"])).tolist() == sketches[4:]
    assert term_sketches(pa.array([""])).tolist() == [0]


def test_related_documents_are_colocated_with_many_shards(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.sample(make_prose(doc_id % 500, 50).split(), 40)))
        for doc_id in range(1_000)
    ]
    shard_by_doc_id = {
        row.doc_id: row.shard for row in collect_sharded_rows(spark, rows, 20)
    }
    assert len(set(shard_by_doc_id.values())) == 50
    # Each topic's two documents have a similarity of 2/3. Random sharding would co-locate 10 of the 500 pairs.
    assert (
        sum(
            shard_by_doc_id[doc_id] == shard_by_doc_id[doc_id + 500]
            for doc_id in range(500)
        )
        > 280
    )


def test_large_duplicate_group_does_not_skew_shards(spark, many_partitions):
    rows = [
        (doc_id, make_prose(doc_id if doc_id % 3 else 0, 10)) for doc_id in range(600)
    ]
    assert Counter(
        row.shard for row in collect_sharded_rows(spark, rows, 25)
    ) == dict.fromkeys(range(24), 25)


def test_shard_assignment_is_independent_of_max_ranges(spark, many_partitions):
    rows = [
        (doc_id, make_prose(doc_id % 70, 10 * (doc_id % 40))) for doc_id in range(300)
    ] + [(7, "again")] * 30
    baseline = collect_sharded_rows(spark, rows, 8)
    capped = collect_sharded_rows(spark, rows, 8, max_ranges=4)
    assert (
        len({row.range_start for row in baseline}) > 40
        and len({row.range_start for row in capped}) == 4
    )
    assert Counter((row.doc_id, row.shard) for row in capped) == Counter(
        (row.doc_id, row.shard) for row in baseline
    )
    assert len({row.shard for row in capped if row.text == "again"}) == 1


def test_edge_case_rows_get_one_shard_regardless_of_partitioning(
    spark, many_partitions
):
    actual = collect_sharded_rows(spark, edge_case_rows(), 2)
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (doc_id, text or "") for doc_id, text in edge_case_rows()
    )
    assert sort_rows(actual) == sort_rows(
        collect_sharded_rows(spark, edge_case_rows()[::-1], 2, partitions=1)
    )
