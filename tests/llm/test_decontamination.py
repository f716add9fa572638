"""Test that injected benchmark items are found with the target recall and exact edit distances, and clean texts are kept."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from regionrisk.llm import queries
from regionrisk.llm.cgk import PADDING, RandomWalks, find_closest_match
from regionrisk.llm.decontamination import (
    BenchmarkIndex,
    LeakRules,
    find_leaks,
    remove_contaminated,
)
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    make_prose,
)
from tests.support import make_df, read_raw_rows

BENCHMARK_ITEMS = [
    make_prose(500 + i, length)
    for i, length in enumerate([5, 9, 14, 19, 23, 31, 39, 47, 59, 130])
]


def reference_closest_match(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["other"], [rng.choice(words), words[i]]])
    return " ".join(words)


def make_benchmark_df(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return make_df(spark, {"item_id": "bigint", "text": "string"}, rows)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_closest_match(pattern, text) == reference_closest_match(pattern, text)


def test_embedding_maps_shift_to_small_hamming_distance():
    original = np.arange(2, 102)
    shifted = np.insert(original, 10, 500)[:100]
    windows = np.array(
        [[*window, PADDING] for window in (original, shifted, original + 1_000)],
        np.uint32,
    )
    embeddings = np.concatenate(
        [
            RandomWalks(100, np.random.default_rng(seed)).embed(windows)
            for seed in range(10)
        ],
        axis=1,
    )
    assert (original != shifted).mean() == 0.9
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).mean(axis=0)) < 0.1
    assert (embeddings[..., 0] != embeddings[..., 2]).mean() > 0.9


@pytest.mark.parametrize(
    ("share_of_limit", "least_recall"), [(0, 1), (0.5, 0.99), (1, 0.97)]
)
def test_recall_and_distances_against_exhaustive_search(share_of_limit, least_recall):
    rng = random.Random(3)
    index = BenchmarkIndex(
        list(range(len(BENCHMARK_ITEMS))), pa.array(BENCHMARK_ITEMS), LeakRules()
    )
    injected_ids = [i % len(BENCHMARK_ITEMS) for i in range(300)]
    passages = [
        apply_random_edits(
            BENCHMARK_ITEMS[item_id],
            int(share_of_limit * (len(BENCHMARK_ITEMS[item_id].split()) // 5)),
            rng,
        )
        for item_id in injected_ids
    ]
    texts = [
        f"{make_prose(i, i % 7 * 3)} {passage} {make_prose(i + 900, i % 3 * 5)}"
        for i, passage in enumerate(passages)
    ]
    results = index.search(pa.array(texts))
    assert sum(map(bool, results)) >= least_recall * len(texts)
    for item_id, text, leaks in zip(injected_ids, texts, results):
        closest_match = reference_closest_match(
            BENCHMARK_ITEMS[item_id].replace(".", " ").split(),
            text.replace(".", " ").split(),
        )
        assert leaks in ([], [(item_id, *closest_match)])


def test_partial_and_reordered_items_are_not_flagged():
    words = BENCHMARK_ITEMS[6].split()
    texts = [
        " ".join(words[:25]),
        " ".join(words[25:]),
        " ".join(reversed(words)),
        " ".join(words[20:] + words[:20]),
    ]
    assert BenchmarkIndex([6], pa.array(BENCHMARK_ITEMS[6:7]), LeakRules()).search(
        pa.array(texts)
    ) == [[], [], [], []]


@pytest.mark.parametrize("block_bytes", [8 << 20, 400])
def test_handles_edge_case_rows_and_items(spark, block_bytes):
    items = [
        (1, BENCHMARK_ITEMS[3]),
        (1, BENCHMARK_ITEMS[3]),
        (2, BENCHMARK_ITEMS[3]),
        (None, BENCHMARK_ITEMS[4]),
        (6, BENCHMARK_ITEMS[5]),
    ]
    items += [(3, None), (4, ""), (5, "one")]
    contaminated_rows = [
        (
            20,
            f"{make_prose(1, 30_000)} “{BENCHMARK_ITEMS[3].upper().replace(' ', ',\n')}”",
            [(1, 0, 30_019), (2, 0, 30_019)],
        ),
        (
            None,
            f"{BENCHMARK_ITEMS[4]} {BENCHMARK_ITEMS[5]} {BENCHMARK_ITEMS[5]}",
            [(None, 0, 23), (6, 0, 54)],
        ),
        *[(21, BENCHMARK_ITEMS[5].partition(" ")[2], [(6, 1, 30)])] * 2,
    ]
    docs_df = make_documents_df(
        spark, edge_case_rows() + [row[:2] for row in contaminated_rows]
    )
    benchmark_df = make_benchmark_df(spark, items)
    rules = LeakRules(block_bytes=block_bytes)
    actual = [
        (row.doc_id, list(map(tuple, row.leaks)))
        for row in find_leaks(docs_df, benchmark_df, rules).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [(doc_id, []) for doc_id, _ in edge_case_rows()]
        + [row[::2] for row in contaminated_rows]
    )
    clean_df = remove_contaminated(docs_df, benchmark_df, rules)
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        edge_case_rows()
    )
    assert_preserves_extra_columns(clean_df)


def test_handles_empty_tables(spark):
    assert find_leaks(
        make_documents_df(spark, [(1, BENCHMARK_ITEMS[3])]),
        make_benchmark_df(spark, []),
    ).collect() == [(1, [])]
    assert (
        find_leaks(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[3])]),
        ).collect()
        == []
    )


def test_flags_contaminated_sample_documents(spark, medium_folder, shared_rows):
    items = [item["text"] for item in read_raw_rows(medium_folder, "benchmark")]
    verbatim_ids = {
        doc_id for doc_id, text in shared_rows if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, medium_folder).collect()
        if row.contaminated
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids

    def tokenize(text):
        return "".join(char if char.isalnum() else " " for char in text.lower()).split()

    for text in (
        text for doc_id, text in shared_rows if doc_id in flagged_ids - verbatim_ids
    ):
        assert any(
            reference_closest_match(tokenize(item), tokenize(text))[0]
            <= len(tokenize(item)) // 5
            for item in items
        )
