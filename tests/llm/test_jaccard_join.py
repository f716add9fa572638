"""Tests that the Jaccard join finds exactly the same links as a brute-force all-pairs comparison."""

import random
from itertools import combinations, product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regionrisk.llm import jaccard_join, queries, signature_tree
from regionrisk.llm.batches import lengths_to_bounds
from regionrisk.llm.components import connected_components, merge_labels
from regionrisk.llm.jaccard_join import JaccardJoin
from regionrisk.llm.signature_tree import (
    build_tree,
    shared_token_bitmaps,
    find_similar_pairs,
)
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    make_prose,
    word_shingles,
)
from tests.support import assert_same_rows, make_df


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def reference_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def reference_components(rows, width, percent):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    sets = [word_shingles(text, width) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]
    labels = reference_component_labels(len(rows), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    return [
        (row[0], len(sets[i]), rows[labels[i]][0], degrees[i])
        for i, row in enumerate(rows)
    ]


def tree_pairs(sets, left_ids, right_ids, percent):
    sizes = np.array(list(map(len, sets)))
    bitmaps = shared_token_bitmaps(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_bounds(sizes),
    )
    left = build_tree(bitmaps[left_ids], sizes[left_ids])
    right = (
        left
        if left_ids == right_ids
        else build_tree(bitmaps[right_ids], sizes[right_ids])
    )
    return sorted(
        (left_ids[a], right_ids[b])
        for chunk in find_similar_pairs(left, right, percent)
        for a, b in zip(*chunk)
    )


def make_duplicate_groups():
    """Build rows with exact duplicates, many near-duplicates around the threshold, a chain, and a passage shared by unrelated texts."""
    rng = random.Random(1)
    base = make_prose(20, 70).split()
    chain = make_prose(21, 400).split()
    texts = [make_prose(22, 30)] * 60 + [
        make_prose(22, 30).upper().replace("É", "é").replace(" ", "\t "),
        "ONE",
        "a b",
        "A  b",
    ]
    for _ in range(90):
        words = base[: rng.randint(60, 70)]
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice(["x", "y"])
        texts.append(" ".join(words))
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 5)]
    texts += [
        f"{make_prose(23, 60)} {make_prose(seed, seed % 25)}"
        for seed in range(100, 130)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=2, max_size=40),
    st.integers(1, 100),
    st.data(),
)
def test_traversal_finds_all_similar_pairs(sets, percent, data):
    all_ids = list(range(len(sets)))
    split_index = data.draw(st.integers(1, len(sets) - 1))
    left_ids = all_ids[:split_index]
    right_ids = all_ids[split_index:]
    expected = [
        (a, b)
        for a, b in combinations(all_ids, 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    ]
    assert tree_pairs(sets, all_ids, all_ids, percent) == expected
    assert tree_pairs(sets, left_ids, right_ids, percent) == sorted(
        set(expected) & set(product(left_ids, right_ids))
    )


def test_traversal_prunes_unrelated_subtrees(monkeypatch):
    comparison_counts = []
    original_may_link = signature_tree._may_link
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_may_link(*args),
    )
    duplicate_sets = [range(i // 2 * 10, i // 2 * 10 + 10) for i in range(1_000)]
    all_ids = list(range(1_000))
    assert len(tree_pairs(duplicate_sets, all_ids, all_ids, 80)) == 500
    assert sum(comparison_counts) < 4_000


@given(
    st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1, max_size=40)
)
def test_merge_labels_matches_reference(edges):
    labels = np.arange(30)
    merge_labels(labels, *np.array(edges).T)
    assert labels.tolist() == reference_component_labels(30, edges)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    nodes = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(nodes[:80], nodes[1:81]),
        *((nodes[100], leaf) for leaf in nodes[101:250]),
        (nodes[260], nodes[261]),
    ]
    edges_df = make_df(
        spark,
        {"node": "int", "root": "int"},
        [{"node": max(edge), "root": min(edge)} for edge in edges],
    )
    expected = [
        (node, root)
        for node, root in enumerate(reference_component_labels(300, edges))
        if node != root
    ]
    assert sorted(connected_components(edges_df).collect()) == expected


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(3, 90, 1 << 18), (5, 80, 4_000)]
)
def test_components_match_reference_on_duplicates_and_edge_cases(
    spark, width, percent, tile_shingles
):
    rows = make_duplicate_groups() + edge_case_rows() + [(None, make_prose(22, 30))]
    actual = (
        JaccardJoin(make_documents_df(spark, rows), width, percent, tile_shingles)
        .components()
        .collect()
    )
    assert sort_rows(actual) == sort_rows(reference_components(rows, width, percent))


def test_long_texts_link_at_exact_threshold_when_rarest_shingles_differ(spark):
    texts = []
    for seed, size in enumerate([1_030, 1_600, 2_100], 50):
        words, min_words = make_prose(seed, size + 2).split(), size * 9 // 10 + 2
        # The quotations spread the shared shingles across many blocks.
        quotations = [
            f"{' '.join(words[start : start + 40])} {make_prose(seed * 10_000 + start, 900)}"
            for start in range(0, min_words, 40)
        ]
        texts += [
            " ".join(words),
            " ".join(words[:min_words]),
            " ".join(words[1:min_words]),
            *quotations,
        ]
    actual = (
        JaccardJoin(make_documents_df(spark, enumerate(texts)), 3, 90)
        .components()
        .collect()
    )
    assert sorted(actual) == reference_components(list(enumerate(texts)), 3, 90)
    assert [row.n_links for row in sorted(actual)[:4]] == [1, 2, 1, 0]


def test_dedup_keeps_first_row_of_each_component(spark):
    words = make_prose(30, 14).split()
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[3:])
    duplicates = [(21, at_threshold), (None, " ".join(words))]
    rows = [*edge_case_rows(), (20, " ".join(words)), (22, below_threshold)]
    deduped_df = JaccardJoin(
        make_documents_df(spark, rows + duplicates)
    ).one_per_component()
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        set(rows)
    )
    assert_preserves_extra_columns(deduped_df)


def test_dedup_matches_reference_across_many_tiles(spark):
    deduped_df = JaccardJoin(
        make_documents_df(spark, make_duplicate_groups()), tile_shingles=3_000
    ).one_per_component()
    expected_ids = {
        component
        for _, _, component, _ in reference_components(make_duplicate_groups(), 5, 80)
    }
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(expected_ids)


def test_dedup_processes_large_near_duplicate_group_in_one_pass(spark, monkeypatch):
    input_counts = []
    original_link = jaccard_join._link
    monkeypatch.setattr(
        jaccard_join,
        "_link",
        lambda df, percent: input_counts.append(df.count())
        or original_link(df, percent),
    )
    rows = [(doc_id, f"{make_prose(31, 60)} copy{doc_id}") for doc_id in range(1_000)]
    deduped_df = JaccardJoin(
        make_documents_df(spark, rows), tile_shingles=20 * 256
    ).one_per_component()
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert sum(input_counts) < 3 * len(rows)


def test_link_counting_processes_large_near_duplicate_group_in_one_pass(
    spark, monkeypatch
):
    input_counts = []
    original_link = jaccard_join._link
    monkeypatch.setattr(
        jaccard_join,
        "_link",
        lambda df, percent: input_counts.append(df.count())
        or original_link(df, percent),
    )
    # With 57 shared shingles, a set with three extra is exactly on the clique boundary; two such sets are 90.5% similar.
    extra_word_counts = [1, 2, 3] * 330 + [0, 4, 4, 5, 6, 7]
    texts = [
        f"{make_prose(31, 59)} {make_prose(seed, count)[:-1]}"
        for seed, count in enumerate(extra_word_counts, 100)
    ]
    rows = list(enumerate(texts + texts[:5] + texts[-5:]))
    actual = (
        JaccardJoin(make_documents_df(spark, rows), 3, 90, tile_shingles=20 * 256)
        .components()
        .collect()
    )
    assert sorted(actual) == reference_components(rows, 3, 90)
    assert sum(input_counts) < 3 * len(rows)


def test_counts_links_between_overlapping_near_duplicate_groups(spark):
    words = make_prose(32, 130).split()
    texts = [
        f"{' '.join(words[start : start + 120])} copy{i}"
        for start in (0, 4, 9)
        for i in range(60)
    ]
    actual = (
        JaccardJoin(
            make_documents_df(spark, enumerate(texts)), 3, 90, tile_shingles=15 * 256
        )
        .components()
        .collect()
    )
    assert sorted(actual) == reference_components(list(enumerate(texts)), 3, 90)


def test_sets_sharing_rare_shingles_by_chance_are_pruned_before_tree_join(
    spark, monkeypatch
):
    input_counts = []
    original_link = jaccard_join._link
    monkeypatch.setattr(
        jaccard_join,
        "_link",
        lambda df, percent: input_counts.append(df.count())
        or original_link(df, percent),
    )
    # A small vocabulary makes shingles recur by chance, as they do in a very large corpus.
    rng = random.Random(3)
    words = make_prose(33, 25).split()
    texts = [" ".join(rng.choices(words, k=rng.randint(120, 140))) for _ in range(300)]
    rows = list(enumerate(texts + [f"{text} copy" for text in texts[:10]]))
    assert sorted(
        JaccardJoin(make_documents_df(spark, rows), 3, 90).components().collect()
    ) == reference_components(rows, 3, 90)
    assert sum(input_counts) == 20


def test_tiles_of_sparse_group_are_paired_in_bounded_batches(spark, monkeypatch):
    input_counts = []
    original_link = jaccard_join._link
    monkeypatch.setattr(
        jaccard_join,
        "_link",
        lambda df, percent: input_counts.append(df.count())
        or original_link(df, percent),
    )
    # Texts with different endings fall just below the threshold, so the clique shortcut cannot skip tile pairing.
    texts = [
        f"{make_prose(34, 100)} {make_prose(100 + i // 2, 6)} copy{i}"
        for i in range(120)
    ]
    actual = (
        JaccardJoin(
            make_documents_df(spark, enumerate(texts)), 3, 90, tile_shingles=8 * 256
        )
        .components()
        .collect()
    )
    assert sorted(actual) == reference_components(list(enumerate(texts)), 3, 90)
    assert max(input_counts) < 0.7 * sum(input_counts)


def test_empty_input(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.components().collect() == join.one_per_component().collect() == []


def test_shared_corpus_matches_duckdb(spark, medium_folder):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_folder}/documents.parquet'"
    )
    expected = pa.table(connection.sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL))
    assert_same_rows(queries.near_duplicate_components(spark, medium_folder), expected)
