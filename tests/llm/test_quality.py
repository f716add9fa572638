"""Tests for rule counts against a naive reference, the CRF against enumeration, and accuracy on held-out documents."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regionrisk.llm import queries
from regionrisk.llm.line_crf import PRIOR_WEIGHTS, LineCrf, fit_chains
from regionrisk.llm.quality import (
    QualityRules,
    assess_quality,
    fit_line_model,
    filter_by_quality,
)
from regionrisk.llm.text_statistics import TextStatistics
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    make_prose,
    words_of,
)
from tests.support import make_df

NAV_MENU_TEXT = "Home | News | Sport | Weather | Contact us | Log in"


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_rows(rows):
    for doc_id, text in rows:
        counts = plain_counts(text)
        yield doc_id, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0]


def score_label_sequence(model, features, labels):
    return (features @ model.weights) @ labels + sum(
        model.transitions[pair] for pair in pairwise(labels)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "a ", "é#", *"B\n\n\r\xa0"]), max_size=40
        ).map("".join)
    )
)
def test_counts_match_reference(texts):
    statistics = TextStatistics(pa.array(texts, pa.string()))
    assert list(zip(*statistics.counts().values())) == list(map(plain_counts, texts))
    assert ((statistics.line_features() >= 0) & (statistics.line_features() <= 1)).all()


@pytest.mark.parametrize("seed", range(20))
def test_decoding_and_expectations_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    model = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(1 + seed % 6, 3))
    label_sequences = np.array(list(product((0, 1), repeat=len(features))))
    potentials = np.exp(
        [score_label_sequence(model, features, labels) for labels in label_sequences]
    )
    assert model.decode(features) == label_sequences[potentials.argmax()].tolist()
    probabilities, transitions = model.expectations(features[None])
    assert probabilities[0] == pytest.approx(
        potentials @ label_sequences / potentials.sum()
    )
    assert transitions[0, 1] == pytest.approx(
        potentials @ (np.diff(label_sequences) == 1).sum(axis=1) / potentials.sum()
    )


def test_training_overrides_prior_and_learns_transitions():
    rng = np.random.default_rng(0)
    digit_index = list(PRIOR_WEIGHTS).index("digit_characters")
    labels = rng.integers(2, size=(200, 4)).repeat(4, axis=1)
    chains = np.zeros((*labels.shape, len(PRIOR_WEIGHTS)))
    chains[..., 0], chains[..., digit_index] = 1, (1 - labels) * 0.5 + rng.normal(
        0, 0.25, labels.shape
    )
    model = fit_chains(chains[:100], labels[:100])
    assert model.weights[digit_index] < 0
    baseline_accuracy = ((chains[100:, :, digit_index] < 0.25) == labels[100:]).mean()
    assert (
        np.array(list(map(model.decode, chains[100:]))) == labels[100:]
    ).mean() > baseline_accuracy + 0.04


def test_content_share_determines_whether_document_is_kept(spark):
    menus = [
        f"{NAV_MENU_TEXT} | {make_prose(seed, 6).replace(' ', ' | ')}"[seed * 9 :]
        for seed in range(5, 9)
    ]
    rows = [
        (
            1,
            f"{NAV_MENU_TEXT}\n\n{make_prose(1, 30)}\n{make_prose(2, 30)}\nBUY!! NOW!! $$$",
        ),
        (2, "\n".join([*menus, make_prose(3, 12)])),
    ]
    first, second = sorted(
        assess_quality(make_documents_df(spark, rows), QualityRules()).collect()
    )
    assert (first.kept, first.boilerplate_lines) == (True, [0, 4])
    assert (second.kept, second.fails_rules, second.boilerplate_lines) == (
        False,
        False,
        [0, 1, 2, 3],
    )
    assert (
        second.content_share
        == len(make_prose(3, 12).replace(" ", "")) / second.word_chars
    )


def test_edge_case_rows(spark):
    docs_df = make_documents_df(spark, edge_case_rows())
    rules = QualityRules()
    actual = assess_quality(docs_df, rules).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        reference_quality_rows(edge_case_rows())
    )
    filtered_df = filter_by_quality(docs_df, rules)
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        [doc_id] for doc_id in (5, 5, 6, 6, None, -7, 2**62)
    )
    assert_preserves_extra_columns(filtered_df)
    assert assess_quality(make_documents_df(spark, []), rules).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (5, None), (1, 0), (6, 1), (6, 0), (404, 1)]]
)
def test_falls_back_to_prior_with_too_few_usable_labels(spark, labels):
    labels_df = make_df(
        spark,
        {"doc_id": "bigint", "quality": "int"},
        [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels],
    )
    assert fit_line_model(
        make_documents_df(spark, edge_case_rows()), labels_df
    ).weights.tolist() == list(PRIOR_WEIGHTS.values())


def test_classifies_held_out_documents_correctly(spark, medium_folder):
    docs_df, labels_df = (
        queries.read_table(spark, medium_folder, name)
        for name in ("documents", "labels")
    )
    rules = QualityRules(fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0")))
    held_out_df = (
        assess_quality(docs_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT fails_rules")
    )
    keep_rate_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.1


def test_shared_corpus_matches_reference(spark, medium_folder, shared_rows):
    actual = sorted(queries.quality_assessments(spark, medium_folder).collect())
    assert [row[:7] for row in actual] == sorted(reference_quality_rows(shared_rows))
    assert not any(row.kept and row.base_failed for row in actual)
