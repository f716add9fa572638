"""Tests for exact matching of license names and fuzzy matching of license notices."""

import random
import re

import pytest

from regionrisk.llm import queries
from regionrisk.llm.license_scan import scan_licenses
from regionrisk.llm.license_templates import COMMON_NAMES, NOTICES, TEMPLATES, Template
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    make_prose,
)

LICENSE_PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
MIT_NOTICE = NOTICES[0].text


def reference_phrase_positions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases_by_label = {
        label: phrase.split() for label, phrase in LICENSE_PHRASES.items()
    }
    return len(words), [
        (label, start)
        for label, phrase in phrases_by_label.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def scan(spark, texts, *args):
    return [
        row.licenses
        for row in sorted(
            scan_licenses(make_documents_df(spark, enumerate(texts)), *args).collect()
        )
    ]


def test_license_names_match_reference_including_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "MIT",
        "mit",
        "License",
        "LICENSE",
        "Apache",
        "General Public",
        "MİT",
        "licenses",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice("   -_\n\xa0é1") for _ in range(n % 40)
        )
        for n in range(300)
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100), (None, "mit license " * 20_000)]
    scanned_rows = scan_licenses(make_documents_df(spark, rows), COMMON_NAMES).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [(match.label, match.start) for match in row.licenses],
        )
        for row in scanned_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_phrase_positions(text)) for doc_id, text in rows
    )
    assert scan(spark, []) == []


def test_every_template_matches_its_own_text(spark):
    texts = [
        f"{make_prose(1, 7)} /* {template.text.replace(', ', ',\n * ')} */ {make_prose(2, 5)}"
        for template in TEMPLATES
    ]
    for template, matches in zip(TEMPLATES, scan(spark, texts)):
        assert (template.name, template.label, 7, 1.0) in matches


def test_notice_matching_tolerates_edits_outside_key_phrases(spark):
    reworded = MIT_NOTICE.replace("any person", "any natural or legal person").replace(
        "merge, ", ""
    )
    restricted = MIT_NOTICE.replace("without restriction", "with restrictions")
    shuffled = " ".join(
        random.Random(1).sample(MIT_NOTICE.split(), len(MIT_NOTICE.split()))
    )
    truncated = MIT_NOTICE.partition(", including")[0]
    (match,), *other_matches = scan(spark, [reworded, restricted, shuffled, truncated])
    assert match.template == "mit-notice" and 0.9 < match.score < 1
    assert other_matches == [[], [], []]


def test_custom_templates(spark):
    custom_template = Template("it's", "back\\slash", "Lizenz für Übersetzungen")
    assert scan(spark, ["Die LIZENZ für Übersetzungen"], [custom_template]) == [
        [("it's", "back\\slash", 1, 1.0)]
    ]
    with pytest.raises(ValueError, match="two distinctive words"):
        scan(spark, [], [Template("vague", "vague", "the license")])
    with pytest.raises(ValueError, match="not part of its template"):
        scan(
            spark,
            [],
            [Template("wrong", "wrong", "some licence text", ("other words",))],
        )


def test_shared_corpus_is_scanned_without_python_udfs_or_shuffle(
    spark, medium_folder, shared_rows
):
    def build_expected_row(doc_id, text):
        n_words, matches = reference_phrase_positions(text)
        starts = [start for _, start in matches]
        labels = ",".join(sorted({label for label, _ in matches}))
        return (
            doc_id,
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    result_df = queries.license_labels(spark, medium_folder)
    actual = sorted(result_df.collect())
    assert [row[:6] for row in actual] == sorted(
        build_expected_row(*row) for row in shared_rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in actual)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
