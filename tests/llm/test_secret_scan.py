"""Tests that the keyword-anchored secret scan matches a full regex scan and validates checksums.

Every credential here is either fake or a published test vector, and none grants access to anything.
"""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regionrisk.llm import queries
from regionrisk.llm.checksums import BASE58, BASE62, is_base58check, is_bech32
from regionrisk.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretScanner,
    scan_secrets,
)
from tests.llm.corpora import make_documents_df, sort_rows, edge_case_rows

REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
TEXT_FRAGMENTS = [
    *"=:\"' \n😀éK\u212aſ?",
    *"token PassWd secre api_Key AKIA akia ABCD1234 0123456789ab abc".split(),
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end, False) for start, _, kind, end in sorted(matches)]


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def append_crc(body):
    return body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(9) + b"made up for the test".ljust(65)
    return encode_base_n(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_generic_rules_match_full_regex_scan(text):
    assert SecretScanner(GENERIC_RULES).scan(text) == reference_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        "token=token=abcdefgh",
        "token=token: abcdefgh",
        "secretoken = 'abcdef'",
        "AKIA" * 5,
        "f" * 23 + " " + "f" * 24,
    ],
)
def test_matches_per_rule_are_leftmost_and_non_overlapping(text):
    assert SecretScanner(GENERIC_RULES).scan(text) == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github_token", "ghp_" + append_crc("MadeUpForTheTest".ljust(30, "0"))),
        ("npm_token", "npm_" + append_crc("MadeUpForTheTest".ljust(30, "1"))),
        ("wallet_key", wallet_key()),
        ("age_key", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
        ("payment_card", "Card number: 4111 1111 1111 1111"),
    ],
)
def test_checksum_validation_rejects_false_positives(kind, secret):
    scanner = SecretScanner(FORMAT_RULES)
    assert scanner.scan(f"😀 {secret}.") == [(kind, 2, 2 + len(secret), True)]
    assert scanner.scan(f"😀 {secret[:-1]}{'7' if secret[-1] != '7' else '8'}.") == []


def test_published_checksum_vectors():
    assert is_bech32("A12UEL5L") and not is_bech32("A12UEL5M")
    assert is_base58check("1111111111111111111114oLvT2") and not is_base58check(
        "1111111111111111111114oLvT3"
    )


def test_private_key_block_requires_body():
    begin, end = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    block = f"{begin}\n{'bWFkZSB1cA' * 8}\n{end}"
    assert SecretScanner(FORMAT_RULES).scan(f"{block} {begin} x {end}") == [
        ("private_key", 0, len(block), False)
    ]


def test_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (20, "x " * 200_000 + "password=madeup1"),
        (None, "token: madeup2"),
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in scan_secrets(make_documents_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # Deliberately corrupted text.
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'FF') || ' token=madeup3' AS text"
    )
    assert list(map(tuple, scan_secrets(docs_df).first().secrets)) == [
        ("assign", 2, 15, False)
    ]


def test_shared_corpus_matches_reference(spark, medium_folder, shared_rows):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [build_expected_row(*row) for row in sorted(shared_rows)]
    assert sorted(queries.secret_spans(spark, medium_folder).collect()) == expected
