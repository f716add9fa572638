"""Detect secrets and credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is then evaluated only at its keyword
offsets, and every match must pass the rule's validation, which for most formats is a checksum embedded in the secret.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from regionrisk.llm.batches import make_text_udf, to_numpy
from regionrisk.llm.checksums import (
    BASE58,
    BECH32,
    has_crc32_suffix,
    is_base58check,
    is_bech32,
    passes_luhn,
)
from regionrisk.llm.frames import as_long_id, as_valid_text


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    A match of ``pattern`` must start with one of the lowercase ``keywords`` (case-insensitive). Rules without keywords
    set ``alphabet`` instead and are evaluated at runs of at least ``min_length`` characters from it. The pattern's last
    group, or the whole match if it has none, must have at least ``min_length`` characters and pass ``checksum``.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", ("akia",), min_length=20),
    SecretRule("hex", r"[0-9a-f]+", alphabet="0123456789abcdef", min_length=24),
)

# Rules for publicly documented token and key formats.
FORMAT_RULES = (
    SecretRule(
        "github_token",
        r"\bgh[pousr]_([A-Za-z0-9]{36})\b",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        checksum=has_crc32_suffix,
    ),
    SecretRule(
        "npm_token", r"\bnpm_([A-Za-z0-9]{36})\b", ("npm_",), checksum=has_crc32_suffix
    ),
    SecretRule(
        "age_key",
        rf"\bAGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        ("age-secret-key-1",),
        checksum=is_bech32,
    ),
    SecretRule(
        "wallet_key",
        rf"\b[xyz]prv[{BASE58}]{{107}}\b",
        ("xprv", "yprv", "zprv"),
        checksum=is_base58check,
    ),
    SecretRule(
        "payment_card",
        r"(?i)card(?:[ _]?number)?[\"' :=#]{1,4}([2-6](?:[ -]?\d){14,15})\b",
        ("card",),
        checksum=passes_luhn,
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        ("-----begin ",),
        min_length=48,
    ),
)


class SecretScanner:
    """Scans text for secrets using a precompiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._alphabets = {
            rule_id: bytes(chr(code) in rule.alphabet for code in range(256))
            for rule_id, rule in enumerate(rules)
            if rule.alphabet
        }
        self._keywords = ahocorasick.Automaton()
        for keyword in {keyword for rule in rules for keyword in rule.keywords}:
            rule_ids = [
                rule_id
                for rule_id, rule in enumerate(rules)
                if keyword in rule.keywords
            ]
            self._keywords.add_word(keyword, (len(keyword), rule_ids))
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return (kind, start, end, checksum verified) for each secret, sorted by start and then by rule order."""
        spans, last_match_end = [], defaultdict(int)
        for start, rule_id in sorted(self._hits(text)):
            match = start >= last_match_end[rule_id] and self._patterns[rule_id].match(
                text, start
            )
            if match:
                last_match_end[rule_id] = match.end()
                rule = self._rules[rule_id]
                value = match[match.re.groups]
                if len(value) >= rule.min_length and (
                    rule.checksum is None or rule.checksum(value)
                ):
                    spans.append(
                        (rule.kind, start, match.end(), rule.checksum is not None)
                    )
        return spans

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Encode one byte per code point so that byte offsets match string offsets.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self._keywords):
            for last_idx, (length, rule_ids) in self._keywords.iter(
                ascii_bytes.lower().decode()
            ):
                yield from ((last_idx + 1 - length, rule_id) for rule_id in rule_ids)
        for rule_id, alphabet in self._alphabets.items():
            mask = ascii_bytes.translate(alphabet) + b"\0"
            min_run = b"\1" * self._rules[rule_id].min_length
            end = 0
            while (start := mask.find(min_run, end)) >= 0:
                yield start, rule_id
                end = mask.index(0, start)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``, ``verified``), for each input row.

    Offsets are zero-based code point indices with an exclusive end. Matches of one kind are leftmost and
    non-overlapping; a match that fails validation is dropped but still consumes its characters. Different kinds may
    overlap. Null or empty text yields an empty array, and null and duplicate ids are passed through. The secret
    values themselves are not returned.
    """

    def scan_batch(texts: pa.Array) -> list:
        return list(map(SecretScanner(rules).scan, to_numpy(texts)))

    scan_udf = make_text_udf(
        scan_batch,
        "array<struct<kind: string, start: long, end: long, verified: boolean>>",
    )
    return docs.select(
        as_long_id(id_column).alias("doc_id"),
        scan_udf(as_valid_text(text_column)).alias("secrets"),
    )
