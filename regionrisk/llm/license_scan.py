"""Detect licence names and notices with a positional inverted index of their rarest words, using only SQL expressions.

The index stores the positions of each template's highest-IDF words. Each indexed word in a file votes for the template
start offset it implies. When multiple postings agree on an offset, the template's required key phrases are verified and
its coverage is scored. All of this is evaluated per row, so there is no shuffle, and a file with fewer than two indexed
words only incurs the cost of tokenisation.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract_all, translate

from regionrisk.llm.frames import as_long_id, as_valid_text
from regionrisk.llm.license_templates import TEMPLATES, Template
from regionrisk.operators.shape import with_column_evaluated_once

# Applied after ASCII lowercasing. A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 12
# Allow one position of drift per this many template words, to tolerate insertions and deletions.
WORDS_PER_DRIFT = 8

# Words that may be rare among the templates but appear in almost every file.
_STOP_WORDS = frozenset(
    "a all and any are as by can for if in into is it may not of one or that the this to was with you".split()
)

_VOTES_SQL = """
    IF(size(indexed) < 2, array(), sort_array(flatten(transform(
        filter(sequence(0, size(words) - 1), place -> array_contains(indexed, words[place])),
        place -> transform({postings}[words[place]], it -> struct(it.template, place - it.offset AS start))
    ))))"""

_CANDIDATES_SQL = """
    transform(
        filter(votes, (vote, at) -> vote <=> get(votes, at + 1) AND NOT vote <=> get(votes, at - 1)),
        vote -> struct({templates}[vote.template] AS template, vote.start)
    )"""

_VERIFY_SQL = """
    filter(
        transform(
            filter(candidates, it -> forall(it.template.key_phrases, phrase -> exists(it.template.drifts, drift ->
                forall(phrase, at -> get(words, it.start + drift + at) <=> it.template.words[at])))),
            it -> struct(it.template, it.start, aggregate(
                filter(it.template.weights, (weight, at) -> exists(it.template.drifts, drift ->
                    get(words, it.start + drift + at) <=> it.template.words[at])),
                0, (total, weight) -> total + weight
            ) / it.template.total_weight AS score)
        ),
        it -> it.score >= {min_score}
    )"""

# A notice with an inserted word matches at two nearby start offsets, so keep only the first.
_DEDUPLICATE_SQL = """
    transform(
        filter(verified, (it, at) -> NOT coalesce(
            get(verified, at - 1).template.name = it.template.name
            AND it.start - get(verified, at - 1).start < size(it.template.drifts), false)),
        it -> struct(it.template.name AS template, it.template.label, bigint(greatest(it.start, 0)) AS start, it.score)
    ) AS licenses"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``licenses``, an array of template matches, for each input row.

    Each match has the ``template`` name, its ``label``, the zero-based word offset ``start``, and a ``score`` of at
    least ``min_score``: the fraction of the template's IDF weight that matched. Matches are ordered by template, then
    by position. Null and empty texts have no words and no matches; null and duplicate ids are passed through.
    """
    postings, template_metadata = _build_inverted_index(templates)
    lowercase_text = translate(
        as_valid_text(text_column), string.ascii_uppercase, string.ascii_lowercase
    )
    vocabulary = _to_sql_literal(list(postings))
    column_exprs = {
        "indexed": f"array_intersect(words, {vocabulary})",
        "votes": _VOTES_SQL.format(
            postings=f"map_from_arrays({vocabulary}, {_to_sql_literal(list(postings.values()))})"
        ),
        "candidates": _CANDIDATES_SQL.format(
            templates=_to_sql_literal(template_metadata)
        ),
        "verified": _VERIFY_SQL.format(min_score=float(min_score)),
    }
    df = docs.select(
        as_long_id(id_column).alias("doc_id"), lowercase_text.alias("text")
    )
    df = with_column_evaluated_once(
        df, "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    for name, expression in column_exprs.items():
        df = with_column_evaluated_once(df, name, expr(expression))
    return df.selectExpr("doc_id", "bigint(size(words)) AS n_words", _DEDUPLICATE_SQL)


def _build_inverted_index(
    templates: Sequence[Template],
) -> tuple[dict[str, list[dict]], list[dict]]:
    """Return the postings list for each indexed word and the template metadata used by the SQL expressions."""
    if not templates:
        raise ValueError("There are no templates to look for")
    template_words = [_words(template.text) for template in templates]
    doc_frequencies = Counter(word for words in template_words for word in set(words))
    idf = {
        word: round(100 * math.log1p(len(template_words) / count))
        for word, count in doc_frequencies.items()
    }
    postings = defaultdict(list)
    template_metadata = []
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        rarest_words = sorted(
            set(words) - _STOP_WORDS, key=lambda word: (-idf[word], -len(word), word)
        )[:INDEXED_WORDS]
        if len(rarest_words) < 2:
            raise ValueError(
                f"Template {template.name} needs at least two distinctive words"
            )
        for offset, word in enumerate(words):
            if word in rarest_words:
                postings[word].append({"template": template_id, "offset": offset})
        max_drift = len(words) // WORDS_PER_DRIFT if template.key_phrases else 0
        template_metadata.append(
            {
                "name": template.name,
                "label": template.label,
                "words": words,
                "weights": [idf[word] for word in words],
                "total_weight": sum(idf[word] for word in words),
                "drifts": list(range(-max_drift, max_drift + 1)),
                "key_phrases": [
                    _find_phrase_offsets(phrase, words)
                    for phrase in template.key_phrases or [template.text]
                ],
            }
        )
    return postings, template_metadata


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _find_phrase_offsets(phrase: str, words: list[str]) -> list[int]:
    phrase_words = _words(phrase)
    for start in range(len(words)):
        if phrase_words and words[start : start + len(phrase_words)] == phrase_words:
            return list(range(start, start + len(phrase_words)))
    raise ValueError(f"The key phrase {phrase!r} is not part of its template")


def _to_sql_literal(value: dict | list | str | int) -> str:
    """Render a nested Python value as a SQL literal."""
    if isinstance(value, dict):
        return (
            "struct("
            + ", ".join(
                f"{_to_sql_literal(field)} AS {name}" for name, field in value.items()
            )
            + ")"
        )
    if isinstance(value, list):
        return "array(" + ", ".join(map(_to_sql_literal, value)) + ")"
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if isinstance(value, str)
        else str(value)
    )
