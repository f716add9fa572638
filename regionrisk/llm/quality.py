"""Filter documents by word count, repetition and the ratio of content to boilerplate.

Lines are classified by Viterbi decoding of a conditional random field (``line_crf``), so ambiguous lines tend to take
the label of their neighbours. Documents are assessed within their partition, without a shuffle.
"""

from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from regionrisk.llm.batches import segment_sums, make_text_udf
from regionrisk.llm.frames import as_long_id, as_valid_text
from regionrisk.llm.line_crf import (
    BOILERPLATE,
    CONTENT,
    PRIOR_WEIGHTS,
    LineCrf,
    fit_documents,
)
from regionrisk.llm.text_statistics import TextStatistics

_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, fails_rules boolean, "
    "kept boolean, content_share double, boilerplate_lines array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """The line model and the thresholds a document must meet to pass the quality filter."""

    model: LineCrf = field(default_factory=LineCrf.untrained)
    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LineCrf:
    """Train the line model on documents whose ``quality`` in ``labels`` is 1 (content) or 0 (boilerplate).

    Samples the middle ``max_lines`` lines of the ``max_documents`` labelled documents with the lowest id hashes, and
    collects only their features to the driver. Null labels and ids are ignored; if an id has several labels, the lowest
    is used. Returns the untrained model if there are no labelled documents.
    """

    def sample_line_features(texts: pa.Array) -> list[bytes]:
        statistics = TextStatistics(texts)
        features_by_text = np.split(
            statistics.line_features(), statistics.line_bounds[1:-1]
        )
        return [
            lines[max(len(lines) - max_lines, 0) // 2 :][:max_lines].tobytes()
            for lines in features_by_text
        ]

    valid_labels = labels.select(
        as_long_id(id_column).alias("doc_id"), col("quality").cast("int")
    ).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    rows = docs.select(
        as_long_id(id_column).alias("doc_id"), as_valid_text(text_column).alias("text")
    )
    line_features = make_text_udf(sample_line_features, "binary")(col("text")).alias(
        "lines"
    )
    sample = rows.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id", "quality", line_features
    )
    return fit_documents(
        [
            (
                np.frombuffer(row.lines).reshape(-1, len(PRIOR_WEIGHTS)),
                CONTENT if row.quality else BOILERPLATE,
            )
            for row in sample.orderBy("doc_id", "lines").take(max_documents)
        ]
    )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row, with its ``doc_id`` and these quality metrics:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once;
    - ``fails_rules``: whether the document has too few words or too many repeated words;
    - ``boilerplate_lines`` (zero-based) and ``content_share``, the fraction of ``word_chars`` in the other lines;
    - ``kept``: whether the document passes all rules and has enough content.

    Null, empty or blank text gets all-zero metrics and is not kept. Null and duplicate ids pass through.
    """
    assessment = _assess_text(as_valid_text(text_column), rules)
    return docs.select(
        as_long_id(id_column).alias("doc_id"), assessment.alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules, text_column: str = "text"
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all columns unchanged."""
    return docs.filter(_assess_text(as_valid_text(text_column), rules)["kept"])


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def assess_batch(texts: pa.Array) -> dict:
        statistics = TextStatistics(texts)
        counts = statistics.counts()
        features = statistics.line_features()
        bounds = statistics.line_bounds
        line_labels = (
            rules.model.decode(features[start:end]) for start, end in pairwise(bounds)
        )
        is_content = np.fromiter(chain.from_iterable(line_labels), np.int8) == CONTENT
        content_share = segment_sums(
            statistics.line_chars * is_content, bounds
        ) / np.maximum(counts["word_chars"], 1)
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        fails_rules = (counts["n_words"] < rules.min_words) | is_repetitive
        boilerplate_ends = np.cumsum(segment_sums(~is_content, bounds))
        return counts | {
            "fails_rules": fails_rules,
            "kept": ~fails_rules & (content_share >= rules.min_content_share),
            "content_share": content_share,
            "boilerplate_lines": np.split(
                statistics.line_numbers[~is_content], boilerplate_ends[:-1]
            ),
        }

    return make_text_udf(assess_batch, _ASSESSMENT_SCHEMA)(text)
