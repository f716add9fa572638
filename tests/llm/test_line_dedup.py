"""Tests that line deduplication matches a brute-force comparison of each position with all earlier ones."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from regionrisk.llm import queries
from regionrisk.llm.line_dedup import remove_repeated_lines
from regionrisk.llm.suffix_array import find_repeated_prefixes, build_suffix_array
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    make_prose,
    words_of,
)
from tests.support import make_df


def reference_dedup(rows, min_chars):
    occurrences = defaultdict(list)
    line_counts = Counter(
        line for text in {text for _, text in rows} for line in text.split("\n")
    )
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start, line in enumerate(lines):
            if (
                occurrences[line]
                and line_counts[line] >= 10
                and sum(any(map(str.isalpha, word)) for word in words_of(line)) > 1
            ):
                removed.add(start)
            for prev_lines, prev_start in occurrences[line]:
                pairs = zip(lines[start:] + [None], prev_lines[prev_start:] + [0])
                length = next(
                    i for i, (left, right) in enumerate(pairs) if left != right
                )
                if (
                    sum(len(run_line) + 1 for run_line in lines[start : start + length])
                    >= min_chars
                ):
                    removed.update(range(start, start + length))
            occurrences[line].append((lines, start))
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


def run_line_dedup(spark, rows, min_chars=40):
    return (
        remove_repeated_lines(make_documents_df(spark, rows), min_chars, "gone")
        .select("doc_id", "text", "gone")
        .collect()
    )


def test_suffix_array_is_sorted_and_intervals_span_blocks(spark):
    rng = random.Random(1)
    sequences = [
        [7] * 12,
        *(rng.choices([3, 7, 2**40], k=rng.randint(1, 12)) for _ in range(25)),
    ]
    rows = [
        {
            "sequence": sequence_id,
            "offset": offset,
            "symbol": symbol,
            "head": symbols[offset:],
        }
        for sequence_id, symbols in enumerate(sequences)
        for offset, symbol in enumerate(symbols)
    ]
    schema = {
        "sequence": "int",
        "offset": "int",
        "symbol": "bigint",
        "head": "array<bigint>",
    }
    suffix_array_df = build_suffix_array(make_df(spark, schema, rows), 12)
    assert [row.head for row in suffix_array_df.orderBy("place").collect()] == sorted(
        row["head"] for row in rows
    )

    expected, seen = [], set()
    for row in rows:
        prefixes = {
            tuple(row["head"][:length]) for length in range(1, len(row["head"]) + 1)
        }
        expected += [
            (100 * row["sequence"] + row["offset"], len(prefix))
            for prefix in prefixes & seen
        ]
        seen |= prefixes
    suffixes_df = suffix_array_df.withColumns(
        {"position": expr("100 * sequence + offset"), "min_length": lit(1)}
    )
    assert sorted(
        find_repeated_prefixes(suffixes_df, block_bits=2).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("min_chars", [1, 7, 25])
def test_random_lines_match_reference(spark, min_chars):
    rng = random.Random(min_chars)
    lines = ["", "a", "bb", "cccc", "é" * 11, "a much longer line, long enough"]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choices(
                    [*lines, f"only in {doc_id}"],
                    [3, 4, 4, 3, 2, 1, 1],
                    k=rng.randint(1, 30),
                )
            ),
        )
        for doc_id in range(60)
    ]
    assert sorted(run_line_dedup(spark, rows, min_chars)) == list(
        reference_dedup(rows, min_chars)
    )


def test_removes_maximal_runs_and_keeps_short_matches(spark):
    passage = f"Hi.\n{make_prose(1, 10)}\nBye."
    footer = make_prose(2, 8)
    repeated_line = make_prose(3, 8)
    rows = [
        (1, f"{passage}\n{footer}"),
        (2, f"new\n{passage}\nalso new\nHi."),
        (3, f"{repeated_line}\n{repeated_line}\n{repeated_line}\n{footer}"),
    ]
    duplicates = [(doc_id, rows[0][1]) for doc_id in range(4, 300)]
    assert sorted(run_line_dedup(spark, rows + duplicates)) == [
        (*rows[0], []),
        (2, "new\nalso new\nHi.", [1, 2, 3]),
        (3, repeated_line, [1, 2, 3]),
        *((doc_id, "", [0, 1, 2, 3]) for doc_id, _ in duplicates),
    ]


def test_removes_frequent_short_footer_regardless_of_adjacent_lines(spark):
    def make_text(doc_id, *footers):
        return "\n".join(
            [
                make_prose(doc_id, 8),
                "",
                "* * *",
                *["Thank you."] * (doc_id < 9),
                *footers,
            ]
        )

    rows = [(doc_id, make_text(doc_id, "Share this page")) for doc_id in range(10)]
    expected = [
        (*rows[0], []),
        *((doc_id, make_text(doc_id), [3 + (doc_id < 9)]) for doc_id in range(1, 10)),
    ]
    assert sorted(run_line_dedup(spark, rows + rows[:1])) == expected[:1] + expected


def test_edge_case_rows(spark):
    long_text = dict(edge_case_rows())[2**62]
    duplicates = [
        (None, make_prose(5, 40)),
        (2**62 + 1, f"{long_text}\nthe end"),
        (2**62 + 1, f"{long_text}\nthe end"),
    ]
    result_df = remove_repeated_lines(
        make_documents_df(spark, edge_case_rows() + duplicates)
    )
    expected = [
        *edge_case_rows(),
        (None, ""),
        (2**62 + 1, "the end"),
        (2**62 + 1, "the end"),
    ]
    assert sort_rows(result_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert_preserves_extra_columns(result_df)


def test_empty_input(spark):
    assert run_line_dedup(spark, []) == []


def test_shared_corpus_matches_reference(spark, medium_folder, shared_rows):
    expected = [
        (doc_id, text, len(removed))
        for doc_id, text, removed in reference_dedup(shared_rows, 40)
    ]
    assert (
        sorted(queries.deduplicated_lines(spark, medium_folder).collect()) == expected
    )
