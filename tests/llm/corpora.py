"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key KEY_ salt removed leaks words lines line size node root shard verdict kept quality start votes summary a.b"
).split()


def make_prose(seed: int, num_words: int) -> str:
    """Generate a sentence of random words, with almost no word overlap between different seeds."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("ghijlmnoqruvwyé", k=rng.randint(4, 9)))
            for _ in range(num_words)
        )
        + "."
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c \n"),
        (4, "one"),
        (5, make_prose(5, 40)),
        (5, make_prose(5, 40)),
        (6, make_prose(6, 30)),
        (6, make_prose(7, 30)),
        (None, make_prose(8, 30)),
        (None, None),
        (
            -7,
            "😀 ÀÉ İK ß\u00a0x \u2003 y\x85 z\x00 it's  <|endoftext|> 12.5\r\n\n "
            + make_prose(9, 20),
        ),
        (2**62, "\n".join(make_prose(seed, 60) for seed in range(1_000, 2_000))),
        (9, "z" * 20_000),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns whose names may collide with internal ones."""
    df = make_df(
        spark,
        {"doc_id": "bigint", "text": "string"},
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    return df.repartition(num_partitions).select(
        "*", *[lit(name).alias(name) for name in CLASHING_COLUMNS]
    )


def assert_preserves_extra_columns(result_df: DataFrame) -> None:
    """Assert that the extra columns added by ``make_documents_df`` kept their order and values."""
    assert result_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert list(result_df.first()[2:]) == CLASHING_COLUMNS


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order for comparison."""
    return sorted(map(tuple, rows), key=repr)


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A to Z."""
    return (text or "").translate(_ASCII_LOWER)


def word_shingles(text: str | None, shingle_size: int) -> frozenset:
    """Return the distinct word shingles. A non-blank text with fewer than ``shingle_size`` words yields one shingle."""
    words = words_of(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    )
