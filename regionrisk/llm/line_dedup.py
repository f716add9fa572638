"""Deduplicate runs of lines across a corpus using a suffix array over line ids.

A unique line cannot be part of a repeat, so the corpus is first reduced to *spans* of consecutive repeated lines.
Identical spans are deduplicated to their first occurrence, which removes copied documents and common footers before
sorting. A suffix array over the remaining spans then identifies the parts that also occur earlier.

Any repeated run is the union of the minimal repeated runs within it that reach ``min_chars``. Suffixes are therefore
compared only to that depth. This finds the maximal runs exactly, in a number of prefix-doubling steps that depends on
``min_chars`` rather than on document length.

Shorter lines also count as boilerplate if they have several words and repeat too often to be coincidental. These are
detected by frequency counting.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    flatten,
    get,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from regionrisk.functions.sql_text import quoted
from regionrisk.llm.frames import (
    join_salted,
    row_key,
    salt,
    collect_salts,
    checkpoint_and_clean_up,
    checkpoint_with_metric,
    as_valid_text,
    unique_column_name,
)
from regionrisk.llm.suffix_array import find_repeated_prefixes, build_suffix_array

_MULTI_WORD_PATTERN = r"(?s)\p{L}.*\s.*\p{L}"


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    removed_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_copies: int = 10,
) -> DataFrame:
    """Remove every run of consecutive lines that has at least ``min_chars`` and also starts at an earlier position.

    Later copies of a shorter line are also removed if it has at least two words with letters and occurs at least
    ``min_copies`` times. Documents with identical text count once towards that threshold.

    Lines are split on line feeds and compared by a 128-bit hash; their length includes the line feed. "Earlier" means
    in a document with a smaller id, or on a preceding line of the same document. If given, ``removed_column`` holds the
    zero-based numbers of the removed lines.

    All rows and columns are preserved. Text becomes empty if all its lines are removed, and null text stays null. Rows
    with the same id and text are treated as one document and get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last.
    """
    key_column = unique_column_name(docs, "key")
    indices_column = unique_column_name(docs, "removed")
    keyed = docs.withColumn(key_column, row_key(id_column, text_column))
    texts = keyed.select(
        col(key_column).alias("key"), as_valid_text(text_column).alias("text")
    )
    runs = _find_duplicate_runs(_find_repeated_spans(texts, min_chars), min_chars)
    runs = runs.union(_find_duplicate_short_lines(texts, min_chars, min_copies))
    line_numbers = flatten(
        collect_list(sequence("line", col("line") + col("length") - 1))
    )
    removals = (
        runs.groupBy("key")
        .agg(sort_array(array_distinct(line_numbers)))
        .toDF(key_column, indices_column)
    )

    # Bind the lines to a lambda variable via a one-element array, so the text is split once rather than once per line.
    kept_lines = transform(
        array(split(as_valid_text(text_column), "\n")),
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), indices_column),
            lambda index: get(lines, index),
        ),
    )[0]
    new_text = when(col(indices_column).isNull(), col(quoted(text_column))).otherwise(
        array_join(kept_lines, "\n")
    )
    columns = {name: col(quoted(name)) for name in docs.columns} | {
        text_column: new_text
    }
    if removed_column:
        columns[removed_column] = coalesce(indices_column, array().cast("array<int>"))
    return keyed.join(removals, key_column, "left").select(
        *[column.alias(name) for name, column in columns.items()]
    )


def _find_duplicate_short_lines(
    texts: DataFrame, min_chars: int, min_copies: int
) -> DataFrame:
    """Return all but the first occurrence of each frequent, short, multi-word line as single-line runs."""
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    exploded = hashed.select(
        "key", "text_hash", posexplode(split("text", "\n")).alias("line", "content")
    )
    short_lines = exploded.filter(
        (length("content") + 1 < min_chars) & col("content").rlike(_MULTI_WORD_PATTERN)
    )
    lines = checkpoint_and_clean_up(short_lines.select("*", salt("key", "line")))
    position = struct("key", "line")
    copy_count = count_distinct("text_hash", "line").alias("copies")
    line_counts = lines.groupBy("content").agg(
        copy_count, F.min(position).alias("first"), collect_salts()
    )
    frequent_lines = join_salted(
        lines, line_counts.filter(col("copies") >= min_copies), ["content"]
    )
    return frequent_lines.filter(position != col("first")).select(
        "key", "line", lit(1).alias("length")
    )


def _find_repeated_spans(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``position`` and ``lines`` of each maximal span of repeated lines with at least ``min_chars``."""
    exploded = texts.select(
        "key", posexplode(split("text", "\n")).alias("line", "content")
    )
    hash_columns = {
        "digest_a": xxhash64("content"),
        "digest_b": xxhash64(lit(1), "content"),
    }
    hashed = exploded.withColumns(hash_columns | {"chars": length("content") + 1}).drop(
        "content"
    )
    lines = checkpoint_and_clean_up(hashed.select("*", salt("key", "line")))
    line_counts = lines.groupBy(*hash_columns).agg(
        count("*").alias("copies"), collect_salts()
    )
    symbol = monotonically_increasing_id().alias("symbol")
    line_ids = checkpoint_and_clean_up(
        line_counts.filter("copies > 1").select(*hash_columns, "salts", symbol)
    )

    repeated_lines = join_salted(lines, line_ids, list(hash_columns))
    span_id = col("line") - dense_rank().over(Window.partitionBy("key").orderBy("line"))
    by_span = repeated_lines.withColumn("stretch", span_id).groupBy("key", "stretch")
    span_lines = by_span.agg(
        sort_array(collect_set(struct("line", "symbol", "chars"))).alias("lines")
    )
    spans = span_lines.selectExpr(
        "named_struct('key', key, 'line', lines[0].line) AS position",
        "transform(lines, each -> struct(each.symbol, each.chars)) AS lines",
        "aggregate(lines.chars, 0L, (total, chars) -> total + chars) AS total_chars",
    )
    return checkpoint_and_clean_up(spans.filter(col("total_chars") >= min_chars))


def _find_duplicate_runs(spans: DataFrame, min_chars: int) -> DataFrame:
    """Return the runs to remove as ``key``, starting ``line`` and ``length``. Runs may overlap."""
    first_spans = checkpoint_and_clean_up(
        spans.groupBy("lines", "total_chars").agg(F.min("position").alias("position"))
    )
    full_matches = spans.select("position", size("lines").alias("length")).join(
        first_spans, "position", "left_anti"
    )

    suffixes, depth = checkpoint_with_metric(
        _build_suffixes(first_spans, min_chars), F.max(size("head"))
    )
    suffix_array = build_suffix_array(suffixes, depth).filter("min_length IS NOT NULL")
    position = struct(
        "sequence.key", (col("sequence.line") + col("offset")).alias("line")
    )
    partial_matches = find_repeated_prefixes(
        suffix_array.select("place", "head", "min_length", position.alias("position"))
    )
    return full_matches.union(partial_matches).select("position.*", "length")


def _build_suffixes(spans: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per span line, with the ``min_length`` of a run starting there and the prefix to compare.

    The prefix, ``head``, is the line itself plus the shortest following run that reaches ``min_chars``. Anything a
    repeat covers beyond that is also covered by the repeat starting on the next line.
    """
    lines = spans.selectExpr(
        "position AS sequence", "total_chars", "posexplode(lines) AS (offset, entry)"
    )
    lines = lines.select("*", "entry.*")
    span_window = Window.partitionBy("sequence")
    lines = lines.withColumn(
        "before", F.sum("chars").over(span_window.orderBy("offset")) - col("chars")
    )
    char_window = span_window.orderBy("before")
    lines = lines.withColumn(
        "shortest",
        collect_list("symbol").over(char_window.rangeBetween(0, max(min_chars, 1) - 1)),
    )
    next_run = coalesce(lead("shortest").over(char_window), array())
    return lines.select(
        "sequence",
        "offset",
        "symbol",
        array_prepend(next_run, col("symbol")).alias("head"),
        when(col("total_chars") - col("before") >= min_chars, size("shortest")).alias(
            "min_length"
        ),
    )
