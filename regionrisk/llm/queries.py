"""Queries that run each corpus operator with production settings, given a Spark session and an input directory."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from regionrisk.llm.batches import lengths_to_bounds
from regionrisk.llm.decontamination import find_leaks
from regionrisk.llm.encoding import get_tokenizer_path
from regionrisk.llm.html_extraction import extract_main_text
from regionrisk.llm.jaccard_join import JaccardJoin
from regionrisk.llm.license_scan import scan_licenses
from regionrisk.llm.license_templates import COMMON_NAMES
from regionrisk.llm.line_dedup import remove_repeated_lines
from regionrisk.llm.packing import pack_by_retrieval
from regionrisk.llm.quality import QualityRules, assess_quality, fit_line_model
from regionrisk.llm.secret_scan import GENERIC_RULES, scan_secrets
from regionrisk.llm.token_counts import UnigramVocabulary, count_tokens
from regionrisk.llm.token_store import read_tokens, write_tokens
from regionrisk.runtime import new_scratch_path

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
PACKED_END_ID, STORED_END_ID = 1, 0

# DuckDB SQL equivalent of ``near_duplicate_components``.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.size + b.size - common)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents`` or ``pages``, repartitioning a single small file because it may have only one row group."""
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if df.rdd.getNumPartitions() <= cores and len(df.inputFiles()) == 1
        else df
    )


def fit_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityRules:
    """Return the default quality rules, with a line model trained on the documents that appear in ``labels``."""
    return QualityRules(fit_line_model(docs, read_table(spark, data_dir, "labels")))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token ids and their CRC-32."""
    pieces = pack_by_retrieval(
        docs, get_tokenizer_path(BYTE_TOKENIZER_FILE), PACKED_END_ID
    )
    checksum = crc32("token_bytes").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("token_bytes")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest for generic secret kinds, plus the spans of all detected secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    return JaccardJoin(
        read_corpus(spark, data_dir), width=3, min_percent=90
    ).components()


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path(PIECE_VOCABULARY_FILE)
    )
    return count_tokens(read_corpus(spark, data_dir), vocabulary)


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter decision and content share."""
    docs = read_corpus(spark, data_dir)
    assessments = assess_quality(docs, fit_quality_rules(spark, docs, data_dir))
    with_counts = assessments.withColumn(
        "n_boilerplate_lines", size("boilerplate_lines").cast("long")
    )
    return with_counts.drop("boilerplate_lines").withColumnRenamed(
        "fails_rules", "base_failed"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum edit distance."""
    leaks = find_leaks(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
        "array_min(leaks.edits) AS min_edits",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, length and token id CRC-32."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        bounds = lengths_to_bounds(id_lists.value_lengths().to_numpy())
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)], pa.int64()
        )

    path = output_dir or new_scratch_path(spark, "token-store")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(BYTE_TOKENIZER_FILE),
        STORED_END_ID,
    )
    checksum = arrow_udf(compute_checksums, "long")("token_ids").alias("ids_crc32")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", checksum)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mentions of the three most common licences, all licence labels and top match score."""

    def format_labels(licenses_column: str) -> Column:
        return array_join(sort_array(array_distinct(f"{licenses_column}.label")), ",")

    common = F.filter(
        "licenses",
        lambda match: match.template.isin([template.name for template in COMMON_NAMES]),
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "common", common
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("common").cast("long").alias("n_base"),
        array_min("common.start").alias("first_word"),
        array_max("common.start").alias("last_word"),
        format_labels("common").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and count the lines removed from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_lines(docs, removed_column="lost")
    return deduplicated.select(
        "doc_id", "text", size("lost").cast("long").alias("n_removed_lines")
    )
