"""Store token ids as Parquet list columns, laid out for selective document lookups and length-only reads.

A store has two tables. ``tokens`` has one row per document, sorted by id, with one file per shard. ``shards`` has one
row per shard with its id range and global token offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from regionrisk.llm.batches import iter_slices
from regionrisk.llm.encoding import Encoder
from regionrisk.llm.frames import as_long_id, share, as_valid_text

# Limits the size of the shard table, which is broadcast and whose cumulative sum runs in a single task.
MAX_SHARDS = 1_000_000

_TOKEN_SCHEMA = "doc_id long, n_tokens long, start_in_shard long, token_ids array<int>"
_SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, shard_start long"


@dataclass(frozen=True)
class StoreLayout:
    """Parquet encoding, compression, row group and page settings.

    Token ids use ``dictionary`` or ``delta`` encoding; document ids, lengths and offsets always use delta encoding.
    The page indexes store min/max statistics for each page, so a filter on ``doc_id`` can skip files, row groups and
    pages.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding must be 'dictionary' or 'delta', not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "8",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: StoreLayout = StoreLayout(),
    shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each document, append ``end_id`` and write a new store. Fails if the store already exists.

    Documents are range-partitioned by id into ``shards`` shards, which defaults to the number of shuffle partitions.
    Null or empty text yields only ``end_id``. No rows are dropped: duplicate ids are ordered by text hash, and null
    ids sort last.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if shards > MAX_SHARDS:
        raise ValueError(f"A store has at most {MAX_SHARDS} shards")
    encoder = share(spark, Encoder(tokenizer_path))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_slices(batch["text"]):
                token_ids, bounds = encoder.value.encode(texts, end_id)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[: len(texts)],
                        "n_tokens": np.diff(bounds),
                        "start_in_shard": token_offset + bounds[:-1],
                        "token_ids": pa.ListArray.from_arrays(
                            bounds.astype(np.int32), token_ids.view(np.int32)
                        ),
                    }
                )
                doc_ids = doc_ids[len(texts) :]
                token_offset = token_offset + len(token_ids)

    texts_df = docs.select(
        as_long_id(id_column).alias("doc_id"), as_valid_text(text_column).alias("text")
    )
    sort_cols = [asc_nulls_last("doc_id"), "text_hash"]
    partitioned_df = texts_df.withColumn(
        "text_hash", xxhash64("text")
    ).repartitionByRange(shards, *sort_cols)
    tokens_df = partitioned_df.sortWithinPartitions(*sort_cols).mapInArrow(
        encode_shard, _TOKEN_SCHEMA
    )
    writer = tokens_df.withColumn("shard", spark_partition_id()).write
    writer.options(**layout.writer_options()).parquet(f"{path}/tokens")
    _compute_shard_metadata(_read_token_files(spark, path)).write.parquet(
        f"{path}/shards"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` and ``n_tokens`` are pushed down to the page indexes; ``token_ids`` is read only if selected.
    """
    shard_offsets_df = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "shard_start")
    )
    tokens_df = _read_token_files(spark, path).join(
        broadcast(shard_offsets_df), "shard"
    )
    return tokens_df.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "token_ids"
    )


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_TOKEN_SCHEMA}, shard int").parquet(f"{path}/tokens")


def _compute_shard_metadata(tokens_df: DataFrame) -> DataFrame:
    shards_df = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shards_df.withColumn(
        "shard_start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )
