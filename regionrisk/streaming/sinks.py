"""Streaming sinks that write to a folder holding both the output table and the checkpoint used to resume the query."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from regionrisk.functions.sql_text import Schema
from regionrisk.sources.stored_table import StoredTable
from regionrisk.sources.table_files import read_table, write_table

BATCH_ID_COLUMN = "micro_batch"
# Compact a table once it has this many folders, to bound the merge work done on read.
COMPACTION_THRESHOLD = 100


def merge_stream(
    stream_df: DataFrame,
    folder: str,
    interval: str | None,
    table: StoredTable,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Merge every micro-batch into a stored table exactly once, even if it is replayed after a restart.

    ``transform`` is applied to each micro-batch. If it is omitted, the batch ID is added as ``BATCH_ID_COLUMN``,
    which suits a streaming aggregation: its new totals then replace the earlier ones.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = (
            transform(batch_df)
            if transform
            else batch_df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("bigint"))
        )
        if not table.merge(changes_df, f"micro-batch {batch_id}"):
            # A streaming aggregation commits its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        if len(table.current_folders()) >= COMPACTION_THRESHOLD:
            table.compact()

    return (
        _checkpointed_writer(stream_df, folder, interval)
        .foreachBatch(merge_batch)
        .start()
    )


def append_deduplicated(
    stream_df: DataFrame, folder: str, interval: str | None
) -> StreamingQuery:
    """Append each distinct row of a stream to a Parquet table exactly once, in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. A replayed micro-batch keeps its original timestamp and overwrites its own partition.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    distinct_df = timestamped_df.groupBy(stream_df.columns).agg(
        expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            batch_df.filter("_is_new").drop("_is_new"),
            f"{folder}/table/{BATCH_ID_COLUMN}={batch_id}",
            "parquet",
        )

    return (
        _checkpointed_writer(distinct_df, folder, interval)
        .foreachBatch(append_batch)
        .start()
    )


def read_appended_table(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read a table written by ``append_deduplicated``."""
    return read_table(spark, f"{folder}/table", schema, "parquet").drop(BATCH_ID_COLUMN)


def _checkpointed_writer(
    stream_df: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/progress"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
