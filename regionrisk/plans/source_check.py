"""Validate that every source file has the required columns, so that a missing column is never published as zeros."""

import csv
import io
from collections.abc import Mapping, Sequence

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    collect_set,
    concat_ws,
    count,
    flatten,
    lit,
)

from regionrisk.operators.shape import union_by_name
from regionrisk.sources.filesystem import (
    to_arrow_uri,
    list_files,
    parse_partition_columns,
)
from regionrisk.sources.http_client import flat_map_rows
from regionrisk.sources.mixed_csv import describe_csv_texts
from regionrisk.sources.raw import EXPORT_HEADERS, RawTables
from regionrisk.sources.schemas import get_required_columns
from regionrisk.sources.table_files import csv_reader, require_input

# Maximum number of failed inputs listed in an error message.
_MAX_REPORTED_FAILURES = 1_000


def check_source(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str,
    required_columns: Sequence[str],
    header_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Check the columns of a CSV or Parquet source and return one result row.

    A column is missing if any file lacks it. Each file's CSV header or Parquet footer is read on the executors.
    ``header_aliases`` maps alternative column names to the required ones.
    """
    aliases = dict(header_aliases or {})

    def read_column_names(file_row: dict) -> list[dict]:
        filesystem, file_path = fs.FileSystem.from_uri(
            to_arrow_uri(file_row["file_path"])
        )
        if file_format == "parquet":
            column_names = pq.read_schema(file_path, filesystem=filesystem).names
        else:
            with io.TextIOWrapper(
                filesystem.open_input_stream(file_path),
                "utf-8-sig",
                "replace",
                newline="",
            ) as stream:
                column_names = next(filter(None, csv.reader(stream)), [])
        return [
            {
                "columns": [
                    aliases.get(column, column)
                    for column in column_names + parse_partition_columns(file_path)
                ]
            }
        ]

    file_schemas = flat_map_rows(
        list_files(spark, [require_input(spark, path)]),
        read_column_names,
        "columns array<string>",
    )
    reader = (
        spark.read.format("parquet")
        if file_format == "parquet"
        else csv_reader(spark, path)
    )
    count_df = reader.load(path, schema="_any string", enforceSchema=True).agg(
        count("*").alias("record_count")
    )
    source_diff = _with_column_diff(file_schemas, required_columns).agg(
        lit(name).alias("source_table"),
        *[
            flatten(collect_set(diff_column)).alias(diff_column)
            for diff_column in ("missing", "unused")
        ],
    )
    # Use a scalar subquery so the records are scanned only if the caller uses the count.
    return _build_check_results(
        source_diff.withColumns(
            {"file_id": lit(None).cast("bigint"), "record_count": count_df.scalar()}
        )
    )


def check_exports(
    name: str, files: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return one check result per CSV export in a DataFrame of ``file_id`` and ``csv_text``."""
    return _build_check_results(
        _with_column_diff(
            describe_csv_texts(files, ["file_id"]), required_columns
        ).withColumn("source_table", lit(name))
    )


def check_raw_tables(raw: RawTables, table_names: Sequence[str]) -> DataFrame:
    """Return one check result per raw table. All declared columns are required except the optional ones."""
    return union_by_name(
        check_source(
            raw.spark,
            name,
            *raw.locate(name),
            get_required_columns(name),
            EXPORT_HEADERS,
        )
        for name in table_names
    )


def require_checks_passed(check_results: DataFrame) -> None:
    """Raise ``ValueError`` if any input failed its check, listing the failed inputs and all their missing columns."""
    message_column = concat_ws(
        " ",
        "source_table",
        "file_id",
        lit("lacks"),
        array_join("missing_columns", ", "),
    )
    failures = (
        check_results.filter("NOT passed")
        .orderBy("source_table", "file_id")
        .select(message_column)
    )
    if failure_rows := failures.take(_MAX_REPORTED_FAILURES):
        raise ValueError("; ".join(message for (message,) in failure_rows))


def _with_column_diff(files: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    expected = lit(list(required_columns)).cast("array<string>")
    actual = array_remove("columns", "")
    return files.withColumns(
        {
            "missing": array_except(expected, actual),
            "unused": array_except(actual, expected),
        }
    )


def _build_check_results(diff_df: DataFrame) -> DataFrame:
    diff_exprs = [
        f"sort_array(array_distinct({diff_column})) AS {diff_column}_columns"
        for diff_column in ("missing", "unused")
    ]
    return diff_df.selectExpr(
        "source_table",
        "file_id",
        *diff_exprs,
        "record_count",
        "size(missing) = 0 AS passed",
    )
