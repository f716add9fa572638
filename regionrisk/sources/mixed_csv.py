"""Read CSV files whose headers differ from file to file.

Spark's CSV reader maps the columns of all files by position. Here each file is read as one row of text, split into
records and mapped by its own header using built-in expressions, with no shuffle. Each file must fit in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from regionrisk.functions.sql_text import Schema
from regionrisk.operators.shape import cast_to_schema, with_column_evaluated_once
from regionrisk.sources.table_files import require_input

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?>(?:"[^"]*+")*+[^,\r\n]*+)'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"


def read_whole_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read each CSV file in a directory as one row of ``file_path`` and ``csv_text``."""
    files = spark.read.text(
        require_input(spark, directory), wholetext=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    return files.selectExpr("_metadata.file_path", "value AS csv_text")


def parse_csv_texts(
    files: DataFrame,
    passthrough_cols: Sequence[str],
    schema: Schema,
    headers: Mapping[str, str],
    defaults: Mapping[str, str],
) -> DataFrame:
    """Parse ``csv_text`` into one row per record, with ``passthrough_cols`` followed by the columns of ``schema``.

    ``headers`` maps exact header names to column names. A column missing from a file's header takes its value from
    ``defaults`` or is null. Empty or missing fields, and values that cannot be cast, become null.
    """
    header_by_column = {column: header for header, column in headers.items()}
    split_df = _with_header(files)
    positions = array(
        *[
            array_position("_header", header_by_column.get(name, name)).cast("int")
            for name in schema
        ]
    )
    records_df = (
        split_df.select(*passthrough_cols, "_records", positions.alias("_places"))
        .select(
            *passthrough_cols,
            "_places",
            posexplode("_records").alias("_record_no", "_record"),
        )
        .filter("_record_no > 0")
        .withColumn("_fields", _fields(col("_record")))
    )

    def extract_field(index: int, name: str) -> Column:
        position = get("_places", index)
        return (
            when(position > 0, get("_fields", position - 1))
            .otherwise(defaults.get(name))
            .alias(name)
        )

    return cast_to_schema(
        records_df.select(
            *passthrough_cols,
            *[extract_field(index, name) for index, name in enumerate(schema)],
        ),
        schema,
    )


def describe_csv_texts(files: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return each file's ``passthrough_cols``, its header names as ``columns``, and its ``record_count``."""
    return _with_header(files).selectExpr(
        *passthrough_cols,
        "coalesce(array_compact(_header), array()) columns",
        "greatest(size(_records) - 1L, 0) record_count",
    )


def _with_header(files: DataFrame) -> DataFrame:
    records = regexp_extract_all(
        regexp_replace("csv_text", f"^{_BYTE_ORDER_MARK}", ""), lit(_RECORD_PATTERN), 0
    )
    split_df = with_column_evaluated_once(files, "_records", records)
    return with_column_evaluated_once(split_df, "_header", _fields(get("_records", 0)))


def _fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return transform(
        when(record.contains('"'), quote_aware_fields).otherwise(split(record, ",")),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'(?s)^"(.*)"', "$1"), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
