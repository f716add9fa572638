"""Extract the record list from JSON API responses with varying envelope formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from regionrisk.functions.json_values import (
    ROOT_PATH,
    allow_duplicate_keys,
    parse_document,
    scalar_to_string,
)
from regionrisk.functions.numbers import try_parse_as
from regionrisk.functions.sql_text import Schema, to_ddl, quoted
from regionrisk.operators.shape import with_column_evaluated_once

# Keys under which open-data APIs return their records, in lookup order.
TOP_LEVEL_KEYS = ("data", "result", "results", "items", "records", "rows")
CONTAINER_KEYS = ("data", "result", "results")
NESTED_KEYS = ("content", "rows", "items", "records", "data")

ROOT_LIST_PATH = "$"
LIST_PATHS = (
    ROOT_LIST_PATH,
    *TOP_LEVEL_KEYS,
    *(f"{outer}.{inner}" for outer in CONTAINER_KEYS for inner in NESTED_KEYS),
)


def parse_envelopes(responses: DataFrame, fields: Schema | None) -> DataFrame:
    """Parse each response's ``body`` once and add its records and envelope metadata as columns.

    The new columns are ``is_json``; ``list_path``, the first of ``LIST_PATHS`` that holds an array; ``records`` and
    ``record_count``, both null if no array is found; and ``announced_total``, the dataset size if the response
    reports it. If ``fields`` is None, each record is a map of all its fields.
    """
    allow_duplicate_keys(responses.sparkSession)
    parsed = with_column_evaluated_once(
        responses, "_document", parse_document(col("body"))
    )
    when_clauses = " ".join(
        f"WHEN try_variant_get(_document, '{_to_json_path(path)}', 'array<boolean>') IS NOT NULL THEN '{path}'"
        for path in LIST_PATHS
    )
    with_list_path = with_column_evaluated_once(
        parsed, "list_path", expr(f"CASE {when_clauses} END")
    )

    def build_array_expr(element_type: str) -> str:
        path = (
            f"'{ROOT_PATH}' || if(list_path = '{ROOT_LIST_PATH}', '', '.' || list_path)"
        )
        return f"try_variant_get(_document, {path}, 'array<{element_type}>')"

    return with_list_path.selectExpr(
        *map(quoted, responses.columns),
        "_document IS NOT NULL AS is_json",
        "list_path",
        f"{build_array_expr(_build_record_type(fields))} AS records",
        f"array_size({build_array_expr('boolean')}) AS record_count",
        f"try_variant_get(_document, '{ROOT_PATH}.meta.total_record', 'bigint') AS announced_total",
    )


def explode_records(
    parsed: DataFrame, fields: Schema, keep_columns: Sequence[str]
) -> DataFrame:
    """Explode parsed responses into one row per record, with ``keep_columns``, ``record_no`` and the typed fields.

    A field that is missing or cannot be cast to its type is null. A field whose name collides with one of
    ``keep_columns`` or ``record_no`` is prefixed with an underscore.
    """
    # An inner explode would add a filter on the array, which extracts the records two more times.
    exploded = parsed.selectExpr(
        *keep_columns, "posexplode_outer(records) AS (record_no, _record)"
    ).filter("record_no >= 0")
    typed_columns = []
    for name, data_type in fields.items():
        value = col("_record")[name]
        output_name = (
            f"_{name}" if name.lower() in (*keep_columns, "record_no") else name
        )
        typed_columns.append(
            (
                scalar_to_string(value)
                if data_type == "string"
                else try_parse_as(value, data_type)
            ).alias(output_name)
        )
    return exploded.select(*keep_columns, "record_no", *typed_columns)


def _build_record_type(fields: Schema | None) -> str:
    if fields is None:
        return "map<string, variant>"
    return f"struct<{to_ddl({name: 'variant' if data_type == 'string' else 'string' for name, data_type in fields.items()})}>"


def _to_json_path(list_path: str) -> str:
    return ROOT_PATH if list_path == ROOT_LIST_PATH else f"{ROOT_PATH}.{list_path}"
