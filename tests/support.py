"""Shared test helpers for running SQL statements and comparing tables."""

import json
import math
import os
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from regionrisk.functions.sql_text import Schema, to_ddl
from regionrisk.sources.schemas import RAW_TABLES


class TaskLog:
    """A JSON Lines log that tasks append to and the test reads afterwards."""

    def __init__(self, path: Path):
        self._path = path
        path.touch()

    def add(self, entry) -> None:
        with self._path.open("a") as log_file:
            log_file.write(json.dumps(entry) + "\n")

    def entries(self) -> list:
        return [json.loads(line) for line in self._path.read_text().splitlines()]


def data_folder(scale: str) -> str:
    """Return the directory of the shared raw tables for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is either a schema or the name of a raw table."""
    schema = RAW_TABLES[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(to_ddl(schema))
    )


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    data_type: str,
    values: Iterable,
) -> list:
    """Apply a column function to values of the given SQL type and return the results in input order."""
    df = make_df(spark, {"input": data_type}, [{"input": value} for value in values])
    return [row[0] for row in df.select(expression(df["input"])).collect()]


def append_raw_file(folder: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a raw table."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(RAW_TABLES[table_name], rows),
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_raw_rows(folder: str, table_name: str) -> list[dict]:
    """Read the rows of a raw table without Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``folder``."""
    connection = duckdb.connect()
    for name in RAW_TABLES:
        path = Path(folder, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(sql))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order and comparing doubles with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema).simpleString() for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns_floats_last)), key=_sort_key
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, value != value, value if value == value else 0)
        for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
