"""DataFrame operators for schema alignment, reshaping and partitioning."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode
from pyspark.sql.types import NumericType

from regionrisk.functions.numbers import try_cast_number, try_parse_as
from regionrisk.functions.sql_text import Schema, quoted
from regionrisk.runtime import create_small_dataframe

COLUMN_NAME = "column_name"
VALUE = "value"


def find_missing_columns(df: DataFrame, required_cols: Iterable[str]) -> list[str]:
    """Return the names of the required columns that are missing from ``df``."""
    existing_cols = set(df.columns)
    return [name for name in required_cols if name not in existing_cols]


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``ValueError`` listing all missing required columns."""
    if missing_cols := find_missing_columns(df, required_cols):
        raise ValueError(f"The table lacks required columns: {', '.join(missing_cols)}")
    return df


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def with_default_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Existing columns are unchanged, including their nulls."""
    missing_cols = find_missing_columns(df, defaults)
    return (
        df.withColumns({name: defaults[name] for name in missing_cols})
        if missing_cols
        else df
    )


def reorder_columns(df: DataFrame, leading_cols: Iterable[str]) -> DataFrame:
    """Move any ``leading_cols`` that exist to the front, keeping the remaining columns in their original order."""
    positions = {name: index for index, name in enumerate(leading_cols)}
    return df.selectExpr(
        *map(
            quoted,
            sorted(df.columns, key=lambda name: positions.get(name, len(positions))),
        )
    )


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast the columns listed in ``schema`` to their declared types. Values that cannot be cast become null."""
    numeric_cols = set(get_numeric_columns(df))

    def cast_column(name: str) -> Column:
        col = F.col(quoted(name))
        return (
            try_cast_number(col, schema[name])
            if name in numeric_cols
            else try_parse_as(col.cast("string"), schema[name])
        )

    casts = {
        name: cast_column(name)
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``id_cols``, ``column_name`` and ``value``.

    Without ``id_cols``, a null placeholder row is added per column so that it appears in aggregates even when the
    input is empty.
    """
    long_df = df.unpivot(
        [*map(quoted, id_cols)], [*map(quoted, columns)], COLUMN_NAME, VALUE
    )
    if id_cols:
        return long_df
    placeholder_df = create_small_dataframe(
        df.sparkSession, [[name] for name in columns], f"{COLUMN_NAME} string"
    )
    return union_by_name([long_df, placeholder_df])


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however many downstream filters reference it.

    Catalyst inlines a regular column's expression into every filter it pushes down. It cannot inline the output of
    a generator, so ``explode`` acts as an optimisation barrier.
    """
    return df.select("*", explode(array(expr)).alias(name))


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key to spread expensive rows over all cores, if the input has too few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, key)
