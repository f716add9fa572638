"""Write tables as CSV, JSON or Parquet directories and read them back losslessly."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from regionrisk.functions.sql_text import Schema, to_ddl
from regionrisk.operators.shape import cast_to_schema
from regionrisk.runtime import run_concurrently
from regionrisk.sources.filesystem import HadoopPath

log = logging.getLogger(__name__)

_SPARK_OUTPUT_GLOB = "{part-*,_*,.*.crc}"
# Matches a line that opens a quoted field without closing it.
_UNCLOSED_QUOTE_PATTERN = (
    r'^\uFEFF?(?:(?:(?:"[^"]*+")++|(?!"))(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'
)
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_CSV_OPTIONS = {"header": True, "escape": '"', **_TIMESTAMP_OPTIONS}

WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}
READ_OPTIONS = {
    # Nulls are written as empty fields and empty strings as "". Spark distinguishes them only if nullValue is neither.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\0",
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}


class TableShape(NamedTuple):
    """Row and column counts of a written table."""

    row_count: int
    column_count: int


def require_input(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"Missing input: {path}")
    return path


def write_table(frame: DataFrame, path: str, file_format: str) -> TableShape:
    """Write a table in parallel and count its rows in the same pass.

    Overwrites previous Spark output, whether complete or partial, but refuses to overwrite anything else.
    """
    target = HadoopPath(frame.sparkSession, path)
    if target.exists() and not (
        target.is_folder() and target.count("*") == target.count(_SPARK_OUTPUT_GLOB)
    ):
        raise FileExistsError(
            f"Will not replace {path}, which is not an earlier output"
        )
    observation = Observation()
    writer = frame.observe(observation, expr("count(*) AS rows")).write.options(
        **WRITE_OPTIONS[file_format]
    )
    writer.save(path, file_format, "overwrite")
    shape = TableShape(observation.get["rows"], len(frame.columns))
    log.info("Wrote %s: %d rows, %d columns", path, *shape)
    return shape


def write_tables(
    spark: SparkSession,
    builders: Mapping[str, Callable[[], DataFrame]],
    root: str,
    file_format: str,
) -> dict[str, TableShape]:
    """Build and write independent tables concurrently, each to ``root/<name>``."""

    def build_and_write(name: str) -> TableShape:
        return write_table(builders[name](), f"{root}/{name}", file_format)

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in builders]
            ),
        )
    )


def read_table(
    spark: SparkSession, path: str, schema: Schema, file_format: str
) -> DataFrame:
    """Read a table with exactly the declared columns. A CSV header that does not match the schema raises an error."""
    reader = spark.read.options(**READ_OPTIONS[file_format])
    return reader.load(require_input(spark, path), file_format, to_ddl(schema))


def csv_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Return a reader for the CSV at ``path`` that splits large files across tasks when it is safe to do so.

    Files with line breaks inside quoted fields are not splittable, so a quick parallel scan checks for them
    first. Spark's own output needs no splitting because it already has one file per writer task.
    """
    reader = spark.read.format("csv").options(**READ_OPTIONS["csv"])
    if HadoopPath(spark, f"{path}/_SUCCESS").exists():
        return reader
    unclosed_quotes_df = spark.read.text(path).filter(
        col("value").contains('"') & col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    return reader.option("multiLine", not unclosed_quotes_df.isEmpty())


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: Schema,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all columns in the CSV header and rename them using the ``headers`` mapping.

    Columns declared in ``schema`` are cast to their types, with null for invalid values; the rest remain strings.
    """
    raw_df = csv_reader(spark, require_input(spark, path)).load(path)
    return cast_to_schema(raw_df.withColumnsRenamed(dict(headers or {})), schema)


@dataclass(frozen=True, eq=False)
class CsvTable:
    """A CSV table shared between jobs, defined by its directory under an output root, schema and sort order."""

    folder: str
    schema: Schema
    order: Sequence[str]

    @property
    def name(self) -> str:
        """The last path component of ``folder``."""
        return self.folder.rpartition("/")[2]

    def ordered(self, frame: DataFrame) -> DataFrame:
        """Sort the rows in the table's output order."""
        return frame.orderBy(
            [asc_nulls_last(name) for name in self.order if name in frame.columns]
        )

    def write(
        self, frame: DataFrame, root: str, *, is_ordered: bool = False
    ) -> TableShape:
        """Write the rows in sort order. Sorting samples its input first, so materialize expensive inputs beforehand."""
        return write_table(
            frame if is_ordered else self.ordered(frame), f"{root}/{self.folder}", "csv"
        )

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table, requiring exactly the declared columns."""
        return read_table(spark, f"{root}/{self.folder}", self.schema, "csv")

    def read_as_found(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table, allowing missing or extra columns."""
        return read_csv_by_name(spark, f"{root}/{self.folder}", self.schema)
