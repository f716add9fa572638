"""Batch and streaming readers for the raw input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from regionrisk.functions.sql_text import to_ddl
from regionrisk.operators.shape import with_default_columns
from regionrisk.sources.documents import read_documents, stream_documents
from regionrisk.sources.filesystem import HadoopPath, list_files
from regionrisk.sources.schemas import (
    DISASTER_HEADERS,
    HAZARD_HEADERS,
    RAW_TABLES,
    WEATHER_DOCUMENT,
    get_required_columns,
)
from regionrisk.sources.table_files import read_csv_by_name

EXPORT_HEADERS = DISASTER_HEADERS | HAZARD_HEADERS

# Streams process a backlog in micro-batches of at most this size, which limits the work lost on interruption.
MAX_BATCH_BYTES = 256 * 2**30

# By default a stream ignores files a week older than the newest one, such as backfills with preserved timestamps.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class RawTables:
    """Reads the tables in ``schemas.RAW_TABLES`` with their declared schemas.

    Each table is a file or directory named ``NAME.parquet`` or, for agency exports, ``NAME.csv``. Weather documents
    may also be JSON files in a ``weather_docs`` landing directory. A missing required column raises an error.
    Only the first file is checked here; ``plans.source_check`` validates all files.
    """

    spark: SparkSession
    folder: str
    max_batch_bytes: int = MAX_BATCH_BYTES

    def __getitem__(self, name: str) -> DataFrame:
        schema, (path, file_format) = RAW_TABLES[name], self.locate(name)
        if file_format == "json":
            return read_documents(self.spark, path, WEATHER_DOCUMENT)
        if file_format == "parquet":
            _require_columns(name, HadoopPath(self.spark, path).parquet_columns())
            return self.spark.read.schema(to_ddl(schema)).parquet(path)
        csv_df = read_csv_by_name(self.spark, path, schema, EXPORT_HEADERS)
        _require_columns(name, csv_df.columns)
        null_defaults = {
            column: lit(None).cast(dtype) for column, dtype in schema.items()
        }
        return with_default_columns(csv_df, null_defaults).select(*schema)

    def stream(self, name: str) -> DataFrame:
        """Stream a Parquet table's existing and new files, or the document versions in a landing directory."""
        path, file_format = self.locate(name)
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.max_batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
        )
        if file_format == "json":
            return stream_documents(self.spark, reader, path, WEATHER_DOCUMENT)
        if file_format != "parquet":
            raise ValueError(f"{path} cannot be streamed; store it as Parquet")
        _require_columns(name, HadoopPath(self.spark, path).parquet_columns())
        # The file stream source accepts a single file only when its path is a glob pattern.
        return reader.schema(to_ddl(RAW_TABLES[name])).parquet(
            f"{self.folder}/{name}.{{parquet}}"
        )

    def locate(self, name: str) -> tuple[str, str]:
        """Return a table's path and file format."""
        paths_by_format = {
            "parquet": f"{self.folder}/{name}.parquet",
            "csv": f"{self.folder}/{name}.csv",
        }
        if name == "weather_docs":
            paths_by_format["json"] = f"{self.folder}/{name}"
        for file_format, path in paths_by_format.items():
            if HadoopPath(self.spark, path).exists():
                return path, file_format
        raise FileNotFoundError(f"Missing input: no table {name} in {self.folder}")

    def is_landing_folder(self, name: str) -> bool:
        """Return whether the table is a directory of JSON documents."""
        return self.locate(name)[1] == "json"

    def fingerprint(self, table_names: Sequence[str]) -> str:
        """Hash the tables' file metadata to detect added, removed or rewritten files without reading their contents."""
        files = list_files(self.spark, [self.locate(name)[0] for name in table_names])
        return files.selectExpr(
            "concat_ws('-', count(*), hex(bit_xor(xxhash64(*))))"
        ).first()[0]


def _require_columns(name: str, actual_columns: Sequence[str] | None) -> None:
    if actual_columns is not None and (
        missing := [
            column
            for column in get_required_columns(name)
            if column not in actual_columns
        ]
    ):
        raise ValueError(f"{name} lacks {', '.join(missing)}")
