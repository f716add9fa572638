"""Read and write a landing folder with one named UTF-8 JSON file per document.

Spark's writers generate their own file names and commit a whole job at once. A resumable download needs fixed names
and per-file commits, so each task writes every document as soon as it is fetched. Task retries are safe.
"""

import re
import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    try_url_decode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from regionrisk.functions.sql_text import Schema, to_ddl
from regionrisk.runtime import create_small_dataframe
from regionrisk.sources.filesystem import HadoopPath, to_arrow_uri
from regionrisk.sources.schemas import RAW_TABLES

# Holds a uniquely named copy of each document that overwrote another. Scans of the landing folder skip this subfolder.
VERSIONS_FOLDER = "_versions"

# Characters that are percent-encoded on disk: those that would allow path traversal, break a Hadoop path or hide the
# file, and non-ASCII characters, because a JVM without a UTF-8 locale silently skips such files.
_UNSAFE_CHARS_PATTERN = re.compile(r"^[._]|[%/\\:\x00-\x1f]")
_NON_ASCII_PATTERN = re.compile(r"[^\x00-\x7f]")


class LandingFolder:
    """Executor-side writer for a landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._address = to_arrow_uri(HadoopPath(spark, folder).uri())
        self._opened = None

    def put(self, file_name: str, text: str, *, keep_versions: bool = False) -> None:
        """Write one file, overwriting any existing file with the same name.

        A file stream reads each path only once. With ``keep_versions``, an overwrite is also written to
        ``VERSIONS_FOLDER`` so that the stream picks it up.
        """
        filesystem, root = self._open()
        name = _UNSAFE_CHARS_PATTERN.sub(_percent_encode, file_name)
        ascii_name = _NON_ASCII_PATTERN.sub(_percent_encode, name)
        # If another tool landed the file under its non-ASCII name, overwrite it instead of creating a duplicate.
        if (
            name != ascii_name
            and not filesystem.get_file_info(f"{root}/{name}").is_file
        ):
            name = ascii_name
        if keep_versions and filesystem.get_file_info(f"{root}/{name}").is_file:
            filesystem.create_dir(f"{root}/{VERSIONS_FOLDER}")
            self._write(f"{VERSIONS_FOLDER}/{uuid.uuid4().hex}-{ascii_name}", text)
        self._write(name, text)

    def _open(self) -> tuple[fs.FileSystem, str]:
        if self._opened is None:
            filesystem, root = self._opened = fs.FileSystem.from_uri(self._address)
            filesystem.create_dir(root)
        return self._opened

    def _write(self, name: str, text: str) -> None:
        filesystem, root = self._open()
        temp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(text.encode())
        filesystem.move(temp_path, f"{root}/{name}")


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name``, ``size_bytes`` and ``modified_at`` for each non-empty file without reading its content."""
    if not HadoopPath(spark, folder).exists():
        return create_small_dataframe(spark, [], to_ddl(RAW_TABLES["landed_files"]))
    return spark.read.load(folder, "binaryFile").select(
        _decode_file_name(),
        col("length").alias("size_bytes"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def read_documents(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read one row per JSON file, with ``doc_id``, ``file_name``, ``fetched_at`` and the ``schema`` fields.

    Unknown keys are ignored. Missing keys and the fields of a malformed file are null.
    """
    if not HadoopPath(spark, folder).exists():
        return create_small_dataframe(
            spark,
            [],
            f"doc_id bigint, file_name string, fetched_at timestamp_ntz, {to_ddl(schema)}",
        )
    return _scan_documents(spark.read, folder, schema)


def stream_documents(
    spark: SparkSession, reader: DataStreamReader, folder: str, schema: Schema
) -> DataFrame:
    """Stream every version of each file with the ``read_documents`` schema.

    The version with the latest ``fetched_at`` is the current one.
    """
    HadoopPath(spark, f"{folder}/{VERSIONS_FOLDER}").make_folder()
    replacements = _scan_documents(reader, f"{folder}/{VERSIONS_FOLDER}", schema)
    original_name = regexp_replace("file_name", "^[^-]*-", "")
    return _scan_documents(reader, folder, schema).union(
        replacements.withColumn("file_name", original_name)
    )


def _scan_documents(
    reader: DataFrameReader | DataStreamReader, folder: str, schema: Schema
) -> DataFrame:
    return reader.json(
        folder, to_ddl(schema), multiLine=True, pathGlobFilter="*.json"
    ).select(
        xxhash64("_metadata.file_name").alias("doc_id"),
        _decode_file_name(),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        *schema,
    )


def _percent_encode(match: re.Match) -> str:
    return "".join(f"%{byte:02X}" for byte in match.group().encode())


def _decode_file_name() -> Column:
    """Return a scanned file's original name. Decode twice, because Spark percent-encodes the on-disk name again."""

    def percent_decode(name: Column) -> Column:
        return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)

    return percent_decode(percent_decode(col("_metadata.file_name"))).alias("file_name")
