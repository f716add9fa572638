"""File listing and small metadata file I/O on Spark's configured file system. Table data is never read or written here."""

import json
import re
import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively list the data files in ``paths`` as ``file_path``, ``file_size`` and ``file_modification_time``."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI to one that Arrow's file systems can resolve inside a task."""
    return re.sub(r"^s3[an]:", "s3:", uri)


def parse_partition_columns(path: str) -> list[str]:
    """Return the partition column names from the ``name=value`` directories in a file path."""
    return re.findall(r"/([^/=]+)=[^/]*(?=/)", path)


class HadoopPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._files.isDirectory(self._path)

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(
            self._files.globStatus(
                self._jvm.org.apache.hadoop.fs.Path(self._path, pattern)
            )
            or []
        )

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def parquet_columns(self) -> list[str] | None:
        """Return the footer and partition columns of this Parquet file or the directory's first one, or None if none."""
        status = self._files.getFileStatus(self._path)
        while status is not None and status.isDirectory():
            status = self._first_visible(status.getPath())
        if status is None:
            return None
        parquet = self._jvm.org.apache.parquet
        metadata_filter = (
            parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )
        footer = parquet.hadoop.ParquetFileReader.readFooter(
            self._files.getConf(), status, metadata_filter
        )
        schema = footer.getFileMetaData().getSchema()
        data_columns = [
            schema.getFieldName(index) for index in range(schema.getFieldCount())
        ]
        return data_columns + parse_partition_columns(status.getPath().toString())

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Write a small JSON file, overwriting any existing file."""
        self._write(self._path, content)

    def create_json(self, content: dict) -> None:
        """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        self._write(temp_path, content)
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    def _first_visible(self, directory):
        entries = self._files.listStatus(directory)
        return next(
            (
                entry
                for entry in entries
                if not entry.getPath().getName().startswith(("_", "."))
            ),
            None,
        )

    def _write(self, path, content: dict) -> None:
        stream = self._files.create(path, True)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()


class CommitLog:
    """A directory of sequentially numbered JSON commits, where the latest holds the current state.

    Appends are atomic and fail if another writer has committed since this log was opened.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark, self._folder = spark, directory
        self._length = self._find_length()
        self.state: dict | None = (
            self._entry(self._length).read_json() if self._length else None
        )

    def append(self, state: dict) -> None:
        """Commit ``state`` as the current state."""
        self._entry(self._length + 1).create_json(state)
        self._length += 1
        self.state = state

    def _find_length(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no directory listing is needed."""
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda version: not self._entry(version).exists(),
        )

    def _entry(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/{version:010d}.json")
