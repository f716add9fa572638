"""A merge-on-read table on plain files, with atomic commits.

A merge writes only its own rows to a new directory, then commits a manifest of the current directories. Its cost is
therefore independent of table size, and an interruption leaves either the old snapshot or the new one. Readers resolve
the rows affected by later merges; ``compact`` persists that result. Data is never overwritten or deleted;
``current_folders`` tells a retention job what to keep.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from regionrisk.functions.sql_text import to_ddl
from regionrisk.operators.joins import split_by_bloom_filter
from regionrisk.sources.filesystem import CommitLog, HadoopPath
from regionrisk.sources.table_files import READ_OPTIONS, WRITE_OPTIONS

_EMPTY_MANIFEST = {"folders": [], "merges": 0, "batch": None}


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table at ``path``. Supports one writer at a time.

    ``resolve`` reduces row versions to the current rows, for example by keeping the latest or summing them. It must
    handle each value of the non-null ``keys`` independently and accept its own output as part of its input.
    The keys are SQL expressions and may identify groups of rows rather than unique rows.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read the latest snapshot. Rows that a Bloom filter shows to have no updates are scanned but not resolved."""
        return self._resolved(self._committed())

    def merge(self, changes: DataFrame, batch_id: str | None = None) -> bool:
        """Merge ``changes``, evaluating them once. Skip the merge and return False if ``batch_id`` is already committed."""
        commit_log = self._log()
        if batch_id is not None and self._has_batch(commit_log, batch_id):
            return False
        manifest = commit_log.state or _EMPTY_MANIFEST
        self._commit(
            commit_log,
            self.resolve(changes),
            manifest | {"merges": manifest["merges"] + 1, "batch": batch_id},
        )
        return True

    def compact(self) -> None:
        """Rewrite the current snapshot into one directory so that reads need only a scan."""
        commit_log = self._log()
        if commit_log.state and len(commit_log.state["folders"]) > 1:
            self._commit(
                commit_log,
                self._resolved(commit_log.state),
                commit_log.state | {"folders": []},
            )

    def has_batch(self, batch_id: str) -> bool:
        """Return whether a merge with this batch ID has been committed."""
        return self._has_batch(self._log(), batch_id)

    def merge_count(self) -> int:
        """Return the number of committed merges."""
        return (self._log().state or _EMPTY_MANIFEST)["merges"]

    def current_folders(self) -> list[str]:
        """Return the data directories of the latest commit, oldest first. All others are superseded."""
        return [f"{self.path}/{data_dir}" for data_dir in self._committed()["folders"]]

    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_commits")

    def _committed(self) -> dict:
        manifest = self._log().state
        if manifest is None:
            raise FileNotFoundError(f"Missing input: no stored table at {self.path}")
        return manifest

    def _resolved(self, manifest: dict) -> DataFrame:
        def load(data_dirs: list[str]) -> DataFrame:
            reader = self.spark.read.options(**READ_OPTIONS[self.file_format])
            return reader.load(
                [f"{self.path}/{data_dir}" for data_dir in data_dirs],
                self.file_format,
                to_ddl(manifest["schema"]),
            )

        base_df = load(manifest["folders"][:1])
        if len(manifest["folders"]) == 1:
            return base_df
        updates_df = load(manifest["folders"][1:])
        candidate_df, unchanged_df = split_by_bloom_filter(
            base_df, updates_df, self.keys
        )
        return unchanged_df.unionByName(
            self.resolve(candidate_df.unionByName(updates_df))
        ).select(*manifest["schema"])

    def _commit(self, commit_log: CommitLog, df: DataFrame, manifest: dict) -> None:
        data_dir = f"data/{uuid.uuid4().hex}"
        df.write.options(**WRITE_OPTIONS[self.file_format]).save(
            f"{self.path}/{data_dir}", self.file_format
        )
        # A commit records only its own batch ID, so write a marker file for the previous batch before superseding it.
        if commit_log.state and commit_log.state["batch"] is not None:
            self._receipt(commit_log.state["batch"]).write_json(
                {"batch": commit_log.state["batch"]}
            )
        commit_log.append(
            manifest
            | {"schema": dict(df.dtypes), "folders": [*manifest["folders"], data_dir]}
        )

    def _has_batch(self, commit_log: CommitLog, batch_id: str) -> bool:
        return (commit_log.state or _EMPTY_MANIFEST)[
            "batch"
        ] == batch_id or self._receipt(batch_id).exists()

    def _receipt(self, batch_id: str) -> HadoopPath:
        return HadoopPath(
            self.spark,
            f"{self.path}/_batches/{hashlib.sha256(batch_id.encode()).hexdigest()}.json",
        )
