"""Helpers for running jobs: checkpointing, bounded collects and concurrent actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="regionrisk-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder, for runs without an output folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_columns(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, so repeated reads of a wide table benefit from column pruning."""
    path = new_scratch_path(frame.sparkSession, "columns")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and return it with its row count, computed in the same pass."""
    observation = Observation()
    materialized = materialize(frame.observe(observation, expr("count(*) AS rows")))
    return materialized, observation.get["rows"]


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"More than {max_rows} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows.

    Converting through Arrow embeds the rows in the plan as a local relation, so no Python worker is needed.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
