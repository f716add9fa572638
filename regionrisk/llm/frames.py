"""DataFrame helpers shared by the corpus operators: input columns, row keys, salting and checkpointing."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    getbit,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from regionrisk.functions.sql_text import quoted
from regionrisk.llm.batches import release_memory
from regionrisk.runtime import materialize

# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1
# The salts present in a group are stored as a bitmask in a single long.
NUM_SALTS = 64


def as_long_id(name: str) -> Column:
    """Cast an id column to long."""
    return col(quoted(name)).cast("long")


def as_valid_text(name: str) -> Column:
    """Cast a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(quoted(name)).cast("string"), lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a document key that sorts by id, nulls last, and distinguishes different texts with the same id."""
    doc_id = coalesce(as_long_id(id_column), lit(NULL_ID_SENTINEL))
    return struct(
        doc_id.alias("id"), xxhash64(doc_id, col(quoted(text_column))).alias("hash")
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def salt(*cols: Column | str) -> Column:
    """Build a ``salt`` column that spreads a group's rows evenly by hashing the columns that distinguish them."""
    return pmod(xxhash64(*cols), lit(NUM_SALTS)).cast("byte").alias("salt")


def collect_salts() -> Column:
    """Aggregate a group's ``salt`` values into a ``salts`` bitmask."""
    return expr("bit_or(shiftleft(1L, salt)) AS salts")


def join_salted(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which has a ``salt`` column, to ``groups``, which has one row per key and a ``salts`` bitmask.

    A hot key is spread across all salts, and adaptive query execution splits it further if needed. Each group row is
    replicated only for the salts present in that group, so rare keys add no overhead.
    """
    present_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda bit: getbit("salts", bit) == 1
    )
    replicated_groups = groups.withColumn(
        "salt", explode(present_salts.cast("array<byte>"))
    ).drop("salts")
    return rows.join(replicated_groups, [*keys, "salt"], how)


def checkpoint_and_clean_up(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and delete its upstream shuffle files, so that they do not accumulate on disk."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies()
    return checkpointed


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Like ``checkpoint_and_clean_up``, but also return an integer aggregate from the same pass (0 for empty input)."""
    observation = Observation()
    checkpointed = checkpoint_and_clean_up(
        df.observe(observation, metric.alias("measure"))
    )
    return checkpointed, observation.get["measure"] or 0


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code.

    Each Python worker deserialises it once and reuses it across tasks, along with anything the model has cached.
    The calling process releases the memory it used to build the model.
    """
    broadcast_model = spark.sparkContext.broadcast(_PickledByValue(model))
    del model
    release_memory()
    return broadcast_model


class _PickledByValue:
    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
