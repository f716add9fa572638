"""Split raw rows into valid and rejected sets, or into two batches at a cutoff date."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

Rules = Mapping[str, Column]
"""Predicates that a valid row must satisfy, keyed by rejection reason."""


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule. Uses a plain conjunction to allow predicate pushdown of simple rules."""
    return df.filter(reduce(and_, rules.values()))


def filter_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail validation, with the first failed rule in ``reason``."""
    failure_reasons = [
        when(~coalesce(rule, lit(False)), reason) for reason, rule in rules.items()
    ]
    return df.withColumn("reason", coalesce(*failure_reasons)).filter(
        "reason IS NOT NULL"
    )


def split_by_date(
    df: DataFrame, time_col: str, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``cutoff_date`` (including null timestamps) and rows on or after it."""
    event_time = col(time_col)
    cutoff = lit(cutoff_date).cast(df.schema[time_col].dataType)
    return df.filter(event_time.isNull() | (event_time < cutoff)), df.filter(
        event_time >= cutoff
    )
