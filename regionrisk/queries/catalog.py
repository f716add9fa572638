"""Registry of all queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from regionrisk.queries import (
    cleaning,
    incremental,
    ingest,
    modelling,
    profiling,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query packages by name, in package order from cleaning to incremental."""
    return {
        name: member
        for package in (cleaning, quality, profiling, modelling, ingest, incremental)
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }
