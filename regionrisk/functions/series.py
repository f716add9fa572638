"""Expressions for time series stored as parallel arrays.

Timestamps are local wall-clock strings and are never converted between time zones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Stricter than Spark's cast, which also accepts values such as '2020-2' and '2020-02-03 noon'.
_ISO_DATE_SQL = (
    r"IF({text} RLIKE r'^\d{{4}}-\d\d-\d\d\z', try_cast({text} AS date), NULL)"
)
_TIME_SUFFIX_PATTERN = r"r'^.{10}T([01]\d|2[0-3]):[0-5]\d\z'"


def have_same_length(array_cols: Sequence[str]) -> Column:
    """Check whether all non-null arrays have the same length."""
    sizes = ", ".join(f"array_size({array_col})" for array_col in array_cols)
    return expr(f"least({sizes}) <=> greatest({sizes})")


def parse_iso_date(text: str) -> Column:
    """Parse a string in strict yyyy-MM-dd format as a date. Anything else returns null."""
    return expr(_ISO_DATE_SQL.format(text=text))


def with_daily_means(
    df: DataFrame, times_col: str, readings_col: str, output_col: str
) -> DataFrame:
    """Add a struct column of two parallel arrays: the ``days`` that have finite readings, and their ``means``.

    ``times_col`` (yyyy-MM-ddTHH:mm) and ``readings_col`` are parallel arrays in any order. Readings with a malformed
    timestamp are ignored. Sorting and averaging happen within each row, because exploding the arrays would require a
    join that shuffles all daily rows. Array sizes are bounded by the number of readings, not by their date range.
    """
    valid_readings = f"""sort_array(filter(
        CAST(arrays_zip({times_col}, {readings_col}) AS array<struct<time: string, value: double>>),
        it -> abs(it.value) < double('inf') AND it.time RLIKE {_TIME_SUFFIX_PATTERN}
    ))"""
    is_same_day = (
        "left(get(sorted, at).time, 10) <=> left(get(sorted, at - 1).time, 10)"
    )
    day_bounds = f"filter(sequence(0, size(sorted)), at -> NOT {is_same_day})"
    day_starts = "slice(bounds, 1, greatest(size(bounds) - 1, 0))"
    daily_count = "(bounds[day + 1] - first)"
    daily_sum = f"aggregate(slice(sorted, first + 1, {daily_count}), 0D, (total, it) -> total + it.value)"
    means_struct = f"""struct(
        transform({day_starts}, first -> {_ISO_DATE_SQL.format(text="left(sorted[first].time, 10)")}) AS days,
        transform({day_starts}, (first, day) -> {daily_sum} / {daily_count}) AS means
    )"""
    # transform() over a single-element array acts as a let binding, so each intermediate array is evaluated once.
    result_expr = f"transform(array({valid_readings}), sorted -> transform(array({day_bounds}), bounds -> {means_struct})[0])"
    return df.selectExpr("*", f"{result_expr}[0] AS {output_col}")


def get_daily_mean(means_col: str, day: str) -> Column:
    """Look up the mean for ``day`` in the struct added by ``with_daily_means``, returning null if it is absent."""
    return expr(
        f"get({means_col}.means, int(array_position({means_col}.days, {day})) - 1)"
    )
