"""Exact and approximate per-group quantiles that scale to groups of any size.

Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory. This module instead uses a
mergeable sketch to find lower and upper bounds for each target rank. A second pass counts the values outside the
bounds and ranks only those inside, a few ten-thousandths of the group. Sketch accuracy affects the cost of an exact
quantile, never its result.

Inputs are in long format: key columns and a numeric ``value`` column. Null values are ignored, and rows with a null
key are dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, struct

from regionrisk.functions.sql_text import double_literal, quoted
from regionrisk.operators.joins import join_group_stats
from regionrisk.operators.shape import VALUE

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A sketch with accuracy A has a rank error of at most n / A over n values.
BOUNDS_ACCURACY = 10_000
APPROX_ACCURACY = 2_000

# A single task merges all of a group's sketches, so coalesce the input to at most this many partitions.
MAX_SKETCHES_PER_GROUP = 20_000


def compute_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, float],
    extra: Sequence[Column] = (),
    *,
    exact: bool = True,
) -> DataFrame:
    """Return one row per group with its keys, ``value_count``, the ``extra`` aggregates and the ``wanted`` quantiles.

    Exact quantiles are linearly interpolated at position (n - 1)p of the sorted values and scan ``values`` twice.
    Approximate quantiles take one pass. A group with only null values has a count of 0 and null quantiles.
    """
    values = values.dropna(subset=list(keys))
    return (exact_quantiles if exact else estimated_quantiles)(
        values, keys, wanted, extra
    )


def estimated_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, float],
    extra: Sequence[Column] = (),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Compute approximate quantiles in one pass. See ``compute_quantiles``."""
    approx_df = _compute_approx_quantiles(
        values, keys, list(wanted.values()), extra, accuracy
    )
    quantile_exprs = [
        f"_estimates[{index}] AS {quoted(name)}" for index, name in enumerate(wanted)
    ]
    return approx_df.selectExpr(*map(quoted, keys), "_summary.*", *quantile_exprs)


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, float],
    extra: Sequence[Column] = (),
    accuracy: int = BOUNDS_ACCURACY,
) -> DataFrame:
    """Compute exact quantiles in two passes. A higher ``accuracy`` leaves fewer values to rank."""
    margin = 2 / accuracy
    bound_probs = [
        bound
        for prob in wanted.values()
        for bound in (max(prob - margin, 0.0), min(prob + margin, 1.0))
    ]
    bounds_df = _compute_approx_quantiles(values, keys, bound_probs, extra, accuracy)
    bounded_df = join_group_stats(values.select(*keys, VALUE), bounds_df, keys, "_rows")
    ranked_df = _compute_rank_ranges(bounded_df, keys, list(wanted.values()))
    quantile_aggs = [
        _interpolate(index).alias(name) for index, name in enumerate(wanted)
    ]
    return (
        ranked_df.groupBy(*keys, "_summary")
        .agg(*quantile_aggs)
        .select(*keys, "_summary.*", *wanted)
    )


def _compute_approx_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: list[float],
    extra: Sequence[Column],
    accuracy: int,
) -> DataFrame:
    grouped = values.coalesce(MAX_SKETCHES_PER_GROUP).groupBy(*keys)
    return grouped.agg(
        expr("count(*) AS _rows"),
        struct(expr(f"count({VALUE}) AS value_count"), *extra).alias("_summary"),
        percentile_approx(expr(f"double({VALUE})"), probabilities, accuracy).alias(
            "_estimates"
        ),
    )


def _compute_rank_ranges(
    bounded_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the first and last rank of each value near the target position, per group and quantile.

    Values below the lower bound are aggregated into one row that keeps only their maximum and its rank; values above
    the upper bound likewise keep only their minimum. These two neighbours are needed for interpolation when the
    position falls between a bound and the next value outside it.
    """
    quantile_structs = ", ".join(
        f"struct({index} AS _quantile, (_summary.value_count - 1) * {double_literal(prob)} AS _position,"
        f" CASE WHEN {VALUE} < _estimates[{2 * index}] THEN -1"
        f" WHEN {VALUE} > _estimates[{2 * index + 1}] THEN 1 ELSE 0 END AS _side)"
        for index, prob in enumerate(probabilities)
    )
    value_counts_df = (
        bounded_df.selectExpr(
            *map(quoted, keys), "_summary", VALUE, f"inline(array({quantile_structs}))"
        )
        .groupBy(
            *keys,
            "_summary",
            "_quantile",
            "_position",
            "_side",
            expr(f"if(_side = 0, {VALUE}, NULL) _inside"),
        )
        .agg(
            expr(f"count({VALUE}) _length"),
            expr(f"double(if(_side < 0, max({VALUE}), min({VALUE}))) {VALUE}"),
        )
    )
    rank_window = Window.partitionBy(*keys, "_quantile").orderBy("_side", "_inside")
    return value_counts_df.withColumn(
        "_end", F.sum("_length").over(rank_window)
    ).selectExpr(
        "*",
        "if(_side < 0, _end - 1, _end - _length) AS _first",
        "if(_side > 0, _end - _length, _end - 1) AS _last",
    )


def _interpolate(index: int) -> Column:
    def value_at_rank(rank: str) -> str:
        return f"max({VALUE}) FILTER (WHERE _quantile = {index} AND _first <= {rank} AND {rank} <= _last)"

    lower = value_at_rank("floor(_position)")
    upper = value_at_rank("ceil(_position)")
    fraction = f"max(_position - floor(_position)) FILTER (WHERE _quantile = {index})"
    return expr(
        f"CASE WHEN sum(_length) > 0 THEN coalesce({lower} + ({upper} - {lower}) * {fraction},"
        " raise_error('The values changed between the two passes of an exact quantile')) END"
    )
