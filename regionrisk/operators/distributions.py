"""Aggregations for summary statistics, box plots, histograms and density curves.

Unless stated otherwise, inputs are in long format (see ``shape.unpivot_columns``): key columns and a ``value`` column
of finite numbers or nulls. Most operators read their input more than once, so materialize expensive inputs first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    when,
)
from pyspark.sql.types import IntegralType

from regionrisk.functions.sql_text import double_literal, quoted
from regionrisk.operators.joins import join_group_stats
from regionrisk.operators.quantiles import (
    MAX_SKETCHES_PER_GROUP,
    QUARTILES,
    compute_quantiles,
)
from regionrisk.operators.shape import COLUMN_NAME, VALUE, unpivot_columns
from regionrisk.runtime import create_small_dataframe

IQR_MULTIPLIER = 1.5
HISTOGRAM_BINS = 30
DENSITY_POINTS = 200

# At this sketch size, the rank error is within 0.04% with 99% confidence.
KLL_SIZE = 8_000


def describe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact quartiles per group."""
    agg_exprs = [
        avg(VALUE).alias("mean"),
        stddev_samp(VALUE).alias("std"),
        F.min(VALUE).cast("double").alias("min_value"),
        F.max(VALUE).cast("double").alias("max_value"),
    ]
    summary = compute_quantiles(df, keys, QUARTILES, agg_exprs)
    return summary.select(
        *keys, "value_count", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def describe_in_one_pass(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute the ``describe`` statistics for several ``columns`` of a wide table, with approximate quartiles.

    Intended for the largest tables: input rows are not unpivoted, and the KLL sketch is much cheaper than
    ``percentile_approx``. The sketch is randomised, so estimates can differ between runs within its error bound.
    """

    def build_summary_expr(name: str) -> Column:
        x = f"double({quoted(name)})"
        probabilities = ", ".join(map(double_literal, QUARTILES.values()))
        estimates = f"kll_sketch_get_quantile_double(kll_sketch_agg_double({x}, {KLL_SIZE}), array({probabilities}))"
        return expr(
            f"struct(count({x}) AS value_count, avg({x}) AS mean, stddev_samp({x}) AS std, min({x}) AS min_value,"
            f" max({x}) AS max_value, if(count({x}) > 0, {estimates}, NULL) AS quartiles) AS {quoted(name)}"
        )

    summaries = (
        df.coalesce(MAX_SKETCHES_PER_GROUP)
        .groupBy(*keys)
        .agg(*map(build_summary_expr, columns))
    )
    quartiles = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return (
        unpivot_columns(summaries, columns, keys)
        .select("*", f"{VALUE}.*")
        .selectExpr(
            *map(quoted, keys),
            COLUMN_NAME,
            "value_count",
            "mean",
            "std",
            "min_value",
            *quartiles,
            "max_value",
        )
    )


def sample_skewness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute bias-adjusted skewness per group: null for fewer than three values, 0 if all values are equal."""
    count = F.count(VALUE)
    adjusted = F.skewness(VALUE) * sqrt(count * (count - 1.0)) / (count - 2)
    skewness = (
        when(count < 3, None)
        .when(F.min(VALUE) == F.max(VALUE), 0.0)
        .otherwise(adjusted)
    )
    return df.groupBy(*keys).agg(count.alias("value_count"), skewness.alias("skewness"))


def with_fences(df: DataFrame, keys: Sequence[str], *, exact: bool = True) -> DataFrame:
    """Add each row's group quartiles and Tukey fences (1.5 interquartile ranges below Q1 and above Q3)."""
    quartiles = compute_quantiles(
        df, keys, QUARTILES, [expr("count(*) AS _group_rows")], exact=exact
    )
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = quartiles.withColumns(
        {"fence_low": col("q1") - margin, "fence_high": col("q3") + margin}
    )
    return join_group_stats(df, fences.drop("value_count"), keys, "_group_rows").drop(
        "_group_rows"
    )


def find_outliers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose value lies strictly outside their group's fences."""
    return with_fences(df, keys).filter(f"{VALUE} < fence_low OR {VALUE} > fence_high")


def box_stats(df: DataFrame, keys: Sequence[str], *, exact: bool = True) -> DataFrame:
    """Compute each group's quartiles, whiskers (most extreme values within the fences), outlier count and maximum."""
    return (
        with_fences(df, keys, exact=exact)
        .groupBy(*keys)
        .agg(
            expr(f"count({VALUE}) AS value_count"),
            *[expr(f"max({name}) AS {name}") for name in QUARTILES],
            expr(
                f"double(min({VALUE}) FILTER (WHERE {VALUE} >= fence_low)) AS whisker_low"
            ),
            expr(
                f"double(max({VALUE}) FILTER (WHERE {VALUE} <= fence_high)) AS whisker_high"
            ),
            expr(
                f"count_if({VALUE} < fence_low OR {VALUE} > fence_high) AS outlier_count"
            ),
            expr(f"max({VALUE}) AS max_value"),
        )
    )


def histogram(
    df: DataFrame, keys: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each group's values in ``bins`` equal-width bins over the group's range, including empty bins.

    A value on an edge goes to the upper bin and the maximum to the last one. A zero-width range is widened by 0.5 on
    each side. Integral types are binned in exact arithmetic, so floating-point error cannot move values across an edge.
    """
    non_null_df = df.filter(isnotnull(VALUE))
    ranges = non_null_df.groupBy(*keys).agg(
        expr("count(*) AS _rows"),
        expr(f"min({VALUE}) AS _low"),
        expr(f"max({VALUE}) AS _high"),
    )
    if isinstance(df.schema[VALUE].dataType, IntegralType):
        bin_sql = f"{bins} * (CAST({VALUE} AS decimal(20)) - _low) DIV (CAST(_high AS decimal(20)) - _low)"
    else:
        bin_sql = f"floor({bins} * ({VALUE} - _low) / (_high - _low))"
    binned = join_group_stats(non_null_df, ranges, keys, "_rows").selectExpr(
        *map(quoted, keys),
        "_low - if(_low = _high, 0.5D, 0D) AS _start",
        "if(_low = _high, 1D, double(_high) - _low) AS _span",
        f"if(_low = _high, {bins // 2}, least({bin_sql}, {bins - 1})) AS _bin",
    )
    counts_sql = ", ".join(f"count_if(_bin = {bin_no})" for bin_no in range(bins))
    return (
        binned.groupBy(*keys, "_start", "_span")
        .agg(expr(f"array({counts_sql}) AS _counts"))
        .selectExpr("*", "posexplode(_counts) AS (bin_no, value_count)")
        .selectExpr(
            *map(quoted, keys),
            "bin_no",
            f"_start + _span * bin_no / {bins} AS bin_low",
            f"_start + _span * (bin_no + 1) / {bins} AS bin_high",
            "value_count",
        )
    )


def kernel_density(
    df: DataFrame,
    column: str,
    num_points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a column's Gaussian kernel density estimate at evenly spaced points, with Scott's bandwidth.

    ``scaled_count`` is the density scaled to a histogram with ``bins`` bins. The kernel is evaluated once per distinct
    value and weighted by its count. The result is empty if there are fewer than two distinct values.
    """
    non_null_df = df.selectExpr(f"double({quoted(column)}) AS {VALUE}").filter(
        isnotnull(VALUE)
    )
    count, low, high, stddev = non_null_df.agg(
        F.count(VALUE), F.min(VALUE), F.max(VALUE), F.stddev(VALUE)
    ).first()
    if low == high:
        schema = "point_no int, x double, bandwidth double, density double, scaled_count double"
        return create_small_dataframe(df.sparkSession, [], schema)

    bandwidth = stddev * count**-0.2
    x = low + (high - low) * col("point_no") / (num_points - 1)
    kernel = exp(-0.5 * F.pow((x - col(VALUE)) / bandwidth, 2))
    density = col("_mass") / (count * bandwidth * math.sqrt(2 * math.pi))
    return (
        non_null_df.groupBy(VALUE)
        .count()
        .select("*", explode(sequence(lit(0), lit(num_points - 1))).alias("point_no"))
        .groupBy("point_no")
        .agg(F.sum(col("count") * kernel).alias("_mass"))
        .select(
            "point_no",
            x.alias("x"),
            lit(bandwidth).alias("bandwidth"),
            density.alias("density"),
            (density * (count * (high - low) / bins)).alias("scaled_count"),
        )
    )
