"""Median imputation and z-score standardisation.

MLlib's ``Imputer`` does not interpolate between the two middle values, and its ``StandardScaler`` uses the sample
standard deviation, so both are reimplemented with aggregates. The post-imputation mean and variance are derived from
the pre-imputation statistics, which saves a pass over the imputed data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit

from regionrisk.functions.sql_text import double_literal, quoted
from regionrisk.operators.quantiles import MEDIAN, compute_quantiles
from regionrisk.operators.shape import COLUMN_NAME, VALUE, unpivot_columns


@dataclass(frozen=True)
class ScalerParams:
    """A feature's median, and its mean and population standard deviation after median imputation.

    All three are None if the feature has no non-null values.
    """

    null_count: int
    median: float | None
    mean: float | None
    std: float | None


def fit_scalers(
    df: DataFrame, features: Sequence[str], *, exact: bool = True
) -> dict[str, ScalerParams]:
    """Fit ``ScalerParams`` for each feature over all rows, using exact or approximate medians."""
    stat_aggs = [
        # Exclude the placeholder row that unpivot_columns adds for each feature.
        expr("count(*) - 1 AS row_count"),
        expr(f"avg({VALUE}) AS mean"),
        expr(f"var_pop({VALUE}) AS variance"),
        expr(f"min({VALUE}) = max({VALUE}) AS is_constant"),
    ]
    stats_df = compute_quantiles(
        unpivot_columns(df, features), [COLUMN_NAME], MEDIAN, stat_aggs, exact=exact
    )
    scalers = {
        row[COLUMN_NAME]: _compute_imputed_params(row) for row in stats_df.collect()
    }
    return {name: scalers[name] for name in features}


def build_z_score_columns(scalers: Mapping[str, ScalerParams]) -> dict[str, Column]:
    """Build a median-imputed z-score column per feature. Constant features score 0; all-null ones raise an error."""
    if empty_features := [
        name for name, params in scalers.items() if params.median is None
    ]:
        raise ValueError(f"No value to fit on for: {', '.join(empty_features)}")
    return {name: _z_score(name, params) for name, params in scalers.items()}


def _z_score(name: str, params: ScalerParams) -> Column:
    if params.std == 0:
        return lit(0.0)
    median, mean, std = map(double_literal, (params.median, params.mean, params.std))
    return expr(f"(coalesce({quoted(name)}, {median}) - {mean}) / {std}")


def _compute_imputed_params(stats: Row) -> ScalerParams:
    null_count = stats.row_count - stats.value_count
    if stats.value_count == 0:
        return ScalerParams(null_count, None, None, None)
    if stats.is_constant:
        return ScalerParams(null_count, stats.median, stats.median, 0.0)
    null_fraction = null_count / stats.row_count
    median_offset = stats.median - stats.mean
    variance = (1 - null_fraction) * (stats.variance + null_fraction * median_offset**2)
    return ScalerParams(
        null_count,
        stats.median,
        stats.mean + null_fraction * median_offset,
        math.sqrt(variance),
    )
