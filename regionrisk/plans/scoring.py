"""Prepare the model input, standardize its features and compute a vulnerability score for each region-year."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit

from regionrisk.functions.codes import zero_pad
from regionrisk.functions.numbers import finite_or_null
from regionrisk.functions.vectors import dot_product
from regionrisk.operators.scaling import (
    ScalerParams,
    fit_scalers,
    build_z_score_columns,
)
from regionrisk.operators.shape import (
    cast_to_schema,
    require_columns,
    with_default_columns,
)
from regionrisk.plans.tables import (
    CODE,
    EVENTS,
    FEATURES,
    MODEL_INPUT_SCHEMA,
    PANEL_KEY,
    SCORE,
    UNIT,
    YEAR,
)
from regionrisk.runtime import materialize, create_small_dataframe

# Inclusive range of years covered by all four sources.
MODEL_YEARS = (2015, 2023)

# Evaporation dries the ground, so it lowers the score; every other feature raises it.
PROTECTIVE_FEATURES = ("et0_fao_evapotranspiration_mm_avg",)
FEATURE_SIGNS = tuple(-1.0 if name in PROTECTIVE_FEATURES else 1.0 for name in FEATURES)

Z_COLUMNS = tuple(f"z_{name}" for name in FEATURES)


@dataclass(frozen=True)
class ScoredPanel:
    """Model rows with their raw features, ``Z_COLUMNS`` and score. The input is materialized, so reuse is cheap."""

    rows: DataFrame
    scales: dict[str, ScalerParams]


def select_model_columns(panel: DataFrame) -> DataFrame:
    """Select the identifier and feature columns and cast them to the model schema. Non-finite values become null."""
    panel = require_columns(
        with_default_columns(panel, {UNIT: expr("string(NULL)")}), MODEL_INPUT_SCHEMA
    )
    typed_df = cast_to_schema(panel.selectExpr(*MODEL_INPUT_SCHEMA), MODEL_INPUT_SCHEMA)
    return typed_df.withColumns(
        {
            name: finite_or_null(name)
            for name in FEATURES
            if MODEL_INPUT_SCHEMA[name] == "double"
        }
    )


def prepare_model_input(
    panel: DataFrame, years: tuple[int, int] = MODEL_YEARS
) -> DataFrame:
    """Apply ``select_model_columns``, filter to the training years and restore leading zeros in region codes."""
    return (
        select_model_columns(panel)
        .filter(col(YEAR).between(*years))
        .withColumn(CODE, zero_pad(col(CODE)))
    )


def build_scaling_table(df: DataFrame, *, exact: bool = True) -> DataFrame:
    """Return each feature's null count, median (the imputation value), mean and standard deviation."""
    scalers = fit_scalers(
        materialize(df.select(*FEATURES)) if exact else df, FEATURES, exact=exact
    )
    rows = [(name, *astuple(params)) for name, params in scalers.items()]
    schema = "feature string, null_count bigint, median double, mean double, std double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def score(z_columns: tuple[str, ...] = Z_COLUMNS) -> Column:
    """Return the mean of a row's z-scores, each multiplied by its feature's sign."""
    return dot_product(z_columns, FEATURE_SIGNS) / len(FEATURES)


def score_points(points: np.ndarray) -> np.ndarray:
    """Score points in standardized feature space.

    The score is linear, so a centroid's score equals the mean score of its cluster's rows.
    """
    return points @ np.array(FEATURE_SIGNS) / len(FEATURES)


def with_scores(df: DataFrame, scalers: Mapping[str, ScalerParams]) -> DataFrame:
    """Add the z-score columns and the vulnerability score using fitted scalers."""
    scaled_df = df.withColumns(
        {
            f"z_{name}": z_score
            for name, z_score in build_z_score_columns(scalers).items()
        }
    )
    return scaled_df.withColumn(SCORE, score())


def score_panel(df: DataFrame) -> ScoredPanel:
    """Fit the scalers on the model input and score the same rows."""
    df = materialize(df)
    scalers = fit_scalers(df, FEATURES)
    return ScoredPanel(with_scores(df, scalers), scalers)


def compute_zero_fill_sensitivity(df: DataFrame) -> DataFrame:
    """Compare each row's score under median and zero imputation of event counts for years without disaster reports."""
    zero_filled_column = f"{EVENTS}_or_zero"
    df = materialize(df.withColumn(zero_filled_column, coalesce(EVENTS, lit(0.0))))
    scored_df = with_scores(df, fit_scalers(df, [*FEATURES, zero_filled_column]))
    zero_fill_score = score(
        tuple(
            f"z_{zero_filled_column if name == EVENTS else name}" for name in FEATURES
        )
    )
    return scored_df.select(
        *PANEL_KEY,
        isnull(EVENTS).alias("impact_missing"),
        col(SCORE).alias("skor_median_fill"),
        zero_fill_score.alias("skor_zero_fill"),
    )
