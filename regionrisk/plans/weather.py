"""Flatten weather documents and roll them up from hours to days, months and years.

Daily rows are produced and partially aggregated in the task that reads their document. Only monthly partials are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, month, year

from regionrisk.functions.aggregates import maximum, mean, total
from regionrisk.functions.numbers import finite_or_null
from regionrisk.functions.series import (
    parse_iso_date,
    get_daily_mean,
    have_same_length,
    with_daily_means,
)
from regionrisk.operators.screening import Rules, filter_valid_rows
from regionrisk.operators.shape import repartition_if_needed, with_column_evaluated_once
from regionrisk.plans.tables import CODE, DAY, MONTH, NAME, REGION_YEAR, YEAR
from regionrisk.sources.schemas import DAILY_MEASURES, SOIL_MOISTURE

HEAVY_RAIN_MM = 50
MONTH_KEY = (CODE, NAME, YEAR, MONTH)

# Monthly measures grouped by aggregate function, each mapped to its daily source expression.
_SUM_MEASURES = {
    "precipitation_sum_mm": "precipitation_sum",
    "rain_sum_mm": "rain_sum",
    "precipitation_hours_total": "precipitation_hours",
    "rainy_days": "int(precipitation_sum > 0)",
    "heavy_rain_days_50mm": f"int(precipitation_sum >= {HEAVY_RAIN_MM})",
}
_MAX_MEASURES = {
    "max_daily_precipitation_mm": "precipitation_sum",
    "wind_gusts_10m_max_kmh": "wind_gusts_10m_max",
}
_MEAN_MEASURES = {
    "et0_fao_evapotranspiration_mm_avg": "et0_fao_evapotranspiration",
    "soil_moisture_0_to_7cm_avg": SOIL_MOISTURE,
    "rain_intensity_mm_per_hour_avg": "try_divide(precipitation_sum, precipitation_hours)",
}


def document_rules() -> Rules:
    """Return the document validation rules. If array lengths differ, values cannot be reliably aligned with timestamps."""
    return {
        "missing region code": isnotnull(f"metadata_wilayah.{CODE}"),
        "missing daily times": isnotnull("daily.time"),
        "daily lists differ in length": have_same_length(
            [f"daily.{name}" for name in ("time", *DAILY_MEASURES)]
        ),
        "hourly lists differ in length": have_same_length(
            ["hourly.time", f"hourly.{SOIL_MOISTURE}"]
        ),
    }


def explode_daily(documents: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Explode each valid document into one row per valid date, with the daily mean of the hourly soil moisture.

    Duplicate or overlapping documents are not deduplicated. ``keep`` lists the document columns to pass through.
    """
    valid_df = filter_valid_rows(
        repartition_if_needed(documents, "doc_id"), document_rules()
    )
    flat_df = valid_df.selectExpr(
        *keep,
        "metadata_wilayah.*",
        "daily.*",
        "hourly.time AS hours",
        f"hourly.{SOIL_MOISTURE}",
    )
    series_df = with_daily_means(flat_df, "hours", SOIL_MOISTURE, "soil")
    arrays_sql = ", ".join(f"coalesce({name}, array())" for name in DAILY_MEASURES)
    exploded_df = series_df.selectExpr(
        "*", f"posexplode_outer(arrays_zip({arrays_sql}, time)) AS (entry_no, entry)"
    )
    daily_df = with_column_evaluated_once(
        exploded_df, DAY, parse_iso_date("entry.time")
    ).filter(f"{DAY} IS NOT NULL")
    measures = [
        finite_or_null(f"entry.{index}").alias(name)
        for index, name in enumerate(DAILY_MEASURES)
    ]
    return daily_df.select(
        *keep,
        "entry_no",
        CODE,
        NAME,
        DAY,
        *measures,
        get_daily_mean("soil", DAY).alias(SOIL_MOISTURE),
    )


def aggregate_monthly(daily_df: DataFrame) -> DataFrame:
    """Aggregate ten rain, wind, evaporation and soil measures per region, name and month, excluding rows with a null name."""
    return finalize_monthly_measures(aggregate_monthly_partials(daily_df))


def aggregate_monthly_partials(
    daily_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly partial aggregates. Each mean is stored as a sum and a count so that later days can be merged in."""
    keyed_df = daily_df.filter(isnotnull(NAME)).withColumns(
        {YEAR: year(DAY), MONTH: month(DAY)}
    )
    aggregates = [
        *(
            f"coalesce(sum({expr}), 0) AS {name}"
            for name, expr in _SUM_MEASURES.items()
        ),
        *(f"max({expr}) AS {name}" for name, expr in _MAX_MEASURES.items()),
        *(
            f"{agg}({expr}) AS {name}_{agg}"
            for name, expr in _MEAN_MEASURES.items()
            for agg in ("sum", "count")
        ),
    ]
    return keyed_df.groupBy(*MONTH_KEY, *keep).agg(*map(F.expr, aggregates))


def add_up(sums: DataFrame) -> DataFrame:
    """Combine partial aggregates from ``aggregate_monthly_partials`` into one row per region, name and month."""
    mean_partials = [
        f"{name}_{agg}" for name in _MEAN_MEASURES for agg in ("sum", "count")
    ]
    return sums.groupBy(*MONTH_KEY).agg(
        *map(total, _SUM_MEASURES),
        *map(maximum, _MAX_MEASURES),
        *map(total, mean_partials),
    )


def finalize_monthly_measures(sums: DataFrame) -> DataFrame:
    """Compute the final monthly measures from ``aggregate_monthly_partials`` output with one row per ``MONTH_KEY``."""
    means = [
        f"try_divide({name}_sum, {name}_count) AS {name}" for name in _MEAN_MEASURES
    ]
    return sums.selectExpr(*MONTH_KEY, *_SUM_MEASURES, *_MAX_MEASURES, *means)


def aggregate_yearly(df: DataFrame) -> DataFrame:
    """Aggregate the monthly measures per region and year. Means weight each month equally, regardless of its day count."""
    return df.groupBy(REGION_YEAR).agg(
        *map(total, _SUM_MEASURES),
        *map(maximum, _MAX_MEASURES),
        *map(mean, _MEAN_MEASURES),
    )
