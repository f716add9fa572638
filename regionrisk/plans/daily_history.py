"""Daily weather analyses that supplement the panel: flood frequency by rainfall class, and gaps to backfill."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    isnotnull,
    length,
    lit,
    when,
)

from regionrisk.functions.aggregates import total
from regionrisk.functions.numbers import sum_ignoring_nulls
from regionrisk.plans.facts import flood_reports
from regionrisk.plans.tables import CODE, DAY
from regionrisk.plans.weather import HEAVY_RAIN_MM
from regionrisk.plans.weather_ingest import HISTORY_END, HISTORY_START
from regionrisk.sources.schemas import CASUALTIES


def aggregate_flood_days_by_rainfall(
    daily_weather_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Count days, flood days, flood reports and people affected per region and rainfall class.

    ``daily_weather_df`` must have one row per region and day. Reports are pre-aggregated to the same grain, so a
    disaster with many reports contributes one row to the join. Reports with no matching weather day are dropped.
    """
    reports_by_day = flood_reports(reports_df).groupBy(CODE, DAY)
    floods_df = reports_by_day.agg(
        count("*").alias("report_count"),
        F.sum(sum_ignoring_nulls(CASUALTIES)).alias("total_terdampak"),
    )
    rain = col("precipitation_sum")
    rain_class = (
        when(rain.isNull(), "unknown")
        .when(rain >= HEAVY_RAIN_MM, "heavy")
        .when(rain > 0, "rainy")
    )
    classified_df = daily_weather_df.select(
        CODE, DAY, rain_class.otherwise("dry").alias("rain_class")
    )
    return (
        classified_df.join(floods_df, [CODE, DAY], "left")
        .groupBy(CODE, "rain_class")
        .agg(
            expr("count(*) AS day_count"),
            expr("count(report_count) AS flood_days"),
            expr("count(report_count) / count(*) AS flood_day_share"),
            total("report_count"),
            total("total_terdampak"),
        )
    )


def build_backfill_plan(
    regions_df: DataFrame,
    daily_weather_df: DataFrame,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Return one backfill request per region and contiguous range of days in the period with no precipitation value.

    Days are packed into 64-bit masks before the shuffle, then each region's masks are expanded into a bit string with
    one 0 or 1 per day. Its size depends only on the length of the period, not on the region's document count.
    """
    period_days = (end - start).days + 1
    if period_days < 1:
        raise ValueError("The period ends before it starts")
    loaded_df = daily_weather_df.filter(
        isnotnull("precipitation_sum") & col(DAY).between(start, end)
    )
    masks_df = (
        loaded_df.select(CODE, datediff(DAY, lit(start)).alias("day"))
        .groupBy(CODE, expr("int(day DIV 64) AS word"))
        .agg(expr("bit_or(shiftleft(1L, 63 - day % 64)) AS mask"))
        .groupBy(CODE)
        .agg(expr("map_from_entries(collect_list(struct(word, mask))) AS masks"))
    )
    bit_strings_sql = f"transform(sequence(0, {period_days // 64}), word -> lpad(bin(coalesce(masks[word], 0)), 64, '0'))"
    runs_df = regions_df.join(masks_df, CODE, "left").selectExpr(
        CODE,
        *(f"nanvl({coord}, NULL) AS {coord}" for coord in ("latitude", "longitude")),
        f"posexplode_outer(regexp_extract_all(left(array_join({bit_strings_sql}, ''), {period_days}), '0+|1+', 0)) AS (place, run)",
    )
    end_offset = (
        F.sum(length("run")).over(Window.partitionBy(CODE).orderBy("place")).cast("int")
    )
    gaps_df = runs_df.withColumns(
        {"reach": end_offset, "day_count": length("run")}
    ).filter(col("run").startswith("0"))
    return gaps_df.select(
        CODE,
        date_add(lit(start), col("reach") - col("day_count")).alias("start_date"),
        date_add(lit(start), col("reach") - 1).alias("end_date"),
        "day_count",
        "latitude",
        "longitude",
    )
