"""Audit tables for investigating failed checks and data gaps: region codes, duplicate keys and reports, and coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, nanvl, xxhash64

from regionrisk.functions.aggregates import total
from regionrisk.functions.codes import parse_dotted_code, parse_text_code
from regionrisk.functions.sql_text import quoted
from regionrisk.operators.checks import find_duplicate_keys, find_unmatched_keys
from regionrisk.operators.joins import full_outer_join_all, split_by_bloom_filter
from regionrisk.operators.shape import union_by_name
from regionrisk.plans.clean_layer import get_rejected_rows
from regionrisk.plans.facts import DOTTED_CODE, OPEN_DATA_CODE
from regionrisk.plans.panel import CleanTables, master_panel
from regionrisk.plans.tables import CODE, MONTH, NAME, REGION_YEAR, YEAR
from regionrisk.plans.validation import WEATHER_HISTORY_YEARS
from regionrisk.runtime import materialize
from regionrisk.sources.raw import RawTables
from regionrisk.sources.table_files import read_table, write_table


def _year_range_aggs() -> list[Column]:
    return [F.min(YEAR).alias("first_year"), F.max(YEAR).alias("last_year")]


def audit_region_codes(raw: RawTables) -> DataFrame:
    """Count rows and raw spellings per fact table and normalised code, and flag codes found in the region dimension.

    Invalid codes are grouped under a null code. Rows are pre-aggregated by raw code so that each is parsed only once.
    """

    def count_codes(table: str, raw_code: Column, parsed_code: Column) -> DataFrame:
        counts_df = raw[table].groupBy(raw_code.alias("spelling")).count()
        return counts_df.select(
            lit(table).alias("source_table"),
            parsed_code.alias(CODE),
            "count",
            has_raw_code,
        )

    has_raw_code = isnotnull("spelling").alias("is_spelled")
    text_code = parse_text_code(col("spelling"))
    dotted_code = parse_dotted_code(col("spelling"))
    code_counts_df = union_by_name(
        [
            *(
                count_codes(table, col(OPEN_DATA_CODE), text_code)
                for table in ("flood_counts", "waste_amounts", "risk_index")
            ),
            count_codes("disaster_reports", nanvl(DOTTED_CODE, lit(None)), dotted_code),
        ]
    )
    return (
        code_counts_df.groupBy("source_table", CODE)
        .agg(
            total("count", "row_count"), count_if("is_spelled").alias("spelling_count")
        )
        .join(raw["region_master"].selectExpr(CODE, "true AS known"), CODE, "left")
        .selectExpr(
            "source_table",
            CODE,
            "row_count",
            "spelling_count",
            "known IS NOT NULL AS is_known",
        )
    )


def rejection_summary(raw: RawTables) -> DataFrame:
    """Count quarantined rows by source and rejection reason."""
    reasons_df = union_by_name(
        df.select("source", "reason") for df in get_rejected_rows(raw).values()
    )
    return reasons_df.groupBy("source", "reason").agg(expr("count(*) AS row_count"))


def find_unknown_region_codes(panel_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Return the panel codes missing from the region dimension, with their row counts and year ranges."""
    return find_unmatched_keys(
        panel_df.groupBy(CODE).agg(expr("count(*) AS panel_rows"), *_year_range_aggs()),
        regions_df,
        CODE,
    )


def duplicate_keys(clean: CleanTables) -> DataFrame:
    """Return the duplicate keys in the master panel and in the clean tables that require unique keys."""
    duplicates_by_table = {
        "master_panel": find_duplicate_keys(master_panel(clean), REGION_YEAR),
        "flood_yearly": find_duplicate_keys(clean.floods, REGION_YEAR),
        "waste_yearly": find_duplicate_keys(clean.waste, REGION_YEAR),
        "weather_monthly": find_duplicate_keys(
            clean.weather_months, [*REGION_YEAR, MONTH]
        ),
    }
    duplicates_df = union_by_name(
        df.withColumn("table_name", lit(name))
        for name, df in duplicates_by_table.items()
    )
    return duplicates_df.select(
        "table_name", *REGION_YEAR, MONTH, "row_count", "surplus"
    )


def compute_weather_coverage(
    regions_df: DataFrame,
    monthly_weather_df: DataFrame,
    year_range: tuple[int, int] = WEATHER_HISTORY_YEARS,
) -> DataFrame:
    """Count the loaded and missing months of weather history for every region in the dimension."""
    first_year, last_year = year_range
    months_df = (
        monthly_weather_df.filter(col(YEAR).between(first_year, last_year))
        .select(CODE, YEAR, MONTH)
        .distinct()
    )
    coverage_df = months_df.groupBy(CODE).agg(
        expr("int(count(*)) AS months"), *_year_range_aggs()
    )
    return regions_df.join(coverage_df, CODE, "left").selectExpr(
        CODE,
        NAME,
        "coalesce(months, 0) AS months_present",
        f"{12 * (last_year - first_year + 1)} - coalesce(months, 0) AS months_missing",
        "first_year",
        "last_year",
        "months IS NOT NULL AS is_covered",
    )


def compute_source_coverage(
    floods_df: DataFrame,
    weather_df: DataFrame,
    impact_df: DataFrame,
    waste_df: DataFrame,
) -> DataFrame:
    """Count the regions covered per year by each source, by any source and by all four sources."""
    sources = {
        "flood": floods_df,
        "weather": weather_df,
        "impact": impact_df,
        "waste": waste_df,
    }
    flagged_dfs = [
        df.selectExpr(*REGION_YEAR, f"true AS {name}") for name, df in sources.items()
    ]
    region_years_df = full_outer_join_all(flagged_dfs, REGION_YEAR)
    return region_years_df.groupBy(YEAR).agg(
        *[expr(f"count({name}) AS {name}_regions") for name in sources],
        expr("count(*) AS any_regions"),
        expr(f"count({', '.join(sources)}) AS all_regions"),
    )


def publish_deduplicated_reports(reports_df: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated reports as Parquet and return the number of duplicates removed per year.

    Rows are duplicates only if every column matches, because IDs are reused across different reports. Row hashes are
    counted first so that only candidate duplicates are shuffled in full and compared.
    """
    hashed_df = reports_df.withColumn("_hash", xxhash64("*"))
    # Count rows per hash and per year in a single pass. The per-year counts have a null hash.
    all_counts_df = hashed_df.groupingSets([["_hash"], [YEAR]], "_hash", YEAR).agg(
        expr("count(*) AS rows_before")
    )
    counts_df = materialize(all_counts_df.filter("_hash IS NULL OR rows_before > 1"))
    candidates_df, unique_df = (
        df.drop("_hash")
        for df in split_by_bloom_filter(hashed_df, counts_df, ["_hash"])
    )
    # ``distinct`` normalises -0.0 to 0.0. Adding 0.0 does the same for the rows that bypass it.
    normalized_doubles = {
        name: col(quoted(name)) + 0.0
        for name, dtype in reports_df.dtypes
        if dtype == "double"
    }
    write_table(
        unique_df.withColumns(normalized_doubles).unionByName(candidates_df.distinct()),
        path,
        "parquet",
    )

    deduplicated_df = read_table(
        reports_df.sparkSession, path, dict(reports_df.dtypes), "parquet"
    )
    before_after_df = union_by_name(
        [
            counts_df.filter("_hash IS NULL"),
            deduplicated_df.selectExpr(YEAR, "true AS kept"),
        ]
    )
    yearly_counts_df = before_after_df.groupBy(YEAR).agg(
        total("rows_before"), expr("count(kept) AS rows_after")
    )
    return yearly_counts_df.selectExpr(
        "*", "rows_before - rows_after AS duplicates_removed"
    )
