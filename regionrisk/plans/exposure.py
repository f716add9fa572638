"""Transforms for two sources that supplement the panel: the published disaster risk index and flood hazard exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    regexp_replace,
    trim,
    upper,
    when,
)

from regionrisk.functions.aggregates import mean
from regionrisk.functions.numbers import finite_or_null
from regionrisk.operators.profile import correlations
from regionrisk.operators.screening import filter_valid_rows
from regionrisk.plans.facts import open_data_rules, with_normalized_code
from regionrisk.plans.tables import CODE, FEATURES, FLOODS, REGION_YEAR

RISK_INDEX = "indeks_risiko_bencana"
EXPOSURE_COLUMNS = (
    "luas_bahaya_ha",
    "jiwa_terpapar",
    "fisik_rp_miliar",
    "ekonomi_rp_miliar",
    "lingkungan_ha",
)

CITY, REGENCY = "KOTA", "KAB"


def aggregate_yearly_risk_index(risk_index_df: DataFrame) -> DataFrame:
    """Return the risk index per region and year. The index is non-additive, so restated values are averaged."""
    valid_df = with_normalized_code(
        filter_valid_rows(risk_index_df, open_data_rules())
    ).withColumn(RISK_INDEX, finite_or_null(RISK_INDEX))
    return valid_df.groupBy(REGION_YEAR).agg(mean(RISK_INDEX))


def compute_flood_correlations(
    model_input_df: DataFrame, risk_index_df: DataFrame
) -> DataFrame:
    """Correlate the yearly flood count with every other raw feature and with the risk index."""
    joined_df = model_input_df.join(
        aggregate_yearly_risk_index(risk_index_df), REGION_YEAR, "left"
    )
    column_pairs = [
        (name, FLOODS) for name in (*FEATURES, RISK_INDEX) if name != FLOODS
    ]
    return correlations(joined_df, column_pairs).selectExpr(
        "column_a AS driver", "pair_count", "correlation"
    )


def match_region_names(exposure_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Return each region name in the exposure table with its row count, match count and, for a unique match, code."""
    names_df = exposure_df.groupBy("category").agg(expr("count(*) AS row_count"))
    return _with_region_matches(names_df, regions_df).select(
        "category", "row_count", "match_count", CODE
    )


def aggregate_region_exposure(
    exposure_df: DataFrame, regions_df: DataFrame
) -> DataFrame:
    """Return the mean exposure per region. Rows with an unmatched or ambiguous region name are dropped."""
    totals_df = exposure_df.groupBy("category").agg(
        *[
            F.sum(finite_or_null(col(name).cast("double"))).alias(f"sum_{name}")
            for name in EXPOSURE_COLUMNS
        ],
        *[
            count(finite_or_null(col(name).cast("double"))).alias(f"count_{name}")
            for name in EXPOSURE_COLUMNS
        ],
    )
    mean_aggs = [
        expr(f"try_divide(sum(sum_{name}), sum(count_{name})) AS {name}")
        for name in EXPOSURE_COLUMNS
    ]
    return (
        _with_region_matches(totals_df, regions_df)
        .filter(isnotnull(CODE))
        .groupBy(CODE)
        .agg(*mean_aggs)
    )


def _with_region_matches(names_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Add ``match_count`` and the region code to a DataFrame with one row per ``category``.

    A city and its surrounding regency share a short name; only the city's name has the 'Kota' prefix. Both sides are
    aggregated to one row per name before the join, so a common name cannot cause join fan-out.
    """
    normalized_name = upper(trim("category"))
    keyed_df = names_df.withColumns(
        {
            "tipe": when(normalized_name.startswith(f"{CITY} "), CITY).otherwise(
                REGENCY
            ),
            "short_name": regexp_replace(normalized_name, f"^{CITY} ", ""),
        }
    )
    lookup_df = regions_df.groupBy(
        "tipe", upper(trim("nama_singkat")).alias("short_name")
    ).agg(
        expr("count(*) AS match_count"),
        expr(f"if(count(*) = 1, min({CODE}), NULL) AS {CODE}"),
    )
    return keyed_df.join(lookup_df, ["tipe", "short_name"], "left").fillna(
        {"match_count": 0}
    )
