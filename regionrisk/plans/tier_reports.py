"""Per-region and per-tier summary reports, and the job that fits and publishes the tiers."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from regionrisk.functions.aggregates import mean, most_frequent
from regionrisk.functions.labels import display_name, lookup, label_position
from regionrisk.operators.distributions import box_stats
from regionrisk.operators.kmeans import KMeansParams
from regionrisk.operators.ranking import sort_by_labels
from regionrisk.operators.shape import COLUMN_NAME, unpivot_columns, union_by_name
from regionrisk.operators.silhouette import (
    estimate_silhouettes,
    collect_overall_silhouettes,
)
from regionrisk.plans.scoring import Z_COLUMNS, prepare_model_input, score_panel
from regionrisk.plans.tables import (
    ANNUAL_WASTE,
    CODE,
    FEATURE_PANEL,
    FEATURES,
    FLOODS,
    NAME,
    SCORE,
    TIER,
    YEARLY_TIERS,
)
from regionrisk.plans.tiers import TIER_COLORS, TIERS, fit_tiers
from regionrisk.runtime import run_concurrently, materialize, create_small_dataframe
from regionrisk.sources.table_files import read_csv_by_name, write_table

log = logging.getLogger(__name__)

REGION_SUMMARY_FOLDER = "tiers/region_summary"
TIER_PROFILE_FOLDER = "tiers/tier_profile"
MODEL_FOLDER = "tiers/model"

KEY_FEATURES = (FLOODS, "total_hari_hujan_ekstrem", ANNUAL_WASTE)

# Maps each tier profile column to the source column it averages.
PROFILE_MEANS = {
    "avg_skor_kerentanan": "skor_kerentanan",
    "avg_jumlah_banjir": "jumlah_banjir",
    "avg_jumlah_kejadian_bnpb": "jumlah_kejadian_bnpb",
    "avg_total_hujan_tahunan_mm": "total_hujan_tahunan_mm",
    "avg_total_hari_hujan_ekstrem": "total_hari_hujan_ekstrem",
    "avg_max_hujan_harian_mm": "max_hujan_harian_mm",
    "avg_kelembaban_tanah": "avg_kelembaban_tanah",
    "avg_et0": "et0_fao_evapotranspiration_mm_avg",
    "avg_jumlah_sampah_ton_per_tahun": "jumlah_sampah_ton_per_tahun",
}

# Description shown on the dashboard for each tier.
TIER_DESCRIPTIONS = {
    "Rendah": "Kerentanan relatif rendah berdasarkan kombinasi banjir, hujan ekstrem, dan sampah.",
    "Sedang": "Kerentanan menengah dengan beberapa indikator risiko meningkat.",
    "Tinggi": "Kerentanan tinggi dengan kombinasi histori banjir, tekanan cuaca, dan sampah lebih berat.",
}


@dataclass(frozen=True)
class TierReport:
    """Row counts of the three published tables and the silhouette score of the tiers."""

    yearly_rows: int
    region_rows: int
    tier_rows: int
    silhouette: float | None


def region_summary(tiered_df: DataFrame) -> DataFrame:
    """Return the means and most frequent tier of each region with a code, name and coordinates, highest score first."""
    region_columns = [CODE, NAME, "lat", "lon"]
    return (
        tiered_df.dropna(subset=region_columns)
        .groupBy(region_columns)
        .agg(
            mean(SCORE, "skor_kerentanan_rata2"),
            *[mean(name, f"avg_{name}") for name in KEY_FEATURES],
            most_frequent(col(TIER), TIERS).alias(TIER),
        )
        .withColumns(
            {
                "cluster_dominan": col(TIER),
                "cluster_color": lookup(col(TIER), TIER_COLORS),
            }
        )
        .orderBy(desc("skor_kerentanan_rata2"), CODE)
    )


def estimate_tier_silhouette(tiered_df: DataFrame) -> float | None:
    """Estimate the overall silhouette score of the tiers from all rows."""
    return collect_overall_silhouettes(
        estimate_silhouettes(tiered_df, Z_COLUMNS, [TIER])
    )[0].overall


def tier_profile(tiered_df: DataFrame, silhouette: float | None) -> DataFrame:
    """Return each tier's row count, unscaled feature means, colour and description, lowest tier first."""
    means = [mean(column, name) for name, column in PROFILE_MEANS.items()]
    legend_columns = {
        "cluster_color": lookup(col(TIER), TIER_COLORS),
        "silhouette_score": lit(silhouette).cast("double"),
        "interpretasi": lookup(col(TIER), TIER_DESCRIPTIONS),
    }
    profile_df = (
        tiered_df.groupBy(TIER)
        .agg(expr("count(*) AS jumlah_observasi"), *means)
        .withColumns(legend_columns)
    )
    return sort_by_labels(profile_df, TIER, TIERS)


def tier_z_profile(tiered_df: DataFrame) -> DataFrame:
    """Return the mean z-score per tier and feature, or null for an empty tier."""
    z_scores_df = tiered_df.selectExpr(
        TIER,
        "true AS is_row",
        *(f"{z} AS {name}" for z, name in zip(Z_COLUMNS, FEATURES)),
    )
    all_tiers_df = create_small_dataframe(
        tiered_df.sparkSession, [[label] for label in TIERS], f"{TIER} string"
    )
    return (
        union_by_name([z_scores_df, all_tiers_df])
        .groupBy(TIER)
        .agg(expr("count(is_row) AS row_count"), *map(mean, FEATURES))
        .unpivot([TIER, "row_count"], list(FEATURES), "feature", "mean_z")
        .select(
            TIER,
            label_position(col(TIER), TIERS).alias("tier_no"),
            "feature",
            display_name(col("feature")).alias("display_name"),
            "row_count",
            "mean_z",
        )
    )


def tier_box_stats(tiered_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of floods, extreme-rain days and waste for each tier."""
    stats_df = box_stats(
        unpivot_columns(tiered_df, KEY_FEATURES, [TIER]), [TIER, COLUMN_NAME]
    )
    return stats_df.withColumnRenamed(COLUMN_NAME, "feature").drop("max_value")


def publish_tiers(
    spark: SparkSession,
    panel_path: str,
    output_dir: str,
    params: KMeansParams = KMeansParams(),
) -> TierReport:
    """Fit the tiers on a stored feature panel, write the yearly, region and tier tables as CSV, and save the model."""
    tier_fit = fit_tiers(
        score_panel(
            prepare_model_input(
                read_csv_by_name(spark, panel_path, FEATURE_PANEL.schema)
            )
        ),
        params,
    )
    tiered_df = materialize(tier_fit.rows)

    def write_profile() -> tuple[int, float | None]:
        silhouette = estimate_tier_silhouette(tiered_df)
        shape = write_table(
            tier_profile(tiered_df, silhouette),
            f"{output_dir}/{TIER_PROFILE_FOLDER}",
            "csv",
        )
        return shape.row_count, silhouette

    yearly_shape, region_shape, profile_metrics, _ = run_concurrently(
        spark,
        [
            partial(
                YEARLY_TIERS.write, tiered_df.select(*YEARLY_TIERS.schema), output_dir
            ),
            partial(
                write_table,
                region_summary(tiered_df),
                f"{output_dir}/{REGION_SUMMARY_FOLDER}",
                "csv",
            ),
            write_profile,
            partial(tier_fit.model.save, spark, f"{output_dir}/{MODEL_FOLDER}"),
        ],
    )
    report = TierReport(
        yearly_shape.row_count, region_shape.row_count, *profile_metrics
    )
    log.info("Published the tiers: %s", report)
    return report
