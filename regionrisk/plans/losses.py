"""Analyze flood losses in the disaster reports: load CSV exports, compute yearly trends and find outlier reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from regionrisk.functions.numbers import sum_ignoring_nulls
from regionrisk.operators.distributions import box_stats, with_fences
from regionrisk.operators.quantiles import QUARTILES
from regionrisk.operators.ranking import sum_by_period, with_moving_averages
from regionrisk.operators.shape import COLUMN_NAME, VALUE, unpivot_columns
from regionrisk.plans.facts import flood_reports
from regionrisk.plans.tables import CODE, YEAR
from regionrisk.runtime import materialize
from regionrisk.sources.mixed_csv import parse_csv_texts, read_whole_files
from regionrisk.sources.schemas import CASUALTIES, DISASTER_HEADERS, RAW_TABLES

EXPORT_COLUMNS = (
    "kode_kabupaten",
    "tahun",
    "jenis_bencana",
    "jumlah_kejadian",
    *CASUALTIES,
    "rumah_terendam",
    "keterangan",
)
ALL_EXPORT_COLUMNS = tuple(DISASTER_HEADERS.values())
REPORT_LOSS_COLUMNS = ("menderita_mengungsi", "rumah_terendam")
TREND_WINDOW_YEARS = 5

# Cost per house in millions of rupiah, by damage level: heavy, moderate, light and inundated.
HOUSE_COSTS = {"rusak_berat": 60, "rusak_sedang": 30, "rusak_ringan": 15, "terendam": 1}


def parse_exports(
    files: DataFrame,
    passthrough_columns: Sequence[str],
    columns: Sequence[str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Parse each row's ``csv_text`` into typed records.

    A missing casualty column means the export had no such casualties, so it defaults to zero.
    """
    schema = {name: RAW_TABLES["disaster_reports"][name] for name in columns}
    return parse_csv_texts(
        files,
        passthrough_columns,
        schema,
        DISASTER_HEADERS,
        dict.fromkeys(CASUALTIES, "0"),
    )


def read_exports(
    spark: SparkSession, folder: str, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Read a folder of CSV exports with varying column sets and order, adding each record's ``file_path``."""
    return parse_exports(read_whole_files(spark, folder), ["file_path"], columns)


def compute_casualty_trend(reports: DataFrame) -> DataFrame:
    """Sum the injured, dead or missing, and displaced per year with flood reports, and add trailing moving averages."""
    measures = {
        "luka": "luka_sakit",
        "meninggal_hilang": sum_ignoring_nulls(["meninggal", "hilang"]),
        "menderita_mengungsi": "menderita_mengungsi",
    }
    return with_moving_averages(
        sum_by_period(flood_reports(reports), YEAR, measures),
        YEAR,
        list(measures),
        TREND_WINDOW_YEARS,
    )


def compute_damage_trend(reports: DataFrame) -> DataFrame:
    """Estimate housing damage costs per year with flood reports, and add a trailing moving average of the total."""
    costs = {
        damage_level: col(f"rumah_{damage_level}") * cost
        for damage_level, cost in HOUSE_COSTS.items()
    }
    totals = sum_by_period(flood_reports(reports), YEAR, costs).withColumn(
        "estimasi_total", sum_ignoring_nulls(costs)
    )
    return with_moving_averages(totals, YEAR, ["estimasi_total"], TREND_WINDOW_YEARS)


def find_report_outliers(reports: DataFrame) -> DataFrame:
    """Return the flood reports whose losses exceed the upper IQR fence for their region."""
    outliers = with_fences(
        materialize(_unpivot_positive_losses(reports)), [CODE, COLUMN_NAME]
    ).filter(f"{VALUE} > fence_high")
    return outliers.selectExpr(
        "report_id", CODE, YEAR, COLUMN_NAME, f"{VALUE} AS observed", "fence_high"
    )


def compute_report_box_stats(reports: DataFrame) -> DataFrame:
    """Compute approximate quartiles of per-report losses by year, and the exact count outside the resulting fences."""
    stats = box_stats(
        _unpivot_positive_losses(reports), [YEAR, COLUMN_NAME], exact=False
    )
    return stats.select(
        YEAR, COLUMN_NAME, "value_count", "max_value", *QUARTILES, "outlier_count"
    )


def _unpivot_positive_losses(reports: DataFrame) -> DataFrame:
    """Unpivot the loss columns and keep only positive values.

    Most reports have no losses, so including the zeros would make every loss an outlier.
    """
    return unpivot_columns(
        flood_reports(reports), REPORT_LOSS_COLUMNS, ["report_id", CODE, YEAR]
    ).filter(f"{VALUE} > 0")
