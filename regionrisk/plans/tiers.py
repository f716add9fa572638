"""Cluster scored region-years into ordered vulnerability tiers, and persist the model to score later years."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, isnotnull, lit, sqrt

from regionrisk.functions.aggregates import mean
from regionrisk.functions.labels import band, lookup
from regionrisk.functions.vectors import find_nearest, squared_distance
from regionrisk.operators.kmeans import (
    Clustering,
    KMeansParams,
    best_restart_index,
    fit_restarts,
    refine_centres,
)
from regionrisk.operators.scaling import ScalerParams
from regionrisk.plans.features import FREQUENCY_EDGES
from regionrisk.plans.scoring import Z_COLUMNS, ScoredPanel, score_points, with_scores
from regionrisk.plans.tables import FEATURES, FLOODS, PANEL_KEY, SCORE, TIER
from regionrisk.sources.filesystem import HadoopPath

# Dashboard map colour for each tier, ordered from lowest to highest tier.
TIER_COLORS = {"Rendah": "#FEE8C8", "Sedang": "#FDBB84", "Tinggi": "#E34A33"}
TIERS = tuple(TIER_COLORS)


@dataclass(frozen=True)
class TierModel:
    """Model for assigning tiers to new rows: the scaler parameters and each tier's mean z-scores, lowest tier first."""

    scales: dict[str, ScalerParams]
    means: dict[str, list[float]]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a folder, overwriting any existing model."""
        HadoopPath(spark, f"{folder}/model.json").write_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TierModel":
        """Load a saved model."""
        saved = HadoopPath(spark, f"{folder}/model.json").read_json()
        return cls(
            {name: ScalerParams(**scale) for name, scale in saved["scales"].items()},
            saved["means"],
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Score each row independently and assign it to the nearest tier. Ties go to the lower tier."""
        closest = find_nearest(Z_COLUMNS, list(self.means.values()))
        return (
            with_scores(df, self.scales)
            .withColumn("closest", closest)
            .select(
                *PANEL_KEY,
                expr(" + ".join(f"int({name} IS NULL)" for name in FEATURES)).alias(
                    "filled_count"
                ),
                SCORE,
                get(lit(list(self.means)), "closest.index").alias(TIER),
                sqrt("closest.squared_distance").alias("centre_distance"),
            )
        )


@dataclass(frozen=True)
class TierFit:
    """Result of a tier fit: the scored rows with their cluster id, tier and colour, and the fitted model."""

    rows: DataFrame
    model: TierModel


def label_clusters(
    clustering: Clustering, labels: Sequence[str] = TIERS
) -> dict[int, str]:
    """Assign labels to the non-empty clusters in ascending order of mean score, breaking ties by lower cluster id."""
    sorted_ids = [
        int(index)
        for index in np.argsort(score_points(clustering.means), kind="stable")
    ]
    non_empty_ids = [index for index in sorted_ids if clustering.sizes[index]]
    if len(non_empty_ids) > len(labels):
        raise ValueError(
            f"{len(non_empty_ids)} clusters need as many labels, not {len(labels)}"
        )
    return dict(zip(non_empty_ids, labels))


def fit_tier_restarts(
    scored: ScoredPanel, params: KMeansParams = KMeansParams()
) -> list[Clustering]:
    """Return all k-means restarts. Clustering uses the unadjusted z-scores; feature directions only order the clusters."""
    return fit_restarts(scored.rows, Z_COLUMNS, [len(TIERS)], params)[len(TIERS)]


def fit_tiers(scored: ScoredPanel, params: KMeansParams = KMeansParams()) -> TierFit:
    """Fit k-means, select the lowest-cost restart and label its clusters as tiers."""
    restarts = fit_tier_restarts(scored, params)
    best = restarts[best_restart_index(restarts)]
    labels = label_clusters(best)
    tiered_df = (
        scored.rows.withColumn(
            "cluster_id_raw", find_nearest(Z_COLUMNS, best.centres)["index"]
        )
        .withColumn(TIER, lookup(col("cluster_id_raw"), labels))
        .withColumn("cluster_color", lookup(col(TIER), TIER_COLORS))
    )
    return TierFit(
        tiered_df,
        TierModel(
            scored.scales,
            {label: best.means[index].tolist() for index, label in labels.items()},
        ),
    )


def fit_tiers_from_bands(scored: ScoredPanel) -> DataFrame:
    """Fit tiers without a random seed: initialize k-means from the flood frequency bands and iterate to convergence."""
    band_index = band(
        col(FLOODS), FREQUENCY_EDGES, range(len(TIERS)), edge_goes_up=False
    )
    band_means_df = (
        scored.rows.filter(isnotnull(FLOODS))
        .groupBy(band_index.alias("band"))
        .agg(*map(mean, Z_COLUMNS))
    )
    initial_centres = sorted(band_means_df.collect())
    (clustering,) = refine_centres(
        scored.rows, Z_COLUMNS, [np.array([row[1:] for row in initial_centres])]
    )

    squared_distances = array(
        *[squared_distance(Z_COLUMNS, centre) for centre in clustering.means]
    )
    return scored.rows.withColumn(
        "centre", find_nearest(Z_COLUMNS, clustering.centres)["index"]
    ).select(
        *PANEL_KEY,
        get(lit([row.band for row in initial_centres]), "centre").alias("cluster_id"),
        lookup(col("centre"), label_clusters(clustering)).alias(TIER),
        sqrt(get(squared_distances, "centre")).alias("centre_distance"),
    )
