"""Brute-force NumPy reference implementations of the model's metrics, used to verify the distributed versions."""

import numpy as np


def z_scores(data: np.ndarray, fit_data: np.ndarray | None = None) -> np.ndarray:
    fit_data = data if fit_data is None else fit_data
    medians = np.nanmedian(fit_data, axis=0)
    imputed = np.where(np.isnan(fit_data), medians, fit_data)
    return (
        np.where(np.isnan(data), medians, data) - imputed.mean(axis=0)
    ) / imputed.std(axis=0)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(other_points - point, axis=1) for point in points])


def cluster_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def wcss(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the final labels and centroids."""
    centroids, labels = centroids.copy(), None
    while not np.array_equal(
        labels, labels := pairwise_distances(centroids, points).argmin(axis=0)
    ):
        centroids[np.unique(labels)] = cluster_centroids(points, labels)
    return labels, centroids


def lloyd_iterations_and_cost(
    points: np.ndarray, centroids: np.ndarray, tolerance: float
) -> tuple[int, float]:
    """Return the number of iterations until the squared centroid shift is within the tolerance, and the final cost."""
    iterations, shift = 0, np.inf
    while shift > tolerance:
        labels = pairwise_distances(centroids, points).argmin(axis=0)
        new_centroids = centroids.copy()
        new_centroids[np.unique(labels)] = cluster_centroids(points, labels)
        iterations = iterations + 1
        shift = ((new_centroids - centroids) ** 2).sum()
        centroids = new_centroids
    return iterations, wcss(points, labels)


def best_wcss(points: np.ndarray, num_clusters: int, num_inits: int = 20) -> float:
    """Return the lowest WCSS over several k-means++ initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_inits):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < num_clusters:
            sq_distances = pairwise_distances(centroids, points).min(axis=0) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        costs.append(wcss(points, run_lloyd(points, centroids)[0]))
    return min(costs)


def silhouette_values(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, clusters, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    columns = points[clusters.argsort()].T.copy()
    scores = np.zeros(len(points))
    for index, (point, cluster) in enumerate(zip(points, clusters)):
        if sizes[cluster] > 1:
            distances = np.sqrt(
                sum((column - value) ** 2 for column, value in zip(columns, point))
            )
            distance_sums = np.add.reduceat(distances, sizes.cumsum() - sizes)
            a = distance_sums[cluster] / (sizes[cluster] - 1)
            b = np.delete(distance_sums / sizes, cluster).min()
            scores[index] = (b - a) / max(a, b) if a or b else 0
    return scores


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    centroids = cluster_centroids(points, labels)
    radii = [
        pairwise_distances([centroid], points[labels == label]).mean()
        for centroid, label in zip(centroids, np.unique(labels))
    ]
    distances = pairwise_distances(centroids, centroids)
    clusters = range(len(centroids))
    return np.mean(
        [
            max((radii[i] + radii[j]) / distances[i, j] for j in clusters if j != i)
            for i in clusters
        ]
    )


def components(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two principal components, each with a positive dominant loading, and their explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signed_axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    )
    return signed_axes, (singular_values**2 / (singular_values**2).sum())[:2]


def boxplot_stats(values: np.ndarray) -> tuple:
    """Return the count, quartiles, whiskers and outlier count."""
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    return (
        len(values),
        q1,
        median,
        q3,
        inliers.min(),
        inliers.max(),
        len(values) - len(inliers),
    )


def is_near_quantile(estimate: float, values: np.ndarray, probability: float) -> bool:
    """Return whether the estimate's rank error is at most 0.1% of the number of values, plus one."""
    tolerance = 0.001 * len(values) + 1
    return (
        (values < estimate).sum() - tolerance
        <= probability * len(values)
        <= (values <= estimate).sum() + tolerance
    )
