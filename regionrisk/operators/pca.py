"""Principal component analysis. Spark aggregates the covariance matrix in one pass, and the driver decomposes it."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from regionrisk.functions.sql_text import quoted
from regionrisk.functions.vectors import dot_product

EQUAL_LOADING_DECIMALS = 12


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit vectors in descending order of variance, one per row of ``loadings``; all zero if the data is constant."""

    features: Sequence[str]
    centre: np.ndarray
    loadings: np.ndarray
    variance_shares: np.ndarray

    def coordinates(self) -> list[Column]:
        """Return columns that project each centred row onto the components."""
        return [
            dot_product(self.features, component) - float(component @ self.centre)
            for component in self.loadings
        ]


def fit_components(
    points: DataFrame, features: Sequence[str], k: int
) -> PrincipalComponents:
    """Fit the top ``k`` components of scaled, non-null features, making each largest-magnitude loading positive."""
    upper_indices = np.triu_indices(len(features))
    means = ", ".join(f"avg({quoted(name)})" for name in features)
    products = ", ".join(
        f"sum({quoted(features[a])} * {quoted(features[b])})"
        for a, b in zip(*upper_indices)
    )
    row_count, means, products = points.selectExpr(
        "count(*)", f"array({means}) m", f"array({products}) p"
    ).first()
    if row_count == 0:
        raise ValueError("There are no rows to find components in")

    centre = np.array(means)
    second_moments = np.zeros((len(features), len(features)))
    second_moments[upper_indices] = np.array(products) / row_count
    variances, eigenvectors = np.linalg.eigh(
        second_moments - np.outer(centre, centre), UPLO="U"
    )
    variances = variances.clip(min=0)[::-1]
    if not variances.any():
        return PrincipalComponents(
            features, centre, np.zeros((k, len(features))), np.zeros(k)
        )

    components = eigenvectors.T[::-1][:k]
    max_loading_indices = (
        np.abs(components).round(EQUAL_LOADING_DECIMALS).argmax(axis=1)
    )
    signs = np.sign(components[np.arange(k), max_loading_indices])
    return PrincipalComponents(
        features, centre, components * signs[:, None], variances[:k] / variances.sum()
    )
