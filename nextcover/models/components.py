"""Dimensionality reduction of product ownership: PCA of product shares, and product embeddings.

Spark aggregates the clients into a sparse product-by-product matrix. Only its leading eigenvectors are computed.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.models.spectrum import SymmetricMatrix
from nextcover.operators.products import count_co_ownership
from nextcover.operators.profiles import build_interactions
from nextcover.operators.skew import LookupTable
from nextcover.runtime import local_table

N_COMPONENTS = 5
EMBEDDING_SIZE = 8

# Added to the covariance diagonal, which leaves the eigenvectors unchanged.
# Keeps the variances above rounding error when all clients are identical.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class PortfolioPCA:
    """PCA of the clients' product shares, centred but not scaled.

    ``loadings`` has one row per product and one column per component. ``origin`` is the projected training mean.
    """

    products: list[int]
    loadings: list[list[float]]
    origin: list[float]

    @classmethod
    def fit(cls, purchases: DataFrame, n_components: int = N_COMPONENTS) -> Self:
        """Fit ``n_components`` components, capped at the number of products, in descending order of variance."""
        moments = SymmetricMatrix.of(
            build_interactions(purchases)
            .groupBy("client_id")
            .agg(F.expr("sort_array(collect_list(struct(product_id, share))) AS mix"))
            .selectExpr("mix", "posexplode(mix) AS (position, a)")
            .selectExpr("a", "explode(slice(mix, position + 1, size(mix))) AS b")
            .groupBy(
                F.expr("a.product_id AS product_a"), F.expr("b.product_id AS product_b")
            )
            .agg(F.expr("sum(a.share * b.share)"))
        )
        if not len(moments.products):
            return cls([], [], [])
        # Each client's shares sum to 1, so the client count and mean shares can be derived from the second moments.
        row_sums = moments.times(np.ones((len(moments.products), 1)))[:, 0]
        n_clients = row_sums.sum()
        mean = row_sums / row_sums.sum()

        def covariance_matmul(vectors: np.ndarray) -> np.ndarray:
            return (
                moments.times(vectors) / n_clients
                - np.outer(mean, mean @ vectors)
                + _MIN_VARIANCE * vectors
            )

        _, components = SymmetricMatrix(
            moments.products, covariance_matmul
        ).leading_eigenpairs(n_components)
        return cls(
            moments.products.tolist(), components.tolist(), (mean @ components).tolist()
        )

    def with_loadings(self, purchases: DataFrame) -> DataFrame:
        """Join each purchase to its product's ``loadings``, which are null for products not seen in training."""
        rows = zip(self.products, self.loadings, strict=True)
        loadings_df = local_table(
            purchases.sparkSession, rows, "product_id BIGINT, loadings ARRAY<DOUBLE>"
        )
        return LookupTable(loadings_df).attach(purchases, ["product_id"])

    def projections(self) -> list[Column]:
        """Return aggregate expressions that project a client's :meth:`with_loadings` rows onto each component."""
        return [
            F.expr(f"coalesce(avg(loadings[{axis}]), 0)") - origin
            for axis, origin in enumerate(self.origin)
        ]


def compute_svd_embeddings(
    matrix: SymmetricMatrix, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest singular values, and the singular vectors scaled by them with one row per product.

    The number of components is ``size``, capped at the number of products minus one.
    """
    eigenvalues, eigenvectors = matrix.leading_eigenpairs(
        min(size, len(matrix.products) - 1)
    )
    return np.abs(eigenvalues), eigenvectors * np.abs(eigenvalues)


def product_embeddings(portfolios: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Return each product's ``embedding`` and the ``singular_values`` from a truncated SVD of log co-ownership."""
    entries = count_co_ownership(portfolios).selectExpr(
        "product_a", "product_b", "IF(product_a = product_b, 0, log1p(n_both))"
    )
    matrix = SymmetricMatrix.of(entries)
    singular_values, embeddings = (
        array.tolist() for array in compute_svd_embeddings(matrix, size)
    )
    rows = [
        (product, row, singular_values)
        for product, row in zip(matrix.products.tolist(), embeddings, strict=True)
    ]
    return local_table(
        portfolios.sparkSession,
        rows,
        "product_id BIGINT, embedding ARRAY<DOUBLE>, singular_values ARRAY<DOUBLE>",
    )
