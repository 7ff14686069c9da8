"""Leading eigenvectors of a sparse, symmetric product-by-product matrix.

The restarted block Lanczos method only needs to multiply the matrix by a few vectors at a time. The matrix can
therefore remain a Spark table of any size, while the in-memory vectors scale only with the size of the catalogue.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.operators.skew import LookupTable, collect_bounded, collect_if_small
from nextcover.runtime import materialize, create_vector_table
from nextcover.settings import SEED

MAX_PRODUCTS = 250_000
"""Maximum number of products accepted, since the solver keeps about 500 values per product in driver memory."""

_BLOCK_SIZE = 32
_RETAINED_BLOCKS = 3
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-11


class SymmetricMatrix(NamedTuple):
    """A symmetric matrix represented as a linear operator.

    ``products`` holds the ids in ascending order. ``times`` multiplies the matrix by column vectors with one entry
    per product.
    """

    products: np.ndarray
    times: Callable[[np.ndarray], np.ndarray]

    @classmethod
    def of(cls, upper_triangle: DataFrame) -> Self:
        """Build from upper-triangular (row product, column product, value) entries, including the full diagonal.

        The table is collected only if it is small enough to broadcast. Otherwise multiplication uses a join.
        """
        entries_df = materialize(upper_triangle.toDF("a", "b", "value"))
        if (local_entries := collect_if_small(entries_df)) is not None:
            return cls.held(local_entries)
        diagonal = collect_bounded(
            entries_df.filter("a = b").select("a"), MAX_PRODUCTS, "products"
        )
        products = np.sort([row.a for row in diagonal])
        symmetric_df = entries_df.union(
            entries_df.filter("a < b").select("b", "a", "value")
        )

        def matmul(vectors: np.ndarray) -> np.ndarray:
            vector_lookup = LookupTable(
                create_vector_table(entries_df.sparkSession, products, vectors).toDF(
                    "b", "entries"
                )
            )
            dot_products = [
                F.expr(f"sum(value * entries[{index}])")
                for index in range(vectors.shape[1])
            ]
            result_df = (
                vector_lookup.attach(symmetric_df, ["b"], "inner")
                .groupBy("a")
                .agg(*dot_products)
            )
            return np.column_stack(result_df.toArrow().sort_by("a").columns[1:])

        return cls(products, matmul)

    @classmethod
    def held(cls, upper_triangle: pa.Table) -> Self:
        """Build from an in-memory table of the same entries as :meth:`of`, with columns ``a``, ``b`` and ``value``."""
        sorted_entries = upper_triangle.sort_by(
            [("a", "ascending"), ("b", "ascending")]
        )
        products = np.unique(sorted_entries["a"])
        a, b = (np.searchsorted(products, sorted_entries[name]) for name in "ab")
        row_indices = np.concatenate([a, b[a < b]])
        col_indices = np.concatenate([b, a[a < b]])
        values = np.concatenate(
            [sorted_entries["value"], sorted_entries["value"].to_numpy()[a < b]]
        )

        def matmul(vectors: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    np.bincount(row_indices, values * vector[col_indices])
                    for vector in vectors.T
                ]
            )

        return cls(products, matmul)

    def leading_eigenpairs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` eigenvalues of largest magnitude, and their unit eigenvectors as columns.

        Each eigenvector's sign is chosen so that its largest-magnitude entry (the first, if tied) is positive.
        """
        n_products = len(self.products)
        if min(n_products, k) < 1:
            return np.zeros(0), np.zeros((n_products, 0))
        block_size = min(n_products, max(_BLOCK_SIZE, 2 * k))
        basis = np.linalg.qr(
            np.random.default_rng(SEED).normal(size=(n_products, block_size))
        ).Q
        basis_image = self.times(basis)
        for _ in range(_MAX_ITERATIONS):
            eigenvalues, rotation = np.linalg.eigh(basis.T @ basis_image)
            top_indices = np.argsort(-np.abs(eigenvalues), kind="stable")[
                : _RETAINED_BLOCKS * block_size
            ]
            eigenvalues = eigenvalues[top_indices]
            basis = basis @ rotation[:, top_indices]
            basis_image = basis_image @ rotation[:, top_indices]
            residuals = (
                basis_image[:, :block_size]
                - basis[:, :block_size] * eigenvalues[:block_size]
            )
            threshold = _TOLERANCE * abs(eigenvalues[0])
            if (
                len(top_indices) == n_products
                or np.linalg.norm(residuals[:, :k], axis=0).max() <= threshold
            ):
                return eigenvalues[:k], _normalize_signs(basis[:, :k])
            singular_vectors, singular_values, _ = np.linalg.svd(
                residuals, full_matrices=False
            )
            next_block = singular_vectors[:, singular_values > threshold / 10]
            next_block = np.linalg.qr(np.hstack([basis, next_block])).Q[
                :, len(top_indices) :
            ]
            basis = np.hstack([basis, next_block])
            basis_image = np.hstack([basis_image, self.times(next_block)])
        raise ArithmeticError(
            f"the eigenvectors have not settled in {_MAX_ITERATIONS} steps"
        )


def _normalize_signs(vectors: np.ndarray) -> np.ndarray:
    magnitudes = np.abs(vectors)
    pivot_rows = (magnitudes >= magnitudes.max(axis=0) - 1e-10).argmax(axis=0)
    return vectors * np.sign(vectors[pivot_rows, np.arange(vectors.shape[1])])
