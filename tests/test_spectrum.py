"""Test the iterative sparse eigensolver against dense NumPy results."""

import numpy as np
import pyarrow as pa
import pytest

from nextcover.models.components import PortfolioPCA, product_embeddings
from nextcover.models.spectrum import SymmetricMatrix
from nextcover.operators.purchases import portfolios
from tests import books
from tests.conftest import treating_tables_as_huge


@pytest.mark.parametrize(
    ("size", "density"), [(1, 1), (5, 0), (33, 0.5), (70, 0), (400, 0.02)]
)
def test_eigensolver_finds_largest_magnitude_eigenvalues(size, density):
    rng = np.random.default_rng(size)
    upper = np.triu(rng.random((size, size)) * (rng.random((size, size)) < density), 1)
    a, b = np.nonzero(upper + np.eye(size))
    eigenvalues, eigenvectors = SymmetricMatrix.held(
        pa.table({"a": a, "b": b, "value": upper[a, b]})
    ).leading_eigenpairs(8)
    np.testing.assert_allclose(
        np.abs(eigenvalues), np.linalg.svdvals(upper + upper.T)[:8], atol=1e-9
    )
    np.testing.assert_allclose(
        (upper + upper.T) @ eigenvectors, eigenvectors * eigenvalues, atol=1e-9
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(min(size, 8)), atol=1e-9
    )


def test_matrix_with_over_a_million_entries_stays_distributed(spark, monkeypatch):
    monkeypatch.delattr(SymmetricMatrix, "held")
    entries_df = spark.range(1450).selectExpr(
        "id AS a", "explode(sequence(id, 1449)) AS b"
    )
    matrix = SymmetricMatrix.of(
        entries_df.selectExpr("*", "log1p(a * b % 11 + (a + b) % 2)")
    )
    eigenvalues, eigenvectors = matrix.leading_eigenpairs(2)
    a, b = np.indices((1450, 1450))
    dense = np.log1p(a * b % 11 + (a + b) % 2)
    assert entries_df.count() > 1_000_000
    np.testing.assert_allclose(
        np.abs(eigenvalues), np.sort(np.abs(np.linalg.eigvalsh(dense)))[:-3:-1]
    )
    np.testing.assert_allclose(
        dense @ eigenvectors, eigenvectors * eigenvalues, atol=1e-7
    )


def test_join_based_multiplication_matches_in_memory_loadings_and_embeddings(
    spark, table
):
    client_product_pairs = (
        np.random.default_rng(2).integers([40, 9], size=(150, 2)).tolist()
    )
    rows = [
        (client, offer, product, books.day(offer))
        for offer, (client, product) in enumerate(client_product_pairs)
    ]
    purchases_df = table(rows, books.PURCHASE_SCHEMA)

    def fit_loadings_and_embeddings():
        embeddings = [
            row.embedding
            for row in product_embeddings(portfolios(purchases_df)).collect()
        ]
        return np.hstack([PortfolioPCA.fit(purchases_df).loadings, embeddings])

    in_memory_result = fit_loadings_and_embeddings()
    with treating_tables_as_huge(spark):
        np.testing.assert_allclose(
            fit_loadings_and_embeddings(), in_memory_result, atol=1e-9
        )
