"""Latent factor model trained to rank a client's owned products above unowned ones.

Products and traits are both treated as *items*. A client's vector is the sum of its item vectors, so a client without
purchases is represented by traits alone and there are no per-client parameters (Kabbur et al., "FISM", 2013). A
product's score is the dot product of the client vector and the product vector. Each owned product is left out of its
client's items and compared with unowned products under the pairwise logistic loss (Rendle et al., "BPR", 2009).

In each epoch, tasks compute partial gradients over their partition of the distinct clients, Spark sums them, and Adam
takes one step. Model size grows with the number of products and trait values, but not with the number of clients.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.functions.portfolios import id_array
from nextcover.models.traits import ownership_traits
from nextcover.operators.skew import (
    LookupTable,
    collect_bounded,
    join_lookup,
    scalar_aggregate,
    resize_partitions,
)
from nextcover.runtime import (
    checkpoint,
    local_table,
    materialize,
    distribute_package,
    create_vector_table,
)
from nextcover.settings import SEED

MAX_ITEMS = 250_000
"""Maximum total number of products and trait values, enforced because their vectors are broadcast to every task."""

_GLOBAL_ITEM = "everyone"
_OWNERSHIP_PREFIX = "owns="
_INIT_SCALE = 0.01
_MOMENT_DECAYS = 0.8, 0.99
_CLIENTS_PER_BATCH = 200


@dataclass(frozen=True)
class FactorSettings:
    """Training hyperparameters of the factor model.

    The loss is summed over all owned products, plus an L2 penalty of ``regularization`` times half the squared norm.
    Each epoch randomly splits the catalogue into negative sampling pools of at most ``rivals`` products, and compares
    each client against one pool.
    """

    dimensions: int = 64
    regularization: float = 5.0
    epochs: int = 30
    learning_rate: float = 0.03
    rivals: int = 256
    seed: int = SEED


class EpochState(NamedTuple):
    """The model's ``vectors`` and the negative sampling ``pools`` of product indices for one epoch.

    Items are indexed from 0, products first. The last ``n_products`` rows are the product vectors used for scoring.
    """

    vectors: np.ndarray
    n_products: int
    pools: list[np.ndarray]

    def add_gradient(
        self, clients: pa.RecordBatch, pool: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Add the gradient of the clients' loss against one pool to ``gradient`` in place.

        ``pool`` must be sorted in ascending order. ``clients`` needs ``numbers`` (item indices) and ``count`` columns.
        """
        items = clients["numbers"].flatten().to_numpy()
        client_idx = clients["numbers"].value_parent_indices().to_numpy()
        unique_items, item_idx = np.unique(items, return_inverse=True)
        has_item = np.zeros((len(clients), len(unique_items)))
        has_item[client_idx, item_idx] = 1
        client_vectors = has_item @ self.vectors[unique_items]
        owned = items[items < self.n_products]
        owner_idx = client_idx[items < self.n_products]
        is_negative = np.ones((len(clients), len(pool)))
        in_pool = np.isin(owned, pool)
        is_negative[owner_idx[in_pool], np.searchsorted(pool, owned[in_pool])] = 0
        weights = (
            is_negative
            * (clients["count"].to_numpy() / np.maximum(1, is_negative.sum(axis=1)))[
                :, None
            ]
        )

        contexts = client_vectors[owner_idx] - self.vectors[owned]
        pos_vectors = self.vectors[owned - self.n_products]
        neg_vectors = self.vectors[pool - self.n_products]
        score_diffs = contexts @ neg_vectors.T - (contexts * pos_vectors).sum(
            axis=1, keepdims=True
        )
        errors = weights[owner_idx] * (1 + np.tanh(score_diffs / 2)) / 2
        total_errors = errors.sum(axis=1, keepdims=True)
        gradient[pool - self.n_products] += errors.T @ contexts
        context_grad = errors @ neg_vectors - total_errors * pos_vectors
        products = unique_items[unique_items < self.n_products]
        product_idx = np.searchsorted(products, owned)
        gradient[products - self.n_products] -= _sum_by_group(
            total_errors * contexts, product_idx, len(products)
        )
        gradient[unique_items] += has_item.T @ _sum_by_group(
            context_grad, owner_idx, len(clients)
        )
        gradient[products] -= _sum_by_group(context_grad, product_idx, len(products))


def _sum_by_group(rows: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of each group."""
    n_cols = rows.shape[1]
    flat_indices = groups[:, None] * n_cols + np.arange(n_cols)
    return np.bincount(flat_indices.ravel(), rows.ravel(), n_groups * n_cols).reshape(
        n_groups, n_cols
    )


def _with_items(clients: DataFrame) -> DataFrame:
    return clients.withColumn(
        "items",
        F.array_union(ownership_traits(), F.array_append("traits", _GLOBAL_ITEM)),
    )


def _compute_partial_gradient(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of one partition's gradient."""
    state = shared.value
    gradient = np.zeros(state.vectors.shape)
    for batch in batches:
        pool_ids = batch["draw"].to_numpy() % len(state.pools)
        for pool_id in np.unique(pool_ids):
            row_indices = np.flatnonzero(pool_ids == pool_id)
            for chunk in np.array_split(
                row_indices, ceil(len(row_indices) / _CLIENTS_PER_BATCH)
            ):
                state.add_gradient(batch.take(chunk), state.pools[pool_id], gradient)
    flat_indices = np.flatnonzero(gradient)
    yield pa.record_batch(
        {"cell": flat_indices, "slope": gradient.ravel()[flat_indices]}
    )


def compute_loss_gradient(profiles: DataFrame, state: EpochState) -> np.ndarray:
    """Compute the loss gradient over all profiles.

    Each profile has item indices (``numbers``), a client ``count`` and a ``draw`` that selects its pool.
    """
    distribute_package()
    shared = profiles.sparkSession.sparkContext.broadcast(state)
    gradient = np.zeros(state.vectors.size)
    partial_gradients = profiles.mapInArrow(
        partial(_compute_partial_gradient, shared), "cell BIGINT, slope DOUBLE"
    )
    flat_indices, values = (
        partial_gradients.groupBy("cell").sum("slope").toArrow().columns
    )
    shared.destroy()
    gradient[flat_indices.to_numpy()] = values.to_numpy()
    return gradient.reshape(state.vectors.shape)


def _descend(
    profiles: DataFrame, n_items: int, n_products: int, settings: FactorSettings
) -> np.ndarray:
    rng = np.random.default_rng(settings.seed)
    vectors = rng.normal(
        scale=_INIT_SCALE, size=(n_items + n_products, settings.dimensions)
    )
    moments = np.zeros((len(_MOMENT_DECAYS), *vectors.shape))
    for step in range(1, settings.epochs + 1):
        shuffled_pools = np.array_split(
            rng.permutation(n_products), ceil(n_products / settings.rivals)
        )
        pools = [np.sort(pool) for pool in shuffled_pools]
        gradient = (
            compute_loss_gradient(profiles, EpochState(vectors, n_products, pools))
            + settings.regularization * vectors
        )
        for power, (moment, decay) in enumerate(
            zip(moments, _MOMENT_DECAYS, strict=True), start=1
        ):
            moment += (gradient**power - moment) * (1 - decay) / (1 - decay**step)
        vectors = vectors - settings.learning_rate * moments[0] / (
            np.sqrt(moments[1]) + 1e-9
        )
    return vectors


@dataclass(frozen=True)
class FactorModel:
    """Fitted factors: a ``vector`` per ``item``, and a scoring vector per product with at least one owner."""

    of_items: LookupTable
    of_products: dict[int, np.ndarray]
    dimensions: int

    @classmethod
    def fit(
        cls, clients: DataFrame, settings: FactorSettings = FactorSettings()
    ) -> Self:
        """Fit on materialized clients' ``portfolio`` and ``traits``, first grouping clients with identical items."""
        spark = clients.sparkSession
        profiles = materialize(_with_items(clients).groupBy("items").count())
        exploded = profiles.withColumn("item", F.explode("items"))
        observed = {
            row.item
            for row in collect_bounded(
                exploded.select("item").distinct(), MAX_ITEMS, "products and traits"
            )
        }
        items = sorted(
            observed | {_GLOBAL_ITEM},
            key=lambda item: (not item.startswith(_OWNERSHIP_PREFIX), item),
        )
        products = [
            int(item.removeprefix(_OWNERSHIP_PREFIX))
            for item in items
            if item.startswith(_OWNERSHIP_PREFIX)
        ]
        vectors = np.zeros((len(items), settings.dimensions))
        if products:
            indexed = LookupTable(
                local_table(spark, enumerate(items), "number INT, item STRING")
            ).attach(exploded, ["item"])
            encoded = indexed.groupBy("items", "count").agg(
                F.sort_array(F.collect_list("number")).alias("numbers")
            )
            train = checkpoint(
                encoded.selectExpr("numbers", "count", "xxhash64(items) AS draw")
            )
            vectors = _descend(
                checkpoint(resize_partitions(train, ["draw"], 5_000)),
                len(items),
                len(products),
                settings,
            )
        item_vectors = LookupTable(
            create_vector_table(spark, items, vectors[: len(items)]).toDF(
                "item", "vector"
            )
        )
        return cls(
            item_vectors,
            dict(zip(products, vectors[len(items) :], strict=True)),
            settings.dimensions,
        )

    def score(self, clients: DataFrame, products: Sequence[int]) -> DataFrame:
        """Return one row per client and ``product_id``, with a finite ``factor_score``.

        Clients with the same items get the same scores. Unknown items are ignored, and unknown products score 0.
        """
        with_items = _with_items(clients)
        zero_vector = np.zeros(self.dimensions)
        vectors = [
            self.of_products.get(product, zero_vector).tolist() for product in products
        ]
        product_vectors = local_table(
            clients.sparkSession, [(vectors,)], "vectors ARRAY<ARRAY<DOUBLE>>"
        )
        sum_exprs = ", ".join(f"sum(vector[{axis}])" for axis in range(self.dimensions))
        dot_product = "aggregate(zip_with(of_client, of_product, (a, b) -> a * b), 0D, (total, term) -> total + term)"
        exploded = (
            with_items.select("items").distinct().withColumn("item", F.explode("items"))
        )
        scores = (
            self.of_items.attach(exploded, ["item"], "inner")
            .groupBy("items")
            .agg(F.expr(f"array({sum_exprs}) AS of_client"))
            .withColumn(
                "vectors", scalar_aggregate(product_vectors, F.first("vectors"))
            )
            .selectExpr(
                "items", f"transform(vectors, of_product -> {dot_product}) AS scores"
            )
        )
        product_scores = F.inline(F.arrays_zip(id_array(products), "scores")).alias(
            "product_id", "factor_score"
        )
        return join_lookup(with_items, scores, ["items"]).select(
            *clients.columns, product_scores
        )


def factor_scores(
    clients: DataFrame,
    products: Sequence[int],
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Fit a :class:`FactorModel` on the materialized clients, and score all ``products`` for each client."""
    return FactorModel.fit(clients, settings).score(clients, products)
