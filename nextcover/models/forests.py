"""One class-balanced random forest per product, on numeric and target-encoded categorical features.

The rows of all products are encoded and binned together, and their forests are trained and scored in shared passes.
A forest's predicted probability is the mean of its leaves' weighted positive rates.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import batched
from math import ceil, sqrt
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.functions.portfolios import id_array
from nextcover.models.bins import (
    Edges,
    as_row,
    bin_edges,
    bin_matrix,
    bundled,
    row_values,
    with_bins,
)
from nextcover.models.ensembles import as_model
from nextcover.models.trees import Block, Growth, Node, Tree, grow, predictions
from nextcover.operators.catalogue import MAX_PRODUCTS
from nextcover.operators.cleaning import (
    MISSING_VALUE_SENTINEL,
    build_feature_array,
    union_all,
)
from nextcover.operators.skew import (
    LookupTable,
    collect_bounded,
    estimate_partitions_from_count,
)
from nextcover.operators.target_encoding import TargetEncoder, assign_fold
from nextcover.runtime import (
    checkpoint,
    parallel_map,
    local_table,
    materialize,
    distribute_package,
)
from nextcover.settings import SEED
from nextcover.sources.store import Store

_CLIENTS_PER_BLOCK = 400_000
_ROWS_PER_TASK = 100_000
_FORESTS_PER_PLAN = 50
_SCORE_COUNTS_SCHEMA = (
    "product_id BIGINT, is_test BOOLEAN, label INT, score DOUBLE, n_clients INT"
)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters of each forest."""

    trees: int = 30
    depth: int = 6
    min_leaf_rows: int = 20
    seed: int = SEED


class _ClientBlock(NamedTuple):
    """One block of a product's clients. ``rows`` holds the feature bins, followed by the label and ``is_test``."""

    product: int
    number: int
    rows: np.ndarray

    def merged(self, places: Sequence[int], is_test: bool) -> Block | None:
        """Return the train or test split as a deduplicated, unweighted block, or ``None`` if it is empty.

        Rows with the same label and the same bins at the feature indices ``places`` are merged and counted.
        """
        labelled = self.rows.compress(self.rows[:, -1] == is_test, 0).take(
            [*places, -2], 1
        )
        if not len(labelled):
            return None
        sorted_rows = labelled.take(np.lexsort(labelled.T[::-1]), 0)
        run_starts = np.flatnonzero(
            np.append(True, (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1))
        )
        unique_rows = sorted_rows.take(run_starts, 0)
        counts = np.int32(np.diff(run_starts, append=len(sorted_rows)))
        bundles = bundled(unique_rows, range(len(places)))
        labels = unique_rows[:, -1].copy()
        return Block(self.product, self.number, bundles, labels, np.empty(0), counts)


class _BinnedDataset(NamedTuple):
    """Serialized :class:`_ClientBlock` rows, and each product's bin edges for ``features``."""

    clients: DataFrame
    features: Sequence[str]
    edges: dict[int, Edges]


@dataclass(frozen=True)
class ProductExamples:
    """Encoded ``rows``, one per client and product, and each product's positive rate in the training split.

    Each product has at most ``n_clients`` training rows. ``binned`` holds the datasets checkpointed by
    :meth:`binned_once`, keyed by product batch.
    """

    rows: DataFrame
    encoder: TargetEncoder
    positive_shares: Mapping[int, float]
    n_clients: int
    binned: Mapping[tuple[int, ...], _BinnedDataset] = field(default_factory=dict)

    @classmethod
    def prepare(cls, labelled: DataFrame, categories: Sequence[str]) -> Self:
        """Target-encode rows that have ``label`` and ``is_test`` columns.

        To prevent leakage, encodings use neither test labels nor the row's own label.
        """
        train = labelled.filter("NOT is_test")
        fold = assign_fold(["client_id"])
        encoder = TargetEncoder.fit(train, categories, ["product_id"], fold)
        encoded = materialize(encoder.encode(labelled, F.when(~F.col("is_test"), fold)))
        label_stats_df = (
            encoded.filter("NOT is_test")
            .groupBy("product_id")
            .agg(F.avg("label"), F.count("*"))
        )
        label_stats = collect_bounded(label_stats_df, MAX_PRODUCTS, "products")
        n_clients = max((n_rows for *_, n_rows in label_stats), default=0)
        return cls(
            encoded,
            encoder,
            {product: rate for product, rate, _ in sorted(label_stats)},
            n_clients,
        )

    def binned_once(self, features: Sequence[str]) -> Self:
        """Return a copy with all rows binned and checkpointed, for reuse by forests on subsets of ``features``."""
        datasets = {}
        for products in batched(self.positive_shares, _FORESTS_PER_PLAN):
            binned = self._bin(self.rows, products, features)
            datasets[products] = binned._replace(clients=checkpoint(binned.clients))
        return replace(self, binned=datasets)

    def _bin(
        self, rows: DataFrame, products: Sequence[int], features: Sequence[str]
    ) -> _BinnedDataset:
        """Bin the features using edges computed from training rows only.

        Clients are hash-partitioned into blocks, so the blocks are the same on any cluster.
        """
        spark = rows.sparkSession
        n_blocks = self.n_clients // _CLIENTS_PER_BLOCK + 1
        filtered = rows.filter(F.col("product_id").isin(*products))
        feature_array = build_feature_array(
            filtered, features, if_null=MISSING_VALUE_SENTINEL
        ).alias("features")
        block_offset = (
            F.array_position(id_array(products), F.col("product_id")) - 1
        ) * n_blocks
        block = (
            (block_offset + F.pmod(F.xxhash64("client_id"), F.lit(n_blocks)))
            .cast("int")
            .alias("block")
        )
        projected = filtered.select(
            "client_id",
            F.col("product_id").alias("group"),
            block,
            "label",
            "is_test",
            feature_array,
        )
        edges = bin_edges(
            projected.filter("NOT is_test"), ["client_id"], self.n_clients
        )
        n_partitions = estimate_partitions_from_count(
            spark,
            len(products) * max(self.n_clients, _ROWS_PER_TASK // 4),
            _ROWS_PER_TASK,
        )
        partitioned = with_bins(projected.drop("client_id"), edges).repartitionById(
            n_partitions, "block"
        )
        return _BinnedDataset(
            partitioned.groupBy("block").applyInArrow(
                _pack_client_block, "packed BINARY"
            ),
            features,
            edges,
        )

    def grow_forests(
        self, products: Sequence[int], features: Sequence[str], growth: Growth
    ) -> dict[int, list[Tree]]:
        """Train a forest for each of ``products`` and return the trees by product."""
        binned = self.binned.get(tuple(products)) or self._bin(
            self.rows.filter("NOT is_test"), products, features
        )
        feature_indices = list(map(binned.features.index, features))
        blocks = checkpoint(
            binned.clients.mapInArrow(
                partial(_iter_training_blocks, feature_indices, growth), "packed BINARY"
            )
        )
        edges = {
            product: [all_edges[i] for i in feature_indices]
            for product, all_edges in binned.edges.items()
        }
        rates = {product: self.positive_shares[product] for product in products}

        def apply_class_weights(block: Block) -> Block:
            return block._replace(
                weights=1
                / np.where(block.targets, rates[block.group], 1 - rates[block.group])
            )

        return grow(blocks, apply_class_weights, edges, growth)


def _pack_client_block(rows: pa.Table) -> pa.Table:
    flags = (rows[name].to_numpy().astype(np.uint8) for name in ("label", "is_test"))
    client_block = _ClientBlock(
        rows["group"][0].as_py(),
        rows["block"][0].as_py(),
        np.column_stack([bin_matrix(rows), *flags]),
    )
    return pa.Table.from_batches([as_row(packed=client_block)])


def _iter_training_blocks(
    places: list[int], growth: Growth, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (client_block,) in row_values(batches):
        if block := client_block.merged(places, is_test=False):
            yield as_row(packed=growth.with_draws(block))


def _predict_score_counts(
    places: list[int],
    forests: Mapping[int, list[Tree]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (client_block,) in row_values(batches):
        for is_test in (False, True):
            if block := client_block.merged(places, is_test):
                trees, n_rows = forests[block.group], len(block.copies)
                scores = (
                    sum(predictions(tree, block.bundles) for tree in trees) / len(trees)
                ).clip(0, 1)
                key_columns = {
                    "product_id": np.full(n_rows, block.group),
                    "is_test": np.full(n_rows, is_test),
                }
                value_columns = {
                    "label": np.int32(block.targets),
                    "score": scores,
                    "n_clients": block.copies,
                }
                yield pa.record_batch(key_columns | value_columns)


def _feature_importances(trees: Sequence[Tree], n_features: int) -> np.ndarray:
    """Compute normalized feature importances. As in MLlib, all trees with at least one split are weighted equally."""
    importances = np.zeros(n_features)
    for tree in trees:
        if splits := [node for node in tree.values() if not node.is_leaf]:
            features, weighted_gains = zip(
                *((node.feature, node.gain * node.weight) for node in splits),
                strict=True,
            )
            gains = np.bincount(features, weighted_gains, n_features)
            importances += gains / gains.sum()
    return importances / (importances.sum() or 1)


class _FlattenedForests(NamedTuple):
    """Tree nodes flattened into arrays. ``products`` is sorted ascending, and ``roots`` has one row per product.

    ``children`` has two entries per node. Both entries of a leaf point to the leaf itself.
    """

    products: np.ndarray
    roots: np.ndarray
    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, forests: Mapping[int, list[Tree]]) -> Self:
        products = sorted(forests)
        roots = []
        nodes = []
        depth = 0
        for tree in (tree for product in products for tree in forests[product]):
            index_by_id = {
                node_id: index for index, node_id in enumerate(tree, len(nodes))
            }
            roots.append(index_by_id[1])
            depth = max(depth, max(tree).bit_length() - 1)
            for node_id, node in tree.items():
                children = [
                    index_by_id.get(child, index_by_id[node_id])
                    for child in (2 * node_id, 2 * node_id + 1)
                ]
                nodes.append(
                    (max(0, node.feature), node.threshold, node.value, children)
                )
        return cls(
            np.array(products),
            np.reshape(roots, (len(products), -1)),
            depth,
            *map(np.ravel, zip(*nodes)),
        )

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch["features"].flatten().to_numpy()
            totals = np.zeros(len(batch))
            row_offsets = np.arange(0, len(inputs), len(inputs) // len(batch))
            for nodes in self.roots[
                np.searchsorted(self.products, batch["product_id"].to_numpy())
            ].T:
                for _ in range(self.depth):
                    goes_right = inputs.take(
                        row_offsets + self.features.take(nodes)
                    ) > self.thresholds.take(nodes)
                    nodes = self.children.take(2 * nodes + goes_right)
                totals += self.values.take(nodes)
            scores = (totals / self.roots.shape[1]).clip(0, 1)
            yield batch.drop_columns("features").append_column(
                "score", pa.array(scores)
            )


@dataclass(frozen=True)
class ProductForests:
    """Fitted trees by product, with their ordered feature names and the target encoder for categorical features."""

    trees: Mapping[int, list[Tree]]
    features: list[str]
    encoder: TargetEncoder

    @classmethod
    def fit(
        cls,
        examples: ProductExamples,
        features: Sequence[str],
        settings: ForestSettings,
    ) -> Self:
        """Fit on the training split, giving both classes of each product the same total weight."""
        n_features, trees = len(features), {}
        max_features = ceil(sqrt(n_features)) if settings.trees > 1 else n_features
        growth = Growth(
            settings.trees,
            settings.depth,
            settings.min_leaf_rows,
            1,
            n_features,
            max_features,
            settings.seed,
        )
        for products in batched(examples.positive_shares, _FORESTS_PER_PLAN):
            trees |= examples.grow_forests(products, features, growth)
        return cls(trees, list(features), examples.encoder)

    @cached_property
    def forests(self) -> dict[int, RandomForestRegressionModel]:
        """Each product's trees as an MLlib model that predicts the probability."""
        spark = self.encoder.effects.table.sparkSession

        def to_mllib_model(trees: list[Tree]) -> RandomForestRegressionModel:
            weighted_trees = [(tree, 1.0) for tree in trees]
            return as_model(
                spark, RandomForestRegressionModel, weighted_trees, len(self.features)
            )

        return dict(
            zip(
                self.trees,
                parallel_map(spark, to_mllib_model, self.trees.values()),
                strict=True,
            )
        )

    @property
    def products(self) -> list[int]:
        """The products that have a forest."""
        return list(self.trees)

    def score(self, rows: DataFrame) -> DataFrame:
        """Return ``client_id``, ``product_id`` and the probability ``score`` for rows whose product has a forest."""
        encoded = self.encoder.encode(rows).select(
            "client_id", "product_id", *self.features
        )
        return self.score_encoded(
            materialize(encoded) if len(self.trees) > _FORESTS_PER_PLAN else encoded
        )

    def score_encoded(self, encoded: DataFrame, *keep: str) -> DataFrame:
        """Like :meth:`score`, but for encoded :class:`ProductExamples` rows. Passes the ``keep`` columns through."""
        columns = ("client_id", "product_id", *keep)
        feature_array = build_feature_array(
            encoded, self.features, if_null=MISSING_VALUE_SENTINEL
        ).alias("features")
        empty_df = encoded.limit(0).selectExpr(*columns, "DOUBLE(NULL) AS score")

        def score_products(products: Sequence[int]) -> DataFrame:
            forests = _FlattenedForests.of(
                {product: self.trees[product] for product in products}
            )
            rows = encoded.filter(F.col("product_id").isin(*products)).select(
                *columns, feature_array
            )
            return materialize(rows.mapInArrow(forests.score, empty_df.schema))

        distribute_package()
        return union_all(
            [empty_df, *map(score_products, batched(self.trees, _FORESTS_PER_PLAN))]
        )

    def score_counts(self, examples: ProductExamples) -> DataFrame:
        """Score all examples from :meth:`ProductExamples.binned_once`, for metrics that do not need client IDs.

        Each row represents ``n_clients`` clients with the same ``product_id``, ``is_test``, ``label`` and ``score``.
        """

        def count_scores(products: tuple[int, ...]) -> DataFrame:
            binned = examples.binned[products]
            forests = {product: self.trees[product] for product in products}
            feature_indices = list(map(binned.features.index, self.features))
            return binned.clients.mapInArrow(
                partial(_predict_score_counts, feature_indices, forests),
                _SCORE_COUNTS_SCHEMA,
            )

        empty_df = local_table(examples.rows.sparkSession, [], _SCORE_COUNTS_SCHEMA)
        return union_all(
            [
                empty_df,
                *map(
                    count_scores, batched(examples.positive_shares, _FORESTS_PER_PLAN)
                ),
            ]
        )

    def importances(self) -> list[tuple[int, int, str, float]]:
        """Return ``(product, rank, feature, importance)`` tuples, ranked from 1 within each product.

        Importance is the feature's share of the forest's impurity reduction.
        """
        ranked = []
        for product, trees in self.trees.items():
            pairs = zip(
                self.features,
                _feature_importances(trees, len(self.features)).tolist(),
                strict=True,
            )
            ranked += [
                (product, rank, *pair)
                for rank, pair in enumerate(sorted(pairs, key=lambda pair: -pair[1]), 1)
            ]
        return ranked

    def save(self, store: Store, name: str) -> None:
        """Save the forests, the target encoder's category effects and the feature list."""
        with store.new_version(name) as folder:
            model_store = Store(store.spark, folder)
            model_store.write_table("effects", self.encoder.effects.table)
            for product, trees in self.trees.items():
                model_store.write_document(
                    f"forests/{product}", [list(tree.items()) for tree in trees]
                )
            metadata = {
                "products": self.products,
                "features": self.features,
                "categories": self.encoder.columns,
            }
            model_store.write_document("description", metadata)

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        """Load the forests written by :meth:`save`."""
        model_store = Store(store.spark, store.current(name))
        metadata = model_store.read_document("description")

        def load_trees(product: int) -> list[Tree]:
            serialized_trees = model_store.read_document(f"forests/{product}")
            return [
                {node_id: Node(*node) for node_id, node in nodes}
                for nodes in serialized_trees
            ]

        encoder = TargetEncoder(
            metadata["categories"],
            ["product_id"],
            LookupTable(model_store.read_table("effects")),
        )
        return cls(
            {product: load_trees(product) for product in metadata["products"]},
            metadata["features"],
            encoder,
        )
