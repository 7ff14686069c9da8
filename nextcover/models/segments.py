"""Client segmentation using k-means on portfolio principal components, demographics and activity."""

import statistics
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.models.cluster_quality import cluster_qualities
from nextcover.models.components import N_COMPONENTS, PortfolioPCA
from nextcover.operators.encoding import OutlierCapper, Scaler
from nextcover.operators.products import popularity
from nextcover.operators.profiles import count_distinct_products, years_active
from nextcover.operators.skew import resize_partitions, salted_join, disable_broadcast
from nextcover.runtime import checkpoint, parallel_map, materialize
from nextcover.settings import SEED
from nextcover.sources.store import Store

N_SEGMENTS = 7
N_KMEANS_RUNS = 10
NO_SEGMENT = -1
CANDIDATE_SEGMENT_COUNTS = range(4, 35)
MAX_BEST_K_SPREAD = 10
CONVERGENCE_TOLERANCE = 1e-3
"""K-means has converged when no centroid moves further than this, in standard deviations."""

COMPONENT_FEATURES = tuple(
    f"component_{number}" for number in range(1, N_COMPONENTS + 1)
)
DEMOGRAPHIC_FEATURES = (
    "age",
    "marital_status",
    "gender",
    "is_foreign",
    "canton",
    "owner_type",
)
ACTIVITY_FEATURES = (
    "n_purchases",
    "n_products",
    "mean_premium",
    "mean_cover",
    "n_claims",
    "any_debt",
    "years_active",
)
CAPPED_FEATURES = ("mean_premium", "mean_cover")
FEATURES = (*COMPONENT_FEATURES, *DEMOGRAPHIC_FEATURES, *ACTIVITY_FEATURES)
PURCHASE_DETAIL_COLUMNS = ("total_premium", "sum_insured", "has_claim", "has_debt")

_EUCLIDEAN_DISTANCE_SQL = "sqrt(aggregate(zip_with(features, centre, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap))"


def activity_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``ACTIVITY_FEATURES`` from a client's purchases."""
    return [
        F.expr("count(*) AS n_purchases"),
        count_distinct_products().alias("n_products"),
        F.expr("avg(total_premium) AS mean_premium"),
        F.expr("avg(sum_insured) AS mean_cover"),
        F.expr("count_if(has_claim) AS n_claims"),
        F.expr("INT(bool_or(has_debt)) AS any_debt"),
        years_active().alias("years_active"),
    ]


def cap_and_fill_nulls(
    df: DataFrame, capper: OutlierCapper, columns: Sequence[str]
) -> DataFrame:
    """Cap outliers, then cast ``columns`` to double and fill nulls with 0."""
    return capper.apply(df).withColumns(
        {name: F.expr(f"coalesce(DOUBLE({name}), 0)") for name in columns}
    )


def _aggregate_client_features(
    purchases: DataFrame, clients: DataFrame, pca: PortfolioPCA, by: Sequence[str]
) -> DataFrame:
    projections = pca.projections()
    projections += [F.lit(0.0)] * (N_COMPONENTS - len(projections))
    return (
        pca.with_loadings(purchases)
        .groupBy(*by, "client_id")
        .agg(
            *[
                projection.alias(name)
                for name, projection in zip(
                    COMPONENT_FEATURES, projections, strict=True
                )
            ],
            *activity_aggregates(),
        )
        .join(
            disable_broadcast(clients.select("client_id", *DEMOGRAPHIC_FEATURES)),
            "client_id",
            "left",
        )
    )


@dataclass(frozen=True)
class ClientVectorizer:
    """The fitted PCA, outlier capper and scaler that transform a client into a vector of ``FEATURES``."""

    components: PortfolioPCA
    caps: OutlierCapper
    scaler: Scaler

    @classmethod
    def fit(cls, purchases: DataFrame, clients: DataFrame) -> tuple[Self, DataFrame]:
        """Fit on training purchases, and return the vectorizer and the buyers' vectors as :meth:`locate` builds them."""
        pca = PortfolioPCA.fit(purchases)
        features_df = materialize(
            _aggregate_client_features(purchases, clients, pca, ())
        )
        capper = OutlierCapper.fit(features_df, CAPPED_FEATURES)
        vectorizer = cls(
            pca,
            capper,
            Scaler.fit(cap_and_fill_nulls(features_df, capper, FEATURES), FEATURES),
        )
        return vectorizer, vectorizer._with_features(features_df)

    def locate(
        self, purchases: DataFrame, clients: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per buyer and ``by`` group, with the capped ``FEATURES`` and their z-scores as ``features``."""
        return self._with_features(
            _aggregate_client_features(purchases, clients, self.components, by)
        )

    def _with_features(self, features_df: DataFrame) -> DataFrame:
        z_scores = F.array(*map(self.scaler.z_score, FEATURES))
        return cap_and_fill_nulls(features_df, self.caps, FEATURES).withColumn(
            "features", z_scores
        )


def _centroids_to_sql(centroids: Sequence[Sequence[float]]) -> str:
    rows = (
        ", ".join(f"{float(value)!r}D" for value in centroid) for centroid in centroids
    )
    return f"CAST(array({', '.join(f'array({row})' for row in rows)}) AS ARRAY<ARRAY<DOUBLE>>)"


def with_nearest_centroid(
    vectors_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the ``distances`` from ``features`` to each centroid, and the nearest centroid's index as ``segment``."""
    distances_sql = f"transform({_centroids_to_sql(centroids)}, centre -> {_EUCLIDEAN_DISTANCE_SQL})"
    nearest_sql = f"coalesce(INT(array_position(distances, array_min(distances))) - 1, {NO_SEGMENT})"
    return vectors_df.withColumn("distances", F.expr(distances_sql)).withColumn(
        "segment", F.expr(nearest_sql)
    )


def _prepare_training_vectors(vectors_df: DataFrame) -> DataFrame:
    """Checkpoint the vectors in a deterministic order, so that a given seed always picks the same initial centroids."""
    points = resize_partitions(
        vectors_df, ["client_id"], rows_per_task=50_000
    ).sortWithinPartitions("client_id")
    return checkpoint(
        points.select("features", array_to_vector("features").alias("vector"))
    )


def _count_distinct_up_to(points: DataFrame, limit: int) -> int:
    return points.select("features").distinct().limit(limit).count()


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    return KMeans(
        featuresCol="vector", k=k, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=300
    ).fit(points)


def fit_centroids(
    vectors_df: DataFrame,
    k: int = N_SEGMENTS,
    n_runs: int = N_KMEANS_RUNS,
    seed: int = SEED,
) -> list[list[float]]:
    """Return the centroids from the best of ``n_runs`` k-means runs.

    Fewer than ``k`` centroids are returned only if there are fewer than ``k`` distinct vectors.
    """
    points = _prepare_training_vectors(vectors_df)
    effective_k = _count_distinct_up_to(points, k)
    if effective_k < 2:
        return [row.features for row in points.take(effective_k)]

    def run_kmeans(run_index: int) -> tuple[int, float, list[list[float]]]:
        model = _fit_kmeans(points, effective_k, seed + run_index)
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
        centroids = [centroid.tolist() for centroid, size in clusters if size]
        return (
            effective_k - len(centroids),
            round(model.summary.trainingCost, 6),
            sorted(centroids),
        )

    return min(parallel_map(points.sparkSession, run_kmeans, range(n_runs)))[-1]


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation model that assigns any client to a segment without updating the centroids."""

    space: ClientVectorizer
    centres: list[list[float]]

    @classmethod
    def fit(cls, purchases: DataFrame, clients: DataFrame, k: int = N_SEGMENTS) -> Self:
        """Cluster the buyers in the training purchases."""
        vectorizer, vectors_df = ClientVectorizer.fit(purchases, clients)
        return cls(vectorizer, fit_centroids(vectors_df, k))

    def assign(
        self, purchases: DataFrame, clients: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the output of :meth:`ClientVectorizer.locate` with centroid ``distances`` and nearest ``segment``."""
        return with_nearest_centroid(
            self.space.locate(purchases, clients, by), self.centres
        )

    def save(self, store: Store, name: str) -> None:
        """Save the model as a JSON document."""
        store.write_document(name, asdict(self))

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        """Load a model written by :meth:`save`."""
        document = store.read_document(name)
        vectorizer_params = document["space"]
        vectorizer = ClientVectorizer(
            PortfolioPCA(**vectorizer_params["components"]),
            OutlierCapper(**vectorizer_params["caps"]),
            Scaler(**vectorizer_params["scaler"]),
        )
        return cls(vectorizer, document["centres"])


def compute_segment_shares(purchases: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each product's share of the purchases in each segment, as ``segment_share``."""
    segment_purchases = salted_join(
        purchases.select("client_id", "offer_id", "product_id"),
        assignments,
        ["client_id"],
    )
    return popularity(segment_purchases, ["segment"], "segment_share").drop("n")


class SweepResult(NamedTuple):
    """Quality metrics for a clustering into ``k`` segments."""

    k: int
    n_clients: int
    inertia: float
    silhouette: float
    davies_bouldin: float


def sweep_segment_counts(
    vectors_df: DataFrame,
    k_values: Sequence[int] = CANDIDATE_SEGMENT_COUNTS,
    seed: int = SEED,
) -> list[SweepResult]:
    """Run k-means on all vectors for each k below the distinct vector count. Silhouettes use squared distances."""
    points = _prepare_training_vectors(vectors_df)
    n_distinct = _count_distinct_up_to(points, max(k_values) + 1)
    valid_k_values = [k for k in k_values if k < n_distinct]
    centroid_sets = parallel_map(
        points.sparkSession,
        lambda k: np.array(_fit_kmeans(points, k, seed).clusterCenters()),
        valid_k_values,
    )
    return [
        SweepResult(k, *metrics)
        for k, metrics in zip(
            valid_k_values, cluster_qualities(points, centroid_sets), strict=True
        )
    ]


def choose_segment_count(sweep: Sequence[SweepResult]) -> int:
    """Return the median of the best ``k`` by silhouette, Davies-Bouldin index and the elbow method.

    Falls back to the elbow if the three differ by more than ``MAX_BEST_K_SPREAD``. The elbow is the ``k`` with the
    largest backward second difference of inertia. ``sweep`` must be sorted by ascending ``k``.
    """
    second_differences = {
        third.k: first.inertia - 2 * second.inertia + third.inertia
        for first, second, third in zip(sweep, sweep[1:], sweep[2:], strict=False)
    }
    elbow = max(second_differences, key=second_differences.get, default=sweep[0].k)
    best_k_values = [
        max(sweep, key=lambda result: result.silhouette).k,
        min(sweep, key=lambda result: result.davies_bouldin).k,
        elbow,
    ]
    return (
        statistics.median(best_k_values)
        if max(best_k_values) - min(best_k_values) <= MAX_BEST_K_SPREAD
        else elbow
    )
