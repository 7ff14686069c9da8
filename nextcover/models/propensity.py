"""Class-balanced propensity classifiers, one per product, trained in a single fit.

Each trait (a categorical ``name=value`` feature) is crossed with the product, so products share no coefficients. One
logistic regression over these feature crosses is therefore equivalent to a separate regression per product. Examples
with identical traits are first aggregated into weighted rows, so each iteration scans distinct profiles rather than
clients. Large datasets skip the feature cross: :mod:`nextcover.models.logistic` minimises the same loss using one row
per example.
"""

import json
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.models.logistic import fit_coefficients
from nextcover.operators.catalogue import collect_product_ids, explode_candidates
from nextcover.operators.metrics import compute_roc_auc
from nextcover.operators.skew import join_lookup, resize_partitions
from nextcover.runtime import checkpoint, local_table, materialize, new_scratch_path
from nextcover.sources.store import Store

# Variance of the Gaussian prior on each coefficient. Limits overfitting to rare traits, such as a small town.
PRIOR_VARIANCE = 0.25
MAX_COEFFICIENTS = 1 << 22
MAX_ITERATIONS = 500

SMALL_ROWS = 1_000_000
"""MLlib is used below this many (example, product) pairs. It caches a row per pair, which is too costly at scale."""


def get_trainable_products(examples: DataFrame, min_positives: int) -> list[int]:
    """Return the products that appear in the ``targets`` of at least ``min_positives`` examples, but not in all."""
    positive_counts = (
        examples.selectExpr("explode(targets) AS product_id")
        .groupBy("product_id")
        .count()
    )
    return collect_product_ids(
        positive_counts.filter(
            F.col("count").between(min_positives, examples.count() - 1)
        )
    )


def labelled(examples: DataFrame, products: Sequence[int]) -> DataFrame:
    """Return one row per example and product, with ``label`` 1 if the product is in the example's ``targets``."""
    candidates_df = explode_candidates(examples, products, "product_id")
    return candidates_df.withColumn(
        "label", F.expr("INT(array_contains(targets, product_id))")
    ).drop("targets")


def _crossed(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "_crossed", F.expr("transform(traits, trait -> concat(product_id, '|', trait))")
    )


def _load_mllib_model(kind: type[Model], model_data: DataFrame, **params: str) -> Model:
    """Build an MLlib model by writing its data and parameters in MLlib's persistence format and loading them back."""
    spark = model_data.sparkSession
    class_name = f"{kind.__module__}.{kind.__name__}".replace(
        "pyspark", "org.apache.spark"
    )
    metadata = {
        "class": class_name,
        "sparkVersion": spark.version,
        "timestamp": 0,
        "uid": kind.__name__,
    }
    model_dir = new_scratch_path(spark)
    metadata_json = json.dumps(metadata | {"paramMap": params, "defaultParamMap": {}})
    local_table(spark, [(metadata_json,)], "value STRING").coalesce(1).write.text(
        f"{model_dir}/metadata"
    )
    model_data.coalesce(1).write.parquet(f"{model_dir}/data")
    return kind.load(model_dir)


def _build_pipeline_model(
    spark: SparkSession, crossed: list[str], coefficients: np.ndarray
) -> PipelineModel:
    vocabulary = local_table(spark, [(crossed,)], "vocabulary ARRAY<STRING>")
    model_row = (
        2,
        len(crossed),
        DenseVector([0]),
        DenseMatrix(1, len(crossed), coefficients, isTransposed=True),
        False,
    )
    columns = [
        "numClasses",
        "numFeatures",
        "interceptVector",
        "coefficientMatrix",
        "isMultinomial",
    ]
    model_data = spark.createDataFrame([model_row], columns).withColumns(
        {name: F.col(name).cast("int") for name in columns[:2]}
    )
    encoder = _load_mllib_model(
        CountVectorizerModel, vocabulary, inputCol="_crossed", outputCol="features"
    )
    return PipelineModel(
        [encoder, _load_mllib_model(LogisticRegressionModel, model_data)]
    )


@dataclass(frozen=True)
class Propensity:
    """Per-product propensity classifiers. ``model`` is None when ``products`` is empty."""

    products: list[int]
    model: PipelineModel | None

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        products: Sequence[int],
        prior_variance: float = PRIOR_VARIANCE,
    ) -> Self:
        """Train the same classifiers as :meth:`fit`, choosing the solver by dataset size.

        ``examples`` is a materialized table of any size with ``traits`` and ``targets`` columns.
        """
        if not products or examples.count() * len(products) < SMALL_ROWS:
            return cls.fit(labelled(examples, products), products, prior_variance)
        max_traits = MAX_COEFFICIENTS // len(products)
        traits, coefficients = fit_coefficients(
            examples, products, prior_variance, max_traits, MAX_ITERATIONS
        )
        feature_crosses = [
            f"{product}|{trait}" for product in products for trait in traits
        ]
        return cls(
            list(products),
            _build_pipeline_model(
                examples.sparkSession, feature_crosses, coefficients.ravel()
            ),
        )

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        products: Sequence[int],
        prior_variance: float = PRIOR_VARIANCE,
    ) -> Self:
        """Fit on :func:`labelled` rows, weighting both classes of each product to the size of its minority class.

        Each (product, trait) pair gets a coefficient. Raises ``ValueError`` if there are more than ``MAX_COEFFICIENTS``.
        """
        if not products:
            return cls([], None)
        counts_df = materialize(rows.groupBy("product_id", "label", "traits").count())
        class_weights = (
            counts_df.groupBy("product_id", "label")
            .agg(F.expr("sum(count) AS n"))
            .selectExpr(
                "product_id",
                "label",
                "min(n) OVER (PARTITION BY product_id) / n AS class_weight",
            )
        )
        weighted_df = join_lookup(
            resize_partitions(counts_df, ["traits"], rows_per_task=50_000),
            class_weights,
            ["product_id", "label"],
        )
        examples = checkpoint(
            _crossed(weighted_df).selectExpr(
                "_crossed", "label", "count * class_weight AS weight"
            )
        )
        total_weight = examples.agg(F.sum("weight")).first()[0]
        vectorizer = CountVectorizer(
            inputCol="_crossed", outputCol="features", vocabSize=MAX_COEFFICIENTS + 1
        )
        encoder = vectorizer.fit(examples)
        encoded_df = encoder.transform(examples)
        if (
            encoded_df.schema["features"].metadata["ml_attr"]["num_attrs"]
            > MAX_COEFFICIENTS
        ):
            raise ValueError(
                f"expected at most {MAX_COEFFICIENTS} combinations of a product and a trait"
            )
        classifier = LogisticRegression(
            weightCol="weight",
            fitIntercept=False,
            standardization=False,
            regParam=1 / (prior_variance * total_weight),
            maxIter=MAX_ITERATIONS,
        ).fit(encoded_df)
        if classifier.summary.totalIterations >= MAX_ITERATIONS:
            warnings.warn(
                f"the classifiers have not converged in {MAX_ITERATIONS} iterations",
                stacklevel=2,
            )
        return cls(list(products), PipelineModel([encoder, classifier]))

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add the probability for each row's ``traits`` and ``product_id``, or null if the product has no classifier."""
        if self.model is None:
            return rows.withColumn(name, F.lit(None).cast("double"))
        probability = F.when(
            F.col("product_id").isin(self.products), vector_to_array("probability")[1]
        )
        return self.model.transform(_crossed(rows)).select(
            *rows.columns, probability.alias(name)
        )

    def held_out_auc(self, test_df: DataFrame) -> DataFrame:
        """Compute each product's ROC AUC on labelled holdout rows, as ``product_auc``."""
        return compute_roc_auc(
            self.score(test_df), "score", ["product_id"]
        ).withColumnRenamed("auc", "product_auc")

    def save(self, store: Store, name: str) -> None:
        """Save the classifiers, their trait encoder and the list of features."""
        with store.new_version(name) as version_dir:
            version_store = Store(store.spark, version_dir)
            vocabulary = self.model.stages[0].vocabulary if self.model else []
            features = sorted(
                {term.partition("|")[2].partition("=")[0] for term in vocabulary}
            )
            version_store.write_document(
                "description", {"products": self.products, "features": features}
            )
            if self.model:
                self.model.save(version_store.path("model"))

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        """Load the classifiers written by :meth:`save`."""
        version_store = Store(store.spark, store.current(name))
        products = version_store.read_document("description")["products"]
        return cls(
            products,
            PipelineModel.load(version_store.path("model")) if products else None,
        )
