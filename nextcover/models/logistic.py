"""Class-balanced logistic regressions for many products, fitted on the same traits in shared passes.

Each example is stored once regardless of the number of products, and nothing is cached. In each pass, tasks compute
every product's partial loss and gradient, Spark sums them, and each product takes its own L-BFGS step (Nocedal, 1980).
Steps are preconditioned by each trait's curvature, so that rare and common traits converge at a similar rate.
"""

import pickle
import warnings
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nextcover.functions.portfolios import id_array
from nextcover.models.bins import as_row
from nextcover.operators.skew import collect_bounded, resize_partitions
from nextcover.runtime import checkpoint, materialize, distribute_package

CONVERGENCE_TOLERANCE = 1e-8
"""A product's model has converged once its next step would reduce the loss by less than this fraction."""

_LBFGS_HISTORY_SIZE = 10
_ROWS_PER_TASK = 50_000


class _SparseExamples(NamedTuple):
    """Deduplicated examples and their ``counts``, in a sparse row format.

    ``codes`` holds the examples' concatenated indices into ``traits``, and ``sizes`` the number of codes per example.
    ``positives`` holds the row indices of each product's positive examples.
    """

    traits: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    positives: list[np.ndarray]


def fit_coefficients(
    examples: DataFrame,
    products: Sequence[int],
    prior_variance: float,
    max_traits: int,
    max_passes: int,
) -> tuple[list[str], np.ndarray]:
    """Fit one logistic regression per product, predicting whether it is among an example's ``targets``.

    Returns the distinct ``traits`` and one row of coefficients per product. Each class of a product has a total weight
    equal to the size of its minority class.
    """
    distribute_package()
    targets = F.array_intersect("targets", id_array(products)).alias("targets")
    deduplicated = materialize(examples.groupBy("traits", targets).count())
    distinct_traits = deduplicated.select(F.explode("traits")).distinct()
    traits = sorted(
        trait
        for (trait,) in collect_bounded(
            distinct_traits, max_traits, "traits for each product"
        )
    )
    positive_counts = dict(
        deduplicated.withColumn("product", F.explode("targets"))
        .groupBy("product")
        .sum("count")
        .collect()
    )
    n_positive = np.array([positive_counts.get(product, 0) for product in products])
    class_counts = np.column_stack(
        [deduplicated.agg(F.sum("count")).first()[0] - n_positive, n_positive]
    )
    weights = class_counts.min(axis=1, keepdims=True) / np.maximum(class_counts, 1)
    partitioned = resize_partitions(
        deduplicated.filter("size(traits) > 0"), ["traits", "targets"], _ROWS_PER_TASK
    )
    blocks = checkpoint(
        partitioned.mapInArrow(
            partial(_encode_batches, pa.array(traits), list(products)), "block BINARY"
        )
    ).rdd

    def compute_loss_and_gradient(
        class_weights: np.ndarray, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shared = blocks.context.broadcast(coefficients)
        sums = blocks.mapPartitions(
            partial(_partial_gradient_and_loss, shared, class_weights)
        ).treeReduce(np.add)
        shared.destroy()
        l2_gradient = coefficients / prior_variance
        return (
            sums[:, -1:] + _rowwise_dot(coefficients, l2_gradient) / 2,
            sums[:, :-1] + l2_gradient,
        )

    # At zero coefficients, negating the positive class weight makes the gradient twice the Hessian diagonal.
    _, flipped_gradient = compute_loss_and_gradient(
        weights * [1, -1], np.zeros((len(products), len(traits)))
    )
    return traits, _minimize_lbfgs(
        partial(compute_loss_and_gradient, weights),
        flipped_gradient / 2 + 1 / prior_variance,
        max_passes,
    )


def _encode_batches(
    traits: pa.Array, products: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trait_ids, codes = np.unique(
            pc.index_in(batch["traits"].flatten(), traits).to_numpy(),
            return_inverse=True,
        )
        targets, row_indices = (
            batch["targets"].flatten().to_numpy(),
            batch["targets"].value_parent_indices().to_numpy(),
        )
        positives = [np.int32(row_indices[targets == product]) for product in products]
        sizes = batch["traits"].value_lengths().to_numpy()
        counts = batch["count"].to_numpy()
        yield as_row(
            block=_SparseExamples(
                trait_ids,
                codes.astype(np.min_scalar_type(len(trait_ids))),
                sizes,
                counts,
                positives,
            )
        )


def _partial_gradient_and_loss(
    shared: Broadcast, class_weights: np.ndarray, rows: Iterator[Row]
) -> Iterator[np.ndarray]:
    """Yield one partition's gradient with one row per product, and the loss appended as the last column."""
    coefficients = shared.value
    sums = np.zeros((len(coefficients), coefficients.shape[1] + 1))
    for block in (pickle.loads(row.block) for row in rows):
        codes = block.codes.astype(np.intp)
        row_indices = np.arange(len(block.sizes)).repeat(block.sizes)
        row_offsets = np.cumsum(block.sizes) - block.sizes
        for product_idx, positives in enumerate(block.positives):
            labels = np.zeros(len(row_offsets), np.intp)
            labels[positives] = 1
            signs = 1 - 2 * labels
            weights = block.counts * class_weights[product_idx].take(labels)
            neg_margins = signs * np.add.reduceat(
                coefficients[product_idx].take(block.traits).take(codes), row_offsets
            )
            losses = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
            logit_gradients = signs * weights * np.exp(neg_margins - losses)
            sums[product_idx, block.traits] += np.bincount(
                codes, logit_gradients.take(row_indices)
            )
            sums[product_idx, -1] += (weights * losses).sum()
    yield sums


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)[:, None]


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(denominator), where=denominator > 0
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    curvature: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    """Minimize a strictly convex loss independently for each row.

    A step that does not reduce the loss is rejected, but still added to the L-BFGS history.
    """
    solution = np.zeros_like(curvature)
    step_sizes = 1.0
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(solution)
    for _ in range(max_passes):
        direction = _lbfgs_direction(gradient, curvature, history)
        is_active = _rowwise_dot(direction, gradient) > CONVERGENCE_TOLERANCE * loss
        if not is_active.any():
            return solution
        step = -step_sizes * is_active * direction
        new_loss, new_gradient = objective(solution + step)
        history.append((step, new_gradient - gradient))
        is_accepted = new_loss < loss
        solution = solution + is_accepted * step
        step_sizes = np.where(is_accepted, 1.0, step_sizes / 2)
        loss = np.minimum(loss, new_loss)
        gradient = np.where(is_accepted, new_gradient, gradient)
    warnings.warn(
        f"the classifiers have not converged in {max_passes} passes", stacklevel=2
    )
    return solution


def _lbfgs_direction(
    gradient: np.ndarray,
    curvature: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history`` (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(
            _safe_divide(_rowwise_dot(step, direction), _rowwise_dot(step, grad_diff))
        )
        direction -= alphas[-1] * grad_diff
    direction /= curvature
    if history:
        step, grad_diff = history[-1]
        direction *= _safe_divide(
            _rowwise_dot(step, grad_diff),
            _rowwise_dot(grad_diff, grad_diff / curvature),
        )
    for step, grad_diff in history:
        direction += (
            alphas.pop()
            - _safe_divide(
                _rowwise_dot(grad_diff, direction), _rowwise_dot(step, grad_diff)
            )
        ) * step
    return direction
