"""Arrow UDF helpers for running this package's NumPy and Arrow code on Spark executors."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from nextcover.runtime import distribute_package

BATCH_BYTES = 6 << 20
"""Maximum input size that a task processes at once, unless a single row is larger."""


def iter_bounded_slices(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Split a batch's columns into consecutive slices of at most ``BATCH_BYTES``, or of a single oversized row."""
    midpoint = len(columns[0]) // 2
    if midpoint and sum(column.nbytes for column in columns) > BATCH_BYTES:
        yield from iter_bounded_slices(*(column[:midpoint] for column in columns))
        yield from iter_bounded_slices(*(column[midpoint:] for column in columns))
    else:
        yield columns


def make_batch_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF.

    The UDF is marked non-deterministic only to stop the optimizer from copying it into a filter and running it twice.
    """

    def apply_to_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_bounded_slices(
                *(batch if isinstance(batch, tuple) else [batch])
            ):
                yield func(*columns)

    distribute_package()
    return F.arrow_udf(apply_to_batches, return_type).asNondeterministic()


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Wrap a row-at-a-time function as a UDF that still transfers data in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return make_batch_udf(apply_to_rows, return_type)
