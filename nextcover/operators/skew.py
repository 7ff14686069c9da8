"""Joins that stay balanced when one key holds much of the data, and guarded broadcasts.

One fleet company can own a third of all purchases and one motor product most portfolios. Two session settings
decide how such keys are treated. They change plans, never results:

``spark.nextcover.hotKeyRows``
    A key with more rows than this is spread over several tasks.
``spark.nextcover.broadcastRows``
    A lookup table is broadcast only if it was measured and has at most this many rows and nested entries.
"""

from collections.abc import Sequence
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from nextcover.runtime import checkpoint

HOT_KEY_ROWS_CONF = "spark.nextcover.hotKeyRows"
BROADCAST_ROWS_CONF = "spark.nextcover.broadcastRows"
_CONF_DEFAULTS = {HOT_KEY_ROWS_CONF: 50_000, BROADCAST_ROWS_CONF: 200_000}

# Only the heaviest keys are spread. Any other key has less than one part in this many of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 10_000
BYTES_PER_ENTRY = 64


def _get_int_conf(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_CONF_DEFAULTS[name])))


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Mark a join side that grows with the data, so that it is shuffled and never broadcast.

    Spark estimates a few columns of a wide, sparse table at a small fraction of their true size.
    """
    return rows.hint("merge")


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """The keys that are too large for one task, or None if there is none.

    The result has at most ``MAX_HOT_KEYS`` rows of ``_key`` (a struct) and ``_parts`` (the tasks the key needs).
    """
    limit = _get_int_conf(rows, HOT_KEY_ROWS_CONF)
    heaviest = (
        rows.groupBy(*keys)
        .agg(F.expr("count(*) AS _rows"))
        .filter(f"_rows > {limit}")
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .select(
            F.struct(*keys).alias("_key"), F.expr(f"ceil(_rows / {limit}) AS _parts")
        )
    )
    found = heaviest.toArrow()
    return (
        rows.sparkSession.createDataFrame(found, heaviest.schema)
        if found.num_rows
        else None
    )


def with_salt_counts(rows: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """Add ``_parts`` from :func:`hot_keys` to each row; it is null for ordinary keys."""
    return rows.join(F.broadcast(hot), F.struct(*keys) == F.col("_key"), "left").drop(
        "_key"
    )


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` to a ``table`` that has few rows per key.

    The rows of a hot key are dealt over several tasks by their content, which a retried task repeats exactly, and
    only that key's part of ``table`` is copied to each of them.
    """
    hot = hot_keys(rows, on)
    if hot is None:
        return rows.join(disable_broadcast(table), list(on), how)
    parts = F.least(F.coalesce("_parts", F.lit(1)), F.lit(MAX_SALTS))
    content = [name for name, kind in rows.dtypes if "map<" not in kind]
    dealt = with_salt_counts(rows, on, hot).withColumn(
        "_salt", F.pmod(F.xxhash64(*content), parts)
    )
    copied = with_salt_counts(table, on, hot).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), parts - 1))
    )
    return (
        dealt.drop("_parts")
        .join(disable_broadcast(copied.drop("_parts")), [*on, "_salt"], how)
        .drop("_salt")
    )


def _entry_count(value: Column, kind: DataType) -> Column:
    """How many entries a value holds, with every ``BYTES_PER_ENTRY`` bytes of text or binary data counted as one."""
    match kind:
        case StringType() | BinaryType():
            extent = F.floor(F.octet_length(value) / BYTES_PER_ENTRY)
        case StructType():
            extent = sum(
                (_entry_count(value[field.name], field.dataType) for field in kind),
                F.lit(0),
            )
        case ArrayType():
            start = F.cardinality(value).cast("long")
            extent = F.aggregate(
                value,
                start,
                lambda total, entry: total + _entry_count(entry, kind.elementType),
            )
        case MapType():
            keys = ArrayType(kind.keyType)
            values = ArrayType(kind.valueType)
            extent = F.greatest(
                _entry_count(F.map_keys(value), keys),
                _entry_count(F.map_values(value), values),
            )
        case _:
            return F.lit(0)
    return F.coalesce(extent, F.lit(0))


class LookupTable:
    """A narrow, stored table that is measured once and then joined as often as needed.

    Its ``size`` counts the ``n_rows`` and, beyond those, the entries of any arrays and maps and the length of any text.
    """

    def __init__(self, table: DataFrame):
        extents = [
            _entry_count(F.col(f"`{field.name}`"), field.dataType)
            for field in table.schema
        ]
        self.table = table
        self.n_rows, self.size = table.agg(
            F.count("*"), F.zeroifnull(F.sum(sum(extents, F.lit(1))))
        ).collect()[0]

    @classmethod
    def of(cls, plan: DataFrame) -> Self:
        """Compute and measure a table that is not stored yet."""
        return cls(checkpoint(plan))

    @property
    def is_small(self) -> bool:
        """Whether the table may be broadcast."""
        return self.size <= _get_int_conf(self.table, BROADCAST_ROWS_CONF)

    def small_part(self, *order: Column | str) -> Self:
        """The first rows in some order, as many as may be broadcast if they are of average size, less a tenth."""
        n_rows = (
            9
            * _get_int_conf(self.table, BROADCAST_ROWS_CONF)
            * self.n_rows
            // (10 * max(1, self.size))
        )
        return self.of(self.table.orderBy(*order).limit(n_rows))

    def attach(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "left",
        may_be_hot: bool = True,
    ) -> DataFrame:
        """Join the table to ``rows``: by broadcast if it is small, otherwise by a shuffle.

        That shuffle is salted after a search for hot keys, unless the caller knows that there can be none.
        """
        if self.size <= _get_int_conf(rows, BROADCAST_ROWS_CONF):
            return rows.join(F.broadcast(self.table), list(on), how)
        if may_be_hot:
            return salted_join(rows, self.table, on, how)
        return rows.join(disable_broadcast(self.table), list(on), how)


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    may_be_hot: bool = True,
) -> DataFrame:
    """Compute ``table`` and join it to ``rows`` in the way that its measured size allows."""
    return LookupTable.of(table).attach(rows, on, how, may_be_hot)


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """One aggregate over all of ``rows``, as a value that any other frame can use."""
    return rows.agg(aggregate).scalar()


def collect_bounded(rows: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a table that is small by nature, and fail rather than exhaust memory if it is not."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {what}")
    return collected


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """A stored table of numbers if it is small enough to be broadcast, and otherwise None."""
    limit = _get_int_conf(rows, BROADCAST_ROWS_CONF)
    collected = rows.limit(limit + 1).toArrow()
    return collected if len(collected) <= limit else None


def estimate_partitions(rows: DataFrame, rows_per_task: int) -> int:
    """How many tasks should share work that is large for the bytes of these stored rows.

    Every core gets a task if that leaves each at least ``rows_per_task`` rows. No task gets over fifty times that.
    """
    return estimate_partitions_from_count(
        rows.sparkSession, rows.count(), rows_per_task
    )


def estimate_partitions_from_count(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Like :func:`partitions_for`, where the number of rows is known."""
    worthwhile = n_rows // rows_per_task
    return max(
        min(worthwhile, spark.sparkContext.defaultParallelism), worthwhile // 50 + 1
    )


def resize_partitions(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Bring stored rows to their :func:`partitions_for`."""
    wanted = estimate_partitions(rows, rows_per_task)
    return rows.repartition(wanted, *keys) if wanted > 1 else rows.coalesce(1)
