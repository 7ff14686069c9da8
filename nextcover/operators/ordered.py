"""Window functions for groups of any size.

Spark evaluates a window partition in one task and adaptive execution cannot split it. :func:`over_ordered` gives
ordinary groups a plain window. Hot groups are cut into ranges of their order; every range is evaluated on its own
and then corrected with a one-row summary of each of the other ranges.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nextcover.operators.skew import hot_keys, join_lookup, with_salt_counts
from nextcover.runtime import materialize

# A range holds at most so many times the rows from which a key counts as hot.
_PARTS_PER_RANGE = 20


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """The frame of all rows before the current one."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """The frame of the whole group."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """The first ``n`` rows of each group, numbered from 1 as ``place``.

    Spark applies a limit of up to 1000 in every task before the shuffle, so a huge group costs no more than ``n``
    rows per task.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", place).filter(f"place <= {n:d}")


class WindowMeasure(ABC):
    """A window function that can be evaluated range by range."""

    def __init__(self, value: Column | str):
        self.value = F.col(value) if isinstance(value, str) else value

    @abstractmethod
    def local(self, rows: WindowSpec) -> Column:
        """The result if the range were the whole group."""

    @abstractmethod
    def summary(self) -> Column:
        """An aggregate of one range: all that the other ranges need to know about it."""

    @abstractmethod
    def carry(self, summary: str, ranges: WindowSpec) -> Column:
        """What one range inherits from the summaries of the others."""

    def merge(self, local: Column, carry: Column) -> Column:
        """The true result, from the local one and the range's inheritance."""
        return carry


class SumBefore(WindowMeasure):
    """Sum of the value over the earlier rows; 0 if they have none."""

    def local(self, rows):
        return F.coalesce(F.sum(self.value).over(preceding_rows_frame(rows)), F.lit(0))

    def summary(self):
        return F.sum(self.value)

    def carry(self, summary, ranges):
        return F.coalesce(F.sum(summary).over(preceding_rows_frame(ranges)), F.lit(0))

    def merge(self, local, carry):
        return local + carry


class CountBefore(SumBefore):
    """Number of earlier rows, or of those that meet a condition."""

    def __init__(self, condition: Column | None = None):
        super().__init__(F.lit(1) if condition is None else condition.cast("int"))


class MaxBefore(WindowMeasure):
    """Largest value of the earlier rows; null if they have none."""

    def local(self, rows):
        return F.max(self.value).over(preceding_rows_frame(rows))

    def summary(self):
        return F.max(self.value)

    def carry(self, summary, ranges):
        return F.max(summary).over(preceding_rows_frame(ranges))

    def merge(self, local, carry):
        return F.greatest(local, carry)


class GroupSum(WindowMeasure):
    """Sum of the value over the whole group."""

    def local(self, rows):
        return F.sum(self.value).over(full_partition_frame(rows))

    def summary(self):
        return F.sum(self.value)

    def carry(self, summary, ranges):
        return F.sum(summary).over(full_partition_frame(ranges))


class GroupSize(GroupSum):
    """Number of rows in the whole group."""

    def __init__(self):
        super().__init__(F.lit(1))


class FirstValue(WindowMeasure):
    """The value on the group's first row."""

    def local(self, rows):
        return F.first(self.value).over(full_partition_frame(rows))

    def summary(self):
        return F.min_by(self.value, "_from_start")

    def carry(self, summary, ranges):
        return F.first(summary).over(full_partition_frame(ranges))


class CollectSetBefore(WindowMeasure):
    """Ascending distinct values of the earlier rows. Meant for codes with few values, such as products."""

    def local(self, rows):
        return F.sort_array(F.collect_set(self.value).over(preceding_rows_frame(rows)))

    def summary(self):
        return F.sort_array(F.collect_set(self.value))

    def carry(self, summary, ranges):
        return F.array_distinct(
            F.flatten(F.collect_set(summary).over(preceding_rows_frame(ranges)))
        )

    def merge(self, local, carry):
        return F.sort_array(F.array_union(local, carry))


class _OffsetMeasure(WindowMeasure):
    """The value some rows away. A range hands on the ``steps`` values at the edge that faces its neighbour."""

    direction: int
    giving_edge: str
    taking_edge: str

    def __init__(self, value: Column | str, steps: int = 1):
        super().__init__(value)
        self.steps = steps

    def local(self, rows):
        return F.lead(self.value, self.direction * self.steps).over(rows)

    def summary(self):
        at_edge = F.when(
            F.col(self.giving_edge) <= self.steps,
            F.struct(self.giving_edge, self.value.alias("value")),
        )
        return F.sort_array(F.collect_list(at_edge))["value"]

    def carry(self, summary, ranges):
        nearest = [
            F.lead(summary, self.direction * step).over(ranges)
            for step in range(1, self.steps + 1)
        ]
        return F.flatten(F.array_compact(F.array(*nearest)))

    def merge(self, local, carry):
        beyond_edge = self.steps - F.col(self.taking_edge)
        return F.when(beyond_edge < 0, local).otherwise(
            F.get(carry, beyond_edge.cast("int"))
        )


class Lag(_OffsetMeasure):
    """The value ``steps`` rows earlier, or null."""

    direction, giving_edge, taking_edge = -1, "_from_end", "_from_start"


class Lead(_OffsetMeasure):
    """The value ``steps`` rows later, or null."""

    direction, giving_edge, taking_edge = 1, "_from_start", "_from_end"


def over_ordered(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one new column per measure, evaluated within the groups ``by`` in the given order.

    ``order`` must be unique within a group. With no ``by`` columns the whole table is one group.
    """
    if not by:
        return over_ordered(
            materialize(rows.withColumn("_all", F.lit(0))), ["_all"], order, **measures
        ).drop("_all")
    hot = hot_keys(rows, by)
    if hot is None:
        return _evaluate_by_group(rows, by, order, measures)
    marked = with_salt_counts(rows, by, hot)
    ordinary = _evaluate_by_group(
        marked.filter("_parts IS NULL").drop("_parts"), by, order, measures
    )
    needed = hot.selectExpr(f"ceil(sum(_parts) / {_PARTS_PER_RANGE})").first()[0]
    n_ranges = max(
        needed, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    spread = _evaluate_by_range(
        marked.filter("_parts IS NOT NULL").drop("_parts"),
        by,
        order,
        measures,
        n_ranges,
    )
    return ordinary.unionByName(spread)


def _evaluate_by_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    return rows.withColumns(
        {name: measure.local(window) for name, measure in measures.items()}
    )


def _evaluate_by_range(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, WindowMeasure],
    n_ranges: int,
) -> DataFrame:
    within = Window.partitionBy(*by, "_range").orderBy(*order)
    place = F.row_number().over(within)
    # Range bounds come from a sample. Writing the rows fixes them, so that the rows and their summaries agree.
    local = materialize(
        rows.repartitionByRange(n_ranges, *by, *order)
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(n_ranges, "_range")
        .withColumns(
            {name: measure.local(within) for name, measure in measures.items()}
            | {
                "_from_start": place,
                "_from_end": F.count("*").over(full_partition_frame(within))
                - place
                + 1,
            }
        )
    ).withColumn("_group", F.struct(*by))

    across = Window.partitionBy("_group").orderBy("_range")
    carries = (
        local.groupBy("_group", "_range")
        .agg(*[measure.summary().alias(name) for name, measure in measures.items()])
        .withColumns(
            {
                f"_carry_{name}": measure.carry(name, across)
                for name, measure in measures.items()
            }
        )
        .drop(*measures)
    )
    merged = [
        measure.merge(F.col(name), F.col(f"_carry_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    return join_lookup(local, carries, ["_group", "_range"], "inner").select(
        *rows.columns, *merged
    )
