"""Column expressions for portfolios, which are ascending arrays of distinct product ids."""

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_array(product_ids: Iterable[int]) -> Column:
    """Build an array literal of ids, preserving their order."""
    return F.expr(
        f"CAST(array({', '.join(f'{product:d}L' for product in product_ids)}) AS ARRAY<BIGINT>)"
    )


def collect_portfolio(product_col: Column | str = "product_id") -> Column:
    """Aggregate a group's products into a portfolio. Its size is bounded by the catalogue, however large the group."""
    return F.sort_array(F.collect_set(product_col))


def format_portfolio(portfolio: Column | str) -> Column:
    """Format the ids as a comma-separated string for reports and CSV files."""
    column = F.col(portfolio) if isinstance(portfolio, str) else portfolio
    return F.array_join(column.cast("array<string>"), ",")


def is_subset(subset: Column | str, superset: Column | str) -> Column:
    """Check whether ``superset`` contains every product in ``subset``."""
    return F.size(F.array_except(subset, superset)) == 0


def to_bitset(portfolio_col: str, product_ids: Sequence[int]) -> Column:
    """Encode a portfolio as a struct of its ``size`` and 64-bit words with one bit for each of ``product_ids``."""

    def encode_word(chunk: Sequence[int]) -> Column:
        ids = id_array(chunk)
        bits = F.transform(
            F.array_intersect(portfolio_col, ids),
            lambda product: F.array_position(ids, product) - 1,
        )
        zero = F.lit(0).cast("bigint")
        one = F.lit(1).cast("bigint")
        return F.aggregate(
            bits, zero, lambda acc, bit: acc + F.call_function("shiftleft", one, bit)
        )

    words = [
        encode_word(chunk).alias(f"word_{index}")
        for index, chunk in enumerate(batched(product_ids, 64))
    ]
    return F.struct(F.size(portfolio_col).alias("size"), *words)


def cosine_similarity(left: str, right: str, word_fields: Sequence[str]) -> Column:
    """Compute the cosine similarity of two non-empty :func:`to_bitset` portfolios, given their word field names."""
    intersection_size = sum(
        F.expr(f"bit_count({left}.{word} & {right}.{word})") for word in word_fields
    )
    return intersection_size / F.expr(f"sqrt({left}.size * {right}.size)")
