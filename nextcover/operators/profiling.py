"""Exact and approximate column profiling, plus data quality checks for duplicate keys and join coverage."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import batched, chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from nextcover.operators.cleaning import union_all
from nextcover.operators.distributions import (
    IQR_MULTIPLIER,
    is_outlier,
    melt,
    outlier_bounds,
    compute_percentiles_from_counts,
)
from nextcover.operators.purchases import is_converted, find_role_ids
from nextcover.operators.skew import (
    LookupTable,
    join_lookup,
    salted_join,
    disable_broadcast,
)
from nextcover.runtime import local_table, materialize

# A column is ID-like if its distinct count exceeds ID_LIKE_PERCENT of the row count, and near-constant if its most
# frequent value exceeds NEAR_CONSTANT_PERCENT of the non-null values.
ID_LIKE_PERCENT = 95
NEAR_CONSTANT_PERCENT = 99

# Scan columns in batches to keep generated code small. With a columnar format, no data is read twice.
_COLUMNS_PER_SCAN = 12
# 2^14 HyperLogLog registers give about 1% error on distinct counts; percentile rank error is at most 1/10,000.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 10_000
_DIGEST_BYTES = 32


def get_column_kind(field: StructField) -> str:
    """Classify a column as ``number``, ``datetime`` or ``text`` based on its data type."""
    if isinstance(field.dataType, NumericType):
        return "number"
    return (
        "datetime"
        if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType)
        else "text"
    )


def _cast_to_string_sql(field: StructField) -> str:
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    return (
        f"STRING(`{field.name}` + 0)"
        if isinstance(field.dataType, DoubleType)
        else f"STRING(`{field.name}`)"
    )


def list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each column's ``column_no``, ``table_name``, ``column_name`` and ``kind`` (number, datetime or text)."""
    column_ids = count()
    rows = [
        (next(column_ids), name, field.name, get_column_kind(field))
        for name, df in tables.items()
        for field in df.schema
    ]
    spark = next(iter(tables.values())).sparkSession
    return local_table(
        spark, rows, "column_no INT, table_name STRING, column_name STRING, kind STRING"
    )


def _unpivot_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot to one row per non-null cell: ``column_no`` (see :func:`list_columns`) and the full value as ``text``."""
    column_ids = count()
    scans = []
    for df in tables.values():
        for fields in batched(df.schema, _COLUMNS_PER_SCAN):
            stack_args = ", ".join(
                f"{next(column_ids)}, {_cast_to_string_sql(field)}" for field in fields
            )
            scans.append(
                df.selectExpr(
                    f"stack({len(fields)}, {stack_args}) AS (column_no, text)"
                )
            )
    return union_all(scans).filter("text IS NOT NULL")


def value_counts(
    tables: Mapping[str, DataFrame],
    is_invalid: Callable[[str, StructField], Column] = lambda *_: F.lit(False),
) -> DataFrame:
    """Return the count ``n`` of each distinct non-null value per ``column_no``, plus the ``value`` itself if numeric.

    Values are counted in their native type, with one shuffle per data type across all tables. Long strings are
    shuffled as the SHA-256 of the full value, so ``is_invalid(table_name, field)`` is evaluated before the shuffle
    and returned as the ``is_wrong`` column.
    """
    column_ids = count()
    scans_by_type = defaultdict(list)
    for name, df in tables.items():
        cells_by_type = defaultdict(list)
        for field in df.schema:
            cells_by_type[field.dataType].append(
                (
                    F.lit(next(column_ids)),
                    F.col(f"`{field.name}`"),
                    is_invalid(name, field),
                )
            )
        for dtype, cells in cells_by_type.items():
            for batch in batched(cells, _COLUMNS_PER_SCAN):
                stacked = F.stack(F.lit(len(batch)), *chain.from_iterable(batch)).alias(
                    "column_no", "cell", "is_wrong"
                )
                scans_by_type[dtype].append(df.select(stacked))

    def count_values(dtype: DataType) -> DataFrame:
        string_key_sql = f"IF(octet_length(cell) < {_DIGEST_BYTES}, BINARY(cell), unhex(sha2(cell, 256)))"
        key = F.expr(string_key_sql if isinstance(dtype, StringType) else "cell").alias(
            "key"
        )
        counts = (
            union_all(scans_by_type[dtype])
            .filter("cell IS NOT NULL")
            .groupBy("column_no", key, "is_wrong")
            .count()
        )
        value_sql = "DOUBLE(key)" if isinstance(dtype, NumericType) else "DOUBLE(NULL)"
        return counts.selectExpr(
            "column_no", "count AS n", f"{value_sql} AS value", "is_wrong"
        )

    return union_all(map(count_values, scans_by_type))


def column_profile(
    tables: Mapping[str, DataFrame], counts: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute each column's fill rate, distinct count and ID-like/constant flags from its :func:`value_counts`.

    ``extra_aggs`` are additional aggregations over each column's counts.
    """
    table_rows = union_all(
        df.select(F.lit(name).alias("table_name")) for name, df in tables.items()
    )
    column_stats = counts.groupBy("column_no").agg(
        F.expr("sum(n) AS n_values"),
        F.expr("count(*) AS n_distinct"),
        F.expr("max(n) AS top_count"),
        *extra_aggs,
    )
    return (
        list_columns(tables)
        .join(
            table_rows.groupBy("table_name").agg(F.expr("count(*) AS n_rows")),
            "table_name",
            "left",
        )
        .join(column_stats, "column_no", "left")
        .fillna(0, ["n_rows", "n_values", "n_distinct", "top_count"])
        .selectExpr(
            "*",
            "n_rows - n_values AS n_null",
            "DOUBLE(bround(try_divide(CAST(100 * n_values AS DECIMAL(20, 0)), n_rows), 2)) AS fill_rate",
            f"100 * n_distinct > {ID_LIKE_PERCENT} * n_rows AS is_id_like",
            "n_distinct = 1 AS is_constant",
            f"n_distinct > 1 AND 100 * top_count > {NEAR_CONSTANT_PERCENT} * n_values AS is_near_constant",
        )
    )


def count_outliers(
    counts: DataFrame, by: Sequence[str], iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute exact quartiles, outlier bounds and ``n_outliers`` per group.

    ``counts`` should be materialized and hold each ``value`` with its count ``n``.
    """
    quartiles = compute_percentiles_from_counts(
        counts, by, {"q1": 25, "q3": 75}
    ).withColumns(outlier_bounds(iqr_multiplier))
    return (
        join_lookup(counts, quartiles, by, "inner")
        .groupBy(*quartiles.columns)
        .agg(
            F.sum("n").alias("n_values"),
            F.sum(F.col("n") * is_outlier(iqr_multiplier).cast("int")).alias(
                "n_outliers"
            ),
        )
    )


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Estimate distinct counts and percentiles per column, and count outliers exactly against the estimated quartiles.

    Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    tables = {"table": df}
    distinct_counts = (
        _unpivot_cells(tables)
        .groupBy("column_no")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(xxhash64(text), {_SKETCH_BITS})) AS n_distinct"
            ),
        )
    )
    numeric_cols = [
        field.name for field in df.schema if get_column_kind(field) == "number"
    ]
    numeric_values = union_all(
        [local_table(df.sparkSession, [], "column_name STRING, value DOUBLE")]
        + [
            melt(df, [], batch, "column_name").dropna()
            for batch in batched(numeric_cols, _COLUMNS_PER_SCAN // 2)
        ]
    )
    percentiles = materialize(
        numeric_values.groupBy("column_name")
        .agg(
            F.percentile_approx(
                "value", [0.25, 0.5, 0.75, 0.99], _PERCENTILE_ACCURACY
            ).alias("found")
        )
        .selectExpr(
            "column_name",
            "found[0] AS q1",
            "found[1] AS median",
            "found[2] AS q3",
            "found[3] AS p99",
        )
    )
    outlier_counts = (
        LookupTable(percentiles)
        .attach(numeric_values, ["column_name"], "inner")
        .groupBy(*percentiles.columns)
        .agg(F.count_if(is_outlier()).alias("n_outliers"))
    )
    return (
        list_columns(tables)
        .join(distinct_counts, "column_no", "left")
        .fillna(0, ["n_values", "n_distinct"])
        .selectExpr(
            "column_name", "n_values", "least(n_distinct, n_values) AS n_distinct"
        )
        .join(outlier_counts, "column_name", "left")
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and (for text) character counts per column, to reconcile a copy against its source."""

    def compute_batch_totals(name: str, fields: Sequence[StructField]) -> DataFrame:
        total_exprs = [
            f"struct('{field.name}' AS column_name, count(*) AS n_rows, count(*) - count(`{field.name}`) AS n_null, "
            + (
                f"coalesce(sum(length(`{field.name}`)), 0)"
                if get_column_kind(field) == "text"
                else "BIGINT(NULL)"
            )
            + " AS n_chars)"
            for field in fields
        ]
        totals_df = tables[name].selectExpr(
            f"array({', '.join(total_exprs)}) AS totals"
        )
        return totals_df.select(F.lit(name).alias("table_name"), F.inline("totals"))

    return union_all(
        compute_batch_totals(name, fields)
        for name, df in tables.items()
        for fields in batched(df.schema, 2 * _COLUMNS_PER_SCAN)
    )


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of redundant rows, duplicate keys and affected rows. Null keys compare equal."""
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS _copies"))
        .agg(
            F.expr("coalesce(sum(_copies), 0) AS n_rows"),
            F.expr("coalesce(sum(_copies - 1), 0) AS n_surplus"),
            F.expr("count_if(_copies > 1) AS n_repeated_keys"),
        )
        .selectExpr(
            "*",
            "n_surplus + n_repeated_keys AS n_rows_involved",
            "try_divide(n_surplus, n_rows) AS surplus_rate",
        )
    )


def compute_join_coverage(
    offers: DataFrame, parties: DataFrame, roles: DataFrame, clients: DataFrame
) -> DataFrame:
    """Count offers dropped or fanned out by the party, role and client joins, per product and conversion status."""
    party_counts = (
        parties.join(
            find_role_ids(roles).withColumn("is_holder", F.lit(True)), "role_id", "left"
        )
        .groupBy("offer_id", F.expr("IF(is_holder, client_id, NULL) AS client_id"))
        .agg(F.expr("count(*) AS n_parties"))
    )
    known_clients = clients.selectExpr("client_id", "true AS is_known")
    offer_stats = (
        salted_join(materialize(party_counts), known_clients, ["client_id"], "left")
        .groupBy("offer_id")
        .agg(
            F.expr("sum(n_parties) AS n_parties"),
            F.expr("count(client_id) AS n_holders"),
            F.expr("count(is_known) AS n_known"),
        )
    )
    return (
        offers.select("offer_id", "product_id", is_converted().alias("is_converted"))
        .join(disable_broadcast(offer_stats), "offer_id", "left")
        .groupBy("product_id", "is_converted")
        .agg(
            F.expr("count(*) AS n_offers"),
            F.expr("count_if(n_parties IS NULL) AS n_without_party"),
            F.expr("count_if(coalesce(n_holders, 0) = 0) AS n_without_holder"),
            F.expr("count_if(n_holders > 1) AS n_several_holders"),
            F.expr("count_if(n_known < n_holders) AS n_unknown_holder"),
            F.expr("sum(coalesce(n_parties, 1)) AS n_joined_rows"),
        )
    )
