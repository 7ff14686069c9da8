"""DataFrame helpers for building document keys, staging intermediate tables and joining results back to input rows."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.operators.skew import LookupTable, disable_broadcast
from nextcover.runtime import scratch_tables

Stage = Callable[[DataFrame], DataFrame]

MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def to_utf8_bytes(text_col: str) -> Column:
    """Encode text as UTF-8, treating null as empty. Python splits bytes into words on ASCII whitespace only."""
    return text_or_empty(text_col).cast("binary")


def document_key(id_col: str, text_col: str) -> Column:
    """Build an ``(id, digest)`` struct that sorts documents by id and distinguishes texts with the same id."""
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_ID))
    return F.struct(
        doc_id.alias("id"), F.xxhash64(text_or_empty(text_col)).alias("digest")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages a DataFrame in shared storage until the context exits.

    Each operator step ends in a staged table, which survives executor loss. The step's shuffle files are no longer
    needed at that point, so Spark is configured to clean them up immediately.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_tables() as stage:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name in place."""
    temp_col = f"_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct_col)
    fields = {
        name: F.col(temp_col)[name]
        for name in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


def enrich_with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
    hot_keys: bool = False,
) -> DataFrame:
    """Left join ``lookup_df`` on its first column and add the fields of ``build_result(match)`` as columns.

    ``lookup_df`` must have at most one row per key. ``match`` is a struct of its other columns, or null if no row
    matches ``join_key``. With ``hot_keys``, ``lookup_df`` must be materialized; it is broadcast if its measured size is
    small, and a salted join is used otherwise.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    keyed_df = df.select(join_key.alias("key"), F.struct("*").alias("row"))
    keyed_lookup = lookup_df.select(
        F.col(lookup_df.columns[0]).alias("key"),
        F.struct(*lookup_df.columns[1:]).alias(temp_col),
    )
    joined = (
        LookupTable(keyed_lookup).attach(keyed_df, ["key"])
        if hot_keys
        else keyed_df.join(disable_broadcast(keyed_lookup), "key", "left")
    )
    return with_struct_fields(
        joined.select("row.*", temp_col), build_result(F.col(temp_col))
    ).drop(temp_col)


def make_struct(**fields: Column) -> Column:
    """Build a struct column using the keyword names as field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))
