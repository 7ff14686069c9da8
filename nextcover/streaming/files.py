"""File stream helpers: read a landing directory, backfill from a stored table, and process all available data."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from nextcover.runtime import releasing_scratch
from nextcover.sources.store import Store

BACKFILL_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, including in subdirectories."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(path)


def create_backfill_stream(
    store: Store, name: str, df: DataFrame, n_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches.

    The rows are written to a landing directory only once, without a shuffle, so a restarted stream sees the same files.
    """
    landing_table = f"landing/{name}"
    if store.latest(landing_table) is None:
        store.write_table(
            landing_table,
            df.withColumn("delivery", F.monotonically_increasing_id() % n_batches),
            ["delivery"],
        )
    landing_dir = store.current(landing_table)
    n_files = len(store.spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    return read_parquet_stream(
        store.spark, landing_dir, df.schema, max(1, math.ceil(n_files / n_batches))
    )


def create_batch_writer(
    df: DataFrame, store: Store, name: str, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer that calls ``batch_fn(batch, batch_id)``. A restart may replay the last batch.

    Intermediate tables are removed after each batch, so the stream can run indefinitely.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with releasing_scratch():
            batch_fn(batch, batch_id)

    return df.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", store.path(f"progress/{name}")
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
