"""Utilities for Spark session setup, shared storage and concurrent job execution."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from threading import Lock
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_JOBS_CONF = "spark.nextcover.parallelJobs"
"""Config key for the maximum number of concurrent model fits or other independent steps. Defaults to 8."""

_scratch_scope: ContextVar[Callable[..., DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Folds and trials reuse the same few hundred plans, but the default codegen cache holds only 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so wide rows run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of each column expression takes longer than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For pre-partitioned, pre-sorted DataFrames. AQE would hide their partitioning and ordering from downstream plans.
_FIXED_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": SESSION_DEFAULTS[
        "spark.sql.codegen.hugeMethodLimit"
    ],
}

_PACKAGE_DIR = Path(__file__).parent


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("nextcover").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="nextcover-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def hadoop_path(path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    sc = SparkContext.getOrCreate()
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()), jvm_path


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory, for a run with no output directory."""
    return f"{get_shared_dir(spark)}/nextcover-{uuid.uuid4().hex}"


@cache
def _create_scratch_dir(parent: str, application: str) -> str:
    """Create a directory for this application's intermediate tables. It is deleted when the JVM exits."""
    scratch_dir = f"{parent}/scratch-{application}-{uuid.uuid4().hex}"
    fs, path = hadoop_path(scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{_create_scratch_dir(get_shared_dir(spark), spark.sparkContext.applicationId)}/{uuid.uuid4().hex}"


def _write_and_reload(
    rows: DataFrame, table_dir: str, folders_by: Sequence[str]
) -> DataFrame:
    rows.write.partitionBy(*folders_by).parquet(table_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_dir)


def materialize(rows: DataFrame, folders_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so they survive executor loss.

    Unlike caching, this truncates the lineage and lets downstream steps prune columns and row groups.
    The partition columns ``folders_by`` move to the end of the schema, and filters on them use partition pruning.
    """
    scoped_materialize = _scratch_scope.get()
    return (
        scoped_materialize(rows, folders_by)
        if scoped_materialize
        else _write_and_reload(rows, new_scratch_path(rows.sparkSession), folders_by)
    )


@contextmanager
def scratch_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` variant whose tables are deleted on exit. No result may read them afterwards."""
    table_dirs = []

    def scoped_materialize(
        rows: DataFrame, folders_by: Sequence[str] = ()
    ) -> DataFrame:
        table_dirs.append(table_dir := new_scratch_path(rows.sparkSession))
        return _write_and_reload(rows, table_dir, folders_by)

    try:
        yield scoped_materialize
    finally:
        for fs, path in map(hadoop_path, table_dirs):
            fs.delete(path, True)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the tables :func:`materialize` wrote inside the block. Use for work that persists its results."""
    with scratch_tables() as scoped_materialize:
        token = _scratch_scope.set(scoped_materialize)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but uncompressed and preserving partitions. Use for lookup tables and model inputs."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@cache
def _get_fixed_plan_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in (
        _FIXED_PLAN_CONF
        | {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
    ).items():
        session.conf.set(name, value)
    return session


def checkpoint_partitioned(
    rows: DataFrame, keys: Sequence[str], order_by: str, n_partitions: int
) -> DataFrame:
    """Checkpoint rows partitioned by ``keys`` for an iterative job, adding ``place``, a zero-based row number per key.

    Rows are numbered by ``order_by``. Aggregations, windows and joins on the keys then need no shuffle, even on derived
    checkpoints. To allow this, the result belongs to a separate session with adaptive query execution disabled.
    """
    return checkpoint(partition_with_position(rows, keys, order_by, n_partitions))


def partition_with_position(
    rows: DataFrame, keys: Sequence[str], order_by: str, n_partitions: int
) -> DataFrame:
    """Return the lazy DataFrame behind :func:`checkpoint_partitioned`, each partition sorted by key and ``place``."""
    spark = rows.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view)
    fixed_plan_df = _get_fixed_plan_session(spark).table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
    )
    spark.catalog.dropGlobalTempView(view)
    position_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) - 1 AS place"
    # Spark does not treat a single partition as hash-partitioned by the keys.
    return fixed_plan_df.repartition(max(2, n_partitions), *keys).selectExpr(
        "*", position_expr
    )


def distribute_package() -> None:
    """Ship this package to the Python workers, so executors only need its dependencies installed."""
    if _PACKAGE_DIR.is_dir():
        _add_package_to_application(SparkSession.active().sparkContext.applicationId)


@cache
def _add_package_to_application(application: str) -> None:
    spark = SparkSession.active()
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    fs, path = hadoop_path(f"{new_scratch_path(spark)}.zip")
    stream = fs.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame of settings or metadata. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_vector_table(
    spark: SparkSession, keys: Sequence, vectors: np.ndarray
) -> DataFrame:
    """Convert a matrix of fitted values to a DataFrame with one ``key`` and ``vector`` per matrix row."""
    rows = pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1]).cast(
        pa.list_(pa.float64())
    )
    return spark.createDataFrame(pa.table({"key": keys, "vector": rows}))


def empty_like(rows: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of the given batch or streaming DataFrame."""
    return local_table(rows.sparkSession, [], rows.schema.toDDL())


def memoize(func: Callable[..., Result]) -> Callable[..., Result]:
    """Cache a function's results. Concurrent calls with equal arguments block until the first one finishes."""
    locks, cached_func = {}, cache(func)

    def wrapper(*args: Any) -> Result:
        with locks.setdefault(args, Lock()):
            return cached_func(*args)

    return wrapper


def get_parallelism(spark: SparkSession, max_workers: int | None = None) -> int:
    """Return the number of items :func:`parallel_map` processes concurrently."""
    configured_limit = int(spark.conf.get(PARALLEL_JOBS_CONF, "8"))
    return min(configured_limit, max_workers or configured_limit)


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so their Spark jobs run concurrently. Results keep the input order.

    Model fits and small aggregations are chains of short stages that leave most cores idle when run sequentially.
    """
    with ThreadPoolExecutor(get_parallelism(spark, max_workers)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)
