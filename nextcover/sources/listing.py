"""List a table's files and compute a digest of their content."""

from pyspark.sql import DataFrame, SparkSession

WHOLE_FILE_BYTES = 64 << 20
"""Maximum size of a file that is read and hashed whole by a single task."""


def _read_binary_files(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of every data file at or under ``paths``."""
    return _read_binary_files(spark, *paths).drop("content")


def compute_content_version(spark: SparkSession, *tables: str) -> str:
    """Return a fingerprint that changes whenever a file in the Parquet tables is added, removed, renamed or modified.

    Modification times are ignored, so rewriting the same bytes keeps the fingerprint. Files are hashed on the executors,
    and only the aggregated digest is collected. Large files are hashed in parallel by row group.
    """
    files = _read_binary_files(spark, *tables)
    digests = files.filter(f"length <= {WHOLE_FILE_BYTES}").selectExpr(
        "xxhash64(path, content) AS digest"
    )
    if not files.filter(f"length > {WHOLE_FILE_BYTES}").isEmpty():
        for table in tables:
            large_file_rows = spark.read.parquet(table).filter(
                f"_metadata.file_size > {WHOLE_FILE_BYTES}"
            )
            # xxhash64 skips nulls, so also hash a null indicator for each column.
            hash_inputs = ", ".join(
                f"`{name}`, `{name}` IS NULL" for name in large_file_rows.columns
            )
            digests = digests.union(
                large_file_rows.selectExpr(
                    f"xxhash64(_metadata.file_path, _metadata.row_index, {hash_inputs})"
                )
            )
    return digests.selectExpr(
        "concat_ws(':', count(*), sum(CAST(digest AS DECIMAL(38))))"
    ).first()[0]
