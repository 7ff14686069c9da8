"""Versioned storage for job outputs: named tables, CSV exports, documents and run logs.

Every write goes to a new version directory, such as ``<root>/<name>/v000001``, and is committed by a completion
marker. Readers use the latest committed version, so writes are atomic and a failed run leaves the previous version
intact. Nothing is ever deleted. Concurrent writes to the same name are not supported.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.runtime import hadoop_path, parallel_map, materialize, new_run_dir
from nextcover.sources.csv_files import write_csv

_VERSION_PATTERN = re.compile(r"v([0-9]{6,})")
_COMPLETE_MARKER = "_COMPLETE"


def write_json(path: str, content: Any) -> None:
    """Write a small JSON file to any Hadoop-compatible file system. The file must not already exist."""
    fs, file_path = hadoop_path(path)
    with closing(fs.create(file_path, False)) as stream:
        stream.write(json.dumps(content, default=str).encode())


def read_json(path: str) -> Any:
    """Read a JSON file written by :func:`write_json`."""
    fs, file_path = hadoop_path(path)
    with closing(fs.open(file_path)) as stream:
        return json.loads(stream.readAllBytes())


class Store:
    """Reads and writes versioned outputs under a root directory on any Hadoop-compatible file system.

    If ``root`` is omitted, outputs go to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_run_dir(spark)

    def path(self, name: str) -> str:
        """Return the directory that holds everything written under ``name``."""
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Return the directories of all committed versions, oldest first."""
        return [
            version_dir
            for _, version_dir in self._numbered(name)
            if self._is_complete(version_dir)
        ]

    def latest(self, name: str) -> str | None:
        """Return the directory of the latest committed version, or ``None`` if there is none."""
        return next(
            (
                version_dir
                for _, version_dir in reversed(self._numbered(name))
                if self._is_complete(version_dir)
            ),
            None,
        )

    def current(self, name: str) -> str:
        """Return the directory of the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version_dir = self.latest(name)
        if version_dir is None:
            raise FileNotFoundError(f"nothing complete is stored in {self.path(name)}")
        return version_dir

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield a new version directory and commit it if the block succeeds."""
        next_version = (
            max((version for version, _ in self._numbered(name)), default=0) + 1
        )
        version_dir = f"{self.path(name)}/v{next_version:06d}"
        yield version_dir
        fs, marker = hadoop_path(f"{version_dir}/{_COMPLETE_MARKER}")
        fs.create(marker, False).close()

    def write_table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of a Parquet table and return it, read back from storage."""
        with self.new_version(name) as version_dir:
            rows.write.partitionBy(*partition_by).parquet(version_dir)
        stored = self.spark.read.schema(rows.schema).parquet(version_dir)
        return stored.select(*rows.columns) if partition_by else stored

    def write_in_parts(
        self, name: str, rows: DataFrame, partition_col: str, values: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`write_table`, but partitioned by a column that contains only the given ``values``.

        One filtered write per value avoids the sort in ``partitionBy``, which dominates the cost for large, wide tables.
        """
        with self.new_version(name) as version_dir:

            def write_partition(value: str) -> None:
                rows.filter(F.col(partition_col) == value).drop(
                    partition_col
                ).write.parquet(f"{version_dir}/{partition_col}={value}")

            parallel_map(self.spark, write_partition, values)
        return (
            self.spark.read.schema(rows.schema)
            .parquet(version_dir)
            .select(*rows.columns)
        )

    def read_table(self, name: str) -> DataFrame:
        """Read the current version of a Parquet table."""
        return self.spark.read.parquet(self.current(name))

    def export_csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a new version of a CSV export and return its typed rows, materialized to avoid recomputation."""
        exported = materialize(rows)
        with self.new_version(name) as version_dir:
            write_csv(exported, version_dir)
        return exported

    def write_document(self, name: str, content: Any) -> None:
        """Write a new version of a small JSON document, such as settings or a feature list."""
        with self.new_version(name) as version_dir:
            write_json(f"{version_dir}/document.json", content)

    def read_document(self, name: str) -> Any:
        """Read the current version of a JSON document."""
        return read_json(f"{self.current(name)}/document.json")

    def append_log(self, name: str, rows: DataFrame, **parameters: Any) -> DataFrame:
        """Append rows to a run log with a new ``run_id`` and the run's parameters as JSON, and return the rows."""
        log_entries = rows.withColumns(
            {
                "run_id": F.lit(uuid.uuid4().hex),
                "logged_at": F.current_timestamp(),
                "parameters": F.lit(
                    json.dumps(parameters, default=str, sort_keys=True)
                ),
            }
        )
        return self.write_table(name, log_entries).select(*rows.columns)

    def read_log(self, name: str) -> DataFrame:
        """Read the log entries from all runs."""
        return self.spark.read.option("mergeSchema", True).parquet(*self.versions(name))

    def _is_complete(self, version_dir: str) -> bool:
        fs, marker = hadoop_path(f"{version_dir}/{_COMPLETE_MARKER}")
        return fs.exists(marker)

    def _numbered(self, name: str) -> list[tuple[int, str]]:
        fs, parent = hadoop_path(self.path(name))
        children = (
            [status.getPath().getName() for status in fs.listStatus(parent)]
            if fs.exists(parent)
            else []
        )
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, children))
        return sorted(
            (int(match[1]), f"{self.path(name)}/{match[0]}") for match in matches
        )
