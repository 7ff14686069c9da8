"""A merge-on-read table with one current row per key, maintained by upserts."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.operators.cleaning import deduplicate
from nextcover.runtime import hadoop_path, local_table
from nextcover.sources.store import Store, read_json, write_json

KEYS_PER_PARTITION_CONF = "spark.nextcover.keysPerPart"
"""Number of consecutive values of the first key per partition in a new table. Defaults to one million."""

MAX_PARTITIONS = 16_384

_MANIFEST_FILE = "_manifest.json"


class KeyedTable:
    """A Parquet table range-partitioned by its first key, an integer. Ranges wrap around at ``MAX_PARTITIONS``.

    Each partition consists of a base and the change sets written since. An upsert writes only the changed rows, and a
    partition that reaches ``max_change_sets`` is compacted into a new base independently of the others. Each write
    commits atomically by storing a manifest of the current files. Upserts are idempotent.
    """

    def __init__(
        self, store: Store, name: str, keys: Sequence[str], max_change_sets: int = 16
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.max_change_sets = max_change_sets

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table from ``df`` unless it already exists."""
        if self.store.latest(self.name) is None:
            keys_per_partition = int(
                self.store.spark.conf.get(KEYS_PER_PARTITION_CONF, "1000000")
            )
            self._write(
                df,
                {
                    "columns": df.schema.toNullable().toDDL(),
                    "width": keys_per_partition,
                    "parts": {},
                },
            )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If ``near`` is given, prune to the partitions covering its values of the first key."""
        manifest = self._manifest()
        if near is None or len(manifest["parts"]) <= 1:
            return self._read_parts(manifest, manifest["parts"])
        partitions = {
            str(part)
            for (part,) in near.select(self._part(manifest)).distinct().collect()
        }
        return self._read_parts(manifest, partitions & manifest["parts"].keys())

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace entire rows. ``df`` must have at most one row per key."""
        manifest = self._write(df, self._manifest())
        if to_compact := {
            part
            for part, versions in manifest["parts"].items()
            if len(versions) > self.max_change_sets
        }:
            retained = {
                part: versions
                for part, versions in manifest["parts"].items()
                if part not in to_compact
            }
            self._write(
                self._read_parts(manifest, to_compact), manifest | {"parts": retained}
            )

    def _manifest(self) -> dict:
        return read_json(f"{self.store.current(self.name)}/{_MANIFEST_FILE}")

    def _part(self, manifest: dict) -> Column:
        return F.expr(
            f"pmod(coalesce({self.keys[0]}, 0) DIV {manifest['width']:d}, {MAX_PARTITIONS})"
        )

    def _write(self, df: DataFrame, manifest: dict) -> dict:
        """Write ``df`` as a new version, add its files to the manifest, then commit and return the updated manifest."""
        with self.store.new_version(self.name) as version_dir:
            partitioned = df.withColumn("part", self._part(manifest))
            partitioned.hint("rebalance", "part").write.partitionBy("part").parquet(
                version_dir
            )
            fs, pattern = hadoop_path(f"{version_dir}/part=*")
            written_parts = [
                status.getPath().getName().removeprefix("part=")
                for status in fs.globStatus(pattern)
            ]
            updated_parts = {
                part: [*manifest["parts"].get(part, []), version_dir.rpartition("/")[2]]
                for part in written_parts
            }
            new_manifest = manifest | {"parts": manifest["parts"] | updated_parts}
            write_json(f"{version_dir}/{_MANIFEST_FILE}", new_manifest)
        return new_manifest

    def _read_parts(self, manifest: dict, partitions: Collection[str]) -> DataFrame:
        def get_paths(version_slice: slice) -> list[str]:
            root = self.store.path(self.name)
            return [
                f"{root}/{version}/part={part}"
                for part in partitions
                for version in manifest["parts"][part][version_slice]
            ]

        if not partitions:
            return local_table(self.store.spark, [], manifest["columns"])
        reader = self.store.spark.read.schema(manifest["columns"])
        base = reader.parquet(*get_paths(slice(1)))
        change_set_paths = get_paths(slice(1, None))
        if not change_set_paths:
            return base
        version = F.regexp_extract(
            "_metadata.file_path", r"/v(\d+)/part=\d+/[^/]+$", 1
        ).cast("bigint")
        changes = reader.parquet(*change_set_paths).withColumn("_version", version)
        latest_changes = deduplicate(changes, self.keys, ["_version"], "last").drop(
            "_version"
        )
        return (
            base.join(latest_changes, self.keys, "left_anti")
            .unionByName(latest_changes)
            .select(*base.columns)
        )
