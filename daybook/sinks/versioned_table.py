"""Versioned Parquet tables that can be atomically rewritten from their own data."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.filesystem import FileSystem, UniqueFolder, escape_glob
from daybook.frames import cached, create_local_df, union_all
from daybook.operators.joins import BloomFilter

# When replacing more partitions than this, it is worth a shuffle to cluster rows by partition.
_FILES_PER_TASK = 4

# Table path -> directory written by this application -> names of its remaining entries.
_written_paths: dict[str, dict[UniqueFolder, set[str]]] = defaultdict(dict)


class _ManifestLog:
    """A commit log with one manifest of data paths per version. Assumes a single writer.

    A commit writes to a new directory and then publishes its manifest. Readers see the previous
    version until then, even if the writer fails. Paths not referenced by the last two versions are
    deleted if this application wrote them, and otherwise left for `unused_paths` to report.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._files = FileSystem(spark, path)
        self.path = path
        self.schema = schema

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        manifest_names = self._files.names(f"{self.path}/versions")
        return max(
            (int(name.removesuffix(".json")) for name in manifest_names), default=-1
        )

    def unused_paths(self) -> list[str]:
        """List old manifests and unreferenced data paths for a retention policy to expire."""
        referenced_paths = set(self._listed())
        old_manifests = (
            f"versions/{name}"
            for name in self._files.names(f"{self.path}/versions")[:-1]
        )
        data_paths = (
            f"data/{attempt}/{name}"
            for attempt in self._files.names(f"{self.path}/data")
            for name in self._files.names(f"{self.path}/data/{attempt}")
        )
        return [
            f"{self.path}/{name}"
            for name in (*old_manifests, *data_paths)
            if name not in referenced_paths
        ]

    def _listed(self) -> list[str]:
        version = self.version()
        return (
            []
            if version < 0
            else json.loads(self._files.read_text(self._version_file(version)))
        )

    def _read(self, relative_paths: Iterable[str]) -> DataFrame:
        paths = [escape_glob(f"{self.path}/{name}") for name in relative_paths]
        if not paths:
            return create_local_df(self._spark, [], self.schema)
        return self._spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _commit(
        self,
        writer: DataFrameWriter,
        retained_paths: list[str],
        version: int | None = None,
    ) -> None:
        previous_version = self.version()
        previous_paths = self._listed()
        version = previous_version + 1 if version is None else version
        if version <= previous_version:
            raise ValueError(
                f"{self.path} is at version {previous_version}; can't commit {version}"
            )
        folder = UniqueFolder(self._spark, f"{self.path}/data", str(version))
        written_names = _written_paths[self.path][folder] = set()
        writer.mode("append").parquet(folder.path)
        written_names.update(folder.names(folder.path))

        manifest = [
            *retained_paths,
            *(f"data/{folder.name}/{name}" for name in sorted(written_names)),
        ]
        staging_path = f"{self.path}/versions/_{uuid.uuid4().hex}"
        self._files.create_text(staging_path, json.dumps(manifest))
        self._files.rename(staging_path, self._version_file(version))
        self._expire(needed={*previous_paths, *manifest})

    def _expire(self, needed: set[str]) -> None:
        for folder, names in list(_written_paths[self.path].items()):
            for name in [
                name for name in names if f"data/{folder.name}/{name}" not in needed
            ]:
                folder.discard(name)
                names.remove(name)
            if not names:
                folder.discard()
                del _written_paths[self.path][folder]

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:012d}.json"


class VersionedTable(_ManifestLog):
    """A table overwritten by partition. `part` maps rows to a bounded set of partition IDs."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column | None = None
    ):
        super().__init__(spark, path, schema)
        self._part = F.lit(0) if part is None else part

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to `partition_ids`."""
        return self._read(
            p
            for p in self._listed()
            if partition_ids is None or _parse_partition_id(p) in partition_ids
        )

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[int] | None = None,
        version: int | None = None,
        unchanged: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions in `replacing` (default: the whole table) with `df`.

        `unchanged` holds existing rows of those partitions, which are copied without a shuffle.
        """
        columns = [*StructType.fromDDL(self.schema).names, self._part.alias("part")]
        output_df = df.select(*columns)
        if len(replacing or ()) > _FILES_PER_TASK:
            output_df = output_df.hint("rebalance", "part")
        if unchanged is not None:
            output_df = output_df.union(unchanged.select(*columns))
        retained_paths = [
            p
            for p in self._listed()
            if replacing is not None and _parse_partition_id(p) not in replacing
        ]
        self._commit(output_df.write.partitionBy("part"), retained_paths, version)


class UpsertTable(_ManifestLog):
    """A table storing, per `key`, the latest row by `order` and the minimum of each `least` column.

    Files are range-partitioned by key. Upserts are copy-on-write: new keys go to new files, and
    only files containing an updated row are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        order: Sequence[str],
        least: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._order = order
        self._least = least
        self._columns = StructType.fromDDL(schema).names

    def read(self) -> DataFrame:
        return self._read(self._listed())

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`. Keys must be non-null; row order and duplicates don't affect the result."""
        current_paths = self._listed()
        with cached(self._combined(df)) as source_df:
            n_rows, min_key, max_key = source_df.agg(
                F.count("*"), F.min(self._key), F.max(self._key)
            ).first()
            if not n_rows:
                return
            if not current_paths:
                return self._commit(self._by_range(source_df).write, [])

            file_path = F.substring_index("_metadata.file_path", "/", -3).alias(
                "__file"
            )
            in_range_df = self._read(current_paths).filter(
                F.col(self._key).between(min_key, max_key)
            )
            target_df = in_range_df.select(
                self._key, file_path, F.struct(*self._columns).alias("__old")
            )
            target_df = BloomFilter(source_df, [self._key], n_rows).passed(target_df)
            changes_df = source_df.join(target_df, self._key, "left").filter(
                self._is_change()
            )
            with cached(changes_df.drop("__old")) as changes_df:
                affected_paths = {
                    name for (name,) in changes_df.select("__file").distinct().collect()
                }
                if affected_paths:
                    combined_df = union_all(
                        [changes_df.drop("__file"), self._read(affected_paths - {None})]
                    )
                    self._commit(
                        self._by_range(combined_df).write,
                        [p for p in current_paths if p not in affected_paths],
                    )

    def _is_change(self) -> Column:
        old_row = F.col("__old")
        is_changed = F.struct(*self._order) > F.struct(
            *(old_row[c].alias(c) for c in self._order)
        )
        for name in self._least:
            is_changed |= F.col(name) < old_row[name]
        return old_row.isNull() | is_changed

    def _by_range(self, df: DataFrame) -> DataFrame:
        return self._combined(df.repartitionByRange(self._key))

    def _combined(self, df: DataFrame) -> DataFrame:
        payload_columns = [
            c for c in self._columns if c not in (self._key, *self._order, *self._least)
        ]
        latest_row = F.max(F.struct(*self._order, *payload_columns)).alias("__newest")
        deduplicated_df = df.groupBy(self._key).agg(
            latest_row, *(F.min(c).alias(c) for c in self._least)
        )
        return deduplicated_df.select("*", "__newest.*").select(*self._columns)


def _parse_partition_id(partition_path: str) -> int:
    return int(partition_path.rpartition("=")[2])
