"""Versioned output folders with atomic multi-table commits.

Plain Parquet has no transactions: a job that fails during an overwrite leaves a partial table.
Jobs therefore write only to new subdirectories, and commit by adding a small JSON manifest to
``_versions`` that lists each table's subdirectories. Readers use the latest manifest.
Nothing is deleted; :meth:`OutputFolder.superseded` lists what a retention job may remove.
Each folder supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from offblock.runtime import ROWS_PER_FILE, create_small_dataframe
from offblock.sources import files

PARTITION_COLUMN = "part"
_SINGLE_PARTITION = "all"

# A partition is compacted once appends have spread it over more directories than this.
_MOST_PIECES = 32

# Number of hash buckets for airports and stations in a new folder. An update rewrites only the
# affected buckets; choose a count at which one month of one bucket fills a few files.
BUCKETS_CONF = "spark.offblock.buckets"
_DEFAULT_BUCKETS = "4"

_FORMAT_OPTIONS = {
    "parquet": {"maxRecordsPerFile": str(ROWS_PER_FILE)},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    },
}


def partition_by_month(column: str) -> Column:
    """Return a partition expression for the month of a date or timestamp column."""
    return expr(f"coalesce(left(string(date({column})), 7), 'undated')")


def partition_by_day(column: str) -> Column:
    """Return a partition expression for the day of a date or timestamp column."""
    return expr(f"coalesce(string(date({column})), 'undated')")


def collect_partitions(df: DataFrame, part: Column) -> set[str]:
    """Collect the distinct partition values of ``df``."""
    return {row[0] for row in df.select(part).distinct().collect()}


class OutputFolder:
    """The latest published version of a folder, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        file_names = files.list_directory(spark, f"{self.path}/_versions")
        self.version = max(
            (int(n[:-5]) for n in file_names if re.fullmatch(r"\d+\.json", n)),
            default=0,
        )
        manifest = (
            files.read_json(spark, self._version_file(self.version))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._files: dict[str, str] = manifest.get("files", {})
        self._taken_in: dict[str, int] = manifest.get("taken_in", {})
        self._n_buckets: int = (
            manifest.get("n_buckets", 1) if manifest else self._buckets_to_use()
        )
        self._last_read: dict[str, tuple[list[str], DataFrame]] = {}

    @classmethod
    def replacing(cls, spark: SparkSession, path: str) -> "OutputFolder":
        """Open a folder for a full overwrite. Readers see the old version until :meth:`publish`."""
        folder = cls(spark, path)
        folder._tables, folder._files, folder._taken_in = {}, {}, {}
        folder._n_buckets = folder._buckets_to_use()
        return folder

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self._files

    def by_bucket(self, key: str) -> Column:
        """Return a hash partition expression for ``key``, using the folder's fixed bucket count."""
        return pmod(xxhash64(key), lit(self._n_buckets)).cast("string")

    def by_month_and_bucket(self, column: str, key: str) -> Column:
        """Combine :func:`partition_by_month` and :meth:`by_bucket` in one partition expression."""
        bucket = [self.by_bucket(key)] if self._n_buckets > 1 else []
        return concat_ws("_", partition_by_month(column), *bucket)

    def has_taken_in(self, source: str, batch_id: int = 0) -> bool:
        """Return whether a delivery or streaming micro-batch has already been ingested."""
        return self._taken_in.get(source, -1) >= batch_id

    def publish(self, source: str | None = None, batch_id: int = 0) -> None:
        """Atomically commit all writes, recording the source and batch ID if a source is given."""
        if source is not None:
            self._taken_in[source] = batch_id
        manifest = {
            "tables": self._tables,
            "files": self._files,
            "taken_in": self._taken_in,
        }
        manifest["n_buckets"] = self._n_buckets
        files.create_json(self.spark, self._version_file(self.version + 1), manifest)
        self.version += 1

    def parts(self, name: str) -> set[str]:
        """Return a table's partitions, or an empty set if it has not been written yet."""
        return set(self._tables[name]["parts"]) if name in self._tables else set()

    def table_paths(self, name: str, parts: Iterable[str] | None = None) -> list[str]:
        """Return a table's data directories, optionally limited to the given partitions."""
        partition_dirs = self._entry(self._tables, name)["parts"]
        selected_parts = partition_dirs if parts is None else sorted(parts)
        return [
            f"{self.path}/{subdir}"
            for part in selected_parts
            for subdir in partition_dirs.get(part, [])
        ]

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        table = self._entry(self._tables, name)
        paths = [files.escape_glob(path) for path in self.table_paths(name, parts)]
        if not paths:
            return create_small_dataframe(self.spark, [], table["schema"])
        # Data directories are immutable, so reuse the last DataFrame to avoid relisting files.
        cached_paths, df = self._last_read.get(name, ([], None))
        if cached_paths != paths:
            reader = self.spark.read.format(table["format"]).schema(table["schema"])
            df = reader.options(**_FORMAT_OPTIONS[table["format"]]).load(paths)
            self._last_read[name] = paths, df
        return df.drop(PARTITION_COLUMN)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        part: Column | None = None,
    ) -> None:
        """Overwrite a table without shuffling, with one directory per ``part`` value if given."""
        output_df = df if part is None else df.withColumn(PARTITION_COLUMN, part)
        written_dirs = self._save(
            name, output_df, file_format, partitioned=part is not None
        )
        self._register(name, df.schema, file_format, written_dirs)

    def append(
        self,
        name: str,
        df: DataFrame,
        part: Column,
        replacing: Iterable[str] = (),
        post_shuffle_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> set[str]:
        """Append rows to a Parquet table and return the partitions written.

        Partitions in ``replacing`` are overwritten; all others keep their existing rows.
        ``post_shuffle_transform`` adds columns after the rows are shuffled to their partitions,
        which keeps those columns out of the shuffle. It must preserve ``PARTITION_COLUMN``.
        """
        # Rebalancing yields few files per partition but still splits large ones across tasks.
        df = post_shuffle_transform(
            df.withColumn(PARTITION_COLUMN, part).hint("rebalance", PARTITION_COLUMN)
        )
        written_dirs = self._save(name, df, "parquet", partitioned=True)
        retained_dirs = {
            key: self._tables[name]["parts"][key]
            for key in self.parts(name) - set(replacing)
        }
        parts = {
            key: retained_dirs.get(key, []) + written_dirs.get(key, [])
            for key in sorted(retained_dirs | written_dirs)
        }
        self._register(name, df.drop(PARTITION_COLUMN).schema, "parquet", parts)
        if parts_to_compact := {
            key for key in written_dirs if len(parts[key]) > _MOST_PIECES
        }:
            self.append(
                name,
                self.read(name, parts_to_compact),
                part,
                replacing=parts_to_compact,
            )
        return set(written_dirs)

    def merge(
        self,
        name: str,
        df: DataFrame,
        part: Column,
        combine: Callable[[DataFrame], DataFrame],
    ) -> set[str]:
        """Upsert rows into a keyed table and return the partitions written.

        ``df`` must be unique by key, and ``combine`` must reduce rows with the same key to one.
        Only the affected partitions are read and rewritten.
        """
        if not self.parts(name):
            return self.append(name, df, part)
        try:
            affected_parts = collect_partitions(df.persist(), part)
            merged_df = combine(self.read(name, affected_parts).unionByName(df))
            return self.append(name, merged_df, part, replacing=affected_parts)
        finally:
            df.unpersist()

    def reserve(self, name: str, suffix: str = "") -> str:
        """Reserve a new path for an artifact written by the caller, such as a model."""
        self._files[name] = self._new_location(name) + suffix
        return self.locate(name)

    def locate(self, name: str) -> str:
        """Return the path most recently reserved for ``name``."""
        return f"{self.path}/{self._entry(self._files, name)}"

    def write_document(self, name: str, content: Any) -> None:
        """Write a small JSON document."""
        files.create_json(self.spark, self.reserve(name, ".json"), content)

    def read_document(self, name: str) -> Any:
        """Read a document written by :meth:`write_document`."""
        return files.read_json(self.spark, self.locate(name))

    def superseded(self) -> list[str]:
        """List unreferenced paths left by earlier versions or interrupted runs."""
        data_dirs = [
            d
            for t in self._tables.values()
            for part in t["parts"].values()
            for d in part
        ]
        referenced_paths = {
            "/".join(path.split("/")[:2])
            for path in [*data_dirs, *self._files.values()]
        }
        stale_paths = []
        for name in files.list_directory(self.spark, self.path):
            for entry in files.list_directory(self.spark, f"{self.path}/{name}"):
                version_match = re.match(r"v(\d+)-[0-9a-f]{8}\b", entry)
                if (
                    version_match
                    and int(version_match[1]) <= self.version
                    and f"{name}/{entry}" not in referenced_paths
                ):
                    stale_paths.append(f"{self.path}/{name}/{entry}")
        return sorted(stale_paths)

    def _buckets_to_use(self) -> int:
        return int(self.spark.conf.get(BUCKETS_CONF, _DEFAULT_BUCKETS))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"

    def _new_location(self, name: str) -> str:
        return f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:8]}"

    def _entry(self, entries: dict[str, Any], name: str) -> Any:
        if name not in entries:
            raise FileNotFoundError(
                f"No finished job has written '{name}' to {self.path}."
            )
        return entries[name]

    def _register(
        self,
        name: str,
        schema: StructType,
        file_format: str,
        parts: dict[str, list[str]],
    ) -> None:
        ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        self._tables[name] = {"format": file_format, "schema": ddl, "parts": parts}

    def _save(
        self, name: str, df: DataFrame, file_format: str, partitioned: bool
    ) -> dict[str, list[str]]:
        relative_path = self._new_location(name)
        target_path = f"{self.path}/{relative_path}"
        options = _FORMAT_OPTIONS[file_format]
        if not partitioned:
            df.write.save(target_path, file_format, **options)
            return {_SINGLE_PARTITION: [relative_path]}
        df.write.save(target_path, file_format, partitionBy=PARTITION_COLUMN, **options)
        subdirs = [
            n
            for n in files.list_directory(self.spark, target_path)
            if n.startswith(f"{PARTITION_COLUMN}=")
        ]
        return {
            subdir.partition("=")[2]: [f"{relative_path}/{subdir}"]
            for subdir in subdirs
        }


def publish_table(
    df: DataFrame, output_dir: str, name: str, file_format: str
) -> DataFrame:
    """Write and publish one table, replacing any table of the same name, and read it back."""
    output = OutputFolder(df.sparkSession, output_dir)
    output.write(name, df, file_format)
    output.publish()
    return output.read(name)
