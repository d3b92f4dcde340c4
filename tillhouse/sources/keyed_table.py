"""A file-based table with one current row per key, supporting full overwrites and upserts."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, substring_index
from pyspark.sql.types import StructType

from tillhouse.errors import verify_equal
from tillhouse.operators import joins
from tillhouse.schemas import conform_to_schema
from tillhouse.sources import files
from tillhouse.sources.layers import WriteResult, write_and_count
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import empty_table

# Compaction rewrites a base file once this fraction of its rows has been superseded.
COMPACTION_THRESHOLD = 0.25

_CHANGES, _COMPACTED = "changes", "compacted"


class _TableState(NamedTuple):
    """The base files or directory, the delta directories (`overlay`) and the estimated size of the delta keys."""

    base: list[str]
    overlay: list[str]
    key_bytes: int


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with the last full build in `path` and one delta per upsert in `path/_versions`.

    Reads drop superseded base rows with a broadcast anti join on the upserted keys. Compaction runs
    when those keys exceed the broadcast threshold or there are more than `max_changes` deltas: new
    keys are added to the base, and only base files with many stale rows are rewritten. Files are
    immutable, so a failed upsert leaves the table intact. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    max_changes: int = 24
    format: str = "parquet"
    options: Mapping[str, object] = field(default_factory=dict)

    def replace(self, df: DataFrame) -> WriteResult:
        """Overwrite the table and all its versions with `df`, and verify the stored row count."""
        rows_written = self.overwrite(df)
        stored_df = self.read()
        verify_equal(f"rows in {self.path}", rows_written, stored_df.count())
        return WriteResult(stored_df, rows_written)

    def overwrite(self, df: DataFrame) -> int:
        files.require_replaceable(self.spark, self.path)
        return write_and_count(
            conform_to_schema(df, self.schema),
            lambda writer: self._save(writer, self.path),
        )

    def upsert(self, df: DataFrame) -> int:
        """Upsert `df`, which must have one row per key, and return the number of rows written.

        This operation is idempotent.
        """
        rows_written = self._commit(
            conform_to_schema(df, self.schema),
            self._folder(self.version() + 1, _CHANGES),
        )
        state = self._state()
        if (
            len(state.overlay) > self.max_changes
            or state.key_bytes > joins.BROADCAST_BYTES
        ):
            self._compact(state)
        return rows_written

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        state = self._state()
        if not state.overlay or not state.base:
            return (
                self._latest(state.overlay) if state.overlay else self._scan(state.base)
            )
        delta_keys_df = self._scan(state.overlay).select(*self.keys)
        # The keys exceed the broadcast threshold only if a job failed between an upsert and its compaction.
        delta_keys_df = delta_keys_df.hint(
            "broadcast" if state.key_bytes <= joins.BROADCAST_BYTES else "merge"
        )
        return self._without(self._scan(state.base), delta_keys_df).unionByName(
            self._latest(state.overlay)
        )

    def version(self) -> int:
        """Return the current version, which is 0 after a full build and increases with every upsert."""
        return next((version for version, _ in self._versions()), 0)

    def changed_since(self, version: int) -> DataFrame:
        """Return the current rows for keys upserted after `version`, without scanning the base."""
        newer_versions = sorted(
            takewhile(lambda commit: commit[0] > version, self._versions())
        )
        return self._latest(
            [
                self._folder(number, kind)
                for number, kind in newer_versions
                if kind == _CHANGES
            ]
        )

    def _compact(self, state: _TableState) -> None:
        delta_df = materialize(self._latest(state.overlay))
        base_files = self._files(state.base)
        files_to_rewrite, deferred_keys_df = set(), delta_df.select(*self.keys).limit(0)
        if base_files:
            base_keys_df = self._scan(state.base).select(
                *self.keys, col("_metadata.file_name").alias("_file")
            )
            stale_keys_df = materialize(
                joins.skew_safe_semi_join(base_keys_df, delta_df, self.keys)
            )
            files_to_rewrite = self._worth_rewriting(base_keys_df, stale_keys_df)
            deferred_keys_df = stale_keys_df.filter(
                ~col("_file").isin(files_to_rewrite)
            ).drop("_file")

        version_dir = self._folder(self.version() + 1, _COMPACTED)
        unchanged_df = self._without(
            self._scan([base_files[name] for name in files_to_rewrite]),
            delta_df.select(*self.keys),
        )
        self._save(
            unchanged_df.unionByName(self._without(delta_df, deferred_keys_df))
            .hint("rebalance")
            .write,
            f"{version_dir}.base",
        )
        active_paths = [
            path
            for name, path in (
                base_files | self._files([f"{version_dir}.base"])
            ).items()
            if name not in files_to_rewrite
        ]
        remaining_delta_df = joins.null_safe_join(
            delta_df, deferred_keys_df, self.keys, "left_semi"
        )
        self._commit(
            remaining_delta_df,
            version_dir,
            base=[path.removeprefix(self.path) for path in active_paths],
        )

    def _worth_rewriting(
        self, base_keys_df: DataFrame, stale_keys_df: DataFrame
    ) -> set[str]:
        """Select the base files to rewrite during compaction.

        Include files whose stale row ratio reaches `COMPACTION_THRESHOLD`, then those with the next
        highest ratios until the remaining stale keys fit in half the broadcast threshold.
        """
        stale_stats_df = stale_keys_df.groupBy("_file").agg(
            count("*").alias("hits"),
            F.sum(joins.estimate_row_bytes(stale_keys_df)).alias("size"),
        )
        stale_ratios_df = stale_stats_df.join(
            base_keys_df.groupBy("_file").count(), "_file"
        ).selectExpr("hits / count", "_file", "size")
        files_to_rewrite, cumulative_bytes = set(), 0
        for stale_ratio, file_name, key_bytes in sorted(stale_ratios_df.collect()):
            cumulative_bytes += key_bytes
            if (
                stale_ratio >= COMPACTION_THRESHOLD
                or cumulative_bytes > joins.BROADCAST_BYTES / 2
            ):
                files_to_rewrite.add(file_name)
        return files_to_rewrite

    def _commit(self, df: DataFrame, version_dir: str, **metadata: object) -> int:
        """Write a version and return its row count. The success marker is written last and holds the commit metadata."""
        observation = Observation()
        key_bytes = F.sum(joins.estimate_row_bytes(df.select(*self.keys)))
        writer = df.observe(
            observation, count("*").alias("rows"), key_bytes.alias("key_bytes")
        ).write
        self._save(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            version_dir,
        )
        files.create_text(
            self.spark,
            version_dir,
            files.SUCCESS_MARKER,
            json.dumps(observation.get | metadata),
        )
        return observation.get["rows"]

    def _versions(self) -> Iterator[tuple[int, str]]:
        """Return the number and kind of each committed version, newest first."""
        name_parts = (
            name.partition("-")
            for name in files.list_names(self.spark, f"{self.path}/_versions")
        )
        candidates = [
            (int(number), kind)
            for number, _, kind in name_parts
            if kind in (_CHANGES, _COMPACTED)
        ]
        return (
            commit
            for commit in reversed(candidates)
            if files.is_complete(self.spark, self._folder(*commit))
        )

    def _state(self) -> _TableState:
        base_paths = [self.path] * files.is_complete(self.spark, self.path)
        delta_dirs = []
        key_bytes = 0
        for commit in self._versions():
            metadata = json.loads(
                files.read_text(
                    self.spark, f"{self._folder(*commit)}/{files.SUCCESS_MARKER}"
                )
            )
            if metadata["rows"]:
                delta_dirs = [self._folder(*commit), *delta_dirs]
                key_bytes = key_bytes + metadata["key_bytes"]
            if "base" in metadata:
                base_paths = [
                    self.path + relative_path for relative_path in metadata["base"]
                ]
                break
        return _TableState(base_paths, delta_dirs, key_bytes)

    def _latest(self, version_dirs: list[str]) -> DataFrame:
        """Return the latest row for each key across the given versions."""
        if len(version_dirs) < 2:
            return self._scan(version_dirs)
        value_columns = [
            name for name in self.schema.fieldNames() if name not in self.keys
        ]
        version = substring_index(
            substring_index("_metadata.file_path", "/", -2), "-", 1
        ).cast("long")
        return (
            self._scan(version_dirs)
            .withColumn("_version", version)
            .groupBy(*self.keys)
            .agg(max_by(struct(*value_columns), "_version").alias("_row"))
            .select(*self.keys, "_row.*")
            .select(*self.schema.fieldNames())
        )

    def _without(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return joins.null_safe_join(df, keys_df, self.keys, "left_anti")

    def _files(self, paths: list[str]) -> dict[str, str]:
        """Map each data file's unique name to its path. `paths` may contain files or directories."""
        paths_by_name = {}
        for path in paths:
            directory, _, name = path.rpartition("/")
            directory, names = (
                (directory, [name])
                if name.startswith("part-")
                else (path, files.list_names(self.spark, path))
            )
            paths_by_name |= {
                name: f"{directory}/{name}"
                for name in names
                if name.startswith("part-")
            }
        return paths_by_name

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/_versions/{version:010d}-{kind}"

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.options(**self.options).load(
            paths, self.format, self.schema
        )

    def _save(self, writer: DataFrameWriter, directory: str) -> None:
        writer.options(**self.options).save(directory, self.format, "overwrite")
