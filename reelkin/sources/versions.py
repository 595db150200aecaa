"""Versioned results stored as numbered directories of plain Parquet files.

A version is committed only once its marker file exists, and every attempt writes to a unique
directory. An interrupted run therefore leaves earlier versions readable, and a retry needs no
cleanup. Nothing is overwritten or deleted. Concurrent writes to the same path are not supported.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from reelkin.sources.buckets import BucketedTable
from reelkin.sources.filesystem import (
    exists,
    list_names_descending,
    read_text,
    get_size_bytes,
    write_text,
)

# Version kinds: a full snapshot, the compacted changes since that snapshot (digest), and a single
# commit's changes. For versions with the same number, the kind that sorts last is the newest.
SNAPSHOT = "snapshot"
DIGEST = "digest"
CHANGES = "changes"

DELETED = "is_deleted"

_MARKER = "_COMPLETE"
_RECIPE = "_recipe.json"
_FOLDER_NAME = re.compile(rf"([0-9]{{12}})-({SNAPSHOT}|{DIGEST}|{CHANGES})-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """A fully written version directory."""

    number: int
    kind: str
    folder: str


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains version directories rather than a plain table."""
    last_visible = next(
        (name for name in list_names_descending(spark, path) if name[0] != "_"), ""
    )
    return _FOLDER_NAME.fullmatch(last_visible) is not None


def list_complete_versions(
    spark: SparkSession, path: str, kind: str | None = None
) -> Iterator[Version]:
    """Yield the complete versions under ``path``, newest first, optionally filtered by ``kind``."""
    for name in list_names_descending(spark, path):
        match = _FOLDER_NAME.fullmatch(name)
        if (
            match
            and kind in (None, match[2])
            and exists(spark, f"{path}/{name}/{_MARKER}")
        ):
            yield Version(int(match[1]), match[2], f"{path}/{name}")


def get_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest complete version under ``path``, or None if there is none."""
    return next(list_complete_versions(spark, path), None)


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int | None = None, kind: str = SNAPSHOT
) -> Iterator[str]:
    """Yield a new version directory to write to, and mark it complete if the block succeeds."""
    if number is None:
        latest = get_latest_version(spark, path)
        number = latest.number + 1 if latest else 0
    version_dir = f"{path}/{number:012d}-{kind}-{uuid.uuid4().hex}"
    yield version_dir
    write_text(spark, f"{version_dir}/{_MARKER}", "")


def find_cached_result(spark: SparkSession, path: str, recipe: dict) -> str | None:
    """Return the latest version's path if ``get_or_create_result`` built it from ``recipe``."""
    latest = get_latest_version(spark, path)
    if latest is None or not exists(spark, f"{latest.folder}/{_RECIPE}"):
        return None
    stored_recipe = json.loads(read_text(spark, f"{latest.folder}/{_RECIPE}"))
    return latest.folder if stored_recipe == recipe else None


def get_or_create_result(
    spark: SparkSession, path: str, recipe: dict, write: Callable[[str], object]
) -> str:
    """Return the directory of a complete result, calling ``write`` only on a cache miss.

    ``recipe`` is the cache key. It describes the inputs and settings to prevent stale cache hits.
    """
    if result_dir := find_cached_result(spark, path, recipe):
        return result_dir
    with new_version(spark, path) as result_dir:
        write(result_dir)
        write_text(spark, f"{result_dir}/{_RECIPE}", json.dumps(recipe, indent=2))
    return result_dir


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table whose upsert cost scales with the changed rows, not the table size.

    Rows are upserted on ``keys``, or appended if there are no keys. To keep reads cheap, changes
    are compacted after every ``max_change_sets`` commits. The full table is rewritten only once
    the changes reach ``rewrite_share`` of its size. Compacted rows are bucketed by ``lookup_keys``
    (all keys by default), so a lookup on those keys reads only the matching pages.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    max_change_sets: int = 32
    rewrite_share: float = 0.25
    hidden_from: float = math.inf
    lookup_keys: Sequence[str] = ()

    def version(self) -> int:
        """Return the latest committed version number, or -1 if there are no commits."""
        latest = get_latest_version(self.spark, self.path)
        return latest.number if latest else -1

    def has_version(self, number: int = 0) -> bool:
        """Return whether version ``number`` or a later one has been committed."""
        return self.version() >= number

    def read(self) -> DataFrame:
        """Return the current rows. Later commits do not affect the returned DataFrame."""
        return self._merge(self._live_versions())

    def before(self, number: int) -> Self:
        """Return a time-travel view for reading the table as it was before version ``number``."""
        return replace(self, hidden_from=number)

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return current rows matching the materialized ``wanted`` on their shared key columns."""
        join_keys = [key for key in self.keys if key in wanted.columns]
        return self._merge(self._live_versions(), wanted.select(join_keys))

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Commit ``df`` as a full snapshot, unless version ``number`` is already committed."""
        if number is None or not self.has_version(number):
            self._write(df, number, SNAPSHOT)

    def commit(self, changes: DataFrame, number: int | None = None) -> None:
        """Upsert ``changes``, deleting rows where ``is_deleted`` is true. Keys must be unique.

        An already committed ``number`` is skipped, so replaying a batch is idempotent.
        """
        if number is not None and self.has_version(number):
            return
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        live_versions = self._live_versions()
        if len(live_versions) > self.max_change_sets:
            self._compact(live_versions)
        if not live_versions:
            changes = changes.filter(~col(DELETED)).drop(DELETED)
        self._write(changes, number, CHANGES if live_versions else SNAPSHOT)

    def _write(self, df: DataFrame, number: int | None, kind: str) -> None:
        with new_version(self.spark, self.path, number, kind) as version_dir:
            if kind != CHANGES and self.keys:
                BucketedTable.write(df, version_dir, self.lookup_keys or self.keys)
            else:
                df.write.parquet(version_dir)

    def _visible_versions(self, kind: str | None = None) -> Iterator[Version]:
        versions = list_complete_versions(self.spark, self.path, kind)
        return (version for version in versions if version.number < self.hidden_from)

    def _live_versions(self) -> list[Version]:
        """Return the versions to read, newest first: change sets, optional digest, snapshot."""
        live_versions = []
        for version in self._visible_versions():
            live_versions.append(version)
            if version.kind == DIGEST:
                live_versions.append(next(self._visible_versions(SNAPSHOT)))
            if version.kind != CHANGES:
                break
        return live_versions

    def _compact(self, live_versions: list[Version]) -> None:
        *deltas, snapshot = live_versions
        delta_bytes = sum(
            get_size_bytes(self.spark, version.folder) for version in deltas
        )
        if delta_bytes < self.rewrite_share * get_size_bytes(
            self.spark, snapshot.folder
        ):
            kind = DIGEST
            compacted = self._last_changes(deltas)
        else:
            kind = SNAPSHOT
            compacted = self._merge(live_versions)
        self._write(compacted, live_versions[0].number, kind)

    def _merge(
        self, live_versions: list[Version], wanted: DataFrame | None = None
    ) -> DataFrame:
        """Merge the versions' rows, first filtering them to the keys in ``wanted`` if given."""
        version_dirs = [version.folder for version in live_versions]
        if not version_dirs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        if not self.keys:
            return self.spark.read.schema(self.schema).parquet(*version_dirs)
        snapshot = self._merged_rows(live_versions[-1], self.schema, wanted)
        if len(version_dirs) == 1:
            return snapshot
        changes = self._last_changes(live_versions[:-1], wanted)
        unchanged = snapshot.join(changes, list(self.keys), "left_anti")
        upserted = changes.filter(~col(DELETED)).drop(DELETED)
        return unchanged.unionByName(upserted).select(snapshot.columns)

    def _merged_rows(
        self, version: Version, schema: str, wanted: DataFrame | None
    ) -> DataFrame:
        table = BucketedTable.open(self.spark, version.folder, schema)
        return _semi_join(
            table.read() if wanted is None else table.near(wanted), wanted
        )

    def _last_changes(
        self, deltas: list[Version], wanted: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest change per key. Directory names make file paths sort by version."""
        schema = f"{self.schema}, {DELETED} boolean"
        commit_dirs = (version.folder for version in deltas if version.kind == CHANGES)
        raw_changes = self.spark.read.schema(schema).parquet(*commit_dirs)
        changes = _semi_join(raw_changes.select("*", "_metadata.file_path"), wanted)
        if deltas[-1].kind == DIGEST:
            digest = self._merged_rows(deltas[-1], schema, wanted)
            changes = changes.union(digest.withColumn("file_path", lit("")))
        if len(deltas) == 1 or not self.keys:
            return changes.select(raw_changes.columns)
        latest_change = max_by(struct(*raw_changes.columns), "file_path")
        return (
            changes.groupBy(*self.keys)
            .agg(latest_change.alias("newest"))
            .select("newest.*")
        )


def _semi_join(df: DataFrame, wanted: DataFrame | None) -> DataFrame:
    if wanted is None:
        return df
    return df.join(wanted, wanted.columns, "left_semi").select(df.columns)
