"""Tests for versioned tables and scratch space."""

from pathlib import Path
from threading import Event
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelkin.session import run_concurrently
from reelkin.sources import buckets
from reelkin.sources.filesystem import list_input_files, get_size_bytes
from reelkin.sources.versions import (
    CHANGES,
    DELETED,
    VersionedTable,
    get_or_create_result,
    new_version,
)
from reelkin.sources.workspace import (
    run_in_background,
    materialize,
    scratch_scope,
    get_shared_root,
)
from tests.helpers import as_dict, make_df

SCHEMA = "key bigint, value string"


@pytest.mark.parametrize("rewrite_share, n_snapshots", [(0, 2), (100, 1)])
def test_commit_applies_upserts_and_deletes(
    spark, tmp_path, rewrite_share, n_snapshots
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], 2, rewrite_share)
    assert table.read().isEmpty()
    expected = {}
    for changes in (
        {1: "a", 2: "a", 3: "a", 9: None},
        {1: "b", 2: None, 4: "b"},
        {1: "c", 2: "c", 3: None, 4: None},
        {2: None, 5: "d"},
        {4: "e"},
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.commit(make_df(spark, rows, f"{SCHEMA}, {DELETED} boolean"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert as_dict(table.read(), 1) == expected
    assert len(list(tmp_path.glob("*-snapshot-*"))) == n_snapshots


def test_lookup_prunes_partitions_by_key(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(spark.range(1_000).selectExpr("id AS key", "'old' AS value"))
    for value in ("new", "newer"):
        table.commit(make_df(spark, [(7, value), (8, value)], SCHEMA))
    keys_df = make_df(spark, [(7,)], "key bigint")

    def get_snapshot_dirs(df) -> set[Path]:
        return {
            Path(file).parent for file in list_input_files(df) if "-snapshot-" in file
        }

    assert len(get_snapshot_dirs(table.read())) == 8
    assert len(get_snapshot_dirs(table.lookup(keys_df))) == 1
    assert as_dict(table.lookup(keys_df), 1) == {7: "newer"}
    assert as_dict(table.before(1).lookup(keys_df), 1) == {7: "old"}


def test_lookups_of_any_size_merge_snapshot_digest_and_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "_PAGE_BYTES", 1)
    monkeypatch.setattr(buckets, "_KEYS_PER_SCAN", 70)
    monkeypatch.setattr(buckets, "_MAX_SCANS", 3)
    table, expected = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], 2, 100), {}
    for step in (1, 2, 3, 5):
        changes = dict.fromkeys(range(0, 600, step), f"every {step}")
        table.commit(make_df(spark, changes.items(), SCHEMA))
        expected |= changes
    assert len(list(tmp_path.glob("*-digest-*"))) == 1
    for n_keys in (0, 1, 200, 300):
        keys_df = spark.range(-1, n_keys - 1).toDF("key")
        assert as_dict(table.lookup(keys_df), 1) == {
            key: expected[key] for key in range(n_keys - 1)
        }


@pytest.mark.skipif(
    not Path("/proc/self/io").exists(), reason="needs Linux's count of bytes read"
)
def test_lookup_io_stays_roughly_constant_when_table_grows_tenfold(spark, tmp_path):
    io_stats_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/io")

    def measure_bytes_read(n_rows: int) -> int:
        table = VersionedTable(spark, f"{tmp_path}/{n_rows}", "key bigint", ["key"])
        table.commit(spark.range(n_rows).selectExpr("xxhash64(id) AS key"))
        keys_df = materialize(spark.range(1_000).selectExpr("xxhash64(id) AS key"))
        for _ in ("to load the classes", "to measure"):
            bytes_before = int(io_stats_path.read_text().split()[1])
            assert len(table.lookup(keys_df).collect()) == 1_000
        return int(io_stats_path.read_text().split()[1]) - bytes_before

    small_io = measure_bytes_read(2_000_000)
    large_io = measure_bytes_read(20_000_000)
    assert (
        large_io < 2 * small_io
        and large_io < get_size_bytes(spark, f"{tmp_path}/20000000") / 5
    )


def test_replayed_commit_is_idempotent(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, max_change_sets=2, rewrite_share=100
    )
    for version in (1, 2, 2, 1, 3, 4, 4, 5):
        table.commit(make_df(spark, [(version, "row")], SCHEMA), version)
    assert as_dict(table.read(), 1) == dict.fromkeys(range(1, 6), "row")


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(make_df(spark, [(1, "old")], SCHEMA))
    with pytest.raises(KeyboardInterrupt), new_version(
        spark, table.path, 1, CHANGES
    ) as path:
        make_df(
            spark, [(1, "torn", False)], f"{SCHEMA}, {DELETED} boolean"
        ).write.parquet(path)
        raise KeyboardInterrupt
    assert as_dict(table.read(), 1) == {1: "old"}

    table.commit(make_df(spark, [(1, "new")], SCHEMA), 1)
    assert as_dict(table.read(), 1) == {1: "new"}


def test_cached_result_is_reused_only_for_same_parameters(spark, tmp_path):
    written_paths = []
    paths = [
        get_or_create_result(spark, str(tmp_path), {"k": k}, written_paths.append)
        for k in (4, 4, 3)
    ]
    assert paths == [written_paths[0], written_paths[0], written_paths[1]]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(list_input_files(df)[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_file.exists() and not scoped_file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_background_action_runs_concurrently_and_finishes_before_scratch_cleanup(spark):
    job_continued, results = Event(), []
    with scratch_scope(spark):
        df = materialize(spark.range(3))
        run_in_background(
            spark, lambda: results.append((job_continued.wait(30), df.count()))
        )
        job_continued.set()
    assert results == [(True, 3)]


def test_background_action_error_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        run_in_background(spark, lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_in_background(spark, lambda: 1 / 0)
