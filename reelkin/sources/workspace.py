"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that is read several times is written there as Parquet. Unlike a cache, it outlives any
executor and holds no memory. It also tells the planner its true size, so a join with it is
broadcast only when it is small, and is otherwise open to adaptive skew splitting.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from reelkin.session import submit_action
from reelkin.sources.filesystem import resolve_hadoop_path

Job = TypeVar("Job", bound=Callable)

_PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"


class _ScratchScope(NamedTuple):
    folder: str
    pool: ThreadPoolExecutor
    side_actions: list[Future]


_current_scope: ContextVar[_ScratchScope | None] = ContextVar("scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reelkin-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """A path under the shared folder that nothing has used yet."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit.

    Jobs and micro-batches run in this scope so that scratch data does not accumulate.
    """
    scope = _ScratchScope(new_output_path(spark, "scratch"), ThreadPoolExecutor(), [])
    token = _current_scope.set(scope)
    try:
        with scope.pool:
            yield
        for future in scope.side_actions:
            future.result()
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scope.folder)
        fs.delete(hadoop_path, True)


def run_in_background(spark: SparkSession, action: Callable[[], Any]) -> None:
    """Run an action without blocking the job, discarding its result.

    The enclosing ``scratch_scope`` waits for the action and propagates any exception. Outside a
    scope, the action runs synchronously.
    """
    if scope := _current_scope.get():
        scope.side_actions.append(submit_action(spark, scope.pool, action))
    else:
        action()


def scoped(job: Job) -> Job:
    """Wrap a job in its own ``scratch_scope``. Its first argument must be the SparkSession."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that the enclosing ``scratch_scope``, if any, deletes on exit."""
    if scope := _current_scope.get():
        return f"{scope.folder}/{uuid.uuid4().hex}"
    return new_output_path(spark, "scratch")


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to Parquet with writer ``options`` and read them back to truncate lineage.

    The table is deleted when the enclosing ``scratch_scope`` exits, or else on application exit.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    # IDs and sums have high cardinality, so dictionary encoding only pays off for string columns.
    dictionary_options = {
        f"{_PARQUET_DICTIONARY_KEY}#{name}": True
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    writer = (rows.hint("rebalance", partition_by) if partition_by else rows).write
    writer.options(
        **{_PARQUET_DICTIONARY_KEY: False}, **dictionary_options, **options
    ).parquet(path, None, partition_by)
    if not _current_scope.get():
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)
