"""Intermediate tables in the cluster's shared checkpoint folder.

A staged table truncates lineage, survives executor loss and gives the planner accurate size statistics.
Only folders created by this module are ever deleted.
"""

import pickle
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from manchete.sources import files

_MAX_PROBE_TASKS = 256

_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)
_proven_shared: set[tuple[str, str]] = set()


def _is_shared(spark: SparkSession, folder: str) -> bool:
    """Check whether all rows that tasks write to a local path can be read back, as on a shared mount."""
    num_tasks = min(spark.sparkContext.defaultParallelism, _MAX_PROBE_TASKS)
    probe_folder = _make_folder(spark, folder, "trial")
    try:
        return (
            _write_and_reopen(
                spark.range(num_tasks, numPartitions=num_tasks), probe_folder, spark
            ).count()
            == num_tasks
        )
    finally:
        _remove_folder(spark, probe_folder)


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to its warehouse folder.

    On a cluster, a local path is probed once, because writing to executor-local disks silently loses rows.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    folder = folder or spark.conf.get("spark.sql.warehouse.dir")
    if (
        sc.master.partition("[")[0] != "local"
        and (sc.applicationId, folder) not in _proven_shared
    ):
        if files.resolve_hadoop_path(spark, folder)[
            0
        ].getUri().getScheme() == "file" and not _is_shared(spark, folder):
            raise RuntimeError(
                f"Set spark.checkpoint.dir to a folder that every executor can reach, unlike {folder}"
            )
        _proven_shared.add((sc.applicationId, folder))
    return folder


def _make_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = f"{parent.rstrip('/')}/manchete-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def _remove_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, own_folder)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that is deleted when the application or the enclosing `scratch_scope` exits."""
    folder = _make_folder(spark, _get_shared_folder(spark), label)
    if scope := _scope.get():
        scope.callback(_remove_folder, spark, folder)
    return folder


class PickleByValue:
    """Serializes a broadcast value with its class definition, for executors without this package installed."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def scratch_broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value until the application or the enclosing `scratch_scope` exits. Callers must check its size."""
    broadcast = spark.sparkContext.broadcast(PickleByValue(value))
    if scope := _scope.get():
        scope.callback(broadcast.destroy)
    return broadcast


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ExitStack]:
    """Clean up the scratch folders and broadcasts created in this context on exit. Long-lived applications need this.

    To defer cleanup, take ownership by calling `pop_all` on the yielded `ExitStack`.
    """
    with ExitStack() as reset_stack, ExitStack() as scope:
        reset_stack.callback(_scope.reset, _scope.set(scope))
        yield scope


def _write_and_reopen(
    rows: DataFrame, folder: str, spark: SparkSession, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def stage(
    rows: DataFrame,
    label: str,
    read_session: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Eagerly materialize a DataFrame to Parquet and read it back, by default in its own session.

    `options` are passed to the Parquet writer.
    """
    spark = read_session or rows.sparkSession
    return _write_and_reopen(
        rows, scratch_folder(spark, label), spark, **(options or {})
    )


class RollingStage:
    """Checkpoints each state of an iterative computation, keeping only the latest on disk."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state and delete the previous one, which can then no longer be read."""
        spark = rows.sparkSession
        previous_folder, self._folder = self._folder, scratch_folder(spark, self._label)
        staged = _write_and_reopen(rows, self._folder, spark)
        if previous_folder:
            _remove_folder(spark, previous_folder)
        return staged
