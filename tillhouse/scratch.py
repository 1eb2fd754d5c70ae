"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import NO_SIDECAR_FILE_OPTIONS, Folder, OwnFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_own_folders: dict[str, OwnFolder] = {}
_current_workspace: ContextVar["Workspace | None"] = ContextVar(
    "temporary_space", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine falls back on its disk."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    with _lock:
        checkpoint_dir = get_checkpoint_folder(spark)
        if checkpoint_dir not in _own_folders:
            _own_folders[checkpoint_dir] = Folder(spark, checkpoint_dir).fresh(
                "tillhouse"
            )
            _own_folders[checkpoint_dir].remove_at_exit()
        return _own_folders[checkpoint_dir].location


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _write_and_read_back(rows: DataFrame, location: str) -> DataFrame:
    rows.write.options(**NO_SIDECAR_FILE_OPTIONS).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss, and lets downstream joins be
    planned with the table's actual size instead of an estimate.
    """
    if active_workspace := _current_workspace.get():
        return active_workspace.store(rows, label)
    return _write_and_read_back(rows, scratch_location(rows.sparkSession, label))


class Workspace:
    """Scratch tables scoped to a single job. See :func:`workspace`."""

    def __init__(self, spark: SparkSession):
        self.folder = Folder(spark, _get_application_folder(spark)).fresh("work")

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, but the table is deleted along with the workspace."""
        return _write_and_read_back(
            rows, f"{self.folder.location}/{label}-{uuid.uuid4().hex}"
        )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized inside the block on exit. For jobs that write their own output."""
    temp_workspace = Workspace(spark)
    token = _current_workspace.set(temp_workspace)
    try:
        yield
    finally:
        _current_workspace.reset(token)
        temp_workspace.folder.remove()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that limits the peak disk usage of a job with several large steps.

    Inside the block, Spark deletes each action's shuffle files as soon as the action finishes. The
    workspace's tables are deleted on exit, so any result needed afterwards must be materialized.
    """
    job_workspace = Workspace(spark)
    cleanup_was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield job_workspace
    finally:
        if not cleanup_was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)
        job_workspace.folder.remove()
