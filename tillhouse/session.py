"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These settings only affect performance; every job returns the same rows under Spark's defaults.
DEFAULT_SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with tuned defaults. If ``master`` is omitted, the one set by ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, so that small ones do not leave the cluster idle.

    If a job fails, its exception is raised only after all running jobs have finished, so nothing is
    still writing when the caller cleans up.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Run ``job`` for each name using :func:`run_concurrently` and return the results keyed by name."""
    return dict(
        zip(names, run_concurrently(spark, *(partial(job, name) for name in names)))
    )
