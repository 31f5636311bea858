"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_PARALLEL_JOBS = 8

# These do not affect results. They let Spark split every skewed join and build plans faster.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "labcohort", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each job inherits the caller's job group, so cancelling that group cancels them all. Exceptions
    are raised only after all jobs have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]
