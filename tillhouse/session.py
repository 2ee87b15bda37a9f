"""Spark session creation, configuration and concurrency helpers."""

import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw strings compress about 10x and are expensive to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # A refresh generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scan_lock = threading.Lock()
_scan_users: Counter[SparkSession] = Counter()
_scan_settings: dict[SparkSession, ExitStack] = {}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the warehouse jobs.

    If `cores` is set, run in local mode; otherwise leave the master and partition counts to
    `spark-submit`. The library also works in any other session, regardless of its time zone.
    """
    builder = SparkSession.builder.appName("tillhouse").config(map=SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def register_pickle_by_value(*module_names: str) -> None:
    """Pickle these modules by value, so they do not need to be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def one_file_per_task(spark: SparkSession) -> Iterator[None]:
    """Limit each scan task to one file inside a `with` block. Files may still be split across tasks.

    The setting is reference-counted: if blocks overlap across threads, it is restored when the last exits.
    """
    with _scan_lock:
        if not _scan_users[spark]:
            setting = {
                "spark.sql.files.openCostInBytes": spark.conf.get(
                    "spark.sql.files.maxPartitionBytes"
                )
            }
            _scan_settings[spark] = ExitStack()
            _scan_settings[spark].enter_context(session_settings(spark, setting))
        _scan_users[spark] += 1
    try:
        yield
    finally:
        with _scan_lock:
            _scan_users[spark] -= 1
            if not _scan_users[spark]:
                del _scan_users[spark]
                _scan_settings.pop(spark).close()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after all have finished.
    """
    # Spark stores a running query's ID and settings in the job properties, so each action needs its own copy.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
    return [future.result() for future in futures]
