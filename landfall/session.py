"""Helpers for working with a caller-owned Spark session."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_conf_override_lock = threading.Lock()
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot size, such as streaming state."""
    configured_partitions = spark.conf.get(SHUFFLE_PARTITIONS, None)
    if configured_partitions is not None:
        return int(configured_partitions)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the performance settings that the caller has not already configured.

    Overrides are reference-counted because contexts may overlap across threads. A setting is
    unset when the last context using it exits.
    """
    with _conf_override_lock:
        override_keys = [
            k
            for k in settings
            if (spark, k) in _conf_override_counts or spark.conf.get(k, None) is None
        ]
        for key in override_keys:
            spark.conf.set(key, settings[key])
            _conf_override_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in override_keys:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs use cores left idle by large ones.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
