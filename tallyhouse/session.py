"""SparkSession creation and helpers for reading and overriding session configuration."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than Spark caches by default, so loops would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Guards temporary overrides, since session state is shared by all threads.
_CONF_OVERRIDE_LOCK = threading.RLock()


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes. A negative value means disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot adjust it, e.g. buckets and state stores.

    This is the number of shuffle partitions, except in a local session where that setting is
    unset, which uses one partition per core.
    """
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        return spark.sparkContext.defaultParallelism
    return shuffle_partitions(spark)


@contextmanager
def using_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Temporarily resolve unqualified table names against ``database``."""
    with _CONF_OVERRIDE_LOCK:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(database)
        try:
            yield
        finally:
            spark.catalog.setCurrentDatabase(previous_database)


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, without overriding explicitly set values."""
    with _CONF_OVERRIDE_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
