"""A Spark session tuned for the jobs in this package, and helpers that work on any session.

Results never depend on these settings, so any other session works too.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"

# Static settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Long-running streams checkpoint DataFrames in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With a class loader per session, every stream would recompile all its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for each expression dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster configuration and `spark-submit --conf` can override.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this encoding has Parquet statistics, so time filters skip row groups.
    _TIMESTAMP_TYPE_SETTING: "TIMESTAMP_MICROS",
    # Window and session state grows with the number of tenants, so keep it on disk, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "tallymill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `settings` overrides the startup and default settings."""
    conf = (
        SparkConf()
        .setAppName(name)
        .setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Streaming queries started in the block keep the override."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def compact_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet timestamps as TIMESTAMP_MICROS, unless a type is already set."""
    encoding = (
        spark.conf.get(_TIMESTAMP_TYPE_SETTING, None)
        or DEFAULT_SETTINGS[_TIMESTAMP_TYPE_SETTING]
    )
    return temporary_setting(spark, _TIMESTAMP_TYPE_SETTING, encoding)


@contextmanager
def meanwhile(
    spark: SparkSession, write: Callable[..., Any], *args: Any
) -> Iterator[None]:
    """Run an independent `write(*args)` concurrently with the block, raising if either fails."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(write), *args)
        yield
        future.result()


def run_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], Any]], at_once: int
) -> None:
    """Run independent `writes` on up to `at_once` threads, raising any failure after all finish."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


def get_connector_options(spark: SparkSession, connector: str) -> dict[str, str]:
    """Return the options under `spark.tallymill.<connector>.`, used to keep secrets out of URLs."""
    prefix = f"spark.tallymill.{connector}."
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }
