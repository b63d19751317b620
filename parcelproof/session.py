"""Spark session creation and configuration for audit jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # One audit generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only if not already set by spark-defaults.conf or spark-submit.
_RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# This much Parquet input produces about 75 MB of shuffle data in the audit's widest stage.
_INPUT_BYTES_PER_PARTITION = 32 * 2**20
_MAX_PARTITIONS = 200_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The library gives the same results on any other session."""
    builder = SparkSession.builder.appName("parcelproof").config(map=_STARTUP_CONFIG)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(conf or {})).getOrCreate()

    defaults = dict(_RUNTIME_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Local files are cheap to open, so even small files are worth splitting across cores.
        defaults["spark.sql.files.openCostInBytes"] = "512k"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count to fit the input size, unless already set.

    Adaptive query execution coalesces the partitions for stages that turn out to be small.
    """
    required = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required > configured and spark.conf.get(_INITIAL_PARTITIONS, None) is None:
        spark.conf.set(_INITIAL_PARTITIONS, str(required))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where executors share the driver's file system."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Override session config within a ``with`` block and restore it on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
