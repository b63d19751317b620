"""Collect task input and shuffle metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Input and shuffle write totals, plus the maximum shuffle rows read by a single task."""

    rows_read: int = 0
    bytes_read: int = 0
    most_rows_in_a_task: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0


@contextmanager
def work_done(spark: SparkSession, scratch: Path) -> Iterator[TaskMetrics]:
    """Log Spark events during a ``with`` block. The yielded metrics are populated on exit."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_dir = scratch / f"events-{len(list(scratch.glob('events-*')))}"
    log_dir.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    summary = TaskMetrics()
    try:
        yield summary
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    for line in (log_dir / "work").read_text(encoding="utf-8").splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"'):
            metrics = json.loads(line).get("Task Metrics")
            if metrics:
                summary.rows_read += metrics["Input Metrics"]["Records Read"]
                summary.bytes_read += metrics["Input Metrics"]["Bytes Read"]
                summary.rows_shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                summary.bytes_shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                shuffle_rows_read = metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                summary.most_rows_in_a_task = max(
                    summary.most_rows_in_a_task, shuffle_rows_read
                )
