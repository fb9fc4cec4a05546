"""Helper for measuring a Spark job's shuffle write size."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job with a dedicated event log and return the total shuffle bytes written."""
    jvm = spark.sparkContext._jvm
    sc = spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            job()
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open(encoding="utf-8") as event_log:
            task_metrics = filter(
                None, (json.loads(line).get("Task Metrics") for line in event_log)
            )
            return sum(
                metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                for metrics in task_metrics
            )
