"""Helpers for inspecting Spark physical plans and measuring input and shuffle row counts."""

import json
from collections import Counter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_schemas(df: DataFrame) -> list[dict[str, str]]:
    """Return a mapping of column names to types for each shuffle in the plan."""
    schemas = []
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            fields = json.loads(node.schema().json())["fields"]
            schemas.append({field["name"]: field["type"] for field in fields})
    return schemas


def measure_row_counts(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> Counter:
    """Count rows ``read`` and ``shuffled`` by ``action``, using an event log in a new directory."""
    log_dir.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()

    row_counts = Counter()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            row_counts["read"] += metrics["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
    return row_counts
