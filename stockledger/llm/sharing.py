"""Objects of bounded size that every executor needs, and results that many steps read."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object; the function returned gives it to a task.

    A Python worker unpacks the object once and keeps it for its later tasks,
    with whatever the object has remembered meanwhile.
    """
    sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get() -> T:
        held = sent.value
        if "value" not in held:
            held["value"] = cloudpickle.loads(held["packed"])
        return held["value"]

    return get


def share_briefly(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast one of many objects; a task reads it anew at each call and keeps nothing of it."""
    sent = spark.sparkContext.broadcast(value)

    def get() -> T:
        path = getattr(sent, "_path", None)  # absent where Spark has decrypted the object already
        return sent.load_from_path(path) if path else sent.value

    return get


def written(rows: DataFrame) -> DataFrame:
    """The rows, written once to the session's checkpoint folder and read from there.

    Unlike a checkpoint, the result has its true size in later plans. Loops of joins need that: the
    sizes estimated otherwise multiply from turn to turn.
    """
    spark = rows.sparkSession
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{shared.rstrip('/')}/written-{uuid.uuid4()}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
