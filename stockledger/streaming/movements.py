"""Daily shipped units and net adjustments per stock position, kept current from the movement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.operators.ledger import ADJUSTMENT, SHIPMENT
from stockledger.sources.schemas import STOCK_MOVEMENTS
from stockledger.streaming.common import file_stream, read_partials, run_to_completion, stream_root, write_partial

KEYS = ["warehouse_code", "sku", "movement_day"]
PARTIAL = T.StructType(
    [
        T.StructField("warehouse_code", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("movement_day", T.DateType()),
        T.StructField("movements", T.LongType()),
        T.StructField("shipped_units", T.LongType()),
        T.StructField("adjustment_net", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def daily_partial(batch: DataFrame) -> DataFrame:
    """Per (position, day) counts of one batch of movements."""
    delta = F.col("quantity_delta").cast("bigint")
    return batch.groupBy("warehouse_code", "sku", F.to_date("transaction_date").alias("movement_day")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.coalesce(F.sum(F.when(F.col("transaction_type") == SHIPMENT, -delta)), F.lit(0)).alias("shipped_units"),
        F.coalesce(F.sum(F.when(F.col("transaction_type") == ADJUSTMENT, delta)), F.lit(0)).alias("adjustment_net"),
    )


def start(movements: DataFrame, root: str):
    """Start the stream: each movement_id once, partials per batch.

    The ids seen so far are kept on disk by RocksDB, as they outgrow an executor's memory.
    """
    movements.sparkSession.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_partial(daily_partial(batch), root, batch_id)

    return (
        movements.dropDuplicates(["movement_id"])
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current_result(spark: SparkSession, root: str) -> DataFrame:
    """The daily table over everything processed so far."""
    return (
        read_partials(spark, root, PARTIAL)
        .groupBy(*KEYS)
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("movements", "shipped_units", "adjustment_net")])
    )


def stock_movement_daily_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process all available movements of ``source_dir`` as a stream and return the daily table."""
    root = stream_root(spark, source_dir, "movement-daily")
    run_to_completion(start(file_stream(spark, source_dir, "stock_movements", STOCK_MOVEMENTS), root))
    return current_result(spark, root)
