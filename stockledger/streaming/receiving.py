"""Streaming jobs over the receiving extract, taking all waiting daily files together.

Orders may arrive after their receipts, so each run reads the orders anew:
alerts join them when the result is read, and the load keeps receipts without
a stored order line and tries them again on later runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions import file_day, parse_date, parse_int, parse_timestamp
from stockledger.operators import loading as LD
from stockledger.operators import quarantine as Q
from stockledger.operators import validation as V
from stockledger.plans import jobs
from stockledger.sources.extracts import RawTables
from stockledger.sources.schemas import RECEIPT_EVENTS
from stockledger.sources.store import TableStore
from stockledger.streaming.common import file_stream, read_partials, run_to_completion, stream_root, write_partial

# A receipt reported more than this many days after it happened is too late to alert on.
ALERT_WINDOW_DAYS = 7

ALERT_PARTIAL = T.StructType(
    [
        T.StructField("po_number", T.StringType()),
        T.StructField("warehouse_code", T.StringType()),
        T.StructField("received_day", T.DateType()),
        T.StructField("receipts", T.LongType()),
        T.StructField("accepted_units", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


COUNTED = T.StructType(
    [
        T.StructField("file_day", T.DateType()),
        T.StructField("digest_a", T.LongType()),
        T.StructField("digest_b", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def timely_rows(batch: DataFrame) -> DataFrame:
    """The distinct rows that count for alerts, with their file's day and a 128-bit digest of all columns."""
    columns = [F.coalesce(F.concat(F.lit("="), name), F.lit("")) for name in batch.columns]  # NULL differs from empty text
    return (
        batch.dropDuplicates()
        .withColumn("received_day", F.to_date(parse_timestamp("received_date")))
        .withColumn("file_day", file_day("source_file"))
        .where(F.col("file_day") <= F.date_add("received_day", ALERT_WINDOW_DAYS))
        .withColumns({"digest_a": F.xxhash64(*columns), "digest_b": F.xxhash64(F.lit("second"), *columns)})
    )


def not_counted_before(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """The rows that no earlier batch held. ``counted`` lies in order of the day, so only the same days are read."""
    days = [day for (day,) in rows.select("file_day").distinct().collect()]
    return rows.join(counted.where(F.col("file_day").isin(days)), ["file_day", "digest_a", "digest_b"], "left_anti")


def alert_partial(rows: DataFrame) -> DataFrame:
    """Per (order, warehouse, day of receipt) counts of the rows that a batch adds."""
    return (
        rows.groupBy("po_number", "warehouse_code", "received_day")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.sum(F.coalesce(parse_int("quantity_accepted"), F.lit(0))).cast("bigint").alias("accepted_units"),
        )
    )


def late_receipt_alert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily receipts and late receipts per warehouse, from the receiving files read as a stream.

    A row counts once, even if its file is delivered again in a later run. For that the digests of
    counted rows are kept by the day of their file.
    """
    raw = RawTables(spark, source_dir)
    root = stream_root(spark, source_dir, "late-receipts-once")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counted = read_partials(spark, root, COUNTED, "counted").where(F.col("batch_id") < batch_id)
        rows = not_counted_before(timely_rows(batch), counted).persist()
        digests = rows.select("file_day", "digest_a", "digest_b").repartitionByRange("file_day").sortWithinPartitions("file_day")
        write_partial(digests, root, batch_id, "counted")
        write_partial(alert_partial(rows), root, batch_id)
        rows.unpersist()

    query = (
        file_stream(spark, source_dir, "receipt_events", RECEIPT_EVENTS)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    issues = V.validate_purchase_orders(raw["po_headers"], raw["po_lines"], raw["supplier_seed"], raw["product_seed"])
    expected = Q.clean_headers(raw["po_headers"], issues).select(
        "po_number", parse_date("expected_delivery_date").alias("_expected")
    )
    is_late = F.col("received_day") > F.col("_expected")
    return (
        read_partials(spark, root, ALERT_PARTIAL)
        .join(expected.where(F.col("_expected").isNotNull()), "po_number")
        .groupBy("warehouse_code", "received_day")
        .agg(
            F.sum("receipts").cast("bigint").alias("receipts"),
            F.sum(F.when(is_late, F.col("receipts")).otherwise(0)).cast("bigint").alias("late_receipts"),
            F.sum("accepted_units").cast("bigint").alias("accepted_units"),
        )
    )


def _load_waiting(raw: RawTables, store: TableStore, root: str) -> None:
    """Load receipts of earlier batches whose order line or warehouse has arrived since."""
    waiting = read_partials(raw.spark, root, RECEIPT_EVENTS, "waiting").select(*RECEIPT_EVENTS.names)
    stored = store.read("receiving_transactions").select(F.col("po_line_id").alias("_pl"), F.col("event_number").alias("_event"))
    ready = (
        LD.resolve_events(waiting, store.read("purchase_order_lines"), store.read("warehouses"))
        .where(F.col("_pl").isNotNull() & F.col("_warehouse_id").isNotNull())
        .withColumn("_event", parse_int("event_number"))
        .join(stored, ["_pl", "_event"], "left_anti")
        .select(*waiting.columns)
    )
    if not ready.isEmpty():
        jobs.load_receiving(raw, store, events=ready, batch=jobs.BATCH)


def receiving_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load receipt events as a stream of daily files onto loaded master data and orders.

    Each micro-batch runs the receiving load with the file day as its batch
    scope: duplicate rules see only their own day, earlier days' receipts
    count as loaded, RECEIPT ledger rows are appended and balances rebuilt.
    The batch's issue log and the receipts that wait for their order are kept
    under its id.  A batch that Spark runs again after a failure goes on from
    what it had staged and adds nothing twice.
    """
    raw = RawTables(spark, source_dir)
    root = stream_root(spark, source_dir, "receiving-load")
    store = TableStore(spark, f"{root}/tables")
    jobs.load_master_data(raw, store)
    jobs.load_purchase_orders(raw, store)
    _load_waiting(raw, store, root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:08d}"
        jobs.load_receiving(raw, store, events=batch, batch=jobs.BATCH, run_id=run_id)
        write_partial(jobs.issue_log(store.staged(run_id, "receiving_issues")), root, batch_id, "issues")
        unresolved = store.staged(run_id, "events_outcome").where(F.col("_outcome") == LD.UNRESOLVED)
        write_partial(unresolved.select(*RECEIPT_EVENTS.names), root, batch_id, "waiting")

    query = (
        file_stream(spark, source_dir, "receipt_events", RECEIPT_EVENTS)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    lines = store.read("purchase_order_lines").select("po_line_id", "po_id", "product_id")
    return (
        store.read("receiving_transactions")
        .join(lines, "po_line_id")
        .join(store.read("purchase_orders").select("po_id", "po_number"), "po_id")
        .join(store.read("products").select("product_id", "sku"), "product_id")
        .join(store.read("warehouses").select("warehouse_id", "warehouse_code"), "warehouse_id")
        .select(
            "po_number",
            "sku",
            "event_number",
            "warehouse_code",
            "received_date",
            "quantity_received",
            "quantity_accepted",
            "quantity_damaged",
            "quantity_rejected",
        )
    )
