"""Loading extracts as they arrive: from comma-separated files, and daily over everything received so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions import file_day, key_id
from stockledger.operators import validation as V
from stockledger.plans import jobs
from stockledger.sources import schemas
from stockledger.sources.extracts import RawTables, write_csv
from stockledger.sources.store import TableStore

DAY = jobs.BATCH
TRIPLE = ["po_number", "sku", "event_number"]


def load_text_extracts(raw: RawTables, store: TableStore, log_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load master data, orders and receipts, and say what became of each extract row.

    Every input is looked at before anything is written, so a missing file or column leaves no trace.
    The issue logs go to ``log_dir`` as comma-separated files, ``po_issues.csv`` and
    ``receiving_issues.csv``, in place of earlier ones, with the rows checked and issues per
    rule in ``issue_counts.csv``. Returns one row per extract with rows_read = quarantined +
    already_loaded + unresolved + loaded.
    """
    raw.require(*schemas.EXTRACTS, "supplier_seed", "product_seed", "warehouse_seed", "department_seed", "employee_roster", "opening_stock")
    jobs.load_master_data(raw, store, run_ts)
    orders = jobs.load_purchase_orders(raw, store, run_ts)
    receipts = jobs.load_receiving(raw, store, run_ts)
    logs = {name: store.read(f"{name}_issue_log", V.ISSUES) for name in ("po", "receiving")}
    for name, log in logs.items():
        write_csv(log, f"{log_dir}/{name}_issues.csv")
    outcomes = ["quarantined", "already_loaded", "unresolved", "loaded"]
    events = receipts.select(F.lit(V.EVENTS).alias("extract"), F.col("events_read").alias("rows_read"), *[F.col(f"events_{o}").alias(o) for o in outcomes])
    report = orders.withColumnRenamed("entity", "extract").unionByName(events)
    checked = report.select(F.col("extract").alias("dataset"), F.col("rows_read").alias("rows_checked"))
    write_csv(V.issue_summary(logs["po"].unionByName(logs["receiving"]), checked), f"{log_dir}/issue_counts.csv")
    return report


def cumulative_daily_load(raw: RawTables, store: TableStore, run_ts: dt.datetime | None = None) -> DataFrame:
    """The tables that daily loads over all rows received so far would leave, in one distributed pass.

    On each day with extract rows, a daily job loads orders and then receipts from all files of
    that and earlier days. A flaw or a repeat that a key has shown stays with it, and master data
    don't change. So each key has only one day on which it can load:

    * an order, on the day it first arrives, with the lines that are there by then;
    * a receipt, on the day when both it and its order line are there.

    What arrives for a key after that day can't change the outcome and is left out here. Stored
    rows stay, so a later call with more files adds what these bring and what still waited for them.
    Master data must be loaded. Returns the stored receipts with the day of arrival and of loading.
    """
    headers, lines, events = (
        raw[table].withColumn(DAY, file_day("source_file")).where(F.col(DAY).isNotNull()) for table in schemas.EXTRACTS
    )
    ordered = headers.where("po_number IS NOT NULL").groupBy("po_number").agg(F.min(DAY).alias("_ordered"))
    jobs.load_purchase_orders(
        raw, store, run_ts,
        headers=headers.join(ordered, "po_number").where(F.col(DAY) == F.col("_ordered")).select(*raw["po_headers"].columns),
        lines=lines.join(ordered, "po_number").where(F.col(DAY) <= F.col("_ordered")).select(*raw["po_lines"].columns),
    )

    stored_lines = store.read("purchase_order_lines").select(F.col("po_line_id").alias("_line"))
    days = (
        events.groupBy(*TRIPLE)
        .agg(F.min(DAY).alias("arrived_day"))
        .join(ordered, "po_number")
        .withColumn("_line", key_id("purchase_order_lines", "po_number", "sku"))
        .join(stored_lines, "_line", "left_semi")
        .select(*TRIPLE, "arrived_day", F.greatest("arrived_day", "_ordered").alias("loaded_day"))
    )
    due = events.join(days, TRIPLE).where(F.col(DAY) <= F.col("loaded_day")).withColumn(DAY, F.col("loaded_day"))
    jobs.load_receiving(raw, store, run_ts, events=due.select(*raw["receipt_events"].columns, DAY), batch=DAY)
    return (
        days.withColumn("receiving_id", key_id("receiving_transactions", *TRIPLE))
        .drop("event_number")
        .join(store.read("receiving_transactions").select("receiving_id", "event_number", "quantity_accepted"), "receiving_id")
        .select(*TRIPLE, "quantity_accepted", "arrived_day", "loaded_day")
    )
