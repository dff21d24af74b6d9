"""Purging cancelled purchase orders together with their lines.

A cancelled order is deleted with all its lines (the lines cascade) unless
any line has a stored receipt, which restricts the delete and blocks the
whole order.  Nothing else changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.sources.store import TableStore


def plan_deletions(orders: DataFrame, lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per cancelled order: po_id, po_number, outcome ('deleted' or 'blocked'), lines_removed."""
    received = lines.join(receipts.select("po_line_id").distinct(), "po_line_id", "left_semi")
    per_order = lines.groupBy("po_id").agg(F.count(F.lit(1)).alias("_lines"))
    blocked = received.select("po_id").distinct().withColumn("_blocked", F.lit(True))
    return (
        orders.where(F.col("po_status") == "Cancelled")
        .select("po_id", "po_number")
        .join(per_order, "po_id", "left")
        .join(blocked, "po_id", "left")
        .select(
            "po_id",
            "po_number",
            F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("outcome"),
            F.when(F.col("_blocked"), F.lit(0)).otherwise(F.coalesce("_lines", F.lit(0))).cast("bigint").alias(
                "lines_removed"
            ),
        )
    )


def delete_with_dependents(store: TableStore, run_id: str | None = None) -> DataFrame:
    """Delete unblocked cancelled orders and their lines; returns (po_number, outcome, lines_removed)."""
    from stockledger.sources.store import new_run_id

    run_id = run_id or new_run_id()
    orders, lines = store.read("purchase_orders"), store.read("purchase_order_lines")
    plan = store.stage(run_id, "deletions", plan_deletions(orders, lines, store.read("receiving_transactions")))
    doomed = plan.where(F.col("outcome") == "deleted").select("po_id")
    kept_lines = store.write_version("purchase_order_lines", lines.join(doomed, "po_id", "left_anti"))
    kept_orders = store.write_version("purchase_orders", orders.join(doomed, "po_id", "left_anti"))
    store.commit_all({"purchase_order_lines": kept_lines, "purchase_orders": kept_orders})
    return plan.select("po_number", "outcome", "lines_removed")
