"""Exception reports and reconciliations over the loaded state.

They find what the loads allow but the business rules forbid (orders with
inactive suppliers, orders without lines, status mismatches, receipts on
cancelled orders) and prove the stored tables agree with each other (line
quantities against receipts, balances against the ledger, receipts against
their ledger rows, views against base tables).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockledger.operators.ledger import ADJUSTMENT, OPENING, RECEIPT
from stockledger.plans.views import Tables, line_value, vw_inventory_status, vw_receiving_performance, vw_supplier_performance


def _orders_with_supplier(t: Tables) -> DataFrame:
    s = t["suppliers"].select("supplier_id", "supplier_name", "supplier_status")
    return t["purchase_orders"].join(s, "supplier_id")


def inactive_supplier_orders(t: Tables) -> DataFrame:
    """Stored orders whose supplier's status is not exactly 'Active'."""
    return (
        _orders_with_supplier(t)
        .where(F.col("supplier_status") != "Active")
        .select("po_number", "supplier_name", "supplier_status", "po_status", "order_date")
    )


def orders_without_lines(t: Tables) -> DataFrame:
    """Stored orders with no stored line."""
    return (
        _orders_with_supplier(t)
        .join(t["purchase_order_lines"].select("po_id"), "po_id", "left_anti")
        .select("po_number", "supplier_name", "po_status", "order_date")
    )


def po_status_mismatches(t: Tables) -> DataFrame:
    """Fully Received orders that still have lines with units outstanding."""
    open_lines = (
        t["purchase_order_lines"]
        .where(F.col("quantity_received") < F.col("quantity_ordered"))
        .groupBy("po_id")
        .agg(
            F.count(F.lit(1)).alias("lines_outstanding"),
            F.sum(F.col("quantity_ordered") - F.col("quantity_received")).cast("bigint").alias("units_outstanding"),
        )
    )
    return (
        _orders_with_supplier(t)
        .where(F.col("po_status") == "Fully Received")
        .join(open_lines, "po_id")
        .select("po_number", "supplier_name", "lines_outstanding", "units_outstanding")
    )


def _receipt_keys(t: Tables) -> DataFrame:
    """Receipts with the business keys of their line and warehouse."""
    lines = t["purchase_order_lines"].select("po_line_id", "po_id", "product_id", "unit_cost")
    orders = t["purchase_orders"].select("po_id", "po_number", "po_status")
    return (
        t["receiving_transactions"]
        .join(lines, "po_line_id")
        .join(orders, "po_id")
        .join(t["products"].select("product_id", "sku"), "product_id")
        .join(t["warehouses"].select("warehouse_id", "warehouse_code"), "warehouse_id")
    )


def cancelled_po_receipts(t: Tables) -> DataFrame:
    """RECEIPT ledger rows whose receipt belongs to a cancelled order."""
    ledger = t["inventory_transactions"].where(F.col("transaction_type") == RECEIPT).select(
        F.col("reference_receiving_id").alias("receiving_id"), "quantity_delta"
    )
    return (
        _receipt_keys(t)
        .where(F.col("po_status") == "Cancelled")
        .join(ledger, "receiving_id")
        .select("po_number", "sku", "event_number", "warehouse_code", "quantity_delta")
    )


def line_receipt_reconciliation(t: Tables) -> DataFrame:
    """Per stored line: ordered, recorded received, accepted across receipts, open quantity, flags."""
    per_line = t["receiving_transactions"].groupBy("po_line_id").agg(
        F.count(F.lit(1)).alias("receipt_count"), F.sum("quantity_accepted").alias("accepted_from_receipts")
    )
    lines = (
        t["purchase_order_lines"]
        .join(per_line, "po_line_id", "left")
        .join(t["purchase_orders"].select("po_id", "po_number"), "po_id")
        .join(t["products"].select("product_id", "sku"), "product_id")
    )
    accepted = F.coalesce("accepted_from_receipts", F.lit(0)).cast("bigint")
    return lines.select(
        "po_number",
        "sku",
        "quantity_ordered",
        "quantity_received",
        F.coalesce("receipt_count", F.lit(0)).cast("bigint").alias("receipt_count"),
        accepted.alias("accepted_from_receipts"),
        (F.col("quantity_ordered") - accepted).alias("open_quantity"),
        (accepted > F.col("quantity_ordered")).alias("over_received"),
        (F.col("quantity_received") != accepted).alias("recorded_mismatch"),
    )


def ledger_balance_reconciliation(t: Tables) -> DataFrame:
    """Positions whose stored balance differs from the sum of their ledger rows (or lacks one side)."""
    sums = t["inventory_transactions"].groupBy("warehouse_id", "product_id").agg(
        F.sum("quantity_delta").cast("bigint").alias("ledger_quantity")
    )
    bal = t["inventory_balances"].select("warehouse_id", "product_id", F.col("quantity_on_hand").alias("balance_quantity"))
    j = bal.join(sums, ["warehouse_id", "product_id"], "full_outer")
    differs = ~F.col("balance_quantity").cast("bigint").eqNullSafe(F.col("ledger_quantity"))
    return (
        j.where(differs)
        .join(t["warehouses"].select("warehouse_id", "warehouse_code"), "warehouse_id", "left")
        .join(t["products"].select("product_id", "sku"), "product_id", "left")
        .select(
            "warehouse_code",
            "sku",
            "balance_quantity",
            "ledger_quantity",
            (F.col("ledger_quantity") - F.col("balance_quantity")).alias("difference"),
        )
    )


def receipt_ledger_traceability(t: Tables) -> DataFrame:
    """Accepted receipts whose RECEIPT ledger row is missing, repeated or wrong, and orphan ledger rows."""
    posted = t["inventory_transactions"].where(F.col("transaction_type") == RECEIPT).select(
        F.col("reference_receiving_id").alias("receiving_id"), "quantity_delta"
    )
    refs = (
        posted.where(F.col("receiving_id").isNotNull())
        .groupBy("receiving_id")
        .agg(F.count(F.lit(1)).alias("ledger_rows"), F.sum("quantity_delta").cast("bigint").alias("ledger_quantity"))
    )
    receipts = _receipt_keys(t).select("receiving_id", "po_number", "sku", "event_number", "quantity_accepted")
    orphans = posted.join(receipts, "receiving_id", "left_anti").select(
        *(F.lit(None).cast(receipts.schema[c].dataType).alias(c) for c in ("po_number", "sku", "event_number")),
        F.lit("orphan").alias("issue"),
        F.lit(None).cast(receipts.schema["quantity_accepted"].dataType).alias("quantity_accepted"),
        F.lit(1).cast("bigint").alias("ledger_rows"),
        F.col("quantity_delta").cast("bigint").alias("ledger_quantity"),
    )
    j = receipts.join(refs, "receiving_id", "left")
    n = F.coalesce("ledger_rows", F.lit(0))
    issue = (
        F.when(F.col("quantity_accepted") <= 0, None)
        .when(n == 0, "missing")
        .when(n > 1, "repeated")
        .when(F.col("ledger_quantity") != F.col("quantity_accepted"), "wrong_quantity")
    )
    return (
        j.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            "po_number",
            "sku",
            "event_number",
            "issue",
            "quantity_accepted",
            n.cast("bigint").alias("ledger_rows"),
            "ledger_quantity",
        )
        .unionByName(orphans)
    )


def view_reconciliation(t: Tables) -> DataFrame:
    """Seven checks that the views keep their grain and their totals match the base tables."""
    money = "decimal(38,2)"

    def totals(df: DataFrame, rows: str, **sums: Column | str) -> DataFrame:
        """One row: the row count and the sums, by the names of their checks."""
        added = [F.coalesce(F.sum(x).cast(money), F.lit(0).cast(money)).alias(name) for name, x in sums.items()]
        return df.agg(F.count(F.lit(1)).cast(money).alias(rows), *added)

    views = (
        totals(vw_supplier_performance(t), "supplier_rows", po_count="total_purchase_orders", po_value="total_po_value")
        .crossJoin(totals(vw_inventory_status(t), "inventory_rows", on_hand="quantity_on_hand"))
        .crossJoin(totals(vw_receiving_performance(t), "receiving_rows", accepted="quantity_accepted"))
    )
    bases = (
        totals(t["suppliers"], "supplier_rows")
        .crossJoin(totals(t["purchase_orders"], "po_count"))
        .crossJoin(totals(t["purchase_order_lines"], "line_rows", po_value=line_value()))
        .crossJoin(totals(t["inventory_balances"], "inventory_rows", on_hand="quantity_on_hand"))
        .crossJoin(totals(t["receiving_transactions"], "receiving_rows", accepted="quantity_accepted"))
    )
    checks = [
        F.struct(F.lit(name).alias("check_name"), F.col(f"v.{name}").alias("view_value"), F.col(f"b.{name}").alias("base_value"))
        for name in views.columns
    ]
    both = views.alias("v").crossJoin(bases.alias("b")).select(F.inline(F.array(*checks)))
    return both.withColumn("passed", F.col("view_value") == F.col("base_value"))


def dated_ledger(t: Tables, receipts: DataFrame) -> DataFrame:
    """Ledger rows with ``movement_date``: receipt time for RECEIPT, none for openings, else transaction time.

    ``receipts`` holds receiving_id, received_date and any other columns to attach.  Only RECEIPT
    rows are joined to it, as all others have no receipt and would meet in one partition.
    """
    ledger, is_receipt = t["inventory_transactions"], F.col("transaction_type") == RECEIPT
    keyed = receipts.withColumnsRenamed({"receiving_id": "reference_receiving_id", "received_date": "movement_date"})
    others = ledger.where(~is_receipt).withColumn(
        "movement_date", F.when(F.col("transaction_type") != OPENING, F.col("transaction_date"))
    )
    return ledger.where(is_receipt).join(keyed, "reference_receiving_id", "left").unionByName(others, allowMissingColumns=True)


def inventory_adjustment_rate(t: Tables) -> DataFrame:
    """Per calendar month: ledger rows (openings left out), adjustment rows and their share."""
    led = dated_ledger(t, t["receiving_transactions"].select("receiving_id", "received_date"))
    g = led.where(F.col("transaction_type") != OPENING).groupBy(F.trunc("movement_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.count_if(F.col("transaction_type") == ADJUSTMENT).alias("adjustment_rows")
    )
    return g.select("month", "ledger_rows", "adjustment_rows", (F.col("adjustment_rows") / F.col("ledger_rows")).alias("adjustment_rate"))


def sourced_ledger(t: Tables) -> DataFrame:
    """Dated ledger rows with ``source_ref``, which names what they record, and the ``unit_cost`` of receipts."""
    receipts = _receipt_keys(t).select(
        "receiving_id",
        "received_date",
        F.concat_ws(":", "po_number", "sku", F.col("event_number").cast("string")).alias("_receipt"),
        "unit_cost",
    )
    source = (
        F.when(F.col("transaction_type") == OPENING, F.lit("opening"))
        .when(F.col("transaction_type") == RECEIPT, F.col("_receipt"))
        .otherwise(F.col("transaction_id").cast("string"))
    )
    return dated_ledger(t, receipts).withColumn("source_ref", source)


def stock_movement_history(t: Tables) -> DataFrame:
    """Every ledger row with its source and the running balance of its position.

    The running balance is the opening quantity plus every dated row at or
    before this row's date (ties included).  To keep one hot position from
    landing in a single task, the prefix sum runs in two levels: running
    sums within (position, month) and per-month offsets from a small table of
    month totals, so no window partition is larger than one position-month.
    """
    month = F.coalesce(F.trunc("movement_date", "month"), F.lit("0001-01-01").cast("date"))  # openings come first
    ledger = (
        sourced_ledger(t)
        .select("warehouse_id", "product_id", "transaction_type", "source_ref", "movement_date", "quantity_delta", month.alias("_month"))
        .checkpoint()
    )
    position_month = ["warehouse_id", "product_id", "_month"]
    before = Window.partitionBy("warehouse_id", "product_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ledger.groupBy(*position_month)
        .agg(F.sum("quantity_delta").alias("_total"))
        .select(*position_month, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_prior"))
    )
    within = Window.partitionBy(*position_month).orderBy("movement_date").rangeBetween(Window.unboundedPreceding, 0)
    balance = F.when(F.col("movement_date").isNull(), F.col("quantity_delta")).otherwise(
        F.col("_prior") + F.sum("quantity_delta").over(within)
    )
    return (
        ledger.join(offsets, position_month)
        .withColumn("running_balance", balance.cast("bigint"))
        .join(t["warehouses"].select("warehouse_id", "warehouse_code"), "warehouse_id", "left")
        .join(t["products"].select("product_id", "sku"), "product_id", "left")
        .select("warehouse_code", "sku", "transaction_type", "source_ref", "movement_date", "quantity_delta", "running_balance")
    )
