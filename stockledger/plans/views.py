"""The three reporting views, each with one declared grain.

``t`` is any mapping from stored table name to DataFrame (a ``LoadedState``
or a dict built in a test).  Facts are joined first and dimensions last, so
the small dimension tables are broadcast by Spark's size-checked planner
while order lines and receipts are joined by hash partitioning on their keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions import exact_mean_1dp

Tables = Mapping[str, DataFrame]


def planned_lead_time_days() -> F.Column:
    """Planned lead time of an order: expected delivery date minus order date, in days."""
    return F.datediff("expected_delivery_date", "order_date")


def days_late() -> F.Column:
    """Calendar date of receipt minus the order's expected delivery date (negative is early)."""
    return F.datediff(F.to_date("received_date"), "expected_delivery_date")


def line_value() -> F.Column:
    """Ordered value of a line, exact: quantity_ordered x unit_cost."""
    return F.col("quantity_ordered").cast("decimal(10,0)") * F.col("unit_cost")


def vw_supplier_performance(t: Tables, weight: str = "line") -> DataFrame:
    """One row per supplier: order count, planned lead time, variance against quote, ordered value.

    ``weight='line'`` weighs each order by its number of lines (an order
    without lines weighs 1), the view's standard definition;
    ``weight='po'`` weighs every order once.  Lines are aggregated per order
    before the join, so no line-level row ever reaches the supplier grouping.
    """
    per_order = t["purchase_order_lines"].groupBy("po_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(line_value()).alias("_value")
    )
    orders = t["purchase_orders"].join(per_order, "po_id", "left")
    w = F.coalesce(F.col("_lines"), F.lit(1)) if weight == "line" else F.lit(1)
    days = planned_lead_time_days()
    per_supplier = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_purchase_orders"),
        F.sum(days * w).alias("_days"),
        F.sum(F.when(days.isNotNull(), w)).alias("_n"),
        F.sum("_value").alias("_value"),
    )
    s = t["suppliers"].join(per_supplier, "supplier_id", "left")
    return s.select(
        "supplier_id",
        "supplier_name",
        "supplier_status",
        F.col("lead_time_days").alias("quoted_lead_time_days"),
        F.coalesce("total_purchase_orders", F.lit(0)).cast("bigint").alias("total_purchase_orders"),
        exact_mean_1dp(F.col("_days"), F.col("_n")).alias("avg_planned_lead_time_days"),
        exact_mean_1dp(F.col("_days"), F.col("_n"), F.col("lead_time_days")).alias("avg_days_over_quoted_lead_time"),
        F.col("_value").cast("decimal(38,2)").alias("total_po_value"),
    )


def vw_inventory_status(t: Tables) -> DataFrame:
    """One row per stored balance with its warehouse, product and safety-stock standing."""
    b = t["inventory_balances"]
    w = t["warehouses"].select("warehouse_id", "warehouse_name", "location_city")
    p = t["products"].select("product_id", "sku", "product_name", "category", "safety_stock_level")
    return b.join(w, "warehouse_id").join(p, "product_id").select(
        "warehouse_id",
        "warehouse_name",
        "location_city",
        "product_id",
        "sku",
        "product_name",
        "category",
        "quantity_on_hand",
        "safety_stock_level",
        (F.col("quantity_on_hand") - F.col("safety_stock_level")).alias("units_above_safety_stock"),
        (F.col("quantity_on_hand") <= F.col("safety_stock_level")).alias("is_at_stockout_risk"),
        "bin_location",
        "last_count_date",
    )


def receipts_with_orders(t: Tables) -> DataFrame:
    """Receipts joined to their line and the line's order (the fact-to-fact part of the views)."""
    r = t["receiving_transactions"]
    lines = t["purchase_order_lines"].select("po_line_id", "po_id", "product_id")
    orders = t["purchase_orders"].select("po_id", "po_number", "supplier_id", "order_date", "expected_delivery_date")
    return r.join(lines, "po_line_id").join(orders, "po_id")


def vw_receiving_performance(t: Tables) -> DataFrame:
    """One row per stored receipt with order, supplier, product, warehouse and days late."""
    s = t["suppliers"].select("supplier_id", "supplier_name")
    p = t["products"].select("product_id", "sku", "product_name")
    w = t["warehouses"].select("warehouse_id", "warehouse_name", "location_city")
    return (
        receipts_with_orders(t)
        .join(s, "supplier_id")
        .join(p, "product_id")
        .join(w, "warehouse_id")
        .select(
            "receiving_id",
            "event_number",
            "warehouse_id",
            "warehouse_name",
            "location_city",
            "po_number",
            "supplier_name",
            "sku",
            "product_name",
            "quantity_received",
            "quantity_accepted",
            "quantity_damaged",
            "quantity_rejected",
            "expected_delivery_date",
            "received_date",
            days_late().alias("days_late"),
        )
    )
