"""Reports for planning stock: what to reorder, how fast stock turns and how well demand is met."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockledger.operators.ledger import SHIPMENT, recomputed_balances
from stockledger.plans.reconciliation import dated_ledger, stock_movement_history
from stockledger.plans.views import Tables

# Highest share of demanded products, in percent, that may be short in a month.
STOCKOUT_TARGET = 2


def supplier_fill_rate(t: Tables) -> DataFrame:
    """Per supplier and order month: units ordered, units accepted so far and their ratio."""
    accepted = t["receiving_transactions"].groupBy("po_line_id").agg(F.sum("quantity_accepted").alias("_accepted"))
    return (
        t["purchase_order_lines"]
        .join(accepted, "po_line_id", "left")
        .join(t["purchase_orders"].select("po_id", "supplier_id", F.trunc("order_date", "month").alias("order_month")), "po_id")
        .join(t["suppliers"].select("supplier_id", "supplier_name"), "supplier_id")
        .groupBy("supplier_name", "order_month")
        .agg(
            F.sum("quantity_ordered").cast("bigint").alias("ordered_units"),
            F.coalesce(F.sum("_accepted"), F.lit(0)).cast("bigint").alias("accepted_units"),
        )
        .withColumn("fill_rate", F.col("accepted_units") / F.col("ordered_units"))
    )


def stock_positions(t: Tables) -> DataFrame:
    """The stored balances by warehouse code and SKU; those below zero are marked."""
    return (
        t["inventory_balances"]
        .join(t["warehouses"].select("warehouse_id", "warehouse_code"), "warehouse_id")
        .join(t["products"].select("product_id", "sku"), "product_id")
        .select("warehouse_code", "sku", "quantity_on_hand", "bin_location", (F.col("quantity_on_hand") < 0).alias("below_zero"))
    )


def inventory_aging(t: Tables) -> DataFrame:
    """Units on hand per position and day of arrival, taking the oldest to have left first.

    What is on hand are so the newest inflows. Going back from the newest day, each
    day's inflow counts whole until the stock is used up. Opening stock has no day
    and is oldest. The ledger is summed by position and day first, so the busiest
    position has one row a day and not one a booking.
    """
    ledger = dated_ledger(t, t["receiving_transactions"].select("receiving_id", "received_date")).withColumn(
        "inflow_day", F.to_date("movement_date")
    )
    position = ["warehouse_id", "product_id"]
    daily = ledger.groupBy(*position, "inflow_day").agg(
        F.sum("quantity_delta").alias("_change"), F.sum(F.greatest("quantity_delta", F.lit(0))).alias("_inflow")
    )
    newer = Window.partitionBy(*position).orderBy(F.desc_nulls_last("inflow_day")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("_change").over(Window.partitionBy(*position)) - F.coalesce(F.sum("_inflow").over(newer), F.lit(0))
    latest = ledger.agg(F.max("inflow_day").alias("_latest"))
    return (
        daily.withColumn("remaining_units", F.least("_inflow", left).cast("bigint"))
        .where("remaining_units > 0")
        .crossJoin(F.broadcast(latest))
        .join(t["warehouses"].select("warehouse_id", "warehouse_code"), "warehouse_id")
        .join(t["products"].select("product_id", "sku"), "product_id")
        .select("warehouse_code", "sku", "inflow_day", "remaining_units", F.date_diff("_latest", "inflow_day").alias("age_days"))
    )


def stock_after_movements(t: Tables) -> DataFrame:
    """Every stock position's sum over the whole ledger, whatever its stored balance is."""
    return recomputed_balances(
        t["inventory_balances"], t["inventory_transactions"], t["warehouses"], t["products"], F.localtimestamp()
    )


def inventory_turnover(t: Tables) -> DataFrame:
    """Per product and year: units shipped over the mean month-end stock of all warehouses."""
    shipped = F.when(F.col("transaction_type") == SHIPMENT, -F.col("quantity_delta"))
    monthly = (
        dated_ledger(t, t["receiving_transactions"].select("receiving_id", "received_date"))
        .groupBy("product_id", F.trunc("movement_date", "month").alias("month"))
        .agg(F.sum("quantity_delta").alias("_change"), F.sum(shipped).alias("_shipped"))
        .checkpoint()
    )
    covered = monthly.agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("_months"))
    every_month = monthly.select("product_id").distinct().crossJoin(F.broadcast(covered))
    rows = every_month.select("product_id", F.explode("_months").alias("month")).join(monthly, ["product_id", "month"], "left")
    so_far = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("month"))
    return (
        rows.unionByName(monthly.where(F.col("month").isNull()))  # openings, before all months
        .withColumn("_stock", F.coalesce(F.sum("_change").over(so_far), F.lit(0)))
        .where(F.col("month").isNotNull())
        .groupBy("product_id", F.year("month").alias("year"))
        .agg(F.coalesce(F.sum("_shipped"), F.lit(0)).alias("shipped_units"), F.avg("_stock").alias("avg_stock"))
        .join(t["products"].select("product_id", "sku"), "product_id")
        .select(
            "sku",
            "year",
            "shipped_units",
            "avg_stock",
            F.when(F.col("avg_stock") > 0, F.col("shipped_units") / F.col("avg_stock")).alias("turnover"),
        )
    )


def demand_stockout_rate(t: Tables) -> DataFrame:
    """Per month: products demanded, those short in some warehouse, and their share against the target."""
    demand = stock_movement_history(t).where((F.col("transaction_type") == SHIPMENT) & (F.col("quantity_delta") < 0))
    per_product = demand.groupBy(F.trunc("movement_date", "month").alias("month"), "sku").agg(
        F.min("running_balance").alias("_lowest")
    )
    return (
        per_product.groupBy("month")
        .agg(F.count(F.lit(1)).alias("products_demanded"), F.count_if(F.col("_lowest") < 0).alias("products_short"))
        .withColumn("stockout_rate", 100 * F.col("products_short") / F.col("products_demanded"))
        .withColumn("meets_target", F.col("stockout_rate") < STOCKOUT_TARGET)
    )


def reorder_recommendations(t: Tables) -> DataFrame:
    """Per product: units short of safety stock beyond those on order, with its latest active supplier and cost."""
    shortage = F.greatest(F.col("safety_stock_level").cast("bigint") - F.col("quantity_on_hand"), F.lit(0))
    short = (
        stock_after_movements(t)
        .select("product_id", "quantity_on_hand")
        .join(t["products"], "product_id")
        .groupBy("product_id", "sku", "product_name")
        .agg(F.sum(shortage).alias("shortage_units"))
        .where(F.col("shortage_units") > 0)
    )
    suppliers = t["suppliers"].select("supplier_id", "supplier_name", "supplier_status")
    lines = t["purchase_order_lines"].join(t["purchase_orders"], "po_id").join(suppliers, "supplier_id")
    awaited = F.col("po_status").isin("Open", "Partially Received")
    offer = F.when(F.col("supplier_status") == "Active", F.struct("order_date", "po_number", "supplier_name", "unit_cost"))
    per_product = lines.groupBy("product_id").agg(
        F.sum(F.when(awaited, F.col("quantity_ordered") - F.col("quantity_received"))).alias("_incoming"),
        F.max(offer).alias("_latest"),
    )
    order_units = F.col("shortage_units") - F.col("incoming_units")
    return (
        short.join(per_product, "product_id", "left")
        .withColumn("incoming_units", F.coalesce("_incoming", F.lit(0)).cast("bigint"))
        .withColumn("order_units", order_units)
        .where(F.col("order_units") > 0)
        .select(
            "sku",
            "product_name",
            "shortage_units",
            "incoming_units",
            "order_units",
            "_latest.supplier_name",
            "_latest.unit_cost",
            (F.col("order_units").cast("decimal(20,0)") * F.col("_latest.unit_cost")).cast("decimal(38,2)").alias("order_value"),
        )
    )
