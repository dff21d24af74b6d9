"""Analytical queries over the loaded state: stock risk, lead times, open orders, receiving.

Aggregations group on the narrowest key first (per order, per line) and join
dimension attributes afterwards, so hot suppliers or SKUs are absorbed by
map-side partial aggregation instead of skewing a join.  Means that are
reported with one decimal use exact integer sums (``exact_mean_1dp``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockledger.functions import exact_mean_1dp, ratio_1dp
from stockledger.plans.views import (
    Tables,
    days_late,
    line_value,
    planned_lead_time_days,
    receipts_with_orders,
    vw_inventory_status,
    vw_receiving_performance,
)


def stockout_risk(t: Tables) -> DataFrame:
    """Stock positions at or below their product's safety stock, deepest shortfall first."""
    v = vw_inventory_status(t).where(F.col("is_at_stockout_risk"))
    return v.select(
        "warehouse_name",
        "product_name",
        "sku",
        "quantity_on_hand",
        "safety_stock_level",
        (F.col("safety_stock_level") - F.col("quantity_on_hand")).alias("units_below_safety_stock"),
    ).orderBy(F.desc("units_below_safety_stock"), "warehouse_name", "sku")


def supplier_lead_time_variance(t: Tables) -> DataFrame:
    """Per (supplier name, quoted lead time): orders, mean planned lead time and its variance."""
    days = planned_lead_time_days()
    per_supplier = t["purchase_orders"].groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(days).alias("_s"), F.count(days).alias("_n")
    )
    s = t["suppliers"].select("supplier_id", "supplier_name", F.col("lead_time_days").alias("quoted_lead_time_days"))
    g = per_supplier.join(s, "supplier_id").groupBy("supplier_name", "quoted_lead_time_days").agg(
        F.sum("_orders").alias("total_purchase_orders"), F.sum("_s").alias("_s"), F.sum("_n").alias("_n")
    )
    return g.select(
        "supplier_name",
        "quoted_lead_time_days",
        F.col("total_purchase_orders").cast("bigint").alias("total_purchase_orders"),
        exact_mean_1dp(F.col("_s"), F.col("_n")).alias("avg_planned_lead_time_days"),
        exact_mean_1dp(F.col("_s"), F.col("_n"), F.col("quoted_lead_time_days")).alias("avg_days_over_quoted_lead_time"),
    ).orderBy(F.desc_nulls_first("avg_days_over_quoted_lead_time"), "supplier_name")


def weighted_lead_time_variance(t: Tables) -> DataFrame:
    """Company-wide mean of (planned lead time - quoted lead time), every dated order weighted once."""
    s = t["suppliers"].select("supplier_id", "lead_time_days")
    o = t["purchase_orders"].where(F.col("expected_delivery_date").isNotNull()).join(s, "supplier_id")
    g = o.agg(
        F.count(F.lit(1)).alias("purchase_orders"),
        F.sum(planned_lead_time_days() - F.col("lead_time_days")).alias("_s"),
    )
    return g.select("purchase_orders", ratio_1dp(F.col("_s"), F.col("purchase_orders")).alias("weighted_variance"))


OPEN_STATUSES = ["Open", "Partially Received"]


def open_purchase_orders(t: Tables) -> DataFrame:
    """Open and partially received orders with lines: units and value still outstanding."""
    lines = t["purchase_order_lines"].groupBy("po_id").agg(
        F.sum("quantity_ordered").alias("total_units_ordered"),
        F.sum("quantity_received").alias("total_units_received"),
        F.sum((F.col("quantity_ordered") - F.col("quantity_received")).cast("decimal(11,0)") * F.col("unit_cost")).alias(
            "_value"
        ),
    )
    orders = t["purchase_orders"].where(F.col("po_status").isin(OPEN_STATUSES))
    s = t["suppliers"].select("supplier_id", "supplier_name")
    return (
        orders.join(lines, "po_id")
        .join(s, "supplier_id")
        .select(
            "po_number",
            "supplier_name",
            "po_status",
            "expected_delivery_date",
            F.col("total_units_ordered").cast("bigint").alias("total_units_ordered"),
            F.col("total_units_received").cast("bigint").alias("total_units_received"),
            (F.col("total_units_ordered") - F.col("total_units_received")).cast("bigint").alias("units_outstanding"),
            F.col("_value").cast("decimal(38,2)").alias("outstanding_value"),
        )
        .orderBy(F.desc("outstanding_value"), "po_number")
    )


def receiving_bottlenecks(t: Tables) -> DataFrame:
    """Per warehouse name and city: receipts, mean days late and late receipts."""
    w = t["warehouses"].select("warehouse_id", "warehouse_name", "location_city")
    r = receipts_with_orders(t).select("warehouse_id", days_late().alias("days_late"))
    per_wh = r.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("days_late").alias("_s"),
        F.count("days_late").alias("_d"),
        F.count_if(F.col("days_late") > 0).alias("_late"),
    )
    g = per_wh.join(w, "warehouse_id").groupBy("warehouse_name", "location_city").agg(
        F.sum("_n").alias("total_receipts"), F.sum("_s").alias("_s"), F.sum("_d").alias("_d"), F.sum("_late").alias("_late")
    )
    return g.select(
        "warehouse_name",
        "location_city",
        F.col("total_receipts").cast("bigint").alias("total_receipts"),
        exact_mean_1dp(F.col("_s"), F.col("_d")).alias("avg_days_late"),
        F.col("_late").cast("bigint").alias("late_receipt_count"),
    ).orderBy(F.desc_nulls_first("avg_days_late"), "warehouse_name", "location_city")


def inventory_discrepancies(t: Tables, per_line: bool = False) -> DataFrame:
    """Supplier and product groups with a shortfall or damaged or rejected units.

    By default a line is counted once per receipt (its ordered quantity
    repeats for every delivery) and lines without receipts drop out, as the
    standard report defines it.  ``per_line=True`` sums each line's receipts first
    and counts every line once, receipts or not.
    """
    r = t["receiving_transactions"].select(
        "po_line_id", "quantity_accepted", "quantity_damaged", "quantity_rejected", "quantity_received"
    )
    lines = t["purchase_order_lines"].select("po_line_id", "po_id", "product_id", "quantity_ordered")
    if per_line:
        per = r.groupBy("po_line_id").agg(
            *[F.sum(c).alias(c) for c in ("quantity_accepted", "quantity_damaged", "quantity_rejected", "quantity_received")]
        )
        rows = lines.join(per, "po_line_id", "left").fillna(
            0, ["quantity_accepted", "quantity_damaged", "quantity_rejected", "quantity_received"]
        )
    else:
        rows = lines.join(r, "po_line_id")
    per_key = rows.groupBy("po_id", "product_id").agg(
        F.sum("quantity_ordered").alias("o"),
        F.sum("quantity_accepted").alias("a"),
        F.sum("quantity_damaged").alias("d"),
        F.sum("quantity_rejected").alias("r"),
        F.sum("quantity_received").alias("g"),
    )
    orders = t["purchase_orders"].select("po_id", "supplier_id")
    s = t["suppliers"].select("supplier_id", "supplier_name")
    p = t["products"].select("product_id", "sku", "product_name")
    g = (
        per_key.join(orders, "po_id")
        .join(s, "supplier_id")
        .join(p, "product_id")
        .groupBy("supplier_name", "sku", "product_name")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("o", "a", "d", "r", "g")])
    )
    out = g.select(
        "supplier_name",
        "sku",
        "product_name",
        F.col("o").alias("total_ordered"),
        F.col("a").alias("total_accepted"),
        F.col("d").alias("total_damaged"),
        F.col("r").alias("total_rejected"),
        (F.col("o") - F.col("a")).alias("shortfall"),
        ratio_1dp((F.col("d") + F.col("r")) * 100, F.col("g")).alias("pct_never_accepted"),
    )
    return out.where((F.col("shortfall") > 0) | (F.col("total_damaged") + F.col("total_rejected") > 0)).orderBy(
        F.desc_nulls_last("pct_never_accepted"), F.desc("shortfall"), "supplier_name", "sku"
    )


def safety_stock_violations(t: Tables) -> DataFrame:
    """Products strictly below safety stock in at least one warehouse, with how many."""
    v = vw_inventory_status(t).where(F.col("quantity_on_hand") < F.col("safety_stock_level"))
    return v.groupBy("sku", "product_name").agg(F.count(F.lit(1)).alias("warehouses_below"))


def purchasing_trends(t: Tables) -> DataFrame:
    """Monthly spend, units and unit cost per supplier with the change from the previous calendar month."""
    lines = t["purchase_order_lines"].select("po_id", "quantity_ordered", line_value().alias("_v"))
    per_order = lines.groupBy("po_id").agg(F.sum("_v").alias("_v"), F.sum("quantity_ordered").alias("_u"))
    o = t["purchase_orders"].select("po_id", "supplier_id", F.trunc("order_date", "month").alias("order_month"))
    s = t["suppliers"].select("supplier_id", "supplier_name")
    monthly = (
        per_order.join(o, "po_id")
        .groupBy("supplier_id", "order_month")
        .agg(F.sum("_v").alias("spend"), F.sum("_u").alias("units"))
        .join(s, "supplier_id")
    )
    prev = monthly.select(
        F.col("supplier_id").alias("_ps"),
        F.add_months("order_month", 1).alias("_pm"),
        F.col("spend").alias("prev_month_spend"),
    )
    j = monthly.join(prev, (F.col("supplier_id") == F.col("_ps")) & (F.col("order_month") == F.col("_pm")), "left")
    return j.select(
        "supplier_name",
        "order_month",
        F.col("spend").cast("decimal(38,2)").alias("spend"),
        F.col("units").cast("bigint").alias("units"),
        F.when(F.col("units") != 0, F.col("spend").cast("double") / F.col("units")).alias("avg_unit_cost"),
        F.col("prev_month_spend").cast("decimal(38,2)").alias("prev_month_spend"),
        F.when(
            F.col("prev_month_spend") != 0,
            (F.col("spend") - F.col("prev_month_spend")).cast("double") * 100 / F.col("prev_month_spend").cast("double"),
        ).alias("spend_change_pct"),
    )


def supplier_on_time_delivery(t: Tables) -> DataFrame:
    """Per supplier: share of dated receipts delivered on or before the expected date, against 95%."""
    v = vw_receiving_performance(t)
    g = v.groupBy("supplier_name").agg(
        F.count("days_late").alias("dated_receipts"), F.count_if(F.col("days_late") <= 0).alias("on_time_receipts")
    )
    pct = F.when(F.col("dated_receipts") > 0, F.col("on_time_receipts") * 100.0 / F.col("dated_receipts"))
    return g.select(
        "supplier_name", "dated_receipts", "on_time_receipts", pct.alias("on_time_pct"), (pct >= 95).alias("meets_target")
    )


def po_cycle_time(t: Tables) -> DataFrame:
    """Per supplier: days from order to the last receipt of each received order."""
    last = receipts_with_orders(t).groupBy("po_id", "supplier_id", "order_date").agg(
        F.max("received_date").alias("_last")
    )
    s = t["suppliers"].select("supplier_id", "supplier_name")
    cyc = last.join(s, "supplier_id").withColumn("cycle_days", F.datediff(F.to_date("_last"), "order_date"))
    return cyc.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("received_orders"),
        F.avg("cycle_days").alias("avg_cycle_days"),
        F.max("cycle_days").alias("max_cycle_days"),
    )


def inventory_value(t: Tables) -> DataFrame:
    """Stock value by city and category with subtotals per city, per category and a grand total.

    A product's unit cost is its ordered-quantity-weighted mean cost over
    stored lines; a never-ordered product adds no value.
    """
    cost = t["purchase_order_lines"].groupBy("product_id").agg(
        (F.sum(line_value()).cast("double") / F.sum("quantity_ordered").cast("double")).alias("_unit_cost")
    )
    pos = (
        t["inventory_balances"]
        .join(t["warehouses"].select("warehouse_id", "location_city"), "warehouse_id")
        .join(t["products"].select("product_id", "category"), "product_id")
        .join(cost, "product_id", "left")
        .withColumn("_value", F.col("quantity_on_hand") * F.col("_unit_cost"))
    )
    g = pos.cube("location_city", "category").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("_value").alias("stock_value"),
        F.grouping("location_city").alias("_gc"),
        F.grouping("category").alias("_gk"),
    )
    return g.select(
        "location_city",
        "category",
        (F.col("_gc") == 1).alias("city_total"),
        (F.col("_gk") == 1).alias("category_total"),
        "positions",
        "stock_value",
    )


def receiving_delay_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days late per supplier (rank error about n/accuracy)."""
    v = vw_receiving_performance(t).where(F.col("days_late").isNotNull())
    g = v.groupBy("supplier_name").agg(
        F.count(F.lit(1)).alias("dated_receipts"),
        F.percentile_approx("days_late", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(
        "supplier_name",
        "dated_receipts",
        F.col("_q")[0].cast("int").alias("p50_days_late"),
        F.col("_q")[1].cast("int").alias("p90_days_late"),
    )


def distinct_skus_by_city(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Receipts per city and an estimate of the distinct SKUs among them (HyperLogLog++)."""
    v = vw_receiving_performance(t)
    return v.groupBy("location_city").agg(
        F.count(F.lit(1)).alias("receipts"), F.approx_count_distinct("sku", rsd).alias("distinct_skus")
    )


def top_received_skus(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` SKUs with the most accepted units, ties by SKU; a distributed top-k."""
    v = vw_receiving_performance(t)
    g = v.groupBy("sku", "product_name").agg(F.sum("quantity_accepted").cast("bigint").alias("accepted_units"))
    top = g.orderBy(F.desc("accepted_units"), "sku").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("accepted_units"), "sku"))
    return top.select(rank.cast("int").alias("rank_position"), "sku", "product_name", "accepted_units")
