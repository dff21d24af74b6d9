"""Headline measures and report datasets over the reporting views.

A measure is an aggregate ``Column`` over one view; ``sliced`` applies any
filter and grouping the dashboard uses.  Over no rows, counts give 0 while
sums, means and ratios give NULL.  Ranked detail lists are numbered by
``ranked``, a distributed row numbering that never moves all rows into one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockledger.plans.views import Tables, vw_inventory_status, vw_receiving_performance, vw_supplier_performance


# ---------------------------------------------------------------- measures
def supplier_measures() -> list[Column]:
    return [
        F.count_distinct("supplier_id").alias("total_suppliers"),
        F.avg("avg_days_over_quoted_lead_time").alias("avg_lead_time_variance"),
        F.sum("total_purchase_orders").cast("bigint").alias("total_purchase_orders"),
        F.sum("total_po_value").cast("decimal(38,2)").alias("total_po_value"),
    ]


def inventory_measures() -> list[Column]:
    return [
        F.count_if(F.col("is_at_stockout_risk")).alias("at_risk_locations"),
        F.sum("quantity_on_hand").cast("bigint").alias("quantity_on_hand"),
    ]


def receiving_measures() -> list[Column]:
    damaged_rejected = F.sum(F.col("quantity_damaged") + F.col("quantity_rejected"))
    gross = F.sum("quantity_received")
    return [
        F.count("receiving_id").alias("receiving_events"),
        F.avg("days_late").cast("double").alias("avg_delivery_variance"),
        F.count_if(F.col("days_late") > 0).alias("late_receiving_events"),
        F.sum("quantity_accepted").cast("bigint").alias("accepted_units"),
        F.sum("quantity_damaged").cast("bigint").alias("damaged_units"),
        F.sum("quantity_rejected").cast("bigint").alias("rejected_units"),
        F.when(gross != 0, damaged_rejected.cast("double") / gross.cast("double")).alias("receipt_exception_rate"),
    ]


def sliced(view: DataFrame, measures: list[Column], by: Sequence[Column | str] = (), where: Column | None = None) -> DataFrame:
    """Measures of ``view`` under a filter and grouping, as a dashboard slicer applies them."""
    v = view.where(where) if where is not None else view
    return v.groupBy(*by).agg(*measures) if by else v.agg(*measures)


def supplier_kpis(t: Tables) -> DataFrame:
    """Supplier count, mean of the rounded supplier variances, order count and ordered value."""
    return sliced(vw_supplier_performance(t), supplier_measures())


def inventory_kpis(t: Tables) -> DataFrame:
    """Positions at stockout risk and total units on hand."""
    return sliced(vw_inventory_status(t), inventory_measures())


def receiving_kpis(t: Tables) -> DataFrame:
    """Receipt count, mean delivery variance, late receipts, outcome units and exception rate."""
    return sliced(vw_receiving_performance(t), receiving_measures())


def sliced_kpis(t: Tables) -> DataFrame:
    """Receiving measures per city and month of receipt."""
    v = vw_receiving_performance(t).withColumn("received_month", F.trunc("received_date", "month"))
    return sliced(v, receiving_measures(), by=["location_city", "received_month"])


def _slices(view: DataFrame, measures: list[Column], fields: list[str]) -> DataFrame:
    """Every measure under every value of every field, in one pass over the view."""
    pairs = [F.struct(F.lit(f).alias("filter_field"), F.col(f).alias("filter_value")) for f in fields]
    key = ["filter_field", "filter_value"]
    wide = sliced(view.select("*", F.inline(F.array(*pairs))), measures, by=key)
    long = [
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in wide.columns if c not in key
    ]
    return wide.select(*key, F.inline(F.array(*long)))


def dashboard_slices(t: Tables) -> DataFrame:
    """Supplier and stock measures under each value of each dashboard filter."""
    suppliers = _slices(vw_supplier_performance(t), supplier_measures(), ["supplier_name", "supplier_status"])
    stock = ["warehouse_name", "location_city", "category", "sku"]
    return suppliers.unionByName(_slices(vw_inventory_status(t), inventory_measures(), stock))


# ---------------------------------------------------------------- report datasets
def ranked(df: DataFrame, order: list[Column], name: str = "rank_position") -> DataFrame:
    """``df`` with positions 1..n in ``order``, numbered without a single-partition window.

    The rows are range-partitioned and sorted once, checkpointed (so the
    partitioning is fixed), counted per partition, and each row's position is
    its partition's offset plus its index inside the partition.  Only one
    count per partition reaches the window over offsets.
    """
    part_bits = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << part_bits) - 1)))
        .checkpoint()
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    out = sorted_rows.join(F.broadcast(offsets), "_part")
    return out.select(
        (F.col("_offset") + F.col("_idx") + 1).cast("int").alias(name), *df.columns
    ).orderBy(name)


def supplier_scorecard(t: Tables) -> DataFrame:
    """Supplier performance ranked from the worst lead-time variance (NULL variances first)."""
    v = vw_supplier_performance(t).drop("supplier_id")
    return ranked(v, [F.desc_nulls_first("avg_days_over_quoted_lead_time"), F.asc("supplier_name")])


def at_risk_detail(t: Tables) -> DataFrame:
    """At-risk positions ranked from the deepest shortfall."""
    v = vw_inventory_status(t).where(F.col("is_at_stockout_risk"))
    cols = [
        "warehouse_name", "location_city", "sku", "product_name", "category",
        "quantity_on_hand", "safety_stock_level", "units_above_safety_stock", "bin_location",
    ]
    order = [F.asc(c) for c in ("units_above_safety_stock", "warehouse_name", "sku", "warehouse_id")]
    return ranked(v, order).select("rank_position", *cols)


def at_risk_by_warehouse(t: Tables) -> DataFrame:
    """At-risk positions per warehouse (same-named warehouses stay apart)."""
    v = vw_inventory_status(t).where(F.col("is_at_stockout_risk"))
    return (
        v.groupBy("warehouse_id", "warehouse_name", "location_city")
        .agg(F.count(F.lit(1)).alias("at_risk_positions"))
        .drop("warehouse_id")
    )


def late_events_by_warehouse(t: Tables) -> DataFrame:
    """Late receipts (days_late > 0) per warehouse."""
    v = vw_receiving_performance(t).where(F.col("days_late") > 0)
    return (
        v.groupBy("warehouse_id", "warehouse_name", "location_city")
        .agg(F.count(F.lit(1)).alias("late_receiving_events"))
        .drop("warehouse_id")
    )


def receipt_quality_by_supplier(t: Tables) -> DataFrame:
    """Accepted, damaged and rejected units per supplier."""
    return vw_receiving_performance(t).groupBy("supplier_name").agg(
        *[F.sum(f"quantity_{k}").cast("bigint").alias(f"{k}_units") for k in ("accepted", "damaged", "rejected")]
    )
