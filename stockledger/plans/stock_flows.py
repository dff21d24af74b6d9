"""Reports that follow units of stock: what shipped goods cost, and which warehouse can help another.

Both match two sequences of units, those given and those taken, so that the
n-th unit taken is the n-th unit given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockledger.operators.ledger import RECEIPT, SHIPMENT
from stockledger.plans.planning import stock_after_movements
from stockledger.plans.reconciliation import sourced_ledger
from stockledger.plans.views import Tables

# Units of one sequence that are matched in one window partition at most.
BLOCK_UNITS = 100_000


def matched_units(given: DataFrame, taken: DataFrame, key: list[str], block_units: int = BLOCK_UNITS) -> DataFrame:
    """Pair the units of two sequences of each key by their number.

    Both inputs have the columns ``key``, ``first`` and ``end`` (a row's units have
    the numbers from ``first`` up to, but not including, ``end``, and a sequence has
    no gaps) and a struct ``what``. One row per run of units with the same origin:
    ``key``, ``given``, ``taken``, ``units`` taken and ``met``, those of them that were
    given. Units that nobody takes are left out.

    Rows are cut at multiples of ``block_units``, so the units of a busy key are spread
    over many tasks, and a task sorts rows instead of comparing them with each other.
    """

    def cut(rows: DataFrame, name: str, other: str, other_type: str) -> DataFrame:
        blocks = F.sequence(F.floor(F.col("first") / block_units), F.floor((F.col("end") - 1) / block_units))
        return (
            rows.where(F.col("end") > F.col("first"))
            .withColumn("_block", F.explode(blocks))
            .select(
                *key,
                "_block",
                F.greatest("first", F.col("_block") * block_units).alias("_at"),
                F.struct(F.least("end", (F.col("_block") + 1) * block_units).alias("end"), "what").alias(name),
                F.lit(None).cast(other_type).alias(other),
            )
        )

    kinds = {name: f"struct<end:bigint,what:{rows.schema['what'].dataType.simpleString()}>" for name, rows in (("given", given), ("taken", taken))}
    starts = cut(given, "given", "taken", kinds["taken"]).unionByName(cut(taken, "taken", "given", kinds["given"]))
    in_order = Window.partitionBy(*key, "_block").orderBy("_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.least("_taken.end", F.coalesce("_next", "_taken.end"))
    met = F.greatest(F.least("_until", "_given.end") - F.col("_at"), F.lit(0))
    return (
        starts.select(
            *key,
            "_at",
            F.lead("_at").over(in_order).alias("_next"),
            F.last("given", ignorenulls=True).over(so_far).alias("_given"),
            F.last("taken", ignorenulls=True).over(so_far).alias("_taken"),
        )
        .withColumn("_until", until)
        .where(F.col("_taken").isNotNull() & (F.col("_until") > F.col("_at")))
        .select(
            *key,
            F.col("_given.what").alias("given"),
            F.col("_taken.what").alias("taken"),
            (F.col("_until") - F.col("_at")).alias("units"),
            F.when(F.col("_given").isNull(), 0).otherwise(met).alias("met"),
        )
    )


def shipment_costs(t: Tables) -> DataFrame:
    """Per month and position: units shipped and their purchase cost, the oldest units leaving first.

    A unit costs what its order line says if it came with a receipt; others have no
    known cost. Adjustments take units as well, but only shipments are reported.
    Units are numbered within months, with the sums of earlier months added, so the
    busiest position is not numbered by one task.
    """
    position = ["warehouse_id", "product_id"]
    month = F.trunc("movement_date", "month")
    ledger = (
        sourced_ledger(t)
        .where(F.col("quantity_delta") != 0)
        .select(
            *position,
            "transaction_type",
            "source_ref",
            "movement_date",
            month.alias("month"),
            F.abs(F.col("quantity_delta").cast("bigint")).alias("_units"),
            (F.col("quantity_delta") > 0).alias("_inflow"),
            F.when(F.col("transaction_type") == RECEIPT, F.col("unit_cost")).alias("unit_cost"),
            F.coalesce(month, F.lit("0001-01-01").cast("date")).alias("_month"),  # opening stock comes first
        )
        .checkpoint()
    )
    part = [*position, "_inflow", "_month"]
    before = Window.partitionBy(*position, "_inflow").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ledger.groupBy(*part)
        .agg(F.sum("_units").alias("_total"))
        .select(*part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_prior"))
    )
    within = Window.partitionBy(*part).orderBy("movement_date", "source_ref").rowsBetween(Window.unboundedPreceding, 0)
    numbered = (
        ledger.withColumn("_sum", F.sum("_units").over(within))
        .join(offsets, part)
        .withColumn("end", F.col("_prior") + F.col("_sum"))
        .withColumn("first", F.col("end") - F.col("_units"))
    )
    given = numbered.where("_inflow").select(*position, "first", "end", F.struct("unit_cost").alias("what"))
    taken = numbered.where("NOT _inflow").select(*position, "first", "end", F.struct("transaction_type", "month").alias("what"))
    cost = F.col("given.unit_cost")
    return (
        matched_units(given, taken, position)
        .where(F.col("taken.transaction_type") == SHIPMENT)
        .groupBy(F.col("taken.month").alias("month"), *position)
        .agg(
            F.sum("units").alias("shipped_units"),
            F.sum(F.when(cost.isNotNull(), F.col("met")).otherwise(0)).alias("costed_units"),
            F.coalesce(F.sum(F.col("met").cast("decimal(20,0)") * cost), F.lit(0)).cast("decimal(38,2)").alias("shipped_cost"),
        )
        .join(t["warehouses"].select("warehouse_id", "warehouse_code"), "warehouse_id")
        .join(t["products"].select("product_id", "sku"), "product_id")
        .select("month", "warehouse_code", "sku", "shipped_units", "costed_units", "shipped_cost")
    )


def transfers(positions: DataFrame) -> DataFrame:
    """Moves of stock between warehouses, from (sku, warehouse_code, quantity_on_hand, safety_stock_level).

    The largest shortage of a product is served first and the largest surplus gives
    first; equal ones go by warehouse code. A product has one row a warehouse at most.
    """
    over = F.col("quantity_on_hand").cast("bigint") - F.col("safety_stock_level")
    largest_first = (
        Window.partitionBy("sku", "_gives").orderBy(F.desc("_units"), "warehouse_code").rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = (
        positions.select("sku", F.struct("warehouse_code").alias("what"), "warehouse_code", F.abs(over).alias("_units"), (over > 0).alias("_gives"))
        .where(F.col("_units") > 0)
        .withColumn("end", F.sum("_units").over(largest_first))
        .withColumn("first", F.col("end") - F.col("_units"))
        .select("sku", "_gives", "first", "end", "what")
    )
    # a pair that lies in two blocks has a row in each
    return (
        matched_units(ranked.where("_gives"), ranked.where("NOT _gives"), ["sku"])
        .where(F.col("met") > 0)
        .groupBy("sku", F.col("given.warehouse_code").alias("from_warehouse_code"), F.col("taken.warehouse_code").alias("to_warehouse_code"))
        .agg(F.sum("met").alias("units"))
    )


def transfer_recommendations(t: Tables) -> DataFrame:
    """Stock to move between warehouses, so that surplus above safety stock covers shortages before anything is ordered."""
    return transfers(
        stock_after_movements(t)
        .select("warehouse_id", "product_id", "quantity_on_hand")
        .join(t["warehouses"].select("warehouse_id", "warehouse_code"), "warehouse_id")
        .join(t["products"].select("product_id", "sku", "safety_stock_level"), "product_id")
    )
