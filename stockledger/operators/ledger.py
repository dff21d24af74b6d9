"""The append-only stock ledger and the balances derived from it.

Every stock change is a ledger row: one OPENING_BALANCE per stock position,
one RECEIPT per stored receipt with accepted units, and SHIPMENT or
ADJUSTMENT rows from the movement feed.  Ledger ids are hashes of what the
row records, so computing the same rows twice gives the same ids and an anti
join on the id makes every posting idempotent.  Balances are always the full
ledger sum per position, so they repair themselves after any failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions import key_id

OPENING, RECEIPT, SHIPMENT, ADJUSTMENT = "OPENING_BALANCE", "RECEIPT", "SHIPMENT", "ADJUSTMENT"
NOTES_LIMIT = 255


def opening_entries(balances: DataFrame, ledger: DataFrame, run_ts: Column) -> DataFrame:
    """One OPENING_BALANCE row per balance whose position has no ledger row of any type.

    Guarding on any ledger row (receipts included) means a position seeded
    once, or first touched by a receipt, is never seeded again.
    """
    touched = ledger.select("warehouse_id", "product_id")
    return balances.join(touched, ["warehouse_id", "product_id"], "left_anti").select(
        key_id("inventory_transactions", F.lit(OPENING), "warehouse_id", "product_id").alias("transaction_id"),
        "warehouse_id",
        "product_id",
        F.lit(OPENING).alias("transaction_type"),
        F.col("quantity_on_hand").alias("quantity_delta"),
        F.lit(None).cast("bigint").alias("reference_receiving_id"),
        run_ts.alias("transaction_date"),
        F.lit(None).cast("string").alias("notes"),
    )


def receipt_entries(receipts: DataFrame, lines: DataFrame | None, ledger: DataFrame, run_ts: Column) -> DataFrame:
    """One RECEIPT row per receipt with accepted units that no ledger row references yet.

    The warehouse is the receipt's and the product is its order line's. Without ``lines``,
    the receipts carry their line's ``product_id`` already.
    """
    posted = ledger.where(F.col("reference_receiving_id").isNotNull()).select(
        F.col("reference_receiving_id").alias("receiving_id")
    )
    pending = receipts.where(F.col("quantity_accepted") > 0).join(posted, "receiving_id", "left_anti")
    if lines is not None:
        pending = pending.join(lines.select("po_line_id", "product_id"), "po_line_id")
    return pending.select(
        key_id("inventory_transactions", F.lit(RECEIPT), "receiving_id").alias("transaction_id"),
        "warehouse_id",
        "product_id",
        F.lit(RECEIPT).alias("transaction_type"),
        F.col("quantity_accepted").alias("quantity_delta"),
        F.col("receiving_id").alias("reference_receiving_id"),
        run_ts.alias("transaction_date"),
        F.lit(None).cast("string").alias("notes"),
    )


def movement_entries(
    movements: DataFrame, warehouses: DataFrame, products: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Shipments and adjustments that resolve exactly and were not posted before.

    Only the exact types SHIPMENT and ADJUSTMENT post; the movement keeps its
    own id, so a movement delivered twice posts once.  Notes keep their first
    255 characters.
    """
    wh = warehouses.select("warehouse_code", "warehouse_id")
    pr = products.select("sku", "product_id")
    posted = ledger.select(F.col("transaction_id").alias("movement_id"))
    return (
        movements.where(F.col("transaction_type").isin(SHIPMENT, ADJUSTMENT))
        .dropDuplicates(["movement_id"])
        .join(wh, "warehouse_code")
        .join(pr, "sku")
        .join(posted, "movement_id", "left_anti")
        .select(
            F.col("movement_id").alias("transaction_id"),
            "warehouse_id",
            "product_id",
            "transaction_type",
            "quantity_delta",
            F.lit(None).cast("bigint").alias("reference_receiving_id"),
            "transaction_date",
            F.substring("notes", 1, NOTES_LIMIT).alias("notes"),
            "warehouse_code",
            "sku",
        )
    )


def recomputed_balances(
    balances: DataFrame, ledger: DataFrame, warehouses: DataFrame, products: DataFrame, run_ts: Column
) -> DataFrame:
    """The full balance table after setting every ledger position to its ledger sum.

    Stored positions keep their id and bin; new positions get a key-derived id
    and no bin; positions without ledger rows are unchanged.  The ledger is
    aggregated per position with map-side partial sums before the join, so a
    hot position costs no more than any other.
    """
    sums = ledger.groupBy("warehouse_id", "product_id").agg(F.sum("quantity_delta").alias("_ledger_qty"))
    joined = balances.join(sums, ["warehouse_id", "product_id"], "full_outer")
    codes = (
        joined.where(F.col("inventory_id").isNull())
        .join(warehouses.select("warehouse_id", "warehouse_code"), "warehouse_id", "left")
        .join(products.select("product_id", "sku"), "product_id", "left")
        .withColumn("inventory_id", key_id("inventory_balances", "warehouse_code", "sku"))
        .drop("warehouse_code", "sku")
    )
    merged = joined.where(F.col("inventory_id").isNotNull()).unionByName(codes)
    has_ledger = F.col("_ledger_qty").isNotNull()
    return merged.select(
        "inventory_id",
        "warehouse_id",
        "product_id",
        F.when(has_ledger, F.col("_ledger_qty").cast("int")).otherwise(F.col("quantity_on_hand")).alias(
            "quantity_on_hand"
        ),
        "bin_location",
        F.when(has_ledger, run_ts).otherwise(F.col("last_count_date")).alias("last_count_date"),
    )
