"""Stored orders against what arrives later: changed extract rows and received units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions import is_blank, parse_date, parse_int, parse_money
from stockledger.operators.loading import stored_columns
from stockledger.sources.store import TableStore

# How each extract column is read before it is compared; other columns compare as they stand.
_PARSED = {
    "order_date": parse_date,
    "expected_delivery_date": parse_date,
    "quantity_ordered": parse_int,
    "quantity_received": parse_int,
    "unit_cost": parse_money,
}


def _as_text(field: str) -> Column:
    """An extract value as text in the form of stored ones; malformed values stay as they are and blank ones are NULL."""
    if field not in _PARSED:
        return F.col(field)
    return F.coalesce(_PARSED[field](field).cast("string"), F.when(~is_blank(field), F.col(field)))


def _differences(extract: DataFrame, stored: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Extract rows whose key is stored, each with the fields in which it differs."""
    values = stored.select(*keys, *[F.col(field).cast("string").alias(f"_{field}") for field in fields])
    pairs = [
        F.when(
            ~_as_text(field).eqNullSafe(F.col(f"_{field}")),
            F.struct(F.lit(field).alias("field"), F.col(f"_{field}").alias("stored_value"), _as_text(field).alias("extract_value")),
        )
        for field in fields
    ]
    return extract.join(values, keys).select(*keys, F.array_compact(F.array(*pairs)).alias("changes"))


def changed_order_rows(store: TableStore, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Where later extract rows differ from the stored orders and lines with their keys, field by field.

    The load skips such rows. Numbers and dates compare by value, text exactly, and NULL differs from any value. How
    many of the skipped rows are unchanged and changed is written as the table ``order_row_changes``. Returns the distinct
    differences: (entity, po_number, sku, field, stored_value, extract_value).
    """
    orders = store.read("purchase_orders")
    named = orders.join(store.read("suppliers").select("supplier_id", "supplier_name"), "supplier_id")
    skus = store.read("products").select("product_id", "sku")
    placed = store.read("purchase_order_lines").join(orders.select("po_id", "po_number"), "po_id").join(skus, "product_id")
    compared = (
        _differences(headers, named, ["po_number"], ["supplier_name", "order_date", "expected_delivery_date", "po_status"])
        .select(F.lit("headers").alias("entity"), "po_number", F.lit(None).cast("string").alias("sku"), "changes")
        .unionByName(
            _differences(lines, placed, ["po_number", "sku"], ["quantity_ordered", "quantity_received", "unit_cost"])
            .select(F.lit("lines").alias("entity"), "po_number", "sku", "changes")
        )
    )
    is_changed = F.size("changes") > 0
    counts = compared.groupBy("entity").agg(F.count_if(~is_changed).alias("unchanged"), F.count_if(is_changed).alias("changed"))
    store.replace("order_row_changes", counts)
    return compared.select("entity", "po_number", "sku", F.inline("changes")).distinct()


def update_orders_from_receipts(store: TableStore) -> DataFrame:
    """Set each stored line's received units to those accepted by its receipts, and each order's status to match.

    A line takes at most the units ordered; lines with more are written as the table ``over_received_lines``. An order is
    Fully Received when all its lines are, Open when none has any unit, else Partially Received. Cancelled orders
    and those without lines keep their status. Returns one row per order; a second run changes nothing.
    """
    orders, lines = store.read("purchase_orders"), store.read("purchase_order_lines")
    accepted = store.read("receiving_transactions").groupBy("po_line_id").agg(F.sum("quantity_accepted").alias("_sum"))
    counted = lines.join(accepted, "po_line_id", "left").withColumn("_accepted", F.coalesce("_sum", F.lit(0)))
    counted = counted.withColumn("_received", F.least("_accepted", "quantity_ordered").cast("int"))
    excess = F.col("_accepted") - F.col("_received")
    per_order = counted.groupBy("po_id").agg(
        F.count_if(F.col("_received") != F.col("quantity_received")).alias("lines_changed"),
        F.sum(F.col("quantity_ordered") - F.col("_received")).cast("bigint").alias("units_outstanding"),
        F.sum(excess).cast("bigint").alias("excess_units"),
        F.sum("_received").alias("_units"),
    )
    status = (
        F.when((F.col("po_status") == "Cancelled") | F.col("_units").isNull(), F.col("po_status"))
        .when(F.col("units_outstanding") == 0, "Fully Received")
        .when(F.col("_units") == 0, "Open")
        .otherwise("Partially Received")
    )
    updated = orders.join(per_order, "po_id", "left").withColumn("_status", status)
    report = updated.select(
        "po_number", F.col("po_status").alias("old_status"), F.col("_status").alias("new_status"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("lines_changed", "units_outstanding", "excess_units")],
    )
    written = {
        "order_updates": report,
        "over_received_lines": counted.where(excess > 0).select("po_line_id", "po_id", "product_id", excess.alias("excess_units")),
        "purchase_order_lines": stored_columns(counted.withColumn("quantity_received", F.col("_received")), "purchase_order_lines"),
        "purchase_orders": stored_columns(updated.withColumn("po_status", F.col("_status")), "purchase_orders"),
    }
    store.commit_all({table: store.write_version(table, rows) for table, rows in written.items()})
    return store.read("order_updates", report.schema)
