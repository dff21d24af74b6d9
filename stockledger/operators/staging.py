"""Mapping raw rows onto the stored tables: parsed values, defaults and ids.

``staged_tables`` maps every source row, unfiltered, onto its target table.
Seeds take column defaults for NULL values; extract values are parsed as the
rules parse them (unparseable becomes NULL).  Each row's id and each reference
is derived from business keys by ``key_id``, so references resolve without a
lookup and whether or not the referenced row exists.  The staged tables are
what the integrity audits inspect and what the loaders start from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions import business_key, key_id, parse_date, parse_int, parse_money, parse_timestamp, record_id
from stockledger.sources.extracts import RawTables

# Column defaults of the master tables.
DEFAULT_LEAD_TIME_DAYS = 7
DEFAULT_STATUS = "Active"
DEFAULT_UNIT_OF_MEASURE = "EA"

# Receiving extracts from before goods were inspected have no outcome columns.
ABSENT_OUTCOMES = {"receipt_events": dict.fromkeys(("quantity_accepted", "quantity_damaged", "quantity_rejected"), "0")}


def _ts(run_ts: Column | None) -> Column:
    return run_ts if run_ts is not None else F.localtimestamp()


def _carry(df: DataFrame) -> list[str]:
    """Working columns (named with a leading underscore) pass through staging unchanged."""
    return [c for c in df.columns if c.startswith("_")]


def stage_suppliers(seed: DataFrame) -> DataFrame:
    return seed.select(
        key_id("suppliers", "supplier_name").alias("supplier_id"),
        "supplier_name",
        "contact_email",
        F.coalesce("lead_time_days", F.lit(DEFAULT_LEAD_TIME_DAYS)).alias("lead_time_days"),
        F.coalesce("supplier_status", F.lit(DEFAULT_STATUS)).alias("supplier_status"),
        record_id("supplier_name").alias("_record_key"),
        *_carry(seed),
    )


def stage_products(seed: DataFrame) -> DataFrame:
    return seed.select(
        key_id("products", "sku").alias("product_id"),
        "sku",
        "product_name",
        "category",
        F.coalesce("unit_of_measure", F.lit(DEFAULT_UNIT_OF_MEASURE)).alias("unit_of_measure"),
        F.coalesce("safety_stock_level", F.lit(0)).alias("safety_stock_level"),
        record_id("sku").alias("_record_key"),
        *_carry(seed),
    )


def stage_warehouses(seed: DataFrame) -> DataFrame:
    return seed.select(
        key_id("warehouses", "warehouse_code").alias("warehouse_id"),
        "warehouse_code",
        "warehouse_name",
        "location_city",
        record_id("warehouse_code").alias("_record_key"),
        *_carry(seed),
    )


def stage_departments(seed: DataFrame, run_ts: Column | None = None) -> DataFrame:
    return seed.select(
        key_id("departments", "department_name").alias("department_id"),
        "department_name",
        "department_type",
        F.coalesce("department_status", F.lit(DEFAULT_STATUS)).alias("department_status"),
        _ts(run_ts).alias("created_at"),
        record_id("department_name").alias("_record_key"),
        *_carry(seed),
    )


def stage_employees(roster: DataFrame, run_ts: Column | None = None) -> DataFrame:
    return roster.select(
        key_id("employees", "employee_number").alias("employee_id"),
        "employee_number",
        "first_name",
        "last_name",
        "job_title",
        key_id("departments", "department_name").alias("department_id"),
        key_id("warehouses", "warehouse_code").alias("warehouse_id"),
        F.coalesce("employee_status", F.lit(DEFAULT_STATUS)).alias("employee_status"),
        _ts(run_ts).alias("created_at"),
        record_id("employee_number").alias("_record_key"),
        # resolution inputs kept for the master load
        F.col("department_name").alias("_department_name"),
        F.col("warehouse_code").alias("_warehouse_code"),
        *_carry(roster),
    )


def stage_balances(opening: DataFrame, run_ts: Column | None = None) -> DataFrame:
    return opening.select(
        key_id("inventory_balances", "warehouse_code", "sku").alias("inventory_id"),
        key_id("warehouses", "warehouse_code").alias("warehouse_id"),
        key_id("products", "sku").alias("product_id"),
        F.coalesce("quantity_on_hand", F.lit(0)).alias("quantity_on_hand"),
        "bin_location",
        _ts(run_ts).alias("last_count_date"),
        record_id("warehouse_code", "sku").alias("_record_key"),
        *_carry(opening),
    )


def stage_orders(headers: DataFrame) -> DataFrame:
    return headers.select(
        key_id("purchase_orders", "po_number").alias("po_id"),
        "po_number",
        key_id("suppliers", "supplier_name").alias("supplier_id"),
        parse_date("order_date").alias("order_date"),
        parse_date("expected_delivery_date").alias("expected_delivery_date"),
        "po_status",
        F.lit(None).cast("bigint").alias("created_by_employee_id"),
        record_id("po_number").alias("_record_key"),
        *_carry(headers),
    )


def stage_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        key_id("purchase_order_lines", "po_number", "sku").alias("po_line_id"),
        key_id("purchase_orders", "po_number").alias("po_id"),
        key_id("products", "sku").alias("product_id"),
        parse_int("quantity_ordered").alias("quantity_ordered"),
        parse_int("quantity_received").alias("quantity_received"),
        parse_money("unit_cost").alias("unit_cost"),
        record_id("po_number", "sku").alias("_record_key"),
        *_carry(lines),
    )


def stage_receipts(events: DataFrame) -> DataFrame:
    return events.select(
        key_id("receiving_transactions", "po_number", "sku", "event_number").alias("receiving_id"),
        key_id("purchase_order_lines", "po_number", "sku").alias("po_line_id"),
        key_id("warehouses", "warehouse_code").alias("warehouse_id"),
        parse_int("quantity_received").alias("quantity_received"),
        parse_timestamp("received_date").alias("received_date"),
        F.lit(None).cast("bigint").alias("received_by_employee_id"),
        parse_int("event_number").alias("event_number"),
        parse_int("quantity_accepted").alias("quantity_accepted"),
        parse_int("quantity_damaged").alias("quantity_damaged"),
        parse_int("quantity_rejected").alias("quantity_rejected"),
        record_id("po_number", "sku", "event_number").alias("_record_key"),
        *_carry(events),
    )


def stage_movements(movements: DataFrame) -> DataFrame:
    return movements.select(
        F.col("movement_id").alias("transaction_id"),
        key_id("warehouses", "warehouse_code").alias("warehouse_id"),
        key_id("products", "sku").alias("product_id"),
        "transaction_type",
        "quantity_delta",
        F.lit(None).cast("bigint").alias("reference_receiving_id"),
        "transaction_date",
        "notes",
        F.col("movement_id").cast("string").alias("_record_key"),
        *_carry(movements),
    )


# Source of each staged table.
STAGED_SOURCES = {
    "suppliers": "supplier_seed",
    "products": "product_seed",
    "warehouses": "warehouse_seed",
    "departments": "department_seed",
    "employees": "employee_roster",
    "inventory_balances": "opening_stock",
    "purchase_orders": "po_headers",
    "purchase_order_lines": "po_lines",
    "receiving_transactions": "receipt_events",
    "inventory_transactions": "stock_movements",
}


def staged_tables(raw: RawTables, run_ts: Column | None = None) -> dict[str, DataFrame]:
    """Every raw row mapped onto its target table; no row dropped or merged."""
    return {
        "suppliers": stage_suppliers(raw["supplier_seed"]),
        "products": stage_products(raw["product_seed"]),
        "warehouses": stage_warehouses(raw["warehouse_seed"]),
        "departments": stage_departments(raw["department_seed"], run_ts),
        "employees": stage_employees(raw["employee_roster"], run_ts),
        "inventory_balances": stage_balances(raw["opening_stock"], run_ts),
        "purchase_orders": stage_orders(raw["po_headers"]),
        "purchase_order_lines": stage_lines(raw["po_lines"]),
        "receiving_transactions": stage_receipts(raw["receipt_events"]),
        "inventory_transactions": stage_movements(raw["stock_movements"]),
    }


def conform_to_schema(raw: RawTables) -> DataFrame:
    """Row count of each staged table (equal to its source's row count)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in staged_tables(raw).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Business key columns of each table, in the raw sources.
BUSINESS_KEYS: dict[str, tuple[str, list[str]]] = {
    "suppliers": ("supplier_seed", ["supplier_name"]),
    "products": ("product_seed", ["sku"]),
    "warehouses": ("warehouse_seed", ["warehouse_code"]),
    "departments": ("department_seed", ["department_name"]),
    "employees": ("employee_roster", ["employee_number"]),
    "inventory_balances": ("opening_stock", ["warehouse_code", "sku"]),
    "purchase_orders": ("po_headers", ["po_number"]),
    "purchase_order_lines": ("po_lines", ["po_number", "sku"]),
    "receiving_transactions": ("receipt_events", ["po_number", "sku", "event_number"]),
}


def assign_surrogate_keys(raw: RawTables) -> DataFrame:
    """One row per distinct business key per table with its stable 64-bit id.

    Stock movements keep their own movement_id.  Keys with a NULL part have
    no id and are left out.
    """
    parts = []
    for table, (source, cols) in BUSINESS_KEYS.items():
        parts.append(
            raw[source]
            .select(
                F.lit(table).alias("table_name"),
                business_key(*cols).alias("business_key"),
                key_id(table, *cols).alias("id"),
            )
            .where(F.col("id").isNotNull())
            .distinct()
        )
    parts.append(
        raw["stock_movements"]
        .select(
            F.lit("inventory_transactions").alias("table_name"),
            F.col("movement_id").cast("string").alias("business_key"),
            F.col("movement_id").alias("id"),
        )
        .distinct()
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def id_collisions(keys: DataFrame) -> DataFrame:
    """Ids shared by two different business keys of one table (must be empty)."""
    return (
        keys.groupBy("table_name", "id")
        .agg(F.count_distinct("business_key").alias("keys"))
        .where(F.col("keys") > 1)
    )
