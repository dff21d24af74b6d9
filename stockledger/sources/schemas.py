"""Declared schemas of every input and stored table.

Nothing is inferred: extracts are read as text and bound by column name, and
every stored table has a fixed schema so an empty table still has its columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
BOOL = T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw extracts: every field is text exactly as it stood in the file.
PO_HEADERS = struct(
    ("po_number", S), ("supplier_name", S), ("order_date", S),
    ("expected_delivery_date", S), ("po_status", S), ("source_file", S),
)
PO_LINES = struct(
    ("po_number", S), ("sku", S), ("quantity_ordered", S), ("quantity_received", S),
    ("unit_cost", S), ("source_file", S),
)
RECEIPT_EVENTS = struct(
    ("po_number", S), ("sku", S), ("event_number", S), ("order_date", S), ("received_date", S),
    ("warehouse_code", S), ("quantity_received", S), ("quantity_accepted", S),
    ("quantity_damaged", S), ("quantity_rejected", S), ("source_file", S),
)

# Seeds of master data, typed.
SUPPLIER_SEED = struct(("supplier_name", S), ("contact_email", S), ("lead_time_days", I), ("supplier_status", S))
PRODUCT_SEED = struct(
    ("sku", S), ("product_name", S), ("category", S), ("unit_of_measure", S), ("safety_stock_level", I)
)
WAREHOUSE_SEED = struct(("warehouse_code", S), ("warehouse_name", S), ("location_city", S))
DEPARTMENT_SEED = struct(("department_name", S), ("department_type", S), ("department_status", S))
EMPLOYEE_ROSTER = struct(
    ("employee_number", S), ("first_name", S), ("last_name", S), ("job_title", S),
    ("department_name", S), ("warehouse_code", S), ("employee_status", S),
)
OPENING_STOCK = struct(("warehouse_code", S), ("sku", S), ("quantity_on_hand", I), ("bin_location", S))
STOCK_MOVEMENTS = struct(
    ("movement_id", L), ("warehouse_code", S), ("sku", S), ("transaction_type", S),
    ("quantity_delta", I), ("transaction_date", TS), ("notes", S),
)

# The tables that arrive daily as extract files.
EXTRACTS = ("po_headers", "po_lines", "receipt_events")

INPUTS: dict[str, T.StructType] = {
    "po_headers": PO_HEADERS,
    "po_lines": PO_LINES,
    "receipt_events": RECEIPT_EVENTS,
    "supplier_seed": SUPPLIER_SEED,
    "product_seed": PRODUCT_SEED,
    "warehouse_seed": WAREHOUSE_SEED,
    "department_seed": DEPARTMENT_SEED,
    "employee_roster": EMPLOYEE_ROSTER,
    "opening_stock": OPENING_STOCK,
    "stock_movements": STOCK_MOVEMENTS,
}

# Stored tables.
SUPPLIERS = struct(
    ("supplier_id", L), ("supplier_name", S), ("contact_email", S), ("lead_time_days", I), ("supplier_status", S)
)
PRODUCTS = struct(
    ("product_id", L), ("sku", S), ("product_name", S), ("category", S), ("unit_of_measure", S),
    ("safety_stock_level", I),
)
WAREHOUSES = struct(("warehouse_id", L), ("warehouse_code", S), ("warehouse_name", S), ("location_city", S))
DEPARTMENTS = struct(
    ("department_id", L), ("department_name", S), ("department_type", S), ("department_status", S),
    ("created_at", TS),
)
EMPLOYEES = struct(
    ("employee_id", L), ("employee_number", S), ("first_name", S), ("last_name", S), ("job_title", S),
    ("department_id", L), ("warehouse_id", L), ("employee_status", S), ("created_at", TS),
)
INVENTORY_BALANCES = struct(
    ("inventory_id", L), ("warehouse_id", L), ("product_id", L), ("quantity_on_hand", I),
    ("bin_location", S), ("last_count_date", TS),
)
PURCHASE_ORDERS = struct(
    ("po_id", L), ("po_number", S), ("supplier_id", L), ("order_date", D), ("expected_delivery_date", D),
    ("po_status", S), ("created_by_employee_id", L),
)
PURCHASE_ORDER_LINES = struct(
    ("po_line_id", L), ("po_id", L), ("product_id", L), ("quantity_ordered", I), ("quantity_received", I),
    ("unit_cost", MONEY),
)
RECEIVING_TRANSACTIONS = struct(
    ("receiving_id", L), ("po_line_id", L), ("warehouse_id", L), ("quantity_received", I),
    ("received_date", TS), ("received_by_employee_id", L), ("event_number", I),
    ("quantity_accepted", I), ("quantity_damaged", I), ("quantity_rejected", I),
)
INVENTORY_TRANSACTIONS = struct(
    ("transaction_id", L), ("warehouse_id", L), ("product_id", L), ("transaction_type", S),
    ("quantity_delta", I), ("reference_receiving_id", L), ("transaction_date", TS), ("notes", S),
)
ISSUES = struct(
    ("dataset", S), ("po_number", S), ("sku", S), ("event_number", S), ("record_id", S),
    ("rule_id", S), ("field", S), ("value", S), ("description", S),
)

STORED: dict[str, T.StructType] = {
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "warehouses": WAREHOUSES,
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "inventory_balances": INVENTORY_BALANCES,
    "purchase_orders": PURCHASE_ORDERS,
    "purchase_order_lines": PURCHASE_ORDER_LINES,
    "receiving_transactions": RECEIVING_TRANSACTIONS,
    "inventory_transactions": INVENTORY_TRANSACTIONS,
}

# Allowed values of the enumerated columns.
SUPPLIER_STATUSES = ["Active", "On Hold", "Inactive"]
PO_STATUSES = ["Open", "Partially Received", "Fully Received", "Cancelled"]
EMPLOYEE_STATUSES = ["Active", "On Leave", "Inactive", "Retired"]
DEPARTMENT_TYPES = ["Operations", "Procurement", "Inventory", "Finance", "IT", "Executive", "Support"]
TRANSACTION_TYPES = ["OPENING_BALANCE", "RECEIPT", "ADJUSTMENT", "SHIPMENT"]
