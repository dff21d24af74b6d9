"""Table constraints as audits over staged or new rows.

Parquet enforces no constraint, so the checks a database would make at write
time run as jobs instead: required columns, length limits, unique keys,
foreign keys and CHECK predicates.  Each audit returns
``(table_name, constraint_name, record_key)`` rows; loaders run them on the
rows they are about to write and fail before writing on any violation.

Frames passed in carry a ``_record_key`` column (the row's business key as
display text) beside the stored columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.sources.schemas import (
    DEPARTMENT_TYPES,
    EMPLOYEE_STATUSES,
    PO_STATUSES,
    SUPPLIER_STATUSES,
    TRANSACTION_TYPES,
)

VIOLATION_COLUMNS = ["table_name", "constraint_name", "record_key"]

# NOT NULL columns of each table.
REQUIRED: dict[str, list[str]] = {
    "suppliers": ["supplier_name"],
    "products": ["sku", "product_name"],
    "warehouses": ["warehouse_code", "warehouse_name", "location_city"],
    "purchase_orders": ["po_number", "supplier_id", "order_date"],
    "purchase_order_lines": ["po_id", "product_id", "quantity_ordered", "quantity_received", "unit_cost"],
    "receiving_transactions": [
        "po_line_id", "warehouse_id", "event_number",
        "quantity_received", "quantity_accepted", "quantity_damaged", "quantity_rejected",
    ],
    "departments": ["department_name"],
    "employees": ["employee_number", "first_name", "last_name", "job_title", "department_id"],
    "inventory_transactions": ["warehouse_id", "product_id", "transaction_type", "quantity_delta"],
    "inventory_balances": [],
}

# VARCHAR limits, in characters.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "suppliers": {"supplier_name": 150, "contact_email": 100, "supplier_status": 20},
    "products": {"sku": 50, "product_name": 150, "category": 50, "unit_of_measure": 10},
    "warehouses": {"warehouse_code": 10, "warehouse_name": 100, "location_city": 100},
    "departments": {"department_name": 100, "department_type": 50, "department_status": 20},
    "employees": {"employee_number": 25, "first_name": 75, "last_name": 75, "job_title": 100, "employee_status": 20},
    "purchase_orders": {"po_number": 50, "po_status": 20},
    "purchase_order_lines": {},
    "receiving_transactions": {},
    "inventory_balances": {"bin_location": 20},
    "inventory_transactions": {"transaction_type": 20, "notes": 255},
}


def _one_of(column: str, values: Sequence[str]) -> str:
    return f"{column} IN ({', '.join(repr(v) for v in values)})"


# CHECK predicates in SQL; a row violates one only when it is false.
CHECKS: dict[str, dict[str, str]] = {
    "suppliers": {
        "chk_supplier_status": _one_of("supplier_status", SUPPLIER_STATUSES),
        "chk_lead_time": "lead_time_days >= 0",
    },
    "products": {"chk_safety_stock": "safety_stock_level >= 0"},
    "warehouses": {},
    "departments": {"chk_department_type": _one_of("department_type", DEPARTMENT_TYPES)},
    "employees": {"chk_employee_status": _one_of("employee_status", EMPLOYEE_STATUSES)},
    "purchase_orders": {
        "chk_po_status": _one_of("po_status", PO_STATUSES),
        "chk_delivery_date": "expected_delivery_date >= order_date",
    },
    "purchase_order_lines": {
        "chk_quantity_ordered": "quantity_ordered > 0",
        "chk_line_received": "quantity_received >= 0",
        "chk_unit_cost": "unit_cost >= 0",
        "chk_received_vs_ordered": "quantity_received <= quantity_ordered",
    },
    "receiving_transactions": {
        "chk_gross": "quantity_received > 0",
        "chk_outcome_sum": "bigint(quantity_accepted) + quantity_damaged + quantity_rejected = quantity_received",
        "chk_outcomes": "quantity_accepted >= 0 AND quantity_damaged >= 0 AND quantity_rejected >= 0",
    },
    "inventory_balances": {"chk_on_hand": "quantity_on_hand >= 0"},
    "inventory_transactions": {"chk_transaction_type": _one_of("transaction_type", TRANSACTION_TYPES)},
}


def _violation_tests(table: str, columns: bool, check: bool) -> dict[str, str]:
    """The SQL test that finds each violation, by constraint name."""
    broken: dict[str, str] = {}
    if columns:
        broken |= {f"not_null:{c}": f"{c} IS NULL" for c in REQUIRED[table]}
        broken |= {f"max_length:{c}": f"char_length({c}) > {n}" for c, n in MAX_LENGTH[table].items()}
    if check:
        broken |= {name: f"NOT ({predicate})" for name, predicate in CHECKS[table].items()}
    return broken


def violation_names(table: str, columns: bool = True, check: bool = True) -> Column:
    """ARRAY of the constraint names a row of ``table`` violates (column limits and/or checks)."""
    tests = _violation_tests(table, columns, check)
    names = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in tests.items())
    return F.expr(f"array_compact(CAST(array({names}) AS array<string>))")


def _violations(table: str, df: DataFrame, columns: bool, check: bool) -> DataFrame:
    """One row per violation. The names are joined and split again, which Spark compiles, unlike ``array_compact``."""
    tests = _violation_tests(table, columns, check)
    names = F.concat_ws("|", *[F.expr(f"CASE WHEN {test} THEN '{name}' END") for name, test in tests.items()])
    return (
        df.select("_record_key", names.alias("_names"))
        .select(
            F.lit(table).alias("table_name"),
            F.explode_outer(F.when(F.col("_names") != "", F.split("_names", "[|]"))).alias("constraint_name"),
            F.col("_record_key").alias("record_key"),
        )
        .where(F.col("constraint_name") != "")
    )


def _per_row(staged: Mapping[str, DataFrame], columns: bool, check: bool) -> DataFrame | None:
    parts = [_violations(table, df, columns, check) for table, df in staged.items() if table in REQUIRED]
    return reduce(DataFrame.unionByName, parts) if parts else None


def audit_columns(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Required columns that are NULL and text longer than its limit, one row per (row, column)."""
    return _per_row(staged, True, False)


def audit_checks(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking a CHECK predicate, one row per (row, failed check)."""
    return _per_row(staged, False, True)


def audit_rows(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Column and CHECK violations together, in one pass over each table."""
    return _per_row(staged, True, True)


# -- unique keys ---------------------------------------------------------
PRIMARY_KEYS = {
    "suppliers": "supplier_id",
    "products": "product_id",
    "warehouses": "warehouse_id",
    "departments": "department_id",
    "employees": "employee_id",
    "inventory_balances": "inventory_id",
    "purchase_orders": "po_id",
    "purchase_order_lines": "po_line_id",
    "receiving_transactions": "receiving_id",
    "inventory_transactions": "transaction_id",
}
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "purchase_orders": [["po_number"]],
    "inventory_balances": [["warehouse_id", "product_id"]],
    "receiving_transactions": [["po_line_id", "event_number"]],
    "departments": [["department_name"]],
    "employees": [["employee_number"]],
}
# One opening row per stock position.
OPENING_KEY = ["warehouse_id", "product_id"]


def _repeated(df: DataFrame, table: str, keys: list[str], name: str) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("constraint_name"),
            F.concat_ws(":", *[F.col(k).cast("string") for k in keys]).alias("record_key"),
        )
    )


def _already_present(new: DataFrame, existing: DataFrame, table: str, keys: list[str], name: str) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    fresh = new.where(present).select(*keys).distinct()
    return existing.select(*keys).join(fresh, keys, "left_semi").select(
        F.lit(table).alias("table_name"),
        F.lit(name).alias("constraint_name"),
        F.concat_ws(":", *[F.col(k).cast("string") for k in keys]).alias("record_key"),
    )


def _key_sets(table: str) -> list[tuple[list[str], str, str | None]]:
    sets = [([PRIMARY_KEYS[table]], "primary_key", None)]
    sets += [(k, "unique:" + ",".join(k), None) for k in UNIQUE_KEYS.get(table, [])]
    if table == "inventory_transactions":
        sets.append((OPENING_KEY, "unique:" + ",".join(OPENING_KEY), "OPENING_BALANCE"))
    return sets


def audit_unique_keys(
    staged: Mapping[str, DataFrame], existing: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Key values held by two or more rows (one row per value); NULL parts are ignored.

    With ``existing`` (stored rows), also report new key values already stored.
    """
    parts = []
    for table, df in staged.items():
        if table not in PRIMARY_KEYS:
            continue
        for keys, name, only_type in _key_sets(table):
            rows = df.where(F.col("transaction_type") == only_type) if only_type else df
            parts.append(_repeated(rows, table, keys, name))
            if existing is not None and table in existing:
                old = existing[table]
                old = old.where(F.col("transaction_type") == only_type) if only_type else old
                parts.append(_already_present(rows, old, table, keys, name))
    return reduce(DataFrame.unionByName, parts)


# -- foreign keys --------------------------------------------------------
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("inventory_balances", "warehouse_id", "warehouses", "warehouse_id"),
    ("inventory_balances", "product_id", "products", "product_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "created_by_employee_id", "employees", "employee_id"),
    ("purchase_order_lines", "po_id", "purchase_orders", "po_id"),
    ("purchase_order_lines", "product_id", "products", "product_id"),
    ("receiving_transactions", "po_line_id", "purchase_order_lines", "po_line_id"),
    ("receiving_transactions", "warehouse_id", "warehouses", "warehouse_id"),
    ("employees", "department_id", "departments", "department_id"),
    ("employees", "warehouse_id", "warehouses", "warehouse_id"),
    ("inventory_transactions", "warehouse_id", "warehouses", "warehouse_id"),
    ("inventory_transactions", "product_id", "products", "product_id"),
    ("inventory_transactions", "reference_receiving_id", "receiving_transactions", "receiving_id"),
]


# What deleting a parent does to the rows that refer to it; all other references block it.
CASCADE, SET_NULL, RESTRICT = "cascade", "set null", "restrict"
ON_DELETE = {
    ("purchase_order_lines", "po_id"): CASCADE,
    ("purchase_orders", "created_by_employee_id"): SET_NULL,
    ("employees", "warehouse_id"): SET_NULL,
    ("inventory_transactions", "reference_receiving_id"): SET_NULL,
}


def audit_foreign_keys(
    staged: Mapping[str, DataFrame], parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Child rows whose non-NULL reference equals the id of no parent row.

    ``parents`` defaults to ``staged``; loaders pass stored plus new rows.
    """
    parents = parents if parents is not None else staged
    parts = []
    for child, ref, parent, pk in FOREIGN_KEYS:
        if child not in staged or parent not in parents:
            continue
        ids = parents[parent].select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
        parts.append(
            staged[child]
            .where(F.col(ref).isNotNull())
            .join(ids, F.col(ref) == F.col("_pk"), "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit(f"fk:{ref}").alias("constraint_name"),
                F.col("_record_key").alias("record_key"),
            )
        )
    if not parts:
        return staged[next(iter(staged))].sparkSession.createDataFrame([], "table_name string, constraint_name string, record_key string")
    return reduce(DataFrame.unionByName, parts)


def audit_integrity(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Every column, key, reference and check violation of the staged tables."""
    return audit_rows(staged).unionByName(audit_unique_keys(staged)).unionByName(audit_foreign_keys(staged))


class ConstraintViolation(RuntimeError):
    """A load would write rows that break a table constraint; nothing was written."""


def require_no_violations(violations: DataFrame, what: str) -> None:
    """Fail with the first violations if there are any.

    Sorted, all partitions are searched together; a plain limit would look into one, then into four, and so on.
    """
    sample = violations.orderBy(*VIOLATION_COLUMNS).limit(20).collect()
    if sample:
        shown = ", ".join(f"{r.table_name}/{r.constraint_name}/{r.record_key}" for r in sample)
        raise ConstraintViolation(f"{what}: constraint violations, nothing written: {shown}")
