"""Purges under the delete rules and comparisons with later extracts, on a few rows made up for the tests."""

import pytest

from stockledger.operators.integrity import PRIMARY_KEYS
from stockledger.operators.purge import purge
from stockledger.plans.order_changes import changed_order_rows
from stockledger.sources import schemas
from stockledger.sources.store import TableStore

ROWS = {
    "suppliers": [dict(supplier_id=1, supplier_name="One"), dict(supplier_id=2, supplier_name="Two")],
    "products": [dict(product_id=1, sku="A"), dict(product_id=2, sku="B")],
    "warehouses": [dict(warehouse_id=1, warehouse_code="W")],
    "departments": [dict(department_id=1), dict(department_id=2)],
    "employees": [dict(employee_id=1, department_id=1, warehouse_id=1), dict(employee_id=2, department_id=2)],
    "inventory_balances": [dict(inventory_id=1, warehouse_id=1, product_id=2, quantity_on_hand=4)],
    "purchase_orders": [
        dict(po_id=1, po_number="P1", supplier_id=1, po_status="Open"),
        dict(po_id=2, po_number="P2", supplier_id=2, po_status="Open", created_by_employee_id=1),
        dict(po_id=3, po_number="P3", supplier_id=2),
    ],
    "purchase_order_lines": [
        dict(po_line_id=11, po_id=1, product_id=1, quantity_ordered=12, quantity_received=0),
        dict(po_line_id=21, po_id=2, product_id=1, quantity_ordered=5),
        dict(po_line_id=22, po_id=2, product_id=2, quantity_ordered=5),
    ],
    "receiving_transactions": [
        dict(receiving_id=1, po_line_id=22, warehouse_id=1, event_number=1),
        dict(receiving_id=2, po_line_id=22, warehouse_id=1, event_number=2),
    ],
    "inventory_transactions": [dict(transaction_id=1, warehouse_id=1, product_id=2, reference_receiving_id=1)],
}


@pytest.fixture()
def store(spark, scratch):
    store = TableStore(spark, scratch)
    for table, rows in ROWS.items():
        schema = schemas.STORED[table]
        store.replace(table, spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema))
    return store


def ask(store, **ids):
    requests = {table: store.read(table).where(f"{PRIMARY_KEYS[table]} IN ({', '.join(map(str, wanted))})") for table, wanted in ids.items()}
    return {tuple(row)[:2]: tuple(row)[2:] for row in purge(store, requests).collect()}


def ids(store, table):
    return sorted(row[0] for row in store.read(table).select(PRIMARY_KEYS[table]).collect())


def test_rows_deleted_together_do_not_block_each_other(store):
    found = ask(store, suppliers=[1, 2], purchase_orders=[1, 2], employees=[1], departments=[1, 2])
    assert found == {
        ("suppliers", 1): ("deleted", 0), ("suppliers", 2): ("blocked", 2),
        ("purchase_orders", 1): ("deleted", 0), ("purchase_orders", 2): ("blocked", 2),
        ("employees", 1): ("deleted", 0), ("departments", 1): ("deleted", 0), ("departments", 2): ("blocked", 1),
    }
    assert ids(store, "purchase_order_lines") == [21, 22]  # lines follow only their own order
    assert store.read("purchase_orders").where("created_by_employee_id IS NOT NULL").isEmpty()


def test_any_table_can_be_asked_for(store):
    assert ask(store, products=[1, 2], warehouses=[1]) == {
        ("products", 1): ("blocked", 2), ("products", 2): ("blocked", 3), ("warehouses", 1): ("blocked", 4),
    }
    assert ask(store, purchase_orders=[2], receiving_transactions=[1, 2]) == {
        ("purchase_orders", 2): ("deleted", 0), ("receiving_transactions", 1): ("deleted", 0), ("receiving_transactions", 2): ("deleted", 0),
    }
    assert ids(store, "purchase_order_lines") == [11]
    assert store.read("inventory_transactions").first().reference_receiving_id is None
    assert ask(store, purchase_orders=[2]) == {}


def test_changed_fields_are_named(spark, store):
    headers = [
        ("P1", "One", None, None, "Open", "f"), ("P1", "one", "2024-01-05", "soon", None, "f"), ("P1", "one", "2024-01-05", "soon", None, "g"),
        ("P9", "One", None, None, "Open", "f"), (None, "One", None, None, "Open", "f"),
    ]
    lines = [("P1", "A", "12.0", " 0 ", None, "f"), ("P1", "A", "13", "NA", "2.5", "f"), ("P1", "B", "1", "1", "1", "f")]
    changes = changed_order_rows(
        store, spark.createDataFrame(headers, schemas.PO_HEADERS), spark.createDataFrame(lines, schemas.PO_LINES)
    )
    assert sorted(map(tuple, changes.collect()), key=str) == sorted([
        ("headers", "P1", None, "supplier_name", "One", "one"), ("headers", "P1", None, "order_date", None, "2024-01-05"),
        ("headers", "P1", None, "expected_delivery_date", None, "soon"), ("headers", "P1", None, "po_status", "Open", None),
        ("lines", "P1", "A", "quantity_ordered", "12", "13"), ("lines", "P1", "A", "quantity_received", "0", "NA"),
        ("lines", "P1", "A", "unit_cost", None, "2.50"),
    ], key=str)
    counts = {row.entity: (row.unchanged, row.changed) for row in store.read("order_row_changes", schema=None).collect()}
    assert counts == {"headers": (1, 2), "lines": (1, 1)}
