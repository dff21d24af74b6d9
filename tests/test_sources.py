"""CSV issue logs round-trip exactly; the store replaces and appends as documented."""

from collections import Counter
from pathlib import Path

import pytest

from stockledger.operators.validation import check_receiving_quantity_mismatch
from stockledger.plans.state import _fingerprint
from stockledger.sources import schemas
from stockledger.sources.extracts import MissingInputError, RawTables, read_csv, write_csv
from stockledger.sources.listing import is_folder, list_files
from stockledger.sources.store import TableStore
from stockledger.streaming.common import file_stream


def test_issue_log_csv_round_trip(spark, scratch):
    rows = [
        ("headers", "PO-1", None, None, "PO-1", "RULE-001", "supplier_name", None, "supplier name is missing"),
        ("lines", "PO-2", "SKU, with comma", None, "PO-2:SKU, with comma", "FK-product_sku", "sku", "SKU, with comma", "x"),
        ("lines", None, "", None, ":", "SCHEMA-chk_unit_cost", "unit_cost", "", 'quote " inside'),
    ]
    log = spark.createDataFrame(rows, schemas.ISSUES)
    write_csv(log, f"{scratch}/log")
    back = read_csv(spark, f"{scratch}/log", schemas.ISSUES)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, log.collect()))


def test_store_replace_and_append(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.read("purchase_orders").count() == 0
    store.replace("notes", spark.createDataFrame([(1,)], "n int"))
    store.replace("notes", spark.createDataFrame([(2,), (3,)], "n int"))
    assert sorted(r.n for r in store.read("notes", schema=None).collect()) == [2, 3]
    store.append("notes", spark.createDataFrame([(4,)], "n int"))
    assert sorted(r.n for r in TableStore(spark, scratch).read("notes", schema=None).collect()) == [2, 3, 4]


def test_folders_are_seen_by_address_too(spark, scratch):
    address = f"file://{scratch}"
    assert list_files(spark, f"{address}/none") == []
    spark.range(3).write.parquet(f"{address}/receipt_events.parquet")
    assert is_folder(spark, f"{address}/receipt_events.parquet")
    before = _fingerprint(spark, address, ("orders",))
    spark.range(1).write.mode("append").parquet(f"{address}/receipt_events.parquet")
    assert _fingerprint(spark, address, ("orders",)) != before
    stream = file_stream(spark, address, "receipt_events", spark.range(1).schema)
    query = stream.writeStream.format("memory").queryName("seen").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("seen").count() == 4
    with pytest.raises(MissingInputError):
        file_stream(spark, address, "stock_movements", spark.range(1).schema)


def test_csv_extract_binds_columns_by_name_and_takes_the_file_name(spark, scratch):
    folder = Path(scratch, "po_headers.csv")
    folder.mkdir()
    folder.joinpath("orders_0103.csv").write_text(
        "po_status,po_number,supplier_name,expected_delivery_date,order_date\n"
        'Open,PO-1,"Ann, Bob",2024-01-09,2024-01-03\n'
    )
    row = RawTables(spark, scratch, "csv")["po_headers"].first()
    assert (row.po_number, row.supplier_name, row.order_date, row.source_file) == ("PO-1", "Ann, Bob", "2024-01-03", "orders_0103.csv")


def test_huge_quantities_are_an_issue_not_an_error(spark):
    values = ("PO-1", "A", "1", "2024-01-01T00:00:00", "2024-01-02T00:00:00", "W1", "5", "2000000000", "2000000000", "0", "f")
    names = ["po_number", "sku", "event_number", "order_date", "received_date", "warehouse_code", "quantity_received"]
    names += ["quantity_accepted", "quantity_damaged", "quantity_rejected", "source_file"]
    events = spark.createDataFrame([values], ", ".join(f"{name} string" for name in names))
    assert check_receiving_quantity_mismatch(events).count() == 1
