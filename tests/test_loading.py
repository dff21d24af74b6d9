"""Loading jobs: outcome identities, reruns, partitioning, ledger and view reconciliation."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockledger.operators import loading as LD
from stockledger.operators.integrity import ConstraintViolation, require_no_violations
from stockledger.operators.ledger import receipt_entries
from stockledger.plans import jobs
from stockledger.plans import reconciliation as R
from stockledger.plans.state import LoadedState
from stockledger.sources import schemas
from stockledger.sources.extracts import RawTables
from stockledger.sources.store import TableStore

RUN_TS = dt.datetime(2026, 9, 1)


def _load(spark, source, root):
    raw, store = RawTables(spark, source), TableStore(spark, root)
    reports = (
        jobs.load_master_data(raw, store, RUN_TS).collect(),
        jobs.load_purchase_orders(raw, store, RUN_TS).collect(),
        jobs.load_receiving(raw, store, RUN_TS).collect(),
    )
    return raw, store, reports


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("state"))
    return _load(spark, os.path.join(data_dir, "sf0.001"), root)


def test_outcomes_add_up(loaded):
    _, _, (master, orders, receiving) = loaded
    for r in master:
        assert r.rows_read == r.rows_repeated + r.rows_rejected + r.rows_written
    for r in orders:
        assert r.rows_read == r.quarantined + r.already_loaded + r.unresolved + r.loaded
    (r,) = receiving
    assert r.events_read == r.events_quarantined + r.events_unresolved + r.events_already_loaded + r.events_loaded
    assert r.events_loaded > 0 and r.balances_written > 0


def test_rerun_adds_nothing(spark, loaded):
    raw, store, _ = loaded
    before = {t: store.read(t).count() for t in ("purchase_orders", "purchase_order_lines", "receiving_transactions", "inventory_transactions")}
    orders = {r.entity: r for r in jobs.load_purchase_orders(raw, store, RUN_TS).collect()}
    assert orders["headers"].loaded == 0 and orders["lines"].loaded == 0
    (rec,) = jobs.load_receiving(raw, store, RUN_TS).collect()
    assert rec.events_loaded == 0 and rec.ledger_rows_added == 0
    after = {t: store.read(t).count() for t in before}
    assert after == before


def test_balances_follow_the_ledger_after_stopped_and_later_runs(spark, data_dir, tmp_path, monkeypatch):
    raw, store = RawTables(spark, os.path.join(data_dir, "sf0.001")), TableStore(spark, str(tmp_path))
    events, early = raw["receipt_events"], F.col("source_file") < "receiving_2025"
    assert 0 < events.where(early).count() < events.count()
    jobs.load_master_data(raw, store, RUN_TS)
    jobs.load_purchase_orders(raw, store, RUN_TS)
    with monkeypatch.context() as patch:  # stopped between the ledger and the balances
        patch.setattr(jobs, "rebuild_balances", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.load_receiving(raw, store, RUN_TS, events=events.where(early))
    summed = []
    for part in (events.where(early), events):
        jobs.load_receiving(raw, store, RUN_TS, events=part)
        ledger = store.read("inventory_transactions").agg(F.count("*"), F.sum("quantity_delta")).first()
        subtotals = store.read(jobs.SUBTOTALS, jobs.SUBTOTALS_SCHEMA).agg(F.sum("ledger_rows"), F.sum("quantity_delta")).first()
        assert tuple(ledger) == tuple(subtotals)
        assert R.ledger_balance_reconciliation(LoadedState(store, raw)).count() == 0
        summed.append(ledger[0])
    assert summed[0] < summed[1]


def test_ledger_receipts_and_views_reconcile(loaded):
    raw, store, _ = loaded
    t = LoadedState(store, raw)
    assert R.ledger_balance_reconciliation(t).count() == 0
    assert R.receipt_ledger_traceability(t).count() == 0
    assert all(r.passed for r in R.view_reconciliation(t).collect())


def test_balances_are_opening_plus_accepted(loaded):
    raw, store, _ = loaded
    ledger = store.read("inventory_transactions")
    per_type = {r.transaction_type: r.n for r in ledger.groupBy("transaction_type").agg(F.sum("quantity_delta").alias("n")).collect()}
    total = store.read("inventory_balances").agg(F.sum("quantity_on_hand")).first()[0]
    assert total == per_type.get("OPENING_BALANCE", 0) + per_type.get("RECEIPT", 0)


def test_results_do_not_depend_on_partitioning(spark, data_dir, loaded, tmp_path_factory):
    _, store, _ = loaded
    root = str(tmp_path_factory.mktemp("state_p3"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        _, other, _ = _load(spark, os.path.join(data_dir, "sf0.001"), root)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for table in ("purchase_orders", "purchase_order_lines", "receiving_transactions"):
        a = store.read(table).exceptAll(other.read(table)).count()
        b = other.read(table).exceptAll(store.read(table)).count()
        assert a == 0 and b == 0, table
    cols = ["warehouse_id", "product_id", "quantity_on_hand"]
    assert store.read("inventory_balances").select(cols).exceptAll(other.read("inventory_balances").select(cols)).count() == 0


def test_id_of_another_stored_order_fails_the_load(spark, data_dir, loaded, scratch):
    _, other, _ = loaded
    raw, store = RawTables(spark, os.path.join(data_dir, "sf0.001")), TableStore(spark, scratch)
    jobs.load_master_data(raw, store, RUN_TS)
    taken = other.read("purchase_orders").limit(1).withColumn("po_number", F.lit("another order"))
    store.replace("purchase_orders", taken)
    with pytest.raises(ConstraintViolation, match="purchase_orders/primary_key"):
        jobs.load_purchase_orders(raw, store, RUN_TS)
    assert store.read("purchase_orders").count() == 1 and not store.exists("purchase_order_lines")


def test_staged_results_are_deleted_after_a_run(loaded):
    _, store, _ = loaded
    assert not [f for _, _, files in os.walk(f"{store.root}/_staging") for f in files]


def test_small_master_tables_lie_in_one_file_each(loaded):
    _, store, _ = loaded
    for table in ("suppliers", "products", "warehouses", "employees"):
        assert len(store.read(table).inputFiles()) == 1, table


def test_receipts_that_know_their_product_post_without_their_lines(spark):
    receipts = spark.createDataFrame(
        [(1, 10, 5, 7, 3), (2, 11, 5, 8, 0), (3, 12, 6, 9, 4)],
        "receiving_id long, po_line_id long, warehouse_id long, product_id long, quantity_accepted int",
    )
    ledger = spark.createDataFrame([], schemas.STORED["inventory_transactions"])
    ts, columns = jobs.timestamp_literal(RUN_TS), ["reference_receiving_id", "warehouse_id", "product_id", "quantity_delta"]
    posted = receipt_entries(receipts, None, ledger, ts)
    assert sorted(map(tuple, posted.select(columns).collect())) == [(1, 5, 7, 3), (3, 6, 9, 4)]
    joined = receipt_entries(receipts.drop("product_id"), receipts.select("po_line_id", "product_id"), ledger, ts)
    assert posted.exceptAll(joined).count() == 0 and joined.exceptAll(posted).count() == 0


def test_staged_lines_need_no_text_to_be_stored(spark):
    text = "po_number string, sku string, quantity_ordered string, quantity_received string, unit_cost string, source_file string"
    annotated = spark.createDataFrame(  # made up for the test
        [("P1", "S1", " 5 ", None, "2.50", "f", "loaded", 1, 2, 3), ("P2", "S1", "x", "1", "3", "f", "unresolved", 4, 5, None)],
        f"{text}, _outcome string, po_line_id long, po_id long, product_id long",
    )
    names = schemas.PO_LINES.names
    short, long = (LD.with_values(annotated, LD.LINE_KEY, LD.LINE_VALUES, names, keep) for keep in (False, True))
    assert not set(names) & set(short.columns)
    assert [tuple(r) for r in long.select(names).collect()] == [(None,) * 6, ("P2", "S1", "x", "1", "3", "f")]
    expected = [(2, 1, 3, 5, 0, Decimal("2.50"), "P1:S1")]
    # the last frame is what a release that staged only text left behind
    for staged in (short, long, annotated.withColumns({c: F.lit(None).cast(long.schema[c].dataType) for c in long.columns if c not in annotated.columns})):
        stored = LD.new_lines(staged).select("po_id", "po_line_id", "product_id", "quantity_ordered", "quantity_received", "unit_cost", "_record_key")
        assert [tuple(r) for r in stored.collect()] == expected


def test_violations_of_all_partitions_are_reported_in_order(spark):
    keys = spark.range(100, numPartitions=4).selectExpr("'orders' AS table_name", "'check' AS constraint_name", "string(199 - id) AS record_key")
    with pytest.raises(ConstraintViolation, match="orders/check/100, orders/check/101,"):
        require_no_violations(keys, "load")


def test_master_conflict_fails_and_writes_nothing(spark, data_dir, scratch):
    # the odd tables hold two different suppliers (and products) sharing a business key
    raw, store = RawTables(spark, os.path.join(data_dir, "odd")), TableStore(spark, scratch)
    with pytest.raises(jobs.ConflictingBusinessKeys):
        jobs.load_master_data(raw, store, RUN_TS)
    assert not store.exists("suppliers") and not store.exists("inventory_balances")


def test_missing_column_fails_before_writing(spark, scratch, tmp_path):
    from stockledger.sources.extracts import MissingInputError

    spark.createDataFrame([("PO-1", "x")], "po_number string, supplier_name string").write.parquet(
        str(tmp_path / "po_headers.parquet")
    )
    with pytest.raises(MissingInputError):
        RawTables(spark, str(tmp_path))["po_headers"]
