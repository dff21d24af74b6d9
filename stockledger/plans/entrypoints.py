"""Named jobs and reports, each a function of (spark, source folder).

These are what a scheduler or a notebook calls.  Reports on loaded tables use
``loaded_state``, which loads the source folder once into the shared
workspace and reuses the result; extract checks read the raw tables directly.
Every function returns a lazy DataFrame except where a job must write first.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions import key_id
from stockledger.operators import integrity as I
from stockledger.operators import loading as LD
from stockledger.operators import quarantine as Q
from stockledger.operators import staging as ST
from stockledger.operators import validation as V
from stockledger.operators.ledger import OPENING, RECEIPT, opening_entries
from stockledger.operators.suggestions import reference_fix_suggestions as _suggestions
from stockledger.plans import analytics as A
from stockledger.plans import jobs
from stockledger.plans import kpis as K
from stockledger.plans import monitoring as M
from stockledger.plans import planning as P
from stockledger.plans import reconciliation as R
from stockledger.plans import stock_flows as SF
from stockledger.plans import views as W
from stockledger.plans.daily import cumulative_daily_load as _cumulative
from stockledger.plans.replay import replay_extract_batches as _replay
from stockledger.plans.state import LOAD, loaded_state
from stockledger.sources.extracts import RawTables
from stockledger.sources.listing import qualified
from stockledger.sources.store import TableStore, workspace_root


# The raw table of each dataset that the rules check.
EXTRACTS = {V.HEADERS: "po_headers", V.LINES: "po_lines", V.EVENTS: "receipt_events"}


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def _loaded(spark: SparkSession, source_dir: str):
    return loaded_state(spark, source_dir, LOAD)


def _workspace(spark: SparkSession, source_dir: str, purpose: str) -> TableStore:
    """Lasting tables of one job over one source, kept across releases."""
    key = hashlib.sha1(f"{qualified(spark, source_dir)}|{purpose}".encode()).hexdigest()[:16]
    return TableStore(spark, f"{workspace_root(spark)}/stockledger-{purpose}/{key}")


# ---------------------------------------------------------------- extract checks
def check_duplicate_po_numbers(spark, source_dir):
    return V.check_duplicate_po_numbers(_raw(spark, source_dir)["po_headers"]).drop("description")


def check_missing_supplier(spark, source_dir):
    return V.check_missing_supplier(_raw(spark, source_dir)["po_headers"]).drop("description")


def check_unknown_supplier(spark, source_dir):
    raw = _raw(spark, source_dir)
    return V.check_unknown_supplier(raw["po_headers"], raw["supplier_seed"]).drop("description")


def check_delivery_before_order(spark, source_dir):
    return V.check_delivery_before_order(_raw(spark, source_dir)["po_headers"]).drop("description")


def check_blank_status(spark, source_dir):
    return V.check_blank_status(_raw(spark, source_dir)["po_headers"]).drop("description")


def check_invalid_status(spark, source_dir):
    return V.check_invalid_status(_raw(spark, source_dir)["po_headers"]).drop("description")


def check_negative_quantity(spark, source_dir):
    return V.check_negative_quantity(_raw(spark, source_dir)["po_lines"]).drop("description")


def check_over_received(spark, source_dir):
    return V.check_over_received(_raw(spark, source_dir)["po_lines"]).drop("description")


def check_unknown_sku(spark, source_dir):
    raw = _raw(spark, source_dir)
    return V.check_unknown_sku(raw["po_lines"], raw["product_seed"]).drop("description")


def check_zero_or_negative_cost(spark, source_dir):
    return V.check_zero_or_negative_cost(_raw(spark, source_dir)["po_lines"]).drop("description")


def check_receiving_quantity_mismatch(spark, source_dir):
    return V.check_receiving_quantity_mismatch(_raw(spark, source_dir)["receipt_events"]).drop("description")


def check_receiving_negative_quantities(spark, source_dir):
    return V.check_receiving_negative_quantities(_raw(spark, source_dir)["receipt_events"]).drop("description")


def check_receiving_before_order(spark, source_dir):
    return V.check_receiving_before_order(_raw(spark, source_dir)["receipt_events"]).drop("description")


def check_receiving_unknown_warehouse(spark, source_dir):
    raw = _raw(spark, source_dir)
    return V.check_receiving_unknown_warehouse(raw["receipt_events"], raw["warehouse_seed"]).drop("description")


def check_receiving_duplicate_event(spark, source_dir):
    return V.check_receiving_duplicate_event(_raw(spark, source_dir)["receipt_events"]).drop("description")


def _po_issues(raw: RawTables) -> DataFrame:
    return V.validate_purchase_orders(raw["po_headers"], raw["po_lines"], raw["supplier_seed"], raw["product_seed"])


def _receiving_issues(raw: RawTables) -> DataFrame:
    return V.validate_receiving(raw["receipt_events"], raw["warehouse_seed"])


def _write_issue_log(spark, source_dir, extract, issues_of, *datasets):
    """Write ``<extract>_issue_log`` and ``<extract>_issue_counts`` (issues and rows checked per rule)."""
    raw = _raw(spark, source_dir)
    store = _workspace(spark, source_dir, "issue-logs")
    store.replace(f"{extract}_issue_log", issues_of(raw))
    issues = store.read(f"{extract}_issue_log", V.ISSUES)
    checked = V.rows_checked({dataset: raw[EXTRACTS[dataset]] for dataset in datasets})
    store.replace(f"{extract}_issue_counts", V.issue_summary(issues, checked))
    return issues


def validate_po_extract(spark, source_dir):
    """Validate both PO extracts, replace the PO issue log and its counts per rule, and return the log."""
    return _write_issue_log(spark, source_dir, "po", _po_issues, V.HEADERS, V.LINES)


def validate_receiving_extract(spark, source_dir):
    """Validate the receiving extract, replace its issue log and its counts per rule, and return the log."""
    return _write_issue_log(spark, source_dir, "receiving", _receiving_issues, V.EVENTS)


def strict_validation(spark, source_dir):
    raw = _raw(spark, source_dir)
    return V.strict_validation(raw["po_headers"], raw["po_lines"], raw["receipt_events"])


def issue_summary(spark, source_dir):
    raw = _raw(spark, source_dir)
    issues = _po_issues(raw).unionByName(_receiving_issues(raw))
    return V.issue_summary(issues, V.rows_checked({dataset: raw[table] for dataset, table in EXTRACTS.items()}))


def clean_headers(spark, source_dir):
    raw = _raw(spark, source_dir)
    return Q.clean_headers(raw["po_headers"], _po_issues(raw))


def clean_lines(spark, source_dir):
    raw = _raw(spark, source_dir)
    return Q.clean_lines(raw["po_lines"], _po_issues(raw))


def clean_events(spark, source_dir):
    raw = _raw(spark, source_dir)
    return Q.clean_events(raw["receipt_events"], _receiving_issues(raw))


def received_lines(spark, source_dir):
    raw = _raw(spark, source_dir)
    issues = _po_issues(raw)
    return Q.received_lines(Q.clean_lines(raw["po_lines"], issues), Q.clean_headers(raw["po_headers"], issues))


def data_quality_metrics(spark, source_dir):
    return M.data_quality_metrics(_raw(spark, source_dir))


def etl_success_rate(spark, source_dir):
    return M.etl_success_rate(_raw(spark, source_dir))


def issue_history(spark, source_dir):
    """Record every extract day's issues in the history table and count them per file and rule."""
    store = _workspace(spark, source_dir, "history")
    return M.record_issue_history(_raw(spark, source_dir), store)


# ---------------------------------------------------------------- staging and audits
def _staged(spark, source_dir):
    return ST.staged_tables(RawTables(spark, source_dir, defaults=ST.ABSENT_OUTCOMES))


def conform_to_schema(spark, source_dir):
    return ST.conform_to_schema(RawTables(spark, source_dir, defaults=ST.ABSENT_OUTCOMES))


def assign_surrogate_keys(spark, source_dir):
    return ST.assign_surrogate_keys(_raw(spark, source_dir))


def audit_columns(spark, source_dir):
    return I.audit_columns(_staged(spark, source_dir))


def audit_unique_keys(spark, source_dir):
    return I.audit_unique_keys(_staged(spark, source_dir))


def audit_foreign_keys(spark, source_dir):
    return I.audit_foreign_keys(_staged(spark, source_dir))


def audit_checks(spark, source_dir):
    return I.audit_checks(_staged(spark, source_dir))


def audit_integrity(spark, source_dir):
    """All violations of the staged tables, written as this run's violation table and returned."""
    store = _workspace(spark, source_dir, "audits")
    store.replace("integrity_violations", I.audit_integrity(_staged(spark, source_dir)))
    return store.read("integrity_violations", schema=None)


# ---------------------------------------------------------------- loading jobs
def load_master_data(spark, source_dir):
    return _loaded(spark, source_dir).report("load_master_data")


def load_purchase_orders(spark, source_dir):
    return _loaded(spark, source_dir).report("load_purchase_orders")


def load_receiving(spark, source_dir):
    return _loaded(spark, source_dir).report("load_receiving")


def post_stock_movements(spark, source_dir):
    return loaded_state(spark, source_dir, (*LOAD, "movements")).report("post_stock_movements")


def delete_with_dependents(spark, source_dir):
    return loaded_state(spark, source_dir, (*LOAD, "deletion")).report("delete_with_dependents")


def purge_retired_records(spark, source_dir):
    return loaded_state(spark, source_dir, (*LOAD, "purge")).report("purge_retired_records")


def update_orders_from_receipts(spark, source_dir):
    return loaded_state(spark, source_dir, (*LOAD, "order updates")).report("update_orders_from_receipts")


def _first_run_headers(spark, source_dir):
    raw = _raw(spark, source_dir)
    master = loaded_state(spark, source_dir, ("master",))
    issues = _po_issues(raw)
    header_keys = Q.flagged_keys(issues, V.HEADERS, ["po_number"])
    line_keys = Q.flagged_keys(issues, V.LINES, ["po_number", "sku"])
    empty_orders = master["purchase_orders"]
    ann_h = LD.annotate_header_load(raw["po_headers"], header_keys, master["suppliers"], empty_orders)
    return raw, master, header_keys, line_keys, ann_h, empty_orders


def load_po_headers(spark, source_dir):
    """Headers a first load inserts: clean, supplier resolved exactly."""
    _, _, _, _, ann_h, _ = _first_run_headers(spark, source_dir)
    return ann_h.where(F.col("_outcome") == LD.LOADED).select(
        "po_number",
        "supplier_name",
        F.col("_order_date").alias("order_date"),
        F.col("_expected_delivery_date").alias("expected_delivery_date"),
        "po_status",
        "po_id",
        "supplier_id",
    )


def load_po_lines(spark, source_dir):
    """Lines a first load inserts: clean, under a header inserted in the same run, SKU resolved."""
    raw, master, header_keys, line_keys, ann_h, empty_orders = _first_run_headers(spark, source_dir)
    ann_l = LD.annotate_line_load(raw["po_lines"], header_keys, line_keys, ann_h, master["products"], empty_orders)
    return ann_l.where(F.col("_outcome") == LD.LOADED).select(
        "po_number",
        "sku",
        LD.parse_int("quantity_ordered").alias("quantity_ordered"),
        F.coalesce(LD.parse_int("quantity_received"), F.lit(0)).alias("quantity_received"),
        LD.parse_money("unit_cost").alias("unit_cost"),
        "po_line_id",
        "po_id",
        "product_id",
    )


def seed_opening_balances(spark, source_dir):
    """Opening ledger rows a first receiving load writes for the master balances."""
    master = loaded_state(spark, source_dir, ("master",))
    rows = opening_entries(master["inventory_balances"], master["inventory_transactions"], jobs.timestamp_literal(None))
    return (
        rows.join(master["warehouses"].select("warehouse_id", "warehouse_code"), "warehouse_id")
        .join(master["products"].select("product_id", "sku"), "product_id")
        .select("warehouse_code", "sku", "transaction_type", "quantity_delta", "transaction_date")
    )


def _resolved_events(spark, source_dir):
    raw, state = _raw(spark, source_dir), _loaded(spark, source_dir)
    events = Q.clean_events(raw["receipt_events"], _receiving_issues(raw))
    r = LD.resolve_events(events, state["purchase_order_lines"], state["warehouses"])
    return r.where(F.col("_pl").isNotNull() & F.col("_warehouse_id").isNotNull())


def resolve_receiving_keys(spark, source_dir):
    """Clean events matched exactly to a loaded order line and warehouse."""
    return _receipt_columns(_resolved_events(spark, source_dir))


def _receipt_columns(resolved: DataFrame, *more: Column) -> DataFrame:
    return resolved.select(
        "po_number",
        "sku",
        LD.parse_int("event_number").alias("event_number"),
        "warehouse_code",
        LD.parse_timestamp("received_date").alias("received_date"),
        *[LD.parse_int(c).alias(c) for c in V.EVENT_QUANTITIES],
        F.col("_pl").alias("po_line_id"),
        F.col("_warehouse_id").alias("warehouse_id"),
        *more,
    )


def load_receipts(spark, source_dir):
    """Resolved events a first load inserts, with their receipt ids; keys with a strict issue stay out."""
    triple = ["po_number", "sku", "event_number"]
    strict = Q.flagged_keys(V.strict_event_issues(_raw(spark, source_dir)["receipt_events"]), V.EVENTS, triple)
    kept = Q.without_keys(_resolved_events(spark, source_dir), strict, triple)
    return _receipt_columns(kept, key_id("receiving_transactions", *triple).alias("receiving_id"))


def post_receipts(spark, source_dir):
    """RECEIPT ledger rows posted by the load, one per receipt with accepted units."""
    t = _loaded(spark, source_dir)
    keys = R._receipt_keys(t).select("receiving_id", "po_number", "sku", "event_number")
    return (
        t["inventory_transactions"]
        .where(F.col("transaction_type") == RECEIPT)
        .join(keys, F.col("reference_receiving_id") == F.col("receiving_id"))
        .join(t["warehouses"].select("warehouse_id", "warehouse_code"), "warehouse_id")
        .select("po_number", "sku", "event_number", "warehouse_code", "transaction_type", "quantity_delta", "transaction_date")
    )


def recompute_balances(spark, source_dir):
    """The balance table after the load: ledger sums per stock position."""
    t = _loaded(spark, source_dir)
    return (
        t["inventory_balances"]
        .join(t["warehouses"].select("warehouse_id", "warehouse_code"), "warehouse_id", "left")
        .join(t["products"].select("product_id", "sku"), "product_id", "left")
        .select("warehouse_code", "sku", "quantity_on_hand", "bin_location", "last_count_date")
    )


def daily_stock_refresh(spark, source_dir):
    """Load master data, purchase orders and receipts, then list stock at risk; rerunnable."""
    raw = _raw(spark, source_dir)
    store = _workspace(spark, source_dir, "daily")
    jobs.load_master_data(raw, store)
    jobs.load_purchase_orders(raw, store)
    jobs.load_receiving(raw, store)
    return A.stockout_risk({name: store.read(name) for name in (
        "inventory_balances", "warehouses", "products")})


def publish_report_datasets(spark, source_dir):
    """Write the three views as tables (each replaced only when complete); row count per view."""
    t = _loaded(spark, source_dir)
    store = _workspace(spark, source_dir, "reports")
    views = {
        "vw_supplier_performance": W.vw_supplier_performance(t),
        "vw_inventory_status": W.vw_inventory_status(t),
        "vw_receiving_performance": W.vw_receiving_performance(t),
    }
    parts = []
    for name, df in views.items():
        store.replace(name, df)
        parts.append(store.read(name, schema=None).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cumulative_daily_load(spark, source_dir):
    """Load all daily extract files as daily runs over everything received so far would; later calls add new files."""
    raw, store = _raw(spark, source_dir), _workspace(spark, source_dir, "cumulative")
    jobs.load_master_data(raw, store)
    return _cumulative(raw, store)


def replay_extract_batches(spark, source_dir, days_per_step: int = 366):
    """Replay the daily extract files in date order; a later call goes on at the first unfinished day."""
    raw = _raw(spark, source_dir)
    store = _workspace(spark, source_dir, "replay")
    jobs.load_master_data(raw, store)
    return _replay(raw, store, days_per_step)


# ---------------------------------------------------------------- reports on the loaded state
def _report(fn):
    def run(spark, source_dir):
        return fn(_loaded(spark, source_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


def _posted(fn):
    def run(spark, source_dir):
        return fn(loaded_state(spark, source_dir, (*LOAD, "movements")))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


stockout_risk = _report(A.stockout_risk)
supplier_lead_time_variance = _report(A.supplier_lead_time_variance)
open_purchase_orders = _report(A.open_purchase_orders)
receiving_bottlenecks = _report(A.receiving_bottlenecks)
inventory_discrepancies = _report(A.inventory_discrepancies)
vw_supplier_performance = _report(W.vw_supplier_performance)
vw_inventory_status = _report(W.vw_inventory_status)
vw_receiving_performance = _report(W.vw_receiving_performance)
safety_stock_violations = _report(A.safety_stock_violations)
weighted_lead_time_variance = _report(A.weighted_lead_time_variance)
purchasing_trends = _report(A.purchasing_trends)
receiving_delay_quantiles = _report(A.receiving_delay_quantiles)
distinct_skus_by_city = _report(A.distinct_skus_by_city)
top_received_skus = _report(A.top_received_skus)
supplier_on_time_delivery = _report(A.supplier_on_time_delivery)
po_cycle_time = _report(A.po_cycle_time)
inventory_value = _report(A.inventory_value)
supplier_kpis = _report(K.supplier_kpis)
inventory_kpis = _report(K.inventory_kpis)
receiving_kpis = _report(K.receiving_kpis)
sliced_kpis = _report(K.sliced_kpis)
supplier_scorecard = _report(K.supplier_scorecard)
at_risk_detail = _report(K.at_risk_detail)
at_risk_by_warehouse = _report(K.at_risk_by_warehouse)
late_events_by_warehouse = _report(K.late_events_by_warehouse)
receipt_quality_by_supplier = _report(K.receipt_quality_by_supplier)
inactive_supplier_orders = _report(R.inactive_supplier_orders)
orders_without_lines = _report(R.orders_without_lines)
po_status_mismatches = _report(R.po_status_mismatches)
cancelled_po_receipts = _report(R.cancelled_po_receipts)
line_receipt_reconciliation = _report(R.line_receipt_reconciliation)
receipt_ledger_traceability = _report(R.receipt_ledger_traceability)
view_reconciliation = _report(R.view_reconciliation)
ledger_balance_reconciliation = _posted(R.ledger_balance_reconciliation)
stock_movement_history = _posted(R.stock_movement_history)
inventory_adjustment_rate = _posted(R.inventory_adjustment_rate)
supplier_fill_rate = _report(P.supplier_fill_rate)
dashboard_slices = _report(K.dashboard_slices)
inventory_turnover = _posted(P.inventory_turnover)
demand_stockout_rate = _posted(P.demand_stockout_rate)
reorder_recommendations = _posted(P.reorder_recommendations)
inventory_aging = _posted(P.inventory_aging)
shipment_costs = _posted(SF.shipment_costs)
transfer_recommendations = _posted(SF.transfer_recommendations)


def ledger_balance_after_movements(spark, source_dir):
    """The balance table after shipments and adjustments are posted and every balance is rebuilt from the ledger.

    The same state holds the positions below zero as the table ``stock_issues``.
    """
    return P.stock_positions(loaded_state(spark, source_dir, (*LOAD, "movements", "balances")))


def reference_fix_suggestions(spark, source_dir):
    """Known names and codes that the unknown ones of the extracts probably stand for."""
    return _suggestions(_raw(spark, source_dir))


def inventory_discrepancies_per_line(spark, source_dir):
    """The discrepancy report with every order line counted once, receipts or not."""
    return A.inventory_discrepancies(_loaded(spark, source_dir), per_line=True)
