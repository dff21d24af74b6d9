"""The loading jobs: master data, purchase orders, receiving and stock movements.

Each job computes everything it will write first (staged under the run's
folder), audits the new rows against the table constraints, and only then
writes, in an order that makes a rerun of the same input repair an
interrupted run:

* purchase orders: lines, then headers (a line waits invisibly for its header);
* receiving: receipts, their ledger rows with those of opening stock, then balances.

Appends anti-join on the target's key first, so rerunning with the same input
writes nothing new.  This gives recovery for a single writer, not isolation
between concurrent writers.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions import file_day
from stockledger.operators import integrity as I
from stockledger.operators import loading as LD
from stockledger.operators import validation as V
from stockledger.operators.ledger import movement_entries, opening_entries, receipt_entries, recomputed_balances
from stockledger.operators.quarantine import flagged_keys
from stockledger.operators.staging import (
    stage_balances,
    stage_departments,
    stage_employees,
    stage_products,
    stage_suppliers,
    stage_warehouses,
)
from stockledger.sources.extracts import RawTables
from stockledger.sources.schemas import PO_LINES, RECEIPT_EVENTS
from stockledger.sources.store import TableStore, new_run_id

BATCH = "_batch"


def _not_stored(new: DataFrame, stored: DataFrame, *identity: str) -> DataFrame:
    """The new rows that an interrupted run hasn't stored yet.

    ``identity`` holds the id and the business key: a new row whose id belongs to
    another stored row stays, so that the audit fails the load.
    """
    return new.join(stored.select(*identity), list(identity), "left_anti")


def issue_log(found: DataFrame) -> DataFrame:
    """The issues to log out of those that a load staged."""
    return found.where(~F.col("_strict")).drop("_strict")


def _finished(counts: DataFrame, store: TableStore, run_id: str, resumable: bool) -> DataFrame:
    """The few counts of a run as local rows; what a run without a lasting id staged is deleted."""
    counts = store.spark.createDataFrame(counts.collect(), counts.schema)
    if not resumable:
        store.discard_staged(run_id)
    return counts


class ConflictingBusinessKeys(RuntimeError):
    """Two different kept master rows share a business key; nothing was written."""


def timestamp_literal(run_ts: dt.datetime | None) -> Column:
    """The run time as a TIMESTAMP_NTZ literal (now, in UTC, when not given)."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- master data
MASTER_TABLES = ["suppliers", "products", "warehouses", "departments", "employees", "inventory_balances"]
_MASTER_SEEDS = {
    "suppliers": "supplier_seed",
    "products": "product_seed",
    "warehouses": "warehouse_seed",
    "departments": "department_seed",
    "employees": "employee_roster",
    "inventory_balances": "opening_stock",
}


def _distinct_with_copies(seed: DataFrame) -> DataFrame:
    """Exactly repeated rows once, with how many copies there were."""
    return seed.groupBy(*seed.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _reject(df: DataFrame, table: str, extra: Column | None = None) -> DataFrame:
    rejected = F.size(I.violation_names(table)) > 0
    if extra is not None:
        rejected = rejected | extra
    return df.withColumn("_rejected", rejected)


def plan_master_data(raw: RawTables, run_ts: Column, staged_of=None) -> dict[str, DataFrame]:
    """Annotated master rows: defaults applied, ``_copies`` and ``_rejected`` per distinct seed row.

    ``staged_of(table, df)`` may materialize a table before later tables
    resolve references against it.
    """
    staged_of = staged_of or (lambda _t, df: df)
    out: dict[str, DataFrame] = {}
    for table, stage in [
        ("suppliers", stage_suppliers),
        ("products", stage_products),
        ("warehouses", stage_warehouses),
    ]:
        out[table] = staged_of(table, _reject(stage(_distinct_with_copies(raw[_MASTER_SEEDS[table]])), table))
    out["departments"] = staged_of(
        "departments",
        _reject(stage_departments(_distinct_with_copies(raw["department_seed"]), run_ts), "departments"),
    )

    def kept(table: str, key: str, id_col: str, alias: str) -> DataFrame:
        return out[table].where(~F.col("_rejected")).select(
            F.col(key).alias(f"_{alias}_key"), F.col(id_col).alias(f"_{alias}_id")
        )

    emp = stage_employees(_distinct_with_copies(raw["employee_roster"]), run_ts)
    emp = emp.join(kept("departments", "department_name", "department_id", "d"), F.col("_department_name") == F.col("_d_key"), "left")
    emp = emp.join(kept("warehouses", "warehouse_code", "warehouse_id", "w"), F.col("_warehouse_code") == F.col("_w_key"), "left")
    emp = emp.withColumn("warehouse_id", F.col("_w_id")).drop("_d_key", "_w_key", "_w_id")
    out["employees"] = staged_of("employees", _reject(emp, "employees", F.col("_d_id").isNull()))

    bal = _distinct_with_copies(raw["opening_stock"])
    bal = bal.withColumn("_warehouse_code", F.col("warehouse_code")).withColumn("_sku", F.col("sku"))
    bal = stage_balances(bal, run_ts)
    bal = bal.join(kept("warehouses", "warehouse_code", "warehouse_id", "w"), F.col("_warehouse_code") == F.col("_w_key"), "left")
    bal = bal.join(kept("products", "sku", "product_id", "p"), F.col("_sku") == F.col("_p_key"), "left")
    unresolved = F.col("_w_id").isNull() | F.col("_p_id").isNull()
    out["inventory_balances"] = staged_of("inventory_balances", _reject(bal, "inventory_balances", unresolved))
    return out


def master_counts(annotated: dict[str, DataFrame]) -> DataFrame:
    """rows_read = rows_repeated + rows_rejected + rows_written, per target table."""
    return _union(
        [
            df.agg(
                F.sum("_copies").cast("bigint").alias("rows_read"),
                F.sum(F.col("_copies") - 1).cast("bigint").alias("rows_repeated"),
                F.count_if(F.col("_rejected")).alias("rows_rejected"),
                F.count_if(~F.col("_rejected")).alias("rows_written"),
            ).select(F.lit(table).alias("table_name"), "rows_read", "rows_repeated", "rows_rejected", "rows_written")
            for table, df in annotated.items()
        ]
    )


def load_master_data(raw: RawTables, store: TableStore, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the six seeds into typed master tables; fail with nothing written on a key conflict.

    Once there is a ledger, stored balances stay and opening stock only adds new positions.
    """
    raw.require(*_MASTER_SEEDS.values())
    ts, run_id = timestamp_literal(run_ts), new_run_id()
    # Later tables resolve against exactly the rows kept. Staged rows lie in as few files as their
    # size needs, while cached ones keep every shuffle partition, which each later step pays for.
    annotated = plan_master_data(raw, ts, lambda t, df: store.stage(run_id, f"master_{t}", df))
    kept = {t: LD.stored_columns(df.where(~F.col("_rejected")), t) for t, df in annotated.items()}
    conflicts = _union(
        [
            df.groupBy(I.PRIMARY_KEYS[t]).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.lit(t).alias("t"))
            for t, df in kept.items()
        ]
    )
    found = [r.t for r in conflicts.distinct().collect()]
    if found:
        store.discard_staged(run_id)
        raise ConflictingBusinessKeys(f"conflicting business keys in {sorted(found)}; nothing written")
    if store.exists("inventory_transactions"):
        stored, position = store.read("inventory_balances"), ["warehouse_id", "product_id"]
        added = kept["inventory_balances"].join(stored.select(*position), position, "left_anti")
        kept["inventory_balances"] = stored.unionByName(added)
    store.commit_all({t: store.write_version(t, df) for t, df in kept.items()})
    return _finished(master_counts(annotated), store, run_id, resumable=False)


# ---------------------------------------------------------------- purchase orders
def _with_batch(df: DataFrame, batch: str | None) -> DataFrame:
    return df.withColumn(BATCH, file_day("source_file")) if batch and BATCH not in df.columns else df


def load_purchase_orders(
    raw: RawTables,
    store: TableStore,
    run_ts: dt.datetime | None = None,
    headers: DataFrame | None = None,
    lines: DataFrame | None = None,
    batch: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate, quarantine and append new purchase orders and lines.

    Returns one row per entity ('headers', 'lines') with rows_read =
    quarantined + already_loaded + unresolved + loaded.
    """
    raw.require("supplier_seed", "product_seed")
    headers = _with_batch(headers if headers is not None else raw["po_headers"], batch)
    lines = _with_batch(lines if lines is not None else raw["po_lines"], batch)
    resumable = run_id is not None
    run_id = run_id or new_run_id()
    scope = [batch] if batch else []

    found = store.stage(
        run_id,
        "po_issues",
        V.all_order_issues(headers, lines, raw["supplier_seed"], raw["product_seed"], scope),
    )
    header_keys = flagged_keys(found, V.HEADERS, ["po_number"], scope)
    line_keys = flagged_keys(found, V.LINES, ["po_number", "sku"], scope)
    suppliers, products = store.read("suppliers"), store.read("products")
    prior_orders, prior_lines = store.read("purchase_orders"), store.read("purchase_order_lines")

    ann_h = store.stage(
        run_id, "po_headers_outcome", LD.annotate_header_load(headers, header_keys, suppliers, prior_orders, batch)
    )
    ann_l = store.stage(
        run_id,
        "po_lines_outcome",
        LD.with_values(
            LD.annotate_line_load(lines, header_keys, line_keys, ann_h, products, prior_orders, batch),
            LD.LINE_KEY,
            LD.LINE_VALUES,
            PO_LINES.names,
            keep_texts=resumable,
        ),
    )
    audited = {
        "purchase_orders": _not_stored(LD.new_orders(ann_h), prior_orders, "po_id", "po_number"),
        "purchase_order_lines": _not_stored(LD.new_lines(ann_l), prior_lines, "po_line_id", "po_id", "product_id"),
    }
    parents = {
        "suppliers": suppliers,
        "products": products,
        "employees": store.read("employees"),
        "purchase_orders": prior_orders.select("po_id").unionByName(audited["purchase_orders"].select("po_id")),
    }
    violations = (
        I.audit_rows(audited)
        .unionByName(I.audit_unique_keys(audited, {"purchase_orders": prior_orders, "purchase_order_lines": prior_lines}))
        .unionByName(I.audit_foreign_keys(audited, parents))
    )
    I.require_no_violations(violations, "purchase-order load")

    store.append_all(
        {t: LD.stored_columns(audited[t], t) for t in ("purchase_order_lines", "purchase_orders")},
        replaced={"po_issue_log": issue_log(found)},
    )
    counts = LD.outcome_counts(ann_h, "headers").unionByName(LD.outcome_counts(ann_l, "lines"))
    return _finished(counts, store, run_id, resumable)


# ---------------------------------------------------------------- receiving
def load_receiving(
    raw: RawTables,
    store: TableStore,
    run_ts: dt.datetime | None = None,
    events: DataFrame | None = None,
    batch: str | None = None,
    lines: DataFrame | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Seed opening balances, load new receipts, post them to the ledger and rebuild balances.

    Returns one row: events_read = quarantined + unresolved + already_loaded +
    loaded, ledger rows added and balance rows after the run.
    """
    raw.require("warehouse_seed")
    events = _with_batch(events if events is not None else raw["receipt_events"], batch)
    resumable = run_id is not None
    run_id = run_id or new_run_id()
    ts = timestamp_literal(run_ts)
    scope = [batch] if batch else []
    triple = ["po_number", "sku", "event_number"]

    found = store.stage(
        run_id,
        "receiving_issues",
        V.all_event_issues(events, raw["warehouse_seed"], scope),
    )
    event_keys = flagged_keys(found, V.EVENTS, triple, scope)

    warehouses, products = store.read("warehouses"), store.read("products")
    balances, ledger = store.read("inventory_balances"), store.read("inventory_transactions")
    stored_lines = lines if lines is not None else store.read("purchase_order_lines")
    prior_receipts = store.read("receiving_transactions")

    ann_e = store.stage(
        run_id,
        "events_outcome",
        LD.with_values(
            LD.annotate_event_load(events, event_keys, stored_lines, warehouses, prior_receipts, batch),
            LD.RECEIPT_KEY,
            LD.RECEIPT_VALUES,
            RECEIPT_EVENTS.names,
            keep_texts=resumable,
        ),
    )
    receipts = _not_stored(LD.new_receipts(ann_e), prior_receipts, "receiving_id", "po_line_id", "event_number")
    all_receipts = prior_receipts.unionByName(receipts.select(*prior_receipts.columns))
    entries = store.stage(
        run_id,
        "ledger_entries",
        _union(
            [
                opening_entries(balances, ledger, ts),
                receipt_entries(prior_receipts, stored_lines, ledger, ts),
                receipt_entries(receipts, None, ledger, ts),
            ]
        ),
    )
    postings = _not_stored(entries, ledger, "transaction_id", "warehouse_id", "product_id", "transaction_type")

    audited = {
        "receiving_transactions": receipts,
        "inventory_transactions": postings.withColumn("_record_key", F.col("transaction_id").cast("string")),
    }
    parents = {
        "warehouses": warehouses,
        "products": products,
        "purchase_order_lines": stored_lines.select("po_line_id"),
        "receiving_transactions": all_receipts,
    }
    violations = (
        I.audit_rows(audited)
        .unionByName(
            I.audit_unique_keys(
                audited, {"receiving_transactions": prior_receipts, "inventory_transactions": ledger}
            )
        )
        .unionByName(I.audit_foreign_keys(audited, parents))
    )
    I.require_no_violations(violations, "receiving load")

    store.append_all(
        {
            "receiving_transactions": LD.stored_columns(receipts, "receiving_transactions"),
            "inventory_transactions": postings,
        },
        replaced={"receiving_issue_log": issue_log(found)},
    )
    rebuild_balances(store, ts, entries)

    counts = ann_e.agg(
        F.count(F.lit(1)).alias("events_read"),
        *[
            F.count_if(F.col("_outcome") == o).alias(f"events_{o}")
            for o in (LD.QUARANTINED, LD.UNRESOLVED, LD.ALREADY, LD.LOADED)
        ],
    )
    added = entries.agg(F.count(F.lit(1)).alias("ledger_rows_added"))
    written = store.read("inventory_balances").agg(F.count(F.lit(1)).alias("balances_written"))
    return _finished(counts.crossJoin(added).crossJoin(written), store, run_id, resumable)


SUBTOTALS = "ledger_subtotals"
SUBTOTALS_SCHEMA = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("warehouse_id", "product_id", "quantity_delta", "ledger_rows")]
)


def _ledger_subtotals(store: TableStore, posted: DataFrame | None) -> DataFrame:
    """Units and ledger rows per stock position, from the last subtotals and what was posted since.

    The ledger only grows, and its row count comes from file footers. If it isn't that of the subtotals plus the
    posted rows, as after a stopped run or another job's postings, the whole ledger is summed anew.
    """
    position, ledger = ["warehouse_id", "product_id"], store.read("inventory_transactions")
    known = store.read(SUBTOTALS, SUBTOTALS_SCHEMA)

    def single(rows: DataFrame) -> DataFrame:
        return rows.select(*position, F.col("quantity_delta").cast("bigint").alias("quantity_delta"), F.lit(1).cast("bigint").alias("ledger_rows"))

    parts = single(ledger)
    if posted is not None and store.exists(SUBTOTALS):
        counted = known.agg(F.coalesce(F.sum("ledger_rows"), F.lit(0)).alias("n")).unionByName(posted.agg(F.count(F.lit(1)).alias("n")))
        if ledger.count() == sum(row.n for row in counted.collect()):
            parts = known.unionByName(single(posted))
    return parts.groupBy(*position).agg(F.sum("quantity_delta").alias("quantity_delta"), F.sum("ledger_rows").alias("ledger_rows"))


def rebuild_balances(store: TableStore, ts: Column, posted: DataFrame | None = None) -> None:
    """Rewrite inventory_balances as the ledger's sums; ``posted`` holds the ledger rows added since the last time."""
    subtotals = store.write_version(SUBTOTALS, _ledger_subtotals(store, posted))
    balances = recomputed_balances(
        store.read("inventory_balances"),
        store.read_version(SUBTOTALS, subtotals),
        store.read("warehouses"),
        store.read("products"),
        ts,
    )
    written = store.write_version("inventory_balances", LD.stored_columns(balances, "inventory_balances"))
    store.commit_all({SUBTOTALS: subtotals, "inventory_balances": written})


# ---------------------------------------------------------------- stock movements
def post_stock_movements(raw: RawTables, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Append shipments and adjustments to the ledger once each; returns the posted rows.

    Balances are not rebuilt here.
    """
    run_id = run_id or new_run_id()
    posted = store.stage(
        run_id,
        "movement_entries",
        movement_entries(
            raw["stock_movements"], store.read("warehouses"), store.read("products"), store.read("inventory_transactions")
        ),
    )
    audited = {"inventory_transactions": posted.withColumn("_record_key", F.col("transaction_id").cast("string"))}
    I.require_no_violations(I.audit_rows(audited), "stock movement posting")
    store.append("inventory_transactions", LD.stored_columns(posted, "inventory_transactions"))
    return posted.select(
        F.col("transaction_id").alias("movement_id"),
        "warehouse_code",
        "sku",
        "transaction_type",
        "quantity_delta",
        "transaction_date",
        "notes",
    )
