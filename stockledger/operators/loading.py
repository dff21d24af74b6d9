"""Deciding which extract rows a load inserts, as pure DataFrame plans.

Every row of an extract gets exactly one outcome: ``quarantined`` (it or its
key carries an issue), ``already_loaded`` (its key was stored by an earlier
run), ``unresolved`` (a reference does not match master data exactly) or
``loaded``.  Outcomes are columns, so counts come from one aggregation and the
inserted rows are a filter of the same plan.

``batch`` names an optional column (the extract day) that splits the input
into consecutive batches.  Rules then see only their own batch and a key
counts as loaded by the first batch that loads it, which gives the same
tables as loading the batches one after another in order, computed in one
distributed pass.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions import key_id, parse_date, parse_int, parse_money, parse_timestamp, record_id
from stockledger.sources import schemas

QUARANTINED, ALREADY, UNRESOLVED, LOADED = "quarantined", "already_loaded", "unresolved", "loaded"
OUTCOMES = [QUARANTINED, ALREADY, UNRESOLVED, LOADED]


def _scope(batch: str | None) -> list[str]:
    return [batch] if batch else []


def _flag_in(df: DataFrame, keys_df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``keys`` occur in ``keys_df`` (NULL matches NULL)."""
    alias = [f"_fk{i}" for i in range(len(keys))]
    right = keys_df.select(*[F.col(k).alias(a) for k, a in zip(keys, alias)]).distinct().withColumn(flag, F.lit(True))
    cond = None
    for k, a in zip(keys, alias):
        c = F.col(k).eqNullSafe(F.col(a))
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left").drop(*alias).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


Parsers = Mapping[str, Callable[[str], Column]]
LINE_KEY, RECEIPT_KEY = ["po_number", "sku"], ["po_number", "sku", "event_number"]
# The values that stored lines and receipts take from the text of their extract.
LINE_VALUES: Parsers = {"quantity_ordered": parse_int, "quantity_received": parse_int, "unit_cost": parse_money}
RECEIPT_VALUES: Parsers = {
    "event_number": parse_int,
    "received_date": parse_timestamp,
    **dict.fromkeys(("quantity_received", "quantity_accepted", "quantity_damaged", "quantity_rejected"), parse_int),
}


def with_values(
    annotated: DataFrame, key: Sequence[str], parsers: Parsers, texts: Sequence[str], keep_texts: bool
) -> DataFrame:
    """Annotated rows as they are staged: without the extract's ``texts``, but loaded ones with their values and display key.

    Audits, postings and the stored tables each read the staged rows, so a value is parsed here once for all of
    them. With ``keep_texts``, rows that aren't loaded keep their text, from which a later run can try them again.
    """
    loaded = F.col("_outcome") == LOADED
    return annotated.select(
        *[c for c in annotated.columns if c not in texts],
        *[F.when(~loaded, F.col(c)).alias(c) for c in texts if keep_texts],
        F.when(loaded, record_id(*key)).alias("_loaded_key"),
        *[F.when(loaded, parse(c)).alias(f"_value_{c}") for c, parse in parsers.items()],
    )


def _loaded_values(staged: DataFrame, key: Sequence[str], parsers: Parsers) -> tuple[dict[str, Column], Column]:
    """The values and the display key of staged rows.

    Rows that an earlier release staged, before it was stopped, have only their text.
    """
    values, shown = {c: F.col(f"_value_{c}") for c in parsers}, F.col("_loaded_key")
    if set(key) <= set(staged.columns):
        values = {c: F.coalesce(value, parsers[c](c)) for c, value in values.items()}
        shown = F.coalesce(shown, record_id(*key))
    return {c: value.alias(c) for c, value in values.items()}, shown.alias("_record_key")


def outcome_counts(annotated: DataFrame, entity: str) -> DataFrame:
    """One row per entity: rows_read and the count of each outcome."""
    return annotated.agg(
        F.count(F.lit(1)).alias("rows_read"),
        *[F.count_if(F.col("_outcome") == o).alias(o) for o in OUTCOMES],
    ).select(F.lit(entity).alias("entity"), "rows_read", *OUTCOMES)


# ---------------------------------------------------------------- purchase orders
def annotate_header_load(
    headers: DataFrame,
    header_keys: DataFrame,
    suppliers: DataFrame,
    prior_orders: DataFrame,
    batch: str | None = None,
) -> DataFrame:
    """Header rows with ``_outcome`` and the typed columns of purchase_orders."""
    scope = _scope(batch)
    h = _flag_in(headers, header_keys, [*scope, "po_number"], "_quarantined")
    h = _flag_in(h, prior_orders.select("po_number"), ["po_number"], "_stored")
    sup = suppliers.select(F.col("supplier_name").alias("_sn"), F.col("supplier_id").alias("_supplier_id"))
    h = h.join(sup, F.col("supplier_name") == F.col("_sn"), "left").drop("_sn")
    candidate = ~F.col("_quarantined") & ~F.col("_stored") & F.col("_supplier_id").isNotNull()
    if batch:
        first = (
            h.where(candidate)
            .groupBy(F.col("po_number").alias("_fp"))
            .agg(F.min(batch).alias("_load_batch"))
        )
        h = h.join(first, F.col("po_number") == F.col("_fp"), "left").drop("_fp")
        earlier = F.col("_load_batch") < F.col(batch)
    else:
        h = h.withColumn("_load_batch", F.when(candidate, F.lit(True)))
        earlier = F.lit(False)
    outcome = (
        F.when(F.col("_quarantined"), QUARANTINED)
        .when(F.col("_stored") | earlier, ALREADY)
        .when(F.col("_supplier_id").isNull(), UNRESOLVED)
        .otherwise(LOADED)
    )
    return h.withColumn("_outcome", outcome).select(
        *headers.columns,
        "_outcome",
        "_load_batch",
        key_id("purchase_orders", "po_number").alias("po_id"),
        F.col("_supplier_id").alias("supplier_id"),
        parse_date("order_date").alias("_order_date"),
        parse_date("expected_delivery_date").alias("_expected_delivery_date"),
    )


def new_orders(annotated_headers: DataFrame) -> DataFrame:
    """purchase_orders rows of the headers this load inserts, with ``_record_key`` for audits."""
    return annotated_headers.where(F.col("_outcome") == LOADED).select(
        "po_id",
        "po_number",
        "supplier_id",
        F.col("_order_date").alias("order_date"),
        F.col("_expected_delivery_date").alias("expected_delivery_date"),
        "po_status",
        F.lit(None).cast("bigint").alias("created_by_employee_id"),
        record_id("po_number").alias("_record_key"),
    )


def annotate_line_load(
    lines: DataFrame,
    header_keys: DataFrame,
    line_keys: DataFrame,
    annotated_headers: DataFrame,
    products: DataFrame,
    prior_orders: DataFrame,
    batch: str | None = None,
) -> DataFrame:
    """Line rows with ``_outcome``: loaded only under a header this load inserts, in the same batch."""
    scope = _scope(batch)
    l = _flag_in(lines, line_keys, [*scope, "po_number", "sku"], "_q_line")
    l = _flag_in(l, header_keys, [*scope, "po_number"], "_q_header")
    l = _flag_in(l, prior_orders.select("po_number"), ["po_number"], "_stored")
    loaded_headers = annotated_headers.where(F.col("_outcome") == LOADED).select(
        F.col("po_number").alias("_hp"), F.col("_load_batch").alias("_header_batch")
    )
    l = l.join(loaded_headers, F.col("po_number") == F.col("_hp"), "left").drop("_hp")
    prod = products.select(F.col("sku").alias("_ps"), F.col("product_id").alias("_product_id"))
    l = l.join(prod, F.col("sku") == F.col("_ps"), "left").drop("_ps")
    if batch:
        same = F.col("_header_batch") == F.col(batch)
        earlier = F.coalesce(F.col("_header_batch") < F.col(batch), F.lit(False))
    else:
        same = F.col("_header_batch").isNotNull()
        earlier = F.lit(False)
    outcome = (
        F.when(F.col("_q_line") | F.col("_q_header"), QUARANTINED)
        .when(F.col("_stored") | earlier, ALREADY)
        .when(F.coalesce(same, F.lit(False)) & F.col("_product_id").isNotNull(), LOADED)
        .otherwise(UNRESOLVED)
    )
    return l.withColumn("_outcome", outcome).select(
        *lines.columns,
        "_outcome",
        F.col("_header_batch").alias("_load_batch"),
        key_id("purchase_order_lines", "po_number", "sku").alias("po_line_id"),
        key_id("purchase_orders", "po_number").alias("po_id"),
        F.col("_product_id").alias("product_id"),
    )


def new_lines(annotated_lines: DataFrame) -> DataFrame:
    """purchase_order_lines rows of the staged lines this load inserts (NULL received becomes 0), with ``_record_key``."""
    values, shown = _loaded_values(annotated_lines, LINE_KEY, LINE_VALUES)
    return annotated_lines.where(F.col("_outcome") == LOADED).select(
        "po_line_id",
        "po_id",
        "product_id",
        values["quantity_ordered"],
        F.coalesce(values["quantity_received"], F.lit(0)).alias("quantity_received"),
        values["unit_cost"],
        shown,
    )


# ---------------------------------------------------------------- receiving
def resolve_events(events: DataFrame, lines: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Attach the stored order line (by its key id) and warehouse of each event; NULL when unresolved.

    ``lines`` holds po_line_id and product_id, and may carry ``_line_batch``,
    the batch that stored the line.
    """
    line_cols = [F.col("po_line_id").alias("_pl"), F.col("product_id").alias("_product_id")]
    if "_line_batch" in lines.columns:
        line_cols.append("_line_batch")
    wh = warehouses.select(F.col("warehouse_code").alias("_wc"), F.col("warehouse_id").alias("_warehouse_id"))
    e = events.withColumn("_po_line_id", key_id("purchase_order_lines", "po_number", "sku"))
    e = e.join(lines.select(*line_cols), F.col("_po_line_id") == F.col("_pl"), "left")
    return e.join(wh, F.col("warehouse_code") == F.col("_wc"), "left").drop("_wc")


def annotate_event_load(
    events: DataFrame,
    event_keys: DataFrame,
    lines: DataFrame,
    warehouses: DataFrame,
    prior_receipts: DataFrame,
    batch: str | None = None,
) -> DataFrame:
    """Event rows with ``_outcome`` and the typed columns of receiving_transactions."""
    scope = _scope(batch)
    e = _flag_in(events, event_keys, [*scope, "po_number", "sku", "event_number"], "_quarantined")
    e = resolve_events(e, lines, warehouses)
    resolved = F.col("_pl").isNotNull() & F.col("_warehouse_id").isNotNull()
    if batch and "_line_batch" in e.columns:
        resolved = resolved & F.coalesce(F.col("_line_batch") <= F.col(batch), F.lit(True))
    e = e.withColumn("_resolved", resolved).withColumn("_event_number", parse_int("event_number"))
    stored = prior_receipts.select(F.col("po_line_id").alias("_sp"), F.col("event_number").alias("_se")).distinct()
    e = e.join(
        stored.withColumn("_stored", F.lit(True)),
        (F.col("_pl") == F.col("_sp")) & (F.col("_event_number") == F.col("_se")),
        "left",
    ).drop("_sp", "_se")
    e = e.withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False)))
    candidate = ~F.col("_quarantined") & F.col("_resolved") & ~F.col("_stored")
    if batch:
        first = (
            e.where(candidate)
            .groupBy(F.col("_pl").alias("_fpl"), F.col("_event_number").alias("_fen"))
            .agg(F.min(batch).alias("_load_batch"))
        )
        e = e.join(
            first, (F.col("_pl") == F.col("_fpl")) & (F.col("_event_number") == F.col("_fen")), "left"
        ).drop("_fpl", "_fen")
        earlier = F.coalesce(F.col("_load_batch") < F.col(batch), F.lit(False))
    else:
        e = e.withColumn("_load_batch", F.when(candidate, F.lit(True)))
        earlier = F.lit(False)
    outcome = (
        F.when(F.col("_quarantined"), QUARANTINED)
        .when(~F.col("_resolved"), UNRESOLVED)
        .when(F.col("_stored") | earlier, ALREADY)
        .otherwise(LOADED)
    )
    return e.withColumn("_outcome", outcome).select(
        *events.columns,
        "_outcome",
        "_load_batch",
        key_id("receiving_transactions", "po_number", "sku", "event_number").alias("receiving_id"),
        F.col("_pl").alias("po_line_id"),
        F.col("_warehouse_id").alias("warehouse_id"),
        F.col("_product_id").alias("product_id"),
    )


def new_receipts(annotated_events: DataFrame) -> DataFrame:
    """receiving_transactions rows of the staged events this load inserts, with ``product_id`` and ``_record_key``."""
    values, shown = _loaded_values(annotated_events, RECEIPT_KEY, RECEIPT_VALUES)
    return annotated_events.where(F.col("_outcome") == LOADED).select(
        "receiving_id",
        "po_line_id",
        "warehouse_id",
        "product_id",
        values["quantity_received"],
        values["received_date"],
        F.lit(None).cast("bigint").alias("received_by_employee_id"),
        values["event_number"],
        values["quantity_accepted"],
        values["quantity_damaged"],
        values["quantity_rejected"],
        shown,
    )


def stored_columns(df: DataFrame, table: str) -> DataFrame:
    """Just the stored columns of ``table``, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STORED[table].fields])
