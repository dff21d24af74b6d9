"""Data-quality rules for the purchase-order and receiving extracts.

Each rule is a named boolean ``Column`` over an annotated extract.  Lookups
against master data are computed once as flag columns, then all rules of an
extract are evaluated in one projection that emits one issue row per (row,
failed rule).  Issues of repeated keys name nothing but the key, so they come
from the keys' row counts and the extract's rows are never shuffled.
Rules are independent: a row failing several rules gives several issues, and
issues are never de-duplicated.

Issue rows carry ``dataset`` and the raw key columns (``po_number``, ``sku``,
``event_number``) beside the display ``record_id`` so quarantine joins on the
keys themselves, NULL matching NULL.

``scope`` columns (for example the extract day) limit the repeated-key tests
to rows sharing the scope, which is how one day's file is validated alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.functions import is_blank, parse_date, parse_decimal, parse_int, parse_money, parse_timestamp, record_id
from stockledger.sources.schemas import ISSUES, PO_STATUSES

HEADERS, LINES, EVENTS = "headers", "lines", "events"
ISSUE_COLUMNS = [f.name for f in ISSUES.fields]
STRICT_COLUMNS = ISSUE_COLUMNS[:-1]
EVENT_KEY = ["po_number", "sku", "event_number"]
EVENT_QUANTITIES = ["quantity_received", "quantity_accepted", "quantity_damaged", "quantity_rejected"]


@dataclass(frozen=True)
class Rule:
    """One data-quality rule: which rows fail it and what the issue row says."""

    rule_id: str
    field: str
    predicate: Column
    description: str
    value: str | None = None  # column reported as value; defaults to ``field``
    sieve: Column | None = None  # a shorter test that every failing row meets, and no row without an issue


# ---------------------------------------------------------------- annotation
def flag_repeated(df: DataFrame, keys: Sequence[str], flag: str, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``flag``: True on every row whose ``keys`` (within ``scope``) occur more than once.

    NULL key parts compare equal.  The repeated keys are aggregated first with
    map-side partial counts, so only the (usually few) repeated keys are joined
    back to the rows.
    """
    cols = [*scope, *keys]
    alias = [f"_rk{i}" for i in range(len(cols))]
    repeated = (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(*[F.col(c).alias(a) for c, a in zip(cols, alias)])
        .withColumn(flag, F.lit(True))
    )
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(cols, alias)])
    return df.join(repeated, cond, "left").drop(*alias).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_known(df: DataFrame, column: str, lookup: DataFrame, lookup_column: str, flag: str) -> DataFrame:
    """Add ``flag``: True when ``column`` equals exactly some ``lookup_column`` value."""
    known = (
        lookup.select(F.col(lookup_column).alias("_lk"))
        .where(F.col("_lk").isNotNull())
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return (
        df.join(known, F.col(column) == F.col("_lk"), "left")
        .drop("_lk")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


def _key_columns(dataset: str) -> list[Column]:
    sku = F.col("sku") if dataset in (LINES, EVENTS) else F.lit(None).cast("string")
    event = F.col("event_number") if dataset == EVENTS else F.lit(None).cast("string")
    parts = {HEADERS: ["po_number"], LINES: ["po_number", "sku"], EVENTS: ["po_number", "sku", "event_number"]}
    return [
        F.lit(dataset).alias("dataset"),
        F.col("po_number").alias("po_number"),
        sku.alias("sku"),
        event.alias("event_number"),
        record_id(*parts[dataset]).alias("record_id"),
    ]


def issues_of(df: DataFrame, dataset: str, rules: Sequence[Rule], carry: Sequence[str] = ()) -> DataFrame:
    """One issue row per (row of ``df``, failed rule), all rules in a single pass."""
    failed = [F.coalesce(r.predicate, F.lit(False)) for r in rules]
    checks = [
        F.when(
            f,
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.field).alias("field"),
                F.col(r.value or r.field).cast("string").alias("value"),
                F.lit(r.description).alias("description"),
            ),
        )
        for r, f in zip(rules, failed)
    ]
    # All rows meet one compiled filter, kept short by the rules' sieves. Only those with an issue get the list of their issues, which
    # ``array_compact`` keeps in a step of its own: compiled together, the two are too long for the JVM to
    # optimize. The outer form of ``inline`` keeps Spark from testing the list in the filter again.
    keys = ["dataset", "po_number", "sku", "event_number", "record_id", *carry]
    found = [f if r.sieve is None else r.sieve for r, f in zip(rules, failed)]
    flagged = df.where(reduce(lambda a, b: a | b, found)).select(
        *_key_columns(dataset), *carry, F.array_compact(F.array(*checks)).alias("_issues")
    )
    return flagged.select(*keys, F.inline_outer("_issues"))


# How many copies of a key one row stands for while its issues are written out.
COPIES_AT_ONCE = 10_000


def repeated_key_issues(df: DataFrame, dataset: str, rule: Rule, keys: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """One issue of ``rule`` per row whose ``keys`` (within ``scope``) occur more than once; NULL parts compare equal."""
    counted = df.groupBy(*scope, *keys).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    size = F.lit(COPIES_AT_ONCE).cast("bigint")
    blocks = counted.withColumn("_before", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1, size)))
    rows = blocks.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(size, F.col("_copies") - F.col("_before"))))
    )
    return issues_of(rows, dataset, [replace(rule, predicate=F.lit(True))], scope)


# ---------------------------------------------------------------- values
Parsers = Mapping[str, Callable[[str], Column]]
HEADER_DATES: Parsers = dict.fromkeys(("order_date", "expected_delivery_date"), parse_date)
LINE_VALUES: Parsers = {"quantity_ordered": parse_int, "quantity_received": parse_int, "unit_cost": parse_money}
EVENT_VALUES: Parsers = {
    "event_number": parse_int,
    "order_date": parse_timestamp,
    "received_date": parse_timestamp,
    **dict.fromkeys(EVENT_QUANTITIES, parse_int),
}


def parsed(parsers: Parsers) -> dict[str, Column]:
    """The typed value of each text column."""
    return {name: parse(name) for name, parse in parsers.items()}


def add_values(df: DataFrame, parsers: Parsers) -> tuple[DataFrame, dict[str, Column]]:
    """Parse each text column once: the rows with the typed columns added, and those columns by name."""
    added = df.select("*", *[column.alias(f"_value_{name}") for name, column in parsed(parsers).items()])
    return added, {name: F.col(f"_value_{name}") for name in parsers}


# ---------------------------------------------------------------- rules
def _header_rules(values: Mapping[str, Column] | None = None) -> dict[str, Rule]:
    values = values or parsed(HEADER_DATES)
    order, expected = values["order_date"], values["expected_delivery_date"]
    return {
        "duplicate_po_numbers": Rule(
            "SCHEMA-uq_po_number", "po_number", F.col("_po_repeated"), "po_number occurs in more than one header row"
        ),
        "missing_supplier": Rule("RULE-001", "supplier_name", is_blank("supplier_name"), "supplier name is missing"),
        "unknown_supplier": Rule(
            "RULE-001",
            "supplier_name",
            ~is_blank("supplier_name") & ~F.col("_supplier_known"),
            "supplier name is not in supplier master data",
        ),
        "delivery_before_order": Rule(
            "SCHEMA-chk_delivery_date",
            "expected_delivery_date",
            expected < order,
            "expected_delivery_date must not be before order_date",
        ),
        "blank_status": Rule("SCHEMA-not-null-po_status", "po_status", is_blank("po_status"), "status is missing"),
        "invalid_status": Rule(
            "SCHEMA-chk_po_status",
            "po_status",
            ~is_blank("po_status") & ~F.col("po_status").isin(PO_STATUSES),
            "status is not one of the allowed purchase-order statuses",
        ),
    }


def _line_rules(values: Mapping[str, Column] | None = None) -> dict[str, Rule]:
    values = values or parsed(LINE_VALUES)
    ordered, received, cost = values["quantity_ordered"], values["quantity_received"], values["unit_cost"]
    # only text that is no amount of money, such as one with three decimals, is parsed again
    free = F.when(cost.isNotNull(), cost <= 0).otherwise(parse_decimal("unit_cost") <= 0)
    return {
        "negative_quantity": Rule(
            "SCHEMA-chk_quantity_positive", "quantity_ordered", ordered < 0, "quantity_ordered must not be negative"
        ),
        "over_received": Rule(
            "SCHEMA-chk_received_vs_ordered",
            "quantity_received",
            received > ordered,
            "quantity_received must not exceed quantity_ordered",
        ),
        "unknown_sku": Rule(
            "FK-product_sku",
            "sku",
            F.col("sku").isNull() | ~F.col("_sku_known"),
            "sku is missing or not in product master data",
        ),
        "zero_or_negative_cost": Rule(
            "SCHEMA-chk_unit_cost", "unit_cost", free, "unit_cost must be above zero"
        ),
    }


def _event_rules(values: Mapping[str, Column] | None = None) -> dict[str, Rule]:
    values = values or parsed(EVENT_VALUES)
    g, a, d, r = (values[c] for c in EVENT_QUANTITIES)
    any_missing = g.isNull() | a.isNull() | d.isNull() | r.isNull()
    negative = reduce(lambda x, y: x | y, [F.coalesce(c < 0, F.lit(False)) for c in (a, d, r)])
    return {
        "quantity_mismatch": Rule(
            "SCHEMA-chk_receiving_quality_breakdown",
            "quantity_received",
            any_missing | (a.cast("bigint") + d + r != g),
            "accepted, damaged and rejected units do not add up to the units received",
        ),
        "negative_quantities": Rule(
            "SCHEMA-chk_receiving_quality_nonnegative",
            "quantity_damaged",
            negative | F.coalesce(g <= 0, F.lit(False)),
            "an outcome quantity is negative or the received quantity is not positive",
        ),
        "before_order": Rule(
            "LOGIC-received_before_ordered",
            "received_date",
            values["received_date"] < values["order_date"],
            "received before the order date",
        ),
        "unknown_warehouse": Rule(
            "FK-warehouse_code",
            "warehouse_code",
            F.col("warehouse_code").isNull() | ~F.col("_warehouse_known"),
            "warehouse code is missing or not in warehouse master data",
        ),
        "duplicate_event": Rule(
            "SCHEMA-uq_receiving_po_line_event",
            "event_number",
            F.col("_event_repeated"),
            "(po_number, sku, event_number) occurs in more than one event row",
        ),
    }


# ---------------------------------------------------------------- annotated extracts
def annotate_headers(headers: DataFrame, supplier_seed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    h = flag_repeated(headers, ["po_number"], "_po_repeated", scope)
    return flag_known(h, "supplier_name", supplier_seed, "supplier_name", "_supplier_known")


def annotate_lines(lines: DataFrame, product_seed: DataFrame) -> DataFrame:
    return flag_known(lines, "sku", product_seed, "sku", "_sku_known")


def annotate_events(events: DataFrame, warehouse_seed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    e = flag_repeated(events, ["po_number", "sku", "event_number"], "_event_repeated", scope)
    return flag_known(e, "warehouse_code", warehouse_seed, "warehouse_code", "_warehouse_known")


# ---------------------------------------------------------------- single rules
def check_duplicate_po_numbers(headers: DataFrame) -> DataFrame:
    """Every header row whose po_number (exact, NULL as one value) occurs in two or more rows."""
    return repeated_key_issues(headers, HEADERS, _header_rules()["duplicate_po_numbers"], ["po_number"])


def check_missing_supplier(headers: DataFrame) -> DataFrame:
    """Header rows whose supplier name is NULL, empty or white space."""
    return issues_of(headers, HEADERS, [_header_rules()["missing_supplier"]])


def check_unknown_supplier(headers: DataFrame, supplier_seed: DataFrame) -> DataFrame:
    """Header rows naming a supplier that master data does not know (exact match)."""
    h = flag_known(headers, "supplier_name", supplier_seed, "supplier_name", "_supplier_known")
    return issues_of(h, HEADERS, [_header_rules()["unknown_supplier"]])


def check_delivery_before_order(headers: DataFrame) -> DataFrame:
    """Header rows whose parsed expected delivery date precedes the parsed order date."""
    return issues_of(headers, HEADERS, [_header_rules()["delivery_before_order"]])


def check_blank_status(headers: DataFrame) -> DataFrame:
    """Header rows with a NULL, empty or white-space status."""
    return issues_of(headers, HEADERS, [_header_rules()["blank_status"]])


def check_invalid_status(headers: DataFrame) -> DataFrame:
    """Header rows whose non-blank status is not one of the four allowed values (exact)."""
    return issues_of(headers, HEADERS, [_header_rules()["invalid_status"]])


def check_negative_quantity(lines: DataFrame) -> DataFrame:
    """Order lines whose ordered quantity parses below zero."""
    return issues_of(lines, LINES, [_line_rules()["negative_quantity"]])


def check_over_received(lines: DataFrame) -> DataFrame:
    """Order lines whose received quantity exceeds the ordered quantity."""
    return issues_of(lines, LINES, [_line_rules()["over_received"]])


def check_unknown_sku(lines: DataFrame, product_seed: DataFrame) -> DataFrame:
    """Order lines whose SKU is NULL or not in product master data (exact)."""
    return issues_of(annotate_lines(lines, product_seed), LINES, [_line_rules()["unknown_sku"]])


def check_zero_or_negative_cost(lines: DataFrame) -> DataFrame:
    """Order lines whose unit cost parses to zero or less."""
    return issues_of(lines, LINES, [_line_rules()["zero_or_negative_cost"]])


def check_receiving_quantity_mismatch(events: DataFrame) -> DataFrame:
    """Events with a missing quantity or outcomes that do not add up to the gross quantity."""
    return issues_of(events, EVENTS, [_event_rules()["quantity_mismatch"]])


def check_receiving_negative_quantities(events: DataFrame) -> DataFrame:
    """Events with a negative outcome or a gross quantity of zero or less."""
    return issues_of(events, EVENTS, [_event_rules()["negative_quantities"]])


def check_receiving_before_order(events: DataFrame) -> DataFrame:
    """Events received strictly before their own order date."""
    return issues_of(events, EVENTS, [_event_rules()["before_order"]])


def check_receiving_unknown_warehouse(events: DataFrame, warehouse_seed: DataFrame) -> DataFrame:
    """Events whose warehouse code is NULL or not in warehouse master data (exact)."""
    e = flag_known(events, "warehouse_code", warehouse_seed, "warehouse_code", "_warehouse_known")
    return issues_of(e, EVENTS, [_event_rules()["unknown_warehouse"]])


def check_receiving_duplicate_event(events: DataFrame) -> DataFrame:
    """Every event whose (po_number, sku, event_number) occurs in two or more rows."""
    return repeated_key_issues(events, EVENTS, _event_rules()["duplicate_event"], EVENT_KEY)


# ---------------------------------------------------------------- suites
def po_header_issues(headers: DataFrame, supplier_seed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    rules = _header_rules()
    repeated = repeated_key_issues(headers, HEADERS, rules.pop("duplicate_po_numbers"), ["po_number"], scope)
    h = flag_known(headers, "supplier_name", supplier_seed, "supplier_name", "_supplier_known")
    return issues_of(h, HEADERS, list(rules.values()), scope).unionByName(repeated)


def po_line_issues(lines: DataFrame, product_seed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return issues_of(annotate_lines(lines, product_seed), LINES, list(_line_rules().values()), scope)


def validate_purchase_orders(
    headers: DataFrame,
    lines: DataFrame,
    supplier_seed: DataFrame,
    product_seed: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """The ten PO rules over both extracts as one issue log."""
    return po_header_issues(headers, supplier_seed, scope).unionByName(po_line_issues(lines, product_seed, scope))


def validate_receiving(events: DataFrame, warehouse_seed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The five receiving rules as one issue log."""
    rules = _event_rules()
    repeated = repeated_key_issues(events, EVENTS, rules.pop("duplicate_event"), EVENT_KEY, scope)
    e = flag_known(events, "warehouse_code", warehouse_seed, "warehouse_code", "_warehouse_known")
    return issues_of(e, EVENTS, list(rules.values()), scope).unionByName(repeated)


# ---------------------------------------------------------------- strict rules
def _presence_rules(fields: Sequence[str], parsers: dict[str, Column], required: Sequence[str]) -> list[Rule]:
    rules = []
    for field in fields:
        absent = parsers[field].isNull()
        sieve = absent if field in required else None  # a required field without a value is missing or malformed
        if field in required:
            rules.append(Rule("STRICT-missing", field, is_blank(field), f"{field} is missing", sieve=sieve))
        rules.append(
            Rule("STRICT-malformed", field, absent & ~is_blank(field), f"{field} cannot be parsed", sieve=sieve)
        )
    return rules


def _strict_header_rules(values: Mapping[str, Column]) -> list[Rule]:
    return _presence_rules(list(HEADER_DATES), values, ["order_date"])


def _strict_line_rules(values: Mapping[str, Column]) -> list[Rule]:
    fields = list(LINE_VALUES)
    return _presence_rules(fields, values, fields) + [
        Rule("STRICT-zero_ordered", "quantity_ordered", values["quantity_ordered"] == 0, "ordered quantity is zero"),
        Rule("STRICT-negative_received", "quantity_received", values["quantity_received"] < 0, "received quantity is negative"),
    ]


def _strict_event_rules(values: Mapping[str, Column]) -> list[Rule]:
    return _presence_rules(list(EVENT_VALUES), values, list(EVENT_VALUES))


def _repeated_line_issues(lines: DataFrame, scope: Sequence[str]) -> DataFrame:
    rule = Rule("STRICT-uq_po_line", "sku", F.lit(True), "(po_number, sku) occurs in more than one line")
    return repeated_key_issues(lines, LINES, rule, ["po_number", "sku"], scope)


def strict_header_issues(headers: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return issues_of(headers, HEADERS, _strict_header_rules(parsed(HEADER_DATES)), scope).select(*STRICT_COLUMNS, *scope)


def strict_line_issues(lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    issues = issues_of(lines, LINES, _strict_line_rules(parsed(LINE_VALUES)), scope)
    return issues.unionByName(_repeated_line_issues(lines, scope)).select(*STRICT_COLUMNS, *scope)


def strict_event_issues(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return issues_of(events, EVENTS, _strict_event_rules(parsed(EVENT_VALUES)), scope).select(*STRICT_COLUMNS, *scope)


def strict_validation(headers: DataFrame, lines: DataFrame, events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Missing or malformed values, zero ordered, negative received and repeated order lines.

    These rows would otherwise pass the extract rules and then break a table
    constraint during loading; reporting them lets the loaders quarantine
    them instead of failing.
    """
    return (
        strict_header_issues(headers, scope)
        .unionByName(strict_line_issues(lines, scope))
        .unionByName(strict_event_issues(events, scope))
    )


# ---------------------------------------------------------------- both suites in one pass
def _marked(*issues: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, issues).withColumn("_strict", F.startswith("rule_id", F.lit("STRICT-")))


def all_order_issues(
    headers: DataFrame,
    lines: DataFrame,
    supplier_seed: DataFrame,
    product_seed: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """``validate_purchase_orders`` and the strict issues, told apart by ``_strict``; each extract is parsed once."""
    h, dates = add_values(headers, HEADER_DATES)
    header_rules = _header_rules(dates)
    repeated = repeated_key_issues(headers, HEADERS, header_rules.pop("duplicate_po_numbers"), ["po_number"], scope)
    h = flag_known(h, "supplier_name", supplier_seed, "supplier_name", "_supplier_known")
    l, values = add_values(lines, LINE_VALUES)
    l = annotate_lines(l, product_seed)
    return _marked(
        issues_of(h, HEADERS, [*header_rules.values(), *_strict_header_rules(dates)], scope),
        repeated,
        issues_of(l, LINES, [*_line_rules(values).values(), *_strict_line_rules(values)], scope),
        _repeated_line_issues(lines, scope),
    )


def all_event_issues(events: DataFrame, warehouse_seed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """``validate_receiving`` and the strict issues, told apart by ``_strict``; the extract is parsed once."""
    e, values = add_values(events, EVENT_VALUES)
    rules = _event_rules(values)
    repeated = repeated_key_issues(events, EVENTS, rules.pop("duplicate_event"), EVENT_KEY, scope)
    e = flag_known(e, "warehouse_code", warehouse_seed, "warehouse_code", "_warehouse_known")
    return _marked(issues_of(e, EVENTS, [*rules.values(), *_strict_event_rules(values)], scope), repeated)


# ---------------------------------------------------------------- summary
def issue_summary(issues: DataFrame, checked: DataFrame) -> DataFrame:
    """Issues per (dataset, rule_id) beside the rows checked in that dataset.

    ``checked`` holds (dataset, rows_checked).  Rules without issues give no row.
    """
    counts = issues.groupBy("dataset", "rule_id").agg(F.count(F.lit(1)).alias("issue_count"))
    return counts.join(checked, "dataset", "left").select("dataset", "rule_id", "issue_count", "rows_checked")


def rows_checked(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """(dataset, rows_checked) for extracts by dataset name, repeated rows included."""
    counts = [
        rows.agg(F.count(F.lit(1)).alias("rows_checked")).select(F.lit(dataset).alias("dataset"), "rows_checked")
        for dataset, rows in extracts.items()
    ]
    return reduce(DataFrame.unionByName, counts)
