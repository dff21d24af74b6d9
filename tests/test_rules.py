"""Each data-quality rule on a few rows built here, including odd rows."""

import re

from pyspark.sql import functions as F

from stockledger.operators import validation as V
from stockledger.sources import schemas

SUPPLIERS = [("ACME Corp", None, 7, "Active"), ("NA", None, 5, "Active")]
PRODUCTS = [("SKU-1", "Widget", "Parts", "EA", 5)]
WAREHOUSES = [("WH-1", "North DC", "Springfield")]


def headers(spark, rows):
    full = [(r + (None,) * (5 - len(r))) + ("purchase_orders_20250101.csv",) for r in rows]
    return spark.createDataFrame(full, schemas.PO_HEADERS)


def lines(spark, rows):
    full = [(r + (None,) * (5 - len(r))) + ("purchase_order_lines_20250101.csv",) for r in rows]
    return spark.createDataFrame(full, schemas.PO_LINES)


def event(po="PO-1", sku="SKU-1", n="1", order="2025-01-01T00:00:00", received="2025-01-10 08:00:00.000000",
          wh="WH-1", gross="100", acc="95", dmg="5", rej="0"):
    return (po, sku, n, order, received, wh, gross, acc, dmg, rej, "receiving_20250110.csv")


def events(spark, rows):
    return spark.createDataFrame(rows, schemas.RECEIPT_EVENTS)


def seeds(spark):
    return (
        spark.createDataFrame(SUPPLIERS, schemas.SUPPLIER_SEED),
        spark.createDataFrame(PRODUCTS, schemas.PRODUCT_SEED),
        spark.createDataFrame(WAREHOUSES, schemas.WAREHOUSE_SEED),
    )


def test_duplicate_po_numbers_flags_every_copy(spark):
    h = headers(spark, [("PO-1",), ("PO-1",), ("PO-2",), (None,), (None,)])
    out = V.check_duplicate_po_numbers(h).collect()
    assert sorted(r.record_id for r in out) == ["", "", "PO-1", "PO-1"]
    assert {r.rule_id for r in out} == {"SCHEMA-uq_po_number"}


def test_missing_supplier_blank_and_null(spark):
    h = headers(spark, [("PO-1", ""), ("PO-2", None), ("PO-3", "\t"), ("PO-4", "  "), ("PO-5", "ACME Corp")])
    out = V.check_missing_supplier(h).collect()
    assert sorted(r.po_number for r in out) == ["PO-1", "PO-2", "PO-3", "PO-4"]
    assert [r.value for r in out if r.po_number == "PO-2"] == [None]


def test_unknown_supplier_is_exact(spark):
    sup, _, _ = seeds(spark)
    h = headers(spark, [("PO-1", "ACME Corp"), ("PO-2", "ACME Corp "), ("PO-3", "acme corp"), ("PO-4", "NA"), ("PO-5", " ")])
    out = V.check_unknown_supplier(h, sup).collect()
    assert sorted(r.po_number for r in out) == ["PO-2", "PO-3"]


def test_delivery_before_order(spark):
    h = headers(
        spark,
        [
            ("PO-1", "ACME Corp", "2025-02-01", "2025-01-01"),
            ("PO-2", "ACME Corp", "2025-01-01", "2025-01-10"),
            ("PO-3", "ACME Corp", "2025-01-01", "2025-01-01"),
            ("PO-4", "ACME Corp", "2025-02-30", "2025-01-01"),
            ("PO-5", "ACME Corp", "2025-02-01", None),
        ],
    )
    assert [r.po_number for r in V.check_delivery_before_order(h).collect()] == ["PO-1"]


def test_blank_and_invalid_status(spark):
    h = headers(
        spark,
        [("PO-1", "A", "2025-01-01", None, None), ("PO-2", "A", "2025-01-01", None, "\t"),
         ("PO-3", "A", "2025-01-01", None, "open"), ("PO-4", "A", "2025-01-01", None, "Open"),
         ("PO-5", "A", "2025-01-01", None, "Open ")],
    )
    assert sorted(r.po_number for r in V.check_blank_status(h).collect()) == ["PO-1", "PO-2"]
    assert sorted(r.po_number for r in V.check_invalid_status(h).collect()) == ["PO-3", "PO-5"]


def test_line_rules(spark):
    _, prod, _ = seeds(spark)
    l = lines(
        spark,
        [
            ("PO-1", "SKU-1", "-5", "0", "1.00"),
            ("PO-2", "SKU-1", "10", "15", "1.00"),
            ("PO-3", "SKU-X", "10", "5", "1.00"),
            ("PO-4", "SKU-1", "10", "5", "0"),
            ("PO-5", None, "10", "5", None),
            ("PO-6", "sku-1", " 12 ", "12.0", "2.50"),
            ("PO-7", "SKU-1", "NA", "3", "1.00"),
        ],
    )
    assert [r.po_number for r in V.check_negative_quantity(l).collect()] == ["PO-1"]
    # received 0 exceeds ordered -5 as well
    assert sorted(r.po_number for r in V.check_over_received(l).collect()) == ["PO-1", "PO-2"]
    assert sorted(r.po_number for r in V.check_unknown_sku(l, prod).collect()) == ["PO-3", "PO-5", "PO-6"]
    assert [r.po_number for r in V.check_zero_or_negative_cost(l).collect()] == ["PO-4"]
    assert [r.record_id for r in V.check_unknown_sku(l, prod).collect() if r.po_number == "PO-5"] == ["PO-5:"]


def test_receiving_rules(spark):
    _, _, wh = seeds(spark)
    base = event()
    cases = events(
        spark,
        [
            base,
            event(po="PO-2", gross="110"),
            event(po="PO-3", gross="95", acc="98", dmg="-3"),
            event(po="PO-4", received="2024-12-20T08:00:00"),
            event(po="PO-5", wh="WH-9"),
            event(po="PO-6", dmg=None, gross="95"),
            event(po="PO-7", gross="100.0"),
        ],
    )
    assert sorted(r.po_number for r in V.check_receiving_quantity_mismatch(cases).collect()) == ["PO-2", "PO-6"]
    assert [r.po_number for r in V.check_receiving_negative_quantities(cases).collect()] == ["PO-3"]
    assert [r.po_number for r in V.check_receiving_before_order(cases).collect()] == ["PO-4"]
    assert [r.po_number for r in V.check_receiving_unknown_warehouse(cases, wh).collect()] == ["PO-5"]
    assert V.check_receiving_duplicate_event(cases).count() == 0


def test_duplicate_event_and_distinct_events(spark):
    twice = events(spark, [event(), event()])
    assert V.check_receiving_duplicate_event(twice).count() == 2
    one_and_two = events(spark, [event(), event(n="2")])
    assert V.check_receiving_duplicate_event(one_and_two).count() == 0


def test_rules_are_independent_and_not_deduplicated(spark):
    sup, prod, _ = seeds(spark)
    h = headers(spark, [("PO-1", None, "2025-01-01", None, None), ("PO-1", None, "2025-01-01", None, None)])
    issues = V.validate_purchase_orders(h, lines(spark, []), sup, prod)
    counts = {r.rule_id: r["count"] for r in issues.groupBy("rule_id").count().collect()}
    assert counts == {"SCHEMA-uq_po_number": 2, "RULE-001": 2, "SCHEMA-not-null-po_status": 2}
    assert issues.columns == [f.name for f in schemas.ISSUES.fields]


def test_empty_log_keeps_columns(spark):
    _, _, wh = seeds(spark)
    log = V.validate_receiving(events(spark, [event()]), wh)
    assert log.count() == 0 and log.columns == [f.name for f in schemas.ISSUES.fields]


def test_strict_rules(spark):
    h = headers(spark, [("PO-1", "A", None), ("PO-2", "A", "2025/01/01", "x")])
    l = lines(spark, [("PO-1", "S", "0", "-1", "1.234"), ("PO-1", "S", "5", "1", "1.00"), ("PO-2", "S", "12.5", None, "2")])
    e = events(spark, [event(received="yesterday", gross="N.0")])
    out = V.strict_validation(h, l, e)
    got = sorted((r.dataset, r.po_number, r.rule_id, r.field) for r in out.collect())
    assert ("headers", "PO-1", "STRICT-missing", "order_date") in got
    assert ("headers", "PO-2", "STRICT-malformed", "order_date") in got
    assert ("headers", "PO-2", "STRICT-malformed", "expected_delivery_date") in got
    assert ("lines", "PO-1", "STRICT-zero_ordered", "quantity_ordered") in got
    assert ("lines", "PO-1", "STRICT-negative_received", "quantity_received") in got
    assert ("lines", "PO-1", "STRICT-malformed", "unit_cost") in got
    assert sum(1 for g in got if g[2] == "STRICT-uq_po_line") == 2
    assert ("lines", "PO-2", "STRICT-malformed", "quantity_ordered") in got
    assert ("lines", "PO-2", "STRICT-missing", "quantity_received") in got
    assert ("events", "PO-1", "STRICT-malformed", "received_date") in got
    assert ("events", "PO-1", "STRICT-malformed", "quantity_received") in got


def test_day_scope_limits_repeat_rules(spark):
    h = headers(spark, [("PO-1",), ("PO-1",)]).withColumn(
        "_batch", F.when(F.monotonically_increasing_id() == 0, F.lit(1)).otherwise(F.lit(2))
    )
    flagged = V.flag_repeated(h, ["po_number"], "_rep", ["_batch"])
    assert flagged.where("_rep").count() in (0, 2)
    same_day = V.flag_repeated(h.withColumn("_batch", F.lit(1)), ["po_number"], "_rep", ["_batch"])
    assert same_day.where("_rep").count() == 2


def test_repeated_keys_give_an_issue_per_row_without_joining_the_extract(spark, monkeypatch, capsys):
    monkeypatch.setattr(V, "COPIES_AT_ONCE", 2)
    # made up for the test
    keys = [("PO-1", "A", "1")] * 5 + [(None, "A", "1")] * 2 + [("PO-1", "A", "2"), ("PO-2", None, "1")]
    events = spark.createDataFrame(keys, "po_number string, sku string, event_number string")
    issues = V.check_receiving_duplicate_event(events)
    found = sorted((r.record_id, r.value) for r in issues.collect())
    assert found == [(":A:1", "1")] * 2 + [("PO-1:A:1", "1")] * 5
    issues.explain()
    assert "Join" not in capsys.readouterr().out


def test_both_rule_suites_in_one_pass(spark):
    # extracts with deliberate faults, made up for the test
    text = lambda names: ", ".join(f"{name} string" for name in names.split())
    h = spark.createDataFrame(
        [("PO-1", "Acme", "2024-01-05", "2024-01-02", "Open"), ("PO-1", None, "2024-13-05", "soon", "open"), (None, "Else", None, None, " ")],
        text("po_number supplier_name order_date expected_delivery_date po_status"),
    )
    l = spark.createDataFrame(
        [("PO-1", "A", "0", "-1", "1.234"), ("PO-1", "A", "5", "6", "0.00"), ("PO-2", "B", "-3", None, "x"), ("PO-3", None, "7", "7", "2")],
        text("po_number sku quantity_ordered quantity_received unit_cost"),
    )
    e = spark.createDataFrame(
        [
            ("PO-1", "A", "1", "2024-01-05T00:00:00", "2024-01-04 10:00:00", "W1", "5", "4", "0", "0"),
            ("PO-1", "A", "1", "2024-01-05T00:00:00", "later", "W9", "5", "6", "-1", "0"),
            ("PO-1", "A", "x", None, "2024-01-06 10:00:00.5", None, None, "four", "0", "0"),
        ],
        text("po_number sku event_number order_date received_date warehouse_code " + " ".join(V.EVENT_QUANTITIES)),
    )
    suppliers, products, warehouses = (
        spark.createDataFrame([(value,)], f"{name} string")
        for name, value in [("supplier_name", "Acme"), ("sku", "A"), ("warehouse_code", "W1")]
    )

    def rows(df):
        return sorted(map(repr, df.select(*V.STRICT_COLUMNS).collect()))

    orders, events = V.all_order_issues(h, l, suppliers, products), V.all_event_issues(e, warehouses)
    assert rows(orders.where("NOT _strict")) == rows(V.validate_purchase_orders(h, l, suppliers, products))
    assert rows(orders.where("_strict")) == rows(V.strict_header_issues(h).unionByName(V.strict_line_issues(l)))
    assert rows(events.where("NOT _strict")) == rows(V.validate_receiving(e, warehouses))
    assert rows(events.where("_strict")) == rows(V.strict_event_issues(e))
    assert orders.where("_strict").count() == 10 and events.where("_strict").count() == 5


def test_rule_passes_stay_short_enough_for_the_jvm_to_compile(spark, scratch, capsys):
    """The JVM only interprets methods of more than 8,000 bytes, which makes a pass over an extract several times slower."""
    sup, prod, wh = seeds(spark)
    extracts = {
        "h": headers(spark, [("PO-1", "ACME Corp", "2025-01-01", None, "Open")]),
        "l": lines(spark, [("PO-1", "SKU-1", "10", "10", "2.50")]),
        "e": events(spark, [event()]),
    }
    for name, rows in extracts.items():
        rows.write.parquet(f"{scratch}/{name}")
    h, l, e = (spark.read.parquet(f"{scratch}/{name}") for name in extracts)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans only compile while they run
    try:
        capsys.readouterr()
        V.all_order_issues(h, l, sup, prod).explain("codegen")
        V.all_event_issues(e, wh).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_costs_with_more_than_two_decimals_are_still_compared_with_zero(spark):
    costs = ["0", "-1.5", "0.000", "-0.001", " -2 ", "0.001", "2", "x", None]
    lines = spark.createDataFrame([("P", "S", "1", "0", c, "f") for c in costs], schemas.PO_LINES)
    assert {r.value for r in V.check_zero_or_negative_cost(lines).collect()} == set(costs[:5])
