"""Reports on small stored tables built here, covering the report definitions."""

import datetime as dt
from decimal import Decimal

from stockledger.plans import analytics as A
from stockledger.plans import kpis as K
from stockledger.plans import views as W
from stockledger.sources import schemas as S

D = dt.date


def tables(spark, suppliers, orders, lines, receipts=(), products=None, warehouses=None, balances=()):
    products = products or [(10, "SKU-1", "Widget", "Parts", "EA", 5)]
    warehouses = warehouses or [(100, "WH-1", "North DC", "Springfield")]
    return {
        "suppliers": spark.createDataFrame(suppliers, S.SUPPLIERS),
        "products": spark.createDataFrame(products, S.PRODUCTS),
        "warehouses": spark.createDataFrame(warehouses, S.WAREHOUSES),
        "purchase_orders": spark.createDataFrame(orders, S.PURCHASE_ORDERS),
        "purchase_order_lines": spark.createDataFrame(lines, S.PURCHASE_ORDER_LINES),
        "receiving_transactions": spark.createDataFrame(list(receipts), S.RECEIVING_TRANSACTIONS),
        "inventory_balances": spark.createDataFrame(list(balances), S.INVENTORY_BALANCES),
        "inventory_transactions": spark.createDataFrame([], S.INVENTORY_TRANSACTIONS),
    }


def order(po_id, supplier_id, start, days, status="Open"):
    return (po_id, f"PO-{po_id}", supplier_id, start, start + dt.timedelta(days=days) if days is not None else None, status, None)


def line(line_id, po_id, qty=10, received=0, cost="1.00", product=10):
    return (line_id, po_id, product, qty, received, Decimal(cost))


def receipt(rid, line_id, when, n=1, gross=10, acc=10, dmg=0, rej=0, wh=100):
    return (rid, line_id, wh, gross, when, None, n, acc, dmg, rej)


def test_line_weighting_differs_from_order_weighting(spark):
    # one supplier: a 10-day order with three lines and a 20-day order with one
    t = tables(
        spark,
        [(1, "ACME", None, 7, "Active"), (2, "Idle Co", None, 7, "Active")],
        [order(1, 1, D(2025, 1, 1), 10), order(2, 1, D(2025, 1, 1), 20)],
        [line(11, 1), line(12, 1), line(13, 1), line(21, 2)],
    )
    q = {r.supplier_name: r for r in A.supplier_lead_time_variance(t).collect()}
    assert q["ACME"].avg_planned_lead_time_days == 15.0 and "Idle Co" not in q
    v = {r.supplier_name: r for r in W.vw_supplier_performance(t).collect()}
    assert v["ACME"].avg_planned_lead_time_days == 12.5
    assert v["ACME"].total_po_value == Decimal("40.00")
    assert v["Idle Co"].total_purchase_orders == 0 and v["Idle Co"].total_po_value is None


def test_exact_decimal_mean(spark):
    # quoted 7 days; 19 orders of 7 days and one of 8: variance 0.1, not 0.0
    orders = [order(i, 1, D(2025, 1, 1), 7) for i in range(19)] + [order(19, 1, D(2025, 1, 1), 8)]
    t = tables(spark, [(1, "ACME", None, 7, "Active")], orders, [])
    (r,) = A.supplier_lead_time_variance(t).collect()
    assert r.avg_planned_lead_time_days == 7.1 and r.avg_days_over_quoted_lead_time == 0.1
    (w,) = A.weighted_lead_time_variance(t).collect()
    assert w.purchase_orders == 20 and w.weighted_variance == 0.1


def test_undated_supplier_sorts_first(spark):
    t = tables(
        spark,
        [(1, "Dated", None, 7, "Active"), (2, "Undated", None, 7, "Active")],
        [order(1, 1, D(2025, 1, 1), 30), order(2, 2, D(2025, 1, 1), None)],
        [],
    )
    rows = A.supplier_lead_time_variance(t).collect()
    assert rows[0].supplier_name == "Undated" and rows[0].avg_days_over_quoted_lead_time is None


def test_split_delivery_counts_ordered_per_receipt_by_default(spark):
    # a line of 100 accepted as 60 and 40
    t = tables(
        spark,
        [(1, "ACME", None, 7, "Active")],
        [order(1, 1, D(2025, 1, 1), 10)],
        [line(11, 1, qty=100, received=100)],
        [receipt(1, 11, dt.datetime(2025, 1, 5), 1, 60, 60), receipt(2, 11, dt.datetime(2025, 1, 8), 2, 40, 40)],
    )
    (r,) = A.inventory_discrepancies(t).collect()
    assert r.total_ordered == 200 and r.shortfall == 100 and r.pct_never_accepted == 0.0
    assert A.inventory_discrepancies(t, per_line=True).count() == 0


def test_received_at_end_of_expected_day_is_not_late(spark):
    t = tables(
        spark,
        [(1, "ACME", None, 7, "Active")],
        [order(1, 1, D(2025, 1, 1), 10)],
        [line(11, 1)],
        [receipt(1, 11, dt.datetime(2025, 1, 11, 23, 59)), receipt(2, 11, dt.datetime(2025, 1, 12, 0, 1), 2)],
    )
    (b,) = A.receiving_bottlenecks(t).collect()
    assert b.total_receipts == 2 and b.late_receipt_count == 1 and b.avg_days_late == 0.5
    (k,) = K.receiving_kpis(t).collect()
    assert k.receiving_events == 2 and k.late_receiving_events == 1


def test_empty_slice_counts_zero_and_ratios_null(spark):
    t = tables(spark, [(1, "ACME", None, 7, "Active")], [order(1, 1, D(2025, 1, 1), 10)], [line(11, 1)])
    (k,) = K.receiving_kpis(t).collect()
    assert k.receiving_events == 0 and k.late_receiving_events == 0
    assert k.avg_delivery_variance is None and k.receipt_exception_rate is None and k.accepted_units is None


def test_stockout_includes_equal_and_violations_are_strict(spark):
    balances = [(1, 100, 10, 5, "A-1", None), (2, 100, 20, 2, None, None)]
    products = [(10, "SKU-1", "Widget", "Parts", "EA", 5), (20, "SKU-2", "Bolt", "Parts", "EA", 5)]
    t = tables(spark, [], [], [], products=products, balances=balances)
    assert sorted(r.sku for r in A.stockout_risk(t).collect()) == ["SKU-1", "SKU-2"]
    assert [r.sku for r in A.safety_stock_violations(t).collect()] == ["SKU-2"]
    (k,) = K.inventory_kpis(t).collect()
    assert k.at_risk_locations == 2 and k.quantity_on_hand == 7


def test_top_skus_and_quantiles_against_brute_force(spark):
    receipts = [receipt(i, 11, dt.datetime(2025, 1, 1) + dt.timedelta(days=i % 17), i, 10, i % 7, 10 - i % 7) for i in range(1, 60)]
    t = tables(spark, [(1, "ACME", None, 7, "Active")], [order(1, 1, D(2025, 1, 1), 5)], [line(11, 1)], receipts)
    (q,) = A.receiving_delay_quantiles(t).collect()
    late = sorted((dt.datetime(2025, 1, 1) + dt.timedelta(days=i % 17)).date().toordinal() - D(2025, 1, 6).toordinal() for i in range(1, 60))
    n = len(late)
    for p, got in ((0.5, q.p50_days_late), (0.9, q.p90_days_late)):
        ranks = [i + 1 for i, v in enumerate(late) if v == got]
        target = -(-int(p * n * 1000) // 1000)
        assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks)
    (top,) = A.top_received_skus(t).collect()
    assert top.rank_position == 1 and top.accepted_units == sum(i % 7 for i in range(1, 60))


def test_distributed_ranking_matches_a_sort(spark):
    from pyspark.sql import functions as F

    from stockledger.plans.kpis import ranked

    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 1000).alias("a"), F.col("id").alias("b")
    )
    out = ranked(df, [F.desc("a"), F.asc("b")]).collect()
    assert [r.rank_position for r in out] == list(range(1, 5001))
    expected = sorted(((r.a, r.b) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [(r.a, r.b) for r in out] == expected


def test_dashboard_slices_hold_the_measures_of_each_filter_value(spark):
    balances = [(1, 100, 10, 5, "A-1", None), (2, 100, 20, 2, None, None)]
    products = [(10, "SKU-1", "Widget", "Parts", "EA", 5), (20, "SKU-2", "Bolt", None, "EA", 1)]
    suppliers = [(1, "ACME", None, 7, "Active"), (2, "Idle Co", None, 7, "Active")]
    t = tables(spark, suppliers, [order(1, 1, D(2025, 1, 1), 10)], [line(11, 1)], products=products, balances=balances)
    out = {(r.filter_field, r.filter_value, r.measure): r.value for r in K.dashboard_slices(t).collect()}
    assert out["supplier_status", "Active", "total_suppliers"] == 2
    assert out["supplier_name", "ACME", "total_po_value"] == 10
    assert out["supplier_name", "Idle Co", "avg_lead_time_variance"] is None
    assert out["category", None, "quantity_on_hand"] == 2
    assert out["sku", "SKU-1", "at_risk_locations"] == 1 and out["location_city", "Springfield", "at_risk_locations"] == 1
    assert len(out) == 3 * 4 + (1 + 1 + 2 + 2) * 2
