"""Approximate queries against exact brute force, and the models on held-out rows."""

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockledger.plans import analytics as A
from stockledger.plans import models as ML
from stockledger.plans import views as W
from stockledger.plans.state import loaded_state


@pytest.fixture(scope="module")
def state(spark, data_dir):
    return loaded_state(spark, os.path.join(data_dir, "sf0.001"))


def test_delay_quantiles_are_within_the_rank_bound(state):
    late = defaultdict(list)
    for r in W.vw_receiving_performance(state).where(F.col("days_late").isNotNull()).collect():
        late[r.supplier_name].append(r.days_late)
    out = {r.supplier_name: r for r in A.receiving_delay_quantiles(state).collect()}
    assert set(out) == set(late)
    for name, values in late.items():
        values.sort()
        n = len(values)
        assert out[name].dated_receipts == n
        for q, got in ((0.5, out[name].p50_days_late), (0.9, out[name].p90_days_late)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(r - math.ceil(q * n)) <= 0.01 * n + 1 for r in ranks), (name, q)


def test_distinct_skus_within_five_percent(state):
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in W.vw_receiving_performance(state).select("location_city", "sku").collect():
        exact[r.location_city].add(r.sku)
        counts[r.location_city] += 1
    for r in A.distinct_skus_by_city(state).collect():
        n = len(exact[r.location_city])
        assert r.receipts == counts[r.location_city]
        assert abs(r.distinct_skus - n) <= max(1, round(0.05 * n))


def test_late_delivery_model_beats_the_base_rate_on_held_out_receipts(state):
    scored = ML.score_late_delivery_risk(state).select("is_late", "late_probability").collect()
    assert len(scored) > 50
    base = sum(r.is_late for r in scored) / len(scored)

    def log_loss(p):
        return -sum(math.log(max(1e-9, q if r.is_late else 1 - q)) for r, q in p) / len(p)

    model = log_loss([(r, r.late_probability) for r in scored])
    constant = log_loss([(r, base) for r in scored])
    assert model <= constant


def test_demand_forecast_covers_one_coming_week_and_beats_the_last_week(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", "stock_movements.parquet")).where("transaction_type = 'SHIPMENT'")
    weekly = defaultdict(int)
    for r in rows.select("warehouse_code", "sku", F.to_date("transaction_date").alias("day"), "quantity_delta").collect():
        weekly[r.warehouse_code, r.sku, r.day - dt.timedelta(days=r.day.weekday())] -= r.quantity_delta
    weeks = sorted({week for *_, week in weekly})
    held_out = weeks[len(weeks) * 3 // 4]
    out = ML.forecast_next_week(rows.where(F.col("transaction_date") < F.lit(held_out)), window=8).collect()
    assert {r.forecast_week for r in out} == {held_out}
    errors = naive = 0
    for r in out:
        position = r.warehouse_code, r.sku
        past = [weekly.get((*position, held_out - dt.timedelta(weeks=n)), 0) for n in range(1, r.weeks_used + 1)]
        assert abs(r.forecast_units - sum(past) / len(past)) < 1e-9
        errors += (r.forecast_units - weekly.get((*position, held_out), 0)) ** 2
        naive += (past[0] - weekly.get((*position, held_out), 0)) ** 2
    assert out and errors < naive
