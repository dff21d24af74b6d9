"""Day-scoped loading equals a day-at-a-time loop; streams resume without double counting.

Inputs are the sample tables restricted to a window of extract days, written
to a scratch folder.
"""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from stockledger.functions import file_day
from stockledger.plans import jobs
from stockledger.sources.extracts import RawTables
from stockledger.sources.store import TableStore
from stockledger.streaming import movements as MV
from stockledger.streaming.common import file_stream
from stockledger.sources.schemas import STOCK_MOVEMENTS

SEEDS = ["supplier_seed", "product_seed", "warehouse_seed", "department_seed", "employee_roster", "opening_stock"]
EXTRACTS = ["po_headers", "po_lines", "receipt_events"]
RUN_TS = dt.datetime(2026, 9, 1)


@pytest.fixture(scope="module")
def window(spark, data_dir):
    """The sample's extracts from their first 5 extract days, with the seeds."""
    src = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SEEDS + ["stock_movements"]:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    days = (
        spark.read.parquet(f"{src}/po_headers.parquet")
        .select(file_day("source_file").alias("d"))
        .distinct()
        .orderBy("d")
        .limit(5)
        .agg(F.max("d"))
        .first()[0]
    )
    for name in EXTRACTS:
        spark.read.parquet(f"{src}/{name}.parquet").where(file_day("source_file") <= F.lit(days)).write.parquet(
            f"{out}/{name}.parquet"
        )
    return out


def _single_file(df, path):
    """Write ``df`` as one Parquet file, the way a daily feed file lands."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(f"{out}/part")
    (part,) = [f for f in os.listdir(f"{out}/part") if f.endswith(".parquet")]
    shutil.copyfile(f"{out}/part/{part}", path)


def _tables(store):
    return {t: store.read(t) for t in ("purchase_orders", "purchase_order_lines", "receiving_transactions", "inventory_transactions")}


def _same(a, b, cols=None):
    a = a.select(*cols) if cols else a
    b = b.select(*cols) if cols else b
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_count_receipts_whose_order_arrives_later(spark, window):
    from stockledger.streaming.receiving import late_receipt_alert_stream, receiving_stream_load

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SEEDS + ["po_lines"]:
        shutil.copytree(f"{window}/{name}.parquet", f"{folder}/{name}.parquet")
    # each day's receipts are split over two files
    events = spark.read.parquet(f"{window}/receipt_events.parquet")
    events.repartition(2).write.parquet(f"{folder}/receipt_events.parquet")
    loaded, alerts = receiving_stream_load(spark, window), late_receipt_alert_stream(spark, window)
    late = F.col("po_number").eqNullSafe(loaded.agg(F.min("po_number")).first()[0])
    headers = spark.read.parquet(f"{window}/po_headers.parquet")
    headers.where(~late).write.parquet(f"{folder}/po_headers.parquet")
    assert _same(receiving_stream_load(spark, folder), loaded.where(~late))
    assert not _same(late_receipt_alert_stream(spark, folder), alerts)
    headers.where(late).write.mode("append").parquet(f"{folder}/po_headers.parquet")
    assert _same(receiving_stream_load(spark, folder), loaded)
    assert _same(late_receipt_alert_stream(spark, folder), alerts)


def test_stream_load_equals_day_by_day_loads(spark, window):
    from stockledger.streaming.receiving import receiving_stream_load

    streamed = receiving_stream_load(spark, window)
    raw = RawTables(spark, window)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    jobs.load_master_data(raw, store, RUN_TS)
    jobs.load_purchase_orders(raw, store, RUN_TS)
    events = raw["receipt_events"].withColumn("_day", file_day("source_file"))
    for (day,) in events.select("_day").distinct().orderBy("_day").collect():
        jobs.load_receiving(raw, store, RUN_TS, events=events.where(F.col("_day") == day).drop("_day"))
    lines = store.read("purchase_order_lines")
    looped = (
        store.read("receiving_transactions")
        .join(lines.select("po_line_id", "po_id", "product_id"), "po_line_id")
        .join(store.read("purchase_orders").select("po_id", "po_number"), "po_id")
        .join(store.read("products").select("product_id", "sku"), "product_id")
        .join(store.read("warehouses").select("warehouse_id", "warehouse_code"), "warehouse_id")
        .select(*streamed.columns)
    )
    assert looped.count() > 0
    assert _same(streamed, looped)


def test_movement_stream_resumes_and_counts_each_movement_once(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001", "stock_movements.parquet")
    rows = spark.read.parquet(src)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = rows.where(F.col("movement_id") % 2 == 0), rows.where(F.col("movement_id") % 2 == 1)
    _single_file(first, f"{folder}/stock_movements_1.parquet")
    MV.run_to_completion(MV.start(file_stream(spark, folder, "stock_movements", STOCK_MOVEMENTS), root))
    partial = MV.current_result(spark, root).agg(F.sum("movements")).first()[0]
    assert partial == first.count()
    # a later file repeats some movements already delivered
    _single_file(second.unionByName(first.limit(5)), f"{folder}/stock_movements_2.parquet")
    MV.run_to_completion(MV.start(file_stream(spark, folder, "stock_movements", STOCK_MOVEMENTS), root))
    total = MV.current_result(spark, root)
    whole = MV.daily_partial(rows)
    assert _same(total, whole.select(*total.columns))
