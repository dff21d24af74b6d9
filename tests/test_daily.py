"""Loads of arriving files against plain loops, and jobs over altered copies of the sample. All alterations are made up."""

import csv
import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockledger.functions import file_day
from stockledger.plans import entrypoints as E
from stockledger.plans import jobs
from stockledger.plans.daily import cumulative_daily_load, load_text_extracts
from stockledger.sources.extracts import MissingInputError, RawTables, read_csv
from stockledger.sources.schemas import EXTRACTS, ISSUES
from stockledger.sources.store import TableStore
from stockledger.streaming.receiving import late_receipt_alert_stream

SEEDS = ["supplier_seed", "product_seed", "warehouse_seed", "department_seed", "employee_roster", "opening_stock"]
RUN_TS = dt.datetime(2026, 9, 1)
LOADED = ["purchase_orders", "purchase_order_lines", "receiving_transactions", "inventory_transactions", "inventory_balances"]


def bag(df, *without):
    return sorted(map(repr, df.drop(*without, "transaction_date", "last_count_date").collect()))


def copy_tables(spark, data_dir, folder, names, change=lambda _name, df: df):
    for name in names:
        change(name, spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def four_days(spark, data_dir, tmp_path_factory):
    """Orders of one week dealt over four file days, so that receipts, lines and repeats come before, with and after them."""
    folder = str(tmp_path_factory.mktemp("days"))
    headers = spark.read.parquet(os.path.join(data_dir, "sf0.001", "po_headers.parquet"))
    orders = headers.where("po_number IS NOT NULL").select("po_number").distinct().orderBy("po_number").limit(60).cache()

    def deal(name, df):
        if name not in EXTRACTS:
            return df
        day = 1 + F.pmod(F.xxhash64(F.lit(name), *df.columns), F.lit(4))
        dealt = df.join(orders, "po_number").withColumn("source_file", F.concat(F.lit("x_2024010"), day.cast("string"), F.lit(".csv")))
        again = dealt.where(F.xxhash64("po_number", F.lit(name)) % 7 == 0).withColumn("source_file", F.lit("x_20240104.csv"))
        return dealt.unionByName(again).select(*df.columns)

    copy_tables(spark, data_dir, folder, [*SEEDS, *EXTRACTS], deal)
    return folder


def test_cumulative_load_equals_a_loop_over_days(spark, four_days, tmp_path):
    raw = RawTables(spark, four_days)
    looped, whole = TableStore(spark, str(tmp_path / "loop")), TableStore(spark, str(tmp_path / "whole"))
    jobs.load_master_data(raw, looped, RUN_TS)
    jobs.load_master_data(raw, whole, RUN_TS)
    loaded_on, seen = {}, set()
    for day in range(1, 5):
        extracts = [raw[name].where(file_day("source_file") <= F.lit(f"2024-01-0{day}").cast("date")) for name in EXTRACTS]
        jobs.load_purchase_orders(raw, looped, RUN_TS, headers=extracts[0], lines=extracts[1])
        jobs.load_receiving(raw, looped, RUN_TS, events=extracts[2])
        now = {row.receiving_id for row in looped.read("receiving_transactions").collect()}
        loaded_on |= dict.fromkeys(now - seen, day)
        seen = now
        if day == 2:  # the first two days arrive alone, the rest later
            early = RawTables(spark, four_days)
            early._cache = raw._cache | dict(zip(EXTRACTS, extracts))
            cumulative_daily_load(early, whole, RUN_TS)
    result = cumulative_daily_load(raw, whole, RUN_TS).cache()
    for name in LOADED:
        assert bag(looped.read(name)) == bag(whole.read(name)), name
    days = sorted(row.loaded_day.day for row in result.collect())
    assert days == sorted(loaded_on.values()) and len(set(days)) > 2
    assert result.where("loaded_day > arrived_day").count() > 0 == result.where("loaded_day < arrived_day").count()


def write_by_hand(rows, folder: Path, parts: int) -> None:
    """Comma-separated files whose column orders differ."""
    folder.mkdir(parents=True)
    names = [name for name in rows.columns if name != "source_file"]
    data = rows.collect()
    for part in range(parts):
        order = names[part:] + names[:part]
        with open(folder / f"part{part}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(order)
            writer.writerows([row[name] for name in order] for row in data[part::parts])


def test_text_extracts_load_like_tables(spark, four_days, tmp_path):
    files, tables = tmp_path / "files", str(tmp_path / "tables")
    odd = F.when(F.col("po_status") == "Open", 'Open,\n"later" ').otherwise(F.col("po_status"))
    for name in [*SEEDS, *EXTRACTS]:
        rows = spark.read.parquet(f"{four_days}/{name}.parquet")
        rows = rows.withColumn("po_status", odd) if name == "po_headers" else rows
        rows.write.parquet(f"{tables}/{name}.parquet")
        if name in EXTRACTS:
            write_by_hand(rows, files / f"{name}.csv", 3)
    text, parquet = RawTables(spark, tables, text_dir=str(files)), RawTables(spark, tables)
    assert bag(text["po_headers"], "source_file") == bag(parquet["po_headers"], "source_file")
    stores = [TableStore(spark, str(tmp_path / name)) for name in ("text", "parquet")]
    reports = [load_text_extracts(raw, store, f"{store.root}/logs", RUN_TS) for raw, store in zip([text, parquet], stores)]
    assert bag(reports[0]) == bag(reports[1]) and reports[0].agg(F.sum("loaded")).first()[0] > 0
    for name in LOADED:
        assert bag(stores[0].read(name)) == bag(stores[1].read(name)), name
    log = read_csv(spark, f"{stores[0].root}/logs/po_issues.csv", ISSUES)
    assert bag(log) == bag(stores[1].read("po_issue_log", ISSUES))


def test_missing_text_column_fails_before_any_write(spark, four_days, tmp_path):
    for name in EXTRACTS:
        rows = spark.read.parquet(f"{four_days}/{name}.parquet")
        write_by_hand(rows.drop("unit_cost") if name == "po_lines" else rows, tmp_path / "files" / f"{name}.csv", 1)
    store = TableStore(spark, str(tmp_path / "tables"))
    with pytest.raises(MissingInputError):
        load_text_extracts(RawTables(spark, four_days, text_dir=str(tmp_path / "files")), store, str(tmp_path / "logs"))
    assert not os.path.exists(tmp_path / "tables") and not os.path.exists(tmp_path / "logs")


def test_redelivered_file_counts_once(spark, four_days, tmp_path):
    folder = str(tmp_path)
    for name in ["po_headers", "po_lines", "supplier_seed", "product_seed"]:
        spark.read.parquet(f"{four_days}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    events = spark.read.parquet(f"{four_days}/receipt_events.parquet").withColumn("source_file", F.lit("x_20240101.csv"))
    events.write.parquet(f"{folder}/receipt_events.parquet")
    first = bag(late_receipt_alert_stream(spark, folder))
    events.write.mode("append").parquet(f"{folder}/receipt_events.parquet")
    assert first and bag(late_receipt_alert_stream(spark, folder)) == first


def test_extract_validation_needs_only_its_own_tables(spark, data_dir, tmp_path):
    copy_tables(spark, data_dir, str(tmp_path / "orders"), ["po_headers", "po_lines", "supplier_seed", "product_seed"])
    copy_tables(spark, data_dir, str(tmp_path / "receipts"), ["receipt_events", "warehouse_seed"])
    assert E.validate_po_extract(spark, str(tmp_path / "orders")).count() > 0
    assert E.validate_receiving_extract(spark, str(tmp_path / "receipts")).count() > 0


def test_receipts_to_load_are_those_that_the_load_stores(spark, four_days, tmp_path):
    good = F.pmod(F.xxhash64("po_number", "sku", "event_number"), F.lit(5)) > 0
    for name in [*SEEDS, *EXTRACTS]:
        rows = spark.read.parquet(f"{four_days}/{name}.parquet").dropDuplicates()
        if name == "receipt_events":
            rows = rows.withColumn("order_date", F.when(good, F.col("order_date")).otherwise("soon"))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    planned = E.load_receipts(spark, str(tmp_path)).count()
    assert 0 < planned == E.load_receiving(spark, str(tmp_path)).first().events_loaded
    assert planned < E.resolve_receiving_keys(spark, str(tmp_path)).count()
