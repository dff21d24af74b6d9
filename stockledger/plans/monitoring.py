"""Data-quality monitoring: extract metrics, issue history and load success rate.

A run is one extract day (the ``yyyyMMdd`` date in the file name).  Each
day's rows are validated alone by putting the day into the scope of the
repeated-key rules, so all days are checked in one distributed pass instead
of one job per day.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions import file_day, is_blank
from stockledger.operators import validation as V
from stockledger.sources.extracts import RawTables
from stockledger.sources.store import TableStore

DAY = "_batch"


def _known(df: DataFrame, lookup: DataFrame, pairs: list[tuple[str, str]], flag: str) -> DataFrame:
    """``flag`` is True when every column equals (exactly, NULL never matching) a lookup row."""
    alias = [f"_k{i}" for i in range(len(pairs))]
    right = lookup.select(*[F.col(r).alias(a) for (_, r), a in zip(pairs, alias)]).distinct().withColumn(flag, F.lit(True))
    cond = reduce(lambda a, b: a & b, [F.col(l) == F.col(a) for (l, _), a in zip(pairs, alias)])
    return df.join(right, cond, "left").drop(*alias).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _metrics(df: DataFrame, name: str, required: list[str]) -> DataFrame:
    complete = reduce(lambda a, b: a & b, [~is_blank(c) for c in required])
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(complete).alias("_c"),
        F.count_if(F.col("_ok")).alias("_i"),
        F.count_if(F.col("_dup")).alias("duplicate_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        "rows",
        F.when(F.col("rows") > 0, F.col("_c") * 100.0 / F.col("rows")).alias("complete_pct"),
        F.when(F.col("rows") > 0, F.col("_i") * 100.0 / F.col("rows")).alias("integrity_pct"),
        "duplicate_rows",
    )


def data_quality_metrics(raw: RawTables) -> DataFrame:
    """Completeness, referential integrity and repeated keys of each raw extract."""
    h, l, e = raw["po_headers"], raw["po_lines"], raw["receipt_events"]
    h2 = V.flag_repeated(_known(h, raw["supplier_seed"], [("supplier_name", "supplier_name")], "_ok"), ["po_number"], "_dup")
    l2 = _known(l, raw["product_seed"], [("sku", "sku")], "_s")
    l2 = _known(l2, h, [("po_number", "po_number")], "_p").withColumn("_ok", F.col("_s") & F.col("_p"))
    l2 = V.flag_repeated(l2, ["po_number", "sku"], "_dup")
    e2 = _known(e, raw["warehouse_seed"], [("warehouse_code", "warehouse_code")], "_w")
    e2 = _known(e2, l, [("po_number", "po_number"), ("sku", "sku")], "_l").withColumn("_ok", F.col("_w") & F.col("_l"))
    e2 = V.flag_repeated(e2, ["po_number", "sku", "event_number"], "_dup")
    return (
        _metrics(h2, "po_headers", ["po_number", "supplier_name", "order_date", "po_status"])
        .unionByName(_metrics(l2, "po_lines", ["po_number", "sku", "quantity_ordered", "quantity_received", "unit_cost"]))
        .unionByName(
            _metrics(
                e2,
                "receipt_events",
                ["po_number", "sku", "event_number", "received_date", "warehouse_code", *V.EVENT_QUANTITIES],
            )
        )
    )


def daily_issues(raw: RawTables) -> DataFrame:
    """Issues of every extract day, each day validated alone; carries run_day and source_file."""
    scope, carry = [DAY], [DAY, "source_file"]
    h = raw["po_headers"].withColumn(DAY, file_day("source_file"))
    l = raw["po_lines"].withColumn(DAY, file_day("source_file"))
    e = raw["receipt_events"].withColumn(DAY, file_day("source_file"))
    parts = [
        V.issues_of(V.annotate_headers(h, raw["supplier_seed"], scope), V.HEADERS, list(V._header_rules().values()), carry),
        V.issues_of(V.annotate_lines(l, raw["product_seed"]), V.LINES, list(V._line_rules().values()), carry),
        V.issues_of(V.annotate_events(e, raw["warehouse_seed"], scope), V.EVENTS, list(V._event_rules().values()), carry),
    ]
    return reduce(DataFrame.unionByName, parts).withColumnRenamed(DAY, "run_day")


def extract_days(raw: RawTables) -> DataFrame:
    """Every day with at least one extract row."""
    days = [raw[n].select(file_day("source_file").alias("run_day")) for n in ("po_headers", "po_lines", "receipt_events")]
    return reduce(DataFrame.unionByName, days).distinct()


def record_issue_history(raw: RawTables, store: TableStore, run_ts: dt.datetime | None = None) -> DataFrame:
    """Append the issues of every extract file not yet recorded to ``issue_history``; earlier runs are kept.

    Returns issue counts per (run_day, source_file, rule_id) over the whole history.
    """
    from stockledger.plans.jobs import timestamp_literal

    history = store.read("issue_history", schema=None) if store.exists("issue_history") else None
    new = daily_issues(raw).withColumn("run_id", F.date_format("run_day", "yyyyMMdd")).withColumn(
        "run_time", timestamp_literal(run_ts)
    )
    if history is not None:
        new = new.join(history.select("source_file").distinct(), "source_file", "left_anti")
    store.append("issue_history", new)
    return (
        store.read("issue_history", schema=None)
        .groupBy("run_day", "source_file", "rule_id")
        .agg(F.count(F.lit(1)).alias("issue_count"))
    )


def etl_success_rate(raw: RawTables) -> DataFrame:
    """Share of extract days whose rows met no validation issue."""
    days = extract_days(raw)
    failed = daily_issues(raw).select("run_day").distinct().withColumn("_failed", F.lit(True))
    g = days.join(failed, "run_day", "left").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("_failed").isNull()).alias("clean_runs")
    )
    return g.select("runs", "clean_runs", F.when(F.col("runs") > 0, F.col("clean_runs") / F.col("runs")).alias("success_rate"))
