"""The loaded state that reports read, built once per input and reused.

Reports run on the tables the loading jobs produce.  ``loaded_state`` runs
the jobs over a source folder into a fresh build folder under the shared
workspace (``spark.checkpoint.dir``), records the jobs' own reports as tables
beside them and marks the build complete.  Later calls for the same input
read the completed build instead of loading again, the way dashboards read
tables a nightly load wrote.  An interrupted build is never marked complete
and is simply rebuilt.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockledger.plans import jobs
from stockledger.sources.extracts import RawTables
from stockledger.sources.listing import list_files, qualified
from stockledger.sources.store import TableStore, new_run_id, workspace_root
from stockledger.sources.versioning import code_fingerprint

LOAD = ("master", "orders", "receiving")
_READY = T.StructType([T.StructField("build", T.StringType(), False)])
_builds: dict[str, str] = {}


class LoadedState:
    """Stored tables of one build, read by name: ``state["purchase_orders"]``."""

    def __init__(self, store: TableStore, raw: RawTables):
        self.store = store
        self.raw = raw

    def __getitem__(self, name: str) -> DataFrame:
        return self.store.read(name)

    def report(self, job: str) -> DataFrame:
        """The output a job returned when it built this state."""
        return self.store.read(f"report_{job}", schema=None)


def _fingerprint(spark: SparkSession, source_dir: str, steps: Sequence[str]) -> str:
    """Changes with the code, the steps and any file of the source folder, on any storage."""
    h = hashlib.sha1(code_fingerprint().encode())
    h.update(qualified(spark, source_dir).encode())
    h.update("|".join(steps).encode())
    for file in list_files(spark, source_dir):
        h.update(repr(tuple(file)).encode())
    return h.hexdigest()[:16]


def run_steps(raw: RawTables, store: TableStore, steps: Sequence[str], run_ts: dt.datetime) -> None:
    """Run the named jobs in order and keep each job's output as ``report_<job>``."""
    from stockledger.operators.deletion import delete_with_dependents
    from stockledger.operators.purge import purge_retired_records
    from stockledger.plans.order_changes import update_orders_from_receipts
    from stockledger.plans.planning import stock_positions

    for step in steps:
        if step == "master":
            store.replace("report_load_master_data", jobs.load_master_data(raw, store, run_ts))
        elif step == "orders":
            store.replace("report_load_purchase_orders", jobs.load_purchase_orders(raw, store, run_ts))
        elif step == "receiving":
            store.replace("report_load_receiving", jobs.load_receiving(raw, store, run_ts))
        elif step == "movements":
            store.replace("report_post_stock_movements", jobs.post_stock_movements(raw, store))
        elif step == "balances":
            jobs.rebuild_balances(store, jobs.timestamp_literal(run_ts))
            positions = stock_positions({name: store.read(name) for name in ("inventory_balances", "warehouses", "products")})
            store.replace("stock_issues", positions.where("below_zero"))
        elif step == "purge":
            store.replace("report_purge_retired_records", purge_retired_records(store))
        elif step == "order updates":
            store.replace("report_update_orders_from_receipts", update_orders_from_receipts(store))
        elif step == "deletion":
            store.replace("report_delete_with_dependents", delete_with_dependents(store))
        else:
            raise ValueError(f"unknown step {step}")


def loaded_state(
    spark: SparkSession,
    source_dir: str,
    steps: Sequence[str] = LOAD,
    root: str | None = None,
    run_ts: dt.datetime | None = None,
) -> LoadedState:
    """Tables after running ``steps`` once over the whole source folder (built on first use)."""
    raw = RawTables(spark, source_dir)
    base = f"{(root or workspace_root(spark)).rstrip('/')}/stockledger-state/{_fingerprint(spark, source_dir, steps)}"
    marker = TableStore(spark, base)
    build = _builds.get(base)
    if build is None and marker.exists("_ready"):
        build = marker.read("_ready", _READY).first()["build"]
    if build is None:
        build = f"{base}/build-{new_run_id()}"
        run_steps(raw, TableStore(spark, build), steps, run_ts or dt.datetime(2026, 9, 1))
        marker.replace("_ready", spark.createDataFrame([(build,)], _READY))
    _builds[base] = build
    return LoadedState(TableStore(spark, build), raw)
