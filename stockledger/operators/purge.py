"""Deleting any rows of any tables as far as the declared delete rules allow.

A reference either blocks the deletion of the row it points at, follows it
(cascade) or is cleared (set null); see ``integrity.ON_DELETE``. Rows that are deleted
together don't block each other, so the outcome doesn't depend on the order of
requests: as much goes as can go.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.operators.integrity import CASCADE, FOREIGN_KEYS, ON_DELETE, PRIMARY_KEYS, RESTRICT, SET_NULL
from stockledger.sources.store import TableStore, new_run_id

Tables = Mapping[str, DataFrame]


def _references(*actions: str) -> list[tuple[str, str, str]]:
    """(child table, its column, parent table) of the foreign keys with these delete actions."""
    return [(child, ref, parent) for child, ref, parent, _ in FOREIGN_KEYS if ON_DELETE.get((child, ref), RESTRICT) in actions]


def _with_dependents(tables: Tables, requests: Tables) -> dict[str, DataFrame]:
    """The requested ids and those of all rows that would follow them: (id) by table."""
    going = {table: rows.select(F.col(PRIMARY_KEYS[table]).alias("id")).distinct() for table, rows in requests.items()}
    found = True
    while found:
        found = False
        for child, ref, parent in _references(CASCADE):
            if parent in going and (child, ref) not in going:
                following = tables[child].join(going[parent], F.col(ref) == F.col("id"), "left_semi")
                following = following.select(F.col(PRIMARY_KEYS[child]).alias("id"))
                going[child] = going[child].unionByName(following).distinct() if child in going else following
                going[(child, ref)] = following
                found = True
    return {table: ids for table, ids in going.items() if isinstance(table, str)}


def _staying(tables: Tables, going: Tables, child: str, ref: str) -> DataFrame:
    """The rows of ``child`` that stay and refer to something: (its id, parent_id)."""
    rows = tables[child].where(F.col(ref).isNotNull()).select(F.col(PRIMARY_KEYS[child]).alias("id"), F.col(ref).alias("parent_id"))
    return rows.join(going[child], "id", "left_anti") if child in going else rows


def plan_purge(store: TableStore, tables: Tables, requests: Tables, run_id: str) -> dict[str, DataFrame]:
    """The largest set of requested and dependent rows that can be deleted together: (id) by table.

    Starting from all of them, rows that something else still refers to are taken back until no more
    are. That takes at most as many rounds as tables refer to each other in a row.
    """
    going = {table: store.stage(run_id, f"going-0-{table}", ids) for table, ids in _with_dependents(tables, requests).items()}
    sizes, turn = None, 0
    while sizes != (sizes := {table: ids.count() for table, ids in going.items()}):
        turn += 1
        for table in list(going):
            kept = going[table]
            for child, ref, parent in _references(RESTRICT, CASCADE):
                if parent == table:
                    blocking = _staying(tables, going, child, ref).select(F.col("parent_id").alias("id"))
                    kept = kept.join(blocking, "id", "left_anti")
            leading = [(ref, parent) for child, ref, parent in _references(CASCADE) if child == table and parent in going]
            if leading:  # rows that only follow a parent stay with it
                asked = [requests[table].select(F.col(PRIMARY_KEYS[table]).alias("id"))] if table in requests else []
                led = [
                    tables[table].join(going[parent].withColumnRenamed("id", ref), ref, "left_semi").select(F.col(PRIMARY_KEYS[table]).alias("id"))
                    for ref, parent in leading
                ]
                kept = kept.join(reduce(DataFrame.unionByName, [*asked, *led]), "id", "left_semi")
            going[table] = store.stage(run_id, f"going-{turn}-{table}", kept)
    return going


def blocking_rows(tables: Tables, going: Tables, table: str) -> DataFrame:
    """For rows of ``table``, how many remaining rows forbid their deletion, those of dependents included: (id, n)."""
    parts = []
    for child, ref, parent in _references(RESTRICT, CASCADE):
        if parent != table:
            continue
        if ON_DELETE.get((child, ref)) == CASCADE:
            rows = tables[child].select(F.col(PRIMARY_KEYS[child]).alias("id"), F.col(ref).alias("parent_id"))
            below = blocking_rows(tables, going, child).join(rows, "id").select(F.col("parent_id").alias("id"), "n")
        else:
            below = _staying(tables, going, child, ref).groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(below)
    if not parts:
        return tables[table].select(F.col(PRIMARY_KEYS[table]).alias("id"), F.lit(0).cast("bigint").alias("n")).limit(0)
    return reduce(DataFrame.unionByName, parts).groupBy("id").agg(F.sum("n").alias("n"))


def purge(store: TableStore, requests: Tables, run_id: str | None = None) -> DataFrame:
    """Delete the rows of ``requests`` (by table) as far as the delete rules allow, and report on each.

    All changed tables become visible together. Returns (table_name, id, outcome, blocking_rows) with outcome
    'deleted' or 'blocked'. Running it again deletes nothing more.
    """
    run_id = run_id or new_run_id()
    tables = {table: store.read(table) for table in PRIMARY_KEYS}
    going = plan_purge(store, tables, requests, run_id)
    reports = []
    for table, rows in requests.items():
        asked = rows.select(F.col(PRIMARY_KEYS[table]).alias("id")).distinct()
        gone = going[table].withColumn("_gone", F.lit(True))
        reports.append(
            asked.join(gone, "id", "left").join(blocking_rows(tables, going, table), "id", "left").select(
                F.lit(table).alias("table_name"), "id", F.when(F.col("_gone"), "deleted").otherwise("blocked").alias("outcome"),
                F.when(F.col("_gone"), 0).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("blocking_rows"),
            )
        )
    report = store.stage(run_id, "purge_report", reduce(DataFrame.unionByName, reports))

    changed = {}
    for table, ids in going.items():
        changed[table] = tables[table].join(ids.withColumnRenamed("id", PRIMARY_KEYS[table]), PRIMARY_KEYS[table], "left_anti")
    for child, ref, parent in _references(SET_NULL):
        if parent in going:
            gone = going[parent].select(F.col("id").alias("_gone"))
            rows = changed.get(child, tables[child]).join(gone, F.col(ref) == F.col("_gone"), "left")
            changed[child] = rows.withColumn(ref, F.when(F.col("_gone").isNull(), F.col(ref))).select(*tables[child].columns)
    store.commit_all({table: store.write_version(table, rows.select(*tables[table].columns)) for table, rows in changed.items()})
    return report


def purge_retired_records(store: TableStore) -> DataFrame:
    """Delete inactive suppliers and departments, inactive and retired employees and cancelled orders where nothing forbids it."""
    named = {
        "suppliers": ("supplier_name", F.col("supplier_status") == "Inactive"),
        "departments": ("department_name", F.col("department_status") == "Inactive"),
        "employees": ("employee_number", F.col("employee_status").isin("Inactive", "Retired")),
        "purchase_orders": ("po_number", F.col("po_status") == "Cancelled"),
    }
    requests = {table: store.read(table).where(retired) for table, (_, retired) in named.items()}
    names = reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("id"), F.col(named[table][0]).alias("record_key"))
        for table, rows in requests.items()
    ])
    return purge(store, requests).join(names, ["table_name", "id"]).select("table_name", "record_key", "outcome", "blocking_rows")
