"""Queries against their reference SQL in DuckDB.

Extract checks run on the sample and on the odd tables; reports on the
loaded tables run on the sample (the odd tables make the master load fail,
as conflicting business keys must).
"""

import math
import os
from collections import Counter

import duckdb
import pytest

from stockledger import streaming as S
from stockledger.plans import entrypoints as E
from stockledger.plans.oracles import PREFIX_MARK, reference_sql

TABLES = [
    "po_headers", "po_lines", "receipt_events", "supplier_seed", "product_seed",
    "warehouse_seed", "department_seed", "employee_roster", "opening_stock", "stock_movements",
]
SQL = reference_sql()
LOADED = sorted(n for n, s in SQL.items() if PREFIX_MARK in s)
EXTRACT = sorted(n for n in SQL if n not in LOADED)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if v is not None and type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _compare(spark, src, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{src}/{t}.parquet'")
    expected = con.execute(SQL[name]).fetchall()
    query = getattr(E, name, None) or getattr(S, name)
    got = query(spark, src)
    assert _bag(got.collect()) == _bag(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXTRACT)
def test_extract_query_matches_reference_sql(spark, data_dir, folder, name):
    _compare(spark, os.path.join(data_dir, folder), name)


@pytest.mark.parametrize("name", LOADED)
def test_loaded_report_matches_reference_sql(spark, data_dir, name):
    _compare(spark, os.path.join(data_dir, "sf0.001"), name)
