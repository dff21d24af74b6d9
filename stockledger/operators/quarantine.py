"""Removing flagged rows from the extracts.

An issue quarantines every row sharing its key, not only the row it came
from: all rows of a flagged po_number, all lines of a flagged (po_number, sku)
and all events of a flagged (po_number, sku, event_number).  Keys compare with
NULL matching NULL.  Each step is an anti join against the distinct flagged
keys, which Spark broadcasts when that set is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions import parse_date, parse_int
from stockledger.operators.validation import EVENTS, HEADERS, LINES


def flagged_keys(issues: DataFrame, dataset: str, keys: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Distinct keys (within scope) that carry an issue of ``dataset``."""
    return issues.where(F.col("dataset") == dataset).select(*scope, *keys).distinct()


def without_keys(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` match no row of ``keys_df`` (NULL-safe anti join)."""
    alias = [f"_qk{i}" for i in range(len(keys))]
    right = keys_df.select(*[F.col(k).alias(a) for k, a in zip(keys, alias)])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(a)) for k, a in zip(keys, alias)])
    return rows.join(right, cond, "left_anti")


def clean_headers(headers: DataFrame, issues: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Header rows whose po_number carries no header issue."""
    keys = [*scope, "po_number"]
    return without_keys(headers, flagged_keys(issues, HEADERS, ["po_number"], scope), keys)


def clean_lines(lines: DataFrame, issues: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Line rows with no line issue on their (po_number, sku) and no header issue on their po_number.

    A line whose po_number has no header row at all stays; loading decides.
    """
    pair = [*scope, "po_number", "sku"]
    kept = without_keys(lines, flagged_keys(issues, LINES, ["po_number", "sku"], scope), pair)
    return without_keys(kept, flagged_keys(issues, HEADERS, ["po_number"], scope), [*scope, "po_number"])


def clean_events(events: DataFrame, issues: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Event rows whose (po_number, sku, event_number) carries no receiving issue."""
    triple = ["po_number", "sku", "event_number"]
    return without_keys(events, flagged_keys(issues, EVENTS, triple, scope), [*scope, *triple])


def received_lines(clean_line_rows: DataFrame, clean_header_rows: DataFrame) -> DataFrame:
    """Clean lines with units received (> 0), joined to their clean header."""
    header = clean_header_rows.select(
        F.col("po_number").alias("_h_po"),
        parse_date("order_date").alias("order_date"),
        parse_date("expected_delivery_date").alias("expected_delivery_date"),
        "supplier_name",
    )
    lines = clean_line_rows.select("po_number", "sku", parse_int("quantity_received").alias("total_accepted"))
    return (
        lines.where(F.col("total_accepted") > 0)
        .join(header, F.col("po_number") == F.col("_h_po"))
        .select("po_number", "sku", "total_accepted", "order_date", "expected_delivery_date", "supplier_name")
    )
