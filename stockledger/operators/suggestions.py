"""Suggestions for names and codes in extracts that master data doesn't know."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockledger.functions import is_blank, trimmed

# Supplier names are suggested up to this many edits away; in codes, one character makes another code.
NAME_EDITS = 2


def comparable(c: Column | str) -> Column:
    """Lower-case text without outer white space and with single spaces inside."""
    return F.lower(F.regexp_replace(trimmed(c), r"(?U)\s+", " "))


def _pieces(length: Column, parts: int) -> list[tuple[Column, Column]]:
    """Start and length of each of ``parts`` pieces that a text of this length is cut into."""
    cuts = [F.floor(length * i / parts).cast("int") for i in range(parts + 1)]
    return [(start, end - start) for start, end in zip(cuts, cuts[1:])]


def _known_keys(text: Column, edits: int) -> Column:
    """One key for each piece of a known text."""
    length = F.length(text)
    cut = enumerate(_pieces(length, edits + 1))
    return F.array(*(F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(text, at + 1, size).alias("text")) for i, (at, size) in cut))


def _sought_keys(text: Column, edits: int) -> Column:
    """Keys under which every known text within ``edits`` edits has a piece.

    Edits can touch all pieces of the known text but one, and move that one by as
    many places as there are edits.
    """
    keys = []
    for change in range(-edits, edits + 1):
        length = F.length(text) + change
        for i, (at, size) in enumerate(_pieces(length, edits + 1)):
            for shift in range(-edits, edits + 1):
                start = at + shift
                key = F.struct(length.alias("length"), F.lit(i).alias("piece"), F.substring(text, start + 1, size).alias("text"))
                keys.append(F.when((length >= 0) & (start >= 0), key))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def suggest(values: DataFrame, known: DataFrame, field: str, edits: int = 0) -> DataFrame:
    """For each value of ``values`` that ``known`` lacks, the known ones with the fewest edits.

    Both frames have one text column. Blank and null values are left out. Returns field,
    value, suggestion, edits and affected_rows (rows with exactly this value); a value
    without a suggestion has one row with nulls. Repeated known values count once.
    """
    value, name = F.col(values.columns[0]), F.col(known.columns[0])
    known = known.select(name.alias("suggestion")).where(~is_blank("suggestion")).distinct()
    unknown = (
        values.where(~is_blank(value))
        .groupBy(value.alias("value"))
        .agg(F.count(F.lit(1)).alias("affected_rows"))
        .join(known, F.col("value") == F.col("suggestion"), "left_anti")
        .withColumn("_value", comparable("value"))
    )
    known = known.withColumn("_known", comparable("suggestion"))
    if edits:
        pairs = unknown.select("value", "_value", F.explode(_sought_keys(F.col("_value"), edits)).alias("_key")).join(
            known.select("suggestion", "_known", F.explode(_known_keys(F.col("_known"), edits)).alias("_key")), "_key"
        )
        near = pairs.select("value", "suggestion", F.levenshtein("_value", "_known", edits).alias("edits")).where("edits >= 0").distinct()
    else:
        near = unknown.join(known, F.col("_value") == F.col("_known")).select("value", "suggestion", F.lit(0).alias("edits"))
    least = F.min("edits").over(Window.partitionBy("value"))
    best = near.withColumn("_least", least).where("edits = _least").drop("_least")
    return unknown.join(best, "value", "left").select(F.lit(field).alias("field"), "value", "suggestion", "edits", "affected_rows")


def reference_fix_suggestions(tables) -> DataFrame:
    """What unknown supplier names, SKUs and warehouse codes of the extracts were probably meant to be."""
    return reduce(
        DataFrame.unionByName,
        [
            suggest(tables["po_headers"].select("supplier_name"), tables["supplier_seed"].select("supplier_name"), "supplier_name", NAME_EDITS),
            suggest(tables["po_lines"].select("sku"), tables["product_seed"].select("sku"), "sku"),
            suggest(tables["receipt_events"].select("warehouse_code"), tables["warehouse_seed"].select("warehouse_code"), "warehouse_code"),
        ],
    )
