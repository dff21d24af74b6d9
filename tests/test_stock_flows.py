"""Matching of units and suggestions for unknown names against plain Python. All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from stockledger.operators.suggestions import suggest
from stockledger.plans.stock_flows import matched_units, transfers


@pytest.mark.parametrize("block", [3, 100_000])
def test_matched_units_equal_a_loop_over_units(spark, block):
    draw = random.Random(4)
    rows, units = {"given": [], "taken": []}, {}
    for side, out in rows.items():
        for key in range(6):
            at = 0
            for i in range(draw.randint(0, 8) if key else 0 if side == "given" else 3):
                size = draw.randint(0, 9)
                out.append((key, at, at + size, (f"{side}{i}",)))
                units.setdefault((side, key), []).extend([f"{side}{i}"] * size)
                at += size
    expected = {}
    for key in range(6):
        given = units.get(("given", key), [])
        for n, taker in enumerate(units.get(("taken", key), [])):
            pair = (key, given[n] if n < len(given) else None, taker)
            expected[pair] = expected.get(pair, 0) + 1
    frames = [spark.createDataFrame(out, "k int, first bigint, end bigint, what struct<id:string>") for out in rows.values()]
    got = {}
    for row in matched_units(*frames, ["k"], block).collect():
        for giver, count in ((row.given and row.given.id, row.met), (None, row.units - row.met)):
            if count:
                got[row.k, giver, row.taken.id] = got.get((row.k, giver, row.taken.id), 0) + count
    assert got == expected


def test_transfers_serve_the_largest_shortage_first(spark):
    stock = [("a", "W1", -5, 10), ("a", "W2", 4, 10), ("a", "W3", 22, 10), ("a", "W4", 15, 10), ("a", "W5", 10, 10), ("b", "W1", 1, 9), ("c", "W1", 9, 1)]
    got = transfers(spark.createDataFrame(stock, "sku string, warehouse_code string, quantity_on_hand int, safety_stock_level int"))
    assert sorted(map(tuple, got.collect())) == [("a", "W3", "W1", 12), ("a", "W4", "W1", 3), ("a", "W4", "W2", 2)]
    assert transfers(got.limit(0).selectExpr("sku", "sku AS warehouse_code", "1 AS quantity_on_hand", "1 AS safety_stock_level")).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_suggestions_equal_all_comparisons(spark):
    draw = random.Random(6)
    known = ["".join(draw.choices("abé ", k=draw.randint(1, 9))) for _ in range(60)] + ["Nordkai  Verpackung", "Nordkai Verpackung", None, "x"]
    values = ["".join(draw.choices("abÉ \t", k=draw.randint(0, 9))) for _ in range(200)]
    values += ["nordkai verpakung ", " NORDKAI\tVerpackung", "x", None, "  ", "far from every name", "NA", "NA"]
    def plain(x):
        return " ".join(x.lower().split())

    names = {x for x in known if x and x.strip()}
    frames = [spark.createDataFrame([(x,) for x in rows], "name string") for rows in (values, known)]
    for most in (0, 2):
        expected = []
        for value in {x for x in values if x and x.strip()} - names:
            found = {x: edits(plain(value), plain(x)) for x in names}
            least = min(found.values())
            best = [(x, n) for x, n in found.items() if n == least] if least <= most else [(None, None)]
            expected += [("name", value, *pair, values.count(value)) for pair in best]
        got = suggest(*frames, "name", most)
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))
        assert suggest(frames[0], frames[1].limit(0), "name", most).where(F.col("suggestion").isNotNull()).count() == 0
