"""Parsing and rounding expressions."""

from pyspark.sql import functions as F

from stockledger.functions import exact_mean_1dp, is_blank, parse_date, parse_decimal, parse_int, parse_money, parse_timestamp, ratio_1dp


def test_parse_int(spark):
    df = spark.createDataFrame([(" 12 ",), ("12.0",), ("12.5",), ("NA",), ("-3",), (None,), ("99999999999",)], "s string")
    assert [r[0] for r in df.select(parse_int("s")).collect()] == [12, 12, None, None, -3, None, None]


def test_parse_money_and_dates(spark):
    df = spark.createDataFrame([("10.50", "2024-02-29", "2024-01-08 23:07:12.124726"),
                                ("1.234", "2025-02-30", "2024-01-08T23:07:12"),
                                (" 7 ", "2024/01/05", "x")], "m string, d string, t string")
    rows = df.select(parse_money("m"), parse_date("d"), parse_timestamp("t").cast("string")).collect()
    assert [str(r[0]) if r[0] is not None else None for r in rows] == ["10.50", None, "7.00"]
    assert [str(r[1]) if r[1] else None for r in rows] == ["2024-02-29", None, None]
    assert [r[2] for r in rows] == ["2024-01-08 23:07:12.124726", "2024-01-08 23:07:12", None]


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(141, 20, 7), (-3, 20, 0), (1, 20, 0), (0, 0, 0), (300, 20, 0)], "s long, n long, q int")
    rows = df.select(ratio_1dp(F.col("s"), F.col("n")), exact_mean_1dp(F.col("s"), F.col("n"), F.col("q"))).collect()
    assert [r[0] for r in rows] == [7.1, -0.2, 0.1, None, 15.0]
    assert rows[0][1] == 0.1


def test_unusual_number_texts(spark):
    texts = ["007", "+5", "-0", "\x0112", "1e2", "12.00", "12.345", "123456789.00", ".5", "\u00a07", "", "0.10"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_int("s"), parse_money("s"), parse_decimal("s")).collect()
    assert [r[0] for r in rows] == [7, 5, 0, None, None, 12, None, 123456789, None, 7, None, None]
    shown = [[None if v is None else float(v) for v in (r[1], r[2])] for r in rows]
    assert shown == [
        [7, 7], [5, 5], [0, 0], [None, None], [None, None], [12, 12], [None, 12.345],
        [None, 123456789], [None, 0.5], [7, 7], [None, None], [0.1, 0.1],
    ]


def test_blank_texts(spark):
    texts = [None, "", "  ", "\u00a0\t", " a", "a", "\u00e9", "\u00a0x", "\x7f"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(is_blank("s")).collect()
    assert [r[0] for r in rows] == [True] * 4 + [False] * 5
