"""Exact means rounded to one decimal, half away from zero.

Spark averages integers as doubles, so 141/20 - 7 rounds to 0.0 instead of
0.1.  Reports instead keep the integer sum ``s`` and count ``n`` and round
``s / n`` with integer arithmetic: ``sign(s) * ((20|s| + n) div 2n) / 10``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_1dp(total: Column, count: Column) -> Column:
    """``total / count`` rounded to one decimal, half away from zero; NULL if count is 0."""
    s = total.cast("bigint")
    n = count.cast("bigint")
    tenths = F.call_function("div", F.abs(s) * 20 + n, n * 2)
    return F.when(n > 0, (F.signum(s) * tenths).cast("double") / 10.0)


def exact_mean_1dp(total: Column, count: Column, minus: Column | None = None) -> Column:
    """Mean ``total / count`` (less ``minus``) rounded last, to one decimal."""
    if minus is None:
        return ratio_1dp(total, count)
    return ratio_1dp(total.cast("bigint") - minus.cast("bigint") * count.cast("bigint"), count)
