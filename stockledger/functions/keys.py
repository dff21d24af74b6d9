"""Surrogate keys derived from business keys.

An id is a 64-bit hash of the table name and the business key text, so it is
the same in every run, order and partitioning and needs no sequence or
coordination between executors.  Hashing is exact: case and spaces count.  A
key with a NULL part has no id.  Collisions are not assumed away: the loaders
audit ids (``stockledger.operators.integrity``) and fail on a repeat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_id(table: str, *parts: Column | str) -> Column:
    """BIGINT id of a business key of ``table``; NULL when any part is NULL."""
    cols = [_col(p).cast("string") for p in parts]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in cols])
    return F.when(~any_null, F.xxhash64(F.lit(table), *cols))


def business_key(*parts: Column | str) -> Column:
    """Business key text, parts joined by ':'; NULL when any part is NULL."""
    cols = [_col(p).cast("string") for p in parts]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in cols])
    return F.when(~any_null, F.concat_ws(":", *cols))
