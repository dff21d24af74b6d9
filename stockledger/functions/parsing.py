"""How extract text becomes typed values.

Extracts arrive as text.  Every job parses them the same way:

* integers come from trimmed text of an integer or of an integral decimal
  (``' 12 '`` and ``'12.0'`` give 12; ``'12.5'`` and ``'NA'`` are malformed);
* money is a trimmed decimal with at most two decimals;
* dates are ``yyyy-MM-dd`` naming a real day;
* timestamps are ``yyyy-MM-dd HH:mm:ss`` with an optional fraction, or the
  same with ``T`` instead of the space.

Unparseable text becomes NULL; nothing raises, so a bad row is reported by a
rule instead of failing a job.  Text in the form that Spark itself writes
(``'12'``, ``'10.50'``) is recognised by writing its value back; only other text
meets a pattern, which takes several times as long.  All of these are built-in expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (spaces, tabs, no-break spaces, ...).
BLANK_PATTERN = r"(?U)^\s*$"
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"
# One anchored pattern per type: optional edge white space around the number,
# whose text is captured in group 1 (no match gives '' and so NULL).
INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)(?:\.0+)?\s*$"
MONEY_PATTERN = r"(?U)^\s*([+-]?[0-9]+(?:\.[0-9]{1,2})?)\s*$"
DECIMAL_PATTERN = r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
FILE_DAY_PATTERN = r"([0-9]{8})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text (never NULL itself)."""
    c = _col(c)
    visible_start = F.ascii(c).between(33, 126)
    return c.isNull() | (~visible_start & c.rlike(BLANK_PATTERN))


def trimmed(c: Column | str) -> Column:
    """Text without leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def _number(c: Column | str, pattern: str, kind: str, plain_kind: str | None = None) -> Column:
    """The number as ``kind``; ``plain_kind`` is the type whose plain text is recognised without the pattern."""
    c = _col(c)
    plain = c.try_cast(plain_kind or kind)
    matched = F.nullif(F.regexp_extract(c, pattern, 1), F.lit("")).try_cast(kind)
    return F.when(plain.cast("string") == c, plain.cast(kind)).otherwise(matched)


def parse_int(c: Column | str) -> Column:
    """INT from integer text or integral decimal text; NULL otherwise or on overflow."""
    return _number(c, INTEGER_PATTERN, "int")


def parse_money(c: Column | str) -> Column:
    """DECIMAL(10,2) from a trimmed decimal with at most two decimals."""
    return _number(c, MONEY_PATTERN, "decimal(10,2)")


def parse_decimal(c: Column | str) -> Column:
    """Any trimmed decimal number, kept exact as DECIMAL(38,10)."""
    return _number(c, DECIMAL_PATTERN, "decimal(38,10)", "decimal(10,2)")


def parse_date(c: Column | str) -> Column:
    """DATE from ``yyyy-MM-dd`` naming a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_timestamp(c: Column | str) -> Column:
    """TIMESTAMP_NTZ from the space form with fraction or the ``T`` form."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def record_id(*parts: Column | str) -> Column:
    """Display key of an issue: parts joined by ':' with NULL written as empty text."""
    return F.concat_ws(":", *[F.coalesce(_col(p), F.lit("")) for p in parts])


def file_day(c: Column | str) -> Column:
    """The ``yyyyMMdd`` date embedded in an extract file name, as a DATE."""
    digits = F.regexp_extract(_col(c), FILE_DAY_PATTERN, 1)
    return F.when(digits != "", F.to_date(digits, "yyyyMMdd"))
