"""Keyed pseudonyms that keep the format of personal numbers, dates and addresses.

A Feistel network permutes all values of a format under a secret key: a card
number turns into another valid card number, a date into another date. Equal
values get equal pseudonyms in every document, so records stay linked, and only
the holder of the key can tell which value stands behind one.
"""

from __future__ import annotations

import datetime
import re
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

_PHONE = r"""(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?!\d)
      |(?<![\d+])\+\d{8,15}(?!\d)
      |(?<![\d+])\+(?=(?:[ .()-]*\d){8})\d{1,3}(?:[ .-]\(?\d{1,4}\)?){1,2}(?:[ .-]\d{2,8}){1,4}(?!\d)
      |(?<![\w.+-])0\d(?:[ .-]\d{2}){4}(?![\w-])
      |(?<![\w.+-])0\d{2,4}[ /-]\d{5,7}(?![\w-])
      |(?<![\w.+-])[2-9]\d{9}(?![\w-])
      |(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"""
_FOUND = re.compile(
    r"""(?P<email>(?<![\w.+%-])[\w.+%-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
    |(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))
    |(?P<date>(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{1,2}/\d{1,2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![/.-]?\d))
    |(?P<card>(?<!\d)\d(?:[ -]?\d){12,18}(?!\d))
    |(?P<phone>"""
    + _PHONE
    + ")",
    re.X | re.A,
)
_PHONE_HERE = re.compile(_PHONE, re.X | re.A)
#: Card numbers as they are usually written, also where they overlap.
_USUAL_CARD = re.compile(r"(?<!\d)(?=((?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19})(?!\d))", re.A)
_WORTH_A_LOOK = re.compile(r"@|[0-9]{2}")
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73049  # to 2099-12-31


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below size; back inverts it."""
    if size < 2:
        return value
    high = isqrt(size - 1) + 1
    low = -(-size // high)

    def step(turn: int, half: int) -> int:
        text = f"{tweak}/{size}/{turn}/{half}".encode()
        return int.from_bytes(blake2b(text, key=key, digest_size=32).digest())

    while True:  # values beyond the size are permuted again until one falls below it
        left, right = divmod(value, low)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if turn % 2:
                right = (right + sign * step(turn, left)) % low
            else:
                left = (left + sign * step(turn, right)) % high
        value = left * low + right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The digit that makes a number valid under Luhn's formula."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _permute_characters(text: str, key: bytes, tweak: str, back: bool) -> str:
    """Permute the ASCII letters and digits, each within its kind; the rest stays."""
    kinds = [next((k for k in ("09", "az", "AZ") if k[0] <= c <= k[1]), None) for c in text]
    sizes = [ord(k[1]) - ord(k[0]) + 1 if k else 1 for k in kinds]
    value = 0
    for c, kind, size in zip(text, kinds, sizes, strict=True):
        value = value * size + (ord(c) - ord(kind[0]) if kind else 0)
    value = permute(value, prod(sizes), key, tweak + "".join(k[0] if k else c for c, k in zip(text, kinds, strict=True)), back)
    out = []
    for c, kind, size in zip(text[::-1], kinds[::-1], sizes[::-1], strict=True):
        value, rest = divmod(value, size)
        out.append(chr(ord(kind[0]) + rest) if kind else c)
    return "".join(reversed(out))


def _date(text: str, key: bytes, back: bool) -> str | None:
    """The date's pseudonym in its own order of year, month and day.

    Dates that could be read both ways are read day first. Those that make sense only month
    first get a pseudonym of which that is true as well, so it is read alike.
    """
    mark = next(c for c in text if not c.isdigit())
    parts = [int(x) for x in text.split(mark)]
    year_first, month_first = parts[0] > 31, parts[0] <= 12 < parts[1]
    year, month, number = parts if year_first else (parts[2], parts[0], parts[1]) if month_first else parts[::-1]
    try:
        day = datetime.date(year, month, number).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    while True:
        day = permute(day, _DAYS, key, "date", back)
        new = datetime.date.fromordinal(_FIRST_DAY + day)
        if year_first:
            return f"{new.year}{mark}{new.month:02}{mark}{new.day:02}"
        if not month_first:
            return f"{new.day:02}{mark}{new.month:02}{mark}{new.year}"
        if new.day > 12:
            return f"{new.month:02}{mark}{new.day:02}{mark}{new.year}"


def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value of this kind (or, back, its value); None if the value isn't valid."""
    if kind == "email":
        name, dot, ending = text.rpartition(".")
        return _permute_characters(name, key, kind, back) + dot + ending
    if kind == "ip":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        number = permute(int.from_bytes(bytes(parts)), 2**32, key, kind, back)
        return ".".join(map(str, number.to_bytes(4)))
    if kind == "date":
        return _date(text, key, back)
    digits = re.sub(r"\D", "", text)
    if kind == "card":
        if check_digit(digits[:-1]) != digits[-1]:
            return None
        body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, kind, back)).zfill(len(digits) - 1)
        digits = iter(body + check_digit(body))
    else:  # the first digit stays, as it tells the ways to write a phone number apart
        rest = digits[1:]
        digits = iter(digits[0] + str(permute(int(rest), 10 ** len(rest), key, kind + digits[0], back)).zfill(len(rest)))
    return "".join(next(digits) if c.isdigit() else c for c in text)


def _is_card(text: str) -> bool:
    digits = re.sub(r"\D", "", text)
    return len(digits) >= 13 and check_digit(digits[:-1]) == digits[-1]


def _value_in_digits(text: str, start: int, end: int) -> tuple[str, int] | None:
    """Kind and end of the value that begins a run of digits, which may go on with other numbers."""
    cards = []
    for match in _USUAL_CARD.finditer(text, start, end + 24):
        if match.start() >= end:
            break
        if not text[match.end(1) : match.end(1) + 1].isdigit() and _is_card(match[1]):
            cards.append(match.span(1))
    if cards and cards[0][0] == start:
        return "card", cards[0][1]
    phone = _PHONE_HERE.match(text, start)
    shorter = [at for at in range(end - 1, start, -1) if text[at] in " -"]
    for kind, last in (("card", end), *([("phone", phone.end())] if phone else []), *(("card", at) for at in shorter)):
        if not any(first < last < after for first, after in cards) and (kind == "phone" or _is_card(text[start:last])):
            return kind, last
    return None


def replace_personal_data(text: str | None, key: bytes, back: bool = False) -> tuple[str | None, list[dict]]:
    """The text with pseudonyms, and the kind and place in the input of each value replaced.

    Back restores the text, except where new digits next to other numbers happen to form a longer card number.
    """
    found: list[dict] = []
    if not text or not _WORTH_A_LOOK.search(text):
        return text, found
    out, done, at = [], 0, 0
    while match := _FOUND.search(text, at):
        kind, start, end = match.lastgroup, *match.span()
        if kind == "card":
            value = _value_in_digits(text, start, end)
            if value is None:  # another value may begin behind the next separator
                at = next((i for i in range(start, end) if text[i] in " -"), end)
                continue
            kind, end = value
        new, at = pseudonym(kind, text[start:end], key, back), end
        if new is not None:
            out += text[done:start], new
            done = end
            found.append({"kind": kind, "start": start, "end": end})
    return "".join([*out, text[done:]]), found


def with_pseudonyms(docs: DataFrame, key: bytes, text_col: str = "text", column: str = "replaced") -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers and dates in a text column.

    Card numbers must pass Luhn's check, addresses and dates must exist; other
    look-alikes stay. Phone numbers are known by a country code, by a leading zero, or by their
    grouping; ten digits alone count as one unless they begin with 0 or 1. They keep their first
    digit. Dates come back with two digits for day and month. ``column`` lists kind, start and end of each value in the
    original text. Null stays null. All other columns are kept.
    """
    kind = pa.struct([("text", pa.string()), ("found", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf("text string, found array<struct<kind:string,start:int,end:int>>")
    def replace(text: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("text", "found"), replace_personal_data(x.as_py(), key), strict=True)) for x in text], kind)

    return (
        docs.withColumn("_new", replace.asNondeterministic()(F.col(text_col)))
        .withColumns({text_col: F.col("_new.text"), column: F.col("_new.found")})
        .drop("_new")
    )
