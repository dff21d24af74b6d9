"""Column expressions shared by every job: parsing, blanks, keys and rounding."""

from stockledger.functions.keys import business_key, key_id
from stockledger.functions.parsing import (
    file_day,
    is_blank,
    parse_date,
    parse_decimal,
    parse_int,
    parse_money,
    parse_timestamp,
    record_id,
    trimmed,
)
from stockledger.functions.rounding import exact_mean_1dp, ratio_1dp

__all__ = [
    "business_key",
    "exact_mean_1dp",
    "file_day",
    "is_blank",
    "key_id",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "parse_money",
    "parse_timestamp",
    "ratio_1dp",
    "record_id",
    "trimmed",
]
