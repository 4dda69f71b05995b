"""Price text handling: the feed's ``<digits>n`` token and its USD value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainmart.functions.decimals import try_shift_down

# A price token as the oracle prints it: one or more ASCII digits and a trailing "n".
PRICE_TOKEN = r"[0-9]+n"
# A usable price string in a message: digits with an optional trailing "n".
PRICE_TEXT = r"^[0-9]+n?$"
# A block number given as a JSON integer or a quoted integer.
INTEGER_TEXT = r"^-?[0-9]+$"
MAX_PRICE_TEXT_LENGTH = 20


WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed(text: Column) -> Column:
    """Text without white space around it."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def price_digits(price_text: Column) -> Column:
    """The digits of a trimmed price string, or null if it is not ``digits[n]`` of at most 20 chars."""
    text = trimmed(price_text)
    ok = (F.length(text) <= MAX_PRICE_TEXT_LENGTH) & text.rlike(PRICE_TEXT)
    return F.when(ok, F.regexp_replace(text, "n$", ""))


def price_usd(digits: Column) -> Column:
    """``digits / 10^8`` as DECIMAL(16,8), or null if it does not fit."""
    return try_shift_down(digits.try_cast("decimal(38,0)"), 8, 16, 8)


def first_price_token(text: Column) -> Column:
    """The first ``<digits>n`` token in free text, left to right; null when there is none."""
    token = F.regexp_extract(text, PRICE_TOKEN, 0)
    return F.when(token != "", token)


def integer_or_null(text: Column) -> Column:
    """An INT from integer text (a JSON number or quoted number), else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
