"""Column expressions that decode and encode activity records.

A record's value is the UTF-8 text ``user_id,epoch_ms,url``.  Decoding follows
the producer's plain comma format: split on every comma with no quoting, drop
trailing empty fields, require exactly three fields, trim control characters
and blanks from each field and read the middle one as a signed 64-bit integer.
Everything here is a built-in Spark expression, so decoding runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapwise.config import MAX_EVENT_MS, MIN_EVENT_MS

# Characters trimmed from both ends of each field: U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def _decimal_digit_map() -> tuple[str, str]:
    """Every decimal digit of the Unicode basic plane, with its ASCII digit.

    The record format reads any Unicode decimal digit (category Nd) of the
    basic plane as its numeric value, so e.g. Arabic-Indic digits are accepted.
    """
    src, dst = [], []
    for code in range(0x10000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd" and not ch.isascii():
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_map()


def decode_utf8(value: Column) -> Column:
    """Binary value as text; invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def split_fields(text: Column) -> Column:
    """Split on every comma after dropping trailing empty fields.

    Only commas at the very end are dropped, so a trailing line break is a
    field of its own: ``a,1,/x,\\n`` has four fields.
    """
    return F.split(F.rtrim(text, F.lit(",")), ",", -1)


def trim_field(field: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.btrim(field, F.lit(TRIM_CHARS))


def ascii_digits(text: Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII equivalent."""
    return F.translate(text, _DIGITS_FROM, _DIGITS_TO)


def parse_epoch_ms(text: Column) -> Column:
    """Signed 64-bit integer, or null when the text is not one.

    The text must be an optional sign followed by decimal digits; the guard
    keeps out decimals, exponents and stray bytes that Spark's cast would
    otherwise accept, and ``try_cast`` turns 64-bit overflow into null.  Only
    text that is no ASCII number has its digits translated, which is slow.
    """
    number, digits = r"\A[+-]?[0-9]+\z", ascii_digits(text)
    return F.when(text.rlike(number), text.try_cast("bigint")).when(digits.rlike(number), digits.try_cast("bigint"))


def in_event_range(ms: Column) -> Column:
    """Whether epoch milliseconds fall in years 1 to 9999 UTC."""
    return ms.between(F.lit(MIN_EVENT_MS), F.lit(MAX_EVENT_MS))


def encode_value(user_id: Column, timestamp_ms: Column, url: Column) -> Column:
    """UTF-8 bytes of ``user_id,epoch_ms,url``; a null url is written empty.

    Fields are joined as they are, with no escaping.  ``concat`` (not
    ``concat_ws``) keeps a null field from shifting the others.
    """
    text = F.concat(
        user_id, F.lit(","), timestamp_ms.cast("string"), F.lit(","), F.coalesce(url, F.lit(""))
    )
    return F.encode(text, "UTF-8")


def encode_key(user_id: Column) -> Column:
    """UTF-8 bytes of the user id, the record key."""
    return F.encode(user_id, "UTF-8")
