"""Lenient parsing of the text a till export writes.

Spark 4 runs with ANSI casts, which raise on bad text, and `try_cast` to int
refuses `12345.0`. The rules here accept exactly the shapes the validation
rules allow and give NULL for everything else, independently of the session
time zone and ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.schemas import PRICE_TYPE

# The patterns end in \z because $ also matches before a final line break.
# An optional sign and digits, optionally followed by a point and digits.
INT_TEXT = r"^([+-]?[0-9]+)([.][0-9]*)?\z"
# A decimal number, exponent allowed (no NaN, no infinity, no thousands separators).
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# dd-MM-yyyy HH:mm, all parts zero-padded.
DATE_TEXT = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """int(t): trim spaces, accept sign, digits and an optional fraction, drop the fraction.

    NULL when the text has another shape or the integer part leaves the 32-bit range.
    """
    t = F.trim(_col(c))
    return F.regexp_extract(t, INT_TEXT, 1).try_cast("int")


def int_fraction_is_zero(c: Column | str) -> Column:
    """True when the fraction dropped by `lenient_int` is empty or all zeros."""
    t = F.trim(_col(c))
    return F.regexp_extract(t, INT_TEXT, 2).rlike(r"^([.]0*)?\z")


def canonical_id(c: Column | str) -> Column:
    """Decimal text of the int value: ' 17321', '17321.0' and '017321' all give '17321'."""
    return lenient_int(c).cast("string")


def fixed_width_int(c: Column | str, width: int) -> Column:
    """The value parses as an int whose decimal text, sign included, has `width` characters.

    Never NULL: a NULL or unparseable value fails.
    """
    return F.coalesce(F.length(canonical_id(c)) == F.lit(width), F.lit(False))


def is_price_text(c: Column | str) -> Column:
    """The trimmed text is a finite decimal number (exponent allowed)."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMBER_TEXT), F.lit(False))


def parse_price(c: Column | str, price_type: str = PRICE_TYPE) -> Column:
    """The number rounded half away from zero to the stored scale; NULL when not a
    finite number or when it has more integer digits than the stored type holds."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast(price_type))


def price_fits(c: Column | str, price_type: str = PRICE_TYPE) -> Column:
    """Never-NULL test that `parse_price` gives a value."""
    return parse_price(c, price_type).isNotNull()


def parse_invoice_date(c: Column | str) -> Column:
    """Parse exactly dd-MM-yyyy HH:mm into a zone-less timestamp.

    NULL for other layouts, impossible dates (31 February) and hours past 23.
    No session time zone or daylight-saving shift applies.
    """
    t = _col(c)

    def part(start: int, length: int = 2) -> Column:
        return F.substring(t, start, length).try_cast("int")

    # A text of this layout has each part at a fixed place.
    return F.when(
        t.rlike(DATE_TEXT),
        F.try_make_timestamp_ntz(part(7, 4), part(4), part(1), part(12), part(15), F.lit(0)),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one zone-less time to another, whatever the session's time zone."""
    clock = lambda c: F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return F.datediff(end, start).cast("bigint") * 86_400 + clock(end) - clock(start)
