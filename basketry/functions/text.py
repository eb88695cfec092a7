"""Text helpers: normalisation, code point ordering and the longer-description rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_point_key(c: Column | str) -> Column:
    """A sort key that orders strings by Unicode code point.

    Spark compares strings by their UTF-8 bytes, and UTF-8 byte order equals
    code point order, so the string itself is the key. Kept as a function so
    the intent is explicit wherever an order must be by code point.
    """
    return _col(c)


def fold_case_trim(c: Column | str) -> Column:
    """Leading and trailing spaces removed, letters lower-cased ('FRANCE ' -> 'france')."""
    return F.lower(F.trim(_col(c)))


def normalize_description(c: Column | str) -> Column:
    """Trim white space, collapse inner white-space runs to one space, upper-case."""
    collapsed = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | \z", ""))


def keep_longer(old: Column | str, new: Column | str) -> Column:
    """The old text unless the new one has strictly more characters or the old is NULL."""
    o, n = _col(old), _col(new)
    return F.when(o.isNull(), n).when(n.isNull(), o).when(F.length(n) > F.length(o), n).otherwise(o)
