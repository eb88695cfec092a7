"""Exact decimal arithmetic for prices and revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.schemas import CATALOG_PRICE_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, scale: int = 3, to_type: str = CATALOG_PRICE_TYPE) -> Column:
    """Round a decimal half away from zero (Spark's ROUND is HALF_UP on decimals)."""
    return F.round(_col(c), scale).cast(to_type)


def weighted_mean(v1: Column | str, w1: Column | str, v2: Column | str, w2: Column | str) -> Column:
    """(v1 * w1 + v2 * w2) / (w1 + w2) in decimals, rounded half away from zero to 3 places."""
    num = _col(v1) * _col(w1) + _col(v2) * _col(w2)
    return round_half_away(num / (_col(w1) + _col(w2)))


def line_value(quantity: Column | str = "Quantity", price: Column | str = "UnitPrice") -> Column:
    """Exact Quantity * UnitPrice as a decimal with four places."""
    return _col(quantity).cast("decimal(10,0)") * _col(price)
