"""Per-batch deltas of the running tables, and the sales report.

The catalog delta is one `groupBy(batch_id, StockCode)`: the greatest
description and the mean and count of distinct prices come out of a single
aggregate, so the two distinct-then-aggregate branches of a naive plan and
the join that glues them back together are never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.arithmetic import round_half_away
from basketry.schemas import QUANTITY_KEYS


def stock_price_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (batch_id, StockCode, UnitPrice) of clean lines, with the lines behind each."""
    return clean.groupBy("batch_id", "StockCode", "UnitPrice").agg(F.count("*").alias("lines"))


def stock_description(clean: DataFrame) -> DataFrame:
    """Greatest description (code point order) per batch and product, with the number of variants."""
    return clean.groupBy("batch_id", "StockCode").agg(
        F.max("Description").alias("Description"),
        F.count_distinct("Description").alias("variants"),
    )


def _mean_distinct_price():
    return round_half_away(F.sum_distinct("UnitPrice") / F.count_distinct("UnitPrice"))


def stock_price_stats(clean: DataFrame) -> DataFrame:
    """Mean of the distinct prices (rounded half away from zero to 3 places) and their count."""
    return clean.groupBy("batch_id", "StockCode").agg(
        _mean_distinct_price().alias("UnitPrice"),
        F.count_distinct("UnitPrice").alias("Instances"),
    )


def stock_delta(clean: DataFrame, by_batch: bool = True) -> DataFrame:
    """The catalog delta: description, mean distinct price and price count per product."""
    keys = ["batch_id", "StockCode"] if by_batch else ["StockCode"]
    return clean.groupBy(*keys).agg(
        F.max("Description").alias("Description"),
        _mean_distinct_price().alias("UnitPrice"),
        F.count_distinct("UnitPrice").alias("Instances"),
    )


def quantity_delta(clean: DataFrame, keys: list[str] | None = None, by_batch: bool = True) -> DataFrame:
    """Units per customer, product and country: the delta added to the running quantities."""
    keys = QUANTITY_KEYS if keys is None else keys
    group = (["batch_id"] if by_batch else []) + keys
    return clean.groupBy(*group).agg(F.sum("Quantity").cast("bigint").alias("QuantitySum"))


def sales_report(quantity_state: DataFrame, stock_state: DataFrame) -> DataFrame:
    """Running quantities joined to the catalog on StockCode (inner, many to one).

    The catalog does not grow with the lines, so the planner's size estimate
    (and AQE's runtime size) normally turns this into a broadcast hash join;
    past the threshold it falls back to a sort-merge join.
    """
    return quantity_state.join(stock_state.select("StockCode", "Description", "UnitPrice"), "StockCode").select(
        "CustomerID", "StockCode", "Description", "Country", "UnitPrice", "QuantitySum"
    )
