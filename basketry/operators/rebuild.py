"""The running tables recomputed from the clean log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.operators import merge as M
from basketry.operators import rollups as R


def quantity(log: DataFrame) -> DataFrame:
    """Units per customer, product and country; lines without a country don't count."""
    return R.quantity_delta(log.filter("Country is not null"), by_batch=False)


def stock(log: DataFrame) -> DataFrame:
    """The catalog after replaying the log batch by batch, in ascending batch_id."""
    return M.replay_stock(R.stock_delta(log, by_batch=True))
