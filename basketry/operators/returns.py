"""Which earlier purchases each return reverses: the latest first, as from a stack.

Each customer's lines of a product are gone through in time order. The log is
sorted by range, so a customer and product with very many lines lie on several
partitions. Each partition matches what it can by itself. What it leaves open
at its two ends, returns without a purchase and purchases without a return, is
matched by height: a purchase adds units on top of those still held, a return
takes from the top, and units at the same height belong together. Heights are
cut into bands, which are matched apart from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.store import checkpoint_root

KEYS = ["CustomerID", "StockCode"]
#: Open lines in a band of heights, about.
BAND = 50_000

_MATCHED = "CustomerID string, StockCode string, return_id long, purchase_id long, units long, return_day date, purchase_day date, block int, before long, open boolean"


class _Lines:
    """Purchases that still have units left, and returns that have found none, of one customer and product."""

    def __init__(self, key: tuple, block: int):
        self.key, self.block = key, block
        self.held: list[list] = []
        self.short: list[tuple] = []

    def add(self, line_id: int, day, units: int, out: list[tuple]) -> None:
        if units > 0:
            self.held.append([line_id, day, units])
            return
        wanted = -units
        while wanted and self.held:
            top = self.held[-1]
            taken = min(wanted, top[2])
            out.append((*self.key, line_id, top[0], taken, day, top[1], self.block, 0, False))
            wanted, top[2] = wanted - taken, top[2] - taken
            if not top[2]:
                self.held.pop()
        if wanted:
            self.short.append((line_id, day, wanted))

    def close(self, at_end: bool, out: list[tuple]) -> None:
        """Write what is open; purchases only if later partitions may need them."""
        before = 0
        for line_id, day, units in self.short:
            out.append((*self.key, line_id, None, units, day, None, self.block, before, at_end))
            before += units
        before = 0
        for line_id, day, units in self.held if at_end else ():
            out.append((*self.key, None, line_id, units, None, day, self.block, before, True))
            before += units


def _matched(batches: Iterator[pd.DataFrame], whole_keys: bool) -> Iterator[pd.DataFrame]:
    """Match sorted lines; `whole_keys` tells that no key goes on in another partition."""
    lines, first = None, True
    columns = [field.split()[0] for field in _MATCHED.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"return_id": "Int64", "purchase_id": "Int64"})

    for batch in batches:
        out: list[tuple] = []
        for customer, code, band, block, line_id, day, units in zip(*(batch[c] for c in (*KEYS, "band", "block", "id", "day", "units"))):
            if lines is None or (customer, code, band) != group:
                if lines:
                    lines.close(first and not whole_keys, out)
                    first = False
                lines, group = _Lines((customer, code), block), (customer, code, band)
            lines.add(line_id, day, units, out)
        yield frame(out)
    if lines:
        out = []
        lines.close(not whole_keys, out)
        yield frame(out)


def _heights(blocks: pd.DataFrame) -> pd.DataFrame:
    """Units held before each partition's open returns, and before its open purchases."""
    blocks, held, found = blocks.sort_values("block"), 0, []
    for returned, bought in zip(blocks["returned"], blocks["bought"]):
        rest = max(0, held - returned)
        found.append((held, rest))
        held = rest + bought
    blocks[["top", "rest"]] = found
    return blocks


def match_returns(log: DataFrame) -> DataFrame:
    """One row per return and purchase it takes units from, with the days between them.

    A return (Quantity below 0) takes its units from the latest earlier
    purchases of the same customer and product that have units left, by
    InvoiceDate, then id. Units that find no purchase give one more row with
    purchase_id and days null. Lines without a customer, a product, a date, an
    id or a quantity take no part.
    """
    known = log.select(*KEYS, "InvoiceDate", "id", F.col("Quantity").cast("long").alias("units")).na.drop().filter("units != 0")
    # Most customers never return a product; their lines need not be sorted.
    known = known.join(known.filter("units < 0").select(*KEYS).distinct(), KEYS, "left_semi")
    order = [*KEYS, "InvoiceDate", "id"]
    parts = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = known.select(*order, "units", F.to_date("InvoiceDate").alias("day"), F.lit(0).alias("band"))
    checkpoint_root(log.sparkSession)
    # The checkpoint fixes which lines lie on which partition.
    lines = lines.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("block", F.spark_partition_id()).checkpoint()
    found = lines.mapInPandas(lambda batches: _matched(batches, False), _MATCHED).checkpoint()

    returned, bought = (F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col("units"))), F.lit(0)) for c in ("return_id", "purchase_id"))
    left = found.filter("open")
    blocks = left.groupBy(*KEYS, "block").agg(returned.alias("returned"), bought.alias("bought"), F.count(F.lit(1)).alias("lines"))
    # At most two rows per partition.
    heights = blocks.groupBy(*KEYS).applyInPandas(_heights, "CustomerID string, StockCode string, block int, returned long, bought long, lines long, top long, rest long")
    widths = heights.groupBy(*KEYS).agg(F.ceil(F.max(F.col("rest") + F.col("bought")) / F.ceil(F.sum("lines") / BAND)).alias("width"))
    placed = left.join(F.broadcast(heights.drop("lines").join(widths, KEYS)), [*KEYS, "block"])
    is_return = F.col("return_id").isNotNull()
    low = F.when(is_return, F.col("top") - F.col("before") - F.col("units")).otherwise(F.col("rest") + F.col("before"))
    placed = placed.withColumn("low", low).withColumn("high", F.col("low") + F.col("units"))
    missing = F.least("units", -F.col("low"))
    unmatched = placed.filter(is_return & (F.col("low") < 0)).select("return_id", F.lit(None).cast("long").alias("purchase_id"), missing.alias("units"), F.lit(None).cast("int").alias("days"))
    held = placed.filter("high > 0").withColumn("low", F.greatest("low", F.lit(0)))
    bands = held.withColumn("band", F.explode(F.sequence(F.floor(F.col("low") / F.col("width")), F.floor((F.col("high") - 1) / F.col("width")))))
    part = F.least("high", (F.col("band") + 1) * F.col("width")) - F.greatest("low", F.col("band") * F.col("width"))
    pieces = bands.select(
        *KEYS, F.col("band").cast("int").alias("band"), "block", F.coalesce("return_id", "purchase_id").alias("id"),
        F.coalesce("return_day", "purchase_day").alias("day"), F.when(is_return, -part).otherwise(part).alias("units"), is_return.alias("back"), "before",
    )  # fmt: off
    # A partition's open returns come before its open purchases.
    in_turn = [*KEYS, "band", "block", F.desc("back"), "before"]
    across = pieces.repartition(*KEYS, "band").sortWithinPartitions(*in_turn).mapInPandas(lambda batches: _matched(batches, True), _MATCHED)

    days = F.datediff("return_day", "purchase_day").alias("days")
    result = ["return_id", "purchase_id", "units", days]
    joined = across.select(*result).groupBy("return_id", "purchase_id", "days").agg(F.sum("units").alias("units"))
    return found.filter("not open").select(*result).unionByName(joined).unionByName(unmatched)
