"""Order-based helpers that stay distributed: positions, counts of smaller values, successors.

A window with an ORDER BY and no PARTITION BY runs in one task; these
helpers get the same answers from a range-partitioned sort instead
(`with_row_ids`), so a large input or a hot group is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.merge import with_row_ids
from basketry.sources.store import checkpoint_root


def count_smaller(df: DataFrame, col: str, out: str, descending: bool = False) -> DataFrame:
    """Add `out`: how many rows have a strictly smaller (or, descending, larger) `col`."""
    order = F.col(col).desc() if descending else F.col(col).asc()
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One row per distinct value, so that ties never share a task.
    counts = df.groupBy(col).agg(F.count("*").alias("_n")).repartitionByRange(parts, order)
    checkpoint_root(df.sparkSession)
    counts = counts.withColumn("_part", F.spark_partition_id()).checkpoint()
    before = lambda window: F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.groupBy("_part").agg(F.sum("_n").alias("_n")).select("_part", before(Window.orderBy("_part")).alias("_start"))
    less = counts.withColumn("_less", before(Window.partitionBy("_part").orderBy(order))).join(starts, "_part")
    return df.join(less.select(col, (F.col("_start") + F.col("_less")).alias(out)), col)


def successor_pairs(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Each row of `df` (keys, order_col) with `_next`: the next value of order_col in its key group.

    Rows without a successor in their group are left out.
    """
    positioned = with_row_ids(df.select(*keys, order_col), 0, keys + [order_col])
    nxt = positioned.select(*[F.col(k).alias(f"_n_{k}") for k in keys], (F.col("id") - 1).alias("_nid"), F.col(order_col).alias("_next"))
    cond = [positioned["id"] == nxt["_nid"]] + [positioned[k] == nxt[f"_n_{k}"] for k in keys]
    return positioned.join(nxt, cond).select(*keys, order_col, "_next")
