"""Upserts of the running tables, key checks and row ids.

The running tables are immutable snapshots: a merge reads the previous
snapshot and a delta and returns the whole next snapshot, which the store
writes to a new path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.arithmetic import round_half_away
from basketry.functions.text import keep_longer
from basketry.schemas import QUANTITY_KEYS, STOCK_KEYS


def merge_additive(
    state: DataFrame,
    delta: DataFrame,
    keys: list[str] | None = None,
    measures: list[str] | None = None,
) -> DataFrame:
    """Add the delta's measures to existing keys, insert new keys, keep the rest.

    A union and one aggregate: the aggregate is partial on each side before the
    shuffle, and the result does not depend on how batches are split or ordered.
    """
    keys = QUANTITY_KEYS if keys is None else keys
    measures = ["QuantitySum"] if measures is None else measures
    flagged = merge_additive_flagged(state, delta, keys, measures)
    return flagged.drop("_in_state", "_in_delta")


def merge_additive_flagged(state: DataFrame, delta: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """`merge_additive` plus `_in_state` / `_in_delta` flags, so a caller can count inserts
    (for example with `DataFrame.observe`) in the same job that writes the result."""
    cols = keys + measures
    both = state.select(*cols, F.lit(True).alias("_s"), F.lit(False).alias("_d")).unionByName(
        delta.select(*cols, F.lit(False).alias("_s"), F.lit(True).alias("_d"))
    )
    return both.groupBy(*keys).agg(
        *[F.sum(m).cast("bigint").alias(m) for m in measures],
        F.bool_or("_s").alias("_in_state"),
        F.bool_or("_d").alias("_in_delta"),
    )


def merge_quantity(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert a quantity delta into the running quantities."""
    return merge_additive(state, delta, QUANTITY_KEYS, ["QuantitySum"])


def merge_stock(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert a catalog delta: weighted mean price, summed counts, longer description.

    A code on one side keeps that side's values. Every value reads the rows as
    they were before the update.
    """
    return merge_stock_flagged(state, delta).drop("_in_state", "_in_delta")


def merge_stock_flagged(state: DataFrame, delta: DataFrame) -> DataFrame:
    """`merge_stock` plus `_in_state` / `_in_delta` flags."""
    o = state.select(
        "StockCode",
        F.col("Description").alias("o_desc"),
        F.col("UnitPrice").alias("o_price"),
        F.col("Instances").alias("o_inst"),
        F.lit(True).alias("o_here"),
    )
    n = delta.select(
        "StockCode",
        F.col("Description").alias("n_desc"),
        F.col("UnitPrice").alias("n_price"),
        F.col("Instances").alias("n_inst"),
        F.lit(True).alias("n_here"),
    )
    j = o.join(n, "StockCode", "full")
    both = F.col("o_here") & F.col("n_here")
    price = (F.col("o_price") * F.col("o_inst") + F.col("n_price") * F.col("n_inst")) / (
        F.col("o_inst") + F.col("n_inst")
    )
    return j.select(
        "StockCode",
        F.when(both, keep_longer("o_desc", "n_desc"))
        .when(F.col("o_here"), F.col("o_desc"))
        .otherwise(F.col("n_desc"))
        .alias("Description"),
        F.when(both, round_half_away(price))
        .when(F.col("o_here"), F.col("o_price"))
        .otherwise(F.col("n_price"))
        .cast("decimal(10,3)")
        .alias("UnitPrice"),
        F.when(both, F.col("o_inst") + F.col("n_inst"))
        .when(F.col("o_here"), F.col("o_inst"))
        .otherwise(F.col("n_inst"))
        .cast("bigint")
        .alias("Instances"),
        F.coalesce(F.col("o_here"), F.lit(False)).alias("_in_state"),
        F.coalesce(F.col("n_here"), F.lit(False)).alias("_in_delta"),
    )


def classify_keys(state: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Each delta key with action 'update' when the state holds it, else 'insert'."""
    known = state.select(*keys).distinct().withColumn("_known", F.lit(True))
    return (
        delta.select(*keys)
        .distinct()
        .join(known, keys, "left")
        .select(*keys, F.when(F.col("_known"), "update").otherwise("insert").alias("action"))
    )


def key_violations(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Keys that are NULL in any column or carried by more than one row.

    key_text joins the values with '|', writing NULL as an empty field.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    counted = df.groupBy(*keys).agg(F.count("*").alias("rows"))
    return counted.filter(any_null | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        key_text.alias("key_text"),
        F.col("rows"),
        F.when(any_null, "null").otherwise("duplicate").alias("problem"),
    )


def with_row_ids(
    df: DataFrame,
    start: Column | int,
    order_by: list,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in the given total order and add `start`, as a global row_number would.

    Rows are range-partitioned on the order and sorted within partitions; each
    row's position comes from `monotonically_increasing_id`; the reliable
    checkpoint fixes partition contents so positions survive executor loss.
    Partition sizes (one row per partition) are summed into offsets and
    broadcast back, so no single task sees all rows.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = ordered.checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    sizes = ordered.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.join(F.broadcast(offsets), pid == F.col("_pid"))
        .withColumn("id", (start_col + F.col("_off") + pos + 1).cast("bigint"))
        .drop("_mid", "_pid", "_off")
    )


CLEAN_ID_ORDER = [
    "InvoiceDate",
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "UnitPrice",
    "CustomerID",
    "Country",
]

__all__ = [
    "CLEAN_ID_ORDER",
    "STOCK_KEYS",
    "classify_keys",
    "key_violations",
    "merge_additive",
    "merge_quantity",
    "merge_stock",
    "with_row_ids",
]


def _catalog_step() -> Column:
    """A catalog delta as one value, ordered by batch."""
    return F.struct(
        F.col("batch_id").cast("bigint").alias("b"),
        F.col("Description").alias("d"),
        F.col("UnitPrice").cast("decimal(10,3)").alias("p"),
        F.col("Instances").cast("bigint").alias("n"),
    )


def _folded(acc: Column, x: Column) -> Column:
    """A product's values after one more delta."""
    d = keep_longer(acc["d"], x["d"])
    p = F.round((acc["p"] * acc["n"] + x["p"] * x["n"]) / (acc["n"] + x["n"]), 3).cast("decimal(10,3)")
    return F.struct(d.alias("d"), p.alias("p"), (acc["n"] + x["n"]).cast("bigint").alias("n"))


def merge_quantity_batches(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """The running quantities after the deltas of several batches.

    `_new_in` is the first batch that holds a key, and null if the state had it before.
    """
    cols = [*QUANTITY_KEYS, "QuantitySum"]
    both = state.select(*cols, F.lit(None).cast("bigint").alias("_batch"), F.lit(True).alias("_s")).unionByName(
        deltas.select(*cols, F.col("batch_id").alias("_batch"), F.lit(False).alias("_s"))
    )
    return both.groupBy(*QUANTITY_KEYS).agg(
        F.sum("QuantitySum").cast("bigint").alias("QuantitySum"), F.when(~F.bool_or("_s"), F.min("_batch")).alias("_new_in")
    )


def merge_stock_batches(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """The catalog as `merge_stock` leaves it after one batch after the other, in ascending order.

    A product has at most one delta for each batch. `_new_in` is the first
    batch that holds a product, and null if the state had it before.
    """
    steps = deltas.groupBy("StockCode").agg(F.array_sort(F.collect_list(_catalog_step())).alias("steps"))
    known = state.withColumn("batch_id", F.lit(None)).select("StockCode", _catalog_step().dropFields("b").alias("known"))
    had, first = F.col("known").isNotNull(), F.get("steps", F.lit(0))
    start = F.when(had, F.col("known")).otherwise(F.struct(*[first[c].alias(c) for c in "dpn"]))
    rest = F.when(F.col("steps").isNull(), F.array().cast(steps.schema["steps"].dataType)).when(had, F.col("steps")).otherwise(F.slice("steps", 2, F.size("steps")))
    merged = known.join(steps, "StockCode", "full").select(
        "StockCode", F.aggregate(rest, start, _folded).alias("f"), F.when(~had, first["b"]).alias("_new_in")
    )
    return merged.select("StockCode", F.col("f.d").alias("Description"), F.col("f.p").alias("UnitPrice"), F.col("f.n").alias("Instances"), "_new_in")


def replay_stock(deltas: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Fold per-batch catalog deltas into a catalog, batch by batch in batch_id order.

    Equivalent to calling `merge_stock` once per batch, but in one job: the
    deltas are grouped per StockCode (at most one entry per batch) and folded
    with the SQL `aggregate` higher-order function, so it runs inside the JVM
    and in parallel over products. `initial` (a catalog) is folded in first.
    """
    step = _catalog_step()
    steps = deltas.select("StockCode", step.alias("s"))
    if initial is not None:
        seed = initial.withColumn("batch_id", F.lit(-(1 << 62)))
        steps = seed.select("StockCode", step.alias("s")).unionByName(steps)
    grouped = steps.groupBy("StockCode").agg(F.array_sort(F.collect_list("s")).alias("steps"))

    first = F.col("steps")[0]
    start = F.struct(first["d"].alias("d"), first["p"].alias("p"), first["n"].alias("n"))
    rest = F.slice("steps", 2, F.size("steps") - 1)
    folded = grouped.select("StockCode", F.aggregate(rest, start, _folded).alias("f"))
    return folded.select(
        "StockCode",
        F.col("f.d").alias("Description"),
        F.col("f.p").alias("UnitPrice"),
        F.col("f.n").alias("Instances"),
    )
