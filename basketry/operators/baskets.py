"""Market-basket analytics: co-occurring pairs, frequent itemsets, association rules.

A basket is the set of distinct StockCode of one invoice, identified by
(InvoiceNo, CustomerID, InvoiceDate). Frequent itemsets come from Spark ML's
parallel FP-growth; pairs are counted only among items that are themselves
frequent enough (a pair cannot be more frequent than either of its items).
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.history import INVOICE_KEYS


#: Codes of one basket or customer that are paired under one join key, about.
CODES_A_PART = 256
#: Lines for each block of codes that are compared in one task, about, and blocks at least.
LINES_A_BLOCK, LEAST_BLOCKS = 4_000_000, 4
SIMILAR = pa.schema({"StockCode": pa.string(), "similar_code": pa.string(), "similarity": pa.float64()})


def code_pairs(codes: DataFrame, keys: list[str]) -> DataFrame:
    """Every pair item_a < item_b of codes that share the keys, with each side's other columns under
    the suffixes _a and _b.

    Aggregate the result right away: the sums are then partly formed before
    anything is shuffled.
    """
    a, b = dealt_sides(codes, keys)
    return a.join(b, [*keys, "_part"]).filter(F.col("item_a") < F.col("item_b"))


def dealt_sides(codes: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Both sides of the pairs, with the part of the basket or customer in which they meet.

    One with very many codes is spread over many tasks: its first side is dealt
    out by code, into parts in proportion to the number of codes, and its second
    side is repeated for each part. Few codes make one part, and nothing is
    repeated.
    """
    held = lambda side: [F.col(c).alias(f"{c}_{side}") for c in codes.columns if c not in (*keys, "StockCode")]
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*keys)) / CODES_A_PART).cast("int")
    sized = codes.withColumn("_parts", parts)
    part = F.pmod(F.xxhash64("StockCode"), F.col("_parts")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    a = sized.select(*keys, part.alias("_part"), F.col("StockCode").alias("item_a"), *held("a"))
    b = sized.select(*keys, every.alias("_part"), F.col("StockCode").alias("item_b"), *held("b"))
    return a, b


def basket_items(log: DataFrame) -> DataFrame:
    """One row per basket with its sorted distinct item codes."""
    return log.groupBy(*INVOICE_KEYS).agg(F.array_sort(F.collect_set("StockCode")).alias("items"))


def product_cooccurrence(log: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Pairs of codes found together in at least `min_baskets` baskets, with support."""
    lines = log.select(*INVOICE_KEYS, "StockCode").distinct()
    n = lines.select(*INVOICE_KEYS).distinct().count()
    frequent = lines.groupBy("StockCode").agg(F.count("*").alias("_c")).filter(F.col("_c") >= min_baskets)
    kept = lines.join(frequent.select("StockCode"), "StockCode", "left_semi")
    counted = code_pairs(kept, INVOICE_KEYS).groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))
    return counted.filter(F.col("baskets") >= min_baskets).select(
        "item_a", "item_b", "baskets", (F.col("baskets") / F.lit(n)).cast("double").alias("support")
    )


def product_similarity(log: DataFrame, k: int = 5, blocks: int | None = None) -> DataFrame:
    """The k codes most often bought by the same customers as each code, by cosine similarity.

    A code's vector holds, per customer, the number of baskets with it. Codes
    that share no customer with another one have no row.

    Nearly all codes can have a customer in common, so their pairs are never
    rows: codes are dealt to blocks, each task multiplies the vectors of two
    blocks and returns the k best of its second block for each code of its first.
    """
    blocks = blocks or max(LEAST_BLOCKS, math.ceil(log.count() / LINES_A_BLOCK))
    baskets = log.select("CustomerID", "StockCode", "InvoiceNo", "InvoiceDate").filter("StockCode is not null").distinct()
    weights = baskets.groupBy("CustomerID", "StockCode").agg(F.count("*").alias("w"))
    dealt = lambda column: F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")
    # A code's customers are kept in several lists, so none grows with the log.
    vectors = weights.groupBy("StockCode", dealt("CustomerID")).agg(F.collect_list(F.struct("CustomerID", "w")).alias("bought"))
    vectors = vectors.select("StockCode", F.col("bought.CustomerID").alias("customers"), F.col("bought.w").alias("w"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    first = vectors.select("*", dealt("StockCode").alias("a"), every.alias("b")).groupBy("a", "b")
    second = vectors.select("*", every.alias("a"), dealt("StockCode").alias("b")).groupBy("a", "b")
    alike = first.cogroup(second).applyInArrow(partial(_most_similar, k), "StockCode string, similar_code string, similarity double")
    best = Window.partitionBy("StockCode").orderBy(F.desc("similarity"), "similar_code")
    return (
        alike.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("StockCode", "rank", "similar_code", "similarity")
    )


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The codes in ascending order with their lengths; and the code's position and the weight of each entry."""
    at, codes = pd.factorize(vectors["StockCode"].to_pandas(), sort=True)
    sizes = pc.list_value_length(vectors["w"]).to_numpy()
    code, w = np.repeat(at, sizes), pc.list_flatten(vectors["w"]).to_numpy().astype(float)
    return np.asarray(codes, object), np.sqrt(np.bincount(code, w * w, len(codes))), code, w


def _most_similar(k: int, first: pa.Table, second: pa.Table) -> pa.Table:
    """For each code of the first block, the k most similar other ones of the second."""
    names, found = ["StockCode", "similar_code", "similarity"], []
    codes_a, length_a, code_a, w_a = _entries(first)
    codes_b, length_b, code_b, w_b = _entries(second)
    customers = pa.chunked_array([c for t in (first, second) for c in pc.list_flatten(t["customers"]).chunks], pa.string())
    customer = customers.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    customer_a, customer_b = customer[: len(w_a)], customer[len(w_a) :]

    # The second block's entries by customer, the first one's by code. Nobody is the customer of a line without one.
    order = np.argsort(customer_b, kind="stable")
    order = order[np.count_nonzero(customer_b < 0) :]
    code_b, w_b = code_b[order], w_b[order]
    held = np.bincount(customer_b[order], minlength=customer.max(initial=-1) + 1)
    begin = np.cumsum(held) - held
    order = np.argsort(code_a, kind="stable")
    order = order[customer_a[order] >= 0]
    ends = np.searchsorted(code_a[order], np.arange(len(codes_a) + 1))
    customer_a, w_a = customer_a[order], w_a[order]

    for i, code in enumerate(codes_a if len(codes_b) else ()):
        own = slice(ends[i], ends[i + 1])
        times = held[customer_a[own]]
        entry = np.arange(times.sum()) + np.repeat(begin[customer_a[own]] - np.cumsum(times) + times, times)
        product = np.bincount(code_b[entry], np.repeat(w_a[own], times) * w_b[entry], len(codes_b))
        similarity = product / (length_a[i] * length_b)
        similarity[codes_b == code] = 0
        for _ in range(min(k, len(codes_b))):
            # The first of equal ones, which is the smallest code.
            j = similarity.argmax()
            if similarity[j] <= 0:
                break
            found.append((code, codes_b[j], similarity[j]))
            similarity[j] = 0
    return pa.table(dict(zip(names, zip(*found))) if found else {n: [] for n in names}, SIMILAR)


def _fp_model(log: DataFrame, min_support: float, min_confidence: float):
    baskets = basket_items(log).select("items")
    n = baskets.count()
    # FP-growth keeps sets with count >= ceil(min_support * n); pass the same threshold exactly.
    min_count = math.ceil(min_support * n)
    fp = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_count - 0.5) / n) if n else min_support,
                  minConfidence=min_confidence)
    return fp.fit(baskets), n, min_count


def frequent_itemsets(log: DataFrame, min_support: float = 0.01) -> DataFrame:
    model, n, min_count = _fp_model(log, min_support, 0.0)
    sets = model.freqItemsets.filter(F.col("freq") >= min_count)
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("baskets"),
        (F.col("freq") / F.lit(n)).cast("double").alias("support"),
    )


def association_rules(log: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Rules antecedent -> consequent from the frequent sets, with support, confidence and lift."""
    sets = frequent_itemsets(log, min_support).select("items", "baskets", "support").persist()
    big = sets.filter(F.size("items") >= 2)
    rules = big.select(
        "items", "baskets", "support", F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_sort(F.array_remove("items", F.col("consequent"))))
    ante = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("_ab"))
    single = sets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_cs")
    )
    j = rules.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("baskets") / F.col("_ab")
    return j.select(
        "antecedent",
        "consequent",
        F.col("support").cast("double").alias("support"),
        conf.cast("double").alias("confidence"),
        (conf / F.col("_cs")).cast("double").alias("lift"),
    ).filter(F.col("confidence") >= min_confidence)
