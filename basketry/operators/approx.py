"""Approximate aggregates with stated error bounds: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: list[str], col: str, out: str, lg_k: int = 12) -> DataFrame:
    """Distinct count of `col` per key from mergeable HyperLogLog sketches.

    The DataSketches HLL sketch keeps exact coupon lists while a group is
    small, so small counts come out exact; with lg_k = 12 the relative
    standard error of large counts is about 1.6%.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint").alias(out))


def approx_quantiles(
    df: DataFrame, key: str, col: str, quantiles: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Per key, approximate quantiles of `col` (values of the data, rank error about n / accuracy)."""
    qs = list(quantiles.values())
    arr = F.percentile_approx(col, qs, accuracy)
    agg = df.groupBy(key).agg(arr.alias("_q"))
    return agg.select(key, *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(quantiles)])


def _misra_gries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            items = pdf["item"].dropna()
            rows += len(pdf)
            counts = counts.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                # Merge rule of mergeable frequent-item summaries: subtract the
                # (k+1)-th largest counter and keep the positive ones.
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({"item": counts.index.astype(str), "est": counts.values.astype("int64")})
        out["part_rows"] = 0
        yield pd.concat(
            [out, pd.DataFrame({"item": [None], "est": [0], "part_rows": [rows]})], ignore_index=True
        )

    return summarize


def heavy_hitters(df: DataFrame, col: str, phi: float, eps: float, out: str) -> DataFrame:
    """Items with at least a `phi` share of rows, with estimated counts, in one pass.

    Each partition keeps at most k = ceil(1/eps) counters (Misra-Gries); the
    summaries are merged by summing. An estimate is never above the true
    count and at most eps * N below it, so reporting estimates of at least
    (phi - eps) * N returns every item with share phi and none below phi - eps.
    """
    k = math.ceil(1 / eps)
    summaries = df.select(F.col(col).cast("string").alias("item")).mapInPandas(
        _misra_gries(k), "item string, est long, part_rows long"
    )
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"), F.sum("part_rows").alias("rows")).persist()
    total = merged.agg(F.sum("rows").alias("n")).first().n or 0
    return merged.filter(F.col("item").isNotNull() & (F.col("est") >= (phi - eps) * total)).select(
        F.col("item").alias(col), F.col("est").cast("bigint").alias(out)
    )


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample of each stratum with the same fraction.

    A row is drawn by a hash of the seed, its values and the number of its
    repeat, so the same seed gives the same sample however the rows are
    partitioned.
    """
    repeats = df.groupBy(*df.columns).agg(F.count("*").alias("_repeats"))
    draw = lambda i: F.pmod(F.xxhash64(F.lit(seed), *df.columns, i), F.lit(1 << 40)) < int(fraction * (1 << 40))
    drawn = F.explode(F.filter(F.sequence(F.lit(1).cast("bigint"), F.col("_repeats")), draw))
    return repeats.select(*df.columns, drawn.alias("_repeat")).drop("_repeat")
