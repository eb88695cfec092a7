"""Basket analytics, code resolution and approximate queries against plain pandas computations."""

import math
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F
from basketry.operators import baskets as B
from basketry.plans import feed, log_reports
from basketry.operators import validation as V
from basketry.sources.tables import read_feed


def baskets(tables):
    h = pd.read_parquet(f"{tables}/invoice_history.parquet")
    return [frozenset(g.StockCode) for _, g in h.groupby(["InvoiceNo", "CustomerID", "InvoiceDate"])]


def test_approximate_queries_within_bounds(spark, tiny):
    clean = V.clean_rows(read_feed(spark, tiny)).toPandas()
    exact = clean.groupby("Country").CustomerID.nunique()
    for r in feed.approx_distinct_customers_by_country(spark, tiny).collect():
        e = exact[r.Country]
        assert (r.customers == e) if e < 100 else abs(r.customers - e) <= 0.1 * e
    n = len(clean)
    counts = clean.StockCode.value_counts()
    got = {r.StockCode: r.lines for r in feed.approx_top_products(spark, tiny).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)
    h = pd.read_parquet(f"{tiny}/invoice_history.parquet")
    for r in log_reports.approx_quantity_quantiles(spark, tiny).collect():
        vals = sorted(h[h.StockCode == r.StockCode].Quantity)
        k = len(vals)
        for q, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)]:
            pos = math.ceil(q * k)
            tol = max(1, 0.01 * k)
            assert any(vals[i - 1] == v for i in range(1, k + 1) if abs(i - pos) <= tol)


def test_sample_is_seeded_and_real(spark, tiny):
    a = feed.sample_rejects_for_review(spark, tiny)
    b = feed.sample_rejects_for_review(spark, tiny)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    rej = V.audit_rows(read_feed(spark, tiny)).toPandas()
    strata = Counter(r for rs in rej.reasons for r in rs)
    got = Counter(r.reason for r in a.collect())
    for reason, n in strata.items():
        assert abs(got[reason] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1


def test_only_baskets_with_very_many_codes_are_repeated(spark):
    rows = [("small", f"{i:05}") for i in range(20)] + [("large", f"{i:05}") for i in range(600)]
    codes = spark.createDataFrame(rows, "basket string, StockCode string")
    first, second = B.dealt_sides(codes, ["basket"])
    assert dict(map(tuple, first.groupBy("basket").count().collect())) == {"small": 20, "large": 600}
    assert dict(map(tuple, second.groupBy("basket").count().collect())) == {"small": 20, "large": 3 * 600}
    pairs = B.code_pairs(codes, ["basket"])
    assert pairs.count() == pairs.distinct().count() == 20 * 19 // 2 + 600 * 599 // 2


def test_similar_codes_are_found_over_all_blocks_without_forming_pairs(spark):
    rng = random.Random(4)
    bought = {(f"c{rng.randrange(12)}", f"{rng.randrange(60):05}", str(i)) for i in range(400)}
    bought |= {("large", f"{i:05}", "one") for i in range(60)} | {(None, f"{i:05}", "two") for i in range(9)}
    log = spark.createDataFrame(sorted(bought, key=str), "CustomerID string, StockCode string, InvoiceNo string")
    found = B.product_similarity(log.withColumn("InvoiceDate", F.lit("2025-01-01")), blocks=3)
    assert "Join" not in found._jdf.queryExecution().toString()

    weights = Counter((code, customer) for customer, code, _ in bought)
    vectors = {code: {c: w for (other, c), w in weights.items() if other == code} for code, _ in weights}
    length = {code: math.sqrt(sum(w * w for w in v.values())) for code, v in vectors.items()}
    expected = set()
    for a, va in vectors.items():
        dot = {b: sum(w * vb.get(c, 0) for c, w in va.items() if c is not None) for b, vb in vectors.items() if b != a}
        best = sorted((-dot[b] / (length[a] * length[b]), b) for b in dot if dot[b])[:5]
        expected |= {(a, n, b, -s) for n, (s, b) in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == expected
