"""Mined hard negatives against plain inner products."""

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<double>, label int, note string"
FIELDS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain(rows, is_anchor):
    """All scores of every anchor, sorted in full."""
    units = {i: [int(np.floor(256 * x)) for x in v] for i, v, _, _ in rows}
    label = {i: k for i, _, k, _ in rows}
    out = []
    for a in filter(is_anchor, units):
        score = {i: sum(x * y for x, y in zip(units[a], units[i])) for i in units}
        order = sorted(units, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            fitting = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fitting[:10], 1)]
    return out


def test_equal_to_plain_scores_with_ties_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(H, "TILE", 16)
    random = np.random.default_rng(5)
    vectors = np.round(random.normal(0.1, 0.4, (150, 12)), 1)
    vectors[40:80] = vectors[40]  # many equal scores
    rows = [(i, v.tolist(), int(k), "") for i, (v, k) in enumerate(zip(vectors, random.integers(0, 4, 150)))]
    found = H.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0)
    want = plain(rows, lambda i: i % 3 == 0)
    assert found.columns == FIELDS and len(want) > 100
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_rows_that_take_no_part_and_odd_vectors(spark):
    good = [(0, [1.0, 0.5], 1, ""), (1, [1.0, 0.4], 1, ""), (2, [0.5, 0.5], 2, ""), (3, [0.6], 2, ""), (4, [], 2, ""), (5, [-1e30, 1e30], 1, "")]
    bad = [(6, [1.0, None], 2, ""), (7, [1.0, float("nan")], 2, ""), (8, [float("inf"), 1.0], 2, ""), (9, None, 2, ""), (10, [0.6, 0.5], None, ""), (None, [0.6, 0.5], 2, "")]
    found = H.mine(spark.createDataFrame([*good, *bad, good[2], good[2]], SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found if r["positive_id"] == 1] == [(0, 1, 1, 2, 256 * 256 + 128 * 102, 128 * 256 + 128 * 128), (0, 1, 2, 3, 256 * 256 + 128 * 102, 153 * 256)]
    assert {r["positive_id"] for r in found} == {1}


def test_without_rows_or_anchors(spark):
    assert H.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
    assert H.mine(spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA), F.lit(None).cast("boolean")).collect() == []


def test_subset_sums_and_bit_planes_give_exact_products():
    random = np.random.default_rng(2)
    for largest in (1, 300, H.LARGEST):
        left, right = (random.integers(-largest, largest + 1, (n, 24)) for n in (7, 1500))
        assert (H.inner_products(left, H.bit_planes(right)) == left @ right.T).all()
