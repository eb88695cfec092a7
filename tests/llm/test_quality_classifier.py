"""Learned quality: accuracy on documents kept out of the fit, and odd input."""

import random

from pyspark.sql import functions as F

from basketry.llm import quality_classifier as Q


def texts(count):
    """Made-up sentences (label 1) and the same words with symbols, in capitals or repeated (label 0)."""
    random.seed(7)
    words = [f"{a}{b}" for a in ("ten", "mar", "sol", "dri", "pla") for b in ("or", "ing", "est", "a", "um")]
    rows = []
    for i in range(count):
        some = random.choices(words, k=random.randrange(20, 90))
        bad = [" ".join(w + "#*" for w in some), " ".join(some).upper() + "!!", " ".join([some[0]] * len(some))]
        rows.append((i, random.choice(bad) if i % 3 == 0 else " ".join(some).capitalize() + ".", int(i % 3 > 0)))
    return rows


def test_held_out_accuracy_and_calibration(spark):
    measured = Q.measure(spark.createDataFrame(texts(1500), "doc_id long, text string, label int")).cache()
    model = Q.fit(measured.filter("doc_id % 4 != 2"))
    held = Q.score(measured.filter("doc_id % 4 = 2"), model).select("label", "score").collect()
    assert sum((r["score"] >= 0.5) == r["label"] for r in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in held)
    assert abs(sum(r["score"] - r["label"] for r in held)) < 0.04 * len(held)


def test_the_fit_does_not_depend_on_the_partitions(spark):
    measured = Q.measure(spark.createDataFrame(texts(300), "doc_id long, text string, label int")).cache()
    one, many = (Q.fit(rows) for rows in (measured.coalesce(1), measured.repartition(9)))
    assert abs(one.weights - many.weights).max() < 1e-6


def test_odd_texts_unlabelled_rows_and_clashing_names(spark, odd_rows):
    docs = spark.createDataFrame([(r["text"], "kept") for r in odd_rows], "text string, word_length string")
    measured = Q.measure(docs)
    empty = Q.fit(measured.withColumn("label", F.lit(None).cast("int")))
    assert {r["score"] for r in Q.score(measured, empty).collect()} == {0.5}
    same = Q.fit(measured.withColumn("label", F.lit(1)))
    scored = Q.score(measured, same).collect()
    assert all(r["score"] > 0.9 and r["word_length"] == "kept" for r in scored) and len(scored) == len(odd_rows)
    assert Q.score(measured.limit(0), same).collect() == []


def test_null_counts_as_empty():
    assert Q.statistics(None) == Q.statistics("") and len(Q.statistics("")) == len(Q.STATISTICS)
