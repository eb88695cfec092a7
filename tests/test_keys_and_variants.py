"""Key checks, delta keys and description variants on rows made up for the test."""

from basketry.operators import history as H
from basketry.operators import merge as M


def test_delta_keys_are_inserts_or_updates(spark):
    state = spark.createDataFrame([("15001", "20001"), ("15002", "20001")], "CustomerID string, StockCode string")
    delta = spark.createDataFrame([("15001", "20001"), ("15001", "20001"), ("15001", "20002")], state.schema)
    got = sorted(map(tuple, M.classify_keys(state, delta, ["CustomerID", "StockCode"]).collect()))
    assert got == [("15001", "20001", "update"), ("15001", "20002", "insert")]


def test_missing_and_repeated_keys_are_reported(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 4), (None, 4)]
    got = M.key_violations(spark.createDataFrame(rows, "k string, n int"), ["k", "n"], "stock").collect()
    assert sorted(map(tuple, got)) == [
        ("stock", "a|1", 2, "duplicate"),
        ("stock", "|3", 1, "null"),
        ("stock", "|4", 2, "null"),
    ]


def test_description_variants_need_two_texts(spark):
    rows = [("1", "Teapot"), ("1", "TEAPOT "), ("1", "Blue teapot"), ("1", None), ("2", "Frame"), ("2", "Frame"), ("3", None)]
    got = H.description_variants(spark.createDataFrame(rows, "StockCode string, Description string")).collect()
    assert [tuple(r) for r in got] == [("1", 3, 2, "Blue teapot")]
