"""Line breaks in values, zone-less times, seeded samples, and stores under either overwrite mode."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry import schemas as S
from basketry.operators import approx, graph
from basketry.operators import validation as V
from basketry.plans import ingest as I
from basketry.plans import state
from basketry.sources.landing import parse_landing_lines
from basketry.sources.tables import read_feed, read_history

from helpers import bag

GOOD = ("536365", "85123", "a lamp", "6", "01-12-2025 08:26", "2.55", "17850", "France", 1, dt.datetime(2026, 1, 1))


@pytest.mark.parametrize("end", ["\n", "\r", "\r\r", "\r\n"])
def test_values_with_a_line_break_are_refused(spark, end):
    parsed = {0: "InvoiceNo", 1: "StockCode", 3: "Quantity", 4: "InvoiceDate", 5: "UnitPrice", 6: "CustomerID"}
    rows = [GOOD] + [tuple(v + end if i == at else v for i, v in enumerate(GOOD)) for at in parsed]
    found = V.validate_rows(spark.createDataFrame(rows, S.FEED)).collect()
    broken = [c for r in found for c in parsed.values() if (r[c] or "").endswith(end)]
    assert sorted(broken) == sorted(parsed.values())
    assert all(bool(r["reasons"]) == any((r[c] or "").endswith(end) for c in parsed.values()) for r in found)


def test_one_carriage_return_ends_a_landing_line(spark):
    header = ",".join(S.LINE_COLUMNS)
    lines = [("f", 1, header + "\r"), ("f", 2, "1,2,a,3,4,5,6,b\r"), ("f", 3, "1,2,a,3,4,5,6,b\r\r")]
    found = parse_landing_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string")).orderBy("line_no").collect()
    assert found[-2]["Country"] == "b" and found[-1]["Country"] != "b"


def test_report_text_survives_the_csv_round_trip(spark, scratch):
    texts = ["one\ntwo", "one\rtwo", "one\r\ntwo\r", ' "a", b ', "\r\r", None, "ends\n"]
    rows = [("17850", str(i), t, "France", None, i) for i, t in enumerate(texts)]
    report = spark.createDataFrame(rows, "CustomerID string, StockCode string, Description string, Country string, UnitPrice decimal(10,3), QuantitySum bigint")
    report = report.select(*S.REPORT.fieldNames())
    back = state.export_report_to(report, f"{scratch}/csv")
    assert bag(back.select(*report.columns).collect()) == bag(report.collect())


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_truncated_store_is_empty_and_loads_anew(spark, tiny, scratch, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        store = state.seeded_store(spark, tiny, f"{scratch}/store")
        feed = read_feed(spark, tiny)
        first = I.pending_batches(feed, store.recorded_batches())[:1]
        I.ingest_batches(store, feed, first)
        loaded = bag(store.read_clean_log().filter(F.col("batch_id") == first[0]).drop("id").collect())
        store.truncate()
        assert store.recorded_batches() == [] and store.read_clean_log(recorded_only=False).count() == 0
        assert store.read_audit_log(recorded_only=False).count() == 0
        assert store.read_stock_state().count() == store.read_quantity_state().count() == 0
        I.ingest_batches(store, feed, first)
        assert bag(store.read_clean_log(recorded_only=False).drop("id").collect()) == loaded
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_loading_a_batch_writes_no_earlier_lines(spark, tiny, scratch):
    store = state.seeded_store(spark, tiny, f"{scratch}/store")
    feed = read_feed(spark, tiny)
    batch = I.pending_batches(feed, store.recorded_batches())[0]
    counts = I.load_batch(store, feed.filter(F.col("batch_id") == batch), batch)
    own = spark.read.parquet(store.path("retail_atomic"))
    assert {r.batch_id for r in own.select("batch_id").distinct().collect()} == {batch}
    assert own.count() == counts[4]
    assert store.read_clean_log().count() == read_history(spark, tiny).count() + counts[4]
    assert I.load_batch(store, feed, batch) is None


def test_counts_of_a_hand_written_batch(spark, tiny, scratch):
    other = GOOD[:2] + ("a chair",) + GOOD[3:]
    rows = [GOOD, GOOD, other, GOOD[:3] + ("n/a",) + GOOD[4:]]
    store = state.seeded_store(spark, tiny, f"{scratch}/store")
    store.truncate()
    assert I.load_batch(store, spark.createDataFrame(rows, S.FEED), 1) == (1, 4, 3, 1, 2, 1, 1, 1)


def test_sample_depends_on_seed_and_rows_only(spark):
    rows = spark.range(2_000).selectExpr("id % 500 as a", "array(cast(id % 5 as string)) as b")
    one, two, other = (bag(approx.stratified_sample(rows.repartition(n), "b", 0.2, seed).collect()) for n, seed in ((4, 7), (7, 7), (4, 8)))
    assert one == two != other and 300 < sum(one.values()) < 500


def test_long_chain_of_linked_codes_is_one_group(spark):
    chain = spark.range(250).selectExpr("lpad(string(id), 5, '0') as a", "lpad(string(id + 1), 5, '0') as b")
    found = graph.connected_components(chain, "a", "b").collect()
    assert len(found) == 251 and {r["component"] for r in found} == {"00000"}
