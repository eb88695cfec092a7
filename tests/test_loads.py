"""Laws of the batch load: replay, resume after a stop, and agreement with a one-pass fold."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry import schemas as S
from basketry.operators import merge as M
from basketry.operators import rollups as R
from basketry.operators import validation as V
from basketry.plans import ingest as I
from basketry.plans import state
from basketry.sources.store import Store
from basketry.sources.tables import read_feed, read_table

from helpers import bag


def snapshot(store):
    return (
        bag(store.read_quantity_state().collect()),
        bag(store.read_stock_state().collect()),
        bag(store.read_clean_log().collect()),
        bag(store.read_audit_log().drop("id").collect()),
        sorted(store.recorded_batches()),
    )


def test_all_batches_equal_one_pass_fold(spark, tiny):
    report = state.ingest_all_batches(spark, tiny)
    recorded = [r.batch_id for r in read_table(spark, tiny, "loaded_batches").collect()]
    feed = read_feed(spark, tiny).filter(~F.col("batch_id").isin(recorded))
    clean = V.clean_rows(feed)
    q = M.merge_quantity(read_table(spark, tiny, "quantity_state"), R.quantity_delta(clean, by_batch=False))
    s = M.replay_stock(R.stock_delta(clean, by_batch=True), read_table(spark, tiny, "stock_state"))
    expected = R.sales_report(q, s)
    assert bag(report.collect()) == bag(expected.collect())
    # Every quantity key with a known code appears once.
    assert report.count() == report.select(*S.QUANTITY_KEYS).distinct().count()


def test_stop_after_each_write_then_rerun(spark, tiny, scratch):
    feed = read_feed(spark, tiny)
    clean_run = state.seeded_store(spark, tiny, f"{scratch}/clean")
    first_three = I.pending_batches(feed, clean_run.recorded_batches())[:3]
    I.ingest_batches(clean_run, feed, first_three)
    expected = snapshot(clean_run)
    for where in ["audit", "clean", "quantity", "stock"]:
        store = state.seeded_store(spark, tiny, f"{scratch}/stop_{where}")
        I.ingest_batches(store, feed, first_three[:1])
        try:
            I.ingest_batches(store, feed, first_three[1:2], I.LoadOptions(stop_after=where))
        except I.StopRequested:
            pass
        I.ingest_batches(store, feed, first_three)
        assert snapshot(store) == expected, where


def test_second_run_loads_nothing(spark, tiny, scratch):
    store = state.seeded_store(spark, tiny, f"{scratch}/twice")
    feed = read_feed(spark, tiny)
    two = I.pending_batches(feed, store.recorded_batches())[:2]
    I.ingest_batches(store, feed, two)
    before = snapshot(store)
    assert I.ingest_batches(store, feed, two) == []
    assert snapshot(store) == before


def test_truncate_keeps_schemas(spark, tiny):
    got = {r.table_name: (r.row_count, r.column_count) for r in state.truncate_tables(spark, tiny).collect()}
    assert got == {
        "retail_atomic": (0, 10),
        "retail_audit": (0, 11),
        "retail_agg": (0, 4),
        "stock_info": (0, 4),
        "loaded_batches": (0, 2),
    }


def test_row_ids_continue_and_match_global_order(spark, tiny):
    ids = state.assign_row_ids(spark, tiny)
    start = read_table(spark, tiny, "invoice_history").agg(F.max("id")).first()[0]
    rows = ids.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(start + 1, start + 1 + len(rows)))
    keys = [tuple(r[c] for c in M.CLEAN_ID_ORDER) for r in rows]
    assert keys == sorted(keys)


def test_distributed_row_ids_equal_window_row_ids(spark, tiny):
    clean = V.clean_rows(read_feed(spark, tiny))
    a = M.with_row_ids(clean, 100, M.CLEAN_ID_ORDER, partitions=5)
    b = clean.withColumn("id", F.row_number().over(Window.orderBy(*M.CLEAN_ID_ORDER)).cast("bigint") + 100)
    assert bag(a.collect()) == bag(b.select(*a.columns).collect())


def test_merge_quantity_ignores_split_and_order(spark, tiny):
    clean = V.clean_rows(read_feed(spark, tiny))
    base = read_table(spark, tiny, "quantity_state")
    ids = sorted(r.batch_id for r in clean.select("batch_id").distinct().collect())
    one = M.merge_quantity(base, R.quantity_delta(clean, by_batch=False))
    step = base
    for b in reversed(ids):
        step = M.merge_quantity(step, R.quantity_delta(clean.filter(F.col("batch_id") == b), by_batch=False))
    assert bag(one.collect()) == bag(step.collect())


def test_each_further_batch_adds_few_jobs(spark, tiny, scratch):
    feed = read_feed(spark, tiny)

    def jobs(batches):
        store = state.seeded_store(spark, tiny, f"{scratch}/of_{batches}")
        ids = I.pending_batches(feed, store.recorded_batches())[:batches]
        spark.sparkContext.setJobGroup(store.root, "load")
        assert [c[0] for c in I.ingest_batches(store, feed, ids)] == ids
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(store.root))

    assert jobs(3) - jobs(1) <= 2 * 10


def test_waiting_batches_are_merged_at_once_with_the_counts_of_single_loads(spark, tiny, scratch):
    feed = read_feed(spark, tiny)
    together, single = (state.seeded_store(spark, tiny, f"{scratch}/{name}") for name in ("together", "single"))
    ids = I.pending_batches(feed, together.recorded_batches())[:3]
    counts = I.ingest_batches(together, feed, ids)
    assert counts == [c for b in ids for c in I.ingest_batches(single, feed, [b])]
    assert snapshot(together) == snapshot(single)
    assert sorted(together.fs.list_dirs(together.path("retail_agg"))) == ["v=0", "v=1"]


def test_catalog_merge_of_several_batches_keeps_repeated_and_null_codes(spark):
    columns = "StockCode string, Description string, UnitPrice decimal(10,3), Instances long"
    price = Decimal("1.000")
    old = spark.createDataFrame([("A", "x", price, 1), ("A", "longer", price, 3), (None, "n", price, 1), ("B", None, None, None)], columns)
    new = [(1, "A", "xy", Decimal("2.000"), 1), (2, "A", "z", Decimal("4.005"), 2), (2, "C", "c", price, 1), (3, "C", "cc", price, 1), (3, "B", "b", price, 1)]
    deltas = spark.createDataFrame(new, f"batch_id long, {columns}")
    step = old
    for b in (1, 2, 3):
        step = M.merge_stock(step, deltas.filter(F.col("batch_id") == b))
    merged = M.merge_stock_batches(old, deltas)
    assert bag(merged.drop("_new_in").collect()) == bag(step.collect())
    assert {r.StockCode: r._new_in for r in merged.collect()} == {"A": None, "B": None, None: None, "C": 2}


def test_a_record_of_several_batches_cut_short_is_finished(spark, tiny, scratch, monkeypatch):
    feed = read_feed(spark, tiny)
    store = state.seeded_store(spark, tiny, f"{scratch}/cut")
    ids = I.pending_batches(feed, store.recorded_batches())[:2]
    append = Store._append_record

    def stop_half_way(self, lines):
        append(self, lines.filter(F.col("batch_id") == ids[0]))
        raise I.StopRequested("record")

    with monkeypatch.context() as patched:
        patched.setattr(Store, "_append_record", stop_half_way)
        with pytest.raises(I.StopRequested):
            I.ingest_batches(store, feed, ids)
    again = Store(spark, store.root)
    assert set(ids) <= set(again.recorded_batches())
    assert I.ingest_batches(again, feed, ids) == []
