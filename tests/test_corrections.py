"""Reopened stores, withdrawn batches and erased customers."""

import subprocess

import pytest
from pyspark.sql import functions as F

from basketry import schemas as S
from basketry.operators import rebuild
from basketry.operators import rollups as R
from basketry.plans import corrections
from basketry.plans import ingest as I
from basketry.plans import state
from basketry.sources.store import Store
from basketry.sources.tables import read_feed, read_history, read_table, table_path

from helpers import bag


def tables(store):
    log = store.read_clean_log()
    return [bag(df.collect()) for df in (log.drop("id"), store.read_audit_log().drop("id"), store.read_quantity_state(), store.read_stock_state(), store.read_record().select("batch_id"))]


def test_a_reopened_store_goes_on_where_it_ended(spark, tiny, scratch):
    feed = read_feed(spark, tiny)
    first = state.seeded_store(spark, tiny, f"{scratch}/store")
    two = I.pending_batches(feed, first.recorded_batches())[:2]
    I.ingest_batches(first, feed, two[:1])
    again = Store(spark, f"{scratch}/store")
    assert tables(again) == tables(first)
    counts = I.ingest_batches(again, feed, two)
    log = Store(spark, f"{scratch}/store").read_clean_log()
    assert [c[0] for c in counts] == two[1:]
    ids = log.agg(F.count("id"), F.count_distinct("id"), F.max("id")).first()
    assert ids[0] == ids[1] == ids[2] > read_history(spark, tiny).count() + counts[0][4]


@pytest.fixture
def loaded(spark, tiny, scratch):
    """A store whose states follow from its log, with two more batches."""
    history, feed = read_history(spark, tiny), read_feed(spark, tiny)

    def build(name, skip=None):
        store = Store(spark, f"{scratch}/{name}")
        store.seed(table_path(tiny, "invoice_history"), rebuild.quantity(history), rebuild.stock(history), read_table(spark, tiny, "loaded_batches"))
        batches = I.pending_batches(feed, store.recorded_batches())[:3]
        I.ingest_batches(store, feed, [b for i, b in enumerate(batches) if i != skip])
        return store, batches

    return build


def test_withdrawn_is_as_if_never_loaded(spark, tiny, loaded):
    store, batches = loaded("all")
    never, _ = loaded("never", skip=1)
    corrections.withdraw(store, batches[1])
    assert tables(store) == tables(never)
    corrections.withdraw(store, batches[1])
    assert tables(Store(spark, store.root)) == tables(never)
    own = spark.read.parquet(f"{store.path('retail_atomic')}/batch_id={batches[1]}")
    assert own.count() == 0
    # The corrected file can be loaded in its place.
    I.ingest_batches(store, read_feed(spark, tiny), batches)
    assert store.recorded_batches() == sorted({*never.recorded_batches(), batches[1]})
    assert bag(store.read_quantity_state().collect()) == bag(rebuild.quantity(store.read_clean_log()).collect())


@pytest.mark.parametrize("stop", ["write_snapshot", "record_withdrawal", "empty_log_batch"])
def test_withdrawal_after_a_stop(spark, tiny, loaded, monkeypatch, stop):
    store, batches = loaded("stopped")
    never, _ = loaded("never", skip=2)
    before = tables(store)

    def fail(*_):
        raise I.StopRequested(stop)

    with monkeypatch.context() as patched:
        patched.setattr(store, stop, fail)
        with pytest.raises(I.StopRequested):
            corrections.withdraw(store, batches[2])
    assert tables(store) == (tables(never) if stop == "empty_log_batch" else before)
    corrections.withdraw(store, batches[2])
    assert tables(store) == tables(never)


def test_withdrawing_a_batch_of_the_earlier_log(spark, tiny):
    history = read_history(spark, tiny)
    last = history.agg(F.max("batch_id")).first()[0]
    rest = history.filter(F.col("batch_id") != last)
    expected = R.sales_report(rebuild.quantity(rest), rebuild.stock(rest))
    assert bag(corrections.withdraw_batch(spark, tiny).collect()) == bag(expected.collect())
    unknown = corrections.withdraw_batch(spark, tiny, -5)
    assert bag(unknown.collect()) == bag(R.sales_report(rebuild.quantity(history), rebuild.stock(history)).collect())


def test_erased_customers_are_in_no_file(spark, tiny, scratch):
    store = state.seeded_store(spark, tiny, f"{scratch}/store")
    feed = read_feed(spark, tiny)
    I.ingest_batches(store, feed, I.pending_batches(feed, store.recorded_batches())[:2])
    state.export_report_to(I.current_report(store), f"{store.root}/report_csv")
    log, quantities = store.read_clean_log(), store.read_quantity_state()
    want = bag(log.filter("CustomerID != '17321'").collect()), bag(quantities.filter("CustomerID != '17321'").collect())
    found = corrections.erase(store, ["17321"])
    assert all(before == erased + after for _, before, erased, after in found) and found[0][2] and found[2][2], found
    assert (bag(store.read_clean_log().collect()), bag(store.read_quantity_state().collect())) == want
    for files in ("retail_atomic", "retail_audit", "retail_agg"):
        left = spark.read.option("recursiveFileLookup", "true").parquet(store.path(files))
        assert left.filter("try_cast(trim(CustomerID) as double) = 17321").count() == 0
    assert subprocess.run(["grep", "-rl", "17321", f"{store.root}/report_csv"], capture_output=True).stdout == b""
    assert [erased for _, _, erased, _ in corrections.erase(Store(spark, store.root), ["17321"])] == [0, 0, 0]


def test_replacing_rows_goes_on_after_a_stop(spark, tiny, scratch, monkeypatch):
    store = state.seeded_store(spark, tiny, f"{scratch}/store")
    before = bag(store.read_quantity_state().filter("CustomerID != '17321'").collect())
    with monkeypatch.context() as patched:
        patched.setattr(Store, "_replace_partitions", lambda self, table, rows: (_ for _ in ()).throw(I.StopRequested(table)) if table == "retail_agg" else None)
        patched.setattr(Store, "own_earlier_log", lambda self: None)
        with pytest.raises(I.StopRequested):
            corrections.erase(store, ["17321"])
    assert bag(Store(spark, store.root).read_quantity_state().collect()) == before


def test_erasing_counts_text_forms_of_a_number(spark, tiny):
    feed = read_feed(spark, tiny)
    found = {r["table_name"]: r for r in corrections.erase_customers(spark, tiny).collect()}
    assert found["clean_log"]["rows_erased"] == read_history(spark, tiny).filter("CustomerID = '17321'").count()
    assert found["clean_log"]["rows_before"] == read_history(spark, tiny).count()
    from basketry.operators import validation as V

    audit = V.audit_rows(feed).select("CustomerID").toPandas()["CustomerID"].dropna()
    assert found["audit_log"]["rows_erased"] == audit.str.strip(" ").str.fullmatch(r"[+]?0*17321([.][0-9]*)?").sum()


def test_erasing_reads_the_feed_once(spark, tiny, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = [(str(i), "1", None, "x", "", "", str(i % 3), "", 1, None) for i in range(30)]
    feed = spark.createDataFrame(lines, S.FEED)
    monkeypatch.setattr(corrections, "read_feed", lambda *_: feed.mapInArrow(counted, S.FEED))
    found = {r["table_name"]: r["rows_before"] for r in corrections.erase_customers(spark, tiny).collect()}
    assert (found["audit_log"], read.value) == (30, 30)
