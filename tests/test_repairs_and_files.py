"""Repaired lines, loads of landing files and churn scores."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry import schemas as S
from basketry.operators import churn, repairs
from basketry.operators import validation as V
from basketry.plans import feed, landing, log_reports, state
from basketry.plans import ingest as I
from basketry.sources.store import Store
from basketry.sources.tables import read_history, read_table

from helpers import bag

LINE = ("600001", "20001", "LAMP", "2", "03-02-2025 10:15", "1.25", "15001", "Norway")


def line(date=LINE[4], price=LINE[5], code=LINE[1], batch=1):
    return (LINE[0], code, *LINE[2:4], date, price, *LINE[6:], batch)


@pytest.mark.parametrize(
    "date,price,passes",
    [
        ("03-02-2025 10:15:59", "1.25", True),
        ("2025-02-03 10:15:00", " £1,25 ", True),
        ("2/3/2025 10:15", "1.25", True),
        (" 03-02-2025 10:15 ", "+1,25", True),
        ("03-02-2025 10:15:60", "1.25", False),
        ("31/12/2025 10:15", "1.25", False),
        ("2025-02-03 10:15", "1.25", False),
        ("03-02-2025 10:15", "££1.25", False),
        ("03-02-2025 10:15", "1,255", False),
        ("03-02-2025 10:15", "$1.25", False),
        (None, "1,25", False),
    ],
)
def test_layouts(spark, date, price, passes):
    raw = spark.createDataFrame([line(date, price)], ", ".join(f"{c} string" for c in S.LINE_COLUMNS) + ", batch_id long")
    found = repairs.recovered_lines(V.tag_reasons(raw)).collect()
    assert [(r["InvoiceDate"], r["UnitPrice"]) for r in found] == [(dt.datetime(2025, 2, 3, 10, 15), Decimal("1.2500"))] * passes


def test_repeats_known_lines_and_reasons(spark):
    slashed, comma = "2/3/2025 10:15", "1,25"
    rows = [line(slashed), line(price=comma), line(price=comma), line(slashed, comma, code="x"), line(slashed, code="20002"), line(code="20002"), line(slashed, batch=2)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in S.LINE_COLUMNS) + ", batch_id long")
    found = repairs.recovered_lines(V.tag_reasons(raw)).collect()
    assert {(r["batch_id"], r["StockCode"], *r["reasons"]) for r in found} == {(1, "20001", "invoice_date", "unit_price"), (2, "20001", "invoice_date")}
    assert len(found) == 2


def test_recovered_feed_lines_are_new_and_typed(spark, odd):
    found = feed.recover_rejected_lines(spark, odd)
    keys = found.columns[:-1]
    assert found.count() == found.select(*keys).distinct().count() > 0
    assert found.join(feed.clean_rows(spark, odd), keys, "left_semi").count() == 0


def test_files_load_once_by_name(spark, odd, scratch):
    lines = read_table(spark, odd, "landing_lines")
    one_by_one = state.seeded_store(spark, odd, f"{scratch}/single")
    parsed = landing.read_landing_csv(spark, odd).filter("status = 'ok'")
    last = max(one_by_one.recorded_batches())
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(names, 1):
        I.load_batch(one_by_one, parsed.filter(F.col("file_name") == name), last + i)
    store = state.seeded_store(spark, odd, f"{scratch}/files")
    landing.load_files(store, lines.filter(F.col("file_name") == names[0]))
    landing.load_files(Store(spark, store.root), lines)
    same = lambda s: [bag(df.collect()) for df in (s.read_quantity_state(), s.read_stock_state(), s.read_clean_log().drop("id"), s.read_audit_log().drop("id"))]
    assert same(store) == same(one_by_one)
    ids = store.read_clean_log().agg(F.count("id"), F.count_distinct("id")).first()
    assert ids[0] == ids[1]
    landing.load_files(store, lines)
    assert same(store) == same(one_by_one)
    bad = landing.read_landing_csv(spark, odd).filter("status = 'malformed'").select("file_name", "line_no")
    kept = spark.read.schema("file_name string, line_no long, line string").parquet(store.path("quarantine"))
    assert bag(kept.select("file_name", "line_no").collect()) == bag(bad.collect()) and kept.filter("line is null").count() == 0
    assert bag(landing.load_landing_folder(spark, odd).collect()) == bag(I.current_report(store).collect())


def test_churn_scores_hold_on_later_data(spark, data_dir, scratch):
    found = log_reports.churn_scores(spark, f"{data_dir}/sf0.1", f"{scratch}/next").toPandas()
    share = found["stopped"].mean()
    assert len(found) >= 1000 and found["churn_probability"].between(0, 1).all() and found["CustomerID"].is_unique
    assert ((found["churn_probability"] - found["stopped"]) ** 2).mean() < share * (1 - share) + 0.01
    assert spark.read.parquet(f"{scratch}/next").count() > len(found)


def test_later_lines_do_not_change_the_scores(spark, tiny):
    log = read_history(spark, tiny)
    end = log.agg(F.max("InvoiceDate")).first()[0]
    early = log.filter((F.col("InvoiceDate") <= F.lit(end - dt.timedelta(days=90))) | (F.col("InvoiceDate") == F.lit(end)))
    scores = lambda rows: {r["CustomerID"]: round(r["churn_probability"], 9) for r in churn.churn_scores(rows)[0].collect()}
    assert scores(log) == scores(early)
    assert churn.churn_scores(log.limit(0))[0].collect() == []


def test_lapsed_customers_score_higher(spark):
    """Made-up customers who buy every ten days, half of them until some day of the year only."""
    start, rows = dt.datetime(2025, 1, 1), []
    for c in range(200):
        last = 365 if c % 2 else 100 + c
        rows += [(str(c), str(d % 7), start + dt.timedelta(days=d), 1, Decimal(2)) for d in range(c % 10, last, 10)]
    log = spark.createDataFrame(rows, "CustomerID string, StockCode string, InvoiceDate timestamp_ntz, Quantity int, UnitPrice decimal(10,4)")
    found = churn.churn_scores(log)[0].toPandas()
    assert ((found["churn_probability"] - found["stopped"]) ** 2).mean() < 0.12


def test_the_repair_reads_the_lines_once(spark):
    recovered = repairs.recovered_lines(V.tag_reasons(spark.createDataFrame([], S.FEED), keep_values=True))
    assert recovered._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1
