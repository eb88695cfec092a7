"""Matched returns against a plain stack per customer and product."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from basketry.operators import returns
from basketry.plans import log_reports

SCHEMA = "id long, CustomerID string, StockCode string, InvoiceDate timestamp_ntz, Quantity int"


def by_stack(rows):
    out, stacks = Counter(), defaultdict(list)
    for line_id, customer, code, at, units in sorted(rows, key=lambda r: (r[3], r[0])):
        stack, wanted = stacks[customer, code], -units
        if units > 0:
            stack.append([line_id, at, units])
        while wanted > 0:
            if not stack:
                out[line_id, None, wanted, None] += 1
                break
            taken = min(wanted, stack[-1][2])
            out[line_id, stack[-1][0], taken, (at.date() - stack[-1][1].date()).days] += 1
            wanted -= taken
            stack[-1][2] -= taken
            if not stack[-1][2]:
                stack.pop()
    return out


def found(df):
    return Counter((r["return_id"], r["purchase_id"], r["units"], r["days"]) for r in df.collect())


@pytest.mark.parametrize("band", [3, 50_000])
@pytest.mark.parametrize("returned", [0.1, 0.5, 0.7])
def test_one_customer_and_product_with_most_lines(spark, monkeypatch, band, returned):
    monkeypatch.setattr(returns, "BAND", band)
    random.seed(int(10 * returned))
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(600):
        customer = "17321" if i % 5 else str(random.randrange(20))
        units = random.randrange(1, 9) * (-1 if random.random() < returned else 1) * (10 if i % 50 == 0 else 1)
        rows.append((i, customer, "A", start + dt.timedelta(hours=random.randrange(2000)), units))
    assert found(returns.match_returns(spark.createDataFrame(rows, SCHEMA))) == by_stack(rows)


def test_long_runs_of_purchases_then_returns(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [(i, "1", "A", start + dt.timedelta(hours=i), 3 if i < 150 else -2) for i in range(400)]
    assert found(returns.match_returns(spark.createDataFrame(rows, SCHEMA))) == by_stack(rows)


def test_lines_that_take_no_part(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(1, None, "A", at, -1), (2, "1", None, at, -1), (3, "1", "A", None, 5), (4, "1", "A", at, 0), (5, "1", "A", at, None), (6, "1", "A", at, -2)]
    assert found(returns.match_returns(spark.createDataFrame(rows, SCHEMA))) == Counter({(6, None, 2, None): 1})
    assert returns.match_returns(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_log(spark, tiny):
    log = spark.read.parquet(f"{tiny}/invoice_history.parquet").select("id", "CustomerID", "StockCode", "InvoiceDate", "Quantity")
    assert found(log_reports.match_returns(spark, tiny)) == by_stack([tuple(r) for r in log.collect()])
