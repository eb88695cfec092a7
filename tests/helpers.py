import decimal
from collections import Counter

import duckdb

INPUT_TABLES = ["invoice_feed", "invoice_history", "landing_lines", "loaded_batches", "stock_state", "quantity_state"]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, cols_rows):
    cols, rows = cols_rows
    assert list(df.columns) == cols
    got = bag([tuple(r) for r in df.collect()])
    want = bag(rows)
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
