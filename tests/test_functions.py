import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketry.functions import (
    canonical_id,
    fixed_width_int,
    keep_longer,
    lenient_int,
    normalize_description,
    parse_invoice_date,
    parse_price,
)


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_lenient_int_shapes(spark):
    cases = {
        "12345": 12345, "+12345": 12345, "012345": 12345, "  12345 ": 12345,
        "12345.0": 12345, "12345.": 12345, "12345.9": 12345, "-1234": -1234, "01234": 1234,
        "1e4": None, ".5": None, "12345A": None, "1,234": None, "2147483648": None, "": None, None: None,
    }
    df = one_col(spark, list(cases)).select("s", lenient_int("s").alias("v"))
    got = {r.s: r.v for r in df.collect()}
    assert got == cases


def test_width_rule_uses_the_int_text(spark):
    df = one_col(spark, ["012345", "12345.9", "-1234", "01234", "12345A", None])
    got = {r.s: r.ok for r in df.select("s", fixed_width_int("s", 5).alias("ok")).collect()}
    assert got == {"012345": True, "12345.9": True, "-1234": True, "01234": False, "12345A": False, None: False}
    canon = {r.s: r.c for r in one_col(spark, [" 17321", "17321.0", "017321"]).select("s", canonical_id("s").alias("c")).collect()}
    assert set(canon.values()) == {"17321"}


def test_invoice_dates_are_strict_and_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = one_col(
            spark,
            ["01-12-2010 08:26", "30-03-2025 01:30", "29-02-2024 10:00", "31-02-2011 10:00", "01-13-2010 08:26",
             "01-12-2010 24:00", "01-12-2010 08:26:00", "12/1/2010 8:26", "1-12-2010 8:26", "01-12-10 08:26",
             "01-12-2010 08:60"],
        )
        got = {r.s: r.t for r in df.select("s", parse_invoice_date("s").alias("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["01-12-2010 08:26"] == dt.datetime(2010, 12, 1, 8, 26)
    # Inside the London daylight-saving gap: no shift applies.
    assert got["30-03-2025 01:30"] == dt.datetime(2025, 3, 30, 1, 30)
    assert got["29-02-2024 10:00"] == dt.datetime(2024, 2, 29, 10, 0)
    assert all(v is None for k, v in got.items() if k not in ("01-12-2010 08:26", "30-03-2025 01:30", "29-02-2024 10:00"))


def test_prices_round_half_away_and_refuse_non_numbers(spark):
    cases = {
        "2.10": Decimal("2.1000"), " 1.00005 ": Decimal("1.0001"), "-1.00005": Decimal("-1.0001"),
        "1e3": Decimal("1000.0000"), "-11062.06": Decimal("-11062.0600"), "0": Decimal("0.0000"),
        "999999.99995": None, "12345678.5": None, "NaN": None, "1,25": None, "£2.10": None, "n/a": None,
        "Infinity": None, "": None,
    }
    df = one_col(spark, list(cases)).select("s", parse_price("s").alias("p"))
    assert {r.s: r.p for r in df.collect()} == cases


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("TEAPOT", "GREEN TEAPOT"), ("7\" FRAME, OAK", "7\" FRAME, ASH"), (None, "X"), ("abc", None)], "o string, n string"
    )
    got = [r.k for r in df.select(keep_longer("o", "n").alias("k")).collect()]
    assert got == ["GREEN TEAPOT", "7\" FRAME, OAK", "X", "abc"]
    norm = one_col(spark, ["  blue\tenamel   teapot ", "Blue Enamel Teapot"]).select(normalize_description("s").alias("n"))
    assert {r.n for r in norm.collect()} == {"BLUE ENAMEL TEAPOT"}
