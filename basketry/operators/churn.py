"""Which customers are about to stop buying, learned from the log's own past."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 90
#: All but since_last are per visit or per month, so they mean the same however long the log already is.
TRAITS = ["since_last", "visits", "units", "revenue", "products", "overdue"]


def customer_traits(purchases: DataFrame, until: Column) -> DataFrame:
    """One row per customer with a purchase up to the given time, described by these purchases only."""
    days = lambda c: F.datediff(until, c).cast("double")
    log = lambda c: F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))
    known = purchases.filter(F.col("InvoiceDate") <= until).groupBy("CustomerID").agg(
        days(F.max("InvoiceDate")).alias("last"),
        days(F.min("InvoiceDate")).alias("first"),
        F.count_distinct(F.to_date("InvoiceDate")).alias("n"),
        F.sum(F.col("Quantity").cast("long")).alias("units"),
        F.coalesce(F.sum(F.col("Quantity") * F.col("UnitPrice")), F.lit(0)).alias("revenue"),
        F.approx_count_distinct("StockCode").alias("products"),
    )
    # Days without a purchase, in the customer's usual gaps between two.
    gap = (F.col("first") - F.col("last") + 30) / F.col("n")
    return known.select(
        "CustomerID",
        log(F.col("last")).alias("since_last"),
        log(30 * F.col("n") / (F.col("first") + 30)).alias("visits"),
        *[log(F.col(c) / F.col("n")).alias(c) for c in ("units", "revenue", "products")],
        F.least(F.col("last") / gap, F.lit(10.0)).alias("overdue"),
    )


def with_outcome(purchases: DataFrame, until: Column) -> DataFrame:
    """The traits at a time, and whether the customer bought nothing in the DAYS after it."""
    end = until + F.make_dt_interval(F.lit(DAYS))
    later = purchases.filter((F.col("InvoiceDate") > until) & (F.col("InvoiceDate") <= end)).select("CustomerID").distinct()
    found = customer_traits(purchases, until).join(later.withColumn("_back", F.lit(True)), "CustomerID", "left")
    return found.withColumn("stopped", F.col("_back").isNull()).drop("_back")


def churn_scores(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores at the cut-off, DAYS before the log's end, beside what happened; and scores at the log's end.

    The model is learned one window earlier: traits as they were DAYS before
    the cut-off, outcomes up to the cut-off. Lines after the cut-off thus never
    touch the first scores. Where the earlier window holds no customer, or all
    of them did the same, every score is that window's share (one half without
    any).
    """
    purchases = log.filter("Quantity > 0 and CustomerID is not null").select("CustomerID", "StockCode", "InvoiceDate", "Quantity", "UnitPrice")
    end = log.agg(F.max("InvoiceDate")).first()[0]
    last = F.lit(end).cast("timestamp_ntz")
    before = lambda windows: last - F.make_dt_interval(F.lit(windows * DAYS))
    past = with_outcome(purchases, before(2)).withColumn("label", F.col("stopped").cast("double")).persist()
    try:
        rows, share = past.agg(F.count(F.lit(1)), F.avg("label")).first()
        if not rows or share in (0.0, 1.0):
            score = lambda df: df.withColumn("churn_probability", F.lit(0.5 if share is None else share))
        else:
            model = LogisticRegression(featuresCol="traits", regParam=0.01).fit(VectorAssembler(inputCols=TRAITS, outputCol="traits").transform(past))
            weighted = sum((F.col(t) * float(w) for t, w in zip(TRAITS, model.coefficients)), F.lit(float(model.intercept)))
            score = lambda df: df.withColumn("churn_probability", 1 / (1 + F.exp(-weighted)))
    finally:
        past.unpersist()
    checked = score(with_outcome(purchases, before(1))).select("CustomerID", "churn_probability", "stopped")
    return checked, score(customer_traits(purchases, last)).select("CustomerID", "churn_probability")
