"""Named queries over the clean log (`invoice_history`): the dashboard's sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import approx as A
from basketry.operators import churn
from basketry.operators import history as H
from basketry.operators import returns
from basketry.operators import validation as V
from basketry.sources.store import default_root
from basketry.sources.tables import read_feed, read_history


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_history(spark, tables_dir)


def revenue_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.revenue_by_country_month(_log(spark, tables_dir))


def top_products_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.top_products_by_country(_log(spark, tables_dir))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.top_customers_by_revenue(_log(spark, tables_dir))


def monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.monthly_active_customers(_log(spark, tables_dir))


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.invoice_totals(_log(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.basket_size_distribution(_log(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.rfm_scores(_log(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.cohort_retention(_log(spark, tables_dir))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.returns_by_product(_log(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.price_history(_log(spark, tables_dir))


def rolling_28day_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.rolling_28day_revenue(_log(spark, tables_dir))


def repeat_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.repeat_purchase_gaps(_log(spark, tables_dir))


def daily_sales_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.daily_sales_calendar(_log(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.price_outliers(_log(spark, tables_dir))


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.customer_lifetime_summary(_log(spark, tables_dir))


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.description_variants(_log(spark, tables_dir))


def customer_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.customer_country_conflicts(_log(spark, tables_dir))


def approx_quantity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    qs = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
    return A.approx_quantiles(_log(spark, tables_dir), "StockCode", "Quantity", qs)


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchases that each return reverses, the latest first."""
    return returns.match_returns(_log(spark, tables_dir))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as it was known after every load, of the log and all feed batches."""
    columns = ["InvoiceDate", "Quantity", "UnitPrice", "batch_id"]
    return H.revenue_restatements(_log(spark, tables_dir).select(*columns).unionByName(V.clean_rows(read_feed(spark, tables_dir)).select(*columns)))


def churn_scores(spark: SparkSession, tables_dir: str, next_scores: str | None = None) -> DataFrame:
    """How likely each customer was to stop buying 90 days before the log's end, and whether they did.

    The scores for the 90 days after the log's end are written to the folder
    `next_scores`, by default one under the checkpoint folder.
    """
    log = _log(spark, tables_dir)
    checked, ahead = churn.churn_scores(log)
    ahead.write.mode("overwrite").parquet(next_scores or f"{default_root(spark)}/churn_scores")
    return checked
