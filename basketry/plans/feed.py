"""Named queries over the raw invoice feed: validation, the split, and source-quality reports.

Each function takes `(spark, tables_dir)` and reads `invoice_feed` from that
folder with its explicit all-text schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas as S
from basketry.operators import profiling as P
from basketry.operators import repairs
from basketry.operators import rollups as R
from basketry.operators import validation as V
from basketry.operators.approx import (
    approx_distinct_by,
    heavy_hitters,
    stratified_sample,
)
from basketry.sources.tables import read_feed


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir)


def feed_clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, canonical, de-duplicated accepted lines of every feed batch, recorded or not."""
    return V.clean_rows(_feed(spark, tables_dir))


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw feed line with the rules it fails."""
    return V.validate_rows(_feed(spark, tables_dir))


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_clean_rows(spark, tables_dir)


def audit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines with raw text and reasons, as they enter the audit log."""
    return V.audit_rows(_feed(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.reject_reason_counts(V.tag_reasons(_feed(spark, tables_dir)))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.null_profile(_feed(spark, tables_dir))


def parse_id_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parse_id_values(_feed(spark, tables_dir))


def parse_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parse_invoice_dates(_feed(spark, tables_dir))


def dedupe_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dedupe_counts(V.tag_reasons(_feed(spark, tables_dir), keep_values=True))


def stored_width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.stored_width_violations(_feed(spark, tables_dir))


def legacy_rule_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.legacy_rule_comparison(_feed(spark, tables_dir))


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.duplicate_lines_report(_feed(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_rows_report(feed_clean_rows(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.country_name_variants(_feed(spark, tables_dir))


def cancellation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.cancellation_summary(_feed(spark, tables_dir))


def batch_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.batch_arrival_lag(_feed(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n feed lines by batch, then every column ascending, NULLs first."""
    order = [F.col("batch_id").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in S.LINE_COLUMNS]
    return P.preview(_feed(spark, tables_dir), order, n)


def stock_price_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stock_price_pairs(feed_clean_rows(spark, tables_dir))


def _typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines with their repeats, which maxima and distinct prices ignore."""
    return V.clean_rows(read_feed(spark, tables_dir), dedupe_lines=False)


def stock_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stock_description(_typed_lines(spark, tables_dir))


def stock_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stock_price_stats(_typed_lines(spark, tables_dir))


def stock_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.stock_delta(_typed_lines(spark, tables_dir))


def quantity_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    # One shuffle serves both the removal of repeats and the sums.
    dealt = _typed_lines(spark, tables_dir).repartition("batch_id", "CustomerID", "StockCode")
    return R.quantity_delta(V.dedupe(dealt))


def approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct customers per country of the clean feed."""
    return approx_distinct_by(feed_clean_rows(spark, tables_dir), ["Country"], "CustomerID", "customers")


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least 1% of clean feed lines, from mergeable frequent-item summaries."""
    return heavy_hitters(feed_clean_rows(spark, tables_dir), "StockCode", 0.01, 0.001, "lines")


def sample_rejects_for_review(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A seeded 1% sample of rejected lines per failed rule."""
    rej = V.rejected(V.tag_reasons(_feed(spark, tables_dir)))
    strata = rej.select(F.explode("reasons").alias("reason"), *S.LINE_COLUMNS, "batch_id")
    return stratified_sample(strata, "reason", fraction, seed).select("reason", *S.LINE_COLUMNS, "batch_id")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the feed split and of every stored input table, for the load report."""
    from basketry.sources.tables import read_table

    tagged = V.tag_reasons(_feed(spark, tables_dir))
    split = tagged.agg(
        F.count("*").alias("feed_raw"),
        F.count_if(F.size("reasons") == 0).alias("feed_accepted"),
        F.count_if(F.size("reasons") > 0).alias("feed_rejected"),
    )
    parts = [split.select(F.expr("stack(3, 'feed_raw', feed_raw, 'feed_accepted', feed_accepted, 'feed_rejected', feed_rejected)").alias("name", "row_count"))]
    parts.append(feed_clean_rows(spark, tables_dir).agg(F.count("*").alias("row_count")).select(F.lit("feed_clean").alias("name"), "row_count"))
    for t in ["invoice_history", "quantity_state", "stock_state", "loaded_batches"]:
        parts.append(read_table(spark, tables_dir, t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("name", F.col("row_count").cast("bigint").alias("row_count"))


def recover_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines that pass once their date and price are written in the usual layout."""
    return repairs.recovered_lines(V.tag_reasons(_feed(spark, tables_dir), keep_values=True))
