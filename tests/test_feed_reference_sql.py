"""Feed queries against their reference SQL run in DuckDB, on the small tables and the odd copy."""

import pytest

from basketry.plans import feed, feed_sql, log_reports

from helpers import assert_same, duck_rows

CASES = [
    (log_reports.revenue_restatements, feed_sql.REVENUE_RESTATEMENTS_SQL),
    (feed.validate_rows, feed_sql.VALIDATED_FEED_SQL),
    (feed.clean_rows, feed_sql.CLEAN_FEED_SQL),
    (feed.audit_rows, feed_sql.REJECTED_FEED_SQL),
    (feed.reject_reason_counts, feed_sql.REASON_COUNTS_SQL),
    (feed.null_profile, feed_sql.NULL_COUNTS_SQL),
    (feed.parse_id_values, feed_sql.ID_PARSES_SQL),
    (feed.parse_invoice_dates, feed_sql.DATE_PARSES_SQL),
    (feed.dedupe_counts, feed_sql.DEDUPE_COUNTS_SQL),
    (feed.stored_width_violations, feed_sql.STORED_WIDTH_SQL),
    (feed.legacy_rule_comparison, feed_sql.LEGACY_COMPARISON_SQL),
    (feed.duplicate_lines_report, feed_sql.DUPLICATE_LINES_SQL),
    (feed.late_rows_report, feed_sql.LATE_ROWS_SQL),
    (feed.country_name_variants, feed_sql.COUNTRY_VARIANTS_SQL),
    (feed.cancellation_summary, feed_sql.CANCELLATIONS_SQL),
    (feed.batch_arrival_lag, feed_sql.ARRIVAL_LAG_SQL),
    (feed.stock_price_pairs, feed_sql.STOCK_PRICE_PAIRS_SQL),
    (feed.stock_description, feed_sql.STOCK_DESCRIPTION_SQL),
    (feed.stock_price_stats, feed_sql.STOCK_PRICE_STATS_SQL),
    (feed.stock_delta, feed_sql.STOCK_DELTA_SQL),
    (feed.quantity_delta, feed_sql.QUANTITY_DELTA_SQL),
    (feed.row_counts, feed_sql.ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck_rows(tables, sql))


def test_split_is_exact(spark, odd):
    v = feed.validate_rows(spark, odd)
    total = v.count()
    assert feed.audit_rows(spark, odd).count() + v.filter("size(reasons) = 0").count() == total
