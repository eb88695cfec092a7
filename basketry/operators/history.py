"""Sales reports over the clean log: revenue series, customers, invoices, products.

Revenue is always the exact decimal sum of Quantity * UnitPrice. Invoices
(baskets) are identified by (InvoiceNo, CustomerID, InvoiceDate) because
invoice numbers recur over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.arithmetic import line_value
from basketry.functions.parsing import seconds_between
from basketry.operators.ranking import count_smaller, successor_pairs

INVOICE_KEYS = ["InvoiceNo", "CustomerID", "InvoiceDate"]
REVENUE = "decimal(38,4)"


def _revenue():
    return F.sum(line_value()).cast(REVENUE)


def _month(c="InvoiceDate"):
    return F.trunc(F.to_date(c), "month")


def revenue_by_country_month(log: DataFrame) -> DataFrame:
    return log.groupBy("Country", _month().alias("month")).agg(
        _revenue().alias("revenue"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.count("*").alias("lines"),
        F.count_distinct(*INVOICE_KEYS).alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def top_products_by_country(log: DataFrame, k: int = 10) -> DataFrame:
    """The k products with most units per country (ties by code). Aggregated before ranking,
    so each country's window holds one row per product, not its lines."""
    units = (
        log.filter(F.col("Country").isNotNull())
        .groupBy("Country", "StockCode")
        .agg(F.sum("Quantity").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("Country").orderBy(F.col("units").desc(), F.col("StockCode").asc())
    return (
        units.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("Country", "rank", "StockCode", "units")
    )


def top_customers_by_revenue(log: DataFrame, k: int = 20) -> DataFrame:
    per = log.groupBy("CustomerID").agg(
        _revenue().alias("revenue"), F.count_distinct("InvoiceNo", "InvoiceDate").alias("baskets")
    )
    order = [F.col("revenue").desc(), F.col("CustomerID").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "CustomerID", "revenue", "baskets"
    )


def first_purchase(log: DataFrame) -> DataFrame:
    return log.groupBy("CustomerID").agg(F.min("InvoiceDate").alias("first_date"))


def monthly_active_customers(log: DataFrame) -> DataFrame:
    active = log.select(_month().alias("month"), "CustomerID").distinct()
    first = first_purchase(log).select("CustomerID", _month("first_date").alias("first_month"))
    return (
        active.join(first, "CustomerID")
        .groupBy("month")
        .agg(F.count("*").alias("active"), F.count_if(F.col("month") == F.col("first_month")).alias("new"))
        .select("month", "active", "new", (F.col("active") - F.col("new")).alias("returning"))
    )


def invoice_totals(log: DataFrame) -> DataFrame:
    return log.groupBy(*INVOICE_KEYS).agg(
        F.max("Country").alias("Country"),
        F.count("*").alias("lines"),
        F.count_distinct("StockCode").alias("products"),
        F.sum("Quantity").cast("bigint").alias("units"),
        _revenue().alias("value"),
    ).select("InvoiceNo", "CustomerID", "InvoiceDate", "Country", "lines", "products", "units", "value")


def basket_size_distribution(log: DataFrame) -> DataFrame:
    sizes = log.groupBy(*INVOICE_KEYS).agg(F.count_distinct("StockCode").alias("size"))
    hist = sizes.groupBy(F.col("size").cast("bigint").alias("size")).agg(F.count("*").alias("invoices"))
    # One row per basket size: the total is a window over that small table.
    return hist.select(
        "size", "invoices", (F.col("invoices") / F.sum("invoices").over(Window.partitionBy())).alias("share")
    )


def customer_rfm(log: DataFrame) -> DataFrame:
    """Recency (days to the day after the log's last date), frequency (baskets) and monetary value."""
    per = log.groupBy("CustomerID").agg(
        F.max(F.to_date("InvoiceDate")).alias("_last"),
        F.count_distinct("InvoiceNo", "InvoiceDate").alias("frequency"),
        _revenue().alias("monetary"),
    )
    # The reference day is one scalar.
    ref = log.agg(F.date_add(F.max(F.to_date("InvoiceDate")), 1).alias("r")).first().r
    return per.select(
        "CustomerID",
        F.datediff(F.lit(ref), "_last").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_scores(log: DataFrame) -> DataFrame:
    """Scores 1-5: 1 + floor(5 * customers with a worse value / all customers).

    The "customers with a smaller value" counts come from a distributed sort
    (`count_smaller`), not from a window over all customers in one task.
    """
    rfm = customer_rfm(log).persist()
    scored = count_smaller(rfm, "frequency", "_f_less")
    scored = count_smaller(scored, "monetary", "_m_less")
    scored = count_smaller(scored, "recency_days", "_r_more", descending=True)
    total = rfm.count()

    def score(c):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.lit(total))).cast("int")

    out = scored.select(
        "CustomerID",
        "recency_days",
        "frequency",
        "monetary",
        score("_r_more").alias("r_score"),
        score("_f_less").alias("f_score"),
        score("_m_less").alias("m_score"),
    )
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def cohort_retention(log: DataFrame) -> DataFrame:
    active = log.select("CustomerID", _month().alias("month")).distinct()
    cohort = first_purchase(log).select("CustomerID", _month("first_date").alias("cohort"))
    sizes = cohort.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    offsets = (
        active.join(cohort, "CustomerID")
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("offset_months"))
        .agg(F.count("*").alias("active"))
    )
    return offsets.join(F.broadcast(sizes), "cohort").select(
        "cohort",
        "offset_months",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def returns_by_product(log: DataFrame) -> DataFrame:
    q = F.col("Quantity")
    per = log.groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("returned"),
        F.count_if(q < 0).alias("return_lines"),
    )
    return per.withColumn(
        "return_rate", F.when(F.col("sold") != 0, F.col("returned") / F.col("sold")).cast("double")
    )


def price_history(log: DataFrame) -> DataFrame:
    pairs = log.groupBy("StockCode", "UnitPrice").agg(
        F.min("InvoiceDate").alias("first_seen"), F.max("InvoiceDate").alias("last_seen"), F.count("*").alias("lines")
    )
    w = Window.partitionBy("StockCode").orderBy("first_seen", "UnitPrice")
    return pairs.withColumn("price_rank", F.row_number().over(w).cast("int"))


def daily_revenue(log: DataFrame, by: list[str]) -> DataFrame:
    return log.groupBy(*by, F.to_date("InvoiceDate").alias("day")).agg(_revenue().alias("revenue_day"))


def rolling_28day_revenue(log: DataFrame) -> DataFrame:
    """Per country and sales day: that day's revenue and the trailing 28-day total.

    A range frame over the day number, per country; the window holds one row
    per (country, day), never the lines.
    """
    daily = daily_revenue(log.filter(F.col("Country").isNotNull()), ["Country"])
    w = Window.partitionBy("Country").orderBy(F.unix_date("day")).rangeBetween(-27, 0)
    return daily.select("Country", "day", "revenue_day", F.sum("revenue_day").over(w).cast(REVENUE).alias("revenue_28d"))


def repeat_purchase_gaps(log: DataFrame) -> DataFrame:
    """Median and mean days between consecutive distinct purchase times per repeat customer.

    Consecutive pairs come from a distributed sort (`successor_pairs`), so a
    customer with a large share of all purchases is spread over many tasks.
    """
    times = log.select("CustomerID", "InvoiceDate").distinct()
    pairs = successor_pairs(times, ["CustomerID"], "InvoiceDate")
    gaps = pairs.select(
        "CustomerID",
        (seconds_between("InvoiceDate", "_next") / 60 / 1440.0).alias("gap"),
    )
    return gaps.groupBy("CustomerID").agg(
        (F.count("*") + 1).alias("purchases"),
        F.percentile("gap", 0.5).alias("median_gap_days"),
        F.avg("gap").alias("mean_gap_days"),
    )


def daily_sales_calendar(log: DataFrame) -> DataFrame:
    """Every date from the first to the last sale, with zeros on days without sales."""
    daily = log.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        _revenue().alias("revenue"), F.count("*").alias("lines"), F.count_distinct(*INVOICE_KEYS).alias("invoices")
    )
    span = log.agg(F.min(F.to_date("InvoiceDate")).alias("a"), F.max(F.to_date("InvoiceDate")).alias("b"))
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    return days.join(daily, "day", "left").select(
        "day",
        ((F.dayofweek("day") + 5) % 7 + 1).cast("int").alias("weekday"),
        F.coalesce("revenue", F.lit(0).cast(REVENUE)).cast(REVENUE).alias("revenue"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
    )


def price_outliers(log: DataFrame, factor: int = 3) -> DataFrame:
    """Lines priced above factor x or below 1/factor of the product's lower median price."""
    med = log.groupBy("StockCode").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY UnitPrice)").cast("decimal(10,4)").alias("median_price")
    ).filter(F.col("median_price") > 0)
    p, m = F.col("UnitPrice"), F.col("median_price")
    return (
        log.select("id", "StockCode", "UnitPrice")
        .join(med, "StockCode")
        .filter((p > m * factor) | (p < m / factor))
        .select("id", "StockCode", "UnitPrice", "median_price")
    )


def customer_lifetime_summary(log: DataFrame) -> DataFrame:
    return log.groupBy("CustomerID").agg(
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"),
        F.count_distinct("InvoiceNo", "InvoiceDate").alias("purchases"),
        F.sum("Quantity").cast("bigint").alias("units"),
        _revenue().alias("revenue"),
        F.count_distinct("StockCode").alias("products"),
        F.count_distinct(_month()).alias("active_months"),
    )


def description_variants(log: DataFrame) -> DataFrame:
    from basketry.functions.text import normalize_description

    descs = log.select("StockCode", "Description").distinct()
    longest = F.max_by("Description", F.struct(F.length("Description"), F.col("Description")))
    return (
        descs.groupBy("StockCode")
        .agg(
            F.count("Description").alias("variants"),
            F.count_distinct(normalize_description("Description")).alias("normalized_variants"),
            longest.alias("longest"),
        )
        .filter(F.col("variants") >= 2)
    )


def customer_country_conflicts(log: DataFrame) -> DataFrame:
    per = log.filter(F.col("Country").isNotNull()).groupBy("CustomerID", "Country").agg(F.count("*").alias("_n"))
    main = F.min_by("Country", F.struct((-F.col("_n")).alias("a"), F.col("Country").alias("b")))
    return (
        per.groupBy("CustomerID")
        .agg(
            F.count("*").alias("_k"),
            F.sort_array(F.collect_list("Country")).alias("countries"),
            main.alias("main_country"),
            F.max("_n").alias("_top"),
            F.sum("_n").alias("_all"),
        )
        .filter(F.col("_k") >= 2)
        .select("CustomerID", "countries", "main_country", (F.col("_top") / F.col("_all")).alias("main_share"))
    )


def revenue_restatements(lines: DataFrame) -> DataFrame:
    """Per month and load with lines dated in it: the revenue it brought, and the month's revenue known since."""
    month = F.trunc("InvoiceDate", "month").alias("month")
    revenue = F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("decimal(38,4)")
    # One row per month and load is left before the windows.
    changes = lines.filter("InvoiceDate is not null").groupBy(month, "batch_id").agg(revenue.alias("revenue_change"))
    loads = Window.partitionBy("month").orderBy("batch_id")
    known = F.sum("revenue_change").over(loads.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,4)")
    return changes.select("month", "batch_id", F.row_number().over(loads).alias("version"), "revenue_change", known.alias("revenue_known"))
