"""Column names, Spark schemas, keys and storage widths of every table."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of an invoice line, in the order the till export writes them.
LINE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Rule names, in the order reasons are listed.
RULES = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

# Storage limits of the stored line tables.
DESCRIPTION_WIDTH = 150
COUNTRY_WIDTH = 30
PRICE_TYPE = "decimal(10,4)"
CATALOG_PRICE_TYPE = "decimal(10,3)"
DATE_PATTERN = "dd-MM-yyyy HH:mm"

QUANTITY_KEYS = ["CustomerID", "StockCode", "Country"]
STOCK_KEYS = ["StockCode"]

RAW_LINE = T.StructType([T.StructField(c, T.StringType()) for c in LINE_COLUMNS])

FEED = T.StructType(
    RAW_LINE.fields
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TYPED_LINE = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DecimalType(10, 4)),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

CLEAN_ROWS = T.StructType(TYPED_LINE.fields + [T.StructField("batch_id", T.LongType())])

# retail_atomic: the clean log.
CLEAN_LOG = T.StructType([T.StructField("id", T.LongType())] + CLEAN_ROWS.fields)

# retail_audit: the audit log, raw text plus the failed rules.
AUDIT_LOG = T.StructType(
    [T.StructField("id", T.LongType())]
    + RAW_LINE.fields
    + [
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.LongType()),
    ]
)

# retail_agg: running units per customer, product and country.
QUANTITY_STATE = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("QuantitySum", T.LongType()),
    ]
)

# stock_info: the running product catalog.
STOCK_STATE = T.StructType(
    [
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("UnitPrice", T.DecimalType(10, 3)),
        T.StructField("Instances", T.LongType()),
    ]
)

# The record of completed loads.
LOADED_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("UnitPrice", T.DecimalType(10, 3)),
        T.StructField("QuantitySum", T.LongType()),
    ]
)

# Stored tables by their store names, with their keys.
STORED_TABLES = {
    "retail_atomic": (CLEAN_LOG, ["id"]),
    "retail_audit": (AUDIT_LOG, ["id"]),
    "retail_agg": (QUANTITY_STATE, QUANTITY_KEYS),
    "stock_info": (STOCK_STATE, STOCK_KEYS),
    "loaded_batches": (LOADED_BATCHES, ["batch_id"]),
}
