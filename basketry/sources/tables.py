"""Read the input tables of a table folder with explicit schemas.

A table folder holds one Parquet dataset per table, named `<table>.parquet`.
Schemas are never inferred: the feed is read as eight text columns so that a
line's verdict depends on that line alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry import schemas as S

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "invoice_feed": S.FEED,
    "invoice_history": S.CLEAN_LOG,
    "landing_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "loaded_batches": T.StructType(
        S.LOADED_BATCHES.fields + [T.StructField("source_file", T.StringType())]
    ),
    "stock_state": S.STOCK_STATE,
    "quantity_state": S.QUANTITY_STATE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of `folder`, with its declared schema."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw invoice feed: eight text columns, batch_id and received_at.

    A feed stored in a few large row groups is scanned by as few tasks. Set
    `spark.basketry.feedPartitions` to deal its lines out after the scan; by
    default nothing is moved.
    """
    feed = read_table(spark, folder, "invoice_feed")
    parts = spark.conf.get("spark.basketry.feedPartitions", None)
    return feed.repartition(int(parts)) if parts else feed


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The clean log of earlier loads."""
    return read_table(spark, folder, "invoice_history")
