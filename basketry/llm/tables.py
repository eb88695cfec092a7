"""Reading documents, stored intermediate tables and distributed numbering."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.sources.store import checkpoint_root
from basketry.sources.tables import table_path

#: Stands in for a missing document id where rows are ordered or joined.
NO_ID = -(2**63)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others in one struct, where their names cannot clash with working columns."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None)).alias("_others"))


def restored(names: list[str], *used: str) -> list[Column]:
    """The columns that `set_aside` has put away, in their first order."""
    return [F.col(f"`{c}`") if c in used else F.col(f"_others.`{c}`").alias(c) for c in names]


def running_totals(
    df: DataFrame, keys: list[str], order: list[str], into: str, weight: Column | None = None, salts: int = 64, rank: Column | None = None
) -> DataFrame:
    """Add to each row the total weight of the rows before it among those with the same keys.

    Rows are split over `salts` parts by a hash of the order columns; the
    parts' totals (keys x salts rows) give each part its start. One key may
    hold most rows without landing in one task. Without a weight this is a
    gapless numbering from 0. Rows of a lower `rank` (an int of few values)
    come first.
    """
    weight = F.lit(1).cast("long") if weight is None else weight.cast("long")
    salt = F.pmod(F.xxhash64(*order), F.lit(salts))
    salted = df.withColumn("_salt", salt if rank is None else rank * salts + salt).withColumn("_weight", weight)
    parts = salted.groupBy(*keys, "_salt").agg(F.sum("_weight").alias("_part"))
    before = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*keys, "_salt", F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, "_salt").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        salted.withColumn("_within", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
        .join(starts, [*keys, "_salt"])
        .withColumn(into, F.col("_start") + F.col("_within"))
        .drop("_salt", "_weight", "_within", "_start")
    )
