"""Named queries over the landing folder's CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas as S
from basketry.plans import ingest as I
from basketry.plans import state
from basketry.sources.store import Store
from basketry.sources.landing import infer_text_types, parse_landing_lines
from basketry.sources.tables import read_table


def read_landing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing line parsed with the fixed eight-column text schema, bad lines quarantined."""
    return parse_landing_lines(read_table(spark, tables_dir, "landing_lines"))


def infer_landing_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest type each landing column's values would fit, over well-formed lines."""
    ok = read_landing_csv(spark, tables_dir).filter(F.col("status") == "ok")
    return infer_text_types(ok)


LANDED_FILES = "file_name string, batch_id long"


def load_files(store: Store, lines: DataFrame) -> None:
    """Load landing files that the store hasn't loaded yet, each as one batch, by ascending name.

    The store notes each file's batch number before it loads anything, so a
    rerun after a stop gives the files the same numbers. Lines that can't be
    parsed are kept under `quarantine/` with their file and line number; blank
    lines and repeated headers are left out.
    """
    spark, folder = store.spark, store.path("landing_files")
    numbered = spark.read.schema(LANDED_FILES).parquet(folder) if store.fs.exists(f"{folder}/_SUCCESS") else spark.createDataFrame([], LANDED_FILES)
    new = sorted(r.file_name for r in lines.select("file_name").distinct().join(numbered, "file_name", "left_anti").collect())
    if new:
        last = max([0, *store.recorded_batches(), *(r.batch_id for r in numbered.collect())])
        rows = spark.createDataFrame([(name, last + i) for i, name in enumerate(new, 1)], LANDED_FILES)
        rows.coalesce(1).write.mode("append").parquet(folder)
    files = spark.read.schema(LANDED_FILES).parquet(folder) if new else numbered
    waiting = files.join(store.read_record(), "batch_id", "left_anti").select("file_name", "batch_id")
    batches = sorted(r.batch_id for r in waiting.collect())
    if not batches:
        return
    parsed = parse_landing_lines(lines.join(waiting, "file_name", "left_semi")).join(waiting, "file_name")
    bad = parsed.filter("status = 'malformed'").select("file_name", "line_no", "batch_id")
    text = bad.join(lines, ["file_name", "line_no"])
    text.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(store.path("quarantine"))
    I.load_together(store, parsed.filter("status = 'ok'").select(*S.LINE_COLUMNS, "batch_id"), batches)


def load_landing_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales report, written as CSV, after loading every landing file on top of the running states."""
    store = state.seeded_store(spark, tables_dir)
    load_files(store, read_table(spark, tables_dir, "landing_lines"))
    return state.export_report_to(I.current_report(store), f"{store.root}/report_csv")
