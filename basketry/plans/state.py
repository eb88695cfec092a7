"""Named queries over the running state: deltas of one batch, merges, loads and rebuilds.

Queries that write do so into a fresh store under the session's checkpoint
folder (`spark.checkpoint.dir`), seeded from the input tables, and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas as S
from basketry.operators import merge as M
from basketry.operators import rebuild
from basketry.operators import rollups as R
from basketry.operators import validation as V
from basketry.plans import ingest as I
from basketry.sources.csv_io import read_csv, write_csv
from basketry.sources.store import Store, default_root
from basketry.sources.tables import read_feed, read_history, read_table, table_path


def _recorded(spark: SparkSession, tables_dir: str) -> list[int]:
    return sorted(int(r.batch_id) for r in read_table(spark, tables_dir, "loaded_batches").select("batch_id").collect())


def default_batch(spark: SparkSession, tables_dir: str) -> int:
    """The lowest feed batch_id not in loaded_batches."""
    return I.first_unrecorded(read_feed(spark, tables_dir), _recorded(spark, tables_dir))


def _clean_of_batch(spark: SparkSession, tables_dir: str, batch_id: int) -> DataFrame:
    return V.clean_rows(read_feed(spark, tables_dir).filter(F.col("batch_id") == batch_id))


def seeded_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> Store:
    """A new store holding the input tables' clean log, states and batch record."""
    store = Store(spark, root or default_root(spark))
    store.seed(
        table_path(tables_dir, "invoice_history"),
        read_table(spark, tables_dir, "quantity_state"),
        read_table(spark, tables_dir, "stock_state"),
        read_table(spark, tables_dir, "loaded_batches"),
    )
    return store


def merge_quantity(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The running quantities after upserting one batch's delta, written as a new snapshot."""
    b = default_batch(spark, tables_dir) if batch_id is None else batch_id
    delta = R.quantity_delta(_clean_of_batch(spark, tables_dir, b), by_batch=False)
    merged = M.merge_quantity(read_table(spark, tables_dir, "quantity_state"), delta)
    store = Store(spark, default_root(spark))
    store.write_snapshot("retail_agg", merged, b)
    return store.read_quantity_state(b)


def merge_stock(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The catalog after upserting one batch's delta, written as a new snapshot."""
    b = default_batch(spark, tables_dir) if batch_id is None else batch_id
    delta = R.stock_delta(_clean_of_batch(spark, tables_dir, b), by_batch=False)
    merged = M.merge_stock(read_table(spark, tables_dir, "stock_state"), delta)
    store = Store(spark, default_root(spark))
    store.write_snapshot("stock_info", merged, b)
    return store.read_stock_state(b)


def classify_delta_keys(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """For one batch's delta keys: 'insert' or 'update' in each running table."""
    b = default_batch(spark, tables_dir) if batch_id is None else batch_id
    clean = _clean_of_batch(spark, tables_dir, b)
    q = M.classify_keys(read_table(spark, tables_dir, "quantity_state"), clean, S.QUANTITY_KEYS)
    s = M.classify_keys(read_table(spark, tables_dir, "stock_state"), clean, S.STOCK_KEYS)
    return q.select(F.lit("quantity").alias("target"), *S.QUANTITY_KEYS, "action").unionByName(
        s.select(
            F.lit("stock").alias("target"),
            F.lit(None).cast("string").alias("CustomerID"),
            "StockCode",
            F.lit(None).cast("string").alias("Country"),
            "action",
        )
    )


KEYED_INPUTS = {
    "quantity_state": S.QUANTITY_KEYS,
    "stock_state": S.STOCK_KEYS,
    "loaded_batches": ["batch_id"],
    "invoice_history": ["id"],
}


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the stored tables that are NULL or not unique."""
    parts = [M.key_violations(read_table(spark, tables_dir, t), keys, t) for t, keys in KEYED_INPUTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_row_ids(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Clean lines of one batch numbered above every id of the clean log."""
    b = default_batch(spark, tables_dir) if batch_id is None else batch_id
    start = read_history(spark, tables_dir).agg(F.max("id").alias("m")).first().m or 0
    ids = M.with_row_ids(_clean_of_batch(spark, tables_dir, b), int(start), M.CLEAN_ID_ORDER)
    return ids.select(*S.CLEAN_LOG.fieldNames())


def sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_report(read_table(spark, tables_dir, "quantity_state"), read_table(spark, tables_dir, "stock_state"))


def export_report_to(report: DataFrame, path: str) -> DataFrame:
    """Write the report as CSV (header, doubled quotes, padding kept) and read it back typed."""
    write_csv(report, path)
    back = read_csv(report.sparkSession, path, S.REPORT.fieldNames())
    return back.select(
        "CustomerID",
        "StockCode",
        "Description",
        "Country",
        F.col("UnitPrice").cast("decimal(10,3)").alias("UnitPrice"),
        F.col("QuantitySum").cast("bigint").alias("QuantitySum"),
    )


def export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written as CSV files for the dashboard, read back."""
    path = f"{default_root(spark)}/report_csv"
    return export_report_to(sales_report(spark, tables_dir), path)


def ingest_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Load one batch into a store seeded from the input tables; its counts (no row if recorded)."""
    feed = read_feed(spark, tables_dir)
    wanted = I.pending_batches(feed, _recorded(spark, tables_dir))[:1] if batch_id is None else [batch_id]
    store = seeded_store(spark, tables_dir)
    counts = [I.load_batch(store, feed.filter(F.col("batch_id") == b), b) for b in wanted]
    return I.counts_frame(spark, [c for c in counts if c])


def report_after_next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the lowest unrecorded batch into a store seeded from the input tables; the sales report."""
    store = seeded_store(spark, tables_dir)
    feed = read_feed(spark, tables_dir)
    b = I.first_unrecorded(feed, store.recorded_batches())
    I.load_batch(store, feed.filter(F.col("batch_id") == b), b)
    return I.current_report(store)


def ingest_all_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every unrecorded batch in order, then write and return the final report."""
    store = seeded_store(spark, tables_dir)
    I.ingest_batches(store, read_feed(spark, tables_dir))
    return export_report_to(I.current_report(store), f"{store.root}/report_csv")


RESUME_RESULT = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("accepted_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
    ]
)


def resume_load(store: Store, feed: DataFrame) -> DataFrame:
    """Read the record of completed batches first, then load the rest once, in order."""
    recorded = set(store.recorded_batches())
    loaded = {c[0]: c for c in I.ingest_batches(store, feed)}
    all_ids = sorted(int(r.batch_id) for r in feed.select("batch_id").distinct().collect())
    rows = []
    for b in all_ids:
        if b in recorded or b not in loaded:
            rows.append((b, "skipped", 0, 0))
        else:
            c = loaded[b]
            rows.append((b, "loaded", c[2], c[3]))
    return store.spark.createDataFrame(rows, RESUME_RESULT)


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the feed load from the record of completed batches."""
    return resume_load(seeded_store(spark, tables_dir), read_feed(spark, tables_dir))


TRUNCATE_RESULT = "table_name string, row_count bigint, column_count int"


def truncate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty the five stored tables (catalog and record included); report rows and columns after."""
    store = seeded_store(spark, tables_dir)
    store.truncate()
    reads = {
        "retail_atomic": store.read_clean_log(recorded_only=False),
        "retail_audit": store.read_audit_log(recorded_only=False),
        "retail_agg": store.read_quantity_state(),
        "stock_info": store.read_stock_state(),
        "loaded_batches": store.read_record(),
    }
    out = None
    for name, df in reads.items():
        part = df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        out = part if out is None else out.unionByName(part)
    return out


def rebuild_quantity_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running quantities recomputed from the clean log, written as a new snapshot."""
    rebuilt = rebuild.quantity(read_history(spark, tables_dir))
    store = Store(spark, default_root(spark))
    store.write_snapshot("retail_agg", rebuilt, "rebuilt")
    return store.read_quantity_state("rebuilt")


def rebuild_stock_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog replayed batch by batch from the clean log, written as a new snapshot."""
    rebuilt = rebuild.stock(read_history(spark, tables_dir))
    store = Store(spark, default_root(spark))
    store.write_snapshot("stock_info", rebuilt, "rebuilt")
    return store.read_stock_state("rebuilt")


def state_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the stored running quantity differs from the clean log's total."""
    log = read_history(spark, tables_dir).filter(F.col("Country").isNotNull())
    totals = R.quantity_delta(log, by_batch=False).withColumnRenamed("QuantitySum", "log_qty")
    state = read_table(spark, tables_dir, "quantity_state").withColumnRenamed("QuantitySum", "state_qty")
    j = state.join(totals, S.QUANTITY_KEYS, "full")
    diff = F.coalesce("log_qty", F.lit(0)) - F.coalesce("state_qty", F.lit(0))
    differs = F.col("state_qty").isNull() | F.col("log_qty").isNull() | (F.col("state_qty") != F.col("log_qty"))
    return j.filter(differs).select(*S.QUANTITY_KEYS, "state_qty", "log_qty", diff.cast("bigint").alias("diff"))


def append_clean_log(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The clean log (starting as the history) after appending one batch with new ids."""
    b = default_batch(spark, tables_dir) if batch_id is None else batch_id
    store = seeded_store(spark, tables_dir)
    if b not in store.recorded_batches():
        I.append_clean_batch(store, _clean_of_batch(spark, tables_dir, b), b)
    return store.read_clean_log(recorded_only=False)


def append_audit_log(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """An empty audit log after appending one batch's rejected lines."""
    b = default_batch(spark, tables_dir) if batch_id is None else batch_id
    store = Store(spark, default_root(spark))
    store.create_tables(replace=True)
    tagged = V.tag_reasons(read_feed(spark, tables_dir).filter(F.col("batch_id") == b))
    I.append_audit_batch(store, tagged, b)
    return store.read_audit_log(recorded_only=False)
