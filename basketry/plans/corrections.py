"""Taking things back out of a store: a wrongly loaded batch, or the lines of given customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas as S
from basketry.functions.parsing import canonical_id
from basketry.operators import merge as M
from basketry.operators import rebuild
from basketry.operators import validation as V
from basketry.plans import ingest as I
from basketry.plans import state
from basketry.sources.store import Store, default_root
from basketry.sources.tables import read_feed, read_history, read_table, table_path


def withdraw(store: Store, batch_id: int) -> None:
    """Leave the store as if a batch had never been loaded, so that a corrected file can be.

    Quantities and products that the batch touched are recomputed from the
    lines of all other batches; the rest stays as it is. The corrected states
    are new snapshots, which count from the moment that the batch leaves the
    record. A stop before that changes nothing that readers see. The batch's
    lines are removed last; a rerun does so too. A batch that isn't recorded
    changes nothing else.
    """
    if batch_id in store.recorded_batches():
        log, version = store.read_clean_log(), store.current_version()
        gone, rest = log.filter(F.col("batch_id") == batch_id), log.filter(F.col("batch_id") != batch_id)
        for table, current, keys, again in (
            ("retail_agg", store.read_quantity_state(version), S.QUANTITY_KEYS, rebuild.quantity),
            ("stock_info", store.read_stock_state(version), S.STOCK_KEYS, rebuild.stock),
        ):
            touched = gone.select(*keys).distinct()
            corrected = current.join(touched, keys, "left_anti").unionByName(again(rest.join(touched, keys, "left_semi")))
            store.write_snapshot(table, corrected.select(*current.columns), version + 1)
        store.record_withdrawal(batch_id, version + 1)
    for table in ("retail_atomic", "retail_audit"):
        store.empty_log_batch(table, batch_id)


def withdraw_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The sales report after withdrawing a batch from the log and the states rebuilt from it.

    The default is the greatest batch that is in the log and in the record.
    """
    history, record = read_history(spark, tables_dir), read_table(spark, tables_dir, "loaded_batches")
    if batch_id is None:
        batch_id = history.join(record, "batch_id", "left_semi").agg(F.max("batch_id")).first()[0]
    store = Store(spark, default_root(spark))
    store.seed(table_path(tables_dir, "invoice_history"), rebuild.quantity(history), rebuild.stock(history), record)
    if batch_id is not None:
        withdraw(store, batch_id)
    return I.current_report(store)


ERASED = "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"


def erase(store: Store, customers: list[str]) -> list[tuple]:
    """Remove every row of the given customers from both logs and the running quantities.

    Older snapshots, lines left behind by a stopped load and the exported
    report are cleared too, so no file under the store's root holds such a row
    afterwards. An earlier log that lies elsewhere is copied into the store
    without change first, and its own files must then be removed by whoever
    keeps them. In the audit log a row belongs to the customer whose number its
    text stands for. Returns a (table, before, erased, after) for each table;
    of the quantities' snapshots, the current one is counted.
    """
    store.own_earlier_log()
    by_text = F.coalesce(canonical_id("CustomerID").isin(customers), F.lit(False))
    by_number = F.coalesce(F.col("CustomerID").isin(customers), F.lit(False))
    version, out = store.current_version(), []
    for name, table, part, theirs in (
        ("clean_log", "retail_atomic", "batch_id", by_number),
        ("audit_log", "retail_audit", "batch_id", by_text),
        ("quantities", "retail_agg", "v", by_number),
    ):
        before = _sizes(store, table, part, theirs)
        hit = [p for p, (_, erased) in before.items() if erased]
        if hit:
            kept = store.read_partitions(table).filter(F.col(part).isin(hit) & ~theirs)
            store.replace_rows(table, kept, [p for p in hit if before[p][0] == before[p][1]])
        counted = lambda sizes: sum(rows for p, (rows, _) in sizes.items() if part != "v" or p == version)
        after = _sizes(store, table, part, theirs) if hit else before
        out.append((name, counted(before), counted(before) - counted(after), counted(after)))
    if store.fs.exists(store.staged_feed):
        store.spark.createDataFrame([], S.RAW_LINE).write.mode("overwrite").parquet(store.staged_feed)
    if store.fs.exists(f"{store.root}/report_csv"):
        state.export_report_to(I.current_report(store), f"{store.root}/report_csv")
    return out


def _sizes(store: Store, table: str, part: str, theirs: Column) -> dict[int, tuple[int, int]]:
    """Rows of each partition, and how many of them are to go (one small row per batch or snapshot)."""
    sizes = store.read_partitions(table).groupBy(part).agg(F.count(F.lit(1)), F.count_if(theirs))
    return {p: (rows, erased) for p, rows, erased in sizes.collect()}


def erase_customers(spark: SparkSession, tables_dir: str, customers: tuple[str, ...] = ("17321",)) -> DataFrame:
    """Rows before, erased and after in both logs and the running quantities."""
    store = state.seeded_store(spark, tables_dir)
    # Numbering goes over the rejected lines twice; staged, they are parsed once.
    rejected = V.audit_rows(read_feed(spark, tables_dir))
    rejected.write.mode("overwrite").parquet(store.staged_feed)
    staged = spark.read.schema(rejected.schema).parquet(store.staged_feed)
    audit = M.with_row_ids(staged, 0, ["batch_id", *S.LINE_COLUMNS])
    store.write_log_batches("retail_audit", audit.select(*S.AUDIT_LOG.fieldNames()))
    return spark.createDataFrame(erase(store, list(customers)), ERASED)
