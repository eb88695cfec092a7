"""Loading feed batches into the store: validate, log, merge, record.

All batches to load go through each step together:

1. tag every raw line with its failed rules (one scan) and stage the result;
2. append the rejected lines, raw text and reasons, to the audit log;
3. type, canonicalise and de-duplicate the accepted lines, number them above
   every existing id and append them to the clean log;
4. merge the quantity and catalog deltas of the batches, in ascending order,
   into one new snapshot of each state;
5. record the batches, last.

Readers don't see log lines of a batch before it is recorded. Each write
replaces its own path, so a rerun after a stop at any point gives the same
tables, and a recorded batch is a no-op.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas as S
from basketry.operators import merge as M
from basketry.operators import rollups as R
from basketry.operators import validation as V
from basketry.sources.store import Store

BATCH_COUNTS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("accepted_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("clean_rows", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("new_quantity_keys", T.LongType()),
        T.StructField("new_stock_codes", T.LongType()),
    ]
)

AUDIT_ID_ORDER = S.LINE_COLUMNS


@dataclass
class LoadOptions:
    dedupe: bool = True
    stop_after: str | None = None  # for failure drills: 'audit', 'clean', 'quantity', 'stock'


class StopRequested(RuntimeError):
    """Raised by a load told to stop after a given write (failure drills)."""


def pending_batches(feed: DataFrame, recorded: list[int]) -> list[int]:
    """Feed batch ids not recorded yet, ascending (one small row per batch)."""
    ids = [int(r.batch_id) for r in feed.select("batch_id").distinct().collect()]
    done = set(recorded)
    return sorted(b for b in ids if b not in done)


def load_batch(
    store: Store,
    raw_batch: DataFrame,
    batch_id: int,
    options: LoadOptions | None = None,
    recorded: list[int] | None = None,
) -> tuple | None:
    """Load one batch into the store; returns its counts, or None if it was already recorded."""
    lines = raw_batch.select(*S.LINE_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
    counts = load_batches(store, lines, [batch_id], options, recorded)
    return counts[0] if counts else None


def load_batches(
    store: Store,
    lines: DataFrame,
    batches: list[int],
    options: LoadOptions | None = None,
    recorded: list[int] | None = None,
) -> list[tuple]:
    """Load the batches that aren't recorded yet, in ascending order; returns the counts of each.

    `lines` holds the eight texts and the batch_id; lines of other batches are left out.
    """
    options = options or LoadOptions()
    done = set(store.recorded_batches() if recorded is None else recorded)
    batches = sorted(set(batches) - done)
    if not batches:
        return []
    store.discard_pending_ids()
    try:
        return _load_staged(store, _staged(store, "lines", V.tag_reasons(lines.filter(F.col("batch_id").isin(batches)), keep_values=True)), batches, options)
    finally:
        store.fs.delete(store.staged_feed)


def _staged(store: Store, name: str, rows: DataFrame) -> DataFrame:
    """Write rows beside the store's tables and read them back, so that no later step repeats the work behind them."""
    path = f"{store.staged_feed}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return store.spark.read.schema(rows.schema).parquet(path)


def _load_staged(store: Store, tagged: DataFrame, batches: list[int], options: LoadOptions) -> list[tuple]:
    split = tagged.groupBy("batch_id").agg(F.count("*"), F.count_if(F.size("reasons") == 0)).collect()
    raw, accepted = {b: n for b, n, _ in split}, {b: n for b, _, n in split}
    rejected = {b: raw[b] - accepted[b] for b in raw}

    audit_start = store.max_audit_id()
    _append_logs(store, "retail_audit", V.rejected(tagged), audit_start, AUDIT_ID_ORDER, S.AUDIT_LOG, [b for b in batches if not rejected.get(b)])
    if options.stop_after == "audit":
        raise StopRequested("audit")

    typed = V.to_typed(V.accepted(tagged))
    clean = _staged(store, "clean", V.dedupe(typed) if options.dedupe else typed)
    kept = {b: n for b, n in clean.groupBy("batch_id").count().collect()}
    clean_start = store.max_clean_id()
    _append_logs(store, "retail_atomic", clean, clean_start, M.CLEAN_ID_ORDER, S.CLEAN_LOG, [b for b in batches if not kept.get(b)])
    if options.stop_after == "clean":
        raise StopRequested("clean")

    version = store.current_version() + 1
    quantities = R.quantity_delta(clean)
    new_keys = _write_merged(store, "retail_agg", M.merge_quantity_batches(store.read_quantity_state(version - 1), quantities), version)
    if options.stop_after == "quantity":
        raise StopRequested("quantity")
    products = R.stock_delta(clean)
    new_codes = _write_merged(store, "stock_info", M.merge_stock_batches(store.read_stock_state(version - 1), products), version)
    if options.stop_after == "stock":
        raise StopRequested("stock")

    store.advance_id("retail_audit", audit_start, sum(rejected.values()))
    store.advance_id("retail_atomic", clean_start, sum(kept.values()))
    store.record_batches(batches, version)
    results = []
    for b in batches:
        good, clean_count = accepted.get(b, 0), kept.get(b, 0)
        results.append((b, raw.get(b, 0), good, rejected.get(b, 0), clean_count, good - clean_count, new_keys.get(b, 0), new_codes.get(b, 0)))
    return results


def _write_merged(store: Store, table: str, merged: DataFrame, version: int) -> dict[int, int]:
    """Write a merged state as a snapshot; returns how many of its keys each batch has brought in."""
    merged = _staged(store, table, merged)
    store.write_snapshot(table, merged.drop("_new_in"), version)
    return dict(merged.filter(F.col("_new_in").isNotNull()).groupBy("_new_in").count().collect())


def _append_logs(store: Store, table: str, rows: DataFrame, start: int, order: list[str], schema: T.StructType, without: list[int]) -> None:
    """Write each batch's partition of a log, with ids that go on from batch to batch; batches `without` rows get none."""
    for b in without:
        store.empty_log_batch(table, b)
    store.write_log_batches(table, M.with_row_ids(rows, start, ["batch_id", *order]).select(*schema.fieldNames()))


def append_audit_batch(store: Store, tagged: DataFrame, batch_id: int, rows: int | None = None) -> None:
    """Write the batch's rejected lines, raw text and reasons, with ids above the audit log's."""
    audit = V.rejected(tagged).select(*S.LINE_COLUMNS, "reasons", "batch_id")
    start = store.max_audit_id()
    with_ids = M.with_row_ids(audit, start, AUDIT_ID_ORDER)
    store.write_log_batch("retail_audit", with_ids.select(*S.AUDIT_LOG.fieldNames()), batch_id)
    store.advance_id("retail_audit", start, with_ids.count() if rows is None else rows)


def append_clean_batch(store: Store, clean: DataFrame, batch_id: int, rows: int | None = None) -> None:
    """Write the batch's clean lines with ids continuing above every recorded id."""
    start = store.max_clean_id()
    with_ids = M.with_row_ids(clean, start, M.CLEAN_ID_ORDER)
    store.write_log_batch("retail_atomic", with_ids.select(*S.CLEAN_LOG.fieldNames()), batch_id)
    store.advance_id("retail_atomic", start, with_ids.count() if rows is None else rows)


def ingest_batches(
    store: Store, feed: DataFrame, batches: list[int] | None = None, options: LoadOptions | None = None
) -> list[tuple]:
    """Load the given (default: every unrecorded) feed batches in ascending order."""
    recorded = store.recorded_batches()
    pending = pending_batches(feed, recorded) if batches is None else batches
    return load_batches(store, feed.select(*S.LINE_COLUMNS, "batch_id"), pending, options, recorded)


def load_together(store: Store, lines: DataFrame, batches: list[int]) -> None:
    """Load several small batches in one go; the tables end as if each had been loaded by itself, in ascending order.

    Each step runs once for all batches: the split, both logs, the sum of the
    quantities, and the catalog, whose prices are still merged batch by batch.
    Batches that are recorded are left out; the others are recorded together,
    last, those without any line included.
    """
    recorded = set(store.recorded_batches())
    batches = [b for b in batches if b not in recorded]
    if not batches:
        return
    store.discard_pending_ids()
    version = store.current_version()
    tagged = V.tag_reasons(lines.filter(F.col("batch_id").isin(batches)).select(*S.LINE_COLUMNS, "batch_id")).persist(StorageLevel.MEMORY_AND_DISK)
    clean = V.dedupe(V.to_typed(V.accepted(tagged))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for table, schema, rows, order in (
            ("retail_audit", S.AUDIT_LOG, V.rejected(tagged), AUDIT_ID_ORDER),
            ("retail_atomic", S.CLEAN_LOG, clean, M.CLEAN_ID_ORDER),
        ):
            start = store.max_id(table)
            store.write_log_batches(table, M.with_row_ids(rows, start, ["batch_id", *order]).select(*schema.fieldNames()))
            store.advance_id(table, start, rows.count())
        quantities = M.merge_quantity(store.read_quantity_state(version), R.quantity_delta(clean, by_batch=False))
        store.write_snapshot("retail_agg", quantities, version + 1)
        store.write_snapshot("stock_info", M.replay_stock(R.stock_delta(clean), store.read_stock_state(version)), version + 1)
    finally:
        clean.unpersist()
        tagged.unpersist()
    store.record_batches(batches, version + 1)


def counts_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BATCH_COUNTS)


def current_report(store: Store) -> DataFrame:
    """The sales report from the store's current snapshots."""
    version = store.current_version()
    return R.sales_report(store.read_quantity_state(version), store.read_stock_state(version))


def first_unrecorded(feed: DataFrame, recorded: list[int]) -> int:
    pending = pending_batches(feed, recorded)
    if not pending:
        raise ValueError("every feed batch is already recorded")
    return pending[0]
