"""A folder of Parquet tables that makes batch loads retry-safe with ordinary writes.

Layout under the store root:

    retail_atomic/batch_id=<b>/   clean log, one partition per batch
    retail_audit/batch_id=<b>/    audit log, one partition per batch
    retail_agg/v=<n>/             quantity snapshots
    stock_info/v=<n>/             catalog snapshots
    loaded_batches/batch_id=<b>/  what was recorded of the batch: loaded or withdrawn, and the snapshots' number
    earlier_log/                  where the clean log of earlier loads lies, if it is kept elsewhere

A batch writes its two log partitions and two snapshots, each to a path of
its own (overwriting any partial output of an earlier attempt), and records
itself last. Readers only see recorded batches and the snapshots of the latest
record, so a stop at any point followed by a rerun gives the same tables as an
uninterrupted run. Everything is in the folder: a store that is opened again
goes on where it ended. One writer at a time is assumed.

The root must be on storage every executor shares (HDFS, object storage).
`default_root` places it under the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas as S

SEED_VERSION = 0
#: One line for each load and each withdrawal of a batch; the one with the highest version counts.
RECORD = "batch_id long, loaded_at timestamp_ntz, version int, withdrawn boolean"
#: Tables whose rows can be replaced, with their partition column.
PARTITIONED = {"retail_atomic": ("batch_id", S.CLEAN_LOG), "retail_audit": ("batch_id", S.AUDIT_LOG), "retail_agg": ("v", S.QUANTITY_STATE)}


class _FileSystem:
    """Minimal Hadoop FileSystem access (works on HDFS, object stores and local disk)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def delete(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    In local mode, when it is unset, a temporary folder is set as the
    checkpoint directory; on a cluster an unset value is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor shares")
    import tempfile

    local = tempfile.mkdtemp(prefix="basketry-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def default_root(spark: SparkSession, name: str | None = None) -> str:
    """A fresh store root under the checkpoint folder."""
    base = checkpoint_root(spark)
    return f"{base}/basketry-store/{name or uuid.uuid4().hex}"


class Store:
    """The five stored tables of the load, kept as Parquet under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _FileSystem(spark, self.root)
        # Highest ids of the recorded batches; read from the logs once, then advanced
        # when a batch is recorded. Ids of an unrecorded batch stay pending, so a
        # rerun after a stop numbers that batch again from the same start.
        self._max_ids: dict[str, int] = {}
        self._pending_ids: dict[str, int] = {}
        for table in PARTITIONED:
            self._finish_replacing(table)
        self._finish_recording()

    # ---- paths -------------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def staged_feed(self) -> str:
        """Raw lines of the batches that a run is loading; gone when it ends."""
        return f"{self.root}/_staged_feed"

    @property
    def _recording(self) -> str:
        return f"{self.root}/_recording"

    def _partition(self, table: str, batch_id: int) -> str:
        return f"{self.path(table)}/batch_id={batch_id}"

    def _snapshot(self, table: str, version) -> str:
        return f"{self.path(table)}/v={version}"

    # ---- creation ----------------------------------------------------------
    def create_tables(self, replace: bool = False) -> None:
        """Create every table empty (replace=True empties existing ones)."""
        for table, (schema, _) in S.STORED_TABLES.items():
            if self.fs.exists(self.path(table)) and not replace:
                continue
            self._write_empty(table, schema)

    def _write_empty(self, table: str, schema) -> None:
        schema = RECORD if table == "loaded_batches" else schema
        empty = self.spark.createDataFrame([], schema)
        if table in ("retail_agg", "stock_info"):
            empty.write.mode("overwrite").parquet(self._snapshot(table, SEED_VERSION))
        else:
            empty.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(self.path(table))

    def seed(self, log_path: str, quantity_state: DataFrame, stock_state: DataFrame, loaded_batches: DataFrame) -> None:
        """Start the store from existing tables: the clean log, both states and the record.

        The log stays where it lies; the store notes its path and adds its own batches to it.
        """
        self.create_tables(replace=True)
        self._note_earlier_log([log_path])
        self.write_snapshot("retail_agg", quantity_state.select(*S.QUANTITY_STATE.fieldNames()), SEED_VERSION)
        self.write_snapshot("stock_info", stock_state.select(*S.STOCK_STATE.fieldNames()), SEED_VERSION)
        record = loaded_batches.select("batch_id", "loaded_at", F.lit(SEED_VERSION).alias("version"), F.lit(False).alias("withdrawn"))
        record.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(self.path("loaded_batches"))

    def _note_earlier_log(self, paths: list[str]) -> None:
        self.spark.createDataFrame([(p,) for p in paths], "path string").coalesce(1).write.mode("overwrite").parquet(self.path("earlier_log"))

    def read_earlier_log(self) -> DataFrame | None:
        """Clean lines of earlier loads that are kept outside the store."""
        if not self.fs.exists(self.path("earlier_log")):
            return None
        found = self.spark.read.schema("path string").parquet(self.path("earlier_log")).first()
        return self.spark.read.schema(S.CLEAN_LOG).parquet(found.path) if found else None

    def truncate(self) -> None:
        """Empty every table, the catalog and the batch record included; schemas stay."""
        self.create_tables(replace=True)
        self._note_earlier_log([])
        self._max_ids.clear()
        self._pending_ids.clear()

    # ---- reads -------------------------------------------------------------
    def recorded_batches(self) -> list[int]:
        """Completed batch ids, ascending (one small row per batch)."""
        self._finish_recording()
        rows = self.read_record().select("batch_id").collect()
        return sorted(int(r.batch_id) for r in rows)

    def _latest_record(self) -> DataFrame:
        """One row per batch that was ever recorded (a small table)."""
        lines = self.spark.read.schema(RECORD).parquet(self.path("loaded_batches"))
        return lines.groupBy("batch_id").agg(F.max_by(F.struct("loaded_at", "version", "withdrawn"), "version").alias("r")).select("batch_id", "r.*")

    def read_record(self) -> DataFrame:
        return self._latest_record().filter("not withdrawn").select("batch_id", "loaded_at")

    def _read_log(self, table: str, schema, recorded_only: bool) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(table))
        earlier = self.read_earlier_log() if table == "retail_atomic" else None
        record = self._latest_record()
        if recorded_only:
            # A batch that the store has loaded itself is no longer read from the earlier log.
            own = record.filter("not withdrawn" if earlier is None else f"not withdrawn and version > {SEED_VERSION}")
            df = df.join(own.select("batch_id"), "batch_id", "left_semi")
        if earlier is not None:
            kept = record.filter(f"not withdrawn and version = {SEED_VERSION}") if recorded_only else record.filter(f"version > {SEED_VERSION}")
            df = df.unionByName(earlier.join(kept.select("batch_id"), "batch_id", "left_semi" if recorded_only else "left_anti").select(*df.columns))
        return df.select(*schema.fieldNames())

    def read_clean_log(self, recorded_only: bool = True) -> DataFrame:
        return self._read_log("retail_atomic", S.CLEAN_LOG, recorded_only)

    def read_audit_log(self, recorded_only: bool = True) -> DataFrame:
        return self._read_log("retail_audit", S.AUDIT_LOG, recorded_only)

    def current_version(self) -> int:
        """The number of the snapshots that belong to the latest record."""
        return self._latest_record().agg(F.max("version")).first()[0] or SEED_VERSION

    def read_quantity_state(self, version=None) -> DataFrame:
        version = self.current_version() if version is None else version
        return self.spark.read.schema(S.QUANTITY_STATE).parquet(self._snapshot("retail_agg", version))

    def read_stock_state(self, version=None) -> DataFrame:
        version = self.current_version() if version is None else version
        return self.spark.read.schema(S.STOCK_STATE).parquet(self._snapshot("stock_info", version))

    def max_id(self, table: str) -> int:
        """Highest id in a log's recorded batches (0 when empty).

        Read from the id column once per store object (a one-column scan),
        then advanced by `advance_id` as batches are appended.
        """
        if table not in self._max_ids:
            log = self.read_clean_log() if table == "retail_atomic" else self.read_audit_log()
            row = log.agg(F.max("id").alias("m")).collect()[0]
            self._max_ids[table] = int(row.m or 0)
        return self._max_ids[table]

    def advance_id(self, table: str, start: int, rows: int) -> None:
        """Note the ids a batch used; they count once the batch is recorded."""
        self._pending_ids[table] = start + rows

    def discard_pending_ids(self) -> None:
        self._pending_ids.clear()

    def max_clean_id(self) -> int:
        return self.max_id("retail_atomic")

    def max_audit_id(self) -> int:
        return self.max_id("retail_audit")

    # ---- writes ------------------------------------------------------------
    def write_log_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Replace the batch's partition of a log (a retry never duplicates rows)."""
        df.drop("batch_id").write.mode("overwrite").parquet(self._partition(table, batch_id))

    def write_log_batches(self, table: str, df: DataFrame) -> None:
        """Replace the partitions of all batches in `df` at once."""
        self._replace_partitions(table, df)

    def write_snapshot(self, table: str, df: DataFrame, version) -> None:
        """Write a state as a new snapshot; the previous one is never touched."""
        df.write.mode("overwrite").parquet(self._snapshot(table, version))

    def record_batches(self, batch_ids: list[int], version: int, loaded_at: datetime | None = None) -> None:
        """Mark batches complete, with the snapshots they wrote. Called last, after all of their writes."""
        self._record(batch_ids, version, loaded_at or datetime.now().replace(microsecond=0), False)
        for table, top in self._pending_ids.items():
            self._max_ids[table] = max(self._max_ids.get(table, 0), top)
        self._pending_ids.clear()

    def record_withdrawal(self, batch_id: int, version: int) -> None:
        """Take a batch out of the record; the snapshots of that version become the current ones."""
        self._record([batch_id], version, None, True)

    def _record(self, batch_ids: list[int], version: int, loaded_at: datetime | None, withdrawn: bool) -> None:
        lines = self.spark.createDataFrame([(b, loaded_at, version, withdrawn) for b in batch_ids], RECORD)
        if len(batch_ids) == 1:
            self._append_record(lines)
        else:
            # Each batch has a file of its own in the record. The lines are noted whole first, so that a stop can't leave a part of them out.
            lines.coalesce(1).write.mode("overwrite").parquet(self._recording)
            self._finish_recording()

    def _append_record(self, lines: DataFrame) -> None:
        lines.coalesce(1).write.mode("append").partitionBy("batch_id").parquet(self.path("loaded_batches"))

    def _finish_recording(self) -> None:
        if not self.fs.exists(f"{self._recording}/_SUCCESS"):
            return
        lines = self.spark.read.schema(RECORD).parquet(self._recording)
        if not lines.isEmpty():
            self._append_record(lines)
            self.spark.createDataFrame([], RECORD).write.mode("overwrite").parquet(self._recording)

    def empty_log_batch(self, table: str, batch_id: int) -> None:
        """Remove a batch's rows from a log, if it has any there."""
        if self.fs.exists(self._partition(table, batch_id)):
            self.write_log_batch(table, self.spark.createDataFrame([], PARTITIONED[table][1]), batch_id)

    # ---- replacing rows ----------------------------------------------------
    def own_earlier_log(self) -> None:
        """Copy the earlier log into the store, which then no longer reads it where it lies."""
        earlier = self.read_earlier_log()
        if earlier is not None:
            reloaded = self._latest_record().filter(f"version > {SEED_VERSION}").select("batch_id")
            self._replace_partitions("retail_atomic", earlier.join(reloaded, "batch_id", "left_anti"))
            self._note_earlier_log([])

    def read_partitions(self, table: str) -> DataFrame:
        """All stored rows with their partition's name, unrecorded batches and older snapshots included."""
        part, schema = PARTITIONED[table]
        return self.spark.read.schema(schema if part in schema.fieldNames() else f"{part} int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)).parquet(self.path(table))

    def replace_rows(self, table: str, kept: DataFrame, emptied: list[int]) -> None:
        """Replace the partitions that `kept` has rows of, and empty those listed.

        The rows are first written beside the table. After a stop, opening the
        store finishes the replacement from there, so no kept row is lost.
        """
        part, schema = PARTITIONED[table]
        for value in emptied:
            self.spark.createDataFrame([], schema).drop(part).write.mode("overwrite").parquet(f"{self.path(table)}/{part}={value}")
        copy = f"{self.root}/_replacing/{table}"
        kept.write.mode("overwrite").parquet(copy)
        self._replace_partitions(table, self.spark.read.schema(kept.schema).parquet(copy))
        self.fs.delete(copy)

    def _replace_partitions(self, table: str, rows: DataFrame) -> None:
        part = PARTITIONED[table][0]
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(self.path(table))

    def _finish_replacing(self, table: str) -> None:
        copy = f"{self.root}/_replacing/{table}"
        if self.fs.exists(f"{copy}/_SUCCESS"):
            rows = self.spark.read.schema(self.read_partitions(table).schema).parquet(copy)
            self._replace_partitions(table, rows)
            self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(copy)
