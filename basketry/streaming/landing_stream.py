"""Pick up landing CSV files as a stream, each file read whole, and parse every line once."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.landing import parse_landing_lines
from basketry.schemas import LINE_COLUMNS

LANDED = "file_name string, line_no bigint, status string, " + ", ".join(f"{c} string" for c in LINE_COLUMNS)


def file_lines(files: DataFrame, folder: str) -> DataFrame:
    """(file_name relative to the folder, line_no from 1, line) of whole-file text rows."""
    root = re.sub(r"^\w+:/+", "/", folder).rstrip("/") + "/"
    name = F.element_at(F.split("_path", rf"\Q{root}\E", 2), -1)
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(name.alias("file_name"), F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def stream_landing_files(spark: SparkSession, folder: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Parse each new file of the landing folder once; the parsed lines of all files so far.

    The file source remembers every path it has processed in its checkpoint,
    so a restart neither repeats nor skips a file, and a file that appears
    again under the same name is not read twice. Each micro-batch's parsed
    lines go to a folder named by the epoch (a replay overwrites it).
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 10)
        .load(folder)
        .withColumn("_path", F.col("_metadata.file_path"))
    )

    def parse(df: DataFrame, epoch_id: int) -> None:
        parsed = parse_landing_lines(file_lines(df, folder))
        parsed.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch_id}")

    q = files.writeStream.foreachBatch(parse).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.schema(LANDED).parquet(out_dir).select(*[c.split()[0] for c in LANDED.split(", ")])
