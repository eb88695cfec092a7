"""Removal of boilerplate lines that spread over many sites.

Every line gets sketches of the distinct sites and of the distinct texts that
carry it; the sketches merge by aggregation. Lines with an estimate near the
threshold are counted exactly. A line that reaches it in both is cut from every
document, whatever its share of the text. The lines of a document that many
sites copy belong to one text only, so the copies are left whole for
near-duplicate removal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import NO_ID, restored, set_aside, stored

MIN_SITES = 10
#: log2 of the sketches' size, and the band around the threshold that is counted exactly (four standard errors).
SKETCH_LOG2, BAND = 10, 0.13

_WHITE = " \t\n\x0b\f\r"


def _key(line: Column) -> Column:
    """96 bits that stand for a line without its outer white space."""
    line = F.btrim(line, F.lit(_WHITE))
    return F.struct(F.xxhash64(line).alias("a"), F.crc32(line).alias("b"))


def _site_lines(docs: DataFrame, text: str, site: str) -> DataFrame:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE)) != "")
    keys = F.array_distinct(F.transform(lines, _key))
    return docs.select("_id", "_hash", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.explode(keys).alias("line"))


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines found on at least `min_sites` distinct sites and in as many distinct texts."""
    sketch = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_LOG2)))
    sketched = lines.groupBy("line").agg(sketch("site").alias("sites"), sketch("_hash").alias("texts"))
    least = F.least("sites", "texts")
    spread = stored(sketched.select("line", least.alias("least")).filter(F.col("least") >= min_sites * (1 - BAND)))
    near = spread.filter(F.col("least") <= min_sites * (1 + BAND)).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("site").alias("sites"), F.count_distinct("_hash").alias("texts"))
    sure = spread.filter(F.col("least") > min_sites * (1 + BAND)).select("line")
    return sure.unionByName(exact.filter(least >= min_sites).select("line"))


def remove_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = MIN_SITES, count_into: str | None = "lines_cut") -> DataFrame:
    """The documents with boilerplate lines cut from the text, plus their number unless `count_into` is None.

    All rows and columns stay; only an own column named as `count_into` is
    replaced. Null and empty texts are returned as they are, and a null site
    counts as one site.
    """
    used = ["doc_id", text, site]
    keyed = set_aside(docs, *used).withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_hash": F.xxhash64(text)})
    lines = stored(_site_lines(keyed, text, site))
    cut = (
        lines.join(boilerplate(lines, min_sites), "line")
        .groupBy("_id", "_hash")
        .agg(F.collect_set("line").alias("_cut"))
    )
    joined = keyed.join(cut, ["_id", "_hash"], "left")
    lines_kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("_cut", _key(line)))
    trimmed = joined.withColumn("_kept", F.when(F.col("_cut").isNotNull(), lines_kept))
    return trimmed.withColumns(
        {
            text: F.coalesce(F.array_join("_kept", "\n"), F.col(text)),
            "_cuts": F.coalesce(F.size(F.split(text, "\n")) - F.when(F.col("_kept").isNotNull(), F.size("_kept")), F.lit(0)),
        }
    ).select(*restored([c for c in docs.columns if c != count_into], *used), *([F.col("_cuts").alias(count_into)] if count_into else []))
