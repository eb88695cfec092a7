"""Named corpus queries: each applies one operator to a folder's whole `documents` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm import (
    byte_bpe,
    fingerprints,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    packing,
    quality,
    quality_classifier,
    secrets,
    sharding,
    token_alignment,
)
from basketry.llm.tables import read_documents, stored, tokenizer_file
from basketry.sources.tables import table_path


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return quality.judge(quality.measure(docs)).drop("text")


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip(read_documents(spark, folder).select("doc_id", "text"), ranks).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document with their positions; live and example counts from corpus-wide ownership."""
    spans = F.coalesce("spans", F.array())
    named = lambda kept: F.array_join(
        F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    counted = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return secrets.scan(read_documents(spark, folder)).select(
        "doc_id",
        counted("assign").alias("n_assign"),
        counted("access").alias("n_access"),
        counted("hex").alias("n_hex"),
        F.sha2(named(base), 256).alias("base_sha256"),
        named(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).alias("n_live"),
        F.size(F.filter(spans, lambda s: ~s["live"])).alias("n_examples"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2)
    model = language_id.fit(docs.filter(~F.col("held_out")))
    return language_id.predict(docs, model).select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.mixture").alias("mixture"),
    )


def without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that spread over many sites."""
    return line_dedup.remove_boilerplate(read_documents(spark, folder)).select("doc_id", "lines_cut", "text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and their likeness to each other and to the next text.

    In the edited copy the last quarter is replaced by the start of the next document.
    """
    docs, in_order = fingerprints.with_next(
        read_documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    )
    quarter = F.floor(F.length("text") / 4).cast("int")
    following = F.lead("text").over(in_order)
    edited = F.concat(F.expr("left(text, length(text) - _quarter)"), F.expr("left(_next, _quarter)"))
    rows = (
        docs.withColumns({"_quarter": quarter, "_next": F.coalesce(following, F.lit("")), "_row": F.row_number().over(in_order)})
        .withColumn("_edited", edited)
        .withColumns({"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("_edited", 256)})
    )
    keys = ["_part", "_row", "_own", "doc_id", "n_chars", "edited_sha256"]
    sides = rows.select(*keys, F.posexplode(F.array("text", "_edited")).alias("_side", "_text"))
    prints = fingerprints.fingerprint(sides, "_text", [*keys, "_side"])
    side = lambda i: F.max(F.when(F.col("_side") == i, F.col("fingerprint")))
    both = prints.groupBy(*keys).agg(side(0).alias("fingerprint"), side(1).alias("edited_fingerprint"))
    next_print = F.lead("fingerprint").over(Window.partitionBy("_part").orderBy("_row"))
    return (
        both.withColumn("_next", next_print)
        .filter("_own")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            fingerprints.likeness(F.col("fingerprint"), F.coalesce("_next", "fingerprint")).alias("near_next"),
        )
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard_join.near_duplicates(read_documents(spark, folder)).select("doc_id", "class_id", "n_links", "copies", "keeps_class")


def balanced_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards with row counts at most one apart that keep equal texts together."""
    docs = read_documents(spark, folder).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    )
    return sharding.balanced_shards(docs, "text_hash", ["doc_id", "text_hash"], 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in full sequences, with a checksum of each piece's token ids."""
    pieces = packing.pack(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all paragraphs of all documents, by family."""
    return licenses.notices(read_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document, fitted on three quarters of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = read_documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    measured = stored(quality_classifier.measure(docs).drop("text"))
    labels = spark.read.parquet(table_path(folder, "labels")).groupBy("doc_id").agg(F.avg("quality").alias("label"))
    model = quality_classifier.fit(measured.filter("not held_out").join(labels, "doc_id"))
    scored = quality_classifier.score(measured, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual its links are in the corpus."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = token_alignment.align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(found.withColumn("groups_sha256", digest).drop("text", "groups"))
    return token_alignment.with_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
