"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their counts. For every position of the
signature each word draws gamma-distributed variates from a hash of itself;
the word with the smallest resulting value, together with the weight level it
was drawn at, is the sample. Two texts agree at a position with a probability
equal to their generalised Jaccard similarity (sum of smaller weights over sum
of larger weights).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import NO_ID

POSITIONS = 32


def _let(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def weighted_terms(text: Column) -> Column:
    """Distinct word hashes with their counts, from the sorted hashes of all words."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def counted(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes))
        starts = F.filter(places, lambda p: (p == 0) | (p == F.size(hashes)) | (F.get(hashes, p) != F.get(hashes, p - 1)))
        return _let(
            starts,
            lambda s: F.transform(
                F.slice(s, 1, F.size(s) - 1),
                lambda p, i: F.struct(F.get(hashes, p).alias("term"), (F.get(s, i + 1) - p).cast("double").alias("weight")),
            ),
        )

    found = _let(F.sort_array(F.transform(words, lambda w: F.xxhash64(w))), counted)
    return F.when(F.size(words) > 0, found).otherwise(F.array().cast("array<struct<term:bigint,weight:double>>"))


def _sample(term: Column, log_weight: Column, position: int) -> Column:
    """The draw of one term at one position, ordered by value; its low 32 bits name term and level."""
    first = F.xxhash64(term, F.lit(position))
    second = F.xxhash64(first)

    def uniform(bits: Column, at: int, n: int) -> Column:
        part = F.shiftrightunsigned(bits, at).bitwiseAND(F.lit((1 << n) - 1).cast("long"))
        return (part + F.lit(0.5)) * F.lit(2.0**-n)

    rate = -F.ln(uniform(first, 0, 30) * uniform(first, 30, 30))
    shape = -F.ln(uniform(second, 0, 26) * uniform(second, 26, 26))
    shift = uniform(second, 52, 12)
    level = F.floor(log_weight / rate + shift)
    value = F.ln(shape) - rate * (level - shift + 1)
    scaled = ((value + 128.0) * float(1 << 23)).cast("long")
    return F.shiftleft(scaled, 32).bitwiseOR(second.bitwiseXOR(level).bitwiseAND(F.lit(0xFFFFFFFF).cast("long")))


def fingerprint(docs: DataFrame, text: str, keys: list[str], positions: int = POSITIONS, into: str = "fingerprint") -> DataFrame:
    """(keys, fingerprint): one row per distinct key, which must name a text.

    A fingerprint has eight hexadecimal digits per position. Texts without
    words, null ones included, all get the fingerprint of zeros.
    """
    terms = docs.select(*keys, F.explode_outer(weighted_terms(F.col(text))).alias("t")).select(
        *keys, F.col("t.term").alias("_term"), F.ln("t.weight").alias("_log")
    )
    least = [F.min(_sample(F.col("_term"), F.col("_log"), i)).alias(f"_m{i}") for i in range(positions)]
    digits = [
        F.lpad(F.hex(F.coalesce(F.col(f"_m{i}"), F.lit(0)).bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))), 8, "0") for i in range(positions)
    ]
    return terms.groupBy(*keys).agg(*least).select(*keys, F.lower(F.concat(*digits)).alias(into))


def likeness(a: Column, b: Column, positions: int = POSITIONS) -> Column:
    """Share of positions at which two fingerprints agree."""
    same = [F.when(F.substring(a, 8 * i + 1, 8) == F.substring(b, 8 * i + 1, 8), 1).otherwise(0) for i in range(positions)]
    total = same[0]
    for s in same[1:]:
        total = total + s
    return total / F.lit(float(positions))


def with_next(docs: DataFrame, parts: int | None = None) -> tuple[DataFrame, Window]:
    """Documents cut into ranges of ascending doc_id, and the window that finds each one's successor.

    Adds `_part` (the range), `_order` and `_own`. The first document of a
    range is also present in the range before it, with `_own` false, and the
    first of all at the end of the last range, so that every document meets
    its successor within its range. Equal ids are ordered by a hash of their
    text, null ids come first.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    shares = F.array(*[F.lit(i / parts) for i in range(parts)])
    row = docs.agg(F.min("_id").alias("first"), F.percentile_approx("_id", shares, F.lit(100 * parts)).alias("cuts")).first()
    cuts = sorted({row["first"], *(row["cuts"] or [])} - {None}) or [NO_ID]
    after = F.lit(cuts[1:]).cast("array<bigint>") if len(cuts) > 1 else F.array().cast("array<bigint>")
    own = F.size(F.filter(after, lambda c: c <= F.col("_id")))
    place = lambda part, wraps, is_own: F.struct(part.cast("int").alias("_part"), wraps.alias("_wraps"), F.lit(is_own).alias("_own"))
    places = F.when(
        F.col("_id").isin(cuts),
        F.array(
            place(own, F.lit(False), True),
            place(F.when(own == 0, len(cuts) - 1).otherwise(own - 1), own == 0, False),
        ),
    ).otherwise(F.array(place(own, F.lit(False), True)))
    spread = docs.withColumn("_places", F.explode(places)).select("*", "_places.*").drop("_places")
    spread = spread.withColumn("_order", F.struct("_wraps", "_id", F.xxhash64("text").alias("h"))).drop("_wraps", "_id")
    return spread.repartition("_part"), Window.partitionBy("_part").orderBy("_order", F.desc("_own"))
