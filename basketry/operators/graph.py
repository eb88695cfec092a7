"""Connected components, and groups of product codes that share a description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import normalize_description
from basketry.sources.store import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node linked to another one; a component is named by its smallest node.

    Alternates two steps until the links no longer change. First every larger
    neighbour of a node is linked to the node's smallest neighbour, then all
    smaller neighbours are. Each is one partially aggregated minimum and one
    join over the links, whose number never grows beyond a small multiple.
    The rounds needed grow with the logarithm of the longest chain. Links are
    checkpointed every round.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("m"))
        edges_up = edges.join(least, "low").select("high", F.least("low", "m").alias("low")).distinct().checkpoint()
        least = edges_up.groupBy("high").agg(F.min("low").alias("m"))
        joined = edges_up.join(least, "high")
        pairs = F.array(F.struct(F.col("high"), F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))
        edges = joined.select(F.explode(pairs).alias("e")).select("e.*").filter("high <> low").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def code_components(log: DataFrame) -> DataFrame:
    """Group StockCodes linked, directly or through others, by a shared normalised description.

    Each description links its codes to the smallest of them, so a description
    of very many codes gives one link per code. A code linked to nothing is a
    component of its own.
    """
    named = log.select("StockCode", normalize_description("Description").alias("norm")).distinct()
    smallest = named.filter("norm is not null").groupBy("norm").agg(F.min("StockCode").alias("first"))
    found = connected_components(named.join(smallest, "norm"), "StockCode", "first")
    labels = (
        log.select("StockCode")
        .distinct()
        .join(found.withColumnRenamed("node", "StockCode"), "StockCode", "left")
        .withColumn("component", F.coalesce("component", "StockCode"))
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component", "left").select("StockCode", "component", "component_size")
