"""Hard negatives for contrastive training, mined by exact integer scores.

Vectors become fixed-point integers. For every anchor and every group of eight
dimensions, the sums of all 256 subsets of the anchor's components are tabled
once. The other vectors are cut into bit planes, eight dimensions to a byte.
Such a byte is an index into the table, so a few look-ups, shifted and added
plane by plane, give the full inner product without a multiplication.

All vectors are dealt to chunks and the anchors to blocks; each task scores one
block against one chunk and keeps only the best of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import stored

#: Fixed-point units to 1.0.
SCALE = 256
#: Components beyond this many units are held there, so that all sums are exact in 64 bits.
LARGEST = 1 << 23
#: Vectors in a chunk and anchors in a block, at most (about).
TILE = 1 << 14
#: Anchors whose tables are in use at a time; the tables of one group then stay in the processor's cache.
TABLED = 128


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each eight dimensions: (groups, 256, anchors)."""
    grouped = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(grouped), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + grouped[:, bit, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Two's complement bits, the sign's plane first, eight dimensions to a byte: (planes, groups, vectors)."""
    count = int(np.abs(vectors).max(initial=1)).bit_length() + 1
    bits = vectors[None] >> np.arange(count - 1, -1, -1).reshape(-1, 1, 1) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1).astype(np.intp)


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Scores of all vectors for each anchor: (anchors, vectors)."""
    sums, out = subset_sums(anchors), np.empty((len(anchors), planes.shape[2]), anchors.dtype)
    for begin in range(0, planes.shape[2], 1024):
        part = planes[:, :, begin : begin + 1024]
        total = np.zeros((part.shape[2], len(anchors)), anchors.dtype)
        found = np.empty_like(total)
        for number, plane in enumerate(part):
            total <<= 1
            for table, index in zip(sums, plane):
                np.take(table, index, axis=0, out=found, mode="clip")
                # The sign's plane counts below zero.
                (np.add if number else np.subtract)(total, found, out=total)
        out[:, begin : begin + 1024] = total.T
    return out


def _aligned(*columns: pd.Series) -> list[np.ndarray]:
    """Vectors as matrices of the same width, a multiple of eight; missing dimensions are 0."""
    width = -(-max(1, *(len(v) for column in columns for v in column)) // 8) * 8
    out = []
    for column in columns:
        matrix = np.zeros((len(column), width), np.int64)
        for row, vector in zip(matrix, column):
            row[: len(vector)] = vector
        out.append(matrix)
    return out


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores; of equal ones, the first."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.argsort(-scores[at], kind="stable")][:count]


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool) -> Iterator[tuple]:
    """Each anchor with the ids and scores of the rows of its own label, or of all others; ids ascend."""
    rows = rows.sort_values("id")
    left, right = _aligned(anchors["vector"], rows["vector"])
    small = float(np.abs(left).max()) * float(np.abs(right).max(initial=0)) * left.shape[1] < 2**30
    left, planes = left.astype(np.int32 if small else np.int64), bit_planes(right)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    for label, places in anchors.reset_index(drop=True).groupby("label").indices.items():
        wanted = np.flatnonzero((labels == label) == same_label)
        own, own_ids = planes[:, :, wanted], ids[wanted]
        for begin in range(0, len(places) if len(wanted) else 0, TABLED):
            some = places[begin : begin + TABLED]
            for place, scores in zip(some, inner_products(left[some], own)):
                yield anchors.iloc[place], own_ids, scores


def _prepared(rows: DataFrame, anchor: Column) -> DataFrame:
    units = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    known = rows.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding", F.coalesce(anchor, F.lit(False)).alias("anchor")
    ).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("embedding", finite), F.lit(False)))
    vector = F.transform("embedding", units).alias("vector")
    return known.groupBy("id").agg(F.max(F.struct("anchor", "label", vector)).alias("row")).select("id", "row.*")


def mine(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    `rows` has vec_id, embedding and label; `anchor` tells which rows are
    anchors. An anchor's positives are the highest-scoring other rows of its
    label. For each, the highest-scoring rows of other labels are returned
    whose score lies between `least` and `most` percent of the positive's; a
    positive score below 0 thus has none. Ties go to the smaller vec_id.

    Rows without an id, a label or a vector, or with a component that is null
    or not finite, take no part. Rows with the same vec_id count once: the
    greatest by (anchor, label, vector). Shorter vectors are filled up with
    zeros. Other columns are ignored. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    known = stored(_prepared(rows, anchor))
    sizes = known.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    # Small tables are cut finer, so that every core has work.
    chunks = max(-(-sizes["rows"] // TILE), 4 * int(known.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = max(1, -(-sizes["anchors"] // TILE))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = known.select("id", "label", "vector", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), every(blocks).alias("block")).groupBy("chunk", "block")
    anchors = known.filter("anchor").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).drop("anchor")

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row, ids, scores in _scored(left, right, True) if len(left) and len(right) else ():
            out += [(row["id"], ids[i], scores[i]) for i in _best(scores, positives + 1) if ids[i] != row["id"]]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    def below(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row, ids, scores in _scored(left, right, False) if len(left) and len(right) else ():
            for positive, score in zip(row["positive_ids"].tolist(), row["positive_scores"].tolist()):
                fitting = np.flatnonzero((scores >= -(-least * score // 100)) & (scores <= most * score // 100))
                out += [(row["id"], positive, ids[i], score, scores[i]) for i in fitting[_best(scores[fitting], negatives)]]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    def ranked(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    tiles = anchors.withColumn("chunk", every(chunks)).groupBy("chunk", "block")
    near = tiles.cogroup(dealt).applyInPandas(nearest, "anchor_id long, positive_id long, positive_score long")
    pairs = ranked(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id"))
    chosen = pairs.agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
    chosen = chosen.select("id", F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores"))
    tiles = stored(anchors.join(chosen, "id")).withColumn("chunk", every(chunks)).groupBy("chunk", "block")
    fields = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = ranked(tiles.cogroup(dealt).applyInPandas(below, fields), ["anchor_id", "positive_id"], "negative", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
