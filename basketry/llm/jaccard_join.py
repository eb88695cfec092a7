"""N-gram Jaccard join by chosen paths: near-duplicate documents without comparing all pairs.

Documents are sets of word shingles. In each run the collection is split again
and again on one sampled token: documents stay together if their smallest
shingle under the level's hash function is the same, which happens with a
probability equal to their similarity. Splitting stops at small buckets, whose
members are compared exactly. Runs with fresh functions are repeated until the
target recall is reached.

Documents with equal shingle sets are collapsed first and counted by weight,
so copies are never expanded into pairs. A bucket that stays large after the
last split holds texts that are alike; it is compared block by block, spread
over many tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import NO_ID, restored, set_aside, stored
from basketry.operators.graph import connected_components

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: Levels of splitting; each level keeps a pair together with a probability of its similarity.
LEVELS = 3
RECALL = 0.998
#: Sets a bucket may hold before it is split further, and the block size for those that cannot be.
BUCKET = 1000

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_POWERS: dict[str, np.ndarray] = {}


def runs_needed(recall: float = RECALL, similarity: float = SIMILARITY, levels: int = LEVELS) -> int:
    """Runs after which a pair at the threshold has met with the target probability, split at every level."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**levels))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _STEP), ("down", _BACK)):
            _POWERS[name] = np.r_[np.uint64(1), np.full(size - 1, base)].cumprod(dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of five words.

    A shorter text is one shingle; a text without words has none. Words are
    hashed together from running sums over the bytes.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_WHITE[raw]
    ends = np.flatnonzero(np.diff(inside))
    if not len(ends):
        return np.empty(0, np.uint64)
    up, down = _powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTES[raw] * up[: len(raw)], out=sums[1:])
    words = _mix((sums[ends[1::2]] - sums[ends[::2]]) * down[ends[::2]])
    width = min(SHINGLE_WORDS, len(words))
    last = len(words) - width + 1
    total = np.full(last, np.uint64(width))
    for i in range(width):
        total += words[i : i + last] * _PLACES[i]
    return np.unique(_mix(total))


def set_key(tokens: np.ndarray) -> bytes:
    """A 128-bit name of a shingle set; equal sets have equal names."""
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()


def _paths(tokens: np.ndarray, factors: np.ndarray, levels: int) -> np.ndarray:
    """For each run the set's bucket at every level, as hashes of the tokens chosen so far."""
    least = np.concatenate([(tokens[:, None] * part).min(axis=0) for part in np.array_split(factors, max(1, len(tokens) * len(factors) // 2**20))])
    runs = least.reshape(-1, levels)
    path, out = np.arange(1, len(runs) + 1, dtype=np.uint64), np.empty_like(runs)
    for level in range(levels):
        path = _mix(path * _STEP + runs[:, level])
        out[:, level] = path
    return out.astype(np.int64).ravel()


def _sketch(docs: DataFrame, runs: int, levels: int) -> DataFrame:
    factors = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, runs * levels, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "text_hash": batch["text_hash"],
                    "set_key": [set_key(s) for s in sets],
                    "paths": [_paths(s, factors, levels) if len(s) else np.empty(0, np.int64) for s in sets],
                }
            )

    return docs.mapInPandas(walk, "doc_id long, text_hash long, set_key binary, paths array<long>")


def _buckets(sets: DataFrame, runs: int, levels: int) -> DataFrame:
    """(run, bucket, size, set_key): where each set ends up; sets alone in a bucket are left out."""
    path = lambda level: F.get("path", F.lit(level))
    rest = sets.filter(F.size("paths") > 0).select(
        "set_key",
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * levels + 1, levels))).alias("run", "path"),
    )
    done = []
    for level in range(levels):
        rest = rest.withColumn("bucket", path(level))
        sizes = rest.groupBy("run", "bucket").agg(F.count("*").alias("size")).filter("size > 1")
        split = stored(rest.join(sizes, ["run", "bucket"]))
        final = F.lit(True) if level == levels - 1 else F.col("size") <= BUCKET
        done.append(split.filter(final).drop("path"))
        rest = split.filter(~final).drop("size")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def _compare(rows: pd.DataFrame, run: int, similarity: float, across: bool) -> pd.DataFrame | None:
    """Exact similarities within one bucket: links counted here for the first time, and a spanning star per group."""
    rows = rows.drop_duplicates("set_key")
    sets = [np.frombuffer(x, "<u4") for x in rows["tokens"]]
    sizes, n = np.array([len(s) for s in sets]), len(sets)
    if n < 2:
        return None
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(n), sizes)
    keep = shared[token]
    owner, column = owner[keep], column[token[keep]]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for begin in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [begin, begin + 4096])
        block = np.zeros((n, min(4096, int(shared.sum()) - begin)), np.float32)
        block[owner[a:b], column[a:b] - begin] = 1
        common += block @ block.T
    alike = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-4
    np.fill_diagonal(alike, False)
    if across:
        block = rows["block"].to_numpy()
        alike &= block[:, None] != block[None, :]
    met = np.stack(rows["met"].to_numpy())
    for earlier in range(run):
        alike &= (met[:, earlier][:, None] != met[:, earlier][None, :]) | (met[:, earlier] == 0)[:, None]
    if not alike.any():
        return None
    label = np.arange(n)
    while True:
        new = np.minimum(label, np.where(alike, label[None, :], n).min(axis=1))
        if (new == label).all():
            break
        label = new
    keys = rows["set_key"].to_numpy()
    linked = alike.any(axis=1)
    return pd.DataFrame({"set_key": keys[linked], "other": keys[label[linked]], "links": (alike @ rows["copies"].to_numpy(np.int64))[linked]})


def _links(docs: DataFrame, sets: DataFrame, buckets: DataFrame, runs: int, similarity: float) -> DataFrame:
    """(set_key, other, links) found in the buckets; a set may have several rows."""
    met = buckets.groupBy("set_key").agg(F.map_from_entries(F.collect_list(F.struct("run", "bucket"))).alias("_met"))
    wanted = sets.join(met, "set_key").select(
        "set_key",
        "copies",
        F.coalesce("first_doc", F.lit(NO_ID)).alias("_id"),
        "first_text",
        F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.element_at("_met", r), F.lit(0))).alias("met"),
    )
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("text_hash").alias("first_text"), "text")

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["tokens"] = [np.unique((shingles(t) >> np.uint64(32)).astype("<u4")).tobytes() for t in batch["text"]]
            yield batch[["set_key", "copies", "met", "tokens"]]

    held = stored(
        wanted.join(texts, ["_id", "first_text"])
        .select("set_key", "copies", "met", "text")
        .mapInPandas(tokens, "set_key binary, copies long, met array<long>, tokens binary")
    )
    blocks = F.ceil(F.col("size") / BUCKET).cast("int")
    placed = (
        buckets.withColumn("block", F.pmod(F.hash("set_key"), blocks))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("set_key", "run", "bucket", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    )
    group = ["run", "bucket", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rows: list[pd.DataFrame] = []

        def close() -> Iterator[pd.DataFrame]:
            if open_rows:
                rows = pd.concat(open_rows) if len(open_rows) > 1 else open_rows[0]
                first = rows.iloc[0]
                found = _compare(rows, int(first["run"]), similarity, first["low"] != first["high"])
                open_rows.clear()
                if found is not None:
                    yield found

        last = None
        for batch in batches:
            keys = batch[group].to_numpy()
            starts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(batch)]
            for begin, end in zip(starts[:-1], starts[1:]):
                if tuple(keys[begin]) != last:
                    yield from close()
                    last = tuple(keys[begin])
                open_rows.append(batch.iloc[begin:end])
        yield from close()

    return (
        placed.join(held, "set_key")
        .repartition(*group)
        .sortWithinPartitions(*group)
        .mapInPandas(compare, "set_key binary, other binary, links long")
    )


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, text_hash, class_id, n_links, copies, keeps_class.

    Documents are linked if the Jaccard similarity of their five-word shingle
    sets is at least `similarity`; a class is a connected group of links and
    is named by its smallest doc_id (null where all its ids are null).
    n_links counts the other documents linked to the row's own, copies
    included. keeps_class marks the class's first document. Texts under five
    words are alike only if equal; texts without words, null ones included,
    form one class. Other columns of `docs` are ignored.
    """
    runs = runs_needed(recall, similarity)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    sketched = stored(_sketch(docs, runs, LEVELS))
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_hash", "paths"))
    sets = stored(
        sketched.groupBy("set_key")
        .agg(F.count("*").alias("copies"), first.alias("first"), F.min("doc_id").alias("least_doc"))
        .select("set_key", "copies", "least_doc", F.col("first.id").alias("first_doc"), F.col("first.text_hash").alias("first_text"), F.col("first.paths").alias("paths"))
    )
    links = stored(_links(docs, sets, _buckets(sets, runs, LEVELS), runs, similarity))
    groups = connected_components(links, "set_key", "other").withColumnRenamed("node", "set_key")
    counted = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    classes = stored(
        sets.drop("paths")
        .join(groups, "set_key", "left")
        .join(counted, "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    named = classes.groupBy("component").agg(
        F.min("least_doc").alias("class_id"), F.min(F.struct("first_doc", "first_text", "set_key")).alias("keeper")
    )
    described = classes.join(named, "component").select(
        "set_key",
        "class_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "copies",
        "keeper",
    )
    return sketched.drop("paths").join(described, "set_key").select(
        "doc_id",
        "text_hash",
        "class_id",
        "n_links",
        "copies",
        (
            (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("keeper.first_doc")) & (F.col("text_hash") == F.col("keeper.first_text"))
        ).alias("keeps_class"),
    )


def deduplicate(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each near-duplicate class, with the columns of `docs`."""
    keepers = near_duplicates(docs, similarity).filter("keeps_class").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    keyed = set_aside(docs, "doc_id", "text").withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_hash": F.xxhash64("text")})
    first = Window.partitionBy("_id", "_hash").orderBy(F.lit(1))
    return keyed.join(keepers, ["_id", "_hash"]).withColumn("_n", F.row_number().over(first)).filter("_n = 1").select(*restored(docs.columns, "doc_id", "text"))
