"""Balanced shards that keep linked documents together, by label propagation under quotas.

Documents with the same link value are neighbours. All start with the label of
a shard dealt by a hash. In each round the documents that have no place yet
adopt the label most common among their neighbours, of the shards with room for
all of them; the shard's quota admits larger groups first. Only a group that no
shard has room for is spread: as many as fit adopt the label, and the rest look
for the next one in the following round. Documents without neighbours then fill
the shards up, so that their row counts differ by one at most.

Neighbours are alike to the vote, so the rounds work on one row per group with
its labels counted, and the documents take their places in one join at the end.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import restored, running_totals, set_aside, stored

#: Parts that the documents of one group are numbered in.
PARTS = 64


def _pick(number, bounds: list[int]):
    """The index of the range that a number falls into, given the ranges' ends."""
    out = F.lit(len(bounds) - 1)
    for shard in range(len(bounds) - 2, -1, -1):
        out = F.when(number < bounds[shard], shard).otherwise(out)
    return out


def _rank(size: Column) -> Column:
    """Lower for larger groups, in steps of a fifth of the size."""
    return -F.floor(4 * F.log2(size)).cast("int")


def _adopted(waiting: DataFrame, room: list[int]) -> DataFrame:
    """Each group's most common label among the shards with room for it (`_home`), and how many documents may adopt it."""
    widest = max(room)
    wanted = F.least("_left", F.lit(widest))
    shards = [
        F.when(F.lit(r) >= wanted, F.struct(F.get("_labels", F.lit(s)).alias("votes"), F.lit(r).cast("long").alias("room"), F.lit(s).alias("at")))
        for s, r in enumerate(room)
        if r
    ]
    best = waiting.withColumn("_best", F.array_max(F.array(*shards)))
    wishes = best.withColumns({"_home": F.col("_best.at"), "_room": F.col("_best.room"), "_wanted": wanted, "_rank": _rank(F.col("_left"))})
    queued = running_totals(wishes.drop("_best"), ["_home"], ["_link"], "_before", F.col("_wanted"), rank=F.col("_rank"))
    free = F.greatest(F.col("_room") - F.col("_before"), F.lit(0))
    part = F.when(F.col("_left") > widest, F.least("_wanted", free)).otherwise(F.lit(0))
    return queued.withColumn("_taken", F.when(free >= F.col("_wanted"), F.col("_wanted")).otherwise(part)).drop("_before", "_wanted", "_room")


def _propagate(groups: DataFrame, room: list[int]) -> tuple[list[DataFrame], list[int]]:
    """Places of all groups, as (_link, _end, _home) for the documents before `_end`, and the room that is left.

    A round counts only down to the size of the largest group it turned away,
    so smaller groups never take the places that a larger one needs. The first
    group at every shard always finds room, hence each round places some.
    """
    waiting, places = groups.withColumn("_placed", F.lit(0).cast("long")), []
    while True:
        decided = stored(_adopted(waiting, room))
        rest = F.col("_left") - F.col("_taken")
        sums = decided.groupBy("_home", "_rank").agg(F.sum("_taken").alias("taken"), F.min(F.when(rest > 0, _rank(rest))).alias("refused")).collect()
        refused = [r["refused"] for r in sums if r["refused"] is not None]
        last = min(refused, default=0)
        for r in sums:
            if r["_rank"] <= last:
                room[r["_home"]] -= r["taken"]
        taken = F.when(F.col("_rank") <= last, F.col("_taken")).otherwise(F.lit(0))
        now = decided.withColumns({"_placed": F.col("_placed") + taken, "_left": F.col("_left") - taken, "_taken": taken})
        places.append(now.filter("_taken > 0").select("_link", F.col("_placed").alias("_end"), "_home"))
        if not refused:
            return places, room
        waiting = now.filter("_left > 0").select("_link", "_left", "_labels", "_placed")


def cut_links(sharded: DataFrame, link: str) -> int:
    """Pairs of rows with the same link value that lie on different shards."""
    held = sharded.filter(F.col(link).isNotNull()).groupBy(link, "shard").agg(F.count("*").cast("decimal(38,0)").alias("n"))
    pairs = held.groupBy(link).agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("cut"))
    return int(pairs.agg(F.sum("cut")).first()[0] or 0)


def balanced_shards(rows: DataFrame, link: str, order: list[str], shards: int = 8) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 within the shard).

    `order` names columns that tell most rows apart; rows equal in them may
    swap places. A null link has no neighbours. Only sums per shard and size
    step reach the driver. Other columns stay; own columns named shard or slot
    are replaced. An empty table gives an empty one.
    """
    used = list(dict.fromkeys([link, *order]))
    names = restored([c for c in rows.columns if c not in ("shard", "slot")], *used)
    rows = stored(set_aside(rows, *used).withColumn("_part", F.pmod(F.xxhash64(*order, F.lit("part")), F.lit(PARTS))))
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    label = F.pmod(F.xxhash64(*order, F.lit("label")), F.lit(shards))
    groups = (
        rows.filter(F.col(link).isNotNull())
        .groupBy(F.col(link).alias("_link"))
        .agg(F.count("*").alias("_left"), F.array(*[F.count_if(label == s) for s in range(shards)]).alias("_labels"))
        .filter("_left > 1")
    )
    places, room = _propagate(groups, room) if total else ([groups.select("_link", F.col("_left").alias("_end"), F.lit(0).alias("_home"))], room)
    every = places[0]
    for more in places[1:]:
        every = every.unionByName(more)
    ranges = every.groupBy("_link").agg(F.array_sort(F.collect_list(F.struct("_end", "_home"))).alias("_ranges"))
    # A group's documents are numbered in parts, so the largest group is spread over many tasks.
    before = Window.partitionBy("_link").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(F.col(link).alias("_link"), "_part").agg(F.count("*").alias("_size")).join(ranges, "_link")
    parts = parts.select("_link", F.col("_part").alias("_of"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"), "_ranges")
    within = F.row_number().over(Window.partitionBy(link, "_part").orderBy(*order)) - 1
    numbered = rows.withColumn("_within", within)
    joined = numbered.join(parts, (numbered[link] == parts["_link"]) & (F.col("_part") == F.col("_of")), "left")
    home = F.get(F.filter("_ranges", lambda r: r["_end"] > F.col("_start") + F.col("_within")), F.lit(0))["_home"]
    seated = stored(joined.withColumn("_home", home).drop("_link", "_of", "_start", "_within", "_ranges", "_part"))
    loose = running_totals(seated.filter("_home is null").withColumn("_all", F.lit(0)), ["_all"], order, "_place")
    both = seated.filter("_home is not null").withColumnRenamed("_home", "shard").unionByName(
        loose.withColumn("shard", _pick(F.col("_place"), list(accumulate(room)))).drop("_home", "_all", "_place")
    )
    return running_totals(both, ["shard"], order, "slot").select(*names, "shard", "slot")
