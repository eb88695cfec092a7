"""Secret scans with corpus-wide ownership frequency.

Patterns find candidates with their positions. The values are then counted
over the whole corpus by the distinct owners and documents that hold them: a
value many owners share is a published example, one that a single owner or
two hold looks live. Opaque tokens without a telling key are reported only if
they look live.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import restored, set_aside, stored


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: matches whose value (a group of the pattern) has at least `least` characters."""

    kind: str
    regex: str
    group: int
    least: int
    certain: bool = True


PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", r"[0-9a-f]+", 0, 24),
    # Long mixed tokens; whether they are secrets is decided by who holds them.
    Pattern("opaque", r"[A-Za-z0-9+/_-]+", 0, 32, certain=False),
)
#: A value with a digit that at most this many owners hold looks live.
LIVE_OWNERS = 2
#: So does one of letters only that has at least this length, which few words have.
LONG_WORD = 16
#: Matches that are gone through together; appending to an array copies it, so short arrays keep the time linear.
BLOCK = 100
PLACEHOLDER = "[secret]"

SPAN = "struct<kind:string,rank:int,start:int,end:int,value:string>"


def _first_pass(pattern: Pattern) -> str:
    """The pattern for a quick test: as the pattern, with the least length where the value is the whole match."""
    return pattern.regex[:-1] + f"{{{pattern.least},}}" if pattern.group == 0 and "AKIA" not in pattern.regex else pattern.regex


def _walked(items: Column, step: Callable[[Column, Column], Column], made: str, finish: Callable[[Column], Column]) -> Column:
    """Go through an array in order with a state (at, out): a position, and an array of what was made so far.

    `finish` gets the last state, whose `out` holds one array for each block of items.
    """

    def blocks(items: Column) -> Column:
        last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
        return F.when(F.size(items) == 0, F.array(items)).otherwise(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK))))

    none = lambda kind: F.array().cast(f"array<{kind}>").alias("out")

    def block(state: Column, items: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none(made))
        return F.aggregate(items, start, step, lambda end: F.struct(end["at"].alias("at"), F.array_append(state["out"], end["out"]).alias("out")))

    start = F.struct(F.lit(0).alias("at"), none(f"array<{made}>"))
    # An array of one element gives the items a name, so that they are made once.
    return F.transform(F.array(items), lambda items: F.aggregate(blocks(items), start, block, finish))[0]


def _spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """Matches as structs with code point positions.

    The pieces between the matches come from splitting by the same pattern, so
    a match starts after all earlier pieces and matches.
    """
    regex = _first_pass(pattern)
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(regex), F.lit(pattern.group))
    lengths = F.transform(
        F.arrays_zip(F.split(text, regex, -1).alias("gap"), found.alias("match"), values.alias("value")),
        lambda x: F.struct(F.length(x["gap"]).alias("gap"), x["match"].alias("match"), x["value"].alias("value")),
    )
    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(
            F.lit(pattern.kind).alias("kind"), F.lit(rank).alias("rank"), begin.alias("start"), end.alias("end"), x["value"].alias("value")
        )
        good = x["match"].isNotNull() & (F.length(x["value"]) >= pattern.least)
        if not pattern.certain:
            good = good & x["value"].rlike("[0-9]") & x["value"].rlike("[A-Z]") & x["value"].rlike("[a-z]")
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))

    walked = _walked(lengths, step, SPAN, lambda state: F.flatten(state["out"]))
    return F.when(text.rlike(regex), walked).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidates(text: Column) -> Column:
    """All candidate spans of a text, by start and then kind; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    found = F.concat(*[_spans(text, p, i) for i, p in enumerate(PATTERNS)])
    return F.array_sort(
        found,
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["rank"] - b["rank"]),
    )


def ownership(found: DataFrame, owner: str, spans: str = "spans") -> DataFrame:
    """Distinct owners and documents of every candidate value, and whether it looks live.

    Rows are first reduced to distinct (value, owner) pairs, so a value in a
    third of all documents is counted by partial sums.
    """
    values = found.select(F.col(owner).alias("_owner"), F.explode(F.array_distinct(F.transform(spans, lambda s: s["value"]))).alias("value"))
    by_owner = values.groupBy("value", "_owner").agg(F.count(F.lit(1)).alias("_docs"))
    counted = by_owner.groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("_docs").alias("documents")
    )
    telling = F.col("value").rlike("[0-9]") | (F.length("value") >= LONG_WORD)
    return counted.withColumn("live", (F.col("owners") <= LIVE_OWNERS) & telling)


def scan(docs: DataFrame, text: str = "text", owner: str = "source", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the kept columns and `spans`, each with its owners count and a live flag.

    Certain kinds are always reported; opaque tokens only if they look live.
    Documents without text, and repeated rows, get rows of their own. A null
    owner counts as one owner.
    """
    found = stored(
        docs.select(*keep, F.col(owner).alias("_owner"), candidates(F.col(text)).alias("_spans"), F.monotonically_increasing_id().alias("_row"))
    )
    holders = ownership(found, "_owner", "_spans")
    one = found.select("_row", F.explode("_spans").alias("s")).withColumn("value", F.col("s.value"))
    certain = [p.kind for p in PATTERNS if p.certain]
    judged = (
        one.join(holders, "value")
        .filter(F.col("live") | F.col("s.kind").isin(certain))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("s.start", "s.rank", "s.end", "s.kind", "s.value", "owners", "live"))).alias("spans"))
    )
    return found.drop("_spans", "_owner").join(judged, "_row", "left").drop("_row")


def _without(text: Column, ranges: Column) -> Column:
    """The text with the placeholder in place of each range (start, end); ranges are sorted and may overlap."""

    def cut(letters: Column) -> Column:
        part = lambda start, end: F.array_join(F.slice(letters, start + 1, F.greatest(end - start, F.lit(0))), "")

        def step(state: Column, x: Column) -> Column:
            piece = F.concat(part(state["at"], x["start"]), F.lit(PLACEHOLDER))
            out = F.when(x["start"] >= state["at"], F.array_append(state["out"], piece)).otherwise(state["out"])
            return F.struct(F.greatest(state["at"], x["end"]).alias("at"), out.alias("out"))

        joined = lambda state: F.concat(F.array_join(F.flatten(state["out"]), ""), part(state["at"], F.size(letters)))
        return _walked(ranges, step, "string", joined)

    return F.transform(F.array(F.split(text, "")), cut)[0]


def redact(docs: DataFrame, text: str = "text", owner: str = "source") -> DataFrame:
    """Replace live-looking values by a placeholder, where they were found as secrets.

    The same characters elsewhere, shared examples, clean documents and null
    texts stay as they are. All rows and columns stay. Only documents with
    candidates take part in the joins; they are matched by a digest of their
    text, which equal texts share.
    """
    key = F.sha2(F.col(text), 256)
    names = restored(docs.columns, text, owner)
    marked = set_aside(docs, text, owner).withColumn("_spans", candidates(F.col(text)))
    found = stored(marked.filter(F.size("_spans") > 0).select(F.col(owner).alias("_owner"), "_spans", key.alias("_key")))
    live = ownership(found, "_owner", "_spans").filter("live")
    # A value is the end of its match.
    ends = F.transform("_spans", lambda s: F.struct(s["value"].alias("value"), (s["end"] - F.length(s["value"])).alias("start"), s["end"].alias("end")))
    ranges = (
        found.select("_key", F.explode(ends).alias("s"))
        .select("_key", "s.*")
        .join(live, "value")
        .groupBy("_key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_live"))
    )
    held = marked.filter(F.size("_spans") > 0).drop("_spans").withColumn("_key", key).join(ranges, "_key", "left")
    cleaned = F.when(F.col("_live").isNull(), F.col(text)).otherwise(_without(F.col(text), F.col("_live")))
    clean = marked.filter(F.size("_spans") == 0)
    return clean.select(*names).unionByName(held.withColumn(text, cleaned).select(*names))
