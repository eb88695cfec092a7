"""Quality rules: a threshold table compiled into one projection of text measures.

Every measure is a built-in expression, so the whole verdict is a single
select over the scan. A word is a run of characters other than space, tab,
line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the and of to in is that for it as was with on be by this are from or an "
    "le la les de des du et un une en est que qui pour dans au par sur avec "
    "der die das und ein eine ist von mit nicht den dem zu sich auf im "
    "el los las y del se por con para su es al lo"
).split()
STOP_FORMS = [form for word in STOP_WORDS for form in (word, word.capitalize())]


@dataclass(frozen=True)
class Rule:
    """A measure must lie within [low, high]; either end may be open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None

    def failed(self) -> Column:
        value = F.col(self.measure)
        sides = [value < self.low] if self.low is not None else []
        sides += [value > self.high] if self.high is not None else []
        out = sides[0]
        for side in sides[1:]:
            out = out | side
        return F.coalesce(out, F.lit(False))


RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 12.0),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.05, None),
    Rule("repeated_lines", "dup_line_share", None, 0.3),
    Rule("shouting", "exclamations_per_word", None, 0.3),
)


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and use it in `body`, also inside nested lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _repeat_words(windows: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice, from the windows' hashes.

    Sorting (hash, position) puts equal windows side by side, which keeps the
    work near linear in the length of the text.
    """

    def covered(places: Column) -> Column:
        gaps = F.transform(
            places, lambda p, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), p - F.get(places, i - 1)))
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(ranked: Column) -> Column:
        same = lambda w, other: F.coalesce(w["h"] == other["h"], F.lit(False))
        found = F.filter(ranked, lambda w, i: same(w, F.get(ranked, i - 1)) | same(w, F.get(ranked, i + 1)))
        return F.sort_array(F.transform(found, lambda w: w["i"]))

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = _let(_let(ranked, repeated), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), counted).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the text measures to `docs`. A null text has no words and all counts 0."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    windows = _let(
        F.col("_words"),
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)),
        ),
    )
    ratio = lambda part, base: F.when(F.col(base) > 0, F.col(part) / F.col(base)).otherwise(F.lit(0.0))
    return (
        docs.withColumns({"_words": words, "_lines": lines})
        .withColumn("_windows", windows)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(_without(whole, WHITE)).cast("long"),
                "n_symbols": F.regexp_count(whole, F.lit(f"[{SYMBOLS}]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": _repeat_words(F.col("_windows")),
                "n_exclamations": (F.length(whole) - F.length(_without(whole, "!"))).cast("long"),
                "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(STOP_FORMS))).cast("long"),
            }
        )
        .withColumns(
            {
                "mean_word_chars": ratio("word_chars", "n_words"),
                "symbols_per_word": ratio("n_symbols", "n_words"),
                "stop_word_share": ratio("n_stop_words", "n_words"),
                "dup_line_share": ratio("n_dup_lines", "n_lines"),
                "exclamations_per_word": ratio("n_exclamations", "n_words"),
            }
        )
        .drop("_words", "_lines", "_windows")
    )


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add base_failed, failed_rules and kept to measured documents."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    named = F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]))
    return measured.withColumns({"base_failed": base, "failed_rules": named}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
