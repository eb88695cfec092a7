"""Learned document quality: random Fourier features, ridge regression, isotonic calibration.

A document becomes a short vector of statistics of its whole text. Random
Fourier features of that vector approximate a Gaussian kernel, so a linear fit
on them is a kernel fit. Its normal equations are sums over rows: every
partition adds up its own, and only the totals reach the driver, whose size
does not depend on the data. Isotonic regression turns the scores of labelled
rows that the fit has not seen into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that prose rarely holds, and the usual marks of prose.
SYMBOLS, MARKS = "#$%&*+/<=>@\\^_`{|}~", ".,;:'\"()-?"
STATISTICS = [
    "log_chars", "letters", "upper", "digits", "spaces", "line_breaks", "symbols", "marks", "exclamations", "entropy",
    "word_length", "distinct_words", "repeated_neighbours", "commonest_word", "repeated_lines", "one_letter_words",
]  # fmt: off
#: Random features, and the kernel's width in standard deviations of one statistic.
FEATURES, WIDTH = 384, 4.0
#: Weight of the ridge penalty for each labelled row.
PENALTY = 1e-4
#: Scores are calibrated in so many steps, and on one labelled row in so many.
STEPS, CALIBRATED = 2000, 5


def _bytes_of(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_KINDS = np.stack(
    [
        np.array([chr(b).isalpha() if b < 128 else b >= 192 for b in range(256)]),
        np.array([b < 128 and chr(b).isupper() for b in range(256)]),
        _bytes_of("0123456789"),
        _bytes_of(" \t"),
        _bytes_of("\n"),
        _bytes_of(SYMBOLS),
        _bytes_of(MARKS),
        _bytes_of("!"),
    ]
).astype(float)


def statistics(text: str | None) -> list[float]:
    """The statistics of one whole text, in the order of STATISTICS; a null text counts as empty."""
    text = text or ""
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    held = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    shares = held / max(held.sum(), 1)
    kinds = _KINDS @ held / max(len(text), 1)
    kinds[1] /= max(kinds[0], 1e-9)
    used = shares[shares > 0]
    count, times = max(len(words), 1), Counter(words)
    return [
        float(np.log1p(len(text))),
        *kinds.tolist(),
        -float(used @ np.log(used)),
        min(sum(map(len, words)) / count, 40.0),
        # Long texts repeat more words; the ratio of logarithms hardly depends on the length.
        float(np.log1p(len(times)) / np.log1p(count)),
        sum(map(eq, words, words[1:])) / count,
        max(times.values(), default=0) / count,
        1 - len(set(lines)) / max(len(lines), 1),
        sum(n for word, n in times.items() if len(word) == 1) / count,
    ]


def measure(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """Add the statistics of every text."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics, na_action=None)

    return docs.withColumn(into, measured(F.col(text)))


@dataclass
class QualityModel:
    """Random directions, the ridge weights on them, and the calibration's steps."""

    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def features(self, measured: pd.Series) -> np.ndarray:
        """Random Fourier features, with a constant as the last one."""
        waves = np.cos(np.stack(measured.to_list()) @ self.directions + self.phases)
        return np.c_[waves * np.sqrt(2 / len(self.phases)), np.ones(len(waves))]

    def raw(self, measured: pd.Series) -> np.ndarray:
        return self.features(measured) @ self.weights

    def probability(self, measured: pd.Series) -> np.ndarray:
        return np.interp(self.raw(measured), self.scores, self.probabilities).clip(0, 1)


def _normal_equations(rows: DataFrame, model: QualityModel) -> np.ndarray:
    """The sum of z z' over all rows, where z is a row's features followed by its label."""

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(model.weights) + 1,) * 2)
        for batch in batches:
            for begin in range(0, len(batch), 4096):
                part = batch.iloc[begin : begin + 4096]
                z = np.c_[model.features(part["statistics"]), part["label"]]
                total += z.T @ z
        yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": parts["line"].iloc[:1], "sums": [np.sum(parts["sums"].to_list(), axis=0)]})

    fields = "line int, sums array<double>"
    lines = rows.select("statistics", "label").mapInPandas(added, fields).groupBy("line").applyInPandas(merged, fields)
    found = lines.toPandas().sort_values("line")["sums"].to_list()
    return np.stack(found) if found else np.zeros((len(model.weights) + 1,) * 2)


def fit(rows: DataFrame, seed: int = 1) -> QualityModel:
    """Learn from rows with `statistics` and a `label` from 0 to 1; rows where either is null don't count.

    One row in five, chosen by a hash of its statistics, is kept out of the fit
    and calibrates the scores, so copies of a text are always on one side.
    Without any labelled row every score is 0.5.
    """
    rows = rows.filter(F.col("statistics").isNotNull() & F.col("label").isNotNull())
    spread = [f(F.get("statistics", i)).alias(f"{f.__name__}_{i}") for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]
    found = np.array([x or 0 for x in rows.agg(*spread).first()], float).reshape(2, -1)
    # A statistic that never varies tells nothing; dividing by 1 keeps it harmless.
    middle, width = found[0], np.where(found[1] > 1e-9, found[1], 1)
    random = np.random.default_rng(seed)
    directions = random.standard_normal((len(STATISTICS), FEATURES)) / WIDTH / width[:, None]
    phases = random.uniform(0, 2 * np.pi, FEATURES) - middle @ directions
    half = np.array([0.5])
    model = QualityModel(directions, phases, np.zeros(FEATURES + 1), half, half)
    aside = F.pmod(F.xxhash64("statistics"), F.lit(CALIBRATED)) == 0
    sums = _normal_equations(rows.filter(~aside), model)
    count = sums[-2, -2]
    if not count:
        return model
    penalty = np.eye(FEATURES + 1) * PENALTY * count
    penalty[-1, -1] = 0
    model.weights = np.linalg.solve(sums[:-1, :-1] + penalty, sums[:-1, -1])

    @F.pandas_udf("double")
    def raw(measured: pd.Series) -> pd.Series:
        return pd.Series(model.raw(measured))

    step = F.round(F.greatest(F.least(raw("statistics"), F.lit(2.0)), F.lit(-1.0)) * STEPS / 3)
    steps = rows.filter(aside).groupBy((step * 3 / STEPS).alias("score")).agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("rows"))
    # At most STEPS + 1 rows, whatever the size of the table.
    known = rows.sparkSession.createDataFrame(steps.toPandas(), steps.schema)
    if known.isEmpty():
        model.scores, model.probabilities = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        return model
    steady = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="rows").fit(known)
    model.scores, model.probabilities = steady.boundaries.toArray(), steady.predictions.toArray()
    return model


def score(measured: DataFrame, model: QualityModel, into: str = "score") -> DataFrame:
    """Add the probability that a document's label is 1, from its `statistics`."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(found: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probability(found))

    return measured.withColumn(into, probability("statistics"))
