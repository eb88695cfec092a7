"""Language identification by mixture inference over character n-grams.

Each language is a distribution over hashed letter trigrams, counted from
labelled documents. A document is read as a mixture of languages:
expectation-maximisation estimates the proportions, and a language joins the
document's set only if the gain in log-likelihood beats a penalty that grows
with the document. The language with the largest proportion is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trigrams are hashed to this many cells.
CELLS = 1 << 15
UNKNOWN = "und"
#: Name of the share of a text that no learned language explains.
OTHER = "other"
#: Shorter texts, in trigrams, say too little to be called foreign.
LEAST_FOREIGN = 50


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_cells(text: str | None) -> np.ndarray:
    """Hashed trigrams of the lower-case letters; other characters count as one space."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64)
    points = np.where(letter, points, 32)
    points = points[letter | np.r_[True, letter[:-1]]].astype(np.uint32)
    mixed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(17)).astype(np.int64)


@dataclass
class Model:
    languages: list[str]
    logs: np.ndarray  # languages x cells
    background: bool = False

    def with_background(self) -> Model:
        """The model with one more component, in which all trigrams are as likely; it stands for unlearned languages."""
        flat = np.full((1, CELLS), -np.log(CELLS))
        return Model(self.languages, np.r_[self.logs, flat], True)

    def mixture(self, text: str | None, rounds: int = 12, penalty: float = 3.0) -> list[tuple[str, float]]:
        """Languages of a text with their shares, largest first; empty without letters or languages."""
        cells = trigram_cells(text)
        if not len(cells) or not self.languages:
            return []
        counts = np.bincount(cells, minlength=CELLS)
        seen = np.flatnonzero(counts)
        counts = counts[seen].astype(float)
        logs = self.logs[:, seen]
        top = logs.max(axis=0)
        likely = np.exp(logs - top)
        n = counts.sum()

        def fit(rows: np.ndarray) -> tuple[np.ndarray, float]:
            part, share = likely[rows], np.full(len(rows), 1 / len(rows))
            for _ in range(rounds if len(rows) > 1 else 0):
                share = share * (part @ (counts / (share @ part))) / n
            return share, float(counts @ np.log(share @ part))

        names = [*self.languages, OTHER]
        order = np.argsort(-fit(np.arange(len(self.languages)))[0], kind="stable")
        best = (np.ones(1), fit(order[:1])[1])
        for k in range(2, len(order) + 1):
            share, fits = fit(order[:k])
            if fits - best[1] <= penalty * np.log(n + 1):
                break
            best = (share, fits)
        if self.background and n >= LEAST_FOREIGN:
            # Like any other component it has to pay for itself.
            with_other = np.r_[order[: len(best[0])], len(self.languages)]
            share, fits = fit(with_other)
            if fits - best[1] > penalty * np.log(n + 1):
                best, order = (share, fits), with_other
        found = sorted(zip(best[0], order), key=lambda x: (-x[0], x[1]))
        return [(names[i], float(min(1.0, share))) for share, i in found]


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Fit trigram distributions on all labelled documents.

    Rows without text or label are left out. What reaches the driver is one
    count per language and cell, whatever the number of documents.
    """
    labelled = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("label"), F.col(text).alias("body")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, body in zip(batch["label"], batch["body"]):
                if label not in totals:
                    totals[label] = np.zeros(CELLS, np.int64)
                totals[label] += np.bincount(trigram_cells(body), minlength=CELLS)
        for label, cells in totals.items():
            at = np.flatnonzero(cells)
            yield pd.DataFrame({"label": label, "cell": at, "n": cells[at]})

    counted = labelled.mapInPandas(count, "label string, cell long, n long")
    found = counted.groupBy("label", "cell").agg(F.sum("n").alias("n")).toPandas()
    if found.empty:
        return Model([], np.zeros((0, CELLS)))
    languages = sorted(found["label"].unique())
    counts = np.zeros((len(languages), CELLS))
    counts[found["label"].map({k: i for i, k in enumerate(languages)}).to_numpy(int), found["cell"].to_numpy(int)] = found["n"]
    smooth = counts + 0.5
    return Model(languages, np.log(smooth / smooth.sum(axis=1, keepdims=True)))


def predict(docs: DataFrame, model: Model, text: str | Column = "text", into: str = "language") -> DataFrame:
    """Add a struct (lang, score, mixture, known): the main language, its share, every language with its share, and the learned ones' share.

    A text that is null or has no letter gets `und` with scores 0 and an empty mixture.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, mixture string, known double")
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            found = [known.mixture(t) for t in texts]
            yield pd.DataFrame(
                {
                    "lang": [f[0][0] if f else UNKNOWN for f in found],
                    "score": [f[0][1] if f else 0.0 for f in found],
                    "mixture": [",".join(f"{k}:{v:.3f}" for k, v in f) for f in found],
                    "known": [float(sum(v for k, v in f if k != OTHER)) for f in found],
                }
            )

    return docs.withColumn(into, infer(F.col(text) if isinstance(text, str) else text))
