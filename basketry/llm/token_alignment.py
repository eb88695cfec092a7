"""Alignment of two tokenizers' tokens over the bytes of the same text.

Both tokenizers cut the same bytes. For each token start, an as-of merge finds
the other side's token that covers it; both directions together give all
overlaps. Where two overlapping tokens end together they are linked, and their
end closes a group: the smallest run of tokens that covers the same bytes on
both sides.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are aligned together, about; a longer text is aligned alone.
TOGETHER = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is visible, else the next from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE vocabulary; the strings of special tokens are ordinary text."""

    def __init__(self, definition: str):
        import tiktoken

        model, letters = json.loads(definition), byte_letters()
        special = {t["content"] for t in model["added_tokens"]}
        tokens = {bytes(map(letters.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        # Merging by rank is the same as merging by id where merges were numbered in order.
        merged = [model["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids are not in the order of its merges")
        self.bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.bytes[i] = token
        name = hashlib.sha256(definition.encode()).hexdigest()
        self.library = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return self.library.encode_to_numpy(text, disallowed_special=()).view(np.int32)


class Pieces:
    """A sentence-piece vocabulary, which puts a space before each text by itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def encode(self, text: str) -> np.ndarray:
        """No tokens if they don't spell the text, as where the vocabulary replaces characters."""
        ids = self.library.encode(text[1:])
        return np.array(ids if b"".join(map(self.bytes.__getitem__, ids)) == text.encode() else [], np.int32)


class Aligner:
    def __init__(self, first: str, second: bytes):
        self.sides = [ByteLevel(first), Pieces(second)]
        self.lengths = [np.array(list(map(len, side.bytes)), np.int64) for side in self.sides]
        # Written ids, followed by what comes between two tokens, at the end of a side, and at the end of a group.
        self.written = [
            {mark: np.array([f"{i}{mark}" for i in range(len(side.bytes))], object) for mark in marks}
            for side, marks in zip(self.sides, (",|", ",;"))
        ]
        # A link is both ids in one number, each in half of its bits.
        self.link_type = np.dtype("<u4" if max(map(len, self.lengths)) <= 1 << 16 else "<u8")

    def align(self, texts: list[str]) -> pd.DataFrame:
        """One row per text: token, group and link counts, the groups and the links."""
        none = np.empty(0, np.int32)
        tokens = [[side.encode(t) if t else none for t in texts] for side in self.sides]
        tokens[0] = [a if len(b) else none for a, b in zip(*tokens)]
        counts = [np.array(list(map(len, found)), np.int64) for found in tokens]
        sides = []
        for found, count, length in zip(tokens, counts, self.lengths):
            ids = np.concatenate(found)
            end = np.cumsum(length[ids])
            at = np.arange(len(ids))
            sides.append(pd.DataFrame({"doc": np.repeat(np.arange(len(texts)), count), "start": end - length[ids], "end": end, "id": ids, "at": at}))
        return self._grouped(*sides, *counts)

    def _grouped(self, a: pd.DataFrame, b: pd.DataFrame, n_a: np.ndarray, n_b: np.ndarray) -> pd.DataFrame:
        # Offsets go on from one document to the next, so both sides are in order.
        keys = ["doc", "start"]
        over = pd.merge_asof(a[keys], b[[*keys, "at"]], on="start", by="doc")["at"].to_numpy()
        under = pd.merge_asof(b[keys], a[[*keys, "at"]], on="start", by="doc")["at"].to_numpy()
        end_a, end_b = a["end"].to_numpy(), b["end"].to_numpy()
        # Where both start together, the first direction has the pair already.
        later = b["start"].to_numpy() > a["start"].to_numpy()[under]
        pairs_a = np.r_[np.arange(len(a)), under[later]]
        pairs_b = np.r_[over, np.flatnonzero(later)]
        linked = end_a[pairs_a] == end_b[pairs_b]
        link_a, link_b = np.sort(pairs_a[linked]), np.sort(pairs_b[linked])
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[link_a], last_b[link_b] = True, True
        ids_a, ids_b = a["id"].to_numpy(), b["id"].to_numpy()
        # A token's place in the written groups: after all of its own side before it, and the other side's of earlier groups, or of its own as well.
        before_b, before_a = np.r_[0, link_b + 1], np.r_[0, link_a + 1]
        place_a = np.arange(len(a)) + before_b[np.cumsum(last_a) - last_a]
        place_b = np.arange(len(b)) + before_a[np.cumsum(last_b) - last_b + 1]
        written = np.empty(len(a) + len(b), object)
        for place, ids, last, words in ((place_a, ids_a, last_a, self.written[0]), (place_b, ids_b, last_b, self.written[1])):
            plain, closing = words.values()
            written[place[~last]], written[place[last]] = plain[ids[~last]], closing[ids[last]]
        links = (ids_a[link_a].astype(np.uint64) << np.uint64(4 * self.link_type.itemsize) | ids_b[link_b].astype(np.uint64)).astype(self.link_type)
        ends = np.cumsum(n_a + n_b)
        linked = np.r_[0, np.cumsum(last_a)][np.r_[0, np.cumsum(n_a)]]
        words, size = written.tolist(), links.itemsize
        raw = links.tobytes()
        return pd.DataFrame(
            {
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": np.diff(linked),
                "groups": ["".join(words[i:j])[:-1] for i, j in zip(np.r_[0, ends].tolist(), ends.tolist())],
                "links": [raw[size * i : size * j] for i, j in zip(linked.tolist(), linked[1:].tolist())],
            }
        )


_ALIGNERS: dict[str, Aligner] = {}
#: What `align` adds.
FIELDS = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups": "string", "links": "binary"}


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    begin = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > TOGETHER:
            yield begin, i
            begin, held = i, 0
        held += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def align(docs: DataFrame, byte_level_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and of a sentence-piece one (B) in every text.

    Both see the text with a space before it. Adds n_a and n_b (tokens),
    n_groups, groups (as `a1,a2|b1;a3|b2,b3`, ids in order) and links (each a
    number with A's id in the upper half of its bits and B's in the lower,
    little-endian). A text that is null or empty, or whose tokens don't spell
    it byte by byte, has no tokens: zeros, no groups and no links. All columns
    stay; own columns with the new names are replaced. The vocabularies are
    read where the query is planned (below 3 MB).
    """
    with open(byte_level_path, encoding="utf-8") as first, open(pieces_path, "rb") as second:
        definitions = first.read(), second.read()
    key = hashlib.sha256(definitions[0].encode() + definitions[1]).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(definitions)
    docs = docs.drop(*FIELDS)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _ALIGNERS:
            _ALIGNERS[key] = Aligner(*shared.value)
        for batch in batches:
            texts = [f" {t}" if t else "" for t in batch.column(text).to_pylist()]
            for begin, end in _slices(texts):
                found = pa.RecordBatch.from_pandas(_ALIGNERS[key].align(texts[begin:end]), preserve_index=False)
                own = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*own.columns, *found.columns], [*own.schema.names, *found.schema.names])

    schema = StructType([*docs.schema.fields])
    for name, kind in FIELDS.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(aligned, schema)


def _numbers(links: list[bytes], counts: pd.Series) -> np.ndarray:
    """All links in a row; their width follows from a row's bytes and its number of links."""
    width = next((len(raw) // n for raw, n in zip(links, counts) if n), 4)
    return np.frombuffer(b"".join(links), f"<u{width}").astype(np.uint64) if width == 8 else np.frombuffer(b"".join(links), "<u4")


def with_counts(aligned: DataFrame) -> DataFrame:
    """Add what the whole corpus says about each document's links.

    A pair's count is how many links of all documents hold it. Adds n_links,
    n_best (links whose count is the highest of their B id, ties included) and
    count_sum (the counts of all links together). `aligned` is read twice, so
    it is best a stored table.

    Two linked tokens end at the same byte, so the shorter one is the end of the
    longer one. There are thus no more pairs than bytes in both vocabularies,
    however large the corpus is, and the table of counts can go to every task.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = _numbers(batch["links"].to_list(), batch["n_groups"])
            pairs, n = np.unique(links, return_counts=True)
            half = np.uint64(4 * links.itemsize)
            pairs = pairs.astype(np.uint64)
            yield pd.DataFrame({"a": pairs >> half, "b": pairs & (np.uint64(1) << half) - np.uint64(1), "n": n}).astype("int64")

    pairs = aligned.select("links", "n_groups").mapInPandas(counted, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    known = pairs.toPandas().sort_values(["a", "b"])
    best = (known["n"] == known.groupby("b")["n"].transform("max")).to_numpy()
    shared = aligned.sparkSession.sparkContext.broadcast((known["a"].to_numpy(np.uint64), known["b"].to_numpy(np.uint64), known["n"].to_numpy(), best))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def usual(links: pd.Series, n_groups: pd.Series) -> pd.DataFrame:
        a, b, n, best = shared.value
        numbers = _numbers(links.to_list(), n_groups)
        at = np.searchsorted((a << np.uint64(4 * numbers.itemsize) | b).astype(numbers.dtype), numbers)
        ends = np.r_[0, np.cumsum(n_groups)].astype(np.int64)
        sums = [np.diff(np.r_[0, np.cumsum(values[at])][ends]) for values in (n, best)]
        return pd.DataFrame({"n_links": np.diff(ends), "n_best": sums[1], "count_sum": sums[0]})

    return aligned.withColumn("_usual", usual("links", "n_groups")).select("*", "_usual.*").drop("_usual")
