"""Packing of tokenised documents into full sequences of related text.

Documents are first dealt to shards by content, so that related ones from the
whole corpus meet. Within a shard an inverted index with BM25
weights returns, for the document that opens a sequence, its nearest unused
neighbours; they fill the rest of the window, best first. The one that does
not fit is cut there and opens the next sequence. What is left at the end of a
task goes into sequences whose lengths are powers of two, so no sequence needs
padding.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.content_tree import ContentTree, Vectors
from basketry.llm.tables import stored

WINDOW = 4096
#: Tokens per index shard, about; a task that gets over twice as many indexes them in turns, which bounds its memory.
SHARD_TOKENS = 1 << 22
#: Documents that the content tree learns from: so many for each shard, and so many at least.
SAMPLED, LEAST_SAMPLED = 16, 2000
END_OF_DOCUMENT = 2
#: Distinct words a worker remembers before it starts anew (about 200 MB).
REMEMBERED = 1_000_000
#: Marks that the vocabulary always splits from a letter before them; an apostrophe may open a suffix.
MARKS = r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""


class WordTokenizer:
    """Token ids of whole texts, with every distinct word tokenised once.

    The vocabulary's pre-tokens never span white space, so a text's ids are
    those of its words in a row. New words made of letters only go through the
    library together, and their ids are told apart by the end-of-word tokens.
    Marks after a word are tokens of their own, so `word,` is `word` and `,`.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        vocabulary = self.library.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}
        # Separators that Python takes for white space but the vocabulary does not.
        self.odd = re.compile("[\x1c-\x1f]").search

    def _words(self, text: str) -> list[str]:
        return re.split("[ \t\n\r\f\v]+", text) if self.odd(text) else text.split()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        stems = {w: w.rstrip(MARKS) for w in words}
        plain = list({stem for stem in stems.values() if stem.isalpha() and stem not in self.known})
        for begin in range(0, len(plain), 2000):
            part = plain[begin : begin + 2000]
            ids = self._ids(" ".join(part))
            ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(ends) == len(part):
                raw = ids.tobytes()
                self.known.update(zip(part, (raw[i:j] for i, j in zip([0, *ends], ends))))
        for word, stem in stems.items():
            if word not in self.known:
                self.known[word] = self._marked(word, stem) if stem in self.known and stem.isalpha() else self._ids(word).tobytes()

    def _marked(self, word: str, stem: str) -> bytes:
        marks = word[len(stem) :]
        if marks not in self.known:
            self.known[marks] = self._ids(marks).tobytes()
        return self.known[stem] + self.known[marks]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        split = [self._words(t) for t in texts]
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            new = words
        self._learn(new)
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, words)), "<u4") for words in split]


class Bm25Index:
    """Inverted index over one shard's documents."""

    def __init__(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        found = [np.unique(d, return_counts=True) for d in documents]
        self.n = len(documents)
        owner = np.repeat(np.arange(self.n), [len(t) for t, _ in found])
        term, times = np.concatenate([t for t, _ in found]), np.concatenate([c for _, c in found])
        order = np.argsort(term, kind="stable")
        self.terms, begin, held = np.unique(term[order], return_index=True, return_counts=True)
        self.ends = np.r_[begin, len(term)]
        rarity = np.log((self.n - held + 0.5) / (held + 0.5))
        size = np.array([len(d) for d in documents], float)
        norm = k1 * (1 - b + b * size / max(size.mean(), 1))
        weight = times * (k1 + 1) / (times + norm[owner])
        self.owner = owner[order]
        self.weight = weight[order] * np.repeat(np.maximum(rarity, 0), held)
        self.rarity = rarity

    def neighbours(self, document: np.ndarray) -> np.ndarray:
        """Documents that share rare terms with the given one, best first."""
        at = np.searchsorted(self.terms, np.unique(document))
        at = at[self.rarity[at] > 0]
        if not len(at):
            return np.empty(0, np.int64)
        held = [slice(i, j) for i, j in zip(self.ends[at].tolist(), self.ends[at + 1].tolist())]
        score = np.bincount(np.concatenate([self.owner[h] for h in held]), np.concatenate([self.weight[h] for h in held]), self.n)
        hit = np.flatnonzero(score)
        return hit[np.argsort(-score[hit], kind="stable")]


class Packer:
    """Fills windows one after the other; keeps the open one between shards."""

    def __init__(self, first_sequence: int, window: int):
        self.sequence, self.window = first_sequence, window
        self.open: list[tuple] = []
        self.used = 0
        self.done: list[tuple] = []

    def _close(self) -> None:
        self.done += [(*piece, self.sequence, offset) for piece, offset in self.open]
        self.sequence, self.open, self.used = self.sequence + 1, [], 0

    def _put(self, doc, ids: np.ndarray, start: int, end: int) -> None:
        self.open.append(((doc, start, ids[start:end].tobytes(), end - start, len(ids)), self.used))
        self.used += end - start
        if self.used == self.window:
            self._close()

    def add(self, doc, ids: np.ndarray) -> bool:
        """Place a whole document; true if it opened a new window that has room."""
        start, before = 0, self.sequence
        while start < len(ids):
            end = min(len(ids), start + self.window - self.used)
            self._put(doc, ids, start, end)
            start = end
        return self.sequence != before and self.used > 0

    def shard(self, docs: list, documents: list[np.ndarray]) -> None:
        index, free = Bm25Index([d[:-1] if len(d) > 1 else d for d in documents]), np.ones(len(docs), bool)
        seed = 0
        for first in range(len(docs)):
            if not free[first]:
                continue
            seed, opened = first, True
            while opened:
                if free[seed]:
                    free[seed] = False
                    self.add(docs[seed], documents[seed])
                opened = False
                for i in index.neighbours(documents[seed][:-1]) if self.used and len(documents[seed]) > 1 else ():
                    if free[i]:
                        free[i] = False
                        if self.add(docs[i], documents[i]):
                            seed, opened = i, True
                            break
                        if not self.used:
                            break

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two."""
        rest, self.open, left, self.used = self.open, [], self.used, 0
        for (doc, start, ids, length, total), _ in rest:
            begin = 0
            while begin < length:
                size = 1 << (left.bit_length() - 1)
                end = min(length, begin + size - self.used)
                self.open.append(((doc, start + begin, ids[4 * begin : 4 * end], end - begin, total), self.used))
                self.used += end - begin
                begin = end
                if self.used == size:
                    left -= size
                    self._close()


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenised(definition: str, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.Series, list[np.ndarray]]]:
    """Ids and tokens of some hundred documents at a time, each with an end token."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    for batch in batches:
        for begin in range(0, len(batch), 500):
            part = batch.iloc[begin : begin + 500]
            found = _TOKENIZERS[key].encode_all([t or "" for t in part["text"]])
            yield part["doc_id"], [np.append(ids, np.uint32(END_OF_DOCUMENT)) for ids in found]


def _vectors(vectors: Vectors, doc_ids: pd.Series, documents: list[np.ndarray]) -> np.ndarray:
    own = [zlib.crc32(ids.tobytes(), zlib.crc32(str(doc).encode())) for doc, ids in zip(doc_ids, documents)]
    return np.stack([vectors.of(ids[:-1], o) for ids, o in zip(documents, own)])


def _learn(docs: DataFrame, definition, shard_tokens: int) -> tuple[Vectors, ContentTree, int] | None:
    """What deals documents to shards, and the number of shards; None if one shard holds them all."""
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    if size["bytes"] + size["rows"] <= shard_tokens:
        return None
    wanted = max(LEAST_SAMPLED, SAMPLED * size["bytes"] // (2 * shard_tokens))

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, documents in _tokenised(definition.value, batches):
            yield pd.DataFrame({"doc_id": doc_ids.array, "ids": [d.tobytes() for d in documents]}).astype({"doc_id": "Int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = np.concatenate([np.unique(np.frombuffer(ids, "<u4")[:-1]) for ids in batch["ids"]])
            yield pd.DataFrame(dict(zip(("term", "holders"), np.unique(terms, return_counts=True))))

    share = min(1.0, 1.1 * wanted / size["rows"])
    drawn = stored((docs.sample(share, 1) if share < 1 else docs).mapInPandas(tokenise, "doc_id long, ids binary"))
    total = drawn.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("ids") / 4).alias("tokens")).first()
    shards = round((total["tokens"] or 0) * size["rows"] / max(total["rows"], 1) / shard_tokens)
    if shards < 2:
        return None
    terms = drawn.mapInPandas(count, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders")).toPandas()
    holders = np.zeros(int(terms["term"].max() if len(terms) else 0) + 1, np.int64)
    holders[terms["term"]] = terms["holders"]
    vectors = Vectors(holders, total["rows"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            documents = [np.frombuffer(ids, "<u4") for ids in batch["ids"]]
            found = _vectors(vectors, batch["doc_id"].astype("Int64"), documents)
            yield pd.DataFrame({"vector": [v.tobytes() for v in found], "tokens": [len(d) for d in documents]})

    sample = drawn.mapInPandas(place, "vector binary, tokens long").toPandas()
    known = np.frombuffer(b"".join(sample["vector"]), np.float32).reshape(len(sample), -1)
    return vectors, ContentTree.learn(known, sample["tokens"].to_numpy(float), shards), shards


def pack(docs: DataFrame, tokenizer_path: str, text: str = "text", window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start, ids, length, doc_tokens, sequence_id, offset.

    Every token of every document, an end token included, lies in exactly one
    piece. A null text counts as empty and is its end token alone; repeated
    rows are packed each. `ids` are little-endian unsigned 32-bit integers.
    The tokenizer's definition is read where the query is planned (below 2 MB).
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = context.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    learned = _learn(docs, definition, shard_tokens)
    shards = learned[2] if learned else 1
    dealer = context.broadcast(learned)
    names = ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, documents in _tokenised(definition.value, batches):
            shard = 0
            if dealer.value:
                vectors, tree, _ = dealer.value
                shard = tree.parts(_vectors(vectors, doc_ids.astype("Int64"), documents))
            out = pd.DataFrame({"doc_id": doc_ids.array, "ids": [d.tobytes() for d in documents]})
            yield out.assign(shard=shard).astype({"doc_id": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(TaskContext.get().partitionId() << 40, window)
        held, documents, tokens = [], [], 0

        def rows() -> pd.DataFrame:
            out = pd.DataFrame(packer.done, columns=names)
            packer.done = []
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc, ids in zip(batch["doc_id"], batch["ids"]):
                held.append(None if pd.isna(doc) else int(doc))
                documents.append(np.frombuffer(ids, "<u4"))
                tokens += len(documents[-1])
                if tokens >= 2 * shard_tokens:
                    packer.shard(held, documents)
                    held, documents, tokens = [], [], 0
                    yield rows()
        if held:
            packer.shard(held, documents)
        packer.finish()
        if packer.done:
            yield rows()

    dealt = docs.mapInPandas(deal, "doc_id long, ids binary, shard int").repartitionById(shards, F.col("shard"))
    return dealt.select("doc_id", "ids").mapInPandas(
        run, "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long"
    )
