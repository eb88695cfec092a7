"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens. A minimal perfect hash over the vocabulary
resolves the pre-tokens that are whole tokens; the others are merged pair by
pair, lowest rank first, with a heap over a linked list of byte pieces. Each
Python worker remembers recent results, so a repeated word costs one look-up.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: The split pattern that belongs to the rank files. White space is spelled out
#: so that it is Unicode's own White_Space set.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Distinct pre-tokens in each of the two generations that a worker remembers (about 40 MB each).
REMEMBERED = 150_000
#: Characters that are worked on together, about; a longer text goes alone.
TOGETHER = 2_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file, in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash from the vocabulary's tokens to their ids.

    Tokens are grouped by one hash; each group gets the first seed that sends
    all its tokens to free slots (largest groups first). A look-up is two
    hashes and one comparison, without collisions.
    """

    def __init__(self, tokens: list[bytes]):
        self.size = len(tokens)
        self.groups = max(1, self.size // 3)
        groups: list[list[int]] = [[] for _ in range(self.groups)]
        for i, token in enumerate(tokens):
            groups[xxhash.xxh3_64_intdigest(token) % self.groups].append(i)
        self.seeds = [0] * self.groups
        self.slots = [-1] * self.size
        for g in sorted(range(self.groups), key=lambda g: -len(groups[g])):
            seed = 1
            while groups[g]:
                at = {xxhash.xxh3_64_intdigest(tokens[i], seed) % self.size for i in groups[g]}
                if len(at) == len(groups[g]) and all(self.slots[s] < 0 for s in at):
                    break
                seed += 1
            for i in groups[g]:
                self.slots[xxhash.xxh3_64_intdigest(tokens[i], seed) % self.size] = i
            self.seeds[g] = seed
        self.tokens = tokens

    def get(self, piece: bytes) -> int:
        """The id of a token, or -1."""
        if not self.size:
            return -1
        digest = xxhash.xxh3_64_intdigest
        at = self.slots[digest(piece, self.seeds[digest(piece) % self.groups]) % self.size]
        return at if self.tokens[at] == piece else -1


class Codec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        # Adjacent pieces, as one number -> id of the merged piece; every split of a token is a possible pair.
        ids = {token: i for i, token in enumerate(tokens)}
        self.pairs = {
            ids[t[:k]] << 32 | ids[t[k:]]: i
            for i, t in enumerate(tokens)
            for k in range(1, len(t))
            if t[:k] in ids and t[k:] in ids
        }
        self.bytes = [ids[bytes([b])] for b in range(256)]
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until none is left."""
        pairs, ids = self.pairs, [self.bytes[b] for b in piece]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i) for i in range(end - 1) if (r := pairs.get(ids[i] << 32 | ids[i + 1], -1)) >= 0]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= end or pairs.get(ids[i] << 32 | ids[j]) != rank:
                continue  # one of the pieces has been merged since
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (r := pairs.get(rank << 32 | ids[k], -1)) >= 0:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := pairs.get(ids[h] << 32 | rank, -1)) >= 0:
                heapq.heappush(heap, (r, h))
        return [x for x in ids if x >= 0]

    def _resolve(self, word: str) -> bytes:
        """Ids of a word that the younger generation doesn't hold; words in use pass into it from the older one."""
        out = self.older.get(word)
        if out is None:
            piece = word.encode()
            whole = self.whole.get(piece)
            out = array("I", [whole] if whole >= 0 else self.merge(piece)).tobytes()
        if len(self.known) >= REMEMBERED:
            self.older, self.known = self.known, {}
        self.known[word] = out
        return out

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        known, resolve = self.known.get, self._resolve
        return b"".join([known(word) or resolve(word) for word in self.split(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_CODECS: dict[str, Codec] = {}


def _codec(shared) -> Codec:
    """The worker's codec, built once from the broadcast vocabulary."""
    key, tokens = shared.value
    if key not in _CODECS:
        _CODECS[key] = Codec(tokens)
    return _CODECS[key]


def _added(docs: DataFrame, ranks_path: str, source: str, names: list[str], work: Callable) -> DataFrame:
    """Add binary columns that `work` makes of a codec and some values of a column; own columns with these names are replaced.

    The vocabulary is read where the query is planned and sent to the workers
    (below 2 MB for 50,000 tokens).
    """
    tokens = read_ranks(ranks_path)
    key = hashlib.sha256(b"\n".join(map(base64.b64encode, tokens))).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast((key, tokens))
    kept = docs.select("*", F.col(source).alias("_source")).drop(*names)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            values = batch.column("_source")
            # Null lengths count as 0.
            ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            begin = 0
            while begin < len(batch):
                held = ends[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, held + TOGETHER, "right")))
                found = [pa.array(column, pa.binary()) for column in work(codec, values.slice(begin, end - begin).to_pylist())]
                own = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*own.columns[:-1], *found], [*own.schema.names[:-1], *names])
                begin = end

    fields = [f for f in kept.schema.fields if f.name != "_source"]
    return kept.mapInArrow(added, StructType([*fields, *(StructField(name, BinaryType()) for name in names)]))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of every text as binary (little-endian unsigned 32-bit).

    A null text has no ids, like an empty one.
    """
    return _added(docs, ranks_path, text, [into], lambda codec, texts: [[codec.encode(t or "") for t in texts]])


def decode(encoded: DataFrame, ranks_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids decode to nothing."""
    return _added(encoded, ranks_path, ids, [into], lambda codec, rows: [[codec.decode(x or b"") for x in rows]])


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """`encode`, then `decode`, in one pass over the texts: adds ids and decoded."""

    def both(codec: Codec, texts: list[str | None]) -> list[list[bytes]]:
        ids = [codec.encode(t or "") for t in texts]
        return [ids, [codec.decode(x) for x in ids]]

    return _added(docs, ranks_path, text, ["ids", "decoded"], both)
