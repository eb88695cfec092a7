"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from basketry.llm import queries
from basketry.llm import token_alignment as T

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def sides():
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = T.byte_letters()
    spelt_a = {i: bytes(letters[c] for c in t) for t, i in first.get_vocab(with_added_tokens=False).items() if t != "<|endoftext|>"}
    spelt_b = {i: bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for i in range(32000) for p in [second.id_to_piece(i)]}
    return first, second, spelt_a, spelt_b


def walked(text, sides):
    """(n_a, n_b, groups, links) of one text, byte by byte."""
    first, second, spelt_a, spelt_b = sides
    if not text:
        return 0, 0, "", []
    a, b, raw = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text), (" " + text).encode()
    if b"".join(map(spelt_a.get, a)) != raw or b"".join(map(spelt_b.get, b)) != raw:
        return 0, 0, "", []
    ends = [dict(zip(np.cumsum([len(spelt[i]) for i in ids]).tolist(), range(1, len(ids) + 1))) for spelt, ids in ((spelt_a, a), (spelt_b, b))]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        k, m = ends[0][end], ends[1][end]
        groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
        links.append((a[k - 1], b[m - 1]))
        i, j = k, m
    return len(a), len(b), ";".join(groups), links


#: Spaces in odd places, special tokens' strings, characters outside the vocabularies.
SPACED = ["  a  b ", " ", "\n\n  x\n y", "<|endoftext|> </s> <0x41>", "日本語 🙂🙂 ﬁ ½", "▁a b", "a  b\t", "don't ... 'S 1234567"]


def test_groups_and_counts_equal_a_plain_walk(spark, tiny_docs, odd_rows, folder_of, sides):
    rows = [*odd_rows, *tiny_docs[:60], *({"doc_id": 10_000 + i, "text": t, "lang": None, "source": None} for i, t in enumerate(SPACED))]
    want = [walked(r["text"], sides) for r in rows]
    count = Counter(link for *_, links in want for link in links)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    expected = Counter(
        (r["doc_id"], n_a, n_b, len(links), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), groups and hashlib.sha256(groups.encode()).hexdigest())
        for r, (n_a, n_b, groups, links) in zip(rows, want)
    )
    assert Counter(map(tuple, queries.aligned_tokens(spark, folder_of(rows)).collect())) == expected


def test_other_columns_stay_and_clashing_ones_are_replaced(spark):
    docs = spark.createDataFrame([("hello there", "old", 7)], "text string, links string, at int")
    found = T.align(docs, *FILES)
    assert found.columns == ["text", "at", *T.FIELDS]
    assert found.first()["at"] == 7 and found.first()["n_groups"] == len(found.first()["links"]) // 4


def test_no_documents(spark, empty_folder):
    assert queries.aligned_tokens(spark, empty_folder).collect() == []
