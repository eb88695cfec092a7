"""Operators over many documents, against brute force and the laws that their results keep."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm import queries


def shingle_set(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else frozenset()


def classes_by_brute_force(rows):
    """(links, class) of every row, by comparing all pairs."""
    sets = [shingle_set(r["text"]) for r in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    root = lambda i: i if label[i] == i else root(label[i])
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a == b or (common := len(a & b)) and common >= 0.8 * (len(a) + len(b) - common):
                links[i] += 1
                links[j] += 1
                label[root(i)] = root(j)
    return links, [root(i) for i in range(len(rows))]


@pytest.mark.parametrize("rows", ["tiny_docs", "odd_rows"])
def test_near_duplicate_classes_equal_brute_force(spark, rows, request, folder_of):
    rows = request.getfixturevalue(rows)
    links, label = classes_by_brute_force(rows)
    least = defaultdict(list)
    for r, k in zip(rows, label):
        least[k] += [r["doc_id"]] * (r["doc_id"] is not None)
    found = queries.near_duplicate_classes(spark, folder_of(rows)).collect()
    want = Counter((r["doc_id"], min(least[k], default=None), n) for r, k, n in zip(rows, label, links))
    assert Counter((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == want


def test_one_very_large_class_is_compared_in_blocks(spark, folder_of, monkeypatch):
    from basketry.llm import jaccard_join

    monkeypatch.setattr(jaccard_join, "BUCKET", 16)
    random.seed(3)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(120):
        words = list(base)
        words[random.randrange(200)] = f"changed{i}"
        texts.append(" ".join(words))
    rows = [{"doc_id": i, "text": t, "lang": "en", "source": "s"} for i, t in enumerate(texts)]
    links, _ = classes_by_brute_force(rows)
    found = sorted(queries.near_duplicate_classes(spark, folder_of(rows)).collect(), key=lambda r: r["doc_id"])
    assert {r["class_id"] for r in found} == {0}
    assert [r["n_links"] for r in found] == links


def test_lines_of_many_sites_are_cut(spark, folder_of, odd_folder, empty_folder):
    shared, rare = "subscribe to our weekly letter", "a line that nine sites carry"
    own = lambda i: f"text number {i} is told here by nobody else\nand goes on for {i} more lines\nuntil it ends after {i} words"
    texts = [f"{own(i)}\n  {shared}\n" + (rare if i < 9 else "") for i in range(12)]
    rows = [{"doc_id": i, "text": t, "lang": "en", "source": f"site{i}"} for i, t in enumerate(texts)]
    rows += [{"doc_id": 100 + i, "text": "one site repeats this line\n" + own(100 + i), "lang": "en", "source": "site0"} for i in range(20)]
    found = {r["doc_id"]: r for r in queries.without_boilerplate(spark, folder_of(rows)).collect()}
    for r in rows:
        assert found[r["doc_id"]]["text"] == r["text"].replace(f"\n  {shared}", "")
        assert found[r["doc_id"]]["lines_cut"] == (shared in r["text"])
    whole = Counter((r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd_folder}/documents.parquet").collect())
    assert Counter((r["doc_id"], r["text"]) for r in queries.without_boilerplate(spark, odd_folder).collect()) == whole
    assert queries.without_boilerplate(spark, empty_folder).count() == 0


def test_long_boilerplate_is_cut_from_short_pages_but_copies_stay_whole(spark, folder_of):
    menu = "\n".join(f"menu entry number {k} leads to another part of this site" for k in range(6))
    copied = "an article that many sites copy\nwith a second line of its own\nand a third line to end it"
    texts = [f"page {i} is short\n{menu}" for i in range(12)] + [menu] + [copied] * 12
    rows = [{"doc_id": i, "text": t, "lang": "en", "source": f"site{i % 13}"} for i, t in enumerate(texts)]
    found = {r["doc_id"]: (r["text"], r["lines_cut"]) for r in queries.without_boilerplate(spark, folder_of(rows)).collect()}
    assert found == {i: (f"page {i} is short", 6) for i in range(12)} | {12: ("", 6)} | {i: (copied, 0) for i in range(13, 25)}


def test_short_lines_of_many_sites_are_cut(spark, folder_of):
    own = lambda i: f"text number {i} is told here by nobody else"
    rows = [{"doc_id": i, "text": f"Home\n\n{own(i)}\nRead more\n" + "Rare" * (i < 9), "lang": "en", "source": f"site{i}"} for i in range(12)]
    found = {r["doc_id"]: (r["text"], r["lines_cut"]) for r in queries.without_boilerplate(spark, folder_of(rows)).collect()}
    assert found == {i: (f"\n{own(i)}\n" + "Rare" * (i < 9), 2) for i in range(12)}


@pytest.mark.parametrize("rows", ["tiny_docs", "odd_rows", "copies", "none"])
def test_shards_are_even_and_keep_equal_texts_together(spark, rows, request, folder_of):
    made = {"copies": ["the same text"] * 50 + [f"text {i % 20}" for i in range(60)] + [f"single {i}" for i in range(43)], "none": []}
    rows = made[rows] if rows in made else request.getfixturevalue(rows)
    found = queries.balanced_document_shards(spark, folder_of(rows)).collect()
    assert len(found) == len(rows)
    sizes = Counter(r["shard"] for r in found)
    sizes = [sizes[s] for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    for shard in range(8):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sizes[shard]))
    homes = defaultdict(set)
    for r in found:
        homes[r["text_crc32"]].add(r["shard"])
    times = Counter(r["text_crc32"] for r in found)
    if len(rows) > 100:
        assert all(len(homes[k]) == 1 for k, n in times.items() if n <= len(rows) // 16)


def test_large_groups_lie_on_as_few_shards_as_can_hold_them(spark, folder_of):
    sizes = {"a third of all rows": 264, "a whole shard": 100, "most of a shard": 90, "over half a shard": 60}
    texts = [t for t, n in sizes.items() for _ in range(n)]
    texts += [f"single {i}" for i in range(800 - len(texts))]
    homes = defaultdict(set)
    for r in queries.balanced_document_shards(spark, folder_of(texts)).collect():
        homes[r["text_crc32"]].add(r["shard"])
    assert [len(homes[zlib.crc32(t.encode())]) for t in sizes] == [3, 1, 1, 1]


def test_labels_spread_until_few_links_are_cut(spark):
    from basketry.llm import sharding

    # Every row has neighbours, so no shard has room to spare.
    sizes = [2] * 300 + [3] * 60 + [7] * 20 + [40] * 4 + [130]
    links = [(i, k) for i, k in enumerate(k for k, n in enumerate(sizes) for _ in range(n))]
    links += [(len(links) + i, None) for i in range(3)]
    found = sharding.balanced_shards(spark.createDataFrame(links, "doc_id long, link long"), "link", ["doc_id"]).cache()
    counts = Counter(r["shard"] for r in found.collect())
    assert sum(counts.values()) == len(links) and max(counts.values()) - min(counts.values()) <= 1
    homes = defaultdict(set)
    for r in found.filter("link is not null").collect():
        homes[r["link"]].add(r["shard"])
    assert sum(len(h) > 1 for h in homes.values()) <= 8
    pairs = Counter((r["link"], r["shard"]) for r in found.filter("link is not null").collect())
    kept = sum(n * (n - 1) // 2 for n in pairs.values())
    assert sharding.cut_links(found, "link") == sum(n * (n - 1) // 2 for n in sizes) - kept
    found.unpersist()


def test_fingerprints_estimate_generalised_jaccard(spark, folder_of, odd_rows, tiny_docs, empty_folder):
    def weight(text):
        return Counter((text or "").encode().translate(None, b"\0").split())

    for rows in (odd_rows, tiny_docs):
        found = queries.document_fingerprints(spark, folder_of(rows)).collect()
        assert Counter(r["doc_id"] for r in found) == Counter(r["doc_id"] for r in rows)
        prints = defaultdict(set)
        texts = {r["doc_id"]: r["text"] or "" for r in rows}
        for r in found:
            if r["doc_id"] is not None:
                prints[texts[r["doc_id"]]].add(r["fingerprint"])
        assert all(len(p) == 1 for p in prints.values())
    in_order = sorted(tiny_docs, key=lambda r: r["doc_id"])
    by_id, errors = {r["doc_id"]: r for r in found}, []
    for r, after in zip(in_order, in_order[1:] + in_order[:1]):
        text, other = r["text"] or "", after["text"] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + other[:cut]
        got = by_id[r["doc_id"]]
        assert got["n_chars"] == len(text)
        assert got["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for name, b in (("near_edited", edited), ("near_next", other)):
            one, two = weight(text), weight(b)
            if one and two:
                errors.append(got[name] - sum((one & two).values()) / sum((one | two).values()))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.1
    assert queries.document_fingerprints(spark, empty_folder).count() == 0


@pytest.mark.parametrize("rows", ["tiny_docs", "odd_rows", "none"])
def test_packed_pieces_hold_every_token_once(spark, rows, request, folder_of):
    rows = [] if rows == "none" else request.getfixturevalue(rows)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    pieces = [r.asDict() for r in queries.packed_sequences(spark, folder_of(rows)).collect()]
    tokens = {}
    for r in rows:
        if r["doc_id"] is not None:
            tokens[r["doc_id"]] = np.array(library.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4")
    copies = Counter(r["doc_id"] for r in rows)
    held = Counter()
    for p in pieces:
        held[p["doc_id"]] += p["length"]
        if p["doc_id"] is not None:
            part = tokens[p["doc_id"]][p["start"] : p["start"] + p["length"]]
            assert zlib.crc32(part.tobytes()) == p["ids_crc32"] and p["doc_tokens"] == len(tokens[p["doc_id"]])
    assert all(held[k] == copies[k] * len(ids) for k, ids in tokens.items())
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_related_documents_share_a_sequence():
    from basketry.llm.packing import Packer

    topics = [np.arange(100 * t, 100 * t + 60, dtype="<u4") for t in range(8)]
    documents = [np.append(np.random.default_rng(i).permutation(topics[i % 8])[:31], np.uint32(2)) for i in range(64)]
    packer = Packer(0, 256)
    packer.shard(list(range(64)), documents)
    packer.finish()
    topics_of = defaultdict(set)
    for doc, *_, sequence, _ in packer.done:
        topics_of[sequence].add(doc % 8)
    assert len(topics_of) == 8 and all(len(t) == 1 for t in topics_of.values())


def test_related_documents_of_the_whole_corpus_share_a_sequence(spark):
    from basketry.llm.packing import pack
    from basketry.llm.tables import tokenizer_file

    subjects = ["river water boat fish bridge", "music piano song violin concert", "bread flour oven butter sugar", "engine wheel motor truck brake"]
    subjects += ["doctor patient hospital nurse fever", "planet star moon orbit telescope", "court judge lawyer trial verdict", "football goal player team coach"]
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(subjects[i % 8].split(), k=60))) for i in range(1600)]
    # Files of 25 documents hold three of each subject, too few for a sequence.
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(64)
    pieces = pack(docs, tokenizer_file("word_bpe_49k.json"), window=1024, shard_tokens=12_500).collect()
    held = defaultdict(Counter)
    for p in pieces:
        held[p["sequence_id"]][p["doc_id"] % 8] += p["length"]
    assert sum(max(h.values()) for h in held.values()) >= 0.9 * sum(p["length"] for p in pieces)


def test_equal_texts_are_dealt_evenly():
    from basketry.llm.content_tree import ContentTree, Vectors

    vectors = Vectors(np.full(100, 50), 1000)
    draw = np.random.default_rng(2)
    found = np.stack([vectors.of(np.arange(9), int(draw.integers(2**32))) for _ in range(4000)])
    tree = ContentTree.learn(found[:1000], np.ones(1000), 10)
    sizes = np.bincount(tree.parts(found), minlength=10)
    assert len(sizes) == 10 and sizes.min() > 200 and sizes.max() < 800
