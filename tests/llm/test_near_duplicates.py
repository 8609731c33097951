import random

import numpy as np
from xxhash import xxh64_intdigest

from orbitload.llm import simhash
from orbitload.llm.components import components

from .rows import documents, odd_documents, prose


def union(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        root[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return groups.values()


def groups_of(frame, label, member):
    found = {}
    for row in frame.collect():
        found.setdefault(row[label], set()).add(row[member])
    return {frozenset(g) for g in found.values()}


def test_links_join_all_fingerprints_within_two_bits(spark):
    draw = random.Random(4)
    words = {0, 1, 3, (1 << 64) - 1}
    for _ in range(30):
        word = draw.getrandbits(64)
        for _ in range(10):
            words.add(word)
            word ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
        words.add(word ^ 0b111 << draw.randrange(61))
    signed = {w: int(np.uint64(w).view(np.int64)) for w in words}
    near = [(signed[a], signed[b]) for a in words for b in words if a < b and (a ^ b).bit_count() <= 2]
    expected = {frozenset(g) for g in union(signed.values(), near) if len(g) > 1}
    prints = spark.createDataFrame([(w,) for w in signed.values()], "fingerprint long")
    assert groups_of(components(simhash.near_links(prints)), "root", "node") == expected


def test_components_of_chains_stars_and_repeats(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, n) for n in range(101, 160)] + [(100, 100), (101, 100)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    assert groups_of(components(links), "root", "node") == {frozenset(range(41)), frozenset(range(100, 160))}
    assert components(links.limit(0)).count() == 0


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_in_groups(spark):
    base = prose(1, 400)
    texts = [prose(9, 50), base, base, base.replace("stone", "brick", 1), base.upper(), None, "", "two words", prose(2, 300)]
    rows = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    prints = [slow_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    pairs = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2]
    expected = {i: min(g) for g in union(range(len(texts)), pairs) for i in g}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert expected[2] == expected[4] == 1 and expected[6] == 5


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert simhash.near_duplicates(docs).count() == docs.count()
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 1 not in ids
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_of_each_without_or_with_repeated_ids(spark):
    a, b, c = (prose(seed, 60) for seed in (11, 12, 13))
    docs = spark.createDataFrame([(None, a), (None, b), (4, b), (5, a + " x"), (5, c), (5, c), (None, None)], "doc_id long, text string")
    kept = [tuple(r) for r in simhash.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (4, b), (5, a + " x"), (5, c), (None, None)], key=str)
