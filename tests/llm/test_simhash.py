"""Fingerprints against a plain reading of their definition, and groups against all pairs."""

import random

import numpy as np
import xxhash

from ledgerstream.llm import simhash
from ledgerstream.llm.components import connected_components
from tests.llm.rows import documents


def plain_fingerprint(text, k=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    root = {d: d for d in prints}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= radius:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {d: top(d) for d in prints}


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \n\t", "One", "one TWO", "a b a b a b", "ÄÖ Straße ÉTÉ ÉTÉ", "x\x1cy z w v", "w " * 3000, "lang" * 5000]
    for text in texts:
        assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_near_pairs_are_all_pairs_within_the_radius():
    draw = random.Random(5)
    for radius in (0, 1, 3, 4, 7):
        prints, groups = [], []
        for group, size in enumerate((1, 2, 63, 64, 65, 200, 1, 3)):
            base = draw.getrandbits(64)
            for _ in range(size):
                flips = draw.sample(range(64), draw.randrange(6))
                prints.append(base ^ sum(1 << f for f in flips))
                groups.append(group)
        prints, groups = np.array(prints, np.uint64), np.array(groups)
        found = {(int(a), int(b)) for i, j in simhash.near_pairs(prints, groups, radius) for a, b in zip(i, j, strict=True)}
        expected = {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints))
                    if groups[a] == groups[b] and int(prints[a] ^ prints[b]).bit_count() <= radius}
        assert found == expected


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 16)  # cuts the large buckets here
    draw = random.Random(7)
    prints = {}
    for _ in range(12):
        chain = draw.getrandbits(64)
        for _ in range(draw.choice((1, 3, 60))):
            chain ^= sum(1 << b for b in draw.sample(range(64), draw.choice((1, 2, 3, 5))))
            prints[len(prints)] = chain
    signed = {d: p - (1 << 64) if p >> 63 else p for d, p in prints.items()}
    distinct = spark.createDataFrame([(p,) for p in set(signed.values())], "fingerprint long")
    groups = {r.node: r.component for r in connected_components(simhash.fingerprint_links(distinct)).collect()}
    expected = plain_groups(prints, 3)
    for a in prints:
        for b in prints:
            together = groups.get(signed[a], signed[a]) == groups.get(signed[b], signed[b])
            assert together == (expected[a] == expected[b])


def test_documents_with_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(5000))
    texts = {5: long, 3: long + " end", 9: long, 1: None, 2: "", 4: " \t", 7: "alone here", 8: "quite another text"}
    rows = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    assert {d: r.component_id for d, r in rows.items()} == plain_groups(prints, 3)
    assert {d: r.fingerprint for d, r in rows.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(prints, 3).values()))
    assert kept.columns == documents(spark, texts).columns


def test_repeated_ids_lose_no_text_and_keep_no_copy(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(200)) for w in ("one", "two"))
    rows = [(5, one), (9, one), (3, two), (5, two), (3, two), (None, two), (None, "without an id")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(5, one), (3, two), (None, "without an id")} and len(kept) == 3


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(400).selectExpr("id as a", "id + 1 as b")
    found = connected_components(chain.union(spark.sql("select 900L, 900L union all select 901L, 902L union all select null, 3L")))
    assert found.count() == 403
    assert found.select("component").distinct().count() == 2
