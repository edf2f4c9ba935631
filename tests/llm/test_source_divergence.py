"""The divergence audit against its definition, worked out in plain Python."""

import re
from collections import Counter, defaultdict

from ledgerstream.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, top=200):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [t.translate(LOWER) for t in TERM.findall(text or "")]
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        sources = {s: c for (la, s), c in counts.items() if la == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = {o: sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in sources if o != s}
            terms = {t: (p[s][t] - whole[t]) ** 2 // whole[t] for t in kept if sources[s][t] and p[s][t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


ROWS = [
    *[(f"Alpha beta gamma{'x' * i} ALPHA delta-epsilon", "en", f"s{i % 3}") for i in range(9)],
    *[("internationalisation internationalise international", "en", "s1")] * 4,
    *[("Éclair naïve 漢字漢字 Ünder straße ZEBRA", "de", s) for s in ("s1", "s1", "s2", None)],
    ("twice twice", "de", "s1"), ("twice", "de", "s2"), ("", "de", "empty"), (None, "de", "none"), ("a\x85b c 12_3", None, None),
    ("rare words only", "fr", "s1"), ("other ones", "fr", "s2"), ("x" * 300_000 + " alpha", "en", "long"),
]


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, rank int")
    found = source_divergence.audit_sources(docs).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(rows)


def test_equals_its_definition(spark):
    check(spark, ROWS)


def test_small_blocks_and_early_flushes_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 3)
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(source_divergence, "PIECE", 100)
    monkeypatch.setattr(source_divergence, "BITS", 64)
    check(spark, ROWS)


def test_no_documents(spark):
    check(spark, [])


def test_rare_terms_are_dropped_before_the_count_of_whole_terms(spark):
    rows = [(f"common {chr(97 + i // 26) * 3}{chr(97 + i % 26) * 3}", "en", "s") for i in range(400)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    kept = source_divergence._kept_prefixes(source_divergence._counts(docs, 8, None, None), 3)
    assert [r.term for r in source_divergence._counts(docs, None, 8, kept).select("term").distinct().collect()] == [b"common"]
