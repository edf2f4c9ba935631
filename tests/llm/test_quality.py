"""Text counts against plain Python, the binomial bound against exact sums, and verdicts on made-up corpora."""

import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from ledgerstream.llm import quality_classifier, quality_rules
from tests.llm.rows import documents


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_counts_of_odd_texts(spark):
    draw = random.Random(2)
    texts = [None, "", "\n", " a", "a b", "a b c", "a a a", "a a a a a", "x y z x y z", "one\x0btwo\x1cthree\n\none\x0btwo\x1cthree\n é|<> #\U0001f600",
             "to " * 9000, *(" ".join(draw.choices("abc", k=draw.randrange(40))) for _ in range(60))]
    rows = quality_rules.judge(documents(spark, texts), spark.createDataFrame([], "doc_id long, quality int"), F.col("lang")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, chars, symbols, lines, repeats = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeats), texts[r.doc_id]
        assert r.base_failed == (n < 50 or 100 * repeats > 50 * n) == (not r.kept)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1, 0.3), (0, 500, 0.01), (3, 900, 0.01), (17, 4000, 0.005), (1, 3, 0.9), (400, 100_000, 0.005)]
    for hits, trials, rate in cases:
        found = spark.range(1).select(quality_rules.binomial_tail(F.lit(hits), F.lit(trials), rate)).first()[0]
        exact = sum(math.exp(math.lgamma(trials + 1) - math.lgamma(i + 1) - math.lgamma(trials - i + 1)
                             + i * math.log(rate) + (trials - i) * math.log1p(-rate)) for i in range(hits + 1))
        assert abs(found - exact) <= 1e-7 * exact


def test_cutoffs_turn_away_junk_and_keep_the_promise(spark):
    counts = "doc_id long, stratum string, quality int, n_words long, word_chars long, n_symbols long, n_exclamations long, n_dup_lines long, n_repeat_words long"
    good = [(i, s, 1, 100, 500, i % 7, 0, 0, 0) for s in ("a", "few") for i in range(4000 if s == "a" else 50)]
    bad = [(9000 + i, s, 0, 100, 500, 150, 0, 0, 0) for s in ("a", "few") for i in range(30)]
    labelled = spark.createDataFrame(good + bad, counts).withColumn("document", F.col("doc_id"))
    found = {r.stratum: r.asDict() for r in quality_rules.certified_cutoffs(labelled).collect()}
    assert found["a"]["symbols_cutoff"] == 300
    assert found["a"]["repeats_cutoff"] is None
    assert "few" not in found  # 50 good documents prove nothing at this confidence


def plain_cutoff(good, bad, rate, error):
    """The cutoff that turns away most bad documents net of good ones, by trying each; ``good`` and ``bad`` hold thousandths."""
    best = (0, None)
    for cutoff in sorted({*good, *bad} - {0}, reverse=True):
        lost, won = sum(g >= cutoff for g in good), sum(b >= cutoff for b in bad)
        if lost < len(good) * rate and sum(Fraction(math.comb(len(good), i)) * rate ** i * (1 - rate) ** (len(good) - i) for i in range(lost + 1)) <= error:
            best = max(best, (won - lost, cutoff), key=lambda x: (x[0], x[1] or 0))
    return best[1]


def test_cutoffs_equal_a_plain_search(spark):
    draw = random.Random(5)
    # Symbols among 1000 characters, so that a document's measure in thousandths is their number.
    good = {s: [min(999, int(draw.expovariate(1 / 20))) for _ in range(n)] for s, n in (("a", 3000), ("b", 1500), ("c", 900))}
    bad = {s: [draw.randrange(400) for _ in range(200)] for s in good}
    rows = [(f"{s}{quality}{i}", s, quality, 100, 1000, n, 0, 0, 0)
            for quality, texts in ((1, good), (0, bad)) for s in good for i, n in enumerate(texts[s])]
    copied = [row for row in rows if row[2] == 1 and row[5] < 5] * 20
    table = spark.createDataFrame(rows + copied, "document string, stratum string, quality int, n_words long, word_chars long, n_symbols long, "
                                  "n_exclamations long, n_dup_lines long, n_repeat_words long")
    found = {r.stratum: r.symbols_cutoff for r in quality_rules.certified_cutoffs(table).collect()}
    rules = len(quality_rules.RULES)
    expected = {s: plain_cutoff(good[s], bad[s], Fraction(2, 100 * rules), Fraction(5, 300 * rules)) for s in good}
    assert found == {s: cutoff for s, cutoff in expected.items() if cutoff is not None}
    assert expected["a"] and not expected["c"]


def test_copied_labels_prove_nothing(spark):
    def text(i, end):
        return " ".join(f"word{chr(97 + i % 26)}{chr(97 + j % 26)}{chr(97 + i * j % 26)}" for j in range(80)) + end

    good = [text(i, f" copy {n}") for i in range(50) for n in range(40)]
    texts = good + [text(90 + i, " $$$$" * 60) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i < len(good))) for i in range(len(texts))], "doc_id long, quality int")
    assert quality_rules.judge(documents(spark, texts), labels, F.lit("all")).where("not kept and not base_failed").count() == 0


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = quality_classifier.scored_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(held) > 50
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)


def test_scores_of_odd_rows(spark):
    texts = [None, "", "!!!", "plain words in a row " * 4000, "a" * 50_000]
    table = documents(spark, texts)
    for labels in ([], [(0, 1)], [(0, 1), (2, 0), (3, 1), (None, 0), (4, None)]):
        rows = quality_classifier.score_documents(table, spark.createDataFrame(labels, "doc_id long, quality int"), F.lit(False)).collect()
        assert len(rows) == len(texts)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert quality_classifier.score_documents(documents(spark, []), spark.createDataFrame([], "doc_id long, quality int"), F.lit(False)).count() == 0
