"""Marginals against all label sequences, and accuracy on held-out and on mixed text."""

import os
import tracemalloc
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from ledgerstream.llm import language_crf
from tests.llm.rows import documents


def test_marginals_equal_sums_over_all_labellings():
    draw = np.random.default_rng(1)
    counts = np.array([3, 0, 1, 5])
    scores, moves = draw.normal(size=(9, 3)), draw.normal(size=(3, 3))
    expected, at = np.zeros((9, 3)), 0
    for n in counts:
        for labels in product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[at + i, x] for i, x in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:], strict=False)))
            for i, x in enumerate(labels):
                expected[at + i, x] += weight
        at += n
    expected /= expected.sum(axis=1, keepdims=True)
    assert np.allclose(language_crf.forward_backward(scores, counts, moves), expected, atol=1e-5)


def test_held_out_documents_and_mixed_text(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = language_crf.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    fold = language_crf.held_out_fold(docs["doc_id"])
    model = language_crf.fit_on(docs.where(~fold))
    held = docs.where(fold).where("n_chars > 600").select("lang", "text").collect()
    parts = [next(" ".join(r.text.split()[:40]) for r in held if r.lang == lang) for lang in ("en", "de", "en", "fr")]
    chances, _ = model.probabilities([" ".join(parts)])
    truth = np.repeat([model.languages.index(x) for x in ("en", "de", "en", "fr")], 40)
    assert (chances.argmax(axis=1) == truth).mean() > 0.95


def test_copies_do_not_crowd_out_a_language(spark):
    texts = spark.createDataFrame([(f"word{i} and more of it",) for i in range(10)], "text string")
    *early, last = [r.text for r in texts.orderBy(F.xxhash64("text")).collect()]
    rows = [(t, "en") for t in early for _ in range(300)] + [(last, "fr")]
    assert language_crf.fit_on(spark.createDataFrame(rows, "text string, lang string")).languages == ["en", "fr"]


def test_learns_from_what_follows_a_header(spark):
    header = "This header is the same in all of the files " * 20
    words = {"de": "der und die das nicht", "fr": "le est une dans pour"}
    rows = [(header + f"{w} " * 40 + str(i), lang) for lang, w in words.items() for i in range(20)]
    model = language_crf.fit_on(spark.createDataFrame(rows, "text string, lang string"))
    found, _ = model.identify(list(words.values()))
    assert [model.languages[i] for i in found] == list(words)


def test_many_texts_take_little_memory():
    model = language_crf.fit(["the and of that", "der und die das"], ["en", "de"])
    tracemalloc.start()
    found, _ = model.identify(["the and of that " * 200, "der und die das " * 200] * 400)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == [model.languages.index(x) for x in ("en", "de")] * 400
    assert most < 50e6


def test_odd_rows(spark):
    texts = [None, "", "123 $$$ \n", "der", "x" * 50_000, "the and of " * 20_000, "÷×", "é"]
    model = language_crf.fit(["the and of that", "der und die das"], ["en", "de"])
    rows = {r.doc_id: r for r in language_crf.identify_languages(documents(spark, texts), model).collect()}
    assert {d for d, r in rows.items() if r.lang_pred == "und"} == {0, 1, 2, 6}
    assert (rows[3].lang_pred, rows[5].lang_pred) == ("de", "en")
    assert all(0 <= r.score <= 1 and r.component == "x" for r in rows.values())
    assert language_crf.identify_languages(documents(spark, []), model).count() == 0
    assert language_crf.fit_on(documents(spark, texts)) is None
    assert {r.lang_pred for r in language_crf.identify_languages(documents(spark, texts), None).collect()} == {"und"}
