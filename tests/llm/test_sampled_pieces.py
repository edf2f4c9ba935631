"""Draws read back exactly, and small lattices are sampled as their probabilities say."""

import math
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerstream.llm.sampled_pieces import MODEL_FILE, PieceSampler, decode_segmentations, sample_segmentations
from tests.llm.rows import documents

SAMPLER = PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t▁aehnrt"), st.characters(exclude_categories=["Cs"], exclude_characters="\0")), max_size=30), min_size=1, max_size=4))
def test_distinct_draws_read_back(texts):
    for text, draws in zip(texts, SAMPLER.sample(texts, np.arange(len(texts)), 3), strict=True):
        assert [SAMPLER.decode(ids.tolist()) for ids, _, _ in draws] == [text] * len(draws)
        assert len({tuple(ids.tolist()) for ids, _, _ in draws}) == len(draws) >= min(1, len(text))


def all_segmentations(text):
    """Every segmentation with its probability, from the pieces of the vocabulary."""
    pieces = {SAMPLER.processor.id_to_piece(int(i)).replace("▁", " "): (int(i), w) for i, w in zip(SAMPLER.pieces, SAMPLER.weight, strict=True)}

    def ways(rest):
        if not rest:
            return [((), 0.0)]
        return [((pieces[rest[:n]][0], *ids), pieces[rest[:n]][1] + w) for n in range(1, len(rest) + 1) if rest[:n] in pieces for ids, w in ways(rest[n:])]

    found = ways(" " + text)
    total = sum(math.exp(w) for _, w in found)
    return {ids: math.exp(w) / total for ids, w in found}


def test_draws_without_replacement_follow_the_probabilities():
    flat = PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), sharpness=0.05)
    SAMPLER.weight, kept = flat.weight, SAMPLER.weight
    chances = all_segmentations("then a")
    SAMPLER.weight = kept
    n = 20_000
    draws = flat.sample(["then a"] * n, np.arange(n) * 7919 + 13, 2)
    first = Counter(tuple(d[0][0].tolist()) for d in draws)
    second = Counter(tuple(d[1][0].tolist()) for d in draws)
    assert set(first) <= set(chances)
    for ids, p in chances.items():
        assert abs(first[ids] / n - p) < 0.015
        expected = sum(q * p / (1 - q) for other, q in chances.items() if other != ids)
        assert abs(second[ids] / n - expected) < 0.015
    # Weighted by the inverse chance of being drawn, the draws estimate sums over all segmentations.
    estimate = np.mean([sum(math.exp(p - chance) * len(ids) for ids, p, chance in d) for d in draws])
    assert abs(estimate - sum(p * len(ids) for ids, p in chances.items())) < 0.1
    assert all(abs(p - math.log(chances[tuple(ids.tolist())])) < 1e-9 for ids, p, _ in draws[0])


def test_all_are_drawn_if_there_are_few():
    for text in ("a", "then"):
        draws = SAMPLER.sample([text], np.array([3]), 30)[0]
        assert {tuple(ids.tolist()) for ids, _, _ in draws} == set(all_segmentations(text))
        assert all(chance == 0 for _, _, chance in draws)


def test_looks_no_further_than_pieces_begin(monkeypatch):
    looked_up, find = [], SAMPLER._find
    monkeypatch.setattr(SAMPLER, "_find", lambda hashes: looked_up.append(len(hashes)) or find(hashes))
    text = "\U0001f4b6" * 1000
    assert SAMPLER.decode(SAMPLER.sample([text], np.array([5]), 1)[0][0][0].tolist()) == text
    assert sum(looked_up) < 1100


def test_known_words_are_not_looked_up_again(monkeypatch):
    sampler = PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    looked_up, find = [], sampler._find
    monkeypatch.setattr(sampler, "_find", lambda hashes: looked_up.append(len(hashes)) or find(hashes))
    sampler.sample(["the word, then another word"], np.array([1]), 2)
    assert sum(looked_up) > 0
    looked_up.clear()
    sampler.sample(["another word, then the word"], np.array([2]), 2)
    assert not looked_up


def test_draws_do_not_depend_on_the_rest_of_the_batch_or_kept_words(monkeypatch):
    texts = ["the word, then another word " * 30, "", "漢字 and 💶 in\n\tone text!!", "x" * 300, "a", "ÀÉ  two  spaces " * 9]
    seeds = np.arange(len(texts)) + 5
    together = SAMPLER.sample(texts, seeds, 4)
    monkeypatch.setattr("ledgerstream.llm.sampled_pieces.KEPT_CHARACTERS", 20)
    for text, seed, draws in zip(texts, seeds, together, strict=True):
        alone = SAMPLER.sample([text], np.array([seed]), 4)[0]
        assert [ids.tolist() for ids, _, _ in alone] == [ids.tolist() for ids, _, _ in draws]
        assert SAMPLER.kind_start[-1] <= 20 + len(text) + 1


def test_odd_rows(spark):
    texts = [None, "", "same text here", "long text of words " * 3000, "x" * 20_000]
    table = documents(spark, texts).union(documents(spark, {2: texts[2]}))
    rows = sample_segmentations(table, F.col("doc_id")).collect()
    drawn = {}
    for r in rows:
        drawn.setdefault(r.doc_id, []).append((r["sample"], tuple(r.ids)))
    assert drawn[0] == drawn[1] == [(1, ())]
    assert len(drawn[2]) == 4 and len(set(drawn[2])) == 2  # a repeated row draws alike
    assert all(SAMPLER.decode(list(ids)) == texts[d] for d in (2, 3, 4) for _, ids in drawn[d])
    assert all(r.reads_back for r in rows)
    assert sample_segmentations(documents(spark, []), F.col("doc_id")).count() == 0


def test_ids_leave_as_one_array(spark):
    """Handing them over one by one takes longer than drawing them."""
    found = sample_segmentations(documents(spark, ["same text here"]), F.col("doc_id"))
    assert "MapInArrow" in found._jdf.queryExecution().toString()


def test_decoding_reads_the_texts_back(spark):
    texts = {1: "same text here", 2: "漢字 and 💶 in one text", 3: "", 4: None}
    found = decode_segmentations(sample_segmentations(documents(spark, texts), F.col("doc_id"), 3)).collect()
    assert {r.doc_id for r in found} == set(texts) and all(r.text == (texts[r.doc_id] or "") for r in found)
    nothing = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r.text for r in decode_segmentations(nothing).orderBy("doc_id").collect()] == [None, ""]
