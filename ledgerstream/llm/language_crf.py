"""Language identification, word by word, with a linear-chain conditional random field.

A word speaks for a language by its affixes, its letter n-grams and its entry in
a learned lexicon; learned transitions say how seldom a text switches.
Forward-backward gives each word's probabilities, also in text that mixes
languages, and a document's language is the one most of its words are in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.llm.staging import unused_name

UNDETERMINED = "und"
#: Rows of each hashed weight table: n-grams, prefixes, suffixes, whole words.
TABLE = 1 << 16
#: Words of a training sequence.
WINDOW = 24
#: Characters of the texts that are labelled together: more take less time and more memory.
GROUP_CHARACTERS = 4_000_000
#: Characters whose words are looked up together: this takes about 60 bytes for each.
LOOKUP_CHARACTERS = 250_000
#: Pieces of a long text that a model learns from.
PIECES = 6
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = regex.compile(r"\p{L}")


def _hashed(*parts: np.ndarray) -> np.ndarray:
    mixed = np.zeros(len(parts[0]), np.uint32)
    for part in parts:
        mixed = (mixed ^ part) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return mixed % np.uint32(TABLE)


@dataclass
class Words:
    """The words of some texts: features by table, and how many words each text has."""

    counts: np.ndarray
    grams: np.ndarray
    gram_starts: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        lowered = [t.lower().encode() for t in texts]
        raw = np.frombuffer(b" " + b" ".join(lowered) + b"    ", np.uint8)
        space = _SPACE[raw]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        text_ends = np.cumsum([len(t) + 1 for t in lowered]) + 1
        counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        letters = np.where(space, 0, raw).astype(np.uint32)
        # Every letter with its neighbours; the first and last also tell where the word begins and ends.
        grams = np.zeros(len(raw), np.uint32)
        grams[1:-1] = _hashed(letters[:-2] + (letters[1:-1] << np.uint32(8)) + (letters[2:] << np.uint32(16)))
        grams[space] = TABLE
        length = ends - starts
        first = [np.where(length > i, letters[np.minimum(starts + i, len(raw) - 1)], 0).astype(np.uint32) for i in range(4)]
        last = [np.where(length > i, letters[np.maximum(ends - 1 - i, 0)], 0).astype(np.uint32) for i in range(4)]
        # A word's hash must not depend on where it stands, so letters are weighted by their place in it.
        place = np.arange(len(raw)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(raw)]))
        power = letters * (place.astype(np.uint32) * np.uint32(2654435762) + np.uint32(0x85EBCA6B))
        total = np.add.reduceat(power, starts) if len(starts) else np.zeros(0, np.uint32)
        whole = np.stack([_hashed(*first[:2]), _hashed(*first), _hashed(*last[:2]), _hashed(*last[:3]), _hashed(total, length.astype(np.uint32))])
        return cls(counts, grams, starts, whole)


@dataclass
class Model:
    """Weights of a fitted field; ``languages`` names its labels."""

    languages: list[str]
    grams: np.ndarray
    whole: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        """Each word's score for each language."""
        if not len(words.gram_starts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.grams[words.grams], words.gram_starts, axis=0)
        for table, index in zip(self.whole, words.whole, strict=True):
            scores += table[index]
        return scores

    def probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of each language, and the number of words of each text."""
        parts, counts, at = [], [], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) < LOOKUP_CHARACTERS):
                size += len(texts[end])
                end += 1
            words = Words.of(texts[at:end])
            parts.append(self.emissions(words))
            counts.append(words.counts)
            at = end
        counts, scores = np.concatenate(counts), np.concatenate(parts)
        parts.clear()
        return forward_backward(scores, counts, self.transitions), counts

    def identify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The position in ``languages`` of each text's main language, and the share of words in it."""
        chances, counts = self.probabilities(texts)
        shares = np.zeros((len(texts), len(self.languages)))
        some = counts > 0
        if some.any():
            shares[some] = np.add.reduceat(chances, (np.cumsum(counts) - counts)[some], axis=0, dtype=np.float64) / counts[some, None]
        return shares.argmax(axis=1), np.clip(shares.max(axis=1), 0, 1)


def forward_backward(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Marginal label probabilities of many chains, laid end to end in ``scores``; all chains advance together."""
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    # How many chains, longest first, have a word at each step.
    longer = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), side="left")
    local = np.subtract(scores, scores.max(axis=1, keepdims=True, initial=-np.inf), dtype=np.float32)
    np.exp(local, out=local)
    local += np.float32(1e-30)
    move = np.exp(transitions - transitions.max()).astype(np.float32)
    forward = np.empty_like(local)
    for step, n in enumerate(longer):
        at = first[:n] + step
        now = local[at] if step == 0 else local[at] * (before[:n] @ move)
        before = now / now.sum(axis=1, keepdims=True)
        forward[at] = before
    after = np.ones((len(counts), len(transitions)), np.float32)
    for step in range(len(longer) - 1, -1, -1):
        at = first[:longer[step]] + step
        later = after[:len(at)]
        both = forward[at] * later
        forward[at] = both / both.sum(axis=1, keepdims=True)
        back = (local[at] * later) @ move.T
        after[:len(at)] = back / back.sum(axis=1, keepdims=True)
    return forward


def fit(texts: list[str], languages: list[str], rounds: int = 15, rate: float = 0.5, seed: int = 7) -> Model:
    """A model from labelled texts.

    The words of a language's texts are cut into sequences of ``WINDOW``. Half of the
    sequences go on in another language from a random word on, which is
    how the field learns what a switch looks like.
    """
    names = sorted(set(languages))
    draw = np.random.default_rng(seed)
    words = Words.of(texts)
    label = np.repeat([names.index(x) for x in languages], words.counts)
    order = np.argsort(label, kind="stable")
    order = np.resize(order, -(-len(order) // WINDOW) * WINDOW)
    chains = order.reshape(-1, WINDOW)
    other = draw.permutation(len(chains))
    switch = np.where(draw.random(len(chains)) < 0.5, draw.integers(1, WINDOW, len(chains)), WINDOW)
    chains = np.where(np.arange(WINDOW) < switch[:, None], chains, chains[other])
    flat, n = chains.ravel(), len(names)
    truth = np.eye(n, dtype=np.float32)[label[flat]]
    counts = np.full(len(chains), WINDOW)
    gram_word = np.repeat(np.arange(len(words.gram_starts)), np.diff(np.r_[words.gram_starts, len(words.grams)]))
    gram = words.grams[words.gram_starts[0]:]
    model = Model(names, np.zeros((TABLE + 1, n), np.float32), np.zeros((len(words.whole), TABLE, n), np.float32), np.zeros((n, n), np.float32))
    sums = [np.full_like(w, 1e-3) for w in (model.grams, model.whole, model.transitions)]
    pairs = truth.reshape(-1, WINDOW, n)
    seen = np.einsum("cta,ctb->ab", pairs[:, :-1], pairs[:, 1:])
    for _ in range(rounds):
        chances = forward_backward(model.emissions(words)[flat], counts, model.transitions)
        error = np.zeros((len(label), n))
        np.add.at(error, flat, truth - chances)
        steps = [np.stack([np.bincount(gram, error[gram_word, k], TABLE + 1) for k in range(n)], axis=1),
                 np.stack([[np.bincount(i, error[:, k], TABLE) for k in range(n)] for i in words.whole]).transpose(0, 2, 1)]
        # Expected switches, taking neighbours as independent given their own probabilities.
        near = chances.reshape(-1, WINDOW, n)
        steps.append(seen - np.einsum("cta,ctb->ab", near[:, :-1], near[:, 1:]))
        steps[0][TABLE] = 0
        for weights, total, step in zip((model.grams, model.whole, model.transitions), sums, steps, strict=True):
            step = step / len(flat) - 1e-6 * weights
            total += step * step * len(flat)
            weights += rate * step * np.sqrt(len(flat)) / np.sqrt(total)
    return model


def _spread_pieces(text: Column, most_characters: int) -> Column:
    """The text, or, of a longer one, pieces from its beginning to its end, without the words that a cut went through."""
    size = most_characters // PIECES
    last = F.char_length(text) - size
    pieces = [F.regexp_replace(F.substring(text, (F.floor(last * i / (PIECES - 1)) + 1).cast("int"), F.lit(size)), r"^\S+\s+|\s+\S+$", "") for i in range(PIECES)]
    return F.when(F.char_length(text) <= most_characters, text).otherwise(F.concat_ws(" ", *pieces))


def fit_on(labelled: DataFrame, texts_per_language: int = 500, most_characters: int = 600) -> Model | None:
    """A model from ``labelled(text, lang)``; None if no row has both.

    Learns from up to ``texts_per_language`` different texts of every language,
    those with the smallest hash, and from ``most_characters`` of each, spread
    over the whole text.
    """
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'").select("lang", "text", F.xxhash64("text").alias("place"))
    first = Window.partitionBy("lang").orderBy("place")
    chosen = (usable.select("lang", "place").distinct().withColumn("rank", F.row_number().over(first))
              .where(F.col("rank") <= texts_per_language).drop("rank"))
    rows = (usable.join(F.broadcast(chosen), ["lang", "place"]).select("lang", "place", _spread_pieces(F.col("text"), most_characters).alias("text"))
            .groupBy("lang", "place").agg(F.min("text").alias("text")).orderBy("place", "lang").collect())
    rows = [r for r in rows if _LETTER.search(r.text)]
    return fit([r.text for r in rows], [r.lang for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with lang_pred and score, from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, as is
    everything without a model. Other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for texts in batches:
            found = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            usable = np.flatnonzero([fitted is not None and t is not None and _LETTER.search(t) is not None for t in texts])
            sizes = np.cumsum([len(texts.iloc[i]) for i in usable]) // GROUP_CHARACTERS
            for group in np.unique(sizes):
                rows = usable[sizes == group]
                language, share = fitted.identify(texts.iloc[rows].tolist())
                found.iloc[rows, 0] = np.array(fitted.languages, object)[language]
                found.iloc[rows, 1] = share
            yield found

    others, new = [c for c in docs.columns if c not in ("lang_pred", "score")], unused_name(docs, "found")
    return docs.select(*others, identified("text").alias(new)).select(*others, f"{new}.*")


def held_out_fold(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Languages of all documents in the folder ``sf_dir``, learned from those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_on(docs.where(~held_out_fold(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", held_out_fold(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
