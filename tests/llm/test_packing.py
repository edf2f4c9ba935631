"""Token ids against direct encoding, and packed sequences against their limits."""

import os
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerstream.llm import packing
from tests.llm.rows import documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
DIRECT = Tokenizer.from_file(PATH)
ENCODER = packing.WordEncoder(PATH)


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t\r\x0b\x0c\x1c\x85  ́'sS<|endoftext|>eİß한"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_ids_equal_direct_encoding(text):
    assert np.frombuffer(ENCODER.encode([text])[0], "<u4").tolist() == DIRECT.encode(text, add_special_tokens=False).ids


def test_few_remembered_words_give_the_same_ids():
    encoder = packing.WordEncoder(PATH, remembered_words=50)
    for i in range(20):
        text = " ".join(f"word{i * 20 + j}, and" for j in range(30))
        assert encoder.encode([text]) == ENCODER.encode([text])
        assert len(encoder.known) <= 50 + 2 * len(set(text.split())) + 2


def test_every_length_is_placed_once_without_gaps():
    draw = random.Random(3)
    for lengths in ([], [10], [6, 6, 6, 6], [draw.randint(1, 100) for _ in range(3000)], [draw.choice((1, 49, 51, 100)) for _ in range(500)]):
        bins, offsets = packing.best_two_fit(np.array(lengths, np.int64), 100)
        ends = {}
        for b, o, n in sorted(zip(bins.tolist(), offsets.tolist(), lengths, strict=True)):
            assert ends.get(b, 0) == o
            ends[b] = o + n
        assert all(end <= 100 for end in ends.values())
        assert len(ends) <= 1 + sum(lengths) / 100 * 1.03


def test_two_pieces_replace_the_smallest():
    # Greedy takes 60 and then 25; 20 + 20 fill the gap of 40 exactly.
    bins, _ = packing.best_two_fit(np.array([60, 25, 20, 20]), 100)
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_packed_documents_read_back(spark):
    texts = ["", None, "one two", "one two", "long words here " * 700, "x" * 3000, "Ünïcode and <|endoftext|> marks"]
    rows = packing.pack_documents(documents(spark, texts), PATH, capacity=256).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for doc_id, text in enumerate(texts):
        expected = [*DIRECT.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [i for r in pieces for i in r.ids] == expected
        assert [r.start for r in pieces] == list(range(0, len(expected), 256))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in pieces)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:], strict=False):
        assert (s == s2 and o + n == o2) or (s < s2 and o2 == 0)
    digests = packing.pack_documents(documents(spark, texts), PATH, capacity=256, with_ids=False)
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in digests.collect()} == {
        (r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows}


def test_no_documents(spark):
    assert packing.pack_documents(documents(spark, []), PATH).count() == 0
