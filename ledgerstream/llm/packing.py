"""Packing tokenized documents into training sequences by best-two-fit.

Each document becomes its token ids and an end id, cut into pieces only where
it is longer than a sequence. Pieces are then packed: a sequence is filled
greedily with the longest piece that still fits; if room is left, its shortest
piece makes way for the two unpacked pieces that fill the widened gap best.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerstream.llm.staging import staged, text_chunks

TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces that one task packs together; each group leaves at most a few sequences part-filled.
GROUP_PIECES = 65_536
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 700_000


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit bytes, encoding every distinct word once.

    For tokenizers that never join text across white space, the ids of a text
    are those of its words one after another.
    """

    def __init__(self, path: str, remembered_words: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.remembered_words = remembered_words

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [_lowered((t or "").encode()).split() for t in texts]
        used = set().union(*split)
        if len(self.known) > self.remembered_words:
            self.known = {w: self.known[w] for w in used if w in self.known}
        new = used.difference(self.known)
        # A full stop or comma behind a plain letter is a token of its own, so such words need no encoding.
        ended = [w for w in new if w[-1:] in (b".", b",") and 97 <= w[-2:][0] <= 122]
        new = list((new.difference(ended) | {w[:-1] for w in ended} | {b".", b","}).difference(self.known))
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, struct.pack(f"<{len(ids)}I", *ids)) for w, ids in zip(part, [e.ids for e in found], strict=True))
        ids = self.known.__getitem__
        self.known.update([(w, ids(w[:-1]) + ids(w[-1:])) for w in ended])
        return [b"".join(map(ids, words)) for words in split]


def _lowered(text: bytes) -> bytes:
    """The text in lower case, as the tokenizer takes it, unless that could make up a special token."""
    return text if b"<|" in text else text.lower()


_encoders: dict[tuple[str, int], WordEncoder] = {}


def _encoder(path: str, remembered_words: int) -> WordEncoder:
    if (path, remembered_words) not in _encoders:
        _encoders[path, remembered_words] = WordEncoder(path, remembered_words)
    return _encoders[path, remembered_words]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False,
                 remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Pieces of every row of ``docs(doc_id, text)``: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A null or blank text is one piece that holds the end id alone. Rows that
    repeat a doc_id, or have none, are documents of their own.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    fields = ["doc_id", "piece", "length", "ids_crc32", *["ids"] * with_ids]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pieces leave text by text group, so that a task never holds the ids of a whole batch.
        for part in text_chunks(batches, "text", 1_000_000):
            rows = [(doc, n, ids[at:at + width]) for doc, ids in zip(part["doc_id"], _encoder(tokenizer, remembered_words).encode(part["text"].tolist()), strict=True)
                    for ids in [ids + end] for n, at in enumerate(range(0, len(ids), width))]
            found = pd.DataFrame({"doc_id": [r[0] for r in rows], "piece": [r[1] for r in rows], "length": [len(r[2]) // 4 for r in rows],
                                  "ids_crc32": [zlib.crc32(r[2]) for r in rows]})
            if with_ids:
                found["ids"] = [np.frombuffer(r[2], "<i4") for r in rows]
            yield found

    # As a string, since pandas turns whole numbers into floats where some are null.
    schema = "doc_id string, piece int, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(pieces, schema)
            .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "piece", (F.col("piece").cast("long") * capacity).alias("start"), *fields[2:]))


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every length; lengths lie in 1..capacity."""
    order = np.argsort(lengths, kind="stable")
    stop = np.searchsorted(lengths[order], np.arange(capacity + 2), side="left").tolist()
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    # Bit n of present: a piece of length n is unpacked; mirror has it at capacity - n.
    present = sum(1 << n for n, count in enumerate(left) if count)
    mirror = sum(1 << capacity - n for n, count in enumerate(left) if count)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(n: int) -> None:
        nonlocal present, mirror
        left[n] -= 1
        if not left[n]:
            present ^= 1 << n
            mirror ^= 1 << capacity - n

    def give_back(n: int) -> None:
        nonlocal present, mirror
        if not left[n]:
            present ^= 1 << n
            mirror ^= 1 << capacity - n
        left[n] += 1

    def pair(most: int, over: int) -> tuple[int, int] | None:
        """Two unpacked lengths with the largest sum in over+1..most."""
        for total in range(most, over, -1):
            match = present & mirror >> capacity - total
            if total % 2 == 0 and left[total // 2] == 1:
                match &= ~(1 << total // 2)
            if match:
                a = match.bit_length() - 1
                return a, total - a
        return None

    number = 0
    while present:
        room, chosen = capacity, []
        while n := (present & (2 << room) - 1).bit_length() - 1 if present & (2 << room) - 1 else 0:
            take(n)
            chosen.append(n)
            room -= n
        if room and (two := pair(room + chosen[-1], chosen[-1])):
            give_back(chosen.pop())
            for n in two:
                take(n)
                chosen.append(n)
        at = 0
        for n in chosen:
            stop[n + 1] -= 1
            bins[order[stop[n + 1]]], offsets[order[stop[n + 1]]] = number, at
            at += n
        number += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with sequence_id and offset; any columns beside ``length`` are kept.

    Pieces are dealt evenly to groups of about ``GROUP_PIECES``, whatever the
    size of the table, and each group is packed on its own.
    """
    pieces = staged(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES)
    group = F.pmod(F.xxhash64("_piece"), F.lit(max(1, groups)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_two_fit(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({"_piece": rows["_piece"], "sequence_id": rows["_group"].astype("int64") * (1 << 32) + bins, "offset": offsets})

    placed = (pieces.select("_piece", "length", group.alias("_group")).groupBy("_group")
              .applyInPandas(place, "_piece long, sequence_id long, offset long"))
    return pieces.join(placed, "_piece").drop("_piece")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, with_ids: bool = True,
                   remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Every document's pieces with their place in the packed sequences.

    ``tokenizer`` is a tokenizer file, by default the word-level one in the
    folder ``TOKENIZER_DIR``. Other columns than doc_id and text are ignored; no
    rows give no rows. Workers keep the ids of about ``remembered_words`` words, at some 200
    bytes each, also while they run later jobs; fewer words take more time.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(token_pieces(docs, tokenizer, capacity, with_ids=with_ids, remembered_words=remembered_words), capacity)


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """Places and id checksums of all documents in the folder ``sf_dir``, packed to 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_ids=False)
