"""Chat formatting on token level, with a loss mask and a reversible text form.

A turn becomes <turn> role <text> content <end>. Role and content are encoded
on their own as ordinary text and the three markers are spliced in as reserved
ids, so no content can produce a marker. In the text form the markers are
strings; such strings (and those of other chat templates) inside a content
are broken by a backslash, which reading back removes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Reserved ids from the end of the vocabulary on, with their strings in the text form.
END, TURN, TEXT = 50256, 50257, 50258
MARKERS = {TURN: "<|turn|>", TEXT: "<|text|>", END: "<|end|>"}

_CONTROL = r"(\|\w+\|>|/?s>|</?SYS>>|/?INST\])"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string, so that none is left."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


_tokenizers: dict[str, Tokenizer] = {}


def _tokenizer(path: str) -> Tokenizer:
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        _tokenizers[path] = tokenizer
    return _tokenizers[path]


def encode_turns(roles: list[str], texts: list[str], path: str, trained: str) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Token ids and loss mask of each turn; the mask covers the contents of the role ``trained``."""
    encode = _tokenizer(path).encode_batch_fast
    names = {r: e.ids for r, e in zip(set(roles), encode([escape(r) for r in set(roles)], add_special_tokens=False), strict=True)}
    contents = encode([escape(t) for t in texts], add_special_tokens=False)
    heads = [len(names[r]) + 2 for r in roles]
    ids = np.concatenate([np.array([TURN, *names[r], TEXT, *c.ids, END], np.int32) for r, c in zip(roles, contents, strict=True)])
    stops = np.cumsum([h + len(c.ids) + 1 for h, c in zip(heads, contents, strict=True)])
    starts = np.r_[0, stops[:-1]]
    # +1 where a trained content begins and -1 where it ends; the running sum is the mask.
    steps = np.zeros(len(ids) + 1, np.int8)
    learned = np.array([r == trained for r in roles])
    np.add.at(steps, (starts + heads)[learned], 1)
    np.add.at(steps, (stops - 1)[learned], -1)
    mask = np.cumsum(steps[:-1], dtype=np.int8)
    return np.split(ids, stops[:-1]), np.split(mask, stops[:-1])


def format_turns(turns: DataFrame, tokenizer: str | None = None, trained: str = "assistant") -> DataFrame:
    """(conv_id, turn, ids, loss) of every row of ``turns(conv_id, turn, role, text)``.

    A conversation's sequence is its rows in the order of turn, one after
    another; it is not gathered into one row, as a conversation can be of any
    length. Null roles and texts count as empty. Rows that repeat a turn all stay.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    @F.pandas_udf("ids array<int>, loss array<tinyint>")
    def encoded(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        ids, loss = [], []
        for at in range(0, len(texts), 500):
            more = encode_turns(roles[at:at + 500].tolist(), texts[at:at + 500].tolist(), path, trained)
            ids += more[0]
            loss += more[1]
        return pd.DataFrame({"ids": ids, "loss": loss})

    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    return turns.select("conv_id", "turn", encoded(*text).alias("turn_tokens")).select("conv_id", "turn", "turn_tokens.*")


def read_turns(ids: list[np.ndarray], loss: list[np.ndarray], path: str) -> list[tuple[str, str, str, int]]:
    """(role, text, text under the mask, characters of the text form) of formatted turns, from the tokens alone."""
    parts = []
    for turn, mask in zip(ids, loss, strict=True):
        at = int(np.flatnonzero(turn == TEXT)[0])
        parts += [turn[1:at], turn[at + 1:-1], turn[mask.astype(bool)]]
    texts = _tokenizer(path).decode_batch([p.tolist() for p in parts], skip_special_tokens=False)
    markers = sum(map(len, MARKERS.values()))
    return [(unescape(role), unescape(text), unescape(under), len(role) + len(text) + markers)
            for role, text, under in zip(texts[::3], texts[1::3], texts[2::3], strict=True)]


def conversation_digests(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row for each conversation with counts and checksums of what its tokens say when read back.

    Each conversation streams through one task in turn order (repeated turns in
    the order of their tokens), with only the running checksums in memory.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    schema = "conv string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        for batch in batches:
            done = []
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                for conv, turn in zip(part["conv"], read_turns(part["ids"].tolist(), part["loss"].tolist(), path), strict=True):
                    if now is None or conv != now[0]:
                        done += [now] if now else []
                        now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    role, text, under, chars = turn
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                    now[3] += len(under)
                    now[4].update(under.encode())
                    now[5] += chars
            yield rows(done)
        if now:
            yield rows([now])

    def rows(done: list[list]) -> pd.DataFrame:
        return pd.DataFrame([(c, n, t.hexdigest(), k, u.hexdigest(), f) for c, n, t, k, u, f in done],
                            columns=["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    conv = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    return (formatted.select(conv.alias("conv"), "turn", "ids", "loss")
            .repartition("conv").sortWithinPartitions("conv", "turn", "ids")
            .mapInPandas(run, schema)
            .select(F.expr("try_cast(conv as long)").alias("conv_id"), "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all rows of ``turns`` and sum up each conversation as read back from the result."""
    return conversation_digests(format_turns(turns))
