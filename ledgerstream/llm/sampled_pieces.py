"""Distinct random segmentations of a text into SentencePiece pieces, and back.

A text's lattice has a node at every character and an edge for every piece
that fits. Segmentations are drawn without replacement by Gumbel top-k: each
carries its log probability plus Gumbel noise, and the k largest sums win. A
best-first search finds them without listing the rest. A node's perturbed
value is the largest below it; its best edge inherits the value, and the other
edges wait in a queue with theirs, drawn under that ceiling. The noise is a
hash of the row's key and the place in the text, so a row always gives the same draw.

A text falls into words where no piece holds both characters beside the gap. A word's part
of the lattice is built once for all its occurrences and kept for later batches, up to a
limit, and the texts of a batch are searched together.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerstream.llm.staging import text_chunks
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
#: How the vocabulary writes a space.
SPACE = "▁"
#: No draw of noise in double precision lifts an edge by more than this.
HIGHEST_NOISE = 80.0
#: Stands for a character without a piece of its own, which is written as bytes.
_BYTES = 1 << 24
#: Words are forgotten once those kept have more characters than this.
KEPT_CHARACTERS = 1_500_000


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _placed(place: np.ndarray) -> np.ndarray:
    """What a place adds to a seed; that of a sum of places is the sum of theirs."""
    return place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes of numbers; overwrites ``x``."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _noise(x: np.ndarray) -> np.ndarray:
    """Standard Gumbel noise, a hash of seeds with their places added; overwrites ``x``."""
    x = _mixed(x)
    x >>= np.uint64(11)
    noise = x.astype(np.float64)
    noise *= 2.0**-53
    noise += 2.0**-54
    for _ in range(2):
        np.log(noise, out=noise)
        np.negative(noise, out=noise)
    return noise


def _extended(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings that are one character longer."""
    return (hashes + codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)


def _pair(codes: np.ndarray) -> np.ndarray:
    """A 20-bit hash of each character and the next one."""
    return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)) >> np.uint32(12)


def _slot(hashes: np.ndarray, turn: int) -> np.ndarray:
    return (hashes >> np.uint64(44 - 9 * turn) & np.uint64((1 << 20) - 1)).astype(np.int64)


class PieceSampler:
    """Draws segmentations with one vocabulary.

    The vocabulary ranks its pieces but has no probabilities, so a piece
    counts as often as Zipf's law gives its rank, to the power ``sharpness``.
    """

    def __init__(self, model: str, sharpness: float = 1.0):
        self.processor = SentencePieceProcessor(model_file=model)
        usable = [i for i in range(self.processor.get_piece_size()) if not (
            self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i))]
        pieces = [self.processor.id_to_piece(i).replace(SPACE, " ") for i in usable]
        self.longest = max(map(len, pieces))
        self.weight = np.array([-sharpness * math.log(10 - self.processor.get_score(i)) for i in usable])
        self.pieces = np.array(usable, np.int32)
        self.bytes = np.array([self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # Pieces, then other beginnings of pieces, by the hash of their characters: each is in one of a few tables, at a place of its own.
        strings = list(dict.fromkeys([*pieces, *(piece[:n] for piece in pieces for n in range(1, len(piece)))]))
        hashes = np.zeros(len(strings), np.uint64)
        for n in range(self.longest):
            rows = np.flatnonzero([len(x) > n for x in strings])
            hashes[rows] = _extended(hashes[rows], np.array([ord(strings[i][n]) for i in rows], np.uint32))
        self.tables = []
        left = np.arange(len(strings))
        while len(left):
            table = np.full(1 << 20, -1, np.int32)
            places = _slot(hashes[left], len(self.tables))
            table[places] = left
            self.tables.append(table)
            left = left[table[places] != left]
        self.hashes = hashes
        # Pairs of characters inside pieces; another pair with the same hash only makes a word longer.
        self.joined = np.zeros(1 << 20, bool)
        for piece in pieces:
            self.joined[_pair(_codes(piece))] = True
        self.steps = self.step_places = np.zeros(0, np.int64)
        self._forget()

    def _counted(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The numbers below ``n``, and what that many edges add to a seed."""
        if len(self.steps) < n:
            self.steps = np.arange(n)
            self.step_places = _placed(self.steps * 64)
        return self.steps[:n], self.step_places[:n]

    def _forget(self) -> None:
        """Start without words."""
        self.kinds = {}
        self.kind_start = np.zeros(1, np.int64)
        self.lattice = [np.zeros(0, t) for t in (np.int32, np.uint8, np.int32, np.int32, np.float64)]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of the piece, or beginning of one, with each hash, or -1."""
        found = self.tables[0][_slot(hashes, 0)]
        # An empty place means that there is no such string; one taken by another string, that it may be in the next table.
        other = np.flatnonzero((self.hashes[found] != hashes) & (found >= 0))
        for turn, table in enumerate(self.tables[1:], 1):
            found[other] = table[_slot(hashes[other], turn)]
            other = other[(self.hashes[found[other]] != hashes[other]) & (found[other] >= 0)]
        found[other] = -1
        return found

    def _numbered(self, text: str, codes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The number of each word of a text, by a hash of its characters and their places; new words get their lattices."""
        if self.kind_start[-1] > KEPT_CHARACTERS:
            self._forget()
        place = np.arange(len(codes)) - np.repeat(start, size)
        hashes = np.add.reduceat(_mixed(_placed(place + 1) + codes), start) if len(start) else np.zeros(0, np.uint64)
        hashes, which = np.unique(hashes, return_inverse=True)
        kind = np.fromiter(map(self.kinds.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(kind < 0)
        if len(new):
            kind[new] = len(self.kinds) + np.arange(len(new))
            some = np.empty(len(hashes), np.int64)
            some[which] = np.arange(len(start))
            start, size = start[some[new]], size[some[new]]
            first, *rest = self._lattices([text[a:b] for a, b in zip(start.tolist(), (start + size).tolist(), strict=True)])
            for kept, more in zip(self.lattice, (first + len(self.lattice[2]), *rest), strict=True):
                kept.resize(len(kept) + len(more), refcheck=False)
                kept[len(kept) - len(more):] = more
            self.kind_start = np.r_[self.kind_start, self.kind_start[-1] + np.cumsum(size)]
            self.kinds.update(zip(hashes[new].tolist(), kind[new].tolist(), strict=True))
        return kind[which]

    def _lattices(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """For each character its first edge and number of edges; for each edge the piece, its length and its log probability given the node."""
        codes = _codes("".join(words))
        size = np.fromiter(map(len, words), np.int64, len(words))
        end = np.repeat(np.cumsum(size), size)
        at, hashes, edges = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for n in range(1, self.longest + 1):
            inside = at + n <= end[at]
            at = at[inside]
            hashes = _extended(hashes[inside], codes[at + n - 1])
            row = self._find(hashes)
            hit = (row >= 0) & (row < len(self.pieces))
            edges.append((at[hit], self.pieces[row[hit]], np.full(int(hit.sum()), n, np.int32), self.weight[row[hit]]))
            if n == 1:
                lost = ~hit
                code = codes[at[lost]]
                edges.append((at[lost], np.where(code < 128, self.bytes[code & 127], (code + _BYTES).astype(np.int32)), np.full(int(lost.sum()), 1, np.int32), np.full(int(lost.sum()), 2 * self.weight.min())))
            # Where no piece begins like this, none is longer.
            at, hashes = at[row >= 0], hashes[row >= 0]
        degree = sum(np.bincount(e[0], minlength=len(codes)) for e in edges)
        # Nodes are laid out from the ends of the words to their beginnings.
        to_end = end - np.arange(len(codes))
        order = np.argsort(to_end.astype(np.uint16) if to_end.max(initial=0) < 1 << 16 else to_end, kind="stable")
        first = np.empty(len(codes), np.int64)
        first[order] = np.cumsum(degree[order]) - degree[order]
        total = int(degree.sum())
        piece, length, chance, node = np.empty(total, np.int32), np.empty(total, np.int32), np.empty(total), np.empty(total, np.int64)
        filled = first.copy()
        for at, pieces, n, weight in edges:
            slot = filled[at]
            piece[slot], length[slot], chance[slot], node[slot] = pieces, n, weight, at
            filled[at] += 1
        # below: log of the summed weights of all ways from a node to the end of its word, where it is 0.
        below = np.zeros(len(codes) + 1)
        steps = np.r_[np.searchsorted(to_end[order], np.arange(1, int(to_end.max(initial=0)) + 1)), len(order)]
        for a, b in zip(steps, steps[1:], strict=False):
            nodes = order[a:b]
            part = slice(first[nodes[0]], first[nodes[-1]] + degree[nodes[-1]])
            after = node[part] + length[part]
            value = chance[part] + np.where(after < end[node[part]], below[np.minimum(after, len(codes))], 0.0)
            starts = first[nodes] - part.start
            top = np.maximum.reduceat(value, starts)
            below[nodes] = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, degree[nodes])), starts))
            chance[part] = value - np.repeat(below[nodes], degree[nodes])
        return first, degree, piece, length, chance

    def sample(self, texts: list[str], seeds: np.ndarray, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``k`` distinct segmentations of each text: ids, log probability and log chance of being drawn."""
        # As in the processor, a space is put before the text.
        texts = [" " + t if t else "" for t in texts]
        text_size = np.array([len(t) for t in texts], np.int64)
        text_start = np.cumsum(text_size) - text_size
        joined = "".join(texts)
        total = len(joined)
        codes = _codes(joined)
        opens = np.ones(total, bool)
        opens[1:] = ~self.joined[_pair(codes)]
        opens[text_start[text_size > 0]] = True
        word_start = np.flatnonzero(opens)
        word_of = np.cumsum(opens) - 1
        size = np.diff(word_start, append=total)
        kind = self._numbered(joined, codes, word_start, size)
        first_edge, degree, piece, length, chance = self.lattice
        first_node = self.kind_start[kind]
        owner = np.searchsorted(text_start + text_size, word_start, side="right")
        # Noise depends on the row and the place in its text, not on the rest of the batch.
        seeds = seeds.astype(np.uint64)
        word_seed = seeds[owner] + _placed((word_start - text_start[owner]) * 4096)

        def edges_at(node: np.ndarray, seed: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            """All edges of some nodes with their seeds: how many each has, where they start, which they are, and perturbed."""
            n = degree[node].astype(np.int64)
            starts = np.cumsum(n) - n
            nth, added = self._counted(int(n.sum()))
            edge = np.repeat(first_edge[node] - starts, n)
            edge += nth
            # One number for each edge and turn of the text: 64 edges for a character, and 64 turns for an edge.
            value = np.repeat(seed + _placed(turn - starts * 64), n)
            value += added
            value = _noise(value)
            value += chance[edge]
            return n, starts, edge, value

        def walk(word: np.ndarray, at: np.ndarray, chosen: np.ndarray, turn: int) -> None:
            """Follow the best edges from each place to the end of its word."""
            node, place, left, seed = first_node[word] + at, word_start[word] + at, size[word] - at, word_seed[word] + _placed(at * 4096)
            while len(node):
                n, starts, edge, value = edges_at(node, seed, turn)
                hit = np.flatnonzero(value == np.repeat(np.maximum.reduceat(value, starts), n))
                if len(hit) > len(node):
                    hit = hit[np.searchsorted(hit, starts)]
                best = edge[hit]
                chosen[place] = best
                step = length[best]
                inside = np.flatnonzero(step < left)
                step = step[inside]
                node, place, left, seed = node[inside] + step, place[inside] + step, left[inside] - step, seed[inside] + _placed(step.astype(np.int64) * 4096)

        paths = []
        found = [[] for _ in texts]
        alive = np.arange(len(texts))
        ceiling = _noise(seeds + _placed(np.full(len(texts), 2**40)))
        source, branch, branch_edge = np.zeros(len(texts), np.int64), text_start.copy(), np.full(len(texts), -1)
        queue = [np.zeros(0, t) for t in (np.int64, np.float64, np.int64, np.int64, np.int64)]
        for turn in range(k):
            chosen = np.full(total, -1, np.int64)
            live = np.zeros(len(texts), bool)
            live[alive] = True
            fresh = branch.copy()
            if turn:
                # Up to where it turns off, a path is the one that it comes from.
                kept = np.where(live, branch - text_start, 0)
                old = np.arange(int(kept.sum())) + np.repeat(text_start - np.cumsum(kept) + kept, kept)
                chosen[old] = np.choose(np.repeat(source, kept), [p[old] for p in paths])
                chosen[branch[alive]] = branch_edge[alive]
                fresh[alive] = branch[alive] + length[branch_edge[alive]]
                word = word_of[branch[alive]]
                at = fresh[alive] - word_start[word]
                inside = at < size[word]
                walk(word[inside], at[inside], chosen, turn)
            word = np.flatnonzero(live[owner] & (word_start >= fresh[owner]))
            walk(word, np.zeros(len(word), np.int64), chosen, turn)
            paths.append(chosen)
            on = np.flatnonzero(chosen >= 0)
            gained = np.r_[0.0, np.cumsum(chance[chosen[on]])]
            begins = np.searchsorted(on, np.r_[text_start, total])
            ids = piece[chosen[on]]
            for t in alive:
                found[t].append((self._ids(ids[begins[t]:begins[t + 1]]), gained[begins[t + 1]] - gained[begins[t]]))
            # The edges not taken join the queue; those too far down cannot come up any more.
            text = np.repeat(np.arange(len(texts)), np.diff(begins))
            before = gained[:-1] - gained[begins[text]]
            # Dealt into k + 1 hands, a text's edges have at least k + 1 values from the lowest best hand on; less can't win.
            hands = np.full((len(texts), k + 1), -np.inf)
            for high, low in ((np.inf, -8), (-8, -HIGHEST_NOISE - 40 * k)):
                near = np.flatnonzero((before <= high) & (before > low) & (on >= fresh[text]))
                if not len(near):
                    continue
                place, node_before, node_text = on[near], before[near], text[near]
                word = word_of[place]
                at = place - word_start[word]
                n, starts, edge, value = edges_at(first_node[word] + at, word_seed[word] + _placed(at * 4096), turn)
                best = np.maximum.reduceat(value, starts)
                value[starts + chosen[place] - edge[starts]] = -np.inf
                # Only edges this close to their node's best can pass the lowest hand.
                top, least = ceiling[node_text], hands.min(axis=1)[node_text]
                reach = np.nan_to_num(np.expm1(top - least) * np.exp(node_before + best - top), nan=np.inf, posinf=np.inf)
                rest = np.flatnonzero(value > np.repeat(best - 1.001 * reach - 1e-9, n))
                whose = np.searchsorted(starts, rest, side="right") - 1
                edge, value, owners = edge[rest], value[rest], node_text[whose]
                top = ceiling[owners]
                gap = top - node_before[whose] - value + np.log1p(-np.exp(np.minimum(value - best[whose], -1e-16)))
                under = top - np.maximum(gap, 0) - np.log1p(np.exp(-np.abs(gap)))
                np.maximum.at(hands, (owners, np.arange(len(whose)) % (k + 1)), under)
                able = under >= hands.min(axis=1)[owners]
                whose, edge, under = whose[able], edge[able], under[able]
                queue = [np.r_[q, new] for q, new in zip(queue, (node_text[whose], under, np.full(len(whose), turn), place[whose], edge), strict=True)]
            order = np.lexsort((-queue[1], queue[0]))
            queue = [q[order] for q in queue]
            rank = np.arange(len(order)) - np.searchsorted(queue[0], queue[0])
            head = rank == 0
            alive = queue[0][head]
            ceiling = np.full(len(texts), -np.inf)
            ceiling[alive], source[alive], branch[alive], branch_edge[alive] = (q[head] for q in queue[1:])
            queue = [q[(rank > 0) & (rank <= k)] for q in queue]
        return [[(ids, float(p), _log_inclusion(p - last)) for ids, p in rows] for rows, last in zip(found, ceiling, strict=True)]

    def _ids(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids, with bytes for characters that have no piece."""
        if pieces.max(initial=0) < _BYTES:
            return pieces
        lost = pieces >= _BYTES
        code = pieces[lost] - _BYTES
        n = np.ones(len(pieces), np.int64)
        n[lost] = 2 + (code >= 0x800) + (code >= 0x10000)
        ids = np.repeat(pieces, n)
        ids[np.repeat(lost, n)] = self.bytes[np.frombuffer("".join(map(chr, code.tolist())).encode(), np.uint8)]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of any segmentation."""
        return self.processor.decode(ids)

    def decode_all(self, rows: list[np.ndarray]) -> list[str]:
        """The text of each of one or more segmentations."""
        return self.processor.decode(rows, num_threads=1)


def _log_inclusion(above: float) -> float:
    """log(1 - exp(-exp(above))): the chance that a segmentation's value passes the first one left out."""
    if above > 3:
        return 0.0 if above > 700 else math.log1p(-math.exp(-math.exp(above)))
    return math.log(-math.expm1(-math.exp(above))) if above > -30 else above


_samplers: dict[str, PieceSampler] = {}


def _sampler(path: str) -> PieceSampler:
    if path not in _samplers:
        _samplers[path] = PieceSampler(path)
    return _samplers[path]


def sample_segmentations(docs: DataFrame, row_key: Column, k: int = 2, model: str | None = None) -> DataFrame:
    """Up to ``k`` distinct segmentations of every row of ``docs(doc_id, text)``.

    Returns doc_id, sample (from 1, in the order drawn), ids, log_probability,
    log_inclusion, and whether the ids read back as the text; ``k`` is at most 30.
    Texts with fewer segmentations give all of them; null and
    empty texts give one without ids. Rows with equal keys and texts draw alike.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(path)
        for batch in batches:
            # Results leave piece by piece, so that a task never holds those of a whole batch.
            for part in text_chunks([batch.to_pandas().fillna({"text": ""})], "text", 500_000):
                drawn = sampler.sample(part["text"].tolist(), part["seed"].to_numpy(), k)
                docs, numbers, texts, draws = zip(*((doc, n, text, draw) for doc, text, draws in zip(part["doc_id"], part["text"], drawn, strict=True)
                                                    for n, draw in enumerate(draws, 1)), strict=True)
                ids, log_probability, log_inclusion = zip(*draws, strict=True)
                # Arrow takes the ids as one array; as a column of arrays, pandas would hand them over one by one.
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs, pa.string()), pa.array(numbers, pa.int32()), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                    pa.array(log_probability, pa.float64()), pa.array(log_inclusion, pa.float64()),
                    pa.array([a == b for a, b in zip(sampler.decode_all(list(ids)), texts, strict=True)]),
                ], ["doc_id", "sample", "ids", "log_probability", "log_inclusion", "reads_back"])

    # doc_id travels as a string, since pandas turns whole numbers into floats where some are null.
    found = docs.select(F.col("doc_id").cast("string"), "text", F.xxhash64(row_key).alias("seed")).mapInArrow(
        sampled, "doc_id string, sample int, ids array<int>, log_probability double, log_inclusion double, reads_back boolean")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def decode_segmentations(segmented: DataFrame, model: str | None = None) -> DataFrame:
    """``segmented`` with ``text``, what its piece ``ids`` read; null ids read as null, none as the empty text."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)

    @F.pandas_udf(StringType())
    def read(ids: pd.Series) -> pd.Series:
        return ids.map(lambda row: None if row is None else _sampler(path).decode(row.tolist()))

    return segmented.withColumn("text", read("ids"))


def document_segmentations(spark, sf_dir: str) -> DataFrame:
    """Two segmentations of every document in the folder ``sf_dir``, drawn by doc_id."""
    return sample_segmentations(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.col("doc_id"))
