"""Vocabularies of pieces, sampled segmentations and token counts.

A text is seen as a lattice: its nodes are the places between characters, its edges the pieces of the
vocabulary that match there, found by an Aho-Corasick automaton. A character that no piece matches has an
edge of its own, which stands for its bytes. As no piece goes on behind a space, words are lattices of
their own, and what is known about a word serves all its occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0  # below the lowest score, for a character without a piece
_HIDDEN = "\ud800"  # stands for SPACE in a text; no valid text has it
_BETWEEN = "\ud801"  # stands between words
_WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")  # no piece has a line break
_LEAST_SCORE = -1e6  # lower ones say that a piece is never wanted
_WORDS_KEPT = 400_000
_EDGES_KEPT = 8_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores, and the ids of the 256 bytes."""

    pieces: tuple[tuple[str, int, float], ...]
    bytes_from: int

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model whose characters fall back to bytes; control pieces are left out."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        own = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
        return cls(tuple((model.id_to_piece(i), i, model.get_score(i)) for i in own), model.piece_to_id("<0x00>"))


class Lattice:
    """The edges of many words at once, for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        top = max(number for _, number, _ in vocabulary.pieces) + 1
        self.sizes, self.scores = np.zeros(top, np.int64), np.zeros(top)
        for piece, number, score in vocabulary.pieces:
            self.automaton.add_word(piece, number)
            self.sizes[number], self.scores[number] = len(piece), score
        self.automaton.make_automaton()
        self.unknown = min(s for _, _, s in vocabulary.pieces) - UNKNOWN_PENALTY

    def edges(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Start, end and piece of each edge in order of the ends, longest first; and the depth of each node.

        Words lie behind each other on one line of nodes; a word's first node has depth 0. An unknown
        character has minus its code point less 1 as piece, and is the last edge to its end.
        """
        text = _BETWEEN.join(words)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        end, piece = found[:, 0] + 1, found[:, 1]
        size = self.sizes[piece]
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        matched = codes == ord(_BETWEEN)
        matched[end[size == 1] - 1] = True
        missing = np.flatnonzero(~matched)
        end, size = np.concatenate((end, missing + 1)), np.concatenate((size, np.ones(len(missing), np.int64)))
        piece = np.concatenate((piece, -codes[missing] - 1))
        order = np.argsort(end, kind="stable")
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        depth = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return (end - size)[order], end[order], piece[order], depth

    def weights(self, piece: np.ndarray) -> np.ndarray:
        return np.where(piece < 0, self.unknown, self.scores[np.maximum(piece, 0)])


def _levels(end: np.ndarray, depth: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges by the depth of their ends, with the places where another end begins."""
    order = np.argsort(depth[end], kind="stable")
    for edges in np.split(order, np.flatnonzero(np.diff(depth[end][order])) + 1):
        if len(edges):
            yield edges, np.flatnonzero(np.diff(end[edges], prepend=-1))


_lattices: dict[Vocabulary, Lattice] = {}


def _lattice(vocabulary: Vocabulary) -> Lattice:
    if vocabulary not in _lattices:
        _lattices[vocabulary] = Lattice(vocabulary)
    return _lattices[vocabulary]


class WordCounts(dict):
    """Number of pieces on the best path through each word."""

    def __init__(self, vocabulary: Vocabulary):
        self.lattice = _lattice(vocabulary)

    def learn(self, words: list[str]) -> None:
        """Viterbi with the score and the count of each node's best path; only a higher score displaces a path.

        Of equal scores the path with the longest last piece stays.
        """
        start, end, piece, depth = self.lattice.edges(words)
        weight = self.lattice.weights(piece)
        code = -piece - 1
        cost = np.where(piece < 0, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF), 1)
        scores, counts = np.zeros(len(depth)), np.zeros(len(depth), np.int64)
        for edges, heads in _levels(end, depth):
            total = scores[start[edges]] + weight[edges]
            best = np.maximum.reduceat(total, heads)
            tops = np.flatnonzero(total == np.repeat(best, np.diff(heads, append=len(edges))))
            first = edges[tops[np.searchsorted(tops, heads)]]
            scores[end[first]] = best
            counts[end[first]] = counts[start[first]] + cost[first]
        self.update(zip(words, counts[np.append(np.flatnonzero(depth == 0)[1:], len(depth)) - 1].tolist()))

    def totals(self, texts: list[list[str]]) -> list[int]:
        new = list({w: None for text in texts for w in text if w not in self})
        if new:
            self.learn(new)
        found = [sum(map(self.__getitem__, text)) for text in texts]
        if len(self) > _WORDS_KEPT:  # what came first has the frequent words
            for word in new:
                del self[word]
        return found


def _words(text: str | None) -> list[str]:
    return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []


def count_tokens(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of a text under a unigram tokenizer with this vocabulary, without making them.

    A space is put in front of the text, and an unknown character counts as its bytes. Null and empty
    texts have no tokens.
    """
    known: list[WordCounts] = []

    def of_batch(texts: pd.Series) -> pd.Series:
        if not known:
            known.append(WordCounts(vocabulary))
        parts = [known[0].totals([_words(x) for x in texts.iloc[i : i + 256]]) for i in range(0, len(texts), 256)]
        return pd.Series([n for part in parts for n in part], dtype="int64")

    return F.pandas_udf(of_batch, "long").asNondeterministic()(text)


def _random(keys: np.ndarray) -> np.ndarray:
    """A number above 0 and up to 1 for each 64-bit key, always the same one."""
    x = keys * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return ((x >> np.uint64(11)).astype(float) + 1.0) * 2.0**-53


class _Column:
    """An array that grows at its end without being copied each time, and can be cut back."""

    def __init__(self, kind: type):
        self.room, self.size = np.empty(1 << 16, kind), 0

    def extend(self, values: np.ndarray) -> None:
        size = self.size + len(values)
        if size > len(self.room):
            self.room = np.concatenate((self.room[: self.size], np.empty(2 * size - self.size, self.room.dtype)))
        self.room[self.size : size] = values
        self.size = size

    @property
    def values(self) -> np.ndarray:
        return self.room[: self.size]


class Sampler:
    """Draws segmentations with probabilities in proportion to exp(alpha * sum of scores).

    Forward filtering sums the weights of all paths to each node, once for each distinct word. Backward
    sampling starts at the words' ends and draws the last edge of all words at once, then the one before.
    """

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        self.lattice, self.bytes_from, self.alpha = _lattice(vocabulary), vocabulary.bytes_from, alpha
        self.ends: dict[str, int] = {}
        # Of each edge: the share of its end node's weight up to this edge, the node before and the piece.
        # Of each node: the first edge to it, and whether it is a word's first node.
        self.shares, self.before, self.piece = map(_Column, (np.float64, np.int32, np.int32))
        self.edge, self.root = map(_Column, (np.int32, bool))

    def learn(self, words: list[str]) -> None:
        """Forward filtering of new words, with logarithms of the weights."""
        start, end, piece, depth = self.lattice.edges(words)
        weight = self.alpha * np.maximum(self.lattice.weights(piece), _LEAST_SCORE)
        sums = np.zeros(len(depth))
        for edges, heads in _levels(end, depth):
            total = sums[start[edges]] + weight[edges]
            top = np.maximum.reduceat(total, heads)
            parts = np.exp(total - np.repeat(top, np.diff(heads, append=len(edges))))
            sums[end[edges[heads]]] = top + np.log(np.add.reduceat(parts, heads))
        part = np.cumsum(np.exp(sums[start] + weight - sums[end]))
        heads = np.flatnonzero(np.diff(end, prepend=-1))
        sizes = np.diff(heads, append=len(end))
        part -= np.repeat(np.concatenate(([0.0], part[heads[1:] - 1])), sizes)
        part[heads + sizes - 1] = 1.0
        known = self.root.size
        first = np.zeros(len(depth), np.int64)
        first[end[heads]] = self.shares.size + heads
        self.edge.extend(first)
        self.shares.extend(part)
        self.before.extend(known + start)
        self.piece.extend(piece)
        self.root.extend(depth == 0)
        self.ends.update(zip(words, (known + np.append(np.flatnonzero(depth == 0)[1:], len(depth)) - 1).tolist()))

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Ids for each text; ``keys`` are the seeds of the texts."""
        words = [_words(t.replace(SPACE, _HIDDEN)) for t in texts]
        known = self.root.size, self.shares.size
        new = list({w: None for text in words for w in text if w not in self.ends})
        if new:
            self.learn(new)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        node = np.fromiter(map(self.ends.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
        place = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seed = np.repeat(keys, sizes) ^ _mix(place)
        alive, steps = np.arange(len(node)), []
        shares, before, piece, first, root = (x.values for x in (self.shares, self.before, self.piece, self.edge, self.root))
        while len(alive):
            edge, share = first[node[alive]], _random(seed[alive] + np.uint64(len(steps)))
            later = np.flatnonzero(shares[edge] < share)
            while len(later):
                edge[later] += 1
                later = later[shares[edge[later]] < share[later]]
            steps.append((alive, piece[edge]))
            node[alive] = before[edge]
            alive = alive[~root[node[alive]]]
        if self.shares.size > _EDGES_KEPT:  # what came first has the frequent words
            self.edge.size = self.root.size = known[0]
            self.shares.size = self.before.size = self.piece.size = known[1]
            for word in new:
                del self.ends[word]
        # Put the pieces of each word, drawn from its end, in the order of the text.
        drawn = np.zeros(len(node), np.int64)
        for at, _ in steps:
            drawn[at] += 1
        last = np.cumsum(drawn)
        pieces = np.zeros(int(drawn.sum()), np.int64)
        for step, (at, found) in enumerate(steps):
            pieces[last[at] - 1 - step] = found
        cuts = np.concatenate(([0], last))[np.cumsum(sizes)][:-1]
        return [self._with_bytes(p) for p in np.split(pieces, cuts)] if len(texts) else []

    def _with_bytes(self, pieces: np.ndarray) -> np.ndarray:
        pieces = np.where((pieces < 0) & (pieces >= -128), self.bytes_from - pieces - 1, pieces)
        if not (pieces < 0).any():
            return pieces
        out: list[int] = []
        for p in pieces.tolist():
            char = chr(-p - 1) if p < 0 else ""
            out += [self.bytes_from + b for b in char.replace(_HIDDEN, SPACE).encode()] if char else [p]
        return np.array(out, np.int64)


def _mix(places: np.ndarray) -> np.ndarray:
    x = (places.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def decoder(vocabulary: Vocabulary):
    """Function from ids to the bytes of the text that they were made from."""
    table = {i: piece.replace(SPACE, " ").encode() for piece, i, _ in vocabulary.pieces}
    table |= {vocabulary.bytes_from + b: bytes([b]) for b in range(256)}
    return lambda ids: b"".join(map(table.__getitem__, ids))[1:]


def sample_pieces(
    docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", alpha: float = 0.0005, seed: int = 0
) -> DataFrame:
    """One row per document: its id, ``piece_ids`` drawn at random, ``n_pieces`` and ``lossless``.

    The id and ``seed`` fix the draw, whatever the batch or the cluster; rows that share an id draw from
    the same numbers. ``alpha`` scales the scores: at 0 all segmentations are as likely, and the higher it
    is the more often the best one comes. Models made by merging hold minus the merge's rank as score,
    which takes a small one. ``lossless`` tells whether the ids decode to the text. A null text has null
    ids, an empty one none.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, decode = Sampler(vocabulary, alpha), decoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                texts = part.column("text").to_pylist()
                keys = part.column("seed").to_numpy().view(np.uint64)
                ids = sampler.sample([t or "" for t in texts], keys)
                ends = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
                missing = pa.array([t is None for t in texts])
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)), mask=missing)
                same = [decode(i.tolist()) == (t or "").encode() for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), lists, pa.array(np.diff(ends).astype(np.int64)), pa.array(same)],
                    names=["id", "piece_ids", "n_pieces", "lossless"],
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.lit(seed), id_col).alias("seed"))
    return rows.mapInArrow(run, f"id {kind}, piece_ids array<int>, n_pieces long, lossless boolean").withColumnRenamed("id", id_col)
