"""Packing documents into token sequences of a fixed length.

A task packs its documents in rounds of a bounded number of tokens. Whole windows are cut off long
documents first. For the lengths that remain, combinations of two or three that fill a window exactly are
enumerated, and non-negative least squares finds how often to repeat each so that together they use up
the round's histogram of lengths. The patterns are used in the order of their counts, each as often as its
rounded count and at least once, while their lengths last. What is left over is laid end to end and cut at the window's edge, and its open end goes to the next round. Nothing is
shuffled, and memory does not grow with the input.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS_KEPT = 600_000  # distinct words whose ids a worker keeps
_BYTES_AT_ONCE = 4 << 20  # of texts whose words are looked up together
_MARK = "\x01"
# Latin letters at a word's start, up to its end or another ASCII character
_LETTERS = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+(?=[\x00-@\[-`{-\x7F]|\Z)")
_workers: dict[int, "WordIds"] = {}


class _Numbers(dict):
    """Words by number, in the order in which they first came."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _joined(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Parts of ``ids``, one after the other."""
    places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    places += np.arange(len(places))
    return ids[places]


class WordIds:
    """Token ids of texts, from a tokenizer that never joins text across white space.

    Each distinct word is encoded once and its ids are kept, so texts cost one look-up for each distinct word
    of a few megabytes. Once enough words are known, which by then has the frequent ones, others are forgotten
    after their batch.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        normalizer = json.loads(definition).get("normalizer") or {}
        # Where the tokenizer lower-cases, words that differ by the case of a-z are one.
        self.lowers = any(n["type"] == "Lowercase" for n in normalizer.get("normalizers", [normalizer]) if n)
        self.words = pa.array([], pa.string())
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, "<u4")
        mark = self._ids(_MARK)  # a word between others that shows where they end, if it is one token
        self.mark = int(mark[0]) if len(mark) == 1 else None
        self.letters = self._letters()

    def _letters(self) -> dict[int, str] | None:
        """How the tokenizer writes each Latin letter for its model, if it always gives letters at a word's start
        to the model by themselves, whatever ASCII character follows. None if it doesn't."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if splitter is None or any(_LETTERS.match(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()):
            return None

        def parts(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        letters = "".join(c for c in map(chr, range(256)) if _LETTERS.match(c))
        written = {ord(c): "".join(parts(c)) for c in letters}
        followers = [chr(c) + end for c in range(128) if not chr(c).isalpha() for end in ("", "s", "t", "d", "m", "re", "ve", "ll")]
        alone = all(parts(letters + x)[:1] == [letters.translate(written)] for x in ["", *followers])
        return written if alone else None

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _of_some(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids and their numbers of ids; many words are one text for the tokenizer."""
        text = f" {_MARK} ".join(words)
        if self.mark is not None and text.count(_MARK) == len(words) - 1:
            ids = self._ids(text)
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(words) - 1:
                return np.delete(ids, marks), np.diff(np.concatenate(([-1], marks, [len(ids)]))) - 1
        each = [self._ids(word) for word in words]
        return np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))

    def _of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids and their numbers of ids. Letters go to the tokenizer's model, and what follows them,
        which is often the same, to the tokenizer."""
        heads = [m.group() if self.letters and (m := _LETTERS.match(w)) else "" for w in words]
        rests = _Numbers()
        rest = np.fromiter((rests[w[len(h) :]] for w, h in zip(words, heads)), np.int64, len(words))
        tokens = [self.model.tokenize(h.translate(self.letters)) if h else () for h in heads]
        found = [(np.array([t.id for ts in tokens for t in ts], "<u4"), np.fromiter(map(len, tokens), np.int64, len(words)))]
        rests = list(rests)
        found += [self._of_some(rests[i : i + 400]) for i in range(0, len(rests), 400)]
        ids, sizes = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        places = np.stack([np.arange(len(words)), len(words) + rest], axis=1)
        return _joined(ids, (np.cumsum(sizes) - sizes)[places.ravel()], sizes[places.ravel()]), sizes[places].sum(1)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text, then ``end_id``; a null text is empty."""
        parts = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _BYTES_AT_ONCE
        first = [*np.unique(parts, return_index=True)[1].tolist(), len(texts)]
        for a, b in zip(first, first[1:]):
            yield from self._encode(texts[a:b], end_id)

    def _encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        texts = texts.cast(pa.string(), safe=False).fill_null("")  # not safe: bytes that are no UTF-8 stay as they are
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if self.lowers else texts)
        words = split.flatten().dictionary_encode()  # so that each distinct word is looked up once
        numbers = self._known(words.dictionary)[words.indices.to_numpy()]
        sizes = self.sizes[numbers]
        ids = _joined(self.ids, (np.cumsum(self.sizes) - self.sizes)[numbers], sizes)
        self._forget()
        ends = np.concatenate(([0], np.cumsum(sizes)))[split.offsets.to_numpy()[1:]]
        return np.split(np.insert(ids, ends, end_id), (ends + np.arange(1, len(ends) + 1))[:-1])

    def _known(self, words: pa.Array) -> np.ndarray:
        """The distinct words' numbers; the ids of new ones are added."""
        numbers = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().copy()
        new = words.take(np.flatnonzero(numbers < 0))
        numbers[numbers < 0] = np.arange(len(self.words), len(self.words) + len(new))
        parts = [(self.ids, self.sizes)]
        for at in range(0, len(new), 5000):
            some = new[at : at + 5000].cast(pa.binary()).to_numpy(zero_copy_only=False)
            parts.append(self._of_words([w.decode("utf-8", "replace") for w in some]))
        self.words = pa.concat_arrays([self.words, new])
        self.ids, self.sizes = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        return numbers

    def _forget(self) -> None:
        if len(self.words) > _WORDS_KEPT:
            self.words, self.sizes = self.words[:_WORDS_KEPT], self.sizes[:_WORDS_KEPT]
            self.ids = self.ids[: self.sizes.sum()]


def combinations_filling(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows of three ascending lengths, out of the given distinct ones or 0 for none, that sum up to ``window``."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    there[0] = True  # a pair is a triple with an empty piece
    values = np.flatnonzero(there)
    found = []
    for first in values[3 * values <= window]:
        second = values[(values >= max(first, 1)) & (2 * values <= window - first)]
        third = window - first - second
        fits = there[third]
        found.append(np.stack([np.full(fits.sum(), first), second[fits], third[fits]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 25) -> np.ndarray:
    """How often to use each pattern: non-negative x with the least squared error of A x against the histogram.

    Column p of A counts the lengths in pattern p. Solved by multiplicative updates, which keep x from
    becoming negative and only need sums over the patterns.
    """
    histogram = histogram.astype(float)
    histogram[0] = 0
    used = (patterns > 0).astype(float)
    gather = lambda values: (values[patterns] * used).sum(1)
    target = gather(histogram)
    x = np.full(len(patterns), histogram.sum() / max(1, 2 * len(patterns)))
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), (x[:, None] * used).ravel(), len(histogram))
        x *= target / np.maximum(gather(made), 1e-12)
    return x


def plan_round(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Groups of pieces that fill a window exactly, and the pieces left over, longest first.

    Pieces are given by their lengths, each between 1 and ``window`` - 1, and named by their places.
    """
    by_length: dict[int, list[int]] = {}
    for place, length in enumerate(lengths.tolist()):
        by_length.setdefault(length, []).append(place)
    groups = []
    patterns = combinations_filling(np.fromiter(by_length, np.int64, len(by_length)), window)
    left = np.bincount(lengths, minlength=window + 1)
    if len(patterns):
        counts = repeat_counts(patterns, left)
        left[0] = len(lengths)  # an empty piece never runs out
        patterns = patterns[np.argsort(-counts, kind="stable")]
        counts = np.maximum(1, np.rint(np.sort(counts)[::-1])).astype(int)
        for at in range(0, len(patterns), 500):
            some = slice(at, at + 500)
            for p in np.flatnonzero((left[patterns[some]] > 0).all(1)) + at:
                parts = [x for x in patterns[p].tolist() if x]
                times = min(counts[p], *(len(by_length[x]) // parts.count(x) for x in parts))
                groups += [[by_length[x].pop() for x in parts] for _ in range(times)]
                for x in parts:
                    left[x] = len(by_length[x])
    return groups, [place for length in sorted(by_length, reverse=True) for place in by_length[length]]


class _Packer:
    """Sequences of one task; a piece is (document's number, its start, its ids)."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.open: list[tuple] = []  # pieces of the sequence that is not full yet
        self.filled = 0

    def close(self, pieces: Iterable[tuple]) -> Iterator[tuple]:
        at = 0
        for doc, start, ids in pieces:
            yield doc, start, ids, self.sequence, at
            at += len(ids)
        self.sequence += 1

    def append(self, doc, start: int, ids: np.ndarray) -> Iterator[tuple]:
        """Lay a piece behind the open ones and cut it where the window ends."""
        while len(ids):
            head, ids = ids[: self.window - self.filled], ids[self.window - self.filled :]
            self.open.append((doc, start, head))
            self.filled += len(head)
            start += len(head)
            if self.filled == self.window:
                yield from self.close(self.open)
                self.open, self.filled = [], 0

    def round(self, pieces: list[tuple]) -> Iterator[tuple]:
        rest = []
        for doc, start, ids in pieces:
            while len(ids) >= self.window:
                yield from self.close([(doc, start, ids[: self.window])])
                start, ids = start + self.window, ids[self.window :]
            if len(ids):
                rest.append((doc, start, ids))
        groups, left = plan_round(np.fromiter((len(x[2]) for x in rest), np.int64, len(rest)), self.window)
        for group in groups:
            yield from self.close([rest[i] for i in group])
        for i in left:
            yield from self.append(*rest[i])

    def finish(self) -> Iterator[tuple]:
        """Cut the last, open sequence at powers of two, which need no padding."""
        pieces, left = self.open, self.filled
        self.open, self.filled, whole = [], 0, self.window
        while left:
            self.window = 1 << (left.bit_length() - 1)
            left -= self.window
            now, pieces, room = pieces, [], self.window
            full = []
            for doc, start, ids in now:
                if room:
                    full.append((doc, start, ids[:room]))
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:]))
                room = max(0, room - len(ids))
            yield from self.close(full)
        self.window = whole


_FIELDS = {"start": "long", "length": "long", "ids": "array<int>", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}


def pack(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", window: int = 2048,
    end_id: int = 1, round_tokens: int = 2_000_000,
) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens; one row per piece of a document.

    A document is its text's ids, then ``end_id``; a null text counts as empty. ``start`` is the number of
    the document's ids before the piece, ``offset`` the place of its first id in its sequence; the pieces
    of a sequence follow each other without gaps. All sequences are full but the last ones of each task,
    whose lengths are powers of two. Repeated and null ids are packed row by row; columns other than the
    id and the text are not read. The tokenizer's file is read where this is called; its model must not
    join text across white space.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    key = hash(definition)
    id_type = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _workers:
            _workers[key] = WordIds(definition)
        encoder = _workers[key]
        packer = _Packer(window, TaskContext.get().partitionId() << 36)
        waiting, tokens, done = [], 0, []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            docs_, starts, ids, sequences, offsets = zip(*rows)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(np.concatenate(ids).astype("<i4"))
            )
            columns = [pa.array([d[0] for d in docs_], id_arrow), pa.array(starts, pa.int64()), pa.array(sizes), lists,
                       pa.array([d[1] for d in docs_], pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=[id_col, *_FIELDS])

        def tables(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            for row in rows:
                done.append(row)
                if len(done) == 1000:
                    yield table(done)
                    done.clear()

        id_arrow = pa.int64()
        for batch in batches:
            id_arrow = batch.schema.field(0).type
            names = batch.column(0).to_pylist()
            for n, (name, ids) in enumerate(zip(names, encoder.encode(batch.column(1), end_id)), 1):
                waiting.append(((name, len(ids)), 0, ids))
                tokens += len(ids)
                # Every 256 documents of a batch, so that the same batches always give the same sequences.
                if tokens >= round_tokens and (n % 256 == 0 or n == len(names)):
                    yield from tables(packer.round(waiting))
                    waiting, tokens = [], 0
        yield from tables(packer.round(waiting))
        yield from tables(packer.finish())
        if done:
            yield table(done)
        pa.default_memory_pool().release_unused()  # workers stay between tasks

    schema = ", ".join([f"`{id_col}` {id_type.simpleString()}", *(f"{k} {v}" for k, v in _FIELDS.items())])
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, schema)


def ids_checksum(ids_col: str = "ids"):
    """Column with the CRC-32 of a list of ids, each as four bytes, lowest first."""

    def of_batch(ids: pa.Array) -> pa.Array:
        values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return F.arrow_udf(of_batch, "long")(F.col(ids_col))
