"""Removing passages that occur more than once in a collection of documents.

A passage is a window of a number of consecutive words. Seeds are found by winnowing: of the short word
grams in each window the one with the smallest hash is its anchor, so equal windows have equal anchors.
Neighbouring windows with the same anchor make one stretch of text, which is a row of two hashes: of the
anchor, and of the whole stretch. Documents meet on anchors. A stretch found elsewhere as a whole is
repeated entirely; where only the anchor is shared, the match is extended to both sides by comparing the
windows around it. Copies are merged inside each batch before anything is shuffled, so a passage found in
a third of all documents sends a few rows per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.tables import saved

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORDS_KEPT = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word, 7)
        return value


_hashes = _WordHashes()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Grams:
    """Hashes of any run of words of a text, each from two prefix sums."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        if len(_powers[0]) <= n:
            for k, factor in enumerate((_BASE, _INVERSE)):
                steps = np.full(2 * n + 1, factor, np.uint64)
                steps[0] = 1
                _powers[k] = np.cumprod(steps, dtype=np.uint64)
        hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, n)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers[0][:n], dtype=np.uint64)))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _powers[1][start])


def _stretches(grams: _Grams, n: int, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First and last window of each stretch, its anchor's hash and its own."""
    at = np.arange(n - gram + 1)
    hashes = grams(at, at + gram)
    view = np.lib.stride_tricks.sliding_window_view(hashes, window - gram + 1)
    anchors = view.argmin(1) + np.arange(len(view))
    last = np.append(np.flatnonzero(np.diff(anchors)), len(anchors) - 1)
    first = np.append(0, last[:-1] + 1)
    return first, last, hashes[anchors[first]], grams(first, last + window)


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in ascending order of their starts, with touching ones made one."""
    if not len(start):
        return start, end
    reach = np.maximum.accumulate(end)
    new = np.append(True, start[1:] > reach[:-1])
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)]


# A row is a span of words that is surely repeated (copies 0), or a hashed run of windows that may be.
# whole is the hash of all words of the run, copies the times that its batch has it: 1, or 2 for more.
_ROW = {"key": "long", "whole": "long", "first": "long", "last": "long", "copies": "int", "asked": "boolean"}


def _shared(ids: pa.Array, doc: np.ndarray, first: np.ndarray, last: np.ndarray, key: np.ndarray, whole: np.ndarray,
            asked: np.ndarray, window: int) -> pa.RecordBatch:
    """The rows of a batch. Runs that it has twice become spans, and one row tells other batches of them."""
    order = np.lexsort((key, whole))
    same = (whole[order][1:] == whole[order][:-1]) & (key[order][1:] == key[order][:-1])
    again, head = np.zeros(len(order), bool), np.ones(len(order), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    head[order[1:][same]] = False
    spans = np.flatnonzero(again & asked)
    by_place = spans[np.lexsort((first[spans], doc[spans]))]
    far = np.int64(1) << np.int64(40)  # documents side by side on one line, so that spans merge at once
    start, end = _merged(doc[by_place] * far + first[by_place], doc[by_place] * far + last[by_place] + window)
    rows = np.flatnonzero(head)
    n = len(start)
    mix = lambda a, b: np.concatenate((a, b))
    spread = _mixed((start + 1).astype(np.uint64))  # spans pass through the exchange evenly
    columns = [
        ids.take(pa.array(mix(start // far, doc[rows]))),
        pa.array(mix(spread, key[rows]).view(np.int64)), pa.array(mix(np.zeros(n, np.uint64), whole[rows]).view(np.int64)),
        pa.array(mix(start % far, first[rows])), pa.array(mix((end - 1) % far + 1, last[rows])),
        pa.array(mix(np.zeros(n, np.int32), 1 + again[rows].astype(np.int32))), pa.array(mix(np.zeros(n, bool), asked[rows])),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["id", *_ROW])


def _joined(parts: list[tuple[np.ndarray, ...]], width: int, kinds: tuple) -> list[np.ndarray]:
    return [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, kinds[k]) for k in range(width)]


def _seeds(window: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text in enumerate(batch.column(1)):
                words = (text.as_py() or b"").split()
                if len(words) >= window:
                    first, last, key, whole = _stretches(_Grams(words), len(words), window, gram)
                    parts.append((np.full(len(first), doc), first, last, key, whole))
            doc, first, last, key, whole = _joined(parts, 5, (int, int, int, np.uint64, np.uint64))
            yield _shared(batch.column(0), doc, first, last, key, whole, np.ones(len(doc), bool), window)

    return run


def _windows(window: int):
    """Every window of the runs that share only their anchor, as a run of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, (text, runs) in enumerate(zip(batch.column(1), batch.column(2))):
                if runs.is_valid and text.is_valid:
                    packed = np.sort(np.array(runs.as_py(), np.int64))
                    first, sizes, asked = packed >> 20, (packed >> 1) & 0x7FFFF, (packed & 1).astype(bool)
                    at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    hashes = _Grams(text.as_py().split())(at, at + window)
                    parts.append((np.full(len(at), doc), at, hashes, np.repeat(asked, sizes)))
            doc, at, key, asked = _joined(parts, 4, (int, int, np.uint64, bool))
            yield _shared(batch.column(0), doc, at, at, key, key, asked, window)

    return run


def _kept_text(text: bytes, words: list[bytes], keep: np.ndarray) -> bytes:
    """The kept words with their own white space; one space or line break stands for what was cut out."""
    out, at, gap, cut = [], 0, b"", False
    for word, stays in zip(words, keep.tolist()):
        start = text.index(word, at)
        gap += text[at:start]
        at = start + len(word)
        if stays:
            if out:
                out.append((b"\n" if b"\n" in gap else b" ") if cut else gap)
            out.append(word)
            gap, cut = b"", False
        else:
            cut = True
    return b"".join(out)


def _without(layout: str):
    """Cuts the spans out of each text, and counts its words and those removed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = text.as_py()
                words = (text or b"").split()
                keep = np.ones(len(words), bool)
                for span in spans.as_py() or ():
                    keep[span >> 31 : span & 0x7FFFFFFF] = False
                sizes.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                if layout == "words":
                    text = b" ".join([w for w, k in zip(words, keep.tolist()) if k])
                elif removed[-1]:
                    text = _kept_text(text, words, keep)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "text", "n_words", "n_removed"],
            )

    return run


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, gram: int = 8, layout: str = "text"
) -> DataFrame:
    """``docs`` without the words of repeated passages, and with ``n_words`` and ``n_removed`` for each row.

    A word goes if it lies in a window of ``window`` words whose words also start anywhere else, in
    another document or the same one; every occurrence goes, and windows are judged on the input. Words
    are runs of characters other than ASCII white space. With ``layout`` "text" kept words keep their
    white space, with "words" they are joined by one space and a null text becomes an empty one. A row
    that repeats another with the same id and text loses every passage of a window's length. Columns of
    ``docs`` called ``n_words`` or ``n_removed`` are replaced.
    """
    text = F.col(text_col).cast("binary")
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text_col.lower(), "n_words", "n_removed")]
    base = docs.select(
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("id"),
        F.struct(F.lit(0).alias("_"), *others).alias("row"),
        text.alias("text"),
    )
    kind = base.schema["id"].dataType.simpleString()
    rows = f"id {kind}, " + ", ".join(f"{k} {v}" for k, v in _ROW.items())

    seeds = base.select("id", "text").mapInArrow(_seeds(window, gram), rows)
    size = F.col("last") - F.col("first") + 1
    run = F.shiftleft("first", 20).bitwiseOR(F.shiftleft(size, 1))
    # Counted before they are joined, and saved in between, so that joins can split an anchor that many texts have.
    anchors = saved(seeds.where("copies > 0").groupBy("key").agg(F.sum("copies").alias("met")).where("met > 1"), "anchors")
    met = saved(seeds.join(anchors, "key", "left").where("copies = 0 or met is not null").select(*seeds.columns), "seeds")
    stretches = saved(
        met.where("copies > 0").groupBy("key", "whole")
        .agg(F.sum("copies").alias("same"), F.min_by(F.struct("id", "first", "last"), "first").alias("one")),
        "stretches",
    )
    varied = saved(stretches.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "varied")
    none = F.lit(None).cast("long")
    whole = F.col("same") > 1
    found = saved(
        met.where("copies > 0").join(stretches.select("key", "whole", "same"), ["key", "whole"])
        .select(
            "id",
            F.when(whole, F.col("first")).alias("start"),
            F.when(whole, F.col("last") + window).alias("end"),
            F.when(~whole, run.bitwiseOR(F.lit(1))).alias("run"),
        )
        .union(met.where("copies = 0").select("id", "first", "last", none))
        .union(stretches.where(whole).join(varied, "key", "left_semi").select("one.*").select("id", none, none, run)),
        "found",
    )
    asked = found.where("run is not null").groupBy("id").agg(F.collect_list("run").alias("runs"))
    windows = (
        base.join(asked, "id", "left").select("id", "text", "runs").mapInArrow(_windows(window), rows)
        .withColumn("same", F.sum("copies").over(Window.partitionBy("key")))
        .where("copies = 0 or asked and same > 1")
        .select("id", F.col("first").alias("start"), F.when(F.col("copies") == 0, F.col("last")).otherwise(F.col("last") + window).alias("end"))
    )
    spans = (
        found.where("start is not null").select("id", "start", "end").union(windows)
        .groupBy("id").agg(F.collect_list(F.shiftleft("start", 31).bitwiseOR(F.col("end"))).alias("spans"))
    )
    cut = base.join(spans, "id", "left").select("row", "text", "spans").mapInArrow(
        _without(layout), f"row {base.schema['row'].dataType.simpleString()}, text binary, n_words long, n_removed long"
    )
    new = {text_col.lower(): F.col("text").cast("string").alias(text_col)}
    columns = [new.get(c.lower(), F.col("row")[c].alias(c)) for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    return cut.select(*columns, "n_words", "n_removed")
