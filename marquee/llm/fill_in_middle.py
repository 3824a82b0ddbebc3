"""Rearranging documents so that a model learns to fill in the middle, over seekable compressed texts.

A text is kept as zstandard frames that are compressed one by one, each with the running numbers of
units (lines), characters and bytes up to its end. A cut at a unit decompresses only the frame that holds
it, and a part of a text is read as a stream of frames, so no step unpacks more than one frame at a time.
Rearranged texts are kept in the same form.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_FRAMES = "array<struct<units:long,chars:long,bytes:long,data:binary>>"
_ARROW = pa.list_(pa.struct({"units": pa.int64(), "chars": pa.int64(), "bytes": pa.int64(), "data": pa.binary()}))


def _characters(part: bytes) -> int:
    """Code points that begin in ``part``, which may start or end inside one."""
    return int(np.count_nonzero(np.frombuffer(part, np.uint8) & 0xC0 != 0x80))


def compressed(chunks: Iterable[bytes], size: int) -> list[dict]:
    """Frames of ``size`` bytes of text for a stream of chunks; the last frame also ends an open line."""
    pack = zstandard.ZstdCompressor(level=1).compress
    frames: list[dict] = []
    units = chars = total = 0
    waiting = bytearray()

    def close(part: bytes) -> None:
        nonlocal units, chars, total
        units, chars, total = units + part.count(b"\n"), chars + _characters(part), total + len(part)
        frames.append({"units": units, "chars": chars, "bytes": total, "data": pack(part)})

    ended = True
    for chunk in chunks:
        for at in range(0, len(chunk), size):
            waiting += chunk[at : at + size]
            if len(waiting) >= size:
                close(bytes(waiting[:size]))
                del waiting[:size]
        ended = chunk.endswith(b"\n") if chunk else ended
    if waiting:
        close(bytes(waiting))
    if not ended:
        frames[-1]["units"] += 1
    return frames


class FramedText:
    """Reads parts of a text from its frames; only the last one read stays unpacked."""

    def __init__(self, frames: list[dict]):
        self.frames = frames
        self.ends = [f["bytes"] for f in frames]
        self.units = frames[-1]["units"] if frames else 0
        self.size = self.ends[-1] if frames else 0
        self._unpacked: tuple[int, bytes] = (-1, b"")

    def _frame(self, i: int) -> tuple[int, bytes]:
        """Where frame ``i`` starts, and its text."""
        if self._unpacked[0] != i:
            self._unpacked = i, zstandard.ZstdDecompressor().decompress(self.frames[i]["data"])
        return (self.ends[i - 1] if i else 0), self._unpacked[1]

    def read(self, start: int, end: int) -> Iterator[bytes]:
        i = bisect_right(self.ends, start)
        while start < end:
            first, text = self._frame(i)
            yield text[start - first : end - first]
            start, i = self.ends[i], i + 1

    def cut_after(self, unit: int) -> tuple[int, int]:
        """Bytes and characters in the first ``unit`` units."""
        if not unit:
            return 0, 0
        if unit == self.units:
            return self.size, self.frames[-1]["chars"]
        i = bisect_left(self.frames, unit, key=lambda f: f["units"])
        before = self.frames[i - 1] if i else {"units": 0, "chars": 0}
        first, text = self._frame(i)
        end = int(np.flatnonzero(np.frombuffer(text, np.uint8) == 10)[unit - before["units"] - 1]) + 1
        return first + end, before["chars"] + _characters(text[:end])

    def find(self, mark: bytes) -> int:
        """The place of the first ``mark``, or -1; it may lie across frames."""
        tail = b""
        for i in range(len(self.frames)):
            first, text = self._frame(i)
            at = (tail + text).find(mark)
            if at >= 0:
                return first - len(tail) + at
            tail = (tail + text)[1 - len(mark) :]
        return -1


def _rearranged(text: FramedText, name: str, seed: int, rate: int, spm_rate: int) -> tuple:
    """Units, form, characters of prefix and middle, and the new text as a stream."""
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    h = [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]
    if not text.size or h[2] % 100 >= rate or any(text.find(mark) >= 0 for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text.units, "plain", None, None, text.read(0, text.size)
    (a, before), (b, upto) = (text.cut_after(u) for u in sorted((h[0] % (text.units + 1), h[1] % (text.units + 1))))
    parts = [(PREFIX, 0, a), (SUFFIX, b, text.size)]
    form = "spm" if h[3] % 100 < spm_rate else "psm"
    parts = [*(parts[::-1] if form == "spm" else parts), (MIDDLE, a, b)]
    return text.units, form, before, upto - before, (c for mark, x, y in parts for c in (mark, *text.read(x, y)))


def _restored(text: FramedText, form: str) -> Iterator[bytes]:
    """The original text of a rearranged one, read between its marks."""
    if form == "plain":
        yield from text.read(0, text.size)
        return
    places = {mark: text.find(mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from text.read(places[mark] + len(mark), min([p for p in places.values() if p > places[mark]], default=text.size))


def store_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frame_bytes: int = 1 << 18) -> DataFrame:
    """The id and the ``frames`` of every row's text; null and empty texts have none. Other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frames = [compressed([text.as_py() or b""], frame_bytes) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(frames, _ARROW)], names=[id_col, "frames"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, f"`{id_col}` {kind}, frames {_FRAMES}")


def rearrange(
    stored: DataFrame, seed: int, rate: int = 100, spm_rate: int = 50, id_col: str = "doc_id", frame_bytes: int = 1 << 18
) -> DataFrame:
    """Every stored text with its middle moved to the end; one row for each of ``stored``.

    Two cuts between units, drawn from ``seed`` and the row's id, make prefix, middle and suffix. ``form``
    is ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` (``<S>`` suffix ``<P>`` prefix ``<M>``
    middle) for ``spm_rate`` of 100 texts, or ``plain``, unchanged: empty texts, those that hold a mark, and
    all beyond ``rate`` of 100. Also returns the number of units ``n``, ``prefix_chars`` and ``middle_chars``
    (null if plain), and the new text as ``frames``. Rows with the same id are cut by the same draw, a null
    id counts as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, frames in zip(batch.column(0), batch.column(1)):
                name = "" if not name.is_valid else str(name.as_py())
                *measures, chunks = _rearranged(FramedText(frames.as_py()), name, seed, rate, spm_rate)
                rows.append((*measures, compressed(chunks, frame_bytes)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), _ARROW)
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, *names])

    names = ["n", "form", "prefix_chars", "middle_chars", "frames"]
    kind = stored.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, frames {_FRAMES}"
    return stored.select(id_col, "frames").mapInArrow(run, schema)


def _parts(frames: pa.Scalar, form: pa.Scalar | None) -> Iterator[bytes]:
    text = FramedText(frames.as_py())
    return _restored(text, form.as_py()) if form is not None else text.read(0, text.size)


def text_of(frames: Column, form: Column | None = None) -> Column:
    """The text in ``frames`` as one string; with ``form``, the text as it was before :func:`rearrange`."""

    def of_batch(frames: pa.Array, *form: pa.Array) -> pa.Array:
        return pa.array([b"".join(_parts(*row)) for row in zip(frames, *(form or [[None] * len(frames)]))], pa.binary())

    return F.arrow_udf(of_batch, "binary")(frames, *([] if form is None else [form])).cast("string")


def sha256_of(frames: Column, form: Column | None = None) -> Column:
    """SHA-256 in hex of what :func:`text_of` returns, taken frame by frame."""

    def of_batch(frames: pa.Array, *form: pa.Array) -> pa.Array:
        digests = []
        for row in zip(frames, *(form or [[None] * len(frames)])):
            digest = hashlib.sha256()
            for part in _parts(*row):
                digest.update(part)
            digests.append(digest.hexdigest())
        return pa.array(digests, pa.string())

    return F.arrow_udf(of_batch, "string")(frames, *([] if form is None else [form]))
