"""Texts rearranged through compressed frames, against plain string operations. All texts are made up."""

import hashlib
import re

import pytest
from helpers import documents, random_texts
from pyspark.sql import functions as F

from marquee.llm.fill_in_middle import FramedText, compressed, rearrange, sha256_of, store_texts, text_of


def plain_form(doc_id, text, seed, rate, spm_rate):
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text or ""
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < spm_rate:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes, rate", [(7, 100), (1 << 18, 60)])
def test_rearranged_texts_equal_plain_operations(spark, frame_bytes, rate):
    texts = [t if t is None or len(t) < 20_000 else t[:9000] for t in random_texts()]
    texts += ["\n", "\n\n\n", "é\n𝄞 a\nñ", "a <S> b\nc", "<", "<P", "a\n<\nP>\nS>", "no line end", "ends\n", "\r\n\x0b \n"]
    stored = store_texts(documents(spark, texts), frame_bytes=frame_bytes)
    out = rearrange(stored, 7, rate, frame_bytes=frame_bytes).select(
        "*", text_of(F.col("frames")).alias("text"), text_of(F.col("frames"), F.col("form")).alias("restored"),
        sha256_of(F.col("frames"), F.col("form")).alias("digest"),
    )
    rows = {r["doc_id"]: r for r in out.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) == plain_form(i, text, 7, rate, 50)
        assert r["restored"] == (text or "") and r["digest"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


def test_a_cut_unpacks_one_frame():
    text = FramedText(compressed([b"line\n" * 1000], 50))
    unpacked = []
    read = text._frame
    text._frame = lambda i: unpacked.append(i) or read(i)
    assert text.cut_after(333) == (1665, 1665) and unpacked == [33]
    assert b"".join(text.read(1665, 1672)) == b"line\nli" and set(unpacked[1:]) == {33}


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (None, None)], "doc_id string, text string")
    rows = rearrange(store_texts(docs), 1).select("n", "form", text_of(F.col("frames")).alias("t")).collect()
    assert len(rows) == 3 and len(set(rows)) == 2 and (0, "plain", "") in set(map(tuple, rows))
    assert rearrange(store_texts(docs.limit(0)), 1).count() == 0
