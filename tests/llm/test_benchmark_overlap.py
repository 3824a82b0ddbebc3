"""Benchmark passages in documents, against a search of every window. All texts are made up."""

import re

import pytest
from helpers import documents, random_texts

from marquee.llm.benchmark_overlap import find_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_overlaps(texts, items):
    out = []
    for text in texts:
        words, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            passage = plain_words(passage)
            n = min(10, len(passage))
            windows = {tuple(passage[i : i + n]) for i in range(len(passage) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add("" if item is None else str(item))
        out.append((len(words), len(hit), sorted(found)))
    return out


@pytest.fixture(scope="module")
def texts():
    return random_texts()


def test_overlaps_equal_brute_force(spark, texts):
    source = plain_words(texts[3]) + plain_words(texts[5])
    items = [
        (10, " ".join(source[:25])), (9, "?? " + ", ".join(source[30:44]).upper()), (9, " ".join(source[50:61])), (2, "x X x"),
        (3, " ".join(source[5:9])), (4, "É" + source[0]), (None, " ".join(source[-12:])), (6, None), (7, " - "), (8, texts[0]), (8, texts[0]),
        (11, "x " * 40),
    ]
    docs = documents(spark, texts + ["Éa É", "x-x_x", "-x", "x x x x"])
    found = find_overlaps(docs, spark.createDataFrame(items, "item_id int, text string").withColumnRenamed("item_id", "doc_id"), item_id="doc_id")
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert [rows[i] for i in range(len(rows))] == plain_overlaps(texts + ["Éa É", "x-x_x", "-x", "x x x x"], items)
    assert sum(r[1] > 0 for r in rows.values()) > 10


def test_null_ids_repeated_rows_and_empty_tables(spark):
    words = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(None, words), (None, words), (1, None), (1, "w1")], "doc_id long, text string")
    items = spark.createDataFrame([(5, words)], "item_id long, text string")
    assert sorted((r["n_words"], r["n_hit"], len(r["spans"])) for r in find_overlaps(docs, items).collect()) == [
        (0, 0, 0), (1, 0, 0), (12, 12, 3), (12, 12, 3)
    ]
    assert {(r["n_hit"], *r["items"]) for r in find_overlaps(docs, items.limit(0)).collect()} == {(0,)}
    assert find_overlaps(docs.limit(0), items).count() == 0
