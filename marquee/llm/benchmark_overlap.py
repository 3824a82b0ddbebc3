"""Finding benchmark passages in documents, to keep test questions out of training data.

Words are hashed, and of the word grams in each window of consecutive words the one with the smallest
hash is the window's fingerprint. Equal windows have equal fingerprints, so a document that holds a
benchmark window shares a fingerprint with it: no shared passage of a window's length is missed. A first
join, on the few distinct fingerprints of a text, finds the documents worth a closer look. In those, each
hit is extended to the whole window around it, whose words must agree as well. All of this is done by
DataFrame functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # once A-Z are lower-cased
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _word_hashes(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.filter(F.split(lowered, _NOT_WORD), lambda word: word != ""), lambda word: F.xxhash64(word))


def _windows(hashed: DataFrame, window: int, gram: int) -> DataFrame:
    """A row for every window of ``words``: its place, fingerprint, hash of all its words and ``fresh``.

    ``fresh`` is false where the window before has the same fingerprint.
    """
    last = F.size("words") - window
    at = F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    hashed_run = lambda start, size: F.xxhash64(*[F.get("words", F.col("at") + (start + i)) for i in range(size)])
    grams = [hashed_run(i, gram) for i in range(window - gram + 1)]
    fingerprint = F.least(*grams) if len(grams) > 1 else grams[0]
    fresh = (F.col("at") == 0) | (grams[-1] == fingerprint) | (hashed_run(-1, gram) < fingerprint)
    return hashed.select("*", at.alias("at")).select(
        *[c for c in hashed.columns if c != "words"], "at",
        fingerprint.alias("fingerprint"), hashed_run(0, window).alias("whole"), fresh.alias("fresh"),
    )


def find_overlaps(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text",
    window: int = 10, gram: int = 6,
) -> DataFrame:
    """For every row of ``docs`` its id, ``n_words``, ``n_hit``, ``items`` and ``spans``.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window. ``spans``
    are the places in the document where windows occur (first word and the one after the last, which may
    overlap), ``n_hit`` counts the words in any of them, and ``items`` are the ids of their items as
    sorted strings, a null id as an empty one. Words are runs of letters, digits and characters beyond
    ASCII, and A-Z equal a-z. Null and empty texts have no words; then, and without items, nothing is hit.
    Repeated rows each get their result. Other columns are not read.
    """
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text_col).alias("text")).alias("key")
    texts = docs.select(key, _word_hashes(F.col(text_col)).alias("words"))
    wanted = items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), _word_hashes(F.col(text_col)).alias("words")
    )
    size = F.least(F.size("words"), F.lit(window))
    lengths = [r["n"] for r in wanted.select(size.alias("n")).where("n > 0").distinct().collect()]  # at most ``window``
    found = [docs.sparkSession.createDataFrame([], f"key {docs.select(key).schema['key'].dataType.simpleString()}, start int, end int, item string")]
    for n in sorted(lengths):
        k = min(gram, n)
        passages = saved(_windows(wanted.where(size == n), n, k).select("fingerprint", "whole", "item").distinct(), "benchmark")
        near = _windows(texts, n, k).where("fresh").select("key", "fingerprint")
        suspects = saved(near.join(passages, "fingerprint", "left_semi").select("key").distinct(), "suspects")
        hits = _windows(texts.join(suspects, "key", "left_semi"), n, k).join(passages, ["fingerprint", "whole"])
        found.append(hits.select("key", F.col("at").alias("start"), (F.col("at") + n).alias("end"), "item"))
    per_text = reduce(DataFrame.union, found).groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"), F.sort_array(F.collect_set("item")).alias("items")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["reach"]))).alias("n"),
            F.greatest(done["reach"], span["end"]).alias("reach"),
        ),
    )["n"]
    rows = docs.select(F.col(doc_id), key, F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return rows.join(per_text, "key", "left").select(
        doc_id, "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )
