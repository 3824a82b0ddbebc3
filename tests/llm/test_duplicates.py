"""Near-duplicate groups and repeated passages against brute force."""

import hashlib
from collections import Counter

import pytest
import xxhash
from helpers import WORD, documents, random_texts
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_duplicates, remove_repeated_passages
from marquee.llm import repeated_passages
from marquee.llm.repeated_passages import remove_repeats
from marquee.llm.simhash_groups import group_documents, keep_one_of_each, linked_fingerprints
from marquee.llm.tables import components


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    names = list(range(len(prints)))
    for _ in prints:
        names = [min(names[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= distance) for p in prints]
    return names


def test_groups_equal_brute_force(spark):
    texts = random_texts()
    found = {r["doc_id"]: r for r in group_documents(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == plain_components(prints, 4)


@pytest.mark.parametrize("limit", [2048, 2])
def test_large_buckets_lose_no_link(spark, limit):
    """Chains of fingerprints that differ in few bits, with buckets compared in memory and spread out."""
    prints = [0x1234567890ABCDEF]
    for i in range(30):
        prints.append(prints[-1] ^ sum(1 << (i * 7 + k * 13) % 64 for k in range(3 + i % 4)))
    signed = [p - 2**64 if p >= 2**63 else p for p in dict.fromkeys(prints)]
    rows = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), bucket_limit=limit).collect()
    roots = {r["node"]: r["root"] for r in rows}
    names = plain_components([p % 2**64 for p in signed], 4)
    for i, p in enumerate(signed):
        group = [q for q, name in zip(signed, names) if name == names[i]]
        assert roots.get(p, p) == min(group)


def test_one_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", "g h i j k l", None, "", "m"])
    kept = keep_one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 5] and kept.columns == docs.columns
    assert group_documents(docs.limit(0)).count() == 0


def test_repeated_and_missing_ids_lose_no_text(spark):
    """Rows that are copies leave one, whose passages then stay, and a text goes only for a copy of its own."""
    text = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcd"}
    rows = [(1, text["a"]), (1, text["a"]), (None, text["b"]), (None, text["b"]), (2, text["c"]), (3, text["c"]), (3, text["d"]), (None, text["d"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = remove_repeated_passages(spark, keep_one_of_near_duplicates(spark, docs, ""), "")
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, text["a"]), (None, text["b"]), (2, text["c"]), (3, text["d"])}
    assert kept.count() == 4


def test_components_of_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (7, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 100: 50}


def test_repeats_equal_brute_force(spark):
    texts = random_texts()
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    rows = remove_repeats(documents(spark, texts), layout="words").collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row["doc_id"]]
        gone = {k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert hashlib.sha256(row["text"].encode()).digest() == hashlib.sha256(kept.encode()).digest()


def test_common_line_in_many_surroundings(spark, monkeypatch):
    """Stretches around a common line are counted without gathering them in one window, and only real repeats go."""
    plans, saved = [], repeated_passages.saved
    monkeypatch.setattr(repeated_passages, "saved", lambda df, label: plans.append(df._jdf.queryExecution().toString()) or saved(df, label))
    line = " ".join(f"common{i}" for i in range(30))
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(20))
    texts = [f"{own(i)} {line} {own(-i)}" for i in range(1, 60)] + [f"{own(1)} {line} end"]
    rows = remove_repeats(documents(spark, texts).repartition(8)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in rows if r["n_removed"]} == {0: 50, 59: 50}
    assert plans and not any("Window" in p for p in plans)


def test_kept_text_keeps_its_lines(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    docs = documents(spark, [f"first  line\n{passage}\nlast\tline ", f"{passage} end", "short  text\n", None])
    cut = remove_repeats(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in cut] == ["first  line\nlast\tline", "end", "short  text\n", None]


def test_repeated_rows_and_empty_table(spark):
    docs = documents(spark, [" ".join(map(str, range(50)))])
    twice = remove_repeats(docs.union(docs).withColumn("doc_id", F.lit(None).cast("long")), layout="words").collect()
    assert [(r["text"], r["n_removed"]) for r in twice] == [("", 50)] * 2
    assert remove_repeats(docs.limit(0)).count() == 0
