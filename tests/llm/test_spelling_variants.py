"""Spelling variants against a comparison of all pairs. All words are made up."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm.spelling_variants import frequent_words, group_variants, neighbours, words_of


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def plain_groups(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(250)}
    for size in (62, 63, 64, 65, 66, 127, 128, 129, 400):
        word = "".join(rng.choices("abcdefgé", k=size))
        at = rng.randrange(size)
        words |= {word, word[1:], word[:-1], word + "a", "a" + word, word[:at] + "z" + word[at:], word[:at] + "y" + word[at + 1 :], "a" * size}
    return {w: rng.choice([3, 3, 4, 6, 7, 12, 13, 30, 100, 500]) for w in sorted(words)}


def test_groups_equal_comparison_of_all_pairs(spark, counts):
    rows = group_variants(spark.createDataFrame([(n, w, "x") for w, n in counts.items()], "n long, word string, form string")).collect()
    want = plain_groups(counts)
    assert {r["word"]: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)
    assert any(form and root != form for form, root, *_ in want.values())


def test_words_and_counts(spark):
    docs = spark.createDataFrame([("Éclair ÉCLAIR éclair-Hello hello's",), (None,), ("",), ("HELLOāa×b abc\nabc",)], "text string")
    words = docs.select(F.explode(words_of(F.col("text"))).alias("word"))
    assert sorted(r[0] for r in words.collect()) == ["abc", "abc", "a×b", "hello", "hello", "hello", "s", "Éclair", "Éclair", "éclair"]
    assert [tuple(r) for r in frequent_words(words).collect()] == [("hello", 3)]


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert group_variants(none).count() == 0 and neighbours(none).columns == ["word", "near"]
