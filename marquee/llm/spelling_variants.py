"""Grouping spelling variants: words that differ by one letter, led to the most frequent spelling.

All words are stored in a trie, a table of edges between prefixes, and again from their ends. A search
state is a word, a position in it, a node and the number of edits so far. States move down the trie
together, one level at a time, by a join with that level's edges; a state that ends where a word ends,
after one edit, has found a neighbour. One edit leaves the first or the second half of a word as it is,
so the search starts half-way down, forwards for edits in the second half and backwards for the others,
and never at the crowded root. Edges of long words carry several letters, so the number of levels is
bounded for words of any length.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved

_LEVELS = 64  # words up to this length have one letter an edge
_AHEAD = 3  # edges that an edge is known to be followed by
_NOT_LETTER = r"[^a-zÀ-ÿ]+"


def words_of(text: Column) -> Column:
    """The words of a text in order: runs of A-Z, a-z and characters from À to ÿ. A-Z are lower-cased."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, _NOT_LETTER), lambda word: word != "")


def frequent_words(words: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its count ``n`` for words that are long and frequent enough; nulls are left out."""
    return words.where(F.length(word_col) >= min_length).groupBy(F.col(word_col).alias("word")).agg(
        F.count("*").alias("n")
    ).where(F.col("n") >= min_count)


def _step(length: Column) -> Column:
    """Letters on an edge for words of this length: a power of two that keeps them within the levels."""
    return F.pow(2, F.greatest(F.ceil(F.log2(length / _LEVELS)), F.lit(0))).cast("int")


def _depths(words: DataFrame, sizes: tuple[int, ...], last: Column) -> DataFrame:
    """Every word forwards and ``backwards`` as ``letters``, at each level from where its search starts to ``last``.

    ``sizes`` are the differences in length to the words that search: their step and start count.
    """
    ways = F.array(
        F.struct(F.lit(False).alias("backwards"), F.col("word").alias("letters")),
        F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("letters")),
    )
    steps = F.array_distinct(F.array(*[_step(F.col("size") + d) for d in sizes]))
    start = F.array_min(F.array(*[_start(F.col("size") + d, F.col("step"), F.col("backwards")) for d in sizes]))
    each = words.select("word", F.length("word").alias("size"), F.explode(ways).alias("way")).select("word", "size", "way.*")
    each = each.withColumn("step", F.explode(steps)).withColumn("level", F.explode(F.sequence(start, last.cast("int"))))
    return each.withColumn("at", F.col("level") * F.col("step"))


def _start(size: Column, step: Column, backwards: Column) -> Column:
    """The level at which the search for a word of this size starts."""
    forwards = F.floor(size / 2 / step)
    return F.when(backwards, F.floor((size - forwards * step) / step)).otherwise(forwards).cast("int")


def _part(start: Column, size: Column | int) -> Column:
    return F.substring("letters", start + 1, F.lit(size) if isinstance(size, int) else size)


def _node(size: Column) -> Column:
    """The trie's node for the first ``size`` letters."""
    return F.xxhash64(_part(F.lit(0), size), "step", "backwards")


def _edges(words: DataFrame) -> DataFrame:
    """Edges of the tries, from the first level at which a search for a neighbour could need them.

    An edge leads from ``node`` by ``label`` to ``child``; ``after`` is what comes next, so that a join only
    meets edges worth taking. Where nothing does, the edge ends a word, which is ``found``.
    """
    end = F.col("at") + F.col("step")
    return _depths(words, (-1, 0, 1), F.floor((F.col("size") - 1) / F.col("step"))).select(
        "level", _node(F.col("at")).alias("node"), _part(F.col("at"), F.col("step")).alias("label"),
        _part(end, _AHEAD * F.col("step")).alias("after"), _node(end).alias("child"),
        F.when(end >= F.col("size"), F.col("word")).alias("found"),
    ).distinct().sortWithinPartitions("level")


def _walked(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States one level further down, after an edit on this edge or an earlier one.

    A state without an edit tries to replace, to insert and to delete a letter, one with an edit follows
    the edge that has its letters. Only edges that go on like the rest of the word are met.
    """
    move = lambda used: F.struct(
        F.lit(used).alias("used"), _part(F.col("at") + F.col("step") + used, _AHEAD * F.col("step")).alias("after")
    )
    moves = F.when(F.col("edits") == 1, F.array(move(0))).otherwise(F.array(move(0), move(-1), move(1)))
    met = states.withColumn("move", F.explode(moves)).select("*", "move.*").drop("move").join(edges, ["node", "after"])
    taken = _part(F.col("at"), F.col("step") + F.col("used"))
    edited = (F.levenshtein("label", taken, 1) == 1) & ((F.col("used") == 1) | (F.col("label") != _part(F.col("at"), F.col("step"))))
    return met.where(F.when(F.col("edits") == 1, F.col("label") == taken).otherwise(edited)).select(
        "word", "letters", "step", (F.col("at") + F.col("step") + F.col("used")).alias("at"), F.col("child").alias("node"),
        F.lit(1).alias("edits"), "found",
    )


def neighbours(words: DataFrame) -> DataFrame:
    """Every pair (``word``, ``near``) of distinct words, of three letters or more, that differ by one letter.

    One letter is inserted, deleted or replaced; both orders of a pair are returned.
    """
    edges = saved(_edges(words), "edges")
    # Without an edit a word follows its own path, so these states are known for every level.
    fresh = saved(
        _depths(words, (0,), F.floor(F.col("size") / F.col("step"))).select(
            "level", "word", "letters", "step", "at", _node(F.col("at")).alias("node"), F.lit(0).alias("edits"),
        ).sortWithinPartitions("level"),
        "states",
    )
    first, last = edges.agg(F.min("level"), F.max("level")).first()
    if first is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    reached: list[DataFrame] = []
    for i in range(first, last + 1):
        states = fresh.where(F.col("level") == i).drop("level")
        if reached:
            states = states.union(reached[-1].where("found is null").drop("found"))
        reached.append(saved(_walked(states, edges.where(F.col("level") == i).drop("level")), "states"))
    found = reduce(DataFrame.union, [r.select("word", F.col("found").alias("near")) for r in reached])
    return found.where("near is not null").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``root`` at the end of each word's chain of forms; every round doubles the part of a chain that is known."""
    known = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(known.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if longer.where("next is not null").isEmpty():
            return longer.select("word", "root")
        known = longer.drop("next")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The form and the root of every word of ``words``, which has distinct words with their counts ``n``.

    ``n_near`` counts the words that differ by one letter. The most frequent of them, the first in
    code-point order among equals, is the ``form`` if it is at least ``ratio`` times as frequent as the
    word; ``form_n`` is its count. ``root`` is where the forms lead, the word itself if it has none. Words
    have three letters or more. An empty table gives an empty one; other columns are not read.
    """
    words = saved(words.select("word", "n"), "words")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    fits = -F.col("best.n") >= ratio * F.col("n")
    judged = saved(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(fits, F.col("best.word")).alias("form"), F.when(fits, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
