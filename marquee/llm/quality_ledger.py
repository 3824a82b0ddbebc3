"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. Its failure is one bit of a long, stored beside the
measurements it rests on. A policy is a named set of rules; applying another policy, or asking what a
policy would keep without one of its rules, only reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import free_name

# Rules as conditions on the struct of measurements; a rule's place is its bit, so new rules go at the end.
RULES = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "capitals": lambda m: 100 * m["n_upper"] > 40 * (m["n_upper"] + m["n_lower"]),
    "stutter": lambda m: 5 * m["n_stutter"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "word_length": lambda m: (m["word_chars"] < 3 * m["n_words"]) | (m["word_chars"] > 10 * m["n_words"]),
}

# Policies by version; a published version never changes, so old decisions can be repeated.
POLICIES = {
    "base-1": ("too_short", "repeated_passages"),
    "web-1": tuple(RULES),
}

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutter", "n_upper", "n_lower",
)

_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_NOT_WORD_CHARS = _SPACE + bytes(range(0x80, 0xC0))  # white space and the later bytes of a character
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))


def _repeated(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the text."""
    windows = len(words) - width + 1
    if windows < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    codes = ids[:windows]
    for k in range(1, width):
        codes = np.unique(codes * len(number) + ids[k : k + windows], return_inverse=True)[1]
    again = np.bincount(codes)[codes] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : k + windows] |= again
    return int(covered.sum())


def _measure(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    lines = Counter(x for x in text.split(b"\n") if x.strip())
    n_lines = sum(lines.values())
    without = lambda chars: len(text) - len(text.translate(None, chars))
    return (
        len(words), len(text.translate(None, _NOT_WORD_CHARS)), without(b"#*$%&|<>"), n_lines, n_lines - len(lines),
        _repeated(words), sum(map(eq, words, words[1:])), without(_UPPER), without(_LOWER),
    )


def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_measure(x) for x in texts], columns=MEASURES, dtype="int64")


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def with_ledger(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, Column]:
    """``docs`` with one more struct column, and that column: the measurements and ``failed``, the failure bits.

    Words are runs of characters other than the ASCII white space characters. A null text is measured as
    an empty one, and an empty text fails ``too_short`` alone. The struct's name differs from every
    column of ``docs``, and no row is added, dropped or merged.
    """
    raw, name = free_name(docs, "measures"), free_name(docs, "ledger")
    measures = F.pandas_udf(_measures, ", ".join(f"{m} long" for m in MEASURES)).asNondeterministic()  # evaluated once
    out = docs.withColumn(raw, measures(F.col(text_col).cast("binary")))
    fails = F.lit(0).cast("long")
    for bit, fails_rule in enumerate(RULES.values()):
        fails = fails.bitwiseOR(F.when(fails_rule(F.col(raw)), F.lit(1 << bit)).otherwise(0).cast("long"))
    values = [F.col(raw)[m].alias(m) for m in MEASURES]
    return out.withColumn(name, F.struct(*values, fails.alias("failed"))).drop(raw), F.col(name)


def kept(failed: Column, policy: str = "web-1") -> Column:
    """Whether a document passes every rule of the policy."""
    return failed.bitwiseAND(F.lit(mask(policy))) == 0


def filter_documents(docs: DataFrame, policy: str = "web-1", text_col: str = "text") -> DataFrame:
    """The documents that pass the policy, with their own columns only."""
    ledger, column = with_ledger(docs, text_col)
    return ledger.where(kept(column["failed"], policy)).select(*[F.col(f"`{c}`") for c in docs.columns])


def ablation(failed: DataFrame, policy: str = "web-1") -> DataFrame:
    """What each rule of a policy does: one row per rule from a frame with a ``failed`` column.

    ``n_failed`` counts the documents that fail the rule, ``n_only`` those that fail no other rule of the
    policy, which it would keep without this one. Documents are first counted by their failure bits, so
    the rest works on one row per combination of rules.
    """
    counts = failed.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = [F.struct(F.lit(r).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, r in enumerate(RULES) if r in POLICIES[policy]]
    return (
        counts.select("bits", "count", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )
