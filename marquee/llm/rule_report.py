"""What each rule for web text rejects, from a stored ledger of the rules that every document fails.

The ledger has one number per document, with one bit per rule. Any set of rules can be compared from it
later without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.outputs import OutputStore

LEDGER = "failed_rules"
STOP_WORDS = ("the", "be", "to", "of", "and", "that", "have", "with")

# Conditions on a struct of counts; a rule's place is its bit in stored ledgers, so new rules go at the end.
RULES = {
    "word_count": lambda m: (m["words"] < 50) | (m["words"] > 100_000),
    "word_length": lambda m: (m["word_chars"] < 3 * m["words"]) | (m["word_chars"] > 10 * m["words"]),
    "symbols": lambda m: 10 * m["symbols"] > m["words"],
    "bullets": lambda m: 10 * m["bullets"] > 9 * m["lines"],
    "ellipses": lambda m: 10 * m["ellipses"] > 3 * m["lines"],
    "letters": lambda m: 10 * m["with_letter"] < 8 * m["words"],
    "repeated_lines": lambda m: 10 * m["repeated_lines"] > 3 * m["lines"],
    "stop_words": lambda m: m["stop_words"] < 2,
}


def _counts(text: Column, lang: Column) -> Column:
    """What the rules count in a text. Words are separated by Unicode white space; lines without words don't count."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"(?U)\S"))
    marked = lambda pattern: F.size(F.filter(lines, lambda x: x.rlike(pattern)))
    found = F.size(F.array_intersect(F.split(F.lower(text), r"(?U)\s+"), F.array(*map(F.lit, STOP_WORDS))))
    counts = {
        "words": F.regexp_count(text, F.lit(r"(?U)\S++")),
        "word_chars": F.length(F.regexp_replace(text, r"(?U)\s++", "")),
        "symbols": F.regexp_count(text, F.lit("[#…]")),
        "lines": F.size(lines),
        "bullets": marked(r"^(?U)\s*+[•*-]"),
        "ellipses": marked(r"(?U)(?:…|\.\.\.)\s*+\z"),
        "with_letter": F.regexp_count(text, F.lit(r"(?U)[^\s\p{L}]*+\p{L}\S*+")),
        "repeated_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "stop_words": F.when(lang == "en", found).otherwise(len(STOP_WORDS)),
    }
    return F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])


def failed_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id_col`` and ``failed``, the bits of the rules that each document fails.

    A text without words, null ones included, fails ``word_count`` alone. Repeated rows stay.
    """
    counted = docs.select(F.col(id_col), _counts(F.coalesce(text_col, F.lit("")), F.col(lang_col)).alias("counts"))
    m = F.col("counts")
    failed = F.lit(0).cast("long")
    for bit, (name, fails) in enumerate(RULES.items()):
        hit = fails(m) if name == "word_count" else fails(m) & (m["words"] > 0)
        failed = failed.bitwiseOR(F.when(hit, 1 << bit).otherwise(0).cast("long"))
    return counted.select(id_col, failed.alias("failed"))


def rejections(failed: DataFrame) -> DataFrame:
    """One row per rule: ``rejected`` documents, and ``rejected_alone``, those that fail no other rule."""
    bits = {name: F.lit(1 << i).cast("long") for i, name in enumerate(RULES)}
    sums = [F.struct(
        F.lit(name).alias("rule"), F.count_if(F.col("failed").bitwiseAND(bit) != 0).alias("rejected"),
        F.count_if(F.col("failed") == bit).alias("rejected_alone"),
    ) for name, bit in bits.items()]
    return failed.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def stored_rejections(docs: DataFrame, store: OutputStore) -> DataFrame:
    """Store the ledger of ``docs`` as ``failed_rules`` and report from it."""
    store.publish({LEDGER: failed_rules(docs)})
    return rejections(store.read(LEDGER))
