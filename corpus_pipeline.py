"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, root) that works on everything its predecessor kept. Its result
is written as Parquet and read again before the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import packing, pseudonyms, quality_ledger, repeated_passages, simhash_groups
from marquee.llm.queries import PSEUDONYM_KEY, tokenizer_file
from marquee.llm.tables import saved


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the text is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_ledger.filter_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash_groups.keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that occur more than once."""
    return _measured(repeated_passages.remove_repeats(docs).drop("n_words", "n_removed"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return _measured(pseudonyms.replace_personal_data(docs, PSEUDONYM_KEY))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents' token ids, packed into sequences of 2,048."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
