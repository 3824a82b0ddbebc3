"""The text operators applied to a folder of tables; each function takes (spark, root)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    benchmark_overlap,
    fill_in_middle,
    host_reputation,
    nearest_codes,
    packing,
    page_wrappers,
    pieces,
    pseudonyms,
    quality_ledger,
    repeated_passages,
    reputation_report,
    rule_report,
    simhash_groups,
)
from marquee.llm.tables import saved
from marquee.plans.outputs import OutputStore
from marquee.session import scratch_path

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Pseudonyms are only as safe as their key: set the variable to a secret of your own.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "marquee")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    docs, ledger = quality_ledger.with_ledger(_table(spark, root, "documents").select("doc_id", "text"))
    base = ~quality_ledger.kept(ledger["failed"], "base-1")
    return docs.select(
        "doc_id",
        *[ledger[m].alias(m) for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base.alias("base_failed"),
        quality_ledger.kept(ledger["failed"], "web-1").alias("kept"),
        ledger["failed"].alias("failed_rules"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed token sequences, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", packing.ids_checksum("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups.group_documents(_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated elsewhere, with a digest of the words that stay."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeats(docs, layout="words")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the reputation of its host."""
    pages = _table(spark, root, "pages")
    outcomes = host_reputation.page_outcomes(pages, _table(spark, root, "documents"), _table(spark, root, "labels"))
    return host_reputation.judge(pages, outcomes, URL_RULES)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_codes.search(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.replace_personal_data(_table(spark, root, "documents"), PSEUDONYM_KEY)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_wrappers.extract(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return pieces.sample_pieces(_table(spark, root, "documents"), pieces.Vocabulary.load(tokenizer_file("piece_bpe_32k.model")))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary of the piece model."""
    vocabulary = pieces.Vocabulary.load(tokenizer_file("piece_bpe_32k.model"))
    return _table(spark, root, "documents").select("doc_id", pieces.count_tokens(F.col("text"), vocabulary).alias("n_tokens"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and a digest of the items it is from."""
    found = benchmark_overlap.find_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the new and the restored text."""
    stored = saved(fill_in_middle.store_texts(_table(spark, root, "documents")), "frames")
    return fill_in_middle.rearrange(stored, seed=7).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        fill_in_middle.sha256_of(F.col("frames")).alias("output_sha256"),
        fill_in_middle.sha256_of(F.col("frames"), F.col("form")).alias("restored_sha256"),
    )


def quality_rule_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Documents that each quality rule rejects, and those that it alone rejects."""
    place = scratch_path(spark, "outputs", hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10], "text_quality")
    return rule_report.stored_rejections(_table(spark, root, "documents"), OutputStore(spark, place))


def host_reputation_report(spark: SparkSession, root: str) -> DataFrame:
    """How bad the judged pages of each host, registered domain and suffix are."""
    return reputation_report.report(_table(spark, root, "web_page"), _table(spark, root, "web_suffix"))
