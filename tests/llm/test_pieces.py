"""Token counts against a tokenizer with the same vocabulary, and sampled segmentations."""

import os
from collections import Counter

import numpy as np
import pytest
from helpers import documents, random_texts
from pyspark.sql import functions as F

from marquee.llm.pieces import Sampler, Vocabulary, count_tokens, sample_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["  two  spaces ", "a▁b", "日本 ☃ é", "\n\n a\tb", "a" * 3000, "", None]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(MODEL)


def test_counts_equal_those_of_the_tokenizer(spark, vocabulary):
    from tokenizers import Tokenizer, models, normalizers

    table = [("<unk>", 0.0)] * 3 + [(f"<0x{b:02X}>", 0.0) for b in range(256)] + [(p, s) for p, _, s in vocabulary.pieces]
    plain = Tokenizer(models.Unigram([(f"{p}{i}" if i in (1, 2) else p, s) for i, (p, s) in enumerate(table)], unk_id=0, byte_fallback=True))
    plain.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    texts = [*random_texts(), *ODD]
    rows = documents(spark, texts).select("doc_id", count_tokens(F.col("text"), vocabulary).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in rows} == {i: len(plain.encode(t).ids) if t else 0 for i, t in enumerate(texts)}


def test_sampled_pieces_decode_and_repeat(spark, vocabulary):
    docs = documents(spark, [*random_texts(), *ODD])
    one = {r["doc_id"]: r for r in sample_pieces(docs, vocabulary).collect()}
    two = {r["doc_id"]: r for r in sample_pieces(docs.repartition(5), vocabulary).collect()}
    assert one == two and all(r["lossless"] for r in one.values())
    other = {r["doc_id"]: r for r in sample_pieces(docs, vocabulary, seed=1).collect()}
    assert one[0]["piece_ids"] != other[0]["piece_ids"]


def test_samples_follow_the_scores():
    vocabulary = Vocabulary((("▁", 1, 0.0), ("▁a", 2, -1.0), ("a", 3, -1.0), ("b", 4, -0.5), ("ab", 5, -2.0)), 10)
    found = Counter(tuple(x) for x in Sampler(vocabulary, 1.0).sample(["ab"] * 20_000, np.arange(20_000, dtype=np.uint64)))
    weights = {(1, 3, 4): np.exp(-1.5), (2, 4): np.exp(-1.5), (1, 5): np.exp(-2.0)}
    for path, weight in weights.items():
        assert abs(found[path] / 20_000 - weight / sum(weights.values())) < 0.02
