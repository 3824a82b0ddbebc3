"""Small tables that the tests of the text operators share. All texts are made up."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

SCHEMA = "doc_id long, text string, source string, n_words string, ledger int"


def documents(spark, texts, schema: str = SCHEMA):
    """Documents numbered from 0, with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, None, "other", 7) for i, t in enumerate(texts)], schema)


def random_texts(n: int = 40, seed: int = 3) -> list[str | None]:
    """Texts with exact copies, near copies, shared passages, odd white space, one very long and some empty ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda k: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\n", "\t", "  "]) for _ in range(k))
    passage = text(60)
    out: list[str | None] = [text(rng.randint(1, 200)) for _ in range(n)]
    out += [a + passage + b for a, b in zip(out[:6], out[6:12])]
    out += [out[0], out[0], out[1].replace("a", "b", 1), passage[5:], text(20_000), "x " * 90, None, "", " \n", "One", None]
    return out
