"""Reports on quality rules and on hosts, against plain Python."""

import re
from fractions import Fraction
from math import comb

import numpy as np
from helpers import random_texts

from marquee.llm.reputation_report import beta_quantile, plain_host, report
from marquee.llm.rule_report import LEDGER, STOP_WORDS, failed_rules, rejections, stored_rejections
from marquee.plans.outputs import OutputStore

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def broken(text, lang):
    words = re.findall(f"[^{SPACE}]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(f"[^{SPACE}]", x)]
    n, parts = len(words), [re.findall(f"[^{SPACE}]+", x) for x in lines]
    out = {"word_count"} if not 50 <= n <= 100_000 else set()
    if n:
        share = lambda hits, of: Fraction(sum(hits), of)
        length = Fraction(sum(map(len, words)), n)
        out |= {name for name, hit in {
            "word_length": length < 3 or length > 10,
            "symbols": share((text.count(c) for c in "#…"), n) > Fraction(1, 10),
            "bullets": share((x[0][0] in "•-*" for x in parts), len(lines)) > Fraction(9, 10),
            "ellipses": share((x[-1].endswith(("…", "...")) for x in parts), len(lines)) > Fraction(3, 10),
            "letters": share((any(c.isalpha() for c in w) for w in words), n) < Fraction(8, 10),
            "repeated_lines": Fraction(len(lines) - len(set(lines)), len(lines)) > Fraction(3, 10),
            "stop_words": lang == "en" and len({w.lower() for w in words} & set(STOP_WORDS)) < 2,
        }.items() if hit}
    return out


def test_rules_equal_plain_counts(spark, scratch):
    good = "The quick words of a text that have letters\n" + " ".join(f"wörter{i}" for i in range(60))
    texts = [*random_texts(20), good, good.replace("\n", "\u3000\xa0\x85"), good + " #" * 9, good + " …#" * 9, "• a...\n- b\n* c…\n\n  \n", "x\n" * 60, "1 2 3 " * 30, "word " * 100_001]
    rows = [(i, t, lang, "z") for i, (t, lang) in enumerate((t, lang) for t in texts for lang in ("en", "de", None))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string").repartition(4)
    want = [broken(t, lang) for _, t, lang, _ in rows]
    store = OutputStore(spark, scratch)
    got = {r.rule: (r.rejected, r.rejected_alone) for r in stored_rejections(docs, store).collect()}
    assert got == {rule: (sum(rule in w for w in want), sum(w == {rule} for w in want)) for rule in got} and len(got) == 8
    assert store.read(LEDGER).count() == len(rows) and min(x for x, _ in got.values()) > 0
    assert {tuple(r)[1:] for r in rejections(failed_rules(docs.limit(0))).collect()} == {(0, 0)}


def test_hosts_domains_and_suffixes(spark):
    urls = {
        "http://A.b.co.test./x": 1, "https://me@b.co.test:80?q": 0, "http://co.test": 1, "http://x.y.other#a": 1, "http://x.y.other": None,
        "no scheme": 1, None: 1, "http:///path": 1, "ftp://u:p@h@single": 0,
    }
    pages = spark.createDataFrame([(u, b, "z") for u, b in urls.items()], "url string, is_bad int, host string")
    suffixes = spark.createDataFrame([("test",), ("co.test",), ("co.test",)], "suffix string")
    rows = {(r.level, r.name): (r.pages, r.bad) for r in report(pages, suffixes).collect()}
    assert rows == {
        ("host", "a.b.co.test"): (1, 1), ("host", "b.co.test"): (1, 0), ("host", "co.test"): (1, 1), ("host", "x.y.other"): (1, 1), ("host", "single"): (1, 0),
        ("domain", "b.co.test"): (2, 1), ("domain", "y.other"): (1, 1), ("suffix", "co.test"): (3, 2), ("suffix", "other"): (1, 1), ("suffix", "single"): (1, 0),
    }
    assert report(pages.limit(0), suffixes).count() == 0 and pages.select(plain_host(pages.url)).count() == len(urls)


def test_quantiles_of_beta_distributions():
    """With whole parameters, the share below x is that of enough hits in as many draws."""
    cases = np.array([(0, 1), (1, 1), (0, 40), (3, 9), (40, 40), (17, 300)])
    for (bad, pages), x in zip(cases, beta_quantile(cases[:, 0], cases[:, 1])):
        n = int(pages) + 1
        below = sum(comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(int(bad) + 1, n + 1))
        assert abs(below - 0.05) < 1e-10
    large = beta_quantile(np.array([300_000]), np.array([1_000_000]))[0]
    assert abs(large - (0.3 - 1.6449 * (0.21 / 1e6) ** 0.5)) < 1e-6
