"""Page extraction, url verdicts and vector search."""

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.host_reputation import judge, page_outcomes, reputations
from marquee.llm.nearest_codes import search
from marquee.llm.page_wrappers import extract


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_main_text_without_surroundings(spark):
    pages = {
        "article": ('<header>No</header><nav><a>No</a></nav><div class="ad">No</div><article><header><h1>A &amp; B</h1></header><p>One\n <b>two</b><br>three<p>Four'
                    '<script>var t="</p>";</script><aside>No</aside><section class="comments"><p>No</p></section></article><footer>No</footer>', "A & B\n\nOne two three\n\nFour"),
        "open": ("<article><p>Cut off &lt;here", "Cut off <here"),
        "empty": ("", ""),
    }
    rows = [(i, "https://a.example/x", page(body), "z") for i, (body, _) in enumerate(pages.values())] + [(9, None, None, "z")]
    out = {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert out == {**{i: text for i, (_, text) in enumerate(pages.values())}, 9: ""}


def test_wrapper_finds_what_changes(spark):
    """Pages without an article: the template's texts are the same on all of them, the greeting beside the story too."""
    body = lambda i: f"<div id=top>Our site</div><div class=box><p>Welcome to all</p><p>Story {i} with many words of its own</p><p>More of {i}</p></div><div>All rights</div>"
    rows = [(i, "https://b.example/", page(body(i))) for i in range(5)]
    out = {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3] == "Story 3 with many words of its own\n\nMore of 3"


def test_no_part_of_the_main_text_is_lost(spark):
    """Layouts without one article around all text, on hosts with one page and with several."""
    words = lambda i: f"Story {i} " + "with many words of its own " * 12
    items = lambda i: "".join(f"<li>Item {k} of {i}, which is rather long</li>" for k in range(9))
    layouts = {
        "title": lambda i: (f"<h1>Title {i}</h1><div class=text><p>{words(i)}</p></div>", [f"Title {i}", words(i)]),
        "list": lambda i: (f"<div class=a><p>Introduction {i}</p><ul>{items(i)}</ul></div>", [f"Introduction {i}", *[f"Item {k} of {i}, which is rather long" for k in range(9)]]),
        "copies": lambda i: ("<div><h1>Heading</h1><p>One short paragraph</p></div>", ["Heading", "One short paragraph"]),
        "articles": lambda i: (f"<article class=lead><p>Lead {i}</p></article><article class=more><p>More {i}</p></article>", [f"Lead {i}", f"More {i}"]),
        "moved": lambda i: (f"<div class=top>News</div><h1>Title {i}</h1><div class=text><p>{'News' if i == 1 else words(i)}</p></div>", [f"Title {i}", "News" if i == 1 else words(i)]),
    }
    rows, expected = [], {}
    for name, layout in layouts.items():
        for pages in (1, 4) if name != "moved" else (4,):
            for i in range(pages):
                body, texts = layout(i)
                expected[len(rows)] = "\n\n".join(t.strip() for t in texts)
                rows.append((len(rows), f"https://{name}{pages}.example/", page(body)))
    out = {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == expected


def test_names_are_weak_evidence(spark):
    """What holds the main text does not surround it, and texts of the template are those that all pages share."""
    words = lambda i: (f"Story {i} " + "with many words of its own " * 20).strip()
    notice = "This notice is on every page of the host and says nothing about the story. " * 4
    form = '<form id="aspnetForm"><input type="hidden" name="s">{}</form>'
    layouts = {
        "layout": lambda i: (f'<div class="layout with-sidebar"><div class="sidebar"><p>No</p></div><article><p>{words(i)}</p></article></div>', [words(i)]),
        "marked": lambda i: (f'<div class="menu"><div class="related"><article><p>No</p></article></div><article><p>{words(i)}</p></article></div>', [words(i)]),
        "comments": lambda i: (f'<article><p>{words(i)}</p></article><div class="comments-area"><article><p>No</p></article></div>', [words(i)]),
        "form": lambda i: (form.format(f"<div><p>{words(i)}</p></div>"), [words(i)]),
        "search": lambda i: (form.format(f"<nav>No</nav><input type=text><article><p>{words(i)}</p><form>Your mail <input></form></article>"), [words(i)]),
        "work": lambda i: (f'<article><p>{words(i)}</p><section class="related-work"><p>Others</p></section><section class="related-posts">No</section></article>', [words(i), "Others"]),
        "abstract": lambda i: (f"<div><h1>Title {i}</h1><h2>Abstract</h2><p>{words(i)}</p></div>", [f"Title {i}", "Abstract", words(i)]),
        "notice": lambda i: (f"<div><p>{notice}</p><p>{words(i)}</p></div>", [words(i)]),
        "versions": lambda i: (f"<h1>Version {i}</h1><div><p>{words(0)}</p><p>{words(1)}</p></div>", [f"Version {i}", words(0), words(1)]),
    }
    rows, expected = [], {}
    for name, layout in layouts.items():
        for pages in (1, 2, 4) if name != "notice" else (2, 4):
            for i in range(pages):
                body, texts = layout(i)
                expected[len(rows)] = (name, pages, "\n\n".join(texts))
                rows.append((len(rows), f"https://{name}{pages}.example/", page(body)))
    out = {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (*expected[i][:2], text) for i, text in out.items()} == expected


def test_rules_and_reputation(spark):
    urls = ["https://A.Bad.example/x?q", "http://good.example/en/1", "http://x.good.example/en", "no url", None, "https://new.bad.example", "http://good.example#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("a.bad.example", 1)] * 60 + [("b.bad.example", 1)] * 60 + [("good.example", 0)] * 200 + [(None, 1)], "host string, bad int")
    rules = {"good.example/en/": "block", "example/": "allow"}
    rows = {r["page_id"]: r for r in judge(pages, outcomes, {"good.example/en/": "block"}).collect()}
    assert [rows[i]["verdict"] for i in range(7)] == ["block", "block", "allow", "allow", "allow", "block", "allow"]
    assert (rows[0]["host"], rows[0]["path"], rows[3]["host"], rows[6]["path"]) == ("a.bad.example", "/x", "", "")
    assert {r["rule"] for r in judge(pages, outcomes.limit(0), rules).collect()} == {"example/", "good.example/en/", None}
    shares = {(r["level"], r["name"]): r["alpha"] / (r["alpha"] + r["beta"]) for r in reputations(outcomes).collect()}
    assert shares[0, ""] < shares[2, "bad.example"] <= 1 and shares[2, "good.example"] < shares[0, ""]


def test_outcomes_of_short_and_long_first_lines(spark):
    long = "A first line that goes on for much more than sixty characters, as many do"
    texts = ["Short  title\nand a text", long + "\nmore", "Tom &\r\nJerry", "\nno title", "One line"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0, 0), (1, 1, 0), (2, 1, 1), (3, 0, 0), (4, 1, 0)], "doc_id long, quality int, toxic int")
    titles = ["Short  title", long[:60], "Tom &amp;", "", "One line", "Short title and a text"]
    pages = spark.createDataFrame([(f"http://h{i}.example/", f"<title>{t}</title>") for i, t in enumerate(titles)], "url string, html string")
    found = {(r["host"], r["bad"]) for r in page_outcomes(pages, documents, labels).collect()}
    assert found == {("h0.example", 1), ("h1.example", 0), ("h2.example", 1), ("h4.example", 0)}


def test_search_finds_true_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) + 2 * rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)]
    vectors[50:80] = vectors[40]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0]), (9100, [None] * 24), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search(frame, F.col("vec_id") % 100 == 0, shard_rows=700).collect()
    hits = 0
    for query in range(0, 3000, 100):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        true = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(abs(r["score"] - distance[r["vec_id"]]) < 1e-9 for r in own)
        hits += len({r["vec_id"] for r in own} & set(true))
    assert hits >= 0.9 * 300 and len(found) == 300
    few = search(frame.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3] and search(frame.limit(0), F.lit(True)).count() == 0
