"""Main text of web pages, by wrappers inferred for each host.

A page is read as a sequence of text blocks, each with the path of elements around it. Pages of one host
share a template: their sequences are aligned one after the other, and each mismatch is resolved without
alternatives: blocks that only some pages have become optional, blocks that follow themselves become
repeated, and texts that differ become slots. The result is the host's wrapper. It tells where the host
has its articles, and which texts outside of them all its pages have in common. Names of elements are
weaker evidence: what holds the article is no sidebar, whatever its class says. Wrappers merge like pages
do, so each batch sends one for each host it has, however many pages that is.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.host_reputation import host

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|svg|iframe|select|textarea|title|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<[/!?a-z][^>]*>|(?P<text>[^<]++|<)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTR = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)

BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = {"article", "main"}

# Elements that surround the main text, and names in class, id or role that say so of others. The name has to be
# the whole word, but for words for boxes after it: "related-posts" surrounds, "related-work" and "with-sidebar" don't.
SURROUND_TAGS = set("nav footer aside button menu dialog head".split())
SURROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bwith[_-])(?<!\bhas[_-])(?<!\bno[_-])"
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|signup|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|share|sharing|social|related|recommended|comments?|replies"
    r"|disqus|login|search|contentinfo|complementary|alert)"
    r"(?:[_-]+(?:area|articles|bar|block|body|bottom|box|buttons?|container|content|form|inner|items?|left|links?|list|main|overlay"
    r"|panel|posts|right|section|slot|stories|top|unit|widget|wrap|wrapper|\d\w*))*(?:$|\s)",
    re.IGNORECASE,
)
# A page's header surrounds the text, an article's own header holds its title.
HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.IGNORECASE)
# An element that ends when one of these begins, unless the second set is open in between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "body": ({"head"}, set()),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


# What a page has around or above its text; a form that holds one of these holds the page.
LANDMARKS = ARTICLE | set("nav header footer h1".split())


def _label(tag: str, attrs: str, in_article: bool) -> tuple[str, str]:
    """Name of an element in a path, and whether it surrounds the main text: ``surely``, ``perhaps`` or not."""
    found = {k.lower(): v.strip("\"'") for k, v in _ATTR.findall(attrs)} if attrs else {}
    names = " ".join(found.get(k, "") for k in ("class", "id", "role"))
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    surely = tag in SURROUND_TAGS or hidden or (tag == "header" and not in_article)
    perhaps = tag not in ARTICLE | {"body", "html"} and (
        tag == "form" or bool(SURROUND_NAMES.search(names)) or (not in_article and bool(HEADER_NAMES.search(names)))
    )
    around = "surely" if surely or (perhaps and tag not in BLOCKS) else "perhaps" if perhaps else ""
    first = re.sub(r"\d+", "", found.get("class", "").split(" ")[0])
    return (f"{tag}.{first}" if first else tag).replace("/", ""), around


class _Mark:
    """An element that perhaps surrounds the main text, with what was found in it."""

    def __init__(self, tag: str):
        self.form, self.landmark, self.fields = tag == "form", False, False

    def holds_page(self) -> bool:
        """A form around the page has the page's landmarks in it, or nothing to fill in."""
        return self.form and (self.landmark or not self.fields)


def text_blocks(page: str) -> list[tuple[str, str]]:
    """The page's texts with their paths, without what surrounds them.

    An element that only its name marks does not surround the main text if the page's outermost articles are in it.
    """
    stack: list[tuple[str, str, str]] = []  # tag, label, surrounds
    blocks, parts, around = [], [], 0
    marks: list[_Mark] = []  # of open elements
    articles: list[list[_Mark]] = []

    def flush() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(("/".join(label for tag, label, _ in stack if tag in BLOCKS), text, tuple(marks)))
        parts.clear()

    def pop(to: int) -> None:
        nonlocal around
        if any(x[0] in BLOCKS for x in stack[to:]):
            flush()
        for _, _, surrounds in stack[to:]:
            around -= surrounds == "surely"
            if surrounds == "perhaps":
                marks.pop()
        del stack[to:]

    def close(tags: set[str], barriers: set[str]) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in tags:
                pop(i)
                return
            if stack[i][0] in barriers:
                return

    for token in _TOKEN.finditer(page):
        if marks and (token["raw"] or token["tag"]) and not token["end"]:
            name = (token["raw"] or token["tag"]).lower()
            asks = name in ("select", "textarea", "button") or name == "input" and not re.search(r"\btype\s*=\s*[\"']?hidden", token["attrs"], re.IGNORECASE)
            for mark in marks:
                mark.landmark |= name in LANDMARKS
                mark.fields |= asks
        if token["text"]:
            if not around:
                parts.append(html.unescape(token["text"]))
        elif token["tag"]:
            tag = token["tag"].lower()
            if token["end"]:
                if tag in BLOCKS:
                    flush()
                close({tag}, set() if tag in ARTICLE | {"body", "html"} else ARTICLE | {"td", "th"} - {tag})
                continue
            if tag in BLOCKS:
                flush()
                close({"p"}, BLOCKS - {"p"})
                if tag in CLOSES:
                    close(*CLOSES[tag])
            elif tag == "br":
                parts.append(" ")
            if tag not in VOID:
                label, surrounds = _label(tag, token["attrs"], any(x[0] in ARTICLE for x in stack))
                stack.append((tag, label, surrounds))
                around += surrounds == "surely"
                if surrounds == "perhaps":
                    marks.append(_Mark(tag))
                if tag in ARTICLE and not around:
                    articles.append(list(marks))
    flush()
    outermost = min(articles, key=len, default=[])
    return [(path, text) for path, text, inside in blocks if all(m in outermost or m.holds_page() for m in inside)]


# An item of a wrapper: path, texts that all pages have there (hash and length), characters in all pages, optional, repeated.
Item = list


def _article(path: str) -> str | None:
    """The part of a path up to its article, if it has one."""
    labels = path.split("/")
    depth = next((d for d, label in enumerate(labels, 1) if label.split(".")[0] in ARTICLE), None)
    return "/".join(labels[:depth]) if depth else None


def _digest(path: str, text: str) -> str:
    return xxhash.xxh64_hexdigest(f"{path}\n{text}".encode("utf-8", "surrogatepass"))


def _folded(items: list[Item]) -> list[Item]:
    """Groups of up to four blocks that follow themselves become one repeated group."""
    for width in (1, 2, 3, 4):
        out: list[Item] = []
        for item in items:
            out.append(item)
            if len(out) >= 2 * width and all(out[-k][0] == out[-k - width][0] for k in range(1, width + 1)):
                for old, new in zip(out[-2 * width : -width], out[-width:]):
                    old[:] = [old[0], old[1] | new[1], old[2] + new[2], old[3] and new[3], True]
                del out[-width:]
        items = out
    return items


def page_wrapper(blocks: list[tuple[str, str]]) -> dict:
    """The wrapper of one page. Texts of articles are slots from the start."""
    digest = xxhash.xxh64_hexdigest("\n".join([text for _, text in blocks]).encode("utf-8", "surrogatepass"))
    items = [[path, {} if _article(path) else {_digest(path, text): len(text)}, len(text), False, False] for path, text in blocks]
    return {"pages": 1, "digest": digest, "items": _folded(items)}


def merged(one: dict, two: dict) -> dict:
    """The wrapper that fits all pages of both."""
    a, b = one["items"], two["items"]
    paths = [x[0] for x in a], [x[0] for x in b]
    if paths[0] == paths[1]:
        steps = [("equal", 0, len(a), 0, len(b))]
    else:
        steps = SequenceMatcher(None, *paths, autojunk=False).get_opcodes()
    items: list[Item] = []
    for kind, i, j, k, l in steps:
        if kind == "equal":
            items += [[x[0], {h: n for h, n in x[1].items() if h in y[1]}, x[2] + y[2], x[3] or y[3], x[4] or y[4]] for x, y in zip(a[i:j], b[k:l])]
        else:
            items += [[x[0], {}, x[2], True, x[4]] for x in a[i:j] + b[k:l]]
    digest = one["digest"] if one["digest"] == two["digest"] else None
    return {"pages": one["pages"] + two["pages"], "digest": digest, "items": _folded(items)}


def _heads(items: list[Item], i: int) -> bool:
    """Whether item ``i`` is a heading over text that changes."""
    above, _, last = items[i][0].rpartition("/")
    if not re.match(r"h[1-6]\b", last):
        return False
    below = next((x for x in items[i + 1 :] if not re.match(r"h[1-6]\b", x[0].rpartition("/")[2])), None)
    return below is not None and f"{below[0]}/".startswith(f"{above}/" if above else "") and (below[3] or not below[1] or below[4])


def main_regions(wrapper: dict) -> tuple[list[str], list[str]]:
    """Paths of the host's articles, or of the whole page, and digests of the texts that belong to the template.

    A template is what all pages have in common, but for headings over text that changes. It frames the text:
    where most characters are common, the pages are versions of one text, and all of it stays.
    """
    items, pages = wrapper["items"], wrapper["pages"]
    fixed: dict[str, int] = {}
    if wrapper["digest"] is None:
        for i, item in enumerate(items):
            if item[1] and not _heads(items, i):
                fixed |= item[1]
    if 2 * pages * sum(fixed.values()) > sum(x[2] for x in items):
        fixed = {}
    return list(dict.fromkeys(a for a in (_article(x[0]) for x in items) if a)) or [""], sorted(fixed)


def main_text(blocks: list[tuple[str, str]], regions: list[str] | None, fixed: list[str]) -> str:
    """The texts in the regions, or in all of a page that lacks them, without those of the template."""
    template = set(fixed)

    def within(regions: list[str]) -> list[str]:
        starts = tuple(f"{r}/" if r else "" for r in regions)
        return [text for path, text in blocks if f"{path}/".startswith(starts) and not (template and _digest(path, text) in template)]

    return "\n\n".join(within(regions or []) or within(main_regions(page_wrapper(blocks))[0]))


def _partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers: dict[str, dict] = {}
        for name, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            if name and page.is_valid:
                new = page_wrapper(text_blocks(page.as_py()))
                wrappers[name] = merged(wrappers[name], new) if name in wrappers else new
        hosts = list(wrappers)
        yield pa.RecordBatch.from_pydict(
            {"host": pa.array(hosts, pa.string()), "wrapper": pa.array([json.dumps(wrappers[h]) for h in hosts], pa.string())}
        )


def _fold(group: pa.Table) -> dict:
    whole: dict | None = None
    for wrapper in group["wrapper"]:
        new = json.loads(wrapper.as_py())
        whole = merged(whole, new) if whole else new
    return whole


def host_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html", branches: int = 64) -> DataFrame:
    """One row for each host: ``host``, ``regions`` and ``fixed``, from the wrapper of all its pages.

    The wrappers of batches are merged in up to ``branches`` tasks for each host, then those results.
    """
    some = pages.select(host(F.col(url_col)).alias("host"), html_col).mapInArrow(_partial, "host string, wrapper string")

    def merge(group: pa.Table) -> pa.Table:
        return pa.table({"host": group["host"][:1], "wrapper": [json.dumps(_fold(group))]})

    def finish(group: pa.Table) -> pa.Table:
        found = [pa.array([x], pa.list_(pa.string())) for x in main_regions(_fold(group))]
        return pa.table({"host": group["host"][:1], "regions": found[0], "fixed": found[1]})

    branch = F.pmod(F.xxhash64("wrapper"), F.lit(branches)).alias("branch")
    return (
        some.groupBy("host", branch).applyInArrow(merge, "host string, wrapper string")
        .groupBy("host").applyInArrow(finish, "host string, regions array<string>, fixed array<string>")
    )


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, its url and ``text``, the main text.

    Blocks come in page order with an empty line between them, white space inside a block is one space,
    and character references are decoded. Null and empty pages have an empty text. A page whose url has
    no host is judged by itself alone. Repeated rows stay.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_blocks(x.as_py() or "") for x in batch.column(3)]
            lists = [pa.array([[b[k] for b in blocks] for blocks in found], pa.list_(pa.string())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], names=["id", "url", "host", "paths", "texts"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, texts, regions, fixed = (batch.column(c).to_pylist() for c in ("paths", "texts", "regions", "fixed"))
            out = [main_text(list(zip(p, t)), r, f or []) for p, t, r, f in zip(paths, texts, regions, fixed)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(out, pa.string())], names=["id", "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host(F.col(url_col)).alias("host"), html_col)
    blocks = read.mapInArrow(parse, f"id {kind}, url string, host string, paths array<string>, texts array<string>")
    judged = blocks.join(host_wrappers(pages, url_col, html_col), "host", "left").select("id", "url", "paths", "texts", "regions", "fixed")
    return judged.mapInArrow(choose, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
