"""Filtering urls by rules, and by the reputation of their hosts.

Reputation comes from labelled pages. A host with few of them says little by itself, so its share of bad
pages is shrunk towards that of its registered domain, which is shrunk towards that of its suffix, and
that towards the overall share. Each level is a beta-binomial model; how strongly its groups pull
together is estimated from how much they differ. A host is blocked when even the lower bound of its
posterior share of bad pages is too high.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved

# Suffixes of two labels under which registered domains have three.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str], host_: Column, path_: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    ``rules`` maps strings like ``example.org/en/`` to ``allow`` or ``block``. A rule fits its host and
    all subdomains if the path starts with the rule's. This is for lists that people keep by hand.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        on_host = (host_ == name) | host_.endswith(f".{name}")
        fits.append(F.when(on_host & path_.startswith(f"/{start}"), F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _levels(host_: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host; an address of numbers is its own domain."""
    labels = F.split(host_, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    long = last(2).isin(*LONG_SUFFIXES)
    numbers = host_.rlike(r"^[0-9.:\[\]]+$")
    return F.when(numbers, host_).when(long, last(3)).otherwise(last(2)), F.when(numbers, "").when(long, last(2)).otherwise(last(1))


def _strength(groups: DataFrame) -> float:
    """Prior observations that a group's parent is worth, by the method of moments.

    ``groups`` has ``n``, ``bad`` and ``prior``. Without differences beyond chance the parent counts a
    million times, so the groups agree with it.
    """
    p = F.col("prior")
    spread = F.col("n") * F.pow(F.col("bad") / F.col("n") - p, 2)
    total, chance, sizes, count = groups.agg(F.sum(spread), F.sum(p * (1 - p)), F.sum(p * (1 - p) * F.col("n")), F.count("*")).first()
    if not count or not sizes or sizes <= chance:
        return 1e6
    alike = (total - chance) / (sizes - chance)
    return min(1e6, max(0.5, 1 / alike - 1)) if alike > 0 else 1e6


def reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages for each suffix, domain and host that ``outcomes`` name.

    ``outcomes`` has a ``host`` and a ``bad`` of 0 or 1 for each labelled page; rows with a null in either
    are left out. Returns ``level`` (0 all, 1 suffix, 2 domain, 3 host), ``name``, ``alpha`` and ``beta``.
    Pages are counted by host first, so a host with a third of them is no more than a row afterwards.
    """
    counts = outcomes.where("host is not null and bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    domain, suffix = _levels(F.col("host"))
    counts = counts.select(F.struct(F.lit("").alias("l0"), suffix.alias("l1"), domain.alias("l2"), F.col("host").alias("l3")).alias("of"), "n", "bad")
    counts = saved(counts, "hosts")
    whole = counts.groupBy(F.col("of.l0").alias("name")).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    posterior = whole.select("name", (F.col("bad") + 0.5).alias("alpha"), (F.col("n") - F.col("bad") + 0.5).alias("beta"))
    levels = [posterior.withColumn("level", F.lit(0))]
    for level in (1, 2, 3):
        parents = posterior.select(F.col("name").alias("parent"), (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("prior"))
        groups = (
            counts.groupBy(F.col(f"of.l{level}").alias("name"), F.col(f"of.l{level - 1}").alias("parent"))
            .agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
            .join(parents, "parent")
        )
        k = _strength(groups)
        posterior = groups.select(
            "name",
            (F.col("bad") + k * F.col("prior")).alias("alpha"),
            (F.col("n") - F.col("bad") + k * (1 - F.col("prior"))).alias("beta"),
        )
        levels.append(posterior.withColumn("level", F.lit(level)))
    return reduce(DataFrame.unionByName, levels)


def judge(
    pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
    most_bad: float = 0.5, deviations: float = 1.645,
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` and ``least_bad``.

    A rule's verdict holds where one fits. Otherwise the closest labelled level decides: the page's host,
    else its domain, else its suffix, else all pages. ``least_bad`` is its posterior mean less
    ``deviations`` standard deviations, and a page is blocked if that exceeds ``most_bad``. Urls that are
    null or lack ``://`` have an empty host and path. Without outcomes no page is blocked but by a rule.
    """
    known = pages.select(F.col(id_col), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    a, b = F.col("alpha"), F.col("beta")
    bound = a / (a + b) - deviations * F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    scores = reputations(outcomes).select("level", "name", bound.alias("bound"))
    hosts = known.select("host").distinct()
    domain, suffix = _levels(F.col("host"))
    names = hosts.select("host", F.posexplode(F.array(F.lit(""), suffix, domain, F.col("host"))).alias("level", "name"))
    judged = names.join(scores, ["level", "name"]).groupBy("host").agg(F.max_by("bound", "level").alias("least_bad"))
    fit = matching_rule(rules, F.col("host"), F.col("path"))
    own = F.when(F.col("least_bad") > most_bad, "block").otherwise("allow")
    return (
        known.join(judged, "host", "left")
        .withColumn("fit", fit)
        .select(id_col, "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), "least_bad")
    )


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``host`` and ``bad`` for each page whose title is the opening of a labelled document.

    Pages carry the first line of the document that was taken from them as their title, cut at 60
    characters. A document is
    bad if it is of low quality or toxic; where several open alike, most of them decide.
    """
    text = lambda c: F.trim(F.regexp_replace(c, r"\s+", " "))
    title = F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1)
    for mark, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&amp;", "&")):
        title = F.replace(title, F.lit(mark), F.lit(char))
    opening = text(F.substring(F.regexp_extract("text", r"^[^\r\n]*", 0), 1, 60))
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    known = (
        documents.select("doc_id", opening.alias("title")).join(labels.select("doc_id", bad.alias("bad")), "doc_id")
        .where("title != '' and bad is not null").groupBy("title").agg((F.avg("bad") > 0.5).cast("int").alias("bad"))
    )
    return pages.select(host(F.col("url")).alias("host"), text(title).alias("title")).join(known, "title").select("host", "bad")
