"""How bad the judged pages of hosts, registered domains and suffixes are, and how sure that is."""

from __future__ import annotations

from functools import reduce
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_host(url: Column) -> Column:
    """The host in lower case, without user name, port and closing dot; empty if there is none."""
    out = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    for surplus in (r"(?s)^.*@", r":[0-9]+$", r"\.$"):
        out = F.regexp_replace(out, surplus, "")
    return F.lower(out)


def _below(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of a beta distribution below ``x``: its continued fraction, evaluated from the side where it converges fast."""
    turn = x > (a + 1) / (a + b + 2)
    a, b, x = np.where(turn, b, a), np.where(turn, a, b), np.where(turn, 1 - x, x)
    gammas = np.array([lgamma(p + q) - lgamma(p) - lgamma(q) for p, q in zip(a, b)])
    with np.errstate(divide="ignore"):
        front = np.exp(gammas + a * np.log(x) + b * np.log1p(-x)) / a
    tiny = 1e-300
    away = lambda v: np.where(np.abs(v) < tiny, tiny, v)
    c, d = np.ones_like(x), 1 / away(1 - (a + b) * x / (a + 1))
    value, m, change = d.copy(), 0, np.inf
    while np.max(np.abs(change - 1)) > 1e-14:
        m += 1
        change = 1.0
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / away(1 + term * d), away(1 + term / c)
            value, change = value * d * c, change * d * c
        if m > 100 + 20 * np.sqrt(np.max(a + b)):  # rounding may keep the last digit from settling
            break
    return np.where(turn, 1 - front * value, front * value)


def beta_quantile(bad: np.ndarray, pages: np.ndarray, level: float = 0.05) -> np.ndarray:
    """The ``level`` quantile of Beta(bad + 1, pages - bad + 1), by halving the interval that holds it."""
    a, b = bad + 1.0, pages - bad + 1.0
    low, high = np.zeros_like(a), np.ones_like(a)
    for _ in range(60):
        middle = (low + high) / 2
        under = _below(middle, a, b) < level
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    return (low + high) / 2


def _bounds(bad: pd.Series, pages: pd.Series) -> pd.Series:
    pairs, place = np.unique(np.column_stack([bad, pages]), axis=0, return_inverse=True)
    return pd.Series(beta_quantile(pairs[:, 0], pairs[:, 1])[place.ravel()] if len(pairs) else [], dtype="float64")


def report(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    """One row per ``level`` (host, domain or suffix) and ``name`` with its judged pages and how many are bad.

    ``pages`` has ``url`` and ``is_bad``, null where nobody judged; ``suffixes`` lists in ``suffix`` the
    endings under which names go to separate owners. The longest listed one counts, else the last part of
    the host. A host that is only a suffix has no domain. ``posterior_share`` and ``lower_bound`` are the
    mean and the 5 % quantile of the share of bad pages after a uniform prior. Pages are counted by host first.
    """
    hosts = (
        pages.where("is_bad is not null").groupBy(plain_host(F.col("url")).alias("host"))
        .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("is_bad") == 1).alias("bad")).where("host != ''")
    )
    labels = F.split("host", r"\.")
    n = F.size(labels)
    endings = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(labels, i, n), "."))
    listed = (
        hosts.select("host", F.explode(endings).alias("suffix")).join(suffixes.select("suffix").distinct(), "suffix")
        .groupBy("host").agg(F.max_by("suffix", F.length("suffix")).alias("suffix"))
    )
    named = hosts.join(listed, "host", "left").withColumn("suffix", F.coalesce("suffix", F.element_at(labels, -1)))
    before = F.expr("left(host, length(host) - length(suffix) - 1)")
    domain = F.when(F.col("host") != F.col("suffix"), F.concat_ws(".", F.substring_index(before, ".", -1), "suffix"))
    levels = {"host": F.col("host"), "domain": domain, "suffix": F.col("suffix")}
    rows = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in levels.items()])
    counts = named.select(F.inline(rows), "pages", "bad").where("name is not null").groupBy("level", "name").agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    )
    share = (F.col("bad") + 1) / (F.col("pages") + 2)
    return counts.select("*", share.alias("posterior_share"), F.pandas_udf(_bounds, "double")("bad", "pages").alias("lower_bound"))
