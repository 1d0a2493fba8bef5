"""Verdicts on page addresses: fixed rules first, then the host's reputation.

A rule such as ``example.org/es/`` names a host and the start of a path. It
fits that host and all its subdomains. Pages that no rule fits are judged by
their host's record: the share of good outcomes among labelled pages, shrunk
towards the share of its registered domain, which is shrunk towards the share
of its suffix, which is shrunk towards the overall share (beta-binomial
priors whose strength is estimated from the data at each level). A host is
blocked only if even the upper bound of its posterior share stays below a
threshold, so hosts that little is known about are judged by their relatives.

Everything is built-in column expressions and aggregates. Outcomes are summed
per host before anything is shuffled, so one busy host costs one row per task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host (with subdomains) and a path prefix."""

    verdict: str
    address: str

    @property
    def host(self) -> str:
        return self.address.partition("/")[0]

    @property
    def path(self) -> str:
        return self.address[len(self.host) :]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, url.substr(mark + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """(address, verdict) of the longest rule that fits, else null.

    Rules of equal length are taken in the order of their address.
    """
    out = F.lit(None).cast("struct<address:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (-len(r.address), r.address), reverse=True):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.address).alias("address"), F.lit(rule.verdict).alias("verdict"))
        out = F.when(fits, value).otherwise(out)
    return out


def domain_and_suffix(host: Column, long_suffixes: Sequence[str] = ()) -> tuple[Column, Column]:
    """Registered domain and suffix: the last label, or a listed suffix of two
    labels such as ``co.uk``, and the label before it. A numeric address is its
    own domain and suffix. Ports are ignored."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    two = F.substring_index(name, ".", -2)
    long_suffix = two.isin(*long_suffixes) if long_suffixes else F.lit(False)
    numeric = name.rlike("^[0-9.]+$")
    suffix = F.when(numeric, name).when(long_suffix, two).otherwise(F.substring_index(name, ".", -1))
    domain = F.when(numeric, name).when(long_suffix, F.substring_index(name, ".", -3)).otherwise(two)
    return domain, suffix


def _prior_strength(units: DataFrame) -> float:
    """Pseudo-observations of the beta prior over units (good, n), by moments.

    Shares that vary no more than chance give a strong prior, shares that vary
    widely a weak one; the result stays between 1 and 1000.
    """
    share = F.sum("good") / F.sum("n")
    row = units.where("n > 0").agg(
        share.alias("p"),
        F.count("*").alias("k"),
        F.sum("n").alias("n"),
        F.sum(F.pow(F.col("n"), 2)).alias("n2"),
        F.sum(F.pow(F.col("good"), 2) / F.col("n")).alias("g2"),
    ).first()
    if row.p is None or row.k < 2 or not 0 < row.p < 1:
        return 1000.0 if row.k and row.k > 1 else 2.0
    between = row.g2 - row.n * row.p**2
    noise = row.p * (1 - row.p)
    size = row.n - row.n2 / row.n
    variance = max(0.0, (between - (row.k - 1) * noise) / size) if size > 0 else 0.0
    return 1000.0 if variance <= noise / 1001 else max(1.0, noise / variance - 1)


def host_reputation(outcomes: DataFrame, long_suffixes: Sequence[str] = ()) -> DataFrame:
    """host, n, share, deviation of the posterior share of good pages per host.

    ``outcomes`` has one row per page: host and good (true, false, or null for
    an unlabelled page). Hosts without labelled pages get their domain's share.
    """
    domain, suffix = domain_and_suffix(F.col("host"), long_suffixes)
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count_if(F.col("good")).alias("good"), F.count("good").alias("n"))
        .withColumns({"domain": domain, "suffix": suffix})
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = suffixes.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    # the uniform prior holds where nothing at all is labelled
    overall = ((total.good or 0) + 1) / ((total.n or 0) + 2)

    def shrunk(strength: float, towards: Column) -> Column:
        return (F.col("good") + strength * towards) / (F.col("n") + strength)

    by_suffix = suffixes.select("suffix", shrunk(_prior_strength(suffixes), F.lit(overall)).alias("suffix_share"))
    by_domain = domains.join(by_suffix, "suffix").select(
        "domain", "suffix", shrunk(_prior_strength(domains), F.col("suffix_share")).alias("domain_share")
    )
    strength = _prior_strength(hosts)
    share = shrunk(strength, F.col("domain_share"))
    return hosts.join(by_domain, ["domain", "suffix"]).select(
        "host", "n", share.alias("share"), F.sqrt(share * (1 - share) / (F.col("n") + strength + 1)).alias("deviation")
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    id_column: str = "page_id",
    url_column: str = "url",
    good_column: str | None = None,
    least_share: float = 0.5,
    deviations: float = 1.645,
    long_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Id, host, path, rule, verdict and reputation of every page.

    ``good_column`` names a boolean outcome of labelled pages; without it, the
    pages that a rule allows or blocks are the labelled ones. ``rule`` is null
    where none fits. Null addresses and those without ``://`` have an empty
    host and path and are judged as one host. Repeated rows stay.
    """
    host, path = host_and_path(F.col(url_column))
    judged = pages.select(
        F.col(id_column),
        host.alias("host"),
        path.alias("path"),
        (F.col(good_column) if good_column else F.lit(None)).cast("boolean").alias("good"),
    ).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    good = F.col("good") if good_column else F.col("fit.verdict") == "allow"
    reputation = host_reputation(judged.select("host", good.alias("good")), long_suffixes)
    bound = F.col("share") + deviations * F.col("deviation")
    by_host = F.when(bound < least_share, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").select(
        id_column,
        "host",
        "path",
        F.col("fit.address").alias("rule"),
        F.coalesce(F.col("fit.verdict"), by_host).alias("verdict"),
        "share",
        bound.alias("share_bound"),
    )
