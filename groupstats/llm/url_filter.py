"""Block and allow rules for URLs that also hold for their aliases.

Pages name other addresses of themselves by redirects (``meta refresh``) and
canonical links. Addresses joined by such links are one page, so a decision
about one of them holds for all; an explicit allow wins over a block.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from groupstats.llm import tables
from groupstats.llm.components import connected_components

Rule = tuple[str, str, str]     # "block" or "allow", host, path prefix

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; null where none does."""
    name = verdict = None
    for kind, rule_host, rule_path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = (F if name is None else name).when(fits, F.lit(rule_host + rule_path))
        verdict = (F if verdict is None else verdict).when(fits, F.lit(kind))
    none = F.lit(None).cast("string")
    return (none, none) if name is None else (name, verdict)


def _address(url: Column) -> Column:
    """Host, path and query string of a URL, the parts that name a page; null without a host."""
    host = host_of(url)
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    return F.when(host != "", F.concat(host, path, F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"(^|/)(\.\.?)$", "$1$2/"), "/")
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.array_append(done, step))))
    return F.concat(F.lit("/"), F.array_join(taken, "/"))


def _resolved(link: Column, url: Column) -> Column:
    """The address that a link on the page ``url`` leads to; null for mail, script and similar links."""
    host, path = host_of(url), path_of(url)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    link_path, rest = F.regexp_extract(link, r"(?s)^([^?#]*)", 1), F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    own_query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return _address(
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link_path.startswith("/"), F.concat(F.lit("http://"), host, _without_dots(link_path), rest))
        .when(link_path != "", F.concat(F.lit("http://"), host, _without_dots(F.concat(folder, link_path)), rest))
        .when(rest.startswith("?"), F.concat(F.lit("http://"), host, path, rest))
        .otherwise(F.concat(F.lit("http://"), host, path, own_query)))


def _alias_edges(pages: DataFrame) -> DataFrame:
    """Address pairs of pages and the addresses that they redirect or link to as canonical."""
    target = F.explode(F.array_compact(F.array(*(
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit("")) for pattern in (_CANONICAL, _REFRESH)))))
    linked = (pages.where("address is not null")
              .where(F.lower("html").contains("canonical") | F.lower("html").contains("refresh"))
              .select("url", "address", target.alias("link")))
    link = F.regexp_replace("link", "&amp;", "&")
    return linked.select(F.col("address").alias("a"), _resolved(link, F.col("url")).alias("b")).where("b is not null")


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """A verdict for each page's URL.

    Returns one row for each input row: the id, the URL, ``host``, ``path``,
    ``rule`` (the longest one that fits, or null) and ``verdict``. Where no rule
    fits, a page is blocked if a rule blocks one of its aliases and allows none;
    otherwise it is allowed. Addresses that differ in their query strings are
    different pages; links are resolved against the page's URL. Null URLs and URLs without ``://`` have an empty
    host and path, fit no rule and have no alias. Null HTML names no alias.
    """
    known = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    known = known.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    known = known.withColumn("address", _address(F.col("url")))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    group = connected_components(_alias_edges(known), "aliases")
    node = F.concat(F.lit("http://"), "node")
    decision = matching_rule(host_of(node), path_of(node), rules)[1]
    settled = (group.withColumn("decision", decision).groupBy("component")
               .agg(F.min("decision").alias("alias_verdict")))     # "allow" sorts before "block"
    aliases = group.join(settled.where("alias_verdict is not null"), "component").select(
        F.col("node").alias("address"), "alias_verdict")
    return (known.drop("html").join(aliases, "address", "left")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "host", "path", name.alias("rule"),
                    F.coalesce(verdict, "alias_verdict", F.lit("allow")).alias("verdict")))
