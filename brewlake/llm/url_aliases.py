"""URL filters that follow redirects and canonical links.

Rules allow or block a host with its subdomains below a path; the longest
fitting rule decides. A URL without a rule takes the decision of its aliases:
pages name their canonical address and may send browsers on (meta refresh), and
crawls may record redirects. These links are edges between URLs, and connected
URLs are one resource. If any of them is explicitly allowed, the resource is
allowed; else, if any is blocked, it is blocked; else it is allowed.

Odd input: a null URL or one without ``://`` has an empty host and path and no
aliases; repeated rows are judged alike; null pages have no links; other columns
pass through, those named as the ones added here are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.llm.common import let, stage
from brewlake.llm.components import component_roots

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest fitting rule as ``(rule, verdict)``, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps carried out."""
    # A path that ends with such a step names a folder.
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")

    def step(done: Column, s: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(s == "..", up).when(s == ".", done).otherwise(F.concat(done, F.array(s)))

    walked = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/")
    return F.when(path.contains("/."), walked).otherwise(path)


def address(url: Column) -> Column:
    """A URL as a node: host in lower case, dots in the path resolved, fragment
    left out; null without one."""
    scheme = F.translate(F.regexp_extract(url, r"(?s)^(.*?)://", 1), UPPER, LOWER)
    path, query = let(path_of(url), without_dots), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(
        url.contains("://"), F.concat(scheme, F.lit("://"), host_of(url), F.regexp_replace(path, "^$", "/"), query)
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(source, target)``: canonical and refresh links of pages, resolved."""
    found = pages.select(
        F.col(url).alias("url"),
        F.explode(F.array(*[F.regexp_extract(html, p, 1) for p in (CANONICAL, REFRESH)])).alias("link"),
    ).where("link != '' and url is not null")
    # Links in markup write & as an entity.
    u, link = F.col("url"), F.regexp_replace("link", "(?i)&(amp|#38|#x26);", "&")
    site = F.regexp_extract(u, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(u), r"(?s)^(.*/)", 1)
    target = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(u, r"(?s)^(.*?:)//", 1), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("#"), u)
        .when(link.startswith("?"), F.concat(site, path_of(u), link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )
    return found.select(u.alias("source"), target.alias("target"))


def judge_urls(
    pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page, without
    its ``html``. ``redirects(source, target)`` are links a crawl recorded."""
    links = page_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = links.select(address(F.col("source")).alias("source"), address(F.col("target")).alias("target"))
    roots = component_roots(links, "source", "target")
    own = fitting_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    decided = roots.groupBy("root").agg(
        F.when(F.max(own == "allow"), "allow").when(F.max(own == "block"), "block").otherwise("allow").alias("__alias")
    )
    aliases = stage(roots.join(decided, "root").select(F.col("node").alias("__node"), "__alias"), "aliases")
    out = pages.drop("host", "path", "rule", "verdict", html).withColumns(
        {"host": host_of(F.col(url)), "path": path_of(F.col(url))}
    )
    out = out.withColumn("__rule", fitting_rule(F.col("host"), F.col("path"), rules))
    return (
        out.join(aliases, address(F.col(url)) == F.col("__node"), "left")
        .withColumns(
            {
                "rule": F.col("__rule.rule"),
                "verdict": F.coalesce("__rule.verdict", "__alias", F.lit("allow")),
            }
        )
        .drop("__rule", "__node", "__alias")
    )
