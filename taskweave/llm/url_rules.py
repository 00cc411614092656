"""Allow and block rules for URLs, carried over to their aliases.

A rule is a host and the start of a path; it holds for the host and its subdomains, and
the longest fitting rule decides.  A page that no rule fits follows its aliases: URLs
that redirects and canonical links connect, over any number of steps, are one resource.
If a URL of the resource is blocked and none is explicitly allowed, the page is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.llm.components import connected_components
from taskweave.llm.stored import stored

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first `://` up to a slash, question mark, hash or the end, in ASCII lower case; else empty."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(host: Column, path: Column, rules: tuple[Rule, ...], of: str) -> Column:
    """The verdict or text of the longest rule that fits, or null; an allowing rule wins a tie."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.verdict == ALLOW)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, of))).otherwise(found)
    return found


def _tag(kind: str, name: str, value: str) -> str:
    """A pattern for the first tag of a kind in which an attribute has a value."""
    return rf"(?is)<{kind}\b(?=[^>]*\b{name}\s*=\s*[\"']?{value}\b)[^>]*>"


def _without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its `.` and `..` segments applied."""
    path = F.when(path.rlike(r"/\.\.?$"), F.concat(path, F.lit("/"))).otherwise(path)
    up = lambda kept: F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1)))
    step = lambda kept, part: F.when(part == "..", up(kept)).when(part == ".", kept).otherwise(F.array_append(kept, part))
    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")


def resolved(link: Column, url: Column) -> Column:
    """The URL, without a fragment, that a link in the HTML of the page at `url` leads to.

    Null for an empty link, one that only names a fragment, and one that is no web address.
    """
    link = F.split_part(F.regexp_replace(link, "(?i)&(amp|#38|#x26);", "&"), F.lit("#"), F.lit(1))
    site, path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), url_path(url)
    folder = F.concat(site, F.when(path == "", F.lit("/")).otherwise(F.regexp_extract(path, "(?s)^.*/", 0)))
    whole = (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when((link == "") | (site == "") | link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(link.startswith("//"), F.concat(F.regexp_extract(site, "(?s)^.*?:", 0), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, path, link))
        .otherwise(F.concat(folder, link))
    )
    query = F.regexp_extract(whole, r"(?s)\?.*$", 0)
    return F.concat(F.regexp_extract(whole, r"(?s)^.*?://[^/?#]*", 0), _without_dots(url_path(whole)), query)


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): each page's URL and where its canonical link or its refresh leads, and its URL without the fragment.

    Relative links are completed by the page's URL.
    """
    canonical = F.regexp_extract(F.regexp_extract("html", _tag("link", "rel", "canonical"), 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", _tag("meta", "http-equiv", "refresh"), 0), r"(?is)\burl\s*=\s*['\"]?([^\"'\s>]+)", 1)
    page = F.split_part("url", F.lit("#"), F.lit(1))
    found = pages.where("url is not null").select("url", F.explode(F.array(canonical, refresh)).alias("link"))
    led = found.where("link <> ''").select(F.col("url").alias("a"), resolved(F.col("link"), F.col("url")).alias("b"))
    own = pages.select(F.col("url").alias("a"), F.when(page.contains("://"), page).alias("b"))
    return led.unionAll(own).where("a <> b").distinct()


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Per row of `pages(page_id, url, html)`: page_id, host, path, rule (its text, or null) and verdict.

    `redirects(a, b)` adds known redirects to the links found in the pages.  A page without
    a rule or a blocked alias is allowed, one without a URL too.  Repeated rows are judged
    alike; other columns are ignored.
    """
    pages = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"))
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("a", "b"))
    aliases = stored(connected_components(links), "url_aliases")
    own = _fitting(url_host(F.col("node")), url_path(F.col("node")), rules, "verdict")
    judged = aliases.groupBy("component").agg(F.max(own == BLOCK).alias("blocked"), F.max(own == ALLOW).alias("allowed"))
    blocked = stored(judged.where("blocked and not coalesce(allowed, false)").select("component"), "url_aliases")
    by_alias = stored(aliases.join(blocked, "component").select(F.col("node").alias("url"), F.lit(BLOCK).alias("by_alias")), "url_aliases")
    placed = pages.select("page_id", "url").join(by_alias, "url", "left").select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "by_alias")
    verdict = F.coalesce(_fitting(F.col("host"), F.col("path"), rules, "verdict"), "by_alias", F.lit(ALLOW))
    return placed.select("page_id", "host", "path", _fitting(F.col("host"), F.col("path"), rules, "text").alias("rule"), verdict.alias("verdict"))
