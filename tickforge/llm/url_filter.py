"""Judges web pages by rules for hosts and paths, and passes blocks on to aliases.

A page has a canonical address: the one that it declares by a canonical link or
a redirect, and the plain form of its own url, to which sites redirect the
others.  Connected components over these links hold the urls of one page.  A
url that no rule fits takes the decision of its component: an explicit allow
goes before a block, and a component without a rule is allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.grouping import connected_components
from tickforge.llm.tables import read_table
from tickforge.session import stored

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_QUERY = r"(?s)^.*?://[^?#]*\?([^#]*)"
# Parameters that tell where a visitor comes from, not which page is shown.
_TRACKING = r"(?i)^(utm(_\w+)?|fbclid|gclid|dclid|gbraid|wbraid|msclkid|yclid|twclid|igshid|mc_cid|mc_eid|_ga|_gl)(=|$)"
_CANONICAL = r"""(?i)<link\s(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\s(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty for what is no url."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def plain_url(url: Column) -> Column:
    """The same page by https, without tracking parameters and fragment.

    Host, path and all other parameters stay, as they may choose the page.
    """
    query = F.array_join(F.filter(F.split(F.regexp_extract(url, _QUERY, 1), "&"), lambda part: (part != "") & ~part.rlike(_TRACKING)), "&")
    return F.concat(F.lit("https://"), url_host(url), url_path(url),
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _without_dots(path: Column) -> Column:
    """``path`` with its parts ``.`` and ``..`` resolved."""
    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    return F.array_join(F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(part)))), "/")


def resolved_url(target: Column, url: Column) -> Column:
    """The whole address of ``target`` as a link on the page ``url``; null for none and for what is no web address."""
    scheme, path = F.regexp_extract(url, r"(?s)^(.*?:)//", 1), url_path(url)
    home = F.concat(scheme, F.lit("//"), url_host(url))
    folder = F.concat(F.regexp_replace(path, r"[^/]*$", ""), F.when(path == "", "/").otherwise(""))
    start, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    return F.when((target == "") | target.startswith("#"), None).when(
        target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target)).when(
        target.startswith("//"), F.concat(scheme, target)).when(
        target.startswith("?"), F.concat(home, path, target)).when(
        target.startswith("/"), F.concat(home, _without_dots(start), rest)).otherwise(
        F.concat(home, _without_dots(F.concat(folder, start)), rest))


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): each url of ``pages`` (url, html) with what the page declares, and all of these with their plain forms."""
    url = F.col("url")

    def declared(pattern: str) -> Column:
        return resolved_url(F.replace(F.regexp_extract("html", pattern, 1), F.lit("&amp;"), F.lit("&")), url)

    found = pages.where(url.contains("://")).select(
        "url", F.array_compact(F.array(declared(_CANONICAL), declared(_REFRESH))).alias("targets"))
    link = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    return found.select(F.explode(F.concat(
        F.array(link(url, plain_url(url))), F.transform("targets", lambda target: link(url, target)),
        F.transform("targets", lambda target: link(target, plain_url(target))))).alias("link")).select("link.*")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, decision) for the urls that a rule fits; the longest rule wins.

    ``rules`` is (rule, decision), a rule being a host and the start of a path.
    It fits the host and all its subdomains.
    """
    split = rules.select("rule", "decision", F.substring_index("rule", "/", 1).alias("host"),
                         F.expr("substring(rule, locate('/', rule))").alias("start"))
    parts = F.split(url_host(F.col("url")), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    found = urls.select("url", url_path(F.col("url")).alias("path"), F.explode(hosts).alias("host")).join(split, "host").where(
        F.col("path").startswith(F.col("start")))
    best = F.max(F.struct(F.length("rule").alias("size"), "rule", "decision")).alias("best")
    return found.groupBy("url").agg(best).select("url", "best.rule", "best.decision")


def judge_urls(links: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of every url in ``links`` (a, b); rule is null where none fits."""
    urls = links.select(F.col("a").alias("url")).union(links.select("b")).distinct()
    aliases = connected_components(links).withColumnRenamed("node", "url")
    known = stored(urls.join(fitting_rules(urls, rules), "url", "left").join(aliases, "url", "left").select(
        "url", "rule", "decision", F.coalesce("component", "url").alias("component")), "url_filter")
    # "allow" comes before "block".
    passed = known.groupBy("component").agg(F.min("decision").alias("passed"))
    return known.join(passed, "component").select(
        "url", "rule", F.coalesce("decision", "passed", F.lit("allow")).alias("verdict"))


def filter_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict), one row for each row of ``pages`` (page_id, url, html).

    A null url, or one without ``://``, has an empty host and path, no rule and
    the verdict allow.  Other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    judged = judge_urls(stored(page_links(pages).distinct(), "url_filter"), rules)
    url = F.col("url")
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages under the standing rules."""
    rules = spark.createDataFrame(RULES, "rule string, decision string")
    return filter_pages(read_table(spark, data_dir, "pages"), rules)
