"""URL filtering: host and path rules, whose block decisions reach every alias
of an address through redirects and canonical links."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]
"""Verdict (allow or block), host, path."""

DEFAULT_RULES: Sequence[Rule] = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """What tells one page address from another: host, path (``/`` if empty) and
    query, without scheme and fragment; null without a host."""
    query = F.regexp_extract(url, r"\A[^?#]*(\?[^#]*)", 1)
    path = F.when(path_of(url) == "", F.lit("/")).otherwise(path_of(url))
    return F.when(host_of(url) != "", F.concat(host_of(url), path, query))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``rule, verdict``, else null.

    A rule fits its host and all subdomains if the path starts with its own.
    Of equally long rules the one with the longer host wins, then allow.  The
    rules are a lookup by host inside the plan, so a row costs one look per
    label of its host, not one per rule.
    """
    by_host = defaultdict(list)
    for verdict, rule_host, rule_path in rules:
        by_host[rule_host].append(F.struct(
            F.lit(len(rule_host + rule_path)).alias("size"), F.lit(len(rule_host)).alias("host_size"),
            F.lit(verdict == "allow").alias("allow"), F.lit(rule_path).alias("path"),
            F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")))
    if not by_host:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    table = F.create_map(*[x for h, r in by_host.items() for x in (F.lit(h), F.array(*r))])
    labels = F.split(host, r"\.", -1)
    suffixes = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    found = F.flatten(F.filter(F.transform(suffixes, lambda s: F.try_element_at(table, s)), lambda r: r.isNotNull()))
    best = F.array_max(F.filter(found, lambda r: F.startswith(path, r["path"])))
    return F.when(best.isNotNull(), F.struct(best["rule"].alias("rule"), best["verdict"].alias("verdict")))


def resolve(target: Column, url: Column) -> Column:
    """The full address that ``target`` means on the page ``url``: a whole one, or
    one relative to the scheme, the host, the page's folder or the page itself."""
    host, path = F.concat(F.lit("http://"), host_of(url)), F.when(path_of(url) == "", F.lit("/")).otherwise(path_of(url))
    own = F.regexp_extract(target, r"\A([^?#]*)", 1)
    whole = F.when(F.startswith(target, F.lit("/")), own).when(own == "", path).otherwise(
        F.concat(F.regexp_extract(path, r"\A(.*/)", 1), own))
    parts = F.split(F.substr(whole, F.lit(2)), "/", -1)
    # ".." drops the folder before it, at the top nothing; a last "." or ".." means a folder.
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, x: F.when(x == ".", done).when(
        x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(x))))
    folder = F.element_at(parts, -1).isin(".", "..") & (F.size(kept) > 0)
    clean = F.when(own == "", path).otherwise(F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(folder, F.lit("/")).otherwise(F.lit(""))))
    query = F.regexp_extract(F.when(F.startswith(target, F.lit("#")), F.regexp_extract(url, r"\A[^?#]*(\?[^#]*)", 1)).otherwise(target), r"(\?[^#]*)", 1)
    return F.when(F.rlike(target, F.lit(r"\A[A-Za-z][A-Za-z0-9+.-]*:")), target).when(
        F.startswith(target, F.lit("//")), F.concat(F.lit("http:"), target)).when(host_of(url) != "", F.concat(host, clean, query))


def alias_links(pages: DataFrame) -> DataFrame:
    """``a, b``: address pairs that a page declares to be the same, by its
    canonical link or by an immediate refresh to another address."""
    tag = r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    refresh = r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
    links = pages.select("url", F.explode(F.array(
        F.regexp_extract("html", tag, 1), F.regexp_extract("html", refresh, 1))).alias("target")).where("target != ''")
    target = resolve(F.regexp_replace("target", "(?i)&amp;", "&"), F.col("url"))
    return links.select(address_of(F.col("url")).alias("a"), address_of(target).alias("b")).dropna()


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, links: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, alias_of`` for every page.

    A page's own rule decides.  A page without one is blocked if an alias, over
    any number of links, is blocked by a rule and none is allowed by one; else
    it is allowed.  ``links`` (``a, b`` addresses, such as a crawler's redirect
    log) is added to the links that the pages declare.  ``alias_of`` is the
    smallest address of the page's aliases, null without links.  A null url, or
    one without ``://``, has an empty host and path and fits no rule; repeated
    rows all stay; other columns are ignored.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         address_of(F.col("url")).alias("address"))
    judged = parts.select("page_id", "host", "path", "address",
                          match_rule(F.col("host"), F.col("path"), rules).alias("own"))
    declared = alias_links(pages)
    aliases = connected_components(declared if links is None else declared.union(links.select("a", "b")))
    ends = aliases.select("component", match_rule(
        F.regexp_extract("node", r"^([^/?]*)", 1), F.regexp_extract("node", r"^[^/?]*([^?]*)", 1), rules)["verdict"].alias("v"))
    fate = ends.groupBy("component").agg((F.max(F.col("v") == "block") & ~F.coalesce(F.max(F.col("v") == "allow"), F.lit(False))).alias("blocked"))
    known = aliases.join(fate, "component").select(F.col("node").alias("address"), "component", "blocked")
    return judged.join(known, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(F.col("blocked"), F.lit("block")), F.lit("allow")).alias("verdict"),
        F.col("component").alias("alias_of"))
