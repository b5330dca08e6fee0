"""Block pages by address rules, and carry the decision to their aliases.

Redirects and canonical links join addresses into groups of one page. A block
on any address of a group blocks those that no rule names, unless a rule allows
one of the group.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.components import connected_components
from skyfence.llm.staging import staged

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def page_address(url: Column) -> Column:
    """One spelling for the spellings of an address that servers redirect to each other.

    Scheme, fragment, ``www.``, a closing slash, ``.html`` and tracking
    parameters do not count. Null without a host.
    """
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), r"(^|&)(utm_\w+|ref)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def resolve(link: Column, base: Column) -> Column:
    """The absolute address of a link on a page at ``base``, without ``.`` and ``..`` steps; an empty link is the page itself."""
    root, path = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1), path_of(base)
    folder = F.regexp_replace(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), r"[^/]*$", "")
    absolute = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(root, link))
        .when(link.startswith("?"), F.concat(root, path, link))
        .when((link == "") | link.startswith("#"), base)
        .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), link))
    )
    parts = r"(?s)^([^/?#]*//[^/?#]*)([^?#]*)(.*)$"
    steps = F.split(F.regexp_replace(F.regexp_extract(absolute, parts, 2), r"/(\.\.?)$", "/$1/"), "/", -1)
    kept = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.concat(F.regexp_extract(absolute, parts, 1), F.array_join(kept, "/"), F.regexp_extract(absolute, parts, 3))


def page_links(pages: DataFrame) -> DataFrame:
    """Address pairs that a page's canonical link or refresh redirect declares to be one page.

    Links are relative to the page's ``base`` element, or to the page without one.
    """
    canonical = F.regexp_extract("html", r"(?i)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract("html", r"(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = pages.select("url", "html", F.explode(F.array(canonical, refresh)).alias("link")).where("link != ''")
    base = F.regexp_extract("html", r"(?i)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = found.select("url", "link", resolve(base, F.col("url")).alias("base"))
    absolute = resolve(F.col("link"), F.col("base"))
    # Written first: a filter on an address would otherwise repeat all the steps that make it.
    links = staged(found.select(F.col("url"), absolute.alias("same_as")), "links")
    links = staged(links.select(page_address(F.col("url")).alias("address"), page_address(F.col("same_as")).alias("same_as")), "addresses")
    return links.dropna()


def match_rules(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that names the host or a parent domain and starts the path, as ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_pages(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict of every page: its own rule's, else its group's, else allow.

    ``links`` holds pairs of addresses as ``page_address`` spells them. Pages
    without a host have no group and are allowed. One row per row of ``pages``
    (``page_id``, ``url``; others are ignored).
    """
    url = F.col("url")
    own = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), page_address(url).alias("address"))
    own = staged(own.withColumn("match", match_rules(F.col("host"), F.col("path"), rules)).select("*", "match.*").drop("match"), "pages")
    groups = connected_components(links).withColumnRenamed("node", "address")
    grouped = own.join(groups, "address", "left").withColumn("group", F.coalesce("component", "address"))
    votes = grouped.where("verdict is not null and group is not null").groupBy("group")
    blocked = votes.agg((F.max(F.col("verdict") == "allow")).alias("allowed")).where("not allowed")
    return grouped.join(blocked, "group", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(F.col("allowed").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.col("group").alias("address_group"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page, with the links that the pages declare."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_pages(pages, page_links(pages))
