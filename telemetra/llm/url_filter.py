"""URL filter: path rules, then a list of unwanted addresses behind a blocked Bloom filter.

Listed addresses are reduced to a canonical form. Their hashes fill a blocked
Bloom filter of a size fixed beforehand, which every task gets; addresses that
it lets through are compared with the list itself in a hash join, so none is
blocked by mistake, however full the filter is.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.bloom import bloom_filter
from telemetra.sources.tables import read_table

#: Words in host names of the advertising, spam, gambling, adult and pill sites to list.
UNWANTED_HOSTS = ("ads", "spam", "casino", "bets", "adult", "pills")


class PathRule(NamedTuple):
    """A verdict on the pages of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    PathRule("allow", "com", "/"),
    PathRule("block", "example.com", "/en/"),
    PathRule("allow", "www.example.com", "/en/"),
    PathRule("block", "net", "/es/"),
    PathRule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """Host (with port, if any) after the first `://`, A-Z lower-cased; empty without one."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path after the host, up to a query or fragment; empty without `://`."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One form for addresses of the same page: no scheme, `www.`, `m.` or `blog.`,
    query, fragment, `.html` or closing slash. Null without a host."""
    host = F.regexp_replace(url_host(url), r"^(www|m|blog)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), r"(\.html|/+)$", "")))


def matching_rule(host: Column, path: Column, rules: Sequence[PathRule]) -> Column:
    """The longest rule that fits, as struct<rule, verdict>; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def listed_urls(urls: DataFrame, unwanted: DataFrame, blocks: int = 1 << 16) -> DataFrame:
    """Add `listed` to `urls` (column `url`): whether `unwanted` (column `url`) has the same page.

    `blocks` fixes the filter's size, 32 bytes each. Null urls, and those without a host,
    are never listed. Repeated rows stay.
    """
    listed = unwanted.select(canonical(F.col("url")).alias("_page")).dropna().distinct()
    possible = bloom_filter(listed.select(F.xxhash64("_page").alias("key")), blocks)
    probed = urls.withColumn("_page", canonical(F.col("url"))).withColumn(
        "_possible", possible(F.xxhash64("_page")) & F.col("_page").isNotNull())
    checked = probed.filter("_possible").join(listed.withColumn("listed", F.lit(True)), "_page", "left")
    passed = probed.filter("not _possible").withColumn("listed", F.lit(False))
    return (checked.withColumn("listed", F.coalesce("listed", F.lit(False))).unionByName(passed)
            .drop("_page", "_possible"))


def judge_urls(pages: DataFrame, unwanted: DataFrame, rules: Sequence[PathRule] = SITE_RULES,
               blocks: int = 1 << 16) -> DataFrame:
    """Add host, path, the `rule` that fits (or null) and a `verdict`, allow or block.

    The longest fitting rule decides; other pages are blocked if `unwanted`
    (column `url`) lists them. Columns of these names in the input are replaced.
    """
    added = ("host", "path", "rule", "verdict", "listed")
    pages = pages.drop(*added)
    judged = listed_urls(pages, unwanted, blocks).withColumns({
        "host": F.coalesce(url_host(F.col("url")), F.lit("")),
        "path": F.coalesce(url_path(F.col("url")), F.lit(""))})
    return judged.withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules)).withColumns({
        "rule": F.col("_found.rule"),
        "verdict": F.coalesce("_found.verdict", F.when(F.col("listed"), "block").otherwise("allow")),
    }).drop("_found")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page. Pages of hosts named after unwanted trades form the list,
    which also blocks other addresses of those pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    unwanted = pages.filter(url_host(F.col("url")).rlike(rf"(^|[.-])({'|'.join(UNWANTED_HOSTS)})([.-]|$)"))
    return judge_urls(pages, unwanted).select("page_id", "host", "path", "rule", "verdict", "listed")
