"""Allow or block URLs by host and path rules, and by a list of URLs of any size.

URLs are compared in a canonical form. A blocked Bloom filter of the listed ones, of bounded
size, goes to every task; only URLs that pass it take part in the join with the list, which
removes the filter's false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bloom import build_filter, may_contain
from kestrel.llm.storage import stored

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path and query; all empty if the URL is null or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _CAPITALS, _SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.regexp_extract(rest, r"^[^?#]*\?([^#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without a closing slash, and the query without tracking parameters.

    Null if the URL has no host.
    """
    host, path, query = url_parts(url)
    kept = F.array_join(F.filter(F.split(query, "&", -1), lambda p: (p != "") & ~p.rlike("^(?:utm_[a-z]+|ref|fbclid|gclid)=")), "&")
    plain = F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/$", ""))
    return F.when(host != "", F.concat(plain, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = (), key: str = "page_id", url: str = "url") -> DataFrame:
    """The host, path, longest fitting rule and verdict of every page's URL.

    Where no rule fits, URLs that ``listed`` holds in its column ``url`` are blocked and all others
    allowed. Returns ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``, one row per
    page; repeated rows stay. Null URLs are allowed unless a rule has an empty host.
    """
    host, path, _ = url_parts(F.col("url"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(str(r))):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, str(r)).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)

    known = stored(listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical is not null").distinct(), "listed")
    bloom = build_filter(known.select(F.xxhash64("canonical").alias("hash")), "hash")
    urls = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).withColumn("canonical", canonical_url(F.col("url")))
    tested = urls.withColumn("possible", (F.col("canonical").isNotNull() & may_contain(urls, bloom, F.xxhash64("canonical"))))
    possible = tested.where("possible").join(known.withColumn("listed", F.lit(True)), "canonical", "left")
    judged = (
        possible.select("key", "url", F.coalesce("listed", F.lit(False)).alias("listed"))
        .union(tested.where("not possible").select("key", "url", F.lit(False)))
        .select("key", "listed", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    )
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", rule.alias("rule"), F.coalesce(verdict, by_list).alias("verdict"), "listed")
