"""Allow and block rules for web addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualimetry.llm.bloom import possible_members

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: Words in names of spam sites by weight: telling by themselves, what such sites deal in, and what they lure with.
SPAM_WORDS = {
    3: "cialis hentai porn porno viagra warez xxx".split(),
    2: "ad ads adult adults bet bets betting casino casinos escort escorts gambling jackpot loan loans payday pharmacy pills poker popup popups replica sex slots spam".split(),
    1: "best bonus buy cam cams cash cheap click clicks dating discount easy fast farm free hot live lucky online server track tracker tracking tube win winner x".split(),
}
#: A name whose words weigh this much is one of a spam site.
SPAM_WEIGHT = 3


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower()), F.regexp_extract(url, parts, 2)


def spam_sites(pages: DataFrame, url: str = "url") -> DataFrame:
    """(``entry``): the sites among all addresses whose name, any but the top-level domain, reads like spam."""
    names = F.split("host", "\\.")
    words = lambda name: F.split(name, "[^a-z]+")
    weight = lambda name: sum(F.size(F.array_intersect(words(name), F.array(*map(F.lit, listed)))) * w for w, listed in SPAM_WORDS.items())
    site = lambda name, i: F.when(weight(name) >= SPAM_WEIGHT, F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    hosts = pages.select(host_and_path(url)[0].alias("host")).distinct()
    return hosts.select(F.explode(F.transform(F.slice(names, 1, F.size(names) - 1), site)).alias("entry")).where("entry is not null").distinct()


def judge_urls(pages: DataFrame, listing: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``listing`` has ``entry`` (a canonical address: host, then the start of a
    path), ``verdict`` and ``is_rule``. An entry fits its host and all
    subdomains if the path starts with its path. The longest fitting rule
    decides (of equals the one that sorts last); where none fits, the longest
    fitting entry that is no rule; else the page is allowed. ``rule`` is null
    unless a rule decided. Columns of these names in the input are replaced.

    Each distinct address is looked up once. Its possible entries (every
    parent domain with every listed path length) first pass a Bloom filter of
    the listing, and an exact join then drops false hits.
    """
    listing = listing.where("entry is not null").dropDuplicates(["entry", "is_rule"])
    lengths = [r[0] for r in listing.select(F.char_length(F.regexp_extract("entry", "(?s)^[^/]*(.*)$", 1))).distinct().collect()]
    host, path = host_and_path(url)
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    asked = pages.where("host <> ''").select("host", "path").distinct()
    names = F.split("host", "\\.")
    parents = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"), lambda n: n <= F.char_length("path"))
    entries = F.flatten(F.transform(parents, lambda parent: F.transform(fitting, lambda n: F.concat(parent, F.substring(F.col("path"), F.lit(1), n)))))
    hits = possible_members(asked.select("host", "path", F.explode(entries).alias("asked")), "asked", listing, "entry")
    rank = F.struct("is_rule", F.char_length("entry"), "entry", "verdict")
    ruled = (
        hits.join(listing, F.col("asked") == F.col("entry")).groupBy("host", "path").agg(F.max(rank).alias("best"))
        .select(F.col("host").alias("__host"), F.col("path").alias("__path"), F.when(F.col("best.is_rule"), F.col("best.entry")).alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    joined = pages.join(ruled, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")), "left")
    return joined.drop("__host", "__path").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def page_url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether each crawled page may be used, by rules on its address and, where none fits, by the spam sites among all pages."""
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url")
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(e).alias("entry"), F.lit(v).alias("verdict"), F.lit(True).alias("is_rule")) for e, v in RULES])))
    listing = rules.union(spam_sites(pages).select("entry", F.lit("block"), F.lit(False)))
    return judge_urls(pages, listing).select("page_id", "host", "path", "rule", "verdict")
