"""Judges URLs by a list of sites and folders.

An entry of the list fits its host, all subdomains, and every path below its
folder.  The list can be far longer than a task could hold, so a blocked Bloom
filter of it goes to all tasks: 64-bit blocks, each key sets its bits in one of
them.  Few of the URLs' keys pass, and an exact hash join with the list removes
those that passed by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.bloom import BLOCKS, bloom_filter, possible
from tallyspark.llm.tables import stored
from tallyspark.plans.tables import table

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
JUNK = "casino|free-bets|pills|ads-track|spam|adult"  # host names that hold one of these are taken for junk sites


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path, without query and fragment.  Both
    are empty if the URL is NULL or holds no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def domains(host: Column) -> Column:
    """The host and the domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def folders(path: Column) -> Column:
    """The path and the folders above it, each with its closing slash."""
    parts = F.split(path, "/")
    above = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda _, i: F.concat(F.array_join(F.slice(parts, 1, i + 1), "/"), F.lit("/")))
    return F.array_distinct(F.concat(above, F.array(path)))


def judged_urls(pages: DataFrame, listed: DataFrame, page: str = "page_id", url: str = "url", blocks: int = BLOCKS) -> DataFrame:
    """``(page, host, path, entry, rank, verdict)`` for every row of ``pages``.

    ``listed`` holds ``host``, ``path``, ``verdict`` and ``rank``.  A path with
    a closing slash stands for all that begins with it, any other for itself.
    Of the entries that fit, the one of the highest rank counts, then the
    longest; of two verdicts on one entry the later in text order.  URLs that no
    entry fits have NULLs.  NULL and repeated ids stay rows of their own; entries
    with a NULL never fit.
    """
    host, path = host_and_path(F.col(url))
    urls = stored(pages.select(F.monotonically_increasing_id().alias("row"), F.col(page).alias("page"), host.alias("host"), path.alias("path")), "urls")
    entries = listed.select("host", F.concat("host", "path").alias("key"), "rank", "verdict").dropna()
    entries = stored(entries.groupBy("host", "key").agg(F.max(F.struct("rank", "verdict")).alias("entry")), "entries")
    bloom = bloom_filter(entries.select(F.explode(F.array("host", "key")).alias("key")), blocks)
    # hosts are looked up first, so that only paths on listed hosts are cut into folders
    hosts = possible(urls.select("row", "path", F.explode(F.array_distinct(domains(F.col("host")))).alias("key")), bloom, blocks)
    keys = hosts.select("row", F.col("key").alias("host"), F.explode(folders(F.col("path"))).alias("folder"))
    hits = possible(keys.select("row", "host", F.concat("host", "folder").alias("key")), bloom, blocks)
    best = hits.join(entries, ["host", "key"]).groupBy("row").agg(
        F.max(F.struct("entry.rank", F.length("key").alias("length"), "key", "entry.verdict")).alias("best"))
    return urls.join(best, "row", "left").select("page", "host", "path", F.col("best.key").alias("entry"), "best.rank", "best.verdict")


def rule_entries(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES, rank: int = 1) -> DataFrame:
    """``(host, path, verdict)`` triples as entries of a list."""
    rows = [F.struct(*(F.lit(v).alias(k) for k, v in zip(("host", "path", "verdict", "rank"), (*rule, rank)))) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def junk_sites(pages: DataFrame, url: str = "url") -> DataFrame:
    """Blocking entries for every site in ``pages`` whose name gives it away."""
    sites = pages.select(host_and_path(F.col(url))[0].alias("host")).filter(F.col("host").rlike(JUNK)).distinct()
    return sites.select("host", F.explode(F.array(F.lit(""), F.lit("/"))).alias("path"), F.lit("block").alias("verdict"), F.lit(0).alias("rank"))


def page_verdicts_table(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be used: by the rules, else by the junk sites
    found among all pages; what neither names is allowed."""
    pages = table(spark, base, "pages")
    found = judged_urls(pages, rule_entries(spark).union(junk_sites(pages)))
    return found.select(F.col("page").alias("page_id"), "host", "path", F.when(F.col("rank") == 1, F.col("entry")).alias("rule"),
                        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
