"""Judge addresses by a list of sites and address prefixes that may be very long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.bloom import bloom_filter
from hirelens.llm.storage import saved

#: A site is unwanted if one of these stands alone in its name, between dots, hyphens or digits.
UNWANTED = ("adult", "bets", "casino", "porn", "poker", "spam", "viagra", "xxx")
#: Labels that name a machine or a part of a site, not the site.
PARTS = ("www", "m", "mobile", "blog")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path; both empty without ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"(?s)^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)


def unwanted_sites(pages: DataFrame) -> DataFrame:
    """Sites with an unwanted word in their name, as entries to block: a host without a path stands for all of it."""
    host = F.regexp_replace(address_parts(F.col("url"))[0], f"^(?:{'|'.join(PARTS)})[.]", "")
    return pages.select(host.alias("entry")).where(F.col("entry").rlike(f"(?<![a-z])(?:{'|'.join(UNWANTED)})(?![a-z])")).distinct().select("entry", F.lit("block").alias("verdict"), F.lit(False).alias("is_rule"))


def candidate_entries(host: Column, path: Column, depth: int) -> Column:
    """All entries that would fit: the host and the domains above it, alone and with every prefix of the path that ends in a slash.

    ``depth`` is the most slashes that a listed entry has; longer prefixes can't be listed.
    """
    labels = F.split(host, "[.]")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    prefixes = F.transform(F.sequence(F.lit(1), F.least(F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))), F.lit(depth))),
                           lambda i: F.concat(F.call_function("substring_index", path, F.lit("/"), i), F.lit("/")))
    below = F.when(path.startswith("/"), prefixes).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(domains, lambda d: F.concat(F.array(d), F.transform(below, lambda p: F.concat(d, p)))))


def judge_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to ``pages(url)``.

    ``listed(entry, verdict, is_rule)`` holds hosts, which stand for all their
    pages and subdomains, and hosts with a path that ends in a slash, which stand
    for the pages below. The longest fitting rule decides and is named in ``rule``;
    without one, the longest other entry decides; without any, the page is allowed.
    Columns of these names in ``pages`` are replaced. Null addresses and those without ``://`` fit nothing. Of repeated entries, a
    blocking one counts.

    Few of an address's possible entries are listed. A Bloom filter drops nearly all
    others where they are made; what passes it meets the list in an exact join.
    """
    listed = saved(listed.where("entry <> ''").groupBy("entry").agg(F.max("verdict").alias("verdict"), F.max("is_rule").alias("is_rule")), "listed_urls")
    depth = listed.agg(F.max(F.length("entry") - F.length(F.replace("entry", F.lit("/"), F.lit(""))))).first()[0] or 1
    may_be_listed = bloom_filter(listed, "entry")
    host, path = address_parts(F.col("url"))
    judged = pages.drop("rule", "verdict").withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
    possible = judged.select("host", "path").distinct().select("host", "path", F.explode(candidate_entries(F.col("host"), F.col("path"), depth)).alias("entry"))
    possible = possible.where(may_be_listed(F.col("entry")))
    best = F.max(F.struct("is_rule", F.length("entry").alias("length"), "entry", "verdict"))
    found = possible.join(listed, "entry").groupBy("host", "path").agg(best.alias("best")).select(
        "host", "path", F.when(F.col("best.is_rule"), F.col("best.entry")).alias("rule"), "best.verdict")
    return judged.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
