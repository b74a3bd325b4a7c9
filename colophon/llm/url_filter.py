"""Judge page addresses by a list of host and path rules.

Each address is expanded into the host suffixes and path prefixes that a rule could name: those with as
many labels and characters as some rule has, so that a very long host costs no more than a short one.
Rules and expressions meet on the first four bytes of their SHA-256 digests, a short key that also suits
lists kept elsewhere. Full digests then decide among the rules of that key, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def expressions(host: Column, path: Column, labels: list[int], path_sizes: list[int]) -> Column:
    """Host suffixes of the given numbers of labels, joined with path prefixes of the given sizes."""
    dots = F.length(host) - F.length(F.translate(host, ".", ""))
    hosts = F.filter(F.array(*map(F.lit, labels)), lambda n: n <= dots + 1)
    sizes = F.filter(F.array(*map(F.lit, path_sizes)), lambda n: n <= F.length(path))
    suffix = lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    return F.flatten(F.transform(hosts, lambda k: F.transform(sizes, lambda n: F.struct(
        suffix(k).alias("host"), F.substring(path, F.lit(1), n).alias("path")))))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all hosts below it where
    the path starts with the rule's path. Of several that fit, the one with the most characters wins,
    then the one with the longer host; of two verdicts for the same rule, ``block``. Addresses without
    a fitting rule, null ones included, get ``default`` and a null rule. Rules with a null part are left out.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna().groupBy("host", "path").agg(
        F.max("verdict").alias("verdict"))  # block sorts after allow
    # No more numbers than the longest path has characters, and the longest host labels.
    path_sizes = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    labels = sorted(r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect())
    digest = _digest(F.col("host"), F.col("path"))
    listed = rules.groupBy(F.substring(digest, 1, 8).alias("key")).agg(F.collect_list(F.struct(
        digest.alias("digest"), F.concat("host", "path").alias("rule"), F.length("host").alias("host_size"), "verdict")).alias("rules"))
    names = pages.columns
    row = F.struct(*(F.col(f"`{n}`").alias(f"c{i}") for i, n in enumerate(names)))
    url = F.col(f"`{url_col}`")
    # One number per row, so that repeated rows stay apart.
    told = pages.select(F.monotonically_increasing_id().alias("n"), row.alias("row"), host_of(url).alias("host"), path_of(url).alias("path"))
    asked = told.withColumn("e", F.explode_outer(expressions(F.col("host"), F.col("path"), labels, path_sizes)) if labels else F.lit(None))
    asked = asked.withColumn("asked", _digest(F.col("e.host"), F.col("e.path")) if labels else F.lit(None).cast("string"))
    met = asked.join(listed, F.substring("asked", 1, 8) == F.col("key"), "left")
    fits = F.get(F.filter("rules", lambda r: r["digest"] == F.col("asked")), F.lit(0))
    best = F.max(F.when(fits.isNotNull(), F.struct(F.length(fits["rule"]), fits["host_size"], fits["rule"].alias("rule"), fits["verdict"].alias("verdict"))))
    judged = met.groupBy("n").agg(F.first("row").alias("row"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("best"))
    return judged.select(*(F.col(f"row.c{i}").alias(n) for i, n in enumerate(names)), "host", "path",
                         F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url"), rules).drop("url")
