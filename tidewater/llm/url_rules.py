"""URL allow and block rules as a sort-merge range join.

A host is keyed by its labels in reverse order, each followed by a dot
(``www.example.net`` becomes ``net.example.www.``), so a host and all its
subdomains form one interval of keys.  Hosts and rule intervals are sorted
together and swept once: a stack holds the rules whose interval is open,
outermost first.  The open rules of a host are then tried against each URL's
path.

Only distinct hosts are swept, so a host with a third of the pages is one row
there.  Sorted hosts are dealt into ranges; a rule whose interval crosses
range borders is handed to each range that it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.tables import corpus_table, stored

# Host, path and verdict of the default rules.
DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
NO_RULE_VERDICT = "allow"
# Sorts after every key that starts with the same labels.
END = "\U0010FFFF"

OPEN_RULES = T.StructType([
    T.StructField("host_key", T.StringType()),
    T.StructField("open_rules", T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()), T.StructField("rule", T.StringType()),
        T.StructField("verdict", T.StringType())]))),
])


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def sweep(hosts: pd.DataFrame, rules: pd.DataFrame) -> Iterator[tuple[str, list[dict]]]:
    """The rules open at each host of one range, innermost host first.

    Both inputs are sorted by key.  Of the rules of one host the longest path
    comes first, so the first rule whose path fits a URL is the longest.
    """
    waiting = list(rules.itertuples(index=False))[::-1]
    stack: list[tuple[str, list[dict]]] = []
    for key in hosts["host_key"]:
        while waiting and waiting[-1].rule_key <= key:
            rule = waiting.pop()
            while stack and not rule.rule_key.startswith(stack[-1][0]):
                stack.pop()
            if not stack or stack[-1][0] != rule.rule_key:
                stack.append((rule.rule_key, []))
            stack[-1][1].append({"path": rule.path, "rule": rule.rule, "verdict": rule.verdict})
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        if stack:
            yield key, [rule for _, own in reversed(stack) for rule in own]


def _sweep_range(hosts: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    hosts = hosts.sort_values("host_key")
    # Longer paths first among the rules of one host.
    rules = (rules.assign(size=rules["path"].str.len())
                  .sort_values(["rule_key", "size", "path"], ascending=[True, False, True]))
    return pd.DataFrame(list(sweep(hosts, rules)), columns=["host_key", "open_rules"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = NO_RULE_VERDICT) -> DataFrame:
    """Host, path, deciding rule and verdict of every page (page_id, url).

    A rule (host, path, verdict) fits its host and all subdomains when the
    URL's path starts with the rule's path.  The longest host wins, then the
    longest path; of rules that repeat host and path, the smallest verdict.
    Where no rule fits, ``rule`` is null and the verdict is ``default``.  A
    null URL, or one without ``://``, has an empty host and path.  Rules with
    a null host never fit; a null path counts as empty.  Other columns of the
    inputs are ignored.
    """
    spark = pages.sparkSession
    parsed = pages.select("page_id", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
                          F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"))
    parsed = parsed.withColumn("host_key", host_key(F.col("host")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hosts = stored(parsed.select("host_key").distinct()
                         .repartitionByRange(ranges, "host_key")
                         .withColumn("range", F.spark_partition_id()), "url-hosts")
    # One row for each range.
    borders = hosts.groupBy(F.col("range").alias("touched")).agg(F.min("host_key").alias("first"),
                                                              F.max("host_key").alias("last"))
    folded = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keyed = (rules.filter("host is not null")
                  .select(host_key(folded).alias("rule_key"),
                          F.coalesce("path", F.lit("")).alias("path"), "verdict",
                          F.concat(folded, F.coalesce("path", F.lit(""))).alias("rule"))
                  .groupBy("rule_key", "path", "rule").agg(F.min("verdict").alias("verdict")))
    dealt = keyed.join(F.broadcast(borders),
                       (F.col("rule_key") <= F.col("last"))
                       & (F.concat("rule_key", F.lit(END)) >= F.col("first")))
    open_rules = (hosts.groupBy("range")
                       .cogroup(dealt.select("touched", "rule_key", "path", "rule", "verdict")
                                     .groupBy("touched"))
                       .applyInPandas(_sweep_range, OPEN_RULES))
    # The first open rule whose path fits is the longest.
    fitting = F.filter("open_rules", lambda r: F.col("path").startswith(r["path"]))
    return (parsed.join(open_rules, "host_key", "left")
                  .withColumn("won", F.get(fitting, F.lit(0)))
                  .select("page_id", "host", "path", F.col("won.rule").alias("rule"),
                          F.coalesce("won.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default rules applied to every page."""
    return judge_urls(corpus_table(spark, base_dir, "pages"), rule_table(spark, DEFAULT_RULES))
