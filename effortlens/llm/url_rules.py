"""Allow and block rules for URLs by a sort-merge range join.

A rule covers a host with all its subdomains, and there the paths that start with its own.
Hosts are reversed, so that host and path form one key and a rule covers exactly the keys
that start with its own: an interval. Pages and the two ends of every interval are sorted
together. A sweep in that order keeps the stack of rules that are open: the rule that opened
last at each depth of nesting. The top of the stack is the longest rule for a key. A page is
looked up under its host and under each parent domain with as few labels as some rule's
host, and the longest rule of all, host and path counted together, decides; on a tie the one
with the longer host.

The host of a URL is what follows its first '://' up to '/', '?', '#' or the end, with A-Z
in lower case; the path goes on to '?', '#' or the end. A null URL or one without '://' has
neither. A rule with an empty host covers every page. If a rule is given both ways, it
blocks. Pages that no rule covers get the default verdict. Repeated pages are judged alike,
and other columns are ignored by `judge` and passed through by `keep_allowed`.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.llm.running import in_blocks, running
from effortlens.llm.words import read, stored

ALLOW, BLOCK = "allow", "block"
#: (host, path, verdict): language sections of three sites and domains.
RULES = (("org", "/", ALLOW), ("example.org", "/es/", BLOCK), ("example.org", "/en/1", BLOCK), ("com", "/fr/", ALLOW), ("com", "/de/", BLOCK))
URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def _lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def host_path(url: Column) -> tuple[Column, Column]:
    text = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(text, URL, 1)), F.regexp_extract(text, URL, 2)


def _labels(host: Column) -> Column:
    return F.when(host == "", 0).otherwise(F.size(F.split(host, r"\.")))


def _key(host: Column, path: Column) -> Column:
    """The bytes of the reversed host and the path; no host holds the '/' between them."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("/"), path).cast("binary")


def longest(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """`keys` (a binary `key` and other columns) with `rule`, that of the longest key among
    `rules` (distinct `key`, `rule`) with which theirs starts, or null."""
    others = [name for name in keys.columns if name != "key"]
    # No text holds the byte FF, so it closes an interval after all keys in it.
    ends = F.inline(F.array(
        F.struct(F.col("key").alias("at"), F.lit(0).alias("turn"), F.lit(1).alias("step")),
        F.struct(F.concat("key", F.lit(b"\xff")).alias("at"), F.lit(2).alias("turn"), F.lit(-1).alias("step"))))
    events = keys.withColumnRenamed("key", "at").withColumns({"turn": F.lit(1), "step": F.lit(0)}).unionByName(
        rules.select("rule", ends), allowMissingColumns=True)
    order = ["at", "turn"]
    swept = stored(running(in_blocks(events, *order), [], order, {"depth": (F.sum, F.col("step"))}), "open-rules")
    deepest = swept.agg(F.max("depth")).first()[0] or 0
    opened = F.struct(*order, "row", "rule")
    stack = {f"open {i}": (F.max, F.when((F.col("step") == 1) & (F.col("depth") == i), opened)) for i in range(1, deepest + 1)}
    if not stack:
        return keys.withColumn("rule", F.lit(None).cast(rules.schema["rule"].dataType))
    top = F.get(F.array(*(F.col(name) for name in stack)), F.col("depth").cast("int") - 1)
    return running(swept, [], order, stack).filter("turn = 1").select(F.col("at").alias("key"), *others, top["rule"].alias("rule"))


def judge(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """(page_id, url, host, path, rule, verdict) of every page; `rules` has host, path and verdict."""
    host, path = host_path(F.col("url"))
    urls = stored(pages.select("page_id", "url", host.alias("host"), path.alias("path"), F.monotonically_increasing_id().alias("page")), "urls")
    given = rules.select(_lower(F.coalesce("host", F.lit(""))).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rule = F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                    F.concat("host", "path").alias("rule"), "verdict")
    listed = given.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(_key(F.col("host"), F.col("path")).alias("key"), rule.alias("rule"))
    most = given.agg(F.max(_labels(F.col("host")))).first()[0] or 0
    # Parent domains longer than any rule's host need no look.
    parent = F.explode(F.array_distinct(F.transform(F.sequence(F.lit(0), F.lit(most)), lambda n: F.call_function("substring_index", "host", F.lit("."), -n))))
    keys = urls.select("page", "path", parent.alias("parent")).select("page", _key(F.col("parent"), F.col("path")).alias("key"))
    best = longest(keys, listed).groupBy("page").agg(F.max("rule").alias("best"))
    return urls.join(best, "page").select(
        "page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def keep_allowed(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """The pages whose URL is not blocked, columns unchanged."""
    blocked = judge(pages.select(F.lit(None).alias("page_id"), "url").distinct(), rules, default).filter(F.col("verdict") == BLOCK)
    named = blocked.select(F.col("url").alias("blocked url"))
    return pages.join(named, pages["url"].eqNullSafe(named["blocked url"]), "left_anti")


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    each = [F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(verdict).alias("verdict")) for host, path, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*each)))


def run_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page."""
    return judge(read(spark, data_dir, "pages"), rule_table(spark)).drop("url")
