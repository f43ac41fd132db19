"""Allow and block rules for URLs, matched by host suffix and path prefix.

Each URL is expanded into the expressions that a rule could be filed under: a suffix of its
host joined to a folder prefix of its path.  Expressions meet the rules in an equi-join on a
short hash prefix; full digests and the rule's complete path then confirm a match, and the
longest matching rule decides.  Everything runs in built-in Spark functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX = 8


def url_host(url: Column) -> Column:
    """Lower-cased (A-Z) text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text that follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, folder), 256)


def _filed_rules(rules: DataFrame) -> DataFrame:
    """Rules with the digest of the expression they are filed under: host and last complete folder."""
    folder = F.regexp_extract("path", r"(?s)^(.*/)?", 0)
    return (rules.select(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         "verdict")
            .select(F.concat("host", "path").alias("rule"), "verdict", F.col("path").alias("rule_path"),
                    F.size(F.split("host", r"\.")).alias("labels"),
                    F.size(F.split(folder, "/")).alias("folders"),
                    _digest(F.col("host"), folder).alias("rule_digest"))
            .withColumn("prefix", F.left("rule_digest", F.lit(HASH_PREFIX))))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Return ``key``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` holds ``host``, ``path`` and ``verdict`` (allow or block).  A rule fits its host and
    all subdomains when the URL's path starts with the rule's path.  The rule with most characters
    wins; among equal rules block wins.  Without a fitting rule, ``rule`` is null and ``verdict`` is
    ``default``.  A null URL, or one without ``://``, has an empty host and path, which only a rule
    with an empty host and path would fit.  Repeated rows and null keys are kept as they are; other
    columns are not returned.
    """
    filed = _filed_rules(rules)
    # No rule is filed under more host labels or folders than these two numbers.
    labels, folders = filed.agg(F.max("labels"), F.max("folders")).first()
    parts = pages.select(F.col(key), url_host(F.coalesce(F.col(url), F.lit(""))).alias("host"),
                         url_path(F.coalesce(F.col(url), F.lit(""))).alias("path"))
    addresses = parts.select("host", "path").distinct()
    host_parts, path_parts = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(host_parts), F.lit(labels or 1))),
                           lambda n: F.array_join(F.slice(host_parts, -n, n), "."))
    prefixes = F.transform(F.sequence(F.lit(1), F.least(F.size(path_parts), F.lit(folders or 1))),
                           lambda n: F.array_join(F.concat(F.slice(path_parts, 1, n - 1), F.array(F.lit(""))), "/"))
    expressions = (addresses.select("host", "path", F.explode(suffixes).alias("suffix"))
                   .select("host", "path", "suffix", F.explode(prefixes).alias("folder"))
                   .select("host", "path", _digest(F.col("suffix"), F.col("folder")).alias("digest"))
                   .withColumn("prefix", F.left("digest", F.lit(HASH_PREFIX))))
    fitting = (expressions.join(filed, "prefix")
               .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", F.col("rule_path"))))
    strongest = F.max(F.struct(F.length("rule"), F.col("verdict") == "block", "rule", "verdict"))
    decided = fitting.groupBy("host", "path").agg(strongest.alias("best"))
    return (parts.join(decided, ["host", "path"], "left")
            .select(key, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def rule_table(spark, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table of ``(host, path, verdict)`` rules written in code."""
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
                     for h, p, v in rules])
    return spark.range(1).select(F.inline(rows))
