"""Allow or block URLs by host and path rules, using only built-in Spark functions.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match. Their four-byte
SHA-256 prefixes are semi-joined against those of the rules, a list that stays small even for millions of rules. Only
the resulting candidates are joined to the rules on the full digest and resolved by precedence.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.frames import named, with_lookup_columns
from lakeloom.operators.joins import join_lookup
from lakeloom.session import create_small_df

VERDICTS = ("allow", "block")

# Broadcast the hash prefixes for up to this many rules, which takes about 64 MB per executor.
_BROADCAST_RULES = 2_000_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if there is none."""
    return _ascii_lower(
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of (verdict, host, path) tuples."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return create_small_df(spark, rows, "verdict string, host string, path string")


def _count_occurrences(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character)))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _hash_prefix() -> Column:
    return (
        F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10)
        .cast("long")
        .alias("hash_prefix")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Key each rule by the digest of its host and the directory part of its path."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    directory = F.regexp_extract(path, r"(?s)^.*/", 0)
    return rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        _digest(F.concat(host, directory)).alias("digest"),
        host.alias("rule_host"),
        path.alias("rule_path"),
        "verdict",
    )


def _explode_url_expressions(
    urls: DataFrame, max_host_labels: int, max_path_depth: int
) -> DataFrame:
    """Explode each URL into its host-suffix and path-prefix expressions, up to the maximum rule depth."""
    host, path = F.col("host"), F.col("path")
    label_counts = F.sequence(
        F.lit(1), F.least(_count_occurrences(host, ".") + 1, F.lit(max_host_labels))
    )
    path_depths = F.sequence(
        F.lit(0), F.least(_count_occurrences(path, "/"), F.lit(max_path_depth))
    )
    host_suffix = F.expr("substring_index(host, '.', -labels)")
    path_prefix = F.expr(
        "if(folders = 0, '', concat(substring_index(path, '/', folders), '/'))"
    )
    return (
        urls.withColumns(
            {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
        )
        .withColumn("labels", F.explode(label_counts))
        .withColumn("folders", F.explode(path_depths))
        .select(
            "url", "path", _digest(F.concat(host_suffix, path_prefix)).alias("digest")
        )
    )


def apply_url_rules(
    rows: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (host and path concatenated, or null) and the ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then block over allow,
    then the longer host. Unmatched URLs get the ``default`` verdict.

    All rows are kept, including duplicates. A null URL or one without ``://`` has an empty host and path and matches
    no rule. Rules without a host or verdict are ignored, a null rule path is treated as empty, and an unknown verdict
    raises ``ValueError``. Existing columns with the same names as the added ones are overwritten, and empty input
    gives empty output.
    """
    compiled_rules = _compile_rules(rules)
    stats = compiled_rules.agg(
        F.count("*").alias("rules"),
        F.max(_count_occurrences(F.col("rule_host"), ".") + 1).alias("labels"),
        F.max(_count_occurrences(F.col("rule_path"), "/")).alias("folders"),
        F.count_if(~F.col("verdict").isin(*VERDICTS)).alias("unknown"),
    ).first()
    if stats.unknown or default not in VERDICTS:
        raise ValueError(f"A verdict is one of {VERDICTS}")

    prefixes = compiled_rules.select(_hash_prefix())
    candidates = (
        _explode_url_expressions(
            rows.select(named(url).alias("url")), stats.labels or 1, stats.folders or 0
        )
        .select("*", _hash_prefix())
        .join(
            F.broadcast(prefixes) if stats.rules <= _BROADCAST_RULES else prefixes,
            "hash_prefix",
            "left_semi",
        )
    )
    matches = join_lookup(candidates, compiled_rules, ["digest"], "inner").filter(
        F.col("path").startswith(F.col("rule_path"))
    )
    rule = F.concat("rule_host", "rule_path")
    precedence = F.struct(
        F.length(rule), F.col("verdict"), F.length("rule_host"), rule.alias("rule")
    )
    best_matches = (
        matches.groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
    return with_lookup_columns(
        rows,
        named(url),
        best_matches,
        lambda best_match: {
            "host": url_host(named(url)),
            "path": url_path(named(url)),
            "rule": best_match["rule"],
            "verdict": F.coalesce(best_match["verdict"], F.lit(default)),
        },
    )
