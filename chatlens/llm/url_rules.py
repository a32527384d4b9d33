"""Allow and block decisions for urls, shared among addresses of the same page.

A rule names a host and a path prefix and holds for all subdomains. Redirects
and canonical links make several urls one page, so a block must reach every
alias of a blocked url, or it is evaded by linking to another name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.components import connected_components
from chatlens.plans.common import materialize
from chatlens.session import output_dir


def url_host(url: Column) -> Column:
    """Host of a url in lower case (A-Z only), port included; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a url with its leading slash, without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, decision`` for every distinct ``url`` that a rule fits: the longest one.

    ``rules`` has ``pattern``, a host and a path prefix such as
    ``example.com/en/``, and ``decision``, ``allow`` or ``block``. Each url meets
    only the rules of its own host and that host's parents, so long rule lists
    cost no more than a join. Of equally long rules, allow wins.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    reach = urls.select("url").where("url is not null").distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = rules.select(
        F.substring_index("pattern", "/", 1).alias("rule_host"),
        F.regexp_extract("pattern", "(?s)/.*$", 0).alias("rule_path"),
        "pattern",
        "decision",
    )
    best = F.max(F.struct(F.length("pattern").alias("size"), (F.col("decision") == "allow").alias("allow"), F.col("pattern").alias("rule")))
    return (
        reach.select("url", "path", F.explode(parents).alias("rule_host"))
        .join(known, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("url")
        .agg(best.alias("best"))
        .select("url", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("decision"))
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, key: str = "page_id") -> DataFrame:
    """``key, host, path, rule, verdict, blocked_by_alias`` for every row of ``pages``.

    ``pages`` has ``key`` and ``url``; ``links`` holds redirects and canonical
    links as ``src, dst`` urls, which need not be in ``pages``. A url's own rule
    decides first, so an explicit allow holds even among blocked aliases. A url
    without a rule is blocked if a rule blocks any url in its component, and
    allowed otherwise. A null url has no host, rule or alias and is allowed.
    """
    parts = connected_components(links)
    every = pages.select("url").union(parts.select(F.col("node").alias("url")))
    fitted = materialize(match_rules(every, rules), output_dir(pages.sparkSession, "url_rules"))
    blocked = parts.join(fitted.where("decision = 'block'").select(F.col("url").alias("node")), "node").select("component").distinct()
    aliases = parts.join(blocked, "component").select(F.col("node").alias("url"), F.lit(True).alias("alias_blocked"))
    own = pages.select(key, "url").join(fitted, "url", "left").join(aliases, "url", "left")
    by_alias = F.col("decision").isNull() & F.coalesce("alias_blocked", F.lit(False))
    return own.select(
        key,
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.when(by_alias, "block").otherwise(F.coalesce("decision", F.lit("allow"))).alias("verdict"),
        by_alias.alias("blocked_by_alias"),
    )
