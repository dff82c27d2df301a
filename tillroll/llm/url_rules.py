"""URL filter: given rules by host and path, and for all other urls rules mined from them.

Urls that a given rule decides are labelled examples. FP-growth finds the combinations of
url tokens (parts of the host, folders of the path) that go with one verdict, and those of
enough support and confidence become rules themselves. A url finds the mined rules that fit
it through an inverted index: each rule stands under its rarest token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

VERDICT = "verdict="


@dataclass(frozen=True)
class UrlRule:
    host: str
    path: str
    verdict: str


# Hosts and paths that are allowed or blocked, with all subdomains.
LISTED_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as a struct, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # later ones win
        own_host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fitting = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(own_host & F.col("path").startswith(rule.path), fitting).otherwise(found)
    return found


def url_tokens() -> Column:
    """Different parts of the host and folders of the path, marked as such."""
    host = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    folders = F.slice(F.split("path", "/"), F.lit(1), F.greatest(F.size(F.split("path", "/")) - 1, F.lit(0)))
    path = F.transform(folders, lambda x: F.concat(F.lit("path:"), x))
    return F.filter(F.array_distinct(F.concat(host, path)), lambda x: ~x.isin("host:", "path:"))


def mine_rules(examples: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9) -> DataFrame:
    """Rules from ``examples`` (tokens, verdict): ``antecedent`` (tokens that must all occur),
    ``verdict``, ``confidence`` and ``support``. At most 1 / ``min_support`` tokens are
    frequent per place in a url, which bounds the rules whatever the number of urls."""
    baskets = examples.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith(VERDICT))
    verdict = F.substring(F.col("consequent")[0], len(VERDICT) + 1, 100)
    return rules.select(F.sort_array("antecedent").alias("antecedent"), verdict.alias("verdict"), "confidence", "support")


def judge_urls(
    pages: DataFrame, rules: tuple[UrlRule, ...] = LISTED_RULES, min_support: float = 0.01, min_confidence: float = 0.9
) -> DataFrame:
    """One row per page: page_id, host, path, the listed ``rule`` that decides it (or null) and
    the ``verdict``, allow or block.

    A url without a listed rule gets the verdict of the most confident mined rule that fits,
    by support and then allow before block on ties, and allow if none fits. A null url or one
    without ``://`` has an empty host and path. Repeated rows are judged alike."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = parts.withColumn("listed", listed_rule(rules)).withColumn("tokens", url_tokens())
    mined = cut_lineage(mine_rules(known.where("listed IS NOT NULL").select("tokens", "listed.verdict"), min_support, min_confidence))
    # Urls with the same tokens are matched once.
    open_sets = cut_lineage(known.where("listed IS NULL").select("tokens").distinct())
    common = open_sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    places = mined.select("*", F.explode("antecedent").alias("token")).join(common, "token")
    index = places.groupBy("antecedent", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    best = F.struct("confidence", "support", F.when(F.col("verdict") == "allow", 1).otherwise(0))
    matched = (
        open_sets.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("antecedent", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max_by("verdict", best).alias("mined"))
    )
    verdict = F.coalesce("listed.verdict", "mined", F.lit("allow")).alias("verdict")
    return known.join(matched, "tokens", "left").select("page_id", "host", "path", "listed.rule", verdict)
