"""URL filtering by explicit rules and by associations mined from labelled URLs.

Explicit rules name a host and a path and decide every URL that they fit.  For
the others, frequent combinations of URL tokens that point to blocked URLs are
mined with FP-growth, pruned by support, confidence and redundancy, and matched
through an inverted index.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattsight.plans.stage import staged

#: A token combination must point to ``block`` in so many of the distinct labelled URLs, however many there are ...
MIN_URLS = 20
#: ... and in so large a share of the URLs that have it.
MIN_CONFIDENCE = 0.9
LABEL = "label="
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` that fits, and its verdict; both null if none does.

    A rule is (verdict, host and path).  It fits its host and all subdomains of
    it, if the path starts with the rule's.  Of equally long rules the first wins.
    """
    chosen, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        chosen, verdict = F.when(fits, F.lit(rule)).otherwise(chosen), F.when(fits, F.lit(said)).otherwise(verdict)
    return chosen, verdict


def url_tokens(host: Column, path: Column) -> Column:
    """The kinds of token that rules combine, at most one of each: host endings, host name, first folder, file ending.

    A fixed number of kinds bounds the combinations that one URL can support,
    however long it is.
    """
    name = F.try_element_at(F.split(host, r"\."), F.lit(-3))
    folder = F.regexp_extract(path, "^/([^/]+)/", 1)
    ending = F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)
    kinds = {
        "top=": F.substring_index(host, ".", -1), "domain=": F.substring_index(host, ".", -2), "name=": F.coalesce(name, F.lit("")), "folder=": folder, "ending=": ending,
    }
    return F.array_compact(F.array(*[F.when(v != "", F.concat(F.lit(k), v)) for k, v in kinds.items()]))


def mine_rules(labelled: DataFrame, min_confidence: float = MIN_CONFIDENCE, min_urls: int = MIN_URLS) -> DataFrame:
    """Token combinations that point to ``block``: items, confidence, support.

    ``labelled`` has tokens (array) and verdict.  A rule is left out if a part of
    its items is at least as confident on its own.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(LABEL), "verdict")).alias("items"))
    # The share is turned back into a number of URLs and rounded up; half a URL less keeps it from passing ``min_urls``.
    least = (min_urls - 0.5) / max(baskets.count(), min_urls)
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=min_confidence).fit(baskets)
    rules = staged(
        model.associationRules.filter(F.col("consequent")[0] == LABEL + "block").select(F.array_sort("antecedent").alias("items"), "confidence", "support"),
        "association-rules",
    )
    # Every rule whose items are all but one of another's, found by the shorter one's items.
    shorter = rules.select(F.col("items").alias("part"), F.col("confidence").alias("part_confidence"))
    parts = rules.select("items", "confidence", F.explode("items").alias("without")).withColumn("part", F.array_remove("items", F.col("without")))
    redundant = parts.join(shorter, "part").filter("part_confidence >= confidence").select("items").distinct()
    return rules.join(redundant, "items", "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (tokens) that some rule fits, once each: tokens, items and confidence of the most confident rule.

    The index lists each rule under the rarest of its tokens only, so a common
    token does not bring up every rule.
    """
    use = rules.select(F.explode("items").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    index = (
        rules.select("items", "confidence", "support", F.explode("items").alias("token")).join(use, "token")
        .groupBy("items", "confidence", "support").agg(F.min_by("token", F.struct("uses", "token")).alias("token"))
    )
    found = urls.select("tokens", F.explode("tokens").alias("token")).join(index, "token").filter(F.size(F.array_except("items", "tokens")) == 0)
    best = F.max_by(F.struct("items", "confidence"), F.struct("confidence", "support", "items"))
    return found.groupBy("tokens").agg(best.alias("best")).select("tokens", "best.items", "best.confidence")


def filter_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE, min_urls: int = MIN_URLS,
) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, matched, confidence.

    ``rules`` decide first.  Where none fits, mined associations block a URL,
    else it is allowed.  They are mined from ``labelled`` (url, verdict), by
    default from all ``pages`` with the verdicts of the explicit rules, a URL
    without one counting against blocking: a site or folder that is blocked
    wherever a rule reaches it is then blocked elsewhere too.  Rows with null
    or odd URLs have empty parts, no tokens, and are allowed.
    """

    def parts(df: DataFrame, *more: str) -> DataFrame:
        host, path = url_parts(F.col("url"))
        return df.select(*more, host.alias("host"), path.alias("path")).withColumn("tokens", F.array_sort(url_tokens(F.col("host"), F.col("path"))))

    rule, said = rule_for(F.col("host"), F.col("path"), rules)
    judged = parts(pages, "page_id").withColumns({"rule": rule, "said": said})
    known = parts(labelled, "verdict") if labelled is not None else judged.withColumn("verdict", F.coalesce("said", F.lit("none")))
    # An address that was copied many times is one example.
    known = staged(known.filter("verdict is not null").groupBy("host", "path", "tokens").agg(F.max("verdict").alias("verdict")), "labelled-urls")
    mined = mine_rules(known, min_confidence, min_urls)
    open_urls = judged.filter("rule is null").select("tokens").distinct()
    blocked = match_rules(open_urls, mined).select("tokens", F.col("items").alias("matched"), "confidence")
    left = judged.filter("rule is null").join(blocked, "tokens", "left")
    verdict = F.when(F.col("matched").isNotNull(), "block").otherwise("allow")
    return (
        judged.filter("rule is not null").withColumns({"matched": F.lit(None).cast("array<string>"), "confidence": F.lit(None).cast("double")})
        .unionByName(left.withColumn("said", verdict))
        .select("page_id", "host", "path", "rule", F.col("said").alias("verdict"), "matched", "confidence")
    )
