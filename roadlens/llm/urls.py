"""Judging URLs by fixed rules, and the rest by association rules mined from those judged.

A fixed rule names a host and the beginning of a path.  It fits the host and all its
subdomains, and the longest fitting rule decides.  URLs that a rule judged are labelled
examples: FP-growth finds the combinations of URL tokens that go with a verdict, and
combinations with enough support and confidence become association rules.  Two checks keep
out rules that only restate a fixed one.  The URLs behind a rule must be of several hosts: a fixed
rule that blocks one folder of a host says nothing about the other pages of that host.  And the rule
must still hold when the labels of any one fixed rule are left out: words that stand only on hosts
blocked as a whole, such as a language folder, say nothing about other hosts.

An inverted index from tokens to rules finds the rules whose tokens a URL has.  The most confident
decides, and a URL that none matches is allowed.

Everything is DataFrame functions.  Null URLs and those without ``://`` have an empty host and
path and are allowed.  Repeated rows are judged each; equal URLs get equal verdicts.  URLs of any
length are read whole.  An empty table gives an empty result.  Further columns of the input are
ignored, whatever their names.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import saved

BLOCK, ALLOW = "block", "allow"
LABEL = "verdict="
TOKEN_BREAKS = r"[^\p{L}\p{N}]+"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``."""
    rest = F.when(F.contains("url", F.lit("://")), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumn("host", lower_ascii(host)).withColumn("path", path)


def fixed_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``: verdict) that fits ``host`` and ``path``, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.endswith("host", F.lit("." + host)))
                           & F.startswith("path", F.lit(slash + path)), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def tokens(ignored: set[str]) -> Column:
    """The distinct words of a URL's host and path without numbers and ``ignored`` words."""
    words = F.split(lower_ascii(F.concat_ws("/", "host", "path")), TOKEN_BREAKS)
    kept = F.filter(words, lambda w: (w != "") & ~w.rlike(r"^\p{N}+$"))
    return F.array_except(F.array_distinct(kept), F.array(*map(F.lit, sorted(ignored))).cast("array<string>"))


def mine_rules(labelled: DataFrame, support: float = 0.002, confidence: float = 0.9) -> DataFrame:
    """Association rules ``rule_id``, ``antecedent``, ``label``, ``confidence`` from ``tokens`` and ``label``."""
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(LABEL), "label")).alias("items"))
    found = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    verdict = F.element_at("consequent", 1)
    return saved(found.where(F.startswith(verdict, F.lit(LABEL)))
                 .select(F.sort_array("antecedent").alias("antecedent"),
                         F.substring(verdict, len(LABEL) + 1, 100).alias("label"), "confidence")
                 .withColumn("rule_id", F.xxhash64("antecedent", "label")))


def inverted(rules: DataFrame) -> DataFrame:
    """A row for each token of each rule, with the number of tokens ``needed``."""
    return rules.select("rule_id", "label", "confidence", F.size("antecedent").alias("needed"),
                        F.explode("antecedent").alias("token"))


def holding(rules: DataFrame, labelled: DataFrame, confidence: float = 0.9) -> DataFrame:
    """The ``rules`` that several hosts support and that hold without the labels of any single fixed rule.

    ``labelled`` has ``host``, ``tokens``, ``label`` and ``rule``, the fixed rule that gave the label.
    """
    # Numbers are no tokens, so the many pages of a host have few different sets of tokens.
    kinds = labelled.groupBy("host", "tokens", "rule", F.col("label").alias("given")).agg(F.count(F.lit(1)).alias("urls"))
    met = (kinds.select("*", F.explode("tokens").alias("token")).join(inverted(rules), "token")
           .groupBy("host", "tokens", "rule", "given", "urls", "rule_id", "label", "needed")
           .agg(F.count(F.lit(1)).alias("n")).where("n = needed").withColumn("right", F.col("given") == F.col("label")))
    by_fixed = met.groupBy("rule_id", "rule").agg(
        F.sum("urls").alias("urls"), F.sum(F.when(F.col("right"), F.col("urls")).otherwise(0)).alias("right"),
        F.min(F.when(F.col("right"), F.col("host"))).alias("first"), F.max(F.when(F.col("right"), F.col("host"))).alias("last"))
    # One entry for each fixed rule at most.
    totals = by_fixed.groupBy("rule_id").agg(
        F.sum("urls").alias("urls"), F.sum("right").alias("right"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.collect_list(F.struct("urls", "right")).alias("parts"))
    others_agree = F.forall("parts", lambda part: (F.col("right") > part["right"]) & (
        F.col("right") - part["right"] >= confidence * (F.col("urls") - part["urls"])))
    return rules.join(totals.where("first < last").where(others_agree), "rule_id", "left_semi")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` and ``label`` of the most confident rule whose tokens the URL all has; other URLs are left out."""
    met = (urls.select("url", F.explode("tokens").alias("token")).join(inverted(rules), "token")
           .groupBy("url", "rule_id", "label", "confidence", "needed").agg(F.count(F.lit(1)).alias("n"))
           .where("n = needed"))
    # Among equally confident rules the longer one, then a block, decides.
    best = F.max(F.struct("confidence", "needed", (F.col("label") == BLOCK).alias("blocks"), "label"))
    return met.groupBy("url").agg(best.alias("best")).select("url", "best.label")


def judge_urls(pages: DataFrame, rules: dict[str, str], support: float = 0.002,
               confidence: float = 0.9) -> DataFrame:
    """``pages`` (``page_id``, ``url``) with ``host``, ``path``, the fixed ``rule`` and the ``verdict``."""
    judged = with_parts(pages.select("page_id", "url")).withColumn("rule", fixed_rule(rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    # The words of the fixed rules would only restate them.
    ignored = {word for rule in rules for word in rule.replace("/", ".").split(".") if word}
    described = judged.withColumn("tokens", tokens(ignored))
    labelled = described.where("rule is not null").select(
        "host", "tokens", "rule", F.element_at(verdicts, F.col("rule")).alias("label"))
    open_urls = described.where("rule is null and url is not null").select("url", "tokens").dropDuplicates(["url"])
    learned = holding(mine_rules(labelled, support, confidence), labelled, confidence)
    found = match_rules(open_urls, learned)
    return (judged.join(found, "url", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(F.element_at(verdicts, F.col("rule")), "label", F.lit(ALLOW)).alias("verdict")))
