"""What each denylist term and brand pattern does to the results.

Taking one rule away can only change names that hinge on it: those that no
other denylist term catches, and those that carry the brand of the pattern.
Each name therefore hinges on one rule at most of either table.  A name without
its term goes through the rest of the cascade as it is; a name without its
brand is searched again under the next brand that fits, or none.  So one more
search over the tagged names covers every rule at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.functions.text import without_spaces
from tillmatch.operators.fanout import attach, join_null_safe
from tillmatch.operators.patterns import matching_labels
from tillmatch.plans.matching import ALNUM, FUZZY_KEY
from tillmatch.plans.prepare import usable_brand_patterns
from tillmatch.plans.resolve import Resolver, cascade, denylist_flag
from tillmatch.plans.review import is_correct, labelled_names, latest_labels
from tillmatch.session import cut_lineage
from tillmatch.sources.tables import Tables


def without_terms(resolver: Resolver) -> DataFrame:
    """Inputs of the cascade for names that one denylist term alone rejects, as if it were missing."""
    inputs = denylist_flag(resolver.inputs_by_name.where("is_match_naive_regex"), None, resolver.cfg, out_col="_otherwise")
    terms = resolver.run.deny_terms.select(
        F.col("term_id").cast("string").alias("term_id"), F.concat(F.lit("(?iu)"), "term").alias("term"))
    found = matching_labels(inputs.where(~F.col("_otherwise")), ALNUM, terms, "term_id", "term", "_terms", resolver.cfg)
    return found.where(F.size("_terms") == 1).select(
        F.lit("deny_terms").alias("rule_table"), F.col("_terms")[0].alias("rule_key"), *resolver.inputs_by_name.columns
    ).withColumn("is_match_naive_regex", F.lit(False))


def without_brands(resolver: Resolver) -> DataFrame:
    """Inputs of the cascade for tagged names, as if the pattern of their brand were missing."""
    run = resolver.run
    texts = run.names.where(F.col("possible_brand").isNotNull()).select("product_name", without_spaces("clean_name").alias("_text"))
    found = matching_labels(texts, "_text", usable_brand_patterns(run.brand_aliases, run.raw_catalog), "brand", "pattern",
                            "_brands", run.cfg)
    following = F.get(F.sort_array("_brands", asc=False), F.lit(1))
    inputs = resolver.inputs_by_name.where(~F.col("is_match_naive_regex")).drop("result_sku_fuzzy", "fuzzy_ratio")
    moved = cut_lineage(inputs.join(found.select("product_name", following.alias("_next")), "product_name").select(
        F.lit("brand_aliases").alias("rule_table"), F.col("possible_brand").alias("rule_key"),
        *[c for c in inputs.columns if c != "possible_brand"], F.col("_next").alias("possible_brand")))
    keys = cut_lineage(moved.select(*FUZZY_KEY).distinct())
    best = run.describe_fuzzy(cut_lineage(run.search_by_fuzzy(keys, run.ranked_catalog)))
    return join_null_safe(moved, best.select(*FUZZY_KEY, "result_sku_fuzzy", "fuzzy_ratio"), FUZZY_KEY, "left")


def rule_impact(resolver: Resolver, labelled: DataFrame) -> DataFrame:
    """Lines whose decision hinges on each rule, and how many reviewed ones only it gets right, or wrong.

    ``labelled`` has product_name and label_sku of each reviewed line.  One row per row of both rule tables, with zeros for
    a rule without effect.
    """
    sku, method = cascade(resolver.cfg)
    other = without_terms(resolver).unionByName(without_brands(resolver)).select(
        "rule_table", "rule_key", "product_name", sku.alias("_sku"), method.alias("_method"))
    decided = resolver.decisions_by_name.select("product_name", "_n", "result_sku", "method_label")
    same = F.col("result_sku").eqNullSafe(F.col("_sku")) & F.col("method_label").eqNullSafe(F.col("_method"))
    changed = cut_lineage(other.join(decided, "product_name").where(~same))
    lines = changed.groupBy("rule_table", "rule_key").agg(F.sum("_n").alias("changed_lines"))

    votes = labelled.groupBy("product_name", "label_sku").agg(F.count("*").alias("_lines"))
    judged = votes.join(changed, "product_name")
    right, right_without = (is_correct(F.col(c), F.col("label_sku")) for c in ("result_sku", "_sku"))
    reviews = judged.groupBy("rule_table", "rule_key").agg(
        F.sum(F.when(right & ~right_without, F.col("_lines"))).alias("helped_lines"),
        F.sum(F.when(~right & right_without, F.col("_lines"))).alias("harmed_lines"))

    rules = resolver.run.deny_terms.select(F.lit("deny_terms").alias("rule_table"), F.col("term_id").cast("string").alias("rule_key"))
    rules = rules.unionByName(resolver.run.brand_aliases.select(F.lit("brand_aliases").alias("rule_table"), F.col("brand").alias("rule_key")))
    keys = ["rule_table", "rule_key"]
    return attach(attach(rules, lines, keys), reviews, keys).select(
        *keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("changed_lines", "helped_lines", "harmed_lines")])


def rule_impact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    labelled = labelled_names(t.pos_names(["line_id", "product_name"]), latest_labels(t.reviews(), t.catalog()))
    return rule_impact(Resolver.from_tables(spark, base_dir), labelled)
