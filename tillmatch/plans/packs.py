"""Reports that read pack sizes: gaps in the catalog, and weight sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.functions.packs import pack_grams
from tillmatch.functions.periods import utc_period_start
from tillmatch.operators.candidates import bounded_count
from tillmatch.operators.fanout import attach, join_null_safe
from tillmatch.plans.matching import MatchRun
from tillmatch.plans.resolve import OTHERS, Resolver
from tillmatch.plans.uploads import dedupe_redelivered_uploads
from tillmatch.session import cut_lineage
from tillmatch.sources.tables import Tables, stored


def most_frequent(rows: DataFrame, keys: list[str], value: str, weight: str, out: str) -> DataFrame:
    """Per ``keys`` the non-null ``value`` with most weight, the smaller of equal ones.

    Weights are first summed per value, so a large group arrives as one row per different value.
    """
    sums = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
    return sums.groupBy(*keys).agg(F.min_by(value, F.struct(-F.col("_w"), value)).alias(out))


def coverage_gaps(resolver: Resolver, counts: DataFrame) -> DataFrame:
    """Unresolved product names by the formula and pack size that they state.

    ``counts`` has product_name, ``lines`` and ``listings``: how often sales lines and online listings carry it.
    Denylisted names are no products and don't count.
    """
    open_names = resolver.decisions_by_name.where((F.col("method_label") == OTHERS) & ~F.col("is_match_naive_regex"))
    features = resolver.run.names.select("product_name", F.col("clean_name_formula").alias("formula"), "possible_brand")
    rows = cut_lineage(
        open_names.select("product_name", "product_clean_name").join(features, "product_name").join(counts, "product_name")
        .withColumn("pack_g", pack_grams("product_name")).withColumn("_rows", F.col("lines") + F.col("listings")))
    keys = ["formula", "pack_g"]
    # a count of distinct names that keeps null formulas and sizes as groups of their own
    totals = rows.groupBy(*keys, "product_clean_name").agg(F.sum("lines").alias("lines"), F.sum("listings").alias("listings"))
    totals = totals.groupBy(*keys).agg(F.sum("lines").cast("long").alias("lines"), F.sum("listings").cast("long").alias("listings"),
                                       F.count("*").alias("names"))
    for value, out in (("product_clean_name", "top_name"), ("possible_brand", "top_brand")):
        totals = join_null_safe(totals, most_frequent(rows, keys, value, "_rows", out), keys, "left")
    return totals.select(*keys, "lines", "listings", "names", "top_name", "top_brand")


def agreed_pack(name: Column, sku: Column) -> tuple[Column, Column]:
    """Pack size in grams of a line, from its name or else its SKU, and whether both state one and differ."""
    return F.coalesce(pack_grams(name), pack_grams(sku)), F.coalesce(pack_grams(name) != pack_grams(sku), F.lit(False))


def region_weight(resolver: Resolver, lines: DataFrame, outlets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kilograms sold per month (UTC), region and product type, and the lines whose name and SKU differ in pack size.

    Lines are counted per month, outlet and name before they meet decisions.  Lines without a quantity or a known pack
    size weigh nothing and are counted apart.
    """
    pack, conflict = agreed_pack(F.col("product_name"), F.col("result_sku"))
    decided = cut_lineage(resolver.decisions_by_name.where(F.col("method_label") != OTHERS).select(
        "product_name", "result_sku", "result_type", pack.alias("_pack"), conflict.alias("_conflict")))
    named = lines.where(F.col("product_name").isNotNull())
    groups = named.groupBy(utc_period_start(F.col("sold_at"), "month").alias("month"), "outlet_code", "product_name").agg(
        F.count("*").alias("lines"), F.count("qty").alias("_with_qty"), F.sum("qty").alias("_qty"))
    weighed = attach(groups, decided, ["product_name"], how="inner", cfg=resolver.cfg)
    regions = outlets.select("outlet_code", "region_name")
    few = bounded_count(regions, resolver.cfg.broadcast_max_rows) <= resolver.cfg.broadcast_max_rows
    known = F.when(F.col("_pack").isNotNull(), F.col("_with_qty")).otherwise(0)
    report = (weighed.join(F.broadcast(regions) if few else regions, "outlet_code", "left")
              .groupBy("month", "region_name", "result_type").agg(
                  F.sum("lines").cast("long").alias("lines"), F.sum(F.col("_qty") * F.col("_pack") / 1000).alias("kg"),
                  F.sum(F.col("lines") - known).cast("long").alias("unweighed_lines"),
                  F.sum(F.when(F.col("_conflict"), F.col("lines")).otherwise(0)).cast("long").alias("conflict_lines")))
    odd = decided.where("_conflict").select("product_name", "result_sku", pack_grams("product_name").alias("name_pack_g"),
                                            pack_grams("result_sku").alias("sku_pack_g"))
    return report, attach(named, odd, ["product_name"], how="inner", cfg=resolver.cfg)


# Jobs over a folder of input tables -------------------------------------------------------------

def catalog_coverage_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps seen in sales lines and online listings together."""
    t = Tables(spark, base_dir)
    names = t.pos_names(["line_id", "product_name"]).withColumn("listed", F.lit(0)).unionAll(
        t.listings().select("listing_id", "title", F.lit(1)))
    counts = names.where("product_name IS NOT NULL").groupBy("product_name").agg(
        F.count_if(F.col("listed") == 0).alias("lines"), F.count_if(F.col("listed") == 1).alias("listings"))
    return coverage_gaps(Resolver(MatchRun(names, t.catalog(), t.brand_aliases(), t.deny_terms())), cut_lineage(counts))


def region_weight_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weight report; lines with conflicting pack sizes are written for review."""
    t = Tables(spark, base_dir)
    report, conflicts = region_weight(Resolver.from_tables(spark, base_dir),
                                      dedupe_redelivered_uploads(t.pos_names(), t.uploads()), t.outlets())
    stored(conflicts, "conflicting-packs")
    return report
