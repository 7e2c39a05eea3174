"""Approximate and blocked variants of counting and matching jobs.

``approx_distinct_names`` uses HyperLogLog++ sketches, merged across tasks.
``approx_top_names`` finds heavy hitters from per-name counts that are combined
map-side, so a name held by a third of all lines is never shipped line by line.
``approx_nearest_by_edit`` only scores the catalog texts that share one of a
name's rarest character trigrams, and the whole catalog for names without any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillmatch.config import DEFAULT_CONFIG, MatchConfig
from tillmatch.functions import text as T
from tillmatch.functions.tokens import common_token_count
from tillmatch.operators.candidates import best_packed, pack, pair_with_catalog
from tillmatch.plans.audit import cleaned_name_groups
from tillmatch.plans.matching import ALNUM, EDIT_COLUMNS, MatchRun
from tillmatch.session import cut_lineage
from tillmatch.sources.tables import Tables


def approx_distinct_names(pos_names: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cleaned names per outlet (null outlet is a value)."""
    pairs = pos_names.groupBy("outlet_code", "product_name").agg(F.count(F.lit(1)).alias("_n"))
    cleaned = pairs.withColumn("clean_name", T.clean_text("product_name"))
    return cleaned.groupBy("outlet_code").agg(
        F.approx_count_distinct("clean_name", rsd).cast("long").alias("distinct_names")
    )


def approx_top_names(pos_names: DataFrame, share: float = 0.01) -> DataFrame:
    """Every cleaned name holding at least ``share`` of the prepared lines, with its count."""
    counts = cut_lineage(
        cleaned_name_groups(pos_names).groupBy("clean_name").agg(F.sum("_n").cast("long").alias("n"))
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total))


def trigrams(text: F.Column) -> F.Column:
    """Distinct character trigrams of a text (the whole text when shorter than three)."""
    n = F.length(text)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.substring(text, i, 3))
    return F.array_distinct(grams)


def single_spaced(text: F.Column) -> F.Column:
    """Runs of spaces as one space, so blocking ignores spacing noise."""
    return F.regexp_replace(text, " +", " ")


def rare_gram_pairs(keys: DataFrame, texts: DataFrame, run: MatchRun, grams: int) -> DataFrame:
    """Names with the catalog texts that hold one of the ``grams`` trigrams of the name that fewest texts hold.

    The index has one row per trigram and catalog text and doesn't grow with the names.
    """
    index = texts.select("_rank", F.explode(trigrams(single_spaced(F.col("clean_sku_alphanum")))).alias("_g"))
    index = cut_lineage(index.withColumn("_texts", F.count("*").over(Window.partitionBy("_g"))))
    own = keys.select(ALNUM, F.explode(trigrams(single_spaced(F.col(ALNUM)))).alias("_g"))
    held = own.join(run._dim(index.select("_g", "_texts").distinct()), "_g")
    rarest = held.withColumn("_n", F.row_number().over(Window.partitionBy(ALNUM).orderBy("_texts", "_g"))).where(F.col("_n") <= grams)
    return rarest.select(ALNUM, "_g").join(run._dim(index.select("_g", "_rank")), "_g").select(ALNUM, "_rank").distinct()


def approx_nearest_by_edit(run: MatchRun, cfg: MatchConfig = DEFAULT_CONFIG, grams: int = 5) -> DataFrame:
    """Nearest SKU by edit distance among SKUs that share a rare trigram with the name.

    Same columns as the exact search.  More ``grams`` compare more pairs and miss fewer winners.  A name sharing no
    trigram with any SKU is compared with the whole catalog, so every name gets a winner.
    """
    keys = run._keys([ALNUM]).select(ALNUM)
    cat = run.ranked_catalog.where(F.col("clean_sku_alphanum").isNotNull())
    cat = cut_lineage(cat.groupBy("clean_sku_alphanum").agg(F.min("_rank").alias("_rank")))
    found = cut_lineage(rare_gram_pairs(keys, cat, run, grams))
    blocked = found.join(run._dim(cat), "_rank")
    rest = keys.join(found.select(ALNUM).distinct(), ALNUM, "left_anti")
    pairs = blocked.unionByName(pair_with_catalog(rest, cat, [ALNUM], cfg).select(ALNUM, "_rank", "clean_sku_alphanum"))
    best = best_packed(pairs, [ALNUM], pack(F.levenshtein(F.col(ALNUM), F.col("clean_sku_alphanum")), F.col("_rank")))
    payload = run.ranked_catalog.select("_rank", "sku_id", "product_sku", "clean_sku", "clean_sku_alphanum")
    per_key = best.join(run._dim(payload), "_rank").select(
        ALNUM,
        F.col("product_sku").alias("result_sku_lev"),
        F.col("sku_id").alias("result_sku_id_lev"),
        F.col("clean_sku_alphanum").alias("result_clean_sku_lev"),
        F.col("_tier").alias("lev_dist_lev"),
        common_token_count(F.col(ALNUM), F.col("clean_sku_alphanum")).alias("cnt_common_tokens_lev"),
    )
    by_name = run.names.where(F.col(ALNUM).isNotNull()).join(per_key, ALNUM)
    return run.fan_out(by_name).select(*EDIT_COLUMNS)


# Jobs over a folder of input tables -------------------------------------------------------------

def approx_distinct_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_names(Tables(spark, base_dir).pos_names(["outlet_code", "product_name"]))


def approx_top_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_names(Tables(spark, base_dir).pos_names(["product_name"]))


def approx_nearest_by_edit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_nearest_by_edit(MatchRun.from_tables(spark, base_dir))
