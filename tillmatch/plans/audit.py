"""Audits of prepared names, the catalog and match evidence.

Most audits only need the cleaned text of a name, which depends on the raw
name alone.  They therefore first count lines per distinct raw name (a hash
aggregate with a map-side partial step, so a name held by a third of all lines
costs one partial count per task) and clean each distinct name once; counts
are then summed per cleaned value.  Row-level outputs attach per-name flags back
to the lines with the skew-aware join of ``operators.fanout``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillmatch.config import DEFAULT_CONFIG, MatchConfig
from tillmatch.functions import text as T
from tillmatch.functions import text_sql as S
from tillmatch.functions.fuzzy import partial_ratio
from tillmatch.functions.tokens import significant_tokens, word_tokens
from tillmatch.operators.candidates import bounded_count, spread_keys
from tillmatch.operators.fanout import attach, join_null_safe
from tillmatch.plans.matching import ALNUM, FUZZY_KEY, MatchRun, acceptance_flag
from tillmatch.plans.prepare import name_rows, prepare_catalog, tag_brand
from tillmatch.session import cut_lineage
from tillmatch.sources.tables import Tables


def name_groups(pos_names: DataFrame, *extra: str) -> DataFrame:
    """Lines per distinct non-null raw name (and ``extra`` columns) as ``_n``."""
    return (
        pos_names.where(F.col("product_name").isNotNull())
        .groupBy("product_name", *extra)
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def cleaned_name_groups(pos_names: DataFrame, *extra: str) -> DataFrame:
    """``name_groups`` plus the fine-cleaned text of each name."""
    return name_groups(pos_names, *extra).withColumn("clean_name", T.clean_text("product_name"))


# name frequency ---------------------------------------------------------------------------------

def name_counts(pos_names: DataFrame) -> DataFrame:
    """Lines per distinct cleaned name (exact, binary comparison)."""
    return (
        cleaned_name_groups(pos_names)
        .groupBy("clean_name")
        .agg(F.sum("_n").cast("long").alias("n"))
    )


def rare_short_names(pos_names: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned names seen exactly once with at most ``max_flagged_length`` characters, sorted."""
    counts = name_counts(pos_names)
    return (
        counts.where((F.col("n") == 1) & (F.length("clean_name") <= cfg.max_flagged_length))
        .select("clean_name")
        .orderBy("clean_name")
    )


def token_counts(pos_names: DataFrame, k: int = 20, min_length: int = 3) -> DataFrame:
    """The ``k`` most frequent all-letter tokens of at least ``min_length`` characters.

    Tokens come from splitting the cleaned name on single spaces; each
    occurrence in each line counts.  Ties at the cut go to the smaller token.
    """
    tokens = cleaned_name_groups(pos_names).select(
        "_n", F.explode(F.split("clean_name", " ")).alias("token")
    )
    counted = (
        tokens.where(F.col("token").rlike(rf"^\p{{L}}{{{min_length},}}$"))
        .groupBy("token")
        .agg(F.sum("_n").cast("long").alias("n"))
    )
    return counted.orderBy(F.desc("n"), F.asc("token")).limit(k)


def brand_tag_coverage(pos_names: DataFrame, catalog: DataFrame, brand_aliases: DataFrame,
                       cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines tagged with each brand (null: untagged) and their share of all prepared lines."""
    tagged = tag_brand(cleaned_name_groups(pos_names), "clean_name", brand_aliases, catalog, cfg)
    per_brand = tagged.groupBy("possible_brand").agg(F.sum("_n").cast("long").alias("n"))
    # one row per brand: the total over this small table needs no partitioning
    total = F.sum("n").over(Window.partitionBy())
    return per_brand.select("possible_brand", "n", (F.col("n") / total).alias("share"))


def special_char_rows(names: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows (product_id, product_name) with a character other than ASCII letters, digits and spaces; one scan."""
    cond = ~T.only_alnum_flag("product_name")
    if lo is not None:
        cond = cond & (F.col("product_id") >= lo)
    if hi is not None:
        cond = cond & (F.col("product_id") <= hi)
    return names.where(cond).select("product_id", "product_name")


# catalog ----------------------------------------------------------------------------------------

def distinct_brands(catalog: DataFrame, brand_aliases: DataFrame) -> DataFrame:
    """Distinct normalized catalog brands, their SKU count and whether a pattern tags them."""
    brands = (
        prepare_catalog(catalog).where(F.col("brand").isNotNull())
        .groupBy("brand").agg(F.count(F.lit(1)).alias("n_skus"))
    )
    with_pattern = (
        brand_aliases.where(F.col("pattern").isNotNull() & F.col("brand").isNotNull())
        .select("brand").distinct().withColumn("has_pattern", F.lit(True))
    )
    return brands.join(with_pattern, "brand", "left").select(
        "brand", F.coalesce("has_pattern", F.lit(False)).alias("has_pattern"), "n_skus"
    )


def catalog_duplicate_texts(catalog: DataFrame) -> DataFrame:
    """SKU texts held by two or more catalog rows, with row and brand counts and the first id."""
    prepared = prepare_catalog(catalog).where(F.col("product_sku").isNotNull())
    return (
        prepared.groupBy("product_sku")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("brand").alias("n_brands"),
            F.min("sku_id").alias("first_sku_id"),
        )
        .where(F.col("n_rows") >= 2)
    )


def brand_token_table(brand_aliases: DataFrame) -> DataFrame:
    """One row per brand and alias token, the brand's own name included."""
    tokens = F.coalesce(F.filter("tokens", lambda t: t.isNotNull()), F.array().cast("array<string>"))
    return (
        brand_aliases.where(F.col("brand").isNotNull())
        .select("brand", F.explode(F.array_union(tokens, F.array(F.col("brand")))).alias("common_token"))
        .distinct()
    )


# token overlap ----------------------------------------------------------------------------------

def token_overlap_pairs(clean_names: DataFrame, clean_skus: DataFrame,
                        cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct ``(clean_name, clean_sku)`` pairs sharing a significant name token.

    The SKU side is a catalog-sized table; it is broadcast when its row count
    is within ``broadcast_max_rows`` and joined by a shuffle on the token
    otherwise.  With the broadcast, names are first spread by the number of
    pairs they can make, as few short names make many pairs; they stay
    hash-partitioned on ``clean_name``, so the final ``distinct`` adds no
    shuffle.
    """
    names = clean_names.select("clean_name").where(F.col("clean_name").isNotNull()).distinct()
    skus = clean_skus.select("clean_sku").where(F.col("clean_sku").isNotNull()).distinct()
    sku_tok = skus.select("clean_sku", F.explode(F.array_distinct(word_tokens("clean_sku"))).alias("_tok"))
    n_skus = bounded_count(skus, cfg.broadcast_max_rows)
    if n_skus <= cfg.broadcast_max_rows:
        sku_tok = F.broadcast(sku_tok)
        names = spread_keys(names, ["clean_name"], n_skus, cfg, n_keys=clean_names.count())
    name_tok = names.select(
        "clean_name", F.explode(F.array_distinct(significant_tokens("clean_name", cfg))).alias("_tok")
    )
    return name_tok.join(sku_tok, "_tok").select("clean_name", "clean_sku").distinct()


def token_overlap_join(pos_names: DataFrame, catalog: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """``token_overlap_pairs`` of all names and SKUs.

    The names are cut from their lineage: Spark would otherwise leave out the
    grouping by raw name, as only texts are needed, and clean every line.
    """
    names = cut_lineage(cleaned_name_groups(pos_names).select("clean_name"))
    return token_overlap_pairs(names, prepare_catalog(catalog), cfg)


def unmatched_names(pos_names: DataFrame, catalog: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Prepared lines whose cleaned name shares no significant token with any cleaned SKU.

    Both per-name tables are used twice and are cut from their lineage, so
    each distinct name is cleaned and compared once.
    """
    groups = cut_lineage(cleaned_name_groups(pos_names))
    matched = token_overlap_pairs(groups, prepare_catalog(catalog), cfg).select("clean_name").distinct()
    lonely = cut_lineage(groups.join(matched, "clean_name", "left_anti").select("product_name", "_n", "clean_name"))
    rows = pos_names.where(F.col("product_name").isNotNull()).select(
        F.col("line_id").cast("long").alias("product_id"), "product_name"
    )
    return attach(rows, lonely, ["product_name"], count_col="_n", salt_by=["product_id"], how="inner",
                  cfg=cfg).select("product_id", "product_name", "clean_name")


def review_sample(pairs: DataFrame, seed: int = 7, n: int = 20) -> DataFrame:
    """``n`` pairs chosen by a seeded hash of their content.

    The hash depends only on the seed and the pair, so the sample does not
    change with partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), F.col("clean_name"), F.col("clean_sku"))
    return pairs.orderBy(h, "clean_name", "clean_sku").limit(n).select("clean_name", "clean_sku")


# evidence slices --------------------------------------------------------------------------------

BANDS = ("token_hit", "low", "mid", "edge")


def band_expr(cfg: MatchConfig = DEFAULT_CONFIG) -> F.Column:
    """Array of the review bands an evidence row falls in; bounds are inclusive."""
    r = F.col("fuzzy_ratio")
    return F.filter(F.array(
        F.when(F.col("is_name_token_present_in_sku_fuzzy") & (r >= 20), F.lit("token_hit")),
        F.when(r.between(0, 40), F.lit("low")),
        F.when(r.between(70, 80), F.lit("mid")),
        F.when(r.between(61, 62) & ~acceptance_flag(cfg), F.lit("edge")),
    ), lambda b: b.isNotNull())


def score_bands(evidence: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    return evidence.select("product_id", F.explode(band_expr(cfg)).alias("band"), "fuzzy_ratio")


def band_extremes(bands: DataFrame, band: str = "mid", k: int = 10) -> DataFrame:
    """The ``k`` lowest and ``k`` highest rows of one band by fuzzy ratio, then id."""
    rows = bands.where(F.col("band") == band).select("product_id", "fuzzy_ratio")
    low = rows.orderBy(F.asc("fuzzy_ratio"), F.asc("product_id")).limit(k).withColumn("side", F.lit("low"))
    high = rows.orderBy(F.desc("fuzzy_ratio"), F.desc("product_id")).limit(k).withColumn("side", F.lit("high"))
    return low.unionByName(high).select("product_id", "side", "fuzzy_ratio")


def lowest_k(evidence: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG, k: int = 20) -> DataFrame:
    """The ``k`` weakest fuzzy matches among rows in the token-hit band."""
    in_band = F.array_contains(band_expr(cfg), "token_hit")
    return (
        evidence.where(in_band)
        .orderBy(F.asc("fuzzy_ratio"), F.asc("product_id"))
        .limit(k)
        .select("product_id", ALNUM, "result_sku_fuzzy", "fuzzy_ratio")
    )


def highest_k(evidence: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG, k: int = 30) -> DataFrame:
    """The ``k`` strongest accepted matches by fuzzy ratio."""
    return (
        evidence.where(acceptance_flag(cfg))
        .orderBy(F.desc_nulls_last("fuzzy_ratio"), F.asc("product_id"))
        .limit(k)
        .select("product_id", ALNUM, "result_sku_fuzzy", "fuzzy_ratio")
    )


def pair_partial_ratio(run: MatchRun) -> DataFrame:
    """Partial ratio between each name and the match text of its fuzzy winner.

    Scored once per distinct (cleaned name, brand tag) key, then fanned out.
    """
    texts = run.catalog.select(F.col("sku_id").alias("result_sku_id_fuzzy"), "match_text")
    per_key = run.fuzzy_best.select(*FUZZY_KEY, "result_sku_id_fuzzy").join(run._dim(texts), "result_sku_id_fuzzy")
    scored = per_key.select(*FUZZY_KEY, partial_ratio(F.col(ALNUM), F.col("match_text")).alias("partial_ratio"))
    by_name = join_null_safe(run.names.where(F.col(ALNUM).isNotNull()).select("product_name", "_n", *FUZZY_KEY),
                             scored, FUZZY_KEY)
    return run.fan_out(by_name).select("product_id", "partial_ratio")


# Jobs over a folder of input tables -------------------------------------------------------------

def name_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_counts(Tables(spark, base_dir).pos_names(["product_name"]))


def rare_short_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rare_short_names(Tables(spark, base_dir).pos_names(["product_name"]))


def token_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_counts(Tables(spark, base_dir).pos_names(["product_name"]))


def brand_tag_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return brand_tag_coverage(t.pos_names(["product_name"]), t.catalog(), t.brand_aliases())


def special_char_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return special_char_rows(name_rows(Tables(spark, base_dir).pos_names(["line_id", "product_name"])))


def distinct_brands_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return distinct_brands(t.catalog(), t.brand_aliases())


def catalog_duplicate_texts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_duplicate_texts(Tables(spark, base_dir).catalog())


def brand_token_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return brand_token_table(Tables(spark, base_dir).brand_aliases())


def token_overlap_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return token_overlap_join(t.pos_names(["product_name"]), t.catalog())


def unmatched_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unmatched_names(t.pos_names(["line_id", "product_name"]), t.catalog())


def review_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return review_sample(token_overlap_join_job(spark, base_dir))


def acceptance_rule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = MatchRun.from_tables(spark, base_dir).match_evidence()
    return ev.select("product_id", acceptance_flag().alias("accepted"))


def score_bands_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_bands(MatchRun.from_tables(spark, base_dir).match_evidence())


def band_extremes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return band_extremes(score_bands_job(spark, base_dir))


def lowest_k_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lowest_k(MatchRun.from_tables(spark, base_dir).match_evidence())


def highest_k_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return highest_k(MatchRun.from_tables(spark, base_dir).match_evidence())


def pair_partial_ratio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_partial_ratio(MatchRun.from_tables(spark, base_dir))


# Reference SQL (DuckDB, over the input tables) -------------------------------------------------

_NAMES = S.prepared_names_sql()
_CATALOG = S.prepared_catalog_sql()

NAME_COUNTS_SQL = f"""
SELECT clean_name, count(*) AS n FROM ({_NAMES}) WHERE clean_name IS NOT NULL GROUP BY clean_name
"""

RARE_SHORT_NAMES_SQL = f"""
SELECT clean_name FROM ({NAME_COUNTS_SQL}) WHERE n = 1 AND length(clean_name) <= 2 ORDER BY clean_name
"""

TOKEN_COUNTS_SQL = f"""
SELECT token, count(*) AS n
FROM (SELECT unnest(string_split(clean_name, ' ')) AS token FROM ({_NAMES}) WHERE clean_name IS NOT NULL)
WHERE regexp_full_match(token, '\\p{{L}}{{3,}}')
GROUP BY token ORDER BY n DESC, token ASC LIMIT 20
"""

BRAND_TAG_COVERAGE_SQL = f"""
SELECT possible_brand, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({_NAMES}) GROUP BY possible_brand
"""

SPECIAL_CHAR_ROWS_SQL = f"""
SELECT product_id, product_name FROM ({_NAMES}) WHERE NOT is_name_only_alphanum
"""

DISTINCT_BRANDS_SQL = f"""
SELECT c.brand, coalesce(p.has_pattern, false) AS has_pattern, c.n_skus
FROM (SELECT brand, count(*) AS n_skus FROM ({_CATALOG}) WHERE brand IS NOT NULL GROUP BY brand) c
LEFT JOIN (SELECT DISTINCT brand, true AS has_pattern FROM brand_aliases WHERE pattern IS NOT NULL) p USING (brand)
"""

CATALOG_DUPLICATE_TEXTS_SQL = f"""
SELECT product_sku, count(*) AS n_rows, count(DISTINCT brand) AS n_brands, min(sku_id) AS first_sku_id
FROM ({_CATALOG}) WHERE product_sku IS NOT NULL GROUP BY product_sku HAVING count(*) >= 2
"""

BRAND_TOKEN_TABLE_SQL = """
SELECT DISTINCT brand, common_token FROM (
    SELECT brand, unnest(list_filter(coalesce(tokens, []), lambda t: t IS NOT NULL)) AS common_token
    FROM brand_aliases WHERE brand IS NOT NULL
    UNION ALL
    SELECT brand, brand FROM brand_aliases WHERE brand IS NOT NULL
)
"""

TOKEN_OVERLAP_JOIN_SQL = f"""
SELECT DISTINCT n.clean_name, c.clean_sku
FROM (SELECT DISTINCT clean_name FROM ({_NAMES}) WHERE clean_name IS NOT NULL) n,
     (SELECT DISTINCT clean_sku FROM ({_CATALOG}) WHERE clean_sku IS NOT NULL) c
WHERE list_has_any({S.significant_tokens_sql('n.clean_name')}, {S.word_tokens_sql('c.clean_sku')})
"""

UNMATCHED_NAMES_SQL = f"""
SELECT product_id, product_name, clean_name FROM ({_NAMES})
WHERE clean_name IS NULL OR clean_name NOT IN (SELECT clean_name FROM ({TOKEN_OVERLAP_JOIN_SQL}))
"""
