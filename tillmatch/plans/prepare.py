"""Prepare names and catalog: charset flags, cleaned texts, formula, brand tag.

Every step is a narrow projection over the rows, so preparing the sales lines
never shuffles them; the brand patterns are a small table applied as literal
expressions (see ``operators.patterns``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.config import DEFAULT_CONFIG, MatchConfig
from tillmatch.functions import text as T
from tillmatch.functions import text_sql as S
from tillmatch.operators.fanout import attach
from tillmatch.operators.patterns import last_matching_label
from tillmatch.session import cut_lineage
from tillmatch.sources.tables import Tables, stored

NAME_COLUMNS = [
    "product_id", "product_name", "is_name_only_alphanum", "is_name_only_alphabet", "clean_name",
    "clean_name_alphanum", "clean_name_non_formula", "clean_name_formula", "possible_brand",
]

CATALOG_COLUMNS = [
    "sku_id", "product_sku", "brand", "type", "formula", "is_sku_only_alphanum", "is_sku_only_alphabet",
    "clean_sku", "clean_sku_alphanum", "clean_sku_non_formula", "clean_sku_formula",
]


def text_features(df: DataFrame, raw_col: str, prefix: str) -> DataFrame:
    """Add the flag and cleaned-text columns of one raw text column.

    ``prefix`` is ``name`` or ``sku``: it names the output columns, such as
    ``clean_name_alphanum`` or ``is_sku_only_alphabet``.
    """
    raw = F.col(raw_col)
    clean = f"clean_{prefix}"
    return (
        df.withColumn(f"is_{prefix}_only_alphanum", T.only_alnum_flag(raw))
        .withColumn(f"is_{prefix}_only_alphabet", T.only_alpha_flag(raw))
        .withColumn(clean, T.clean_text(raw))
        .withColumn(f"{clean}_alphanum", T.alnum_text(F.col(clean)))
        .withColumn(f"{clean}_non_formula", T.name_prefix(F.col(clean)))
        .withColumn(f"{clean}_formula", T.extract_formula(F.col(clean)))
    )


def catalog_brands(catalog: DataFrame) -> DataFrame:
    """Distinct normalized catalog brands, as names are tagged with them."""
    return (
        catalog.select(T.normalize_brand("brand").alias("brand"))
        .where(F.col("brand").isNotNull())
        .distinct()
    )


def usable_brand_patterns(brand_aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Alias patterns of brands that the catalog carries; other brands cannot be tagged."""
    return brand_aliases.select("brand", "pattern").join(catalog_brands(catalog), "brand", "left_semi")


def tag_brand(df: DataFrame, clean_col: str, brand_aliases: DataFrame, catalog: DataFrame,
              cfg: MatchConfig = DEFAULT_CONFIG, out_col: str = "possible_brand") -> DataFrame:
    """Add the largest catalog brand whose alias pattern occurs in the cleaned text without spaces."""
    keyed = df.withColumn("_brand_key", T.without_spaces(F.col(clean_col)))
    patterns = usable_brand_patterns(brand_aliases, catalog)
    return last_matching_label(keyed, "_brand_key", patterns, "brand", "pattern", out_col, cfg).drop("_brand_key")


def name_rows(pos_names: DataFrame, id_col: str = "line_id") -> DataFrame:
    """``product_id, product_name`` of every line with a non-null name."""
    return pos_names.where(F.col("product_name").isNotNull()).select(
        F.col(id_col).cast("long").alias("product_id"), "product_name"
    )


def per_name(rows: DataFrame, build, cfg: MatchConfig = DEFAULT_CONFIG, how: str = "inner") -> DataFrame:
    """Run ``build`` once per distinct raw name and attach its columns to every line.

    Lines are first counted per raw name (``_n``), with a map-side partial
    count, so a name held by a third of all lines costs one partial row per
    task; the per-name table is cut from its lineage before the join, so its
    size check and the join read it once.
    """
    groups = rows.groupBy("product_name").agg(F.count(F.lit(1)).alias("_n"))
    table = cut_lineage(build(groups))
    return attach(rows, table, ["product_name"], count_col="_n", salt_by=["product_id"], how=how, cfg=cfg)


def prepare_names(pos_names: DataFrame, catalog: DataFrame, brand_aliases: DataFrame,
                  cfg: MatchConfig = DEFAULT_CONFIG, id_col: str = "line_id") -> DataFrame:
    """Nine-column feature table: one row per name row with a non-null name.

    Features depend on the raw name alone, so they are computed once per
    distinct name and attached to the lines.
    """
    def build(groups: DataFrame) -> DataFrame:
        feats = text_features(groups, "product_name", "name")
        return tag_brand(feats, "clean_name", brand_aliases, catalog, cfg)

    return per_name(name_rows(pos_names, id_col), build, cfg).select(*NAME_COLUMNS)


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Eleven-column catalog feature table; every catalog row is kept."""
    base = catalog.select(
        F.col("sku_id").cast("long").alias("sku_id"),
        "product_sku",
        T.normalize_brand("brand").alias("brand"),
        T.normalize_type("sku_type").alias("type"),
        "formula",
    )
    return text_features(base, "product_sku", "sku").select(*CATALOG_COLUMNS)


def prepare_names_coarse(pos_names: DataFrame, catalog: DataFrame, brand_aliases: DataFrame,
                         cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alternative cleaning with the coarse rule list: cleaned text, formula and brand."""
    def build(groups: DataFrame) -> DataFrame:
        feats = groups.withColumn("clean_name", T.clean_text_coarse("product_name")).withColumn(
            "clean_name_formula", T.extract_formula("clean_name")
        )
        return tag_brand(feats, "clean_name", brand_aliases, catalog, cfg)

    return per_name(name_rows(pos_names), build, cfg).select(
        "product_id", "product_name", "clean_name", "clean_name_formula", "possible_brand")


def rewrite_names(pos_names: DataFrame, rules: Sequence[tuple[str, str]] = T.DEFAULT_REWRITE_RULES) -> DataFrame:
    """Apply caller-supplied ordered regex rewrite rules to each raw name as stored."""
    return pos_names.where(F.col("product_name").isNotNull()).select(
        F.col("line_id").cast("long").alias("product_id"),
        T.apply_rules(F.col("product_name"), rules).alias("rewritten"),
    )


# Jobs over a folder of input tables -------------------------------------------------------------

def prepare_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return stored(prepare_names(t.pos_names(["line_id", "product_name"]), t.catalog(), t.brand_aliases()), "names")


def prepare_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(prepare_catalog(Tables(spark, base_dir).catalog()), "catalog")


def prepare_names_coarse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return prepare_names_coarse(t.pos_names(["line_id", "product_name"]), t.catalog(), t.brand_aliases())


def rewrite_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rewrite_names(Tables(spark, base_dir).pos_names(["line_id", "product_name"]))


# Reference SQL (DuckDB, over the input tables) -------------------------------------------------

PREPARED_NAMES_SQL = S.prepared_names_sql()

PREPARED_CATALOG_SQL = S.prepared_catalog_sql()

COARSE_NAMES_SQL = f"""
SELECT f.*, (
    SELECT max(p.brand) FROM brand_aliases p
    WHERE p.pattern IS NOT NULL
      AND p.brand IN (SELECT {S.brand_sql('brand')} FROM catalog_skus WHERE brand IS NOT NULL)
      AND regexp_matches(replace(f.clean_name, ' ', ''), p.pattern)
) AS possible_brand
FROM (
    SELECT CAST(line_id AS BIGINT) AS product_id, product_name, {S.clean_coarse_sql('product_name')} AS clean_name,
           {S.formula_sql(S.clean_coarse_sql('product_name'))} AS clean_name_formula
    FROM pos_names WHERE product_name IS NOT NULL
) f
"""

REWRITTEN_NAMES_SQL = f"""
SELECT CAST(line_id AS BIGINT) AS product_id,
       regexp_replace(regexp_replace(product_name, '([.,\\-()])', ' \\1 ', 'g'), '(\\p{{Nd}}{{2}})', '\\1 ', 'g')
           AS rewritten
FROM pos_names WHERE product_name IS NOT NULL
"""
