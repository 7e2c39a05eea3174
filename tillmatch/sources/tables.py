"""Read the input tables of a matching run.

Each table is one Parquet dataset named after the table inside a base folder.
Only the columns a job asks for are selected, so the scan reads nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmatch.session import new_work_path

POS_NAMES = "pos_names"
CATALOG = "catalog_skus"
BRAND_ALIASES = "brand_aliases"
DENY_TERMS = "deny_terms"
OUTLETS = "outlets"
UPLOADS = "upload_files"
REVIEWS = "reviewed_matches"
CATALOG_CHANGES = "catalog_changes"
RULE_CHANGES = "rule_changes"
LISTINGS = "shop_listings"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table to a new folder of the shared work folder; returns what was written."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Tables:
    """The inputs of one run, read lazily from ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, columns)

    def pos_names(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.read(POS_NAMES, columns)

    def catalog(self) -> DataFrame:
        return self.read(CATALOG, ["sku_id", "product_sku", "brand", "sku_type", "formula"])

    def brand_aliases(self) -> DataFrame:
        return self.read(BRAND_ALIASES, ["brand", "pattern", "tokens"])

    def deny_terms(self) -> DataFrame:
        return self.read(DENY_TERMS, ["term_id", "term"])

    def outlets(self) -> DataFrame:
        return self.read(OUTLETS)

    def uploads(self) -> DataFrame:
        return self.read(UPLOADS)

    def reviews(self) -> DataFrame:
        return self.read(REVIEWS)

    def catalog_changes(self) -> DataFrame:
        return self.read(CATALOG_CHANGES)

    def rule_changes(self) -> DataFrame:
        return self.read(RULE_CHANGES)

    def listings(self) -> DataFrame:
        return self.read(LISTINGS)
