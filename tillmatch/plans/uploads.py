"""Delivery bookkeeping: row ids, re-delivered workbooks, upload checks, sales reports.

Sales lines arrive in workbook uploads.  The upload table has one row per
delivery and is far smaller than the lines, so per-upload facts (latest
delivery of a file, receipt times) are computed on it and broadcast back after a
size check; the lines themselves are only scanned and filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillmatch.functions.periods import utc_period_start
from tillmatch.config import DEFAULT_CONFIG, MatchConfig
from tillmatch.functions import text as T
from tillmatch.functions import text_sql as S
from tillmatch.operators.candidates import bounded_count
from tillmatch.operators.fanout import attach
from tillmatch.operators.ordering import running_total
from tillmatch.plans.resolve import OTHERS, Resolver
from tillmatch.session import cut_lineage
from tillmatch.sources.tables import Tables, stored

POS_COLUMNS = ["line_id", "upload_id", "sheet_row", "product_name", "outlet_code", "qty", "sold_at", "loaded_at"]


def _small(df: DataFrame, cfg: MatchConfig) -> DataFrame:
    """Broadcast ``df`` when its row count is within the limit."""
    return F.broadcast(df) if bounded_count(df, cfg.broadcast_max_rows) <= cfg.broadcast_max_rows else df


def assign_row_ids(pos_names: DataFrame, uploads: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Zero-based position of every line in delivery order, before any line is dropped.

    Order: upload receipt time (unknown uploads last), upload id, sheet row,
    line id.  The lines are range-sorted over all tasks and numbered by
    partition offsets, so neither one task nor one large upload holds the
    numbering of all its lines.
    """
    lines = pos_names.select("line_id", "upload_id", "sheet_row")
    received = uploads.groupBy("upload_id").agg(F.min("received_at").alias("_received"))
    ordered = lines.join(_small(received, cfg), "upload_id", "left")
    numbered = running_total(ordered, F.col("_received"), F.col("upload_id"), F.col("sheet_row"),
                             F.col("line_id"), out_col="product_id")
    return numbered.select(F.col("line_id").cast("long"), "product_id")


def latest_deliveries(uploads: DataFrame) -> DataFrame:
    """Upload id of the latest delivery of each file name (latest receipt, then larger id)."""
    return uploads.groupBy("file_name").agg(
        F.max_by("upload_id", F.struct("received_at", "upload_id")).alias("upload_id")
    ).select("upload_id")


def dedupe_redelivered_uploads(pos_names: DataFrame, uploads: DataFrame,
                               cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines of the latest delivery of each file; earlier deliveries and unknown uploads drop out."""
    keep = latest_deliveries(uploads)
    return pos_names.join(_small(keep, cfg), "upload_id", "left_semi").select(*POS_COLUMNS)


def unknown_upload_lines(pos_names: DataFrame, uploads: DataFrame, cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines that no known delivery brought."""
    known = uploads.select("upload_id").distinct()
    return pos_names.join(_small(known, cfg), "upload_id", "left_anti").select(*POS_COLUMNS)


def upload_row_check(pos_names: DataFrame, uploads: DataFrame) -> DataFrame:
    """Declared against loaded rows per upload, with a status."""
    loaded = pos_names.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_if(F.col("product_name").isNull()).alias("null_names"),
    )
    declared = uploads.groupBy("upload_id").agg(
        F.max("declared_rows").alias("declared_rows"), F.lit(True).alias("_known")
    )
    both = declared.join(loaded, "upload_id", "full")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_upload"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == F.coalesce(F.col("loaded_rows"), F.lit(0)), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        F.col("upload_id").cast("long"),
        F.col("declared_rows").cast("long"),
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        F.coalesce("null_names", F.lit(0)).cast("long").alias("null_names"),
        status.alias("status"),
    )


def quarantine_bad_names(pos_names: DataFrame, uploads: DataFrame, max_length: int = 200,
                         cfg: MatchConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines that cannot be matched, with the first failing check."""
    known = uploads.select("upload_id").distinct().withColumn("_known", F.lit(True))
    rows = pos_names.select("line_id", "upload_id", "product_name").join(_small(known, cfg), "upload_id", "left")
    # names are cleaned once each; a null name has no row here and is told apart before
    usable = cut_lineage(pos_names.groupBy("product_name").agg(F.count("*").alias("_n")).where("product_name IS NOT NULL").select(
        "product_name", "_n", T.alnum_text(T.clean_text("product_name")).isNotNull().alias("_usable")))
    rows = attach(rows, usable, ["product_name"], count_col="_n", salt_by=["line_id"], cfg=cfg)
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_upload"))
        .when(F.col("product_name").isNull(), F.lit("null_name"))
        .when(~F.col("_usable"), F.lit("empty_clean"))
        .when(F.length("product_name") > max_length, F.lit("too_long"))
    )
    return rows.select(F.col("line_id").cast("long"), reason.alias("reason")).where(F.col("reason").isNotNull())


def _decided_groups(resolver: Resolver, rows: DataFrame, *keys: str, **aggs) -> DataFrame:
    """Lines grouped by ``keys`` and raw name, joined with each name's decision."""
    named = rows.where(F.col("product_name").isNotNull())
    grouped = named.groupBy(*keys, "product_name").agg(*[v.alias(k) for k, v in aggs.items()])
    decided = resolver.decisions_by_name.select("product_name", "result_sku", "result_brand", "method_label")
    return attach(grouped, decided, ["product_name"], how="inner", cfg=resolver.cfg)


def sku_monthly_qty(resolver: Resolver, deduped: DataFrame) -> DataFrame:
    """Sold quantity and lines per resolved SKU and month of sale (UTC), re-deliveries dropped."""
    lines = deduped.where(F.col("sold_at").isNotNull()).withColumn(
        "month", utc_period_start(F.col("sold_at"), "month")
    )
    g = _decided_groups(resolver, lines, "month", qty=F.sum("qty"), lines=F.count(F.lit(1)))
    return g.groupBy("month", "result_sku").agg(
        F.sum("qty").alias("qty"), F.sum("lines").cast("long").alias("lines")
    )


def brand_region_share(resolver: Resolver, deduped: DataFrame, outlets: DataFrame) -> DataFrame:
    """Resolved lines per (region, brand) and their share of the region's lines."""
    # few regions share a name where very many outlets do, so lines get their region before they are grouped
    regions = outlets.select("outlet_code", "region_name")
    with_region = deduped.join(_small(regions, resolver.cfg), "outlet_code", "left")
    g = _decided_groups(resolver, with_region, "region_name", lines=F.count(F.lit(1)))
    per = g.groupBy("region_name", "result_brand").agg(F.sum("lines").cast("long").alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("region_name"))
    return per.select("region_name", "result_brand", "lines", (F.col("lines") / total).alias("share"))


# Jobs over a folder of input tables -------------------------------------------------------------

def assign_row_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return assign_row_ids(t.pos_names(["line_id", "upload_id", "sheet_row"]), t.uploads())


def dedupe_redelivered_uploads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the latest deliveries; lines of unknown uploads go to a quarantine table."""
    t = Tables(spark, base_dir)
    stored(unknown_upload_lines(t.pos_names(), t.uploads()), "unknown-upload-lines")
    return dedupe_redelivered_uploads(t.pos_names(), t.uploads())


def upload_row_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return upload_row_check(t.pos_names(["upload_id", "product_name"]), t.uploads())


def quarantine_bad_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return stored(quarantine_bad_names(t.pos_names(["line_id", "upload_id", "product_name"]), t.uploads()), "quarantine")


def sku_monthly_qty_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sku_monthly_qty(Resolver.from_tables(spark, base_dir), dedupe_redelivered_uploads(t.pos_names(), t.uploads()))


def brand_region_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    deduped = dedupe_redelivered_uploads(t.pos_names(), t.uploads())
    return brand_region_share(Resolver.from_tables(spark, base_dir), deduped, t.outlets())


# Reference SQL (DuckDB, over the input tables) -------------------------------------------------

ROW_IDS_SQL = """
SELECT CAST(p.line_id AS BIGINT) AS line_id,
       CAST(row_number() OVER (ORDER BY u.received_at ASC NULLS LAST, p.upload_id, p.sheet_row, p.line_id) - 1
            AS BIGINT) AS product_id
FROM pos_names p LEFT JOIN (SELECT upload_id, min(received_at) AS received_at FROM upload_files GROUP BY upload_id) u
USING (upload_id)
"""

LATEST_DELIVERY_LINES_SQL = """
SELECT line_id, upload_id, sheet_row, product_name, outlet_code, qty, sold_at, loaded_at FROM pos_names
WHERE upload_id IN (
    SELECT upload_id FROM upload_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, upload_id DESC) = 1
)
"""

UPLOAD_ROW_CHECK_SQL = """
SELECT CAST(coalesce(d.upload_id, l.upload_id) AS BIGINT) AS upload_id, CAST(d.declared_rows AS BIGINT) AS declared_rows,
       CAST(coalesce(l.loaded_rows, 0) AS BIGINT) AS loaded_rows, CAST(coalesce(l.null_names, 0) AS BIGINT) AS null_names,
       CASE WHEN d.upload_id IS NULL THEN 'unknown_upload'
            WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN d.declared_rows = coalesce(l.loaded_rows, 0) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM (SELECT upload_id, max(declared_rows) AS declared_rows FROM upload_files GROUP BY upload_id) d
FULL OUTER JOIN (SELECT upload_id, count(*) AS loaded_rows, count(*) FILTER (WHERE product_name IS NULL) AS null_names
                 FROM pos_names GROUP BY upload_id) l
ON d.upload_id = l.upload_id
"""

QUARANTINE_SQL = f"""
SELECT CAST(line_id AS BIGINT) AS line_id, reason FROM (
    SELECT line_id,
           CASE WHEN upload_id NOT IN (SELECT upload_id FROM upload_files) THEN 'unknown_upload'
                WHEN product_name IS NULL THEN 'null_name'
                WHEN {S.alnum_sql(S.clean_sql('product_name'))} IS NULL THEN 'empty_clean'
                WHEN length(product_name) > 200 THEN 'too_long' END AS reason
    FROM pos_names
) WHERE reason IS NOT NULL
"""
