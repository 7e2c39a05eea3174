"""What the document operators share: reading texts as bytes, and leaving rows out of a table.

A document is a row with ``doc_id`` and ``text``.  Ids should be unique, but rows may repeat an id or lack one, so
decisions about rows travel under the pair of the id and a 64-bit hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.session import cut_lineage, new_work_path, ship_by_value
from tillmatch.sources.tables import read_table

ship_by_value(__name__)

# Lower-cases A-Z and turns every ASCII byte other than letters and digits into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
# Rows of small fixed width that may be broadcast; longer tables are shuffled.
BROADCAST_ROWS = 1_000_000


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def text_key() -> Column:
    """Hash of a row's text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def share(spark: SparkSession, value: object) -> Broadcast[bytes]:
    """Broadcast an object of this package's classes; tasks read it with ``pickle.loads(shared.value)``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


def portions(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each, or one longer row."""
    for batch in batches:
        start, size = 0, 0
        for i, value in enumerate(batch.column(column)):
            size += value.as_buffer().size if value.is_valid else 0
            if size >= limit:
                yield batch.slice(start, i + 1 - start)
                start, size = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def is_held_out(parts: int, rest: int) -> Column:
    """Whether a document is set aside for testing, by the checksum of its id; never true without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest, F.lit(False))


def written(table: DataFrame) -> DataFrame:
    """``table`` as Parquet in the shared folder: unlike a checkpoint compressed, and later reads take single columns."""
    path = new_work_path(table.sparkSession, "table")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def small(table: DataFrame) -> DataFrame:
    """Write a table of narrow rows to the shared folder, and mark it for broadcast if it is short."""
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``dropped`` (doc_id, text_key) does not name; all columns stay as they are."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").alias("row_id"), text_key().alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    return rows.join(small(dropped.select("doc_id", "text_key")), same, "left_anti").select("row.*")


def keep_one(docs: DataFrame, members: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of ``members`` (doc_id, text_key, group, kept).

    ``kept`` marks the row that stays.  Where rows of one id carry the mark together, the smallest ``text_key``
    stays, and of rows that agree in that too, any one.
    """
    ties = (members.where("kept").groupBy("group").agg(F.count("*").alias("n"), F.min("text_key").alias("first_key"))
            .where("n > 1"))
    dropped = members.where(~F.col("kept")).select("doc_id", "text_key")
    if ties.isEmpty():
        return without(docs, dropped)
    tied = members.where("kept").join(ties, "group").select("doc_id", "text_key", "first_key")
    lost = tied.where("text_key <> first_key").select("doc_id", "text_key")
    first = tied.where("text_key = first_key").select("doc_id", "text_key").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").alias("row_id"), text_key().alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    single = rows.join(first, same, "left_semi").dropDuplicates(["row_id", "row_key"]).select("row.*")
    return without(docs, dropped.union(lost).union(first)).unionAll(single)
