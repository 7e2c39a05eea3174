"""Exact deduplication: texts are copies if they agree after lower-casing A-Z.

Each text becomes a SHA-256 digest.  An index of live digests then finds the copies: a cuckoo filter, two candidate
buckets of four short marks for each digest, answers most questions from its marks alone, and a hit counts only if
the full digest stored for that slot agrees.  The index runs twice, first in every task over its own rows, so that a
text with a billion copies leaves each task as one row, then over the digests that the shuffle brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.llm.documents import text_key, keep_one, read_documents, text_bytes
from tillmatch.session import cut_lineage, ship_by_value

ship_by_value(__name__)

NO_ID = np.iinfo(np.int64).min

COPIES_SQL = """
WITH folded AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY folded)
"""


class DigestIndex:
    """Live digests with the largest id and the number of rows seen for each.

    ``marks`` is the cuckoo filter, ``slots`` tells which stored digest a mark belongs to.  Digests are arrays of
    four 64-bit words.  All methods take many digests at a time.
    """

    WIDTH = 4
    MOVES = 64

    def __init__(self, buckets: int = 256):
        self.digests = np.empty((0, 4), np.uint64)
        self.ids = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)
        self.live = np.empty(0, bool)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.marks = np.zeros((buckets, self.WIDTH), np.uint32)
        self.slots = np.full((buckets, self.WIDTH), -1, np.int64)

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (digests[:, 0] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        first = (digests[:, 1] % np.uint64(len(self.marks))).astype(np.int64)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.uint64) * np.uint64(0x5BD1E995)) % np.uint64(len(self.marks))).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Row of each digest among the stored ones, or -1."""
        mark, first, second = self._places(digests)
        row = np.full(len(digests), -1, np.int64)
        for bucket in (first, second):
            for slot in range(self.WIDTH):
                hit = np.flatnonzero((self.marks[bucket, slot] == mark) & (row < 0))
                stored = self.slots[bucket[hit], slot]
                equal = (self.digests[stored] == digests[hit]).all(axis=1)
                row[hit[equal]] = stored[equal]
        return row

    def add(self, digests: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Count rows in: known digests take the larger id and the sum, new ones are inserted."""
        if not len(digests):
            return
        order = np.lexsort(digests.T)
        digests, ids, counts = digests[order], ids[order], counts[order]
        start = np.flatnonzero(np.r_[True, (digests[1:] != digests[:-1]).any(axis=1)])
        digests, ids, counts = digests[start], np.maximum.reduceat(ids, start), np.add.reduceat(counts, start)
        row = self.find(digests)
        known, new = row >= 0, row < 0
        self.ids[row[known]] = np.maximum(self.ids[row[known]], ids[known])
        self.counts[row[known]] += counts[known]
        base = len(self.digests)
        self.digests = np.concatenate([self.digests, digests[new]])
        self.ids = np.concatenate([self.ids, ids[new]])
        self.counts = np.concatenate([self.counts, counts[new]])
        self.live = np.concatenate([self.live, np.ones(new.sum(), bool)])
        self._insert(np.arange(base, len(self.digests)))

    def delete(self, digests: np.ndarray) -> None:
        """Take digests out of the filter; unknown ones are ignored."""
        row = np.unique(self.find(digests))
        row = row[row >= 0]
        _, first, second = self._places(self.digests[row])
        for bucket in (first, second):
            for slot in range(self.WIDTH):
                here = self.slots[bucket, slot] == row
                self.marks[bucket[here], slot] = 0
                self.slots[bucket[here], slot] = -1
        self.live[row] = False

    def _insert(self, rows: np.ndarray) -> None:
        if self.live.sum() > 0.9 * self.marks.size:
            return self._grow()
        mark, bucket, _ = self._places(self.digests[rows])
        for move in range(self.MOVES):
            for _ in range(2):
                for slot in range(self.WIDTH):
                    # of rows that want the same free slot, the first gets it
                    free = np.flatnonzero(self.slots[bucket, slot] < 0)
                    at, one = np.unique(bucket[free], return_index=True)
                    taken = free[one]
                    self.marks[at, slot], self.slots[at, slot] = mark[taken], rows[taken]
                    left = np.ones(len(rows), bool)
                    left[taken] = False
                    rows, mark, bucket = rows[left], mark[left], bucket[left]
                if not len(rows):
                    return None
                bucket = self._other(bucket, mark)
            # both buckets are full: one row for each bucket moves in, and the row it drives out looks on
            at, one = np.unique(bucket, return_index=True)
            slot = move % self.WIDTH
            out_mark, out_row = self.marks[at, slot].copy(), self.slots[at, slot].copy()
            self.marks[at, slot], self.slots[at, slot] = mark[one], rows[one]
            mark[one], rows[one], bucket[one] = out_mark, out_row, self._other(at, out_mark)
        return self._grow()

    def _grow(self) -> None:
        """Start again with twice the buckets, from the stored digests."""
        self._clear(2 * len(self.marks))
        self._insert(np.flatnonzero(self.live))


def digests_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [sha256(text.as_buffer().to_pybytes().lower()).digest() for text in batch["bytes"]]
        yield pa.record_batch([batch["doc_id"], batch["text_key"], pa.array(digests, pa.binary())],
                              ["doc_id", "text_key", "digest"])


def _words(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def live_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows (digest, newest, rows) through an index; rows below zero withdraw their digest."""
    index, withdrawn = DigestIndex(), [np.empty((0, 4), np.uint64)]
    for batch in batches:
        words, counts = _words(batch["digest"]), batch["rows"].to_numpy()
        index.add(words[counts > 0], batch["newest"].to_numpy()[counts > 0], counts[counts > 0])
        withdrawn.append(words[counts < 0])
    gone = np.unique(np.concatenate(withdrawn), axis=0)
    index.delete(gone)
    live = index.live
    digests = np.concatenate([index.digests[live], gone])
    newest = np.concatenate([index.ids[live], np.full(len(gone), NO_ID)])
    rows = np.concatenate([index.counts[live], np.full(len(gone), -1)])
    for start in range(0, len(rows), 100_000):
        part = slice(start, start + 100_000)
        values = [row.tobytes() for row in digests[part]]
        yield pa.record_batch([pa.array(values, pa.binary()), pa.array(newest[part]), pa.array(rows[part])],
                              ["digest", "newest", "rows"])


def exact_duplicates(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Say for each document which copy of its text stays: the one with the largest ``doc_id``.

    Returns doc_id, text_key, keep_id, group_size, kept and text_sha256, one row per row of ``docs``.  A null text
    is an empty one.  Null ids rank below all others.  Rows that repeat both text and id are all marked ``kept``
    if their id is the largest; :func:`drop_duplicates` leaves one of them.  Texts of ``withdrawn`` (a table with a
    ``text`` column) leave the index: their documents have no copy that stays, and a null ``keep_id``.
    """
    hashed = docs.select("doc_id", text_key().alias("text_key"), text_bytes().alias("bytes")).mapInArrow(
        digests_of, "doc_id long, text_key long, digest binary")
    hashed = cut_lineage(hashed)
    rows = hashed.select("digest", F.coalesce("doc_id", F.lit(int(NO_ID))).alias("newest"), F.lit(1).cast("long").alias("rows"))
    if withdrawn is not None:
        gone = withdrawn.select(F.lit(None).cast("long").alias("doc_id"), text_key().alias("text_key"),
                                text_bytes().alias("bytes"))
        gone = gone.mapInArrow(digests_of, "doc_id long, text_key long, digest binary")
        rows = rows.unionAll(gone.select("digest", F.lit(int(NO_ID)), F.lit(-1).cast("long")))
    schema = "digest binary, newest long, rows long"
    merged = rows.mapInArrow(live_digests, schema).repartition("digest").mapInArrow(live_digests, schema)
    groups = merged.select("digest", F.when(F.col("newest") != int(NO_ID), F.col("newest")).alias("keep_id"),
                           F.col("rows").alias("group_size"))
    size = F.when(F.col("group_size") > 0, F.col("group_size"))
    return hashed.join(groups, "digest").select(
        "doc_id", "text_key", "keep_id", size.alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("group_size") > 0)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, the one with the largest ``doc_id``."""
    members = cut_lineage(exact_duplicates(docs).select("doc_id", "text_key", F.col("text_sha256").alias("group"), "kept"))
    return keep_one(docs, members)


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The copies among all documents: which row of each text stays."""
    return exact_duplicates(read_documents(spark, base_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
