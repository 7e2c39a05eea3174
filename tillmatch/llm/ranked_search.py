"""Ranked lexical search: for each item of a query set, the documents that share its rarest words most.

Documents are first reduced to the words that some item holds, which gives the corpus statistics and a short forward
index.  Each task then inverts blocks of that index and takes an item's terms one at a time, the rarest first.  Scores
grow in accumulators, one for each document met.  Once all terms left together could not lift a new document to the
lowest score that still counts, no accumulator is created any more; those that exist are updated to their exact
scores.  The lowest score that counts carries over from block to block, so later blocks create few accumulators.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmatch.llm.documents import portions, read_documents, share, text_bytes, words_of, written
from tillmatch.session import ship_by_value
from tillmatch.sources.tables import read_table

ship_by_value(__name__)

TOP = 20
# Items are searched in blocks of about this many bytes of text, each with a pass over the documents.
BLOCK_BYTES = 16 << 20
# Postings that a task inverts at once; a longer document makes a block of its own.
BLOCK_POSTINGS = 4 << 20
SALTS = 64


def count_terms(vocabulary: Broadcast[bytes]):
    """Number of terms of each document, and how often it holds each term of ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pickle.loads(vocabulary.value)
        for batch in portions(batches, "bytes"):
            sizes, terms, counts = [], [], []
            for text in batch["bytes"]:
                words = words_of(text.as_buffer().to_pybytes())
                found = Counter(filter(None, map(known.get, words)))
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])
    return run


class Best:
    """The highest-scoring documents of one item so far, equal scores by ascending id and missing ids last."""

    def __init__(self, top: int):
        self.top = top
        self.score, self.missing, self.doc = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document below this score can't be among the best any more."""
        return int(self.score[-1]) if len(self.score) == self.top else 1

    def add(self, score: np.ndarray, missing: np.ndarray, doc: np.ndarray) -> None:
        score, missing, doc = (np.r_[a, b] for a, b in ((self.score, score), (self.missing, missing), (self.doc, doc)))
        order = np.lexsort((doc, missing, -score))[:self.top]
        self.score, self.missing, self.doc = score[order], missing[order], doc[order]


class Block:
    """Inverted lists of some documents: for each term the documents that hold it, and what it adds per unit of weight."""

    def __init__(self, rows: pa.Table, n_docs: int, n_terms: int):
        size = rows["n"].to_numpy()
        sizes = rows["terms"].combine_chunks().value_lengths().to_numpy()
        term = rows["terms"].combine_chunks().flatten().to_numpy()
        count = rows["counts"].combine_chunks().flatten().to_numpy()
        owner = np.repeat(np.arange(len(size)), sizes)
        length = 75 + 25 * size * n_docs // max(n_terms, 1)
        order = np.argsort(term, kind="stable")
        self.docs = owner[order]
        self.part = (1_000_000_000 * count // (1000 * count + 12 * length[owner]))[order]
        self.terms, self.starts = np.unique(term[order], return_index=True)
        self.ends = np.r_[self.starts[1:], len(term)]
        self.most = np.maximum.reduceat(self.part, self.starts) if len(term) else self.part
        self.score, self.live = np.zeros(len(size), np.int64), np.zeros(len(size), bool)

    def search(self, terms: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may belong to the best, with their exact scores; ``terms`` come rarest first."""
        at = np.searchsorted(self.terms, terms)
        here = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == terms) if len(self.terms) else []
        at, weights = at[here], weights[here]
        bounds = weights * self.most[at]
        left = int(bounds.sum())
        met: list[np.ndarray] = []
        n_met, creating = 0, True
        for i, weight, bound in zip(at.tolist(), weights.tolist(), bounds.tolist()):
            docs, part = self.docs[self.starts[i]:self.ends[i]], self.part[self.starts[i]:self.ends[i]]
            if creating and n_met >= top:
                partial = self.score[np.concatenate(met)]
                least = max(least, int(np.partition(partial, -top)[-top]))
            creating = creating and left >= least
            known = self.live[docs]
            if creating:
                met.append(docs[~known])
                n_met += len(met[-1])
                self.live[met[-1]] = True
                self.score[docs] += weight * part
            elif n_met:
                self.score[docs[known]] += weight * part[known]
            else:
                break
            left -= bound
        found = np.concatenate(met) if met else np.zeros(0, np.int64)
        score = self.score[found]
        self.score[found], self.live[found] = 0, False
        return found[score >= least], score[score >= least]


def rank_documents(shared: Broadcast[bytes], top: int):
    """The best documents of all that a task reads, for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, n_docs, n_terms = pickle.loads(shared.value)
        best = [Best(top) for _ in items]

        def search(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held)
            block, ids = Block(rows, n_docs, n_terms), rows["doc_id"].combine_chunks()
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            for (_, terms, weights), own in zip(items, best):
                found, score = block.search(terms, weights, top, own.least)
                if len(found):
                    own.add(score, missing[found], ids[found])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch["terms"].flatten())
            if size >= BLOCK_POSTINGS:
                search(held)
                held, size = [], 0
        if held:
            search(held)
        for (item, _, _), own in zip(items, best):
            if len(own.doc):
                yield pa.record_batch([pa.array([item] * len(own.doc)), pa.array(own.doc, mask=own.missing), pa.array(own.score)],
                                      ["item", "doc_id", "score"])
    return run


def best_of(found: DataFrame, top: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` highest-scoring rows of ``docs`` for each item (item_id, text): item_id, rank, doc_id and score.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.  A term that df of N
    documents hold weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``; it adds more the more often it stands in a text, and
    less the longer the text is.  Equal scores rank by ascending ``doc_id``, rows without one last; repeated rows each
    take a rank.  Null and empty texts have no terms and are never found.  Of ``items``, repeated rows count once, several
    texts of one id are one item, and items without an id or a known term have no result.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType
    items = items.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item"), text_bytes().alias("bytes")).distinct()
    blocks = (items.agg(F.sum(F.length("bytes"))).first()[0] or 0) // block_bytes + 1
    results = []
    for block in range(blocks):
        wanted: dict[str, Counter] = {}
        for row in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            wanted.setdefault(row.item, Counter()).update(words_of(bytes(row.bytes)))
        number = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())), 1)}
        index = written(docs.select("doc_id", text_bytes().alias("bytes")).mapInArrow(
            count_terms(share(spark, number)), "doc_id long, n long, terms array<int>, counts array<long>"))
        n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holders.items()}
        ready = []
        for item, terms in wanted.items():
            known = sorted((holders[number[t]], number[t], n) for t, n in terms.items() if number[t] in holders)
            ready.append((item, np.array([t for _, t, _ in known], np.int64),
                          np.array([n * weight[t] for _, t, n in known], np.int64)))
        found = index.select("doc_id", "n", "terms", "counts").mapInArrow(
            rank_documents(share(spark, (ready, n_docs, n_terms)), top), "item string, doc_id long, score long")
        salted = found.withColumn("salt", F.spark_partition_id() % SALTS)
        results.append(best_of(best_of(salted, top, "item", "salt").drop("rank"), top, "item"))
    every = results[0]
    for result in results[1:]:
        every = every.unionAll(result)
    return every.select(F.col("item").cast(kind).alias("item_id"), "rank", "doc_id", "score")


def search_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty documents for each benchmark item."""
    return search_documents(read_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


# Reference SQL (DuckDB, over the input tables): every document that holds a term of an item is scored.
RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[0-9a-z\x{80}-\x{10FFFF}]+') AS terms
    FROM documents
), corpus AS (
    SELECT count(*) AS n_docs, sum(len(terms)) AS n_terms FROM texts WHERE len(terms) > 0
), postings AS (
    SELECT doc_id, term, n, count(*) AS tf
    FROM (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM texts) GROUP BY ALL
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM postings, corpus GROUP BY term, n_docs
), wanted AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM benchmark
), scored AS (
    SELECT item_id, doc_id,
           CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + CAST((25 * n * n_docs) // n_terms AS BIGINT))))) AS BIGINT) AS score
    FROM wanted JOIN weights USING (term) JOIN postings USING (term), corpus GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
"""
