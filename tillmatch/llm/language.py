"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long with the bytes that followed them.  A byte costs the
code length that the longest known context gives it; a byte new to that context first costs an escape and then what
the next shorter context says, with the bytes already ruled out left aside.  The language whose frozen tree encodes
the whole text in the fewest bits wins.

With frozen counts, the cost of a byte depends on its context alone.  Training therefore ends in one table of code
lengths for every context and byte, and scoring a text is a table lookup per byte.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmatch.llm.documents import text_key, is_held_out, portions, read_documents, share, small, text_bytes
from tillmatch.session import ship_by_value

ship_by_value(__name__)

ORDER = 3
# Texts that each language's tree is learned from, taken by the order of a hash.
TRAINING_TEXTS = 400
# Longer contexts are part of the trees only if all languages together saw them this often.
MIN_SEEN = 50
UNDETERMINED = "und"
# Bytes that are looked at together; every worker holds some dozens of values for each.
SLICE = 1 << 18


def contexts(symbols: np.ndarray, start: np.ndarray, low: int, high: int) -> list[np.ndarray]:
    """The three symbols before each position from ``low`` to ``high``, farthest first; 0 before a text's ``start``."""
    position = np.arange(low, high)
    inside = position - start[np.searchsorted(start, position, "right") - 1]
    return [np.where(inside >= back, symbols[position - back], 0) for back in range(ORDER, 0, -1)]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each context of three bytes, by language."""
    for batch in portions(batches, "bytes", SLICE):
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch["bytes"].filter(pa.compute.equal(langs.indices, code)).to_pylist()
            symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
            start = np.unique(np.r_[0, np.cumsum([len(t) for t in texts])[:-1]])
            gram = symbols.copy()
            for place, before in enumerate(contexts(symbols, start, 0, len(symbols))):
                gram += before << 8 * (ORDER - place)
            gram, n = np.unique(gram, return_counts=True)
            yield pa.record_batch([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n)],
                                  ["lang", "gram", "n"])


@dataclass
class ContextTrees:
    """Code lengths in bits for every language, known context and byte."""

    languages: list[str]
    symbol: np.ndarray  # of each byte; 0 for bytes that no training text has
    state: np.ndarray  # longest known context for each three symbols
    bits: np.ndarray  # by state and symbol, a column for each language

    @classmethod
    def learn(cls, lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> ContextTrees:
        languages, owner = np.unique(lang, return_inverse=True)
        seen = np.unique(gram & 255)
        symbol = np.zeros(256, np.int64)
        symbol[seen] = np.arange(1, len(seen) + 1)
        size = len(seen) + 1
        parts = [symbol[gram >> 8 * back & 255] for back in range(ORDER, -1, -1)]
        state = np.zeros((size,) * ORDER, np.int32)
        # below order 0, every byte is equally likely
        shorter = np.full((len(languages), 1, size), 1 / 256)
        tables, rows = [], 0
        for order in range(ORDER + 1):
            context = np.zeros(len(gram), np.int64)
            for part in parts[ORDER - order:ORDER]:
                context = context * size + part
            known, place = np.unique(context, return_inverse=True)
            frequent = np.bincount(place, n) >= (MIN_SEEN if order > 1 else 1)
            known, row = known[frequent], np.cumsum(frequent) - 1
            used = frequent[place]
            counts = np.zeros((len(languages), len(known), size))
            np.add.at(counts, (owner[used], row[place[used]], parts[ORDER][used]), n[used])
            suffix = [known // size ** i % size for i in range(order - 1, -1, -1)]
            if order:
                parent = state[(0,) * (ORDER - order + 1) + tuple(suffix[1:])] if order > 1 else np.zeros(len(known), int)
                shorter = np.concatenate(tables, axis=1)[:, parent]
            novel = counts == 0
            distinct = (~novel).sum(axis=2, keepdims=True)
            total = counts.sum(axis=2, keepdims=True) + distinct
            # symbol 0 stands for many bytes, each with the probability that its column holds
            weight = np.r_[256 - len(seen), np.ones(size - 1)]
            left = (shorter * novel * weight).sum(axis=2, keepdims=True)
            escaped = shorter * distinct / np.maximum(total, 1) / np.maximum(left, 1e-12)
            tables.append(np.where(total == 0, shorter, np.where(novel, escaped, counts / np.maximum(total, 1))))
            state[(slice(None),) * (ORDER - order) + tuple(suffix)] = rows + np.arange(len(known)) if order else 0
            rows += len(known)
        bits = -np.log2(np.maximum(np.concatenate(tables, axis=1), 1e-12))
        return cls(languages.tolist(), symbol.astype(np.uint16), state.ravel(), np.ascontiguousarray(
            bits.reshape(len(languages), -1).T.astype(np.float32)))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text."""
        symbols = self.symbol[np.frombuffer(b"".join(texts), np.uint8)]
        sizes = np.array([len(t) for t in texts])
        filled = np.flatnonzero(sizes)
        start = np.r_[0, np.cumsum(sizes[filled])[:-1]].astype(np.int64)
        total = np.zeros((len(texts), len(self.languages)))
        size = round(len(self.state) ** (1 / ORDER))
        for low in range(0, len(symbols), SLICE):
            high = min(low + SLICE, len(symbols))
            context = np.int64(0)
            for before in contexts(symbols, start, low, high):
                context = context * size + before
            bits = self.bits[self.state[context] * size + symbols[low:high]]
            first = np.searchsorted(start, low, "right") - 1
            edges = np.maximum(start[first:np.searchsorted(start, high)] - low, 0)
            total[filled[first:first + len(edges)]] += np.add.reduceat(bits, edges, axis=0, dtype=np.float64)
        return total


def predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = pickle.loads(shared.value)
        names = np.array(trees.languages, object)
        for batch in portions(batches, "bytes"):
            bits = trees.code_lengths([t.as_buffer().to_pybytes() for t in batch["bytes"]])
            best = bits.argmin(axis=1)
            chance = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            known = batch["has_letter"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                [batch["doc_id"], batch["text_key"], batch["held_out"], batch["named"],
                 pa.array(np.where(known, names[best], UNDETERMINED), pa.string()), pa.array(np.where(known, chance, 0.0))],
                ["doc_id", "text_key", "held_out", "named", "lang_pred", "score"])
    return run


def learn_languages(docs: DataFrame, texts: int = TRAINING_TEXTS) -> ContextTrees | None:
    """Context trees from whole texts of at most ``texts`` rows of each value of ``lang``; None if no text has one."""
    known = docs.where("lang IS NOT NULL").select("lang", F.xxhash64("doc_id").alias("place"), text_bytes().alias("bytes"))
    # Of a common language, only rows with a low hash can come first; all others stay where they are.
    rows = known.groupBy("lang").agg(F.count("*").alias("rows"))
    low = (F.col("place") / 2.0 ** 64 + 0.5) * F.col("rows") <= 4 * texts
    first = Window.partitionBy("lang").orderBy("place")
    last = (known.join(F.broadcast(rows), "lang").where(low)
            .select("lang", "place", F.row_number().over(first).alias("nth")).where(F.col("nth") <= texts)
            .groupBy("lang").agg(F.max("place").alias("last")))
    # one row for each language, of which the trees hold no more than a few
    counts = (known.join(F.broadcast(last), "lang").where("place <= last AND length(bytes) > 0").select("lang", "bytes")
              .mapInArrow(count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))).toPandas()
    return ContextTrees.learn(*(counts[c].to_numpy() for c in ("lang", "gram", "n"))) if len(counts) else None


def identify_languages(docs: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """Name the language of every text of ``docs``, learned from ``lang`` of ``training`` or of a part of ``docs``.

    By default the third of the documents with checksum rest 1 is held out and never learned from.  Returns doc_id,
    text_key, held_out, lang_pred and score, the winner's share of the probability that all languages give the text.
    Texts that are null or have no letter get ``und`` and score 0, as do all texts if nothing can be learned.
    """
    return _predictions(docs, training, F.lit(True)).drop("named")


def _predictions(docs: DataFrame, training: DataFrame | None, named: Column) -> DataFrame:
    """``identify_languages`` with ``named``, a condition on each document, as one more column."""
    held_out = is_held_out(3, 1)
    trees = learn_languages(docs.where(~held_out) if training is None else training)
    rows = docs.select("doc_id", text_key().alias("text_key"), held_out.alias("held_out"), named.alias("named"),
                       text_bytes().alias("bytes"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if trees is None:
        return rows.select("doc_id", "text_key", "held_out", "named", F.lit(UNDETERMINED).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    return rows.mapInArrow(predict(share(docs.sparkSession, trees)),
                           "doc_id long, text_key long, held_out boolean, named boolean, lang_pred string, score double")


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """``docs`` without texts in which no language can be told; a null ``lang`` becomes the language that was told."""
    told = _predictions(docs, None, F.col("lang").isNotNull()).where(~F.col("named") | (F.col("lang_pred") == UNDETERMINED))
    told = small(told.groupBy("doc_id", "text_key").agg(F.min("lang_pred").alias("told")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").alias("row_id"), text_key().alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    rows = rows.join(told, same, "left").where(F.col("told").isNull() | (F.col("told") != UNDETERMINED))
    return rows.select(F.col("row").withField("lang", F.coalesce("row.lang", "told")).alias("row")).select("row.*")


def identify_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document."""
    return identify_languages(read_documents(spark, base_dir)).drop("text_key")
