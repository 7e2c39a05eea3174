"""Benchmark decontamination: find the passages that documents share with test items.

A window is ten consecutive words of an item.  Every slice of the documents gets an FM-index over its words: the
Burrows-Wheeler transform in a wavelet tree, with the suffix position kept for every eighth word.  All windows are
searched backwards at once, occurrences are located through the kept positions, and overlapping ones merge into
spans.  A word that no item contains can't be part of an occurrence, so the index holds only the stretches between
such words that are long enough for the shortest window.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.llm.documents import WORD_BYTES, text_key, portions, read_documents, share, small, text_bytes, words_of
from tillmatch.session import ship_by_value
from tillmatch.sources.tables import read_table

ship_by_value(__name__)

WINDOW_WORDS = 10
# A text with fewer words left after its passages are cut out is a scrap.
LEAST_WORDS = 20
# Text of benchmark items that goes to the executors at once; more items take several passes over the documents.
BLOCK_BYTES = 16 << 20


class WaveletTree:
    """Counts of a symbol before a position, for many symbols and positions at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.r_[0, np.cumsum(ones)].astype(np.int32)
            self.levels.append((bit, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            position = np.where(one, zeros + before[position], position - before[position])
            start = np.where(one, zeros + before[start], start - before[start])
        return position - start


class WordIndex:
    """FM-index of a sequence of word numbers from 1 on, in which a 0 ends each stretch."""

    SAMPLED = 8

    def __init__(self, words: np.ndarray):
        ends = words == 0
        # each end ranks by its place, so no two suffixes are equal and sorting stops at the longest repeat
        key = np.where(ends, np.cumsum(ends), words + ends.sum())
        reach = 1
        while True:
            values, rank = np.unique(key, return_inverse=True)
            if len(values) == len(words):
                break
            after = np.zeros(len(rank), np.int64)
            after[:-reach] = rank[reach:] + 1
            key = rank * (len(rank) + 1) + after
            reach *= 2
        suffixes = np.empty(len(words), np.int64)
        suffixes[rank] = np.arange(len(words))
        self.before = words[suffixes - 1]
        self.tree = WaveletTree(self.before, int(words.max()).bit_length())
        self.smaller = np.r_[0, np.cumsum(np.bincount(words))]
        # the first word of a stretch is always among the kept positions: a walk back never leaves its stretch
        stretch = np.flatnonzero(np.r_[True, ends[:-1]])
        inside = np.arange(len(words)) - np.repeat(stretch, np.diff(np.r_[stretch, len(words)]))
        kept = (inside % self.SAMPLED == 0)[suffixes]
        self.nth_kept = np.where(kept, np.cumsum(kept) - 1, -1)
        self.positions = suffixes[kept]

    def _back(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.smaller[word] + self.tree.rank(word, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; short phrases fill their row from the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for step in range(phrases.shape[1]):
            word = phrases[:, -1 - step]
            at = np.flatnonzero((step < lengths) & (low < high))
            absent = word[at] >= len(self.smaller) - 1
            high[at[absent]] = low[at[absent]]
            at = at[~absent]
            low[at], high[at] = self._back(word[at], low[at]), self._back(word[at], high[at])
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Position in the sequence of each row of the suffix order."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        while len(at := np.flatnonzero(self.nth_kept[row] < 0)):
            row[at] = self._back(self.before[row[at]], row[at])
            steps[at] += 1
        return self.positions[self.nth_kept[row]] + steps


class Phrases:
    """The distinct windows of some items, as word numbers, and the items that hold each."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        rows, owners = [np.empty((0, window), np.int64)], [np.empty(0, np.int64)]
        self.items = sorted({item for item, _ in items})
        place = {item: i for i, item in enumerate(self.items)}
        for item, text in items:
            words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.int64)
            if len(words):
                padded = np.r_[np.zeros(max(0, window - len(words)), np.int64), words]
                rows.append(np.lib.stride_tricks.sliding_window_view(padded, window))
                owners.append(np.full(len(rows[-1]), place[item]))
        self.windows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(axis=1)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)], axis=1), axis=0)
        self.first_owner = np.searchsorted(pairs[:, 0], np.arange(len(self.windows) + 1))
        self.owners = pairs[:, 1]

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window of every occurrence in a sequence where 0 stands for any other word."""
        none = np.empty(0, np.int64)
        if not len(self.windows):
            return none, none
        turn = np.flatnonzero(np.diff(np.r_[False, words > 0, False]))
        start, end = turn[::2], turn[1::2]
        long = end - start >= self.lengths.min()
        if not long.any():
            return none, none
        start, size = start[long], (end - start)[long] + 1
        offset = np.r_[0, np.cumsum(size)[:-1]]
        origin = np.arange(size.sum()) + np.repeat(start - offset, size)
        stretches = np.r_[words, 0][origin]
        index = WordIndex(stretches)
        low, high = index.search(self.windows, self.lengths)
        found = high - low
        row = np.arange(found.sum()) + np.repeat(low - np.r_[0, np.cumsum(found)[:-1]], found)
        return origin[index.locate(row)], np.repeat(np.arange(len(found)), found)


def byte_spans(text: bytes, spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Start and end in bytes of spans given in words."""
    words = [word.span() for word in re.finditer(rb"\S+", text.translate(WORD_BYTES))]
    return [{"start": words[span["start"]][0], "end": words[span["end"] - 1][1]} for span in spans]


def find_phrases(shared, last: bool):
    """Add the spans and items that the shared phrases have in each text to those found before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = pickle.loads(shared.value)
        number = phrases.numbers.get
        for batch in portions(batches, "bytes", 4 << 20):
            texts = [words_of(t.as_buffer().to_pybytes()) for t in batch["bytes"]]
            counts = np.fromiter(map(len, texts), np.int64, len(texts))
            first = np.r_[0, np.cumsum(counts + 1)]
            words = np.zeros(first[-1], np.int64)
            for text, at in zip(texts, first.tolist()):
                words[at:at + len(text)] = [number(w, 0) for w in text]
            start, window = phrases.occurrences(words)
            owner = np.searchsorted(first, start, "right") - 1
            edges = np.zeros(first[-1] + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + phrases.lengths[window], -1)
            items = [set(x) for x in batch["items"].to_pylist()]
            for doc, one in np.unique(np.stack([owner, window], axis=1), axis=0).tolist():
                held = phrases.owners[phrases.first_owner[one]:phrases.first_owner[one + 1]]
                items[doc].update(phrases.items[i] for i in held.tolist())
            for doc, spans in enumerate(batch["spans"].to_pylist()):
                for span in spans:
                    edges[first[doc] + span["start"]] += 1
                    edges[first[doc] + span["end"]] -= 1
            turn = np.flatnonzero(np.diff(np.r_[False, np.cumsum(edges) > 0]))
            start, end = turn[::2], turn[1::2]
            owner = np.searchsorted(first, start, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array((start - first[owner]).astype(np.int32)),
                                                pa.array((end - first[owner]).astype(np.int32))], ["start", "end"])
            offsets = pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32))
            columns = {"doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_words": pa.array(counts),
                       "spans": pa.ListArray.from_arrays(offsets, spans),
                       "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
            if last:
                cuts = [byte_spans(text.as_py(), found) if found else []
                        for text, found in zip(batch["bytes"], columns["spans"].to_pylist())]
                columns["byte_spans"] = pa.array(cuts, pa.list_(spans.type))
            else:
                columns["bytes"] = batch["bytes"]
            yield pa.record_batch(columns)
    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find in each document what it shares with the items (item_id, text) of ``benchmark``.

    Words are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.  A window is
    ``window`` consecutive words of one item, or all words of a shorter item.  Returns doc_id, text_key, n_words,
    spans (start and end in words, merged where occurrences overlap or touch), items (ids as text, sorted) and
    byte_spans (the spans in bytes of the text), one row per row of ``docs``.  Null and empty texts have no words and no spans; items without words or without an id are
    in no document.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item"),
                                                          text_bytes().alias("bytes"))
    size = items.agg(F.sum(F.length("bytes"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = docs.select("doc_id", text_key().alias("text_key"), text_bytes().alias("bytes"), F.expr(
        "CAST(array() AS array<struct<start: int, end: int>>) spans"), F.expr("CAST(array() AS array<string>) items"))
    schema = "doc_id long, text_key long, n_words long, spans array<struct<start: int, end: int>>, items array<string>"
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "bytes"), F.lit(blocks)) == block).collect()
        shared = share(spark, Phrases([(r.item, bytes(r.bytes)) for r in part], window))
        last = block == blocks - 1
        found = found.mapInArrow(find_phrases(shared, last), schema + (
            ", byte_spans array<struct<start: int, end: int>>" if last else ", bytes binary"))
    return found


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                 least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the passages of benchmark items cut out of their texts.

    Documents that hold a passage and have fewer than ``least_words`` words besides are left out.  A column ``n_chars``
    follows the shorter text.  All else stays as it is.
    """
    found = benchmark_passages(docs, benchmark, window).where(F.size("spans") > 0)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    found = small(found.select("doc_id", "text_key", (F.col("n_words") - hit).alias("left"), "byte_spans")
                  .dropDuplicates(["doc_id", "text_key"]))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").alias("row_id"), text_key().alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key"))
    rows = rows.join(found, same, "left").where(F.col("left").isNull() | (F.col("left") >= least_words))
    # what stands between the passages; they begin and end with whole words, so no character is split
    raw = F.col("row.text").cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("byte_spans.end"))
    ends = F.concat(F.col("byte_spans.start"), F.array(F.length(raw)))
    pieces = F.zip_with(starts, ends, lambda start, end: F.substring(raw, start + 1, end - start).cast("string"))
    cut = F.col("byte_spans").isNotNull()
    rows = rows.withColumn("row", F.col("row").withField(
        "text", F.when(cut, F.array_join(pieces, "")).otherwise(F.col("row.text"))))
    if "n_chars" in docs.columns:
        size = F.char_length("row.text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("row", F.col("row").withField("n_chars", F.when(cut, size).otherwise(F.col("row.n_chars"))))
    return rows.select("row.*")


def benchmark_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and which items they belong to."""
    found = benchmark_passages(read_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
