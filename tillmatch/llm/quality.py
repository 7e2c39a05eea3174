"""Quality of texts by gradient-boosted trees over document statistics.

The statistics describe a text's make-up: which kinds of characters it has, how long its words and lines are and how
much repeats.  Trees are grown on histograms of the statistics and stored as complete binary trees in arrays, so all
rows walk down a tree together.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.llm.documents import is_held_out, portions, read_documents, share, text_bytes
from tillmatch.llm.labelled import labelled_texts
from tillmatch.session import ship_by_value
from tillmatch.sources.tables import read_table

ship_by_value(__name__)

TRAINING_ROWS = 5_000  # of each label
CUTOFF = 0.3
KINDS = np.array([[chr(b).isdigit() and b < 128 for b in range(256)],
                  [65 <= b <= 90 for b in range(256)],
                  [97 <= b <= 122 for b in range(256)],
                  [b >= 128 for b in range(256)],
                  [b in b" \t\r" for b in range(256)],
                  [b == 10 for b in range(256)],
                  [b in b".,;:'\"-()" for b in range(256)],
                  [b in b"!?" for b in range(256)],
                  [b in b"|" for b in range(256)],
                  [b in b"#$%&*+/<=>@[\\]^_`{}~" for b in range(256)]], float)


def statistics(text: bytes) -> np.ndarray:
    """The numbers that the trees look at; an empty text has zeros only."""
    words, lines = text.split(), text.split(b"\n")
    if not words:
        return np.zeros(len(KINDS) + 8)
    kinds = KINDS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    distinct = set(words)
    repeated = sum(map(eq, words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    return np.r_[kinds, np.log1p(len(text)), np.log1p(len(words)), len(text) / len(words), len(words) / len(lines),
                 len(distinct) / len(words), repeated / len(words), pairs / len(words), len(set(lines)) / len(lines)]


@dataclass
class BoostedTrees:
    """Trees of equal depth; node i of a tree has the children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray
    split: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, bins: int = 64, rate: float = 0.1,
            penalty: float = 5.0) -> BoostedTrees:
        """Logistic loss, second-order gains, splits between the ``bins`` quantiles of each statistic."""
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
        rate_of_ones = (y.sum() + 1) / (len(y) + 2)
        base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
        margin, inner = np.full(len(y), base), 2 ** depth - 1
        feature, split = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
        value = np.zeros((trees, 2 ** depth))
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            slope, bend = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                first, width = 2 ** level - 1, 2 ** level
                best = np.zeros(width)
                for f, column in enumerate(binned):
                    cell = (node - first) * bins + column
                    left_slope = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                    left_bend = np.bincount(cell, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                    all_slope, all_bend = left_slope[:, -1:], left_bend[:, -1:]
                    gain = (left_slope ** 2 / (left_bend + penalty) - all_slope ** 2 / (all_bend + penalty)
                            + (all_slope - left_slope) ** 2 / (all_bend - left_bend + penalty))[:, :len(edges[f])]
                    if not gain.shape[1]:
                        continue
                    place = gain.argmax(axis=1)
                    top = gain[np.arange(width), place]
                    better = np.flatnonzero(top > best + 1e-9)
                    best[better] = top[better]
                    feature[tree, first + better] = f
                    split[tree, first + better] = edges[f][place[better]]
                node = 2 * node + 1 + (x[np.arange(len(y)), feature[tree, node]] > split[tree, node])
            leaf = node - inner
            value[tree] = rate * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, bend, 2 ** depth) + penalty)
            margin += value[tree, leaf]
        return cls(base, feature, split, value, depth)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, split, value in zip(self.feature, self.split, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > split[node])
            margin += value[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "bytes"):
        rows = [statistics(t.as_buffer().to_pybytes()) for t in batch["bytes"]]
        yield pa.record_batch([batch["label"], pa.array(rows, pa.list_(pa.float64()))], ["label", "statistics"])


def score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = pickle.loads(shared.value)
        for batch in portions(batches, "bytes"):
            found = trees.predict(np.stack([statistics(t.as_buffer().to_pybytes()) for t in batch["bytes"]]))
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(found)], ["doc_id", "held_out", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, cutoff: float = CUTOFF) -> DataFrame:
    """Probability that a document would be labelled good, learned from ``labels`` (doc_id, quality).

    Documents whose id has a checksum divisible by 5 are held out and never learned from.  Returns doc_id, held_out,
    score and predicted (1 from ``cutoff`` on), one row per row of ``docs``.  Null and empty texts score as texts
    without any words do.  Without labels, every text scores 0.5.
    """
    held_out = is_held_out(5, 0)
    sample = (labelled_texts(docs, labels, "quality", held_out, rows)
              .mapInArrow(measure, "label int, statistics array<double>").toPandas())
    x = np.stack(sample["statistics"]) if len(sample) else np.zeros((0, len(statistics(b""))))
    trees = BoostedTrees.fit(x, sample["label"].to_numpy()) if len(x) else BoostedTrees(0.0, *np.zeros((3, 0, 1)), 0)
    found = docs.select("doc_id", held_out.alias("held_out"), text_bytes().alias("bytes")).mapInArrow(
        score(share(docs.sparkSession, trees)), "doc_id long, held_out boolean, score double")
    return found.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def score_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(read_documents(spark, base_dir), read_table(spark, base_dir, "labels"))
