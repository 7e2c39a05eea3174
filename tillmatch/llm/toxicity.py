"""Toxicity of texts by averaged subword embeddings under a linear softmax.

A text is the bag of the character n-grams of its different words, its vector the average of theirs.  Vectors and
softmax are trained together.  A misspelt or inflected insult shares most n-grams with the known one and so most of
its effect.  N-grams that training texts of both labels use alike are left out: they would only be learned by heart.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.llm.documents import is_held_out, portions, read_documents, share, text_bytes, words_of, written
from tillmatch.llm.labelled import labelled_texts
from tillmatch.session import ship_by_value
from tillmatch.sources.tables import read_table

ship_by_value(__name__)

TRAINING_ROWS = 3_000  # of each label
CUTOFF = 0.7
HASH_BITS = 20
GRAM_BYTES = range(3, 11)
# Standard errors by which an n-gram's share of texts must differ between the labels to get a vector.
MIN_DIFFERENCE = 5.0
# N-grams without effect that join every average, so that a single mark in a text proves little.
NEUTRAL = 20
# Words whose effect a task remembers before it starts anew.
REMEMBERED = 500_000


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of every ``<word>``, in the order of the words, and the number of each word's n-grams."""
    text = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    owner = np.repeat(np.arange(len(words)), sizes)
    found, owners = [], []
    hashed = np.zeros(len(text), np.uint64)
    for n in range(min(max(GRAM_BYTES), len(text))):
        hashed[:len(text) - n] = (hashed[:len(text) - n] + text[n:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if n + 1 in GRAM_BYTES:
            found.append(hashed[left > n] >> np.uint64(64 - HASH_BITS))
            owners.append(owner[left > n])
    owners = np.concatenate(owners)
    return np.concatenate(found).astype(np.int64)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))


def text_grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams of a text's different words, and how often these words hold each."""
    words = list(set(words_of(text)))
    return np.unique(subwords(words)[0] if words else np.zeros(0, np.int64), return_counts=True)


def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each n-gram; one row for each n-gram of a task."""
    held = np.zeros((2, 1 << HASH_BITS), np.int64)
    for batch in portions(batches, "bytes", 2 << 20):
        for label, text in zip(batch["label"].to_pylist(), batch["bytes"]):
            held[label, text_grams(text.as_buffer().to_pybytes())[0]] += 1
    gram = np.flatnonzero(held.any(axis=0))
    yield pa.record_batch([pa.array(gram), pa.array(held[0, gram]), pa.array(held[1, gram])], ["gram", "clean", "toxic"])


def telling_grams(sample: DataFrame) -> np.ndarray:
    """N-grams whose share of the texts differs between the labels, in ascending order."""
    texts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(texts) < 2:
        return np.zeros(0, np.int64)
    held = sample.mapInArrow(count_texts, "gram long, clean long, toxic long").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share_of_all = (F.col("clean") + F.col("toxic")) / sum(texts.values())
    error = F.sqrt(share_of_all * (1 - share_of_all) * (1 / texts[0] + 1 / texts[1]))
    differs = F.abs(F.col("toxic") / texts[1] - F.col("clean") / texts[0]) > MIN_DIFFERENCE * error
    return np.sort(held.where(differs).select("gram").toPandas()["gram"].to_numpy(np.int64))


def describe(shared):
    """Each text as the places of its n-grams among the telling ones, and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = pickle.loads(shared.value)
        for batch in portions(batches, "bytes", 2 << 20):
            places, counts = [], []
            for text in batch["bytes"]:
                gram, n = text_grams(text.as_buffer().to_pybytes())
                known = np.isin(gram, grams)
                places.append(np.searchsorted(grams, gram[known]))
                counts.append(n[known])
            lists = pa.list_(pa.int64())
            yield pa.record_batch([batch["label"], pa.array(places, lists), pa.array(counts, lists)], ["label", "places", "counts"])
    return run


@dataclass
class SubwordSoftmax:
    grams: np.ndarray
    vectors: np.ndarray  # of each n-gram
    weights: np.ndarray  # by dimension and label
    bias: np.ndarray

    @classmethod
    def fit(cls, grams: np.ndarray, places: list[np.ndarray], counts: list[np.ndarray], y: np.ndarray, size: int = 8,
            steps: int = 200, rate: float = 0.05, decay: float = 1e-5, seed: int = 0) -> SubwordSoftmax:
        """Minimise cross entropy over all texts with Adam; a text is the ``places`` in ``grams`` and their ``counts``."""
        random = np.random.default_rng(seed)
        state = [random.normal(0, 0.1, (len(grams), size)), random.normal(0, 0.1, (size, 2)), np.zeros(2)]
        if not len(y):
            return cls(grams, *state)
        gram, count = np.concatenate(places).astype(np.int64), np.concatenate(counts)
        text = np.repeat(np.arange(len(y)), list(map(len, places)))
        part = count / (np.bincount(text, count, len(y)) + NEUTRAL)[text]

        def gather(to, of, values, rows):
            return np.stack([np.bincount(to, part * column[of], rows) for column in values.T], axis=1)

        mean, spread = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
        target = np.eye(2)[y]
        for step in range(1, steps + 1):
            inputs = gather(text, gram, state[0], len(y))
            logits = inputs @ state[1] + state[2]
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - target) / len(y)
            slopes = [gather(gram, text, error @ state[1].T, len(grams)) + decay * state[0], inputs.T @ error, error.sum(axis=0)]
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                spread[i] = 0.99 * spread[i] + 0.01 * slope ** 2
                state[i] -= rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-8)
        return cls(grams, *state)

    def effects(self) -> tuple[np.ndarray, float]:
        """What each hash adds to the odds of label 1, with 1j to count it as known, and where the odds start."""
        effect = np.zeros(1 << HASH_BITS, complex)
        effect[self.grams] = self.vectors @ (self.weights[:, 1] - self.weights[:, 0]) + 1j
        return effect, float(self.bias[1] - self.bias[0])


def score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        effect, start = pickle.loads(shared.value)
        known: dict[bytes, complex] = {}
        for batch in portions(batches, "bytes", 2 << 20):
            texts = [set(words_of(t.as_buffer().to_pybytes())) for t in batch["bytes"]]
            if len(known) > REMEMBERED:
                known.clear()
            new = list(set().union(*texts).difference(known))
            if new:
                grams, sizes = subwords(new)
                sums = np.r_[0, np.cumsum(effect[grams])]
                ends = np.cumsum(sizes)
                known.update(zip(new, (sums[ends] - sums[ends - sizes]).tolist()))
            total = np.array([sum(map(known.__getitem__, t), 0j) for t in texts])
            odds = start + total.real / (total.imag + NEUTRAL)
            yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(1 / (1 + np.exp(-odds)))],
                                  ["doc_id", "held_out", "score"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, cutoff: float = CUTOFF) -> DataFrame:
    """Probability that a document would be labelled toxic, learned from ``labels`` (doc_id, toxic).

    Documents whose id has a checksum with rest 1 by 3 are held out and never learned from.  Returns doc_id,
    held_out, score and predicted (1 from ``cutoff`` on), one row per row of ``docs``.  Texts without words, null ones
    included, score as the training sample's bias says; without labels, every text scores 0.5.
    """
    held_out = is_held_out(3, 1)
    sample = written(labelled_texts(docs, labels, "toxic", held_out, rows))
    grams = telling_grams(sample)
    texts = sample.mapInArrow(describe(share(docs.sparkSession, grams)),
                              "label int, places array<long>, counts array<long>").toPandas()
    model = SubwordSoftmax.fit(grams, list(texts["places"]), list(texts["counts"]), texts["label"].to_numpy(np.int64))
    found = docs.select("doc_id", held_out.alias("held_out"), text_bytes().alias("bytes")).mapInArrow(
        score(share(docs.sparkSession, model.effects())), "doc_id long, held_out boolean, score double")
    return found.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def score_toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(read_documents(spark, base_dir), read_table(spark, base_dir, "labels"))
