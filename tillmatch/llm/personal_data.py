"""Find personal data: what has the form of an address or number, and what stands for the same thing elsewhere.

Patterns find e-mail addresses, IP addresses, card numbers and telephone numbers in full form.  A skip-chain conditional
random field then looks at every other token that holds a digit or ``@``.  Tokens depend on their form, on the words
around them and on the tokens right before and after them; skip edges join each token to the last one of the text that equals
it or shares its last digits or user name.  So ``555-7479`` is known from the full number a page before.  Loopy
message passing spreads what is certain over all edges of a text.

The field learns from the patterns' own finds in a sample of documents.  Half of its examples hide the token's form, so
that it learns how far neighbours can be trusted.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.llm.documents import portions, read_documents, share
from tillmatch.session import ship_by_value

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")
# Label 0 is no personal data, the others follow KINDS.
LABELS = len(KINDS) + 1
# Neighbours by edge: the token right before, the one right after, and repeated or similar ones.
BEFORE, AFTER, SKIP = EDGE_KINDS = range(3)
CERTAIN = 30.0
# Features of fewer tokens are not learned.
RARE = 5
# Tokens of one document that are learned from, evenly spaced.
EXAMPLES = 100

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A number can't begin within another one, so each run of digits is read once.
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
MARKED = re.compile(r"[0-9@]\S*")
EDGES = ".,;:!?\"'|<>[]{}$%&*#="


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_kind(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in found.split("."))
    digits = digits_of(found)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of all that the patterns find, in this order."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at + 1)
        if host and start < at:
            done = host.end()
            spans.append((start, 0, done))
        at = text.find("@", at + 1)
    for kind, pattern in NUMBERS.items():
        spans += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if is_kind(kind, m[0])]
    return sorted(spans)


def shape(token: str) -> str:
    """The token with 0 for each digit and one ``a`` for each run of letters, up to 24 characters."""
    short = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", token[:64]))
    return short[:24]


def form(token: str) -> list[str]:
    digits = digits_of(token)
    card = 12 <= len(digits) <= 19 and passes_luhn(digits)
    return [shape(token), f"{min(len(digits), 20)} {card}", re.sub("0+", "0", shape(token))]


def likeness(token: str) -> list[str]:
    """What repeated and similar tokens share: the last seven digits, or the text up to a host's name."""
    digits = digits_of(token)
    return [key for key in (digits[-7:] if len(digits) <= 19 else "", token.lower().partition("@")[0]) if len(key) > 4]


class Graph:
    """Marked tokens of one text with their features, known labels and edges."""

    def __init__(self, text: str):
        self.spans = pattern_spans(text)
        self.places, self.labels, self.features = [], [], []
        self.edges: list[tuple[int, int, int]] = []
        base, done = iter([*self.spans, (len(text) + 1, 0, len(text) + 1)]), 0
        span, last = next(base), {}
        covered: list[tuple[int, int, int]] = []
        for found in MARKED.finditer(text):
            start, end = found.start(), found.end()
            while start > done and not text[start - 1].isspace():
                start -= 1
            token = text[start:end]
            inner = token.strip(EDGES)
            low = start + len(token) - len(token.lstrip(EDGES))
            high = low + len(inner)
            while span[0] < high:
                covered.append(span)
                span = next(base)
            covered = [s for s in covered if s[2] > low]
            i = len(self.places)
            before = text[max(done, start - 40):start].split()[-1:]
            after = text[end:end + 40].split()[:1]
            self.features.append([crc32(f"{k} {v}".encode()) for k, v in enumerate(
                ["", *form(inner), *(shape(w) if MARKED.search(w) else w.lower() for w in before or [""]),
                 *(shape(w) if MARKED.search(w) else w.lower() for w in after or [""])])])
            self.labels.append(covered[0][1] + 1 if covered else 0)
            if i and text[done:start].isspace():
                self.edges.append((i - 1, i, BEFORE))
            keys = likeness(inner)
            self.edges += [(other, i, SKIP) for other in sorted({last[key] for key in keys if key in last})]
            last |= dict.fromkeys(keys, i)
            self.places.append((low, high))
            done = end


def neighbours(graph: Graph) -> np.ndarray:
    """How many neighbours of each label a token has, for each kind of edge."""
    counts = np.zeros((len(graph.labels), len(EDGE_KINDS), LABELS), np.int8)
    for one, other, kind in graph.edges:
        back = AFTER if kind == BEFORE else kind
        for token, by, label in ((other, kind, graph.labels[one]), (one, back, graph.labels[other])):
            counts[token, by, label] = min(counts[token, by, label] + 1, 100)
    return counts


def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "text"):
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            graph = Graph(text)
            if graph.labels:
                # long lists of numbers count no more than other texts
                some = slice(None, None, -(-len(graph.labels) // EXAMPLES))
                around = neighbours(graph).reshape(-1, len(EDGE_KINDS) * LABELS)[some].tolist()
                yield pa.record_batch([
                    pa.array([doc] * len(around), pa.int64()), pa.array(range(len(around)), pa.int64()),
                    pa.array(graph.labels[some], pa.int32()), pa.array(graph.features[some], pa.list_(pa.int64())),
                    pa.array(around, pa.list_(pa.int8()))], ["doc_id", "token", "label", "features", "neighbours"])


class Field:
    """Weights of features and edges.  An edge's weights lie by the label of its first token, then of its second."""

    def __init__(self):
        self.known, self.unary = np.array([-1]), np.zeros((1, LABELS))
        self.pairs = np.zeros((len(EDGE_KINDS), LABELS, LABELS))

    def learn(self, labels: np.ndarray, features: np.ndarray, around: np.ndarray, steps: int = 150, decay: float = 1e-4) -> None:
        """Fit each token's label to its features and its neighbours' labels, all tokens at once."""
        _, which, seen = np.unique(features, return_inverse=True, return_counts=True)
        features = np.where(seen[which].reshape(features.shape) < RARE, -1, features)
        hidden = features.copy()
        hidden[:, 1:4] = -1
        features, labels, around = np.r_[features, hidden], np.r_[labels, labels], np.r_[around, around].astype(float)
        known, ids = np.unique(features, return_inverse=True)
        ids = ids.reshape(features.shape)
        unary, pairs = np.zeros((len(known), LABELS)), np.zeros_like(self.pairs)
        target = np.eye(LABELS)[labels]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (unary, pairs)]
        for step in range(1, steps + 1):
            miss = target - self._chances(unary[ids].sum(1) + np.einsum("nkl,klm->nm", around, pairs))
            up = np.stack([np.bincount(ids.ravel(), np.repeat(miss[:, k], ids.shape[1]), len(known)) for k in range(LABELS)], 1)
            across = np.einsum("nkl,nm->klm", around, miss)
            across += across[[AFTER, BEFORE, SKIP]].transpose(0, 2, 1)  # both ends of an edge share its weights
            for weights, slope, (mean, square) in zip((unary, pairs), (up, across), moments):
                slope = slope / len(labels) - decay * weights
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weights += 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        unary[0] = 0  # that of hidden features
        self.known, self.unary, self.pairs = known, unary, pairs

    def own_scores(self, features: list[list[int]]) -> np.ndarray:
        """What the features of each token say of its label; unknown features say nothing."""
        at = np.searchsorted(self.known, features) % len(self.known)
        return self.unary[np.where(self.known[at] == features, at, 0)].sum(1)

    @staticmethod
    def _chances(scores: np.ndarray) -> np.ndarray:
        chances = np.exp(scores - scores.max(-1, keepdims=True))
        return chances / chances.sum(-1, keepdims=True)

    def beliefs(self, own: np.ndarray, edges: np.ndarray, passes: int = 30) -> np.ndarray:
        """Chance of each label for each token by loopy message passing; exact where edges form no loop.

        ``own`` holds the tokens' own scores, ``edges`` rows of first token, second token and kind.
        """
        if not len(edges):
            return self._chances(own)
        to = np.r_[edges[:, 1], edges[:, 0]]
        source = np.r_[edges[:, 0], edges[:, 1]]
        back = np.r_[np.arange(len(edges)) + len(edges), np.arange(len(edges))]
        weights = np.concatenate([self.pairs[edges[:, 2]], self.pairs[edges[:, 2]].transpose(0, 2, 1)])
        sent = np.zeros((len(to), LABELS))
        for _ in range(passes):
            total = own + np.stack([np.bincount(to, sent[:, k], len(own)) for k in range(LABELS)], 1)
            scores = (total[source] - sent[back])[:, :, None] + weights
            top = scores.max(1)
            new = top + np.log(np.exp(scores - top[:, None]).sum(1))
            new -= new.max(1, keepdims=True)
            change, sent = np.abs(new - sent).max(), (new + sent) / 2
            if change < 1e-6:
                break
        return self._chances(own + np.stack([np.bincount(to, sent[:, k], len(own)) for k in range(LABELS)], 1))

    def further_spans(self, text: str, graph: Graph, least: float) -> list[tuple[int, int, int]]:
        """Spans of tokens beyond the patterns' finds, touching ones of one kind joined."""
        labels = np.array(graph.labels)
        own = self.own_scores(graph.features) + CERTAIN * np.eye(LABELS)[labels] * (labels > 0)[:, None]
        chances = self.beliefs(own, np.array(graph.edges, np.int64).reshape(-1, 3))
        kinds = np.where((labels == 0) & (chances.max(1) >= least), chances.argmax(1), 0)
        spans, joined = [], -2
        for i in np.flatnonzero(kinds).tolist():
            (low, high), kind = graph.places[i], int(kinds[i]) - 1
            if joined == i - 1 and spans[-1][1] == kind and text[spans[-1][2]:low].isspace():
                spans[-1] = spans[-1][0], kind, high
            else:
                spans.append((low, kind, high))
            joined = i
        return spans


def learn_field(docs: DataFrame, sample_docs: int, sample_tokens: int) -> Field:
    """Learn from the marked tokens of about ``sample_docs`` documents, at most ``sample_tokens`` of them."""
    field = Field()
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"))
    n = docs.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000 * sample_docs // max(n, 1))
    rows = known.where(part).mapInArrow(
        examples, "doc_id long, token long, label int, features array<long>, neighbours array<byte>")
    some = rows.orderBy(F.xxhash64("doc_id", "token"), "doc_id", "token", "label").limit(sample_tokens).toArrow()
    if some.num_rows:
        wide = [some[c].combine_chunks().flatten().to_numpy().reshape(some.num_rows, -1) for c in ("features", "neighbours")]
        field.learn(some["label"].to_numpy(), wide[0], wide[1].reshape(-1, len(EDGE_KINDS), LABELS))
    return field


def find_spans(shared: Broadcast[bytes], least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = pickle.loads(shared.value)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

        def named(spans):
            return [{"start": a, "kind": KINDS[k], "end": b} for a, k, b in spans]

        for batch in portions(batches, "text"):
            base, every = [], []
            for text in batch["text"].to_pylist():
                graph = Graph(text)
                more = field.further_spans(text, graph, least) if 0 in graph.labels else []
                base.append(named(graph.spans))
                every.append(named(sorted(graph.spans + more)))
            yield pa.record_batch([batch["doc_id"], pa.array(base, kind), pa.array(every, kind)], ["doc_id", "certain", "spans"])
    return run


def find_personal_data(docs: DataFrame, least: float = 0.9, sample_docs: int = 20_000, sample_tokens: int = 20_000) -> DataFrame:
    """Spans of personal data in ``docs``: doc_id, ``certain`` ones in full form and all ``spans``, a row per row of ``docs``.

    A span has a start, a kind (email, ip, card or phone) and an end, in characters; spans come by start, then kind.
    Certain ones are always among all; further ones have a chance of ``least`` or more.  Null and empty texts have none.
    The field learns from about ``sample_docs`` documents and at most ``sample_tokens`` tokens, 100 of
    one document; tables without any full
    form teach it nothing, and it then adds no spans.
    """
    field = learn_field(docs, sample_docs, sample_tokens)
    span = "array<struct<start: long, kind: string, end: long>>"
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(
        find_spans(share(docs.sparkSession, field), least), f"doc_id long, certain {span}, spans {span}")


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of certain finds of each kind in every document, a digest of them, and all spans."""
    def listed(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(read_documents(spark, base_dir))
    counts = [F.expr(f"CAST(size(filter(certain, s -> s.kind = '{kind}')) AS long) AS n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("certain").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
