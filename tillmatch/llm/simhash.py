"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits are linked, directly or in chains.

The search for close fingerprints follows the pigeonring principle.  Cut the 64 bits into a ring of segments, one
more than the bits that may differ.  If two fingerprints are close, some segment starts a chain in which the
differences summed over the first j segments never exceed j times the average budget of a segment.  The first
segment of such a chain is then equal and the first two differ in at most one bit, so both together make a key of
about 26 bits: every fingerprint goes to its own key and, as a visitor, to the keys that lack one set bit of the
second segment.  Pairs that meet under a key are checked against the budgets of the longer chains, the last of
which is the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.llm.components import connected_components
from tillmatch.llm.documents import text_key, keep_one, portions, read_documents, text_bytes
from tillmatch.session import cut_lineage, ship_by_value

ship_by_value(__name__)

BITS = 64
SEED = 42
# Groups under one key up to this size are compared pair by pair, larger ones by removing what is already linked.
SMALL_GROUP = 32
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """XXH64 of every run of ``length`` words, or of the whole sequence if it is shorter."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= length:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-length] + 1]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[length - 1:].tolist())]


def fingerprints(hashes: list[list[int]]) -> np.ndarray:
    """One fingerprint for each list: a bit is set if it is set in over half of the hashes."""
    counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
    flat = np.fromiter((h for one in hashes for h in one), np.uint64, counts.sum()).view(np.uint8).reshape(-1, 8)
    owner = np.repeat(np.arange(len(hashes)) * 256, counts)
    result = np.zeros((len(hashes), 8), np.uint8)
    for byte in range(8):
        seen = np.bincount(owner + flat[:, byte], minlength=256 * len(hashes)).reshape(-1, 256)
        result[:, byte] = np.packbits(2 * (seen @ BYTE_BITS) > counts[:, None], axis=1, bitorder="little")[:, 0]
    return result.view(np.uint64)[:, 0]


def fingerprint_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "bytes", 4 << 20):
            prints = fingerprints([shingle_hashes(t.as_buffer().to_pybytes(), length) for t in batch["bytes"]])
            yield pa.record_batch([batch["doc_id"], batch["text_key"], pa.array(prints.view(np.int64))],
                                  ["doc_id", "text_key", "fingerprint"])
    return run


def ring(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and width of each segment, the first widths one bit larger where 64 doesn't divide evenly."""
    parts = max_distance + 1
    widths = np.full(parts, BITS // parts)
    widths[:BITS % parts] += 1
    return np.r_[0, np.cumsum(widths)[:-1]], widths


def turned(prints: np.ndarray, start: int) -> np.ndarray:
    """Rotate fingerprints so that bit ``start`` becomes the highest."""
    left, right = np.uint64(start), np.uint64((BITS - start) % BITS)
    return (prints << left) | (prints >> right) if start else prints


def meeting_keys(max_distance: int):
    """Send each fingerprint to the keys under which it may meet a close one."""
    starts, widths = ring(max_distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            for segment, start in enumerate(starts):
                second = widths[(segment + 1) % len(widths)]
                rest = np.uint64(BITS - widths[segment] - second)
                own = turned(prints, start) >> rest
                keys, who, visitor = [own], [prints], [np.zeros(len(own), bool)]
                for bit in range(second):
                    flag = np.uint64(1 << bit)
                    has = (own & flag) > 0
                    keys.append(own[has] ^ flag)
                    who.append(prints[has])
                    visitor.append(np.ones(has.sum(), bool))
                keys = np.concatenate(keys)
                yield pa.record_batch(
                    [pa.array(np.full(len(keys), segment, np.int8)), pa.array(keys.view(np.int64)),
                     pa.array(np.concatenate(who).view(np.int64)), pa.array(np.concatenate(visitor))],
                    ["segment", "key", "fingerprint", "visitor"])
    return run


def within_budgets(one: np.ndarray, other: np.ndarray, segment: np.ndarray, max_distance: int) -> np.ndarray:
    """Whether the differences of each pair keep the budget of every chain from ``segment`` on."""
    starts, widths = ring(max_distance)
    fits = np.ones(len(one), bool)
    for first in np.unique(segment):
        at = np.flatnonzero(segment == first)
        differing, length = turned(one[at] ^ other[at], starts[first]), 0
        for j in range(1, len(widths) + 1):
            length += int(widths[(first + j - 1) % len(widths)])
            close = np.bitwise_count(differing >> np.uint64(BITS - length)) <= j * max_distance // len(widths)
            fits[at[~close]] = False
            at, differing = at[close], differing[close]
    return fits


def linked_sets(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Members of a large group with one they are linked to; what is linked is not compared again."""
    rest = np.unique(prints)
    while len(rest):
        head, rest = rest[0], rest[1:]
        frontier = [head]
        while frontier and len(rest):
            close = np.bitwise_count(rest ^ frontier.pop()) <= max_distance
            if close.any():
                yield rest[close], head
                frontier.extend(rest[close])
                rest = rest[~close]


def forest(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as hold the same fingerprints together."""
    nodes, ends = np.unique(np.r_[one, other], return_inverse=True)
    a, b = ends[:len(one)], ends[len(one):]
    head = np.arange(len(nodes))
    while True:
        low, new = np.minimum(head[a], head[b]), head.copy()
        np.minimum.at(new, head[a], low)
        np.minimum.at(new, head[b], low)
        new = new[new]
        if (new == head).all():
            break
        head = new
    joined = head != np.arange(len(nodes))
    return nodes[joined], nodes[head[joined]]


def close_pairs(max_distance: int):
    """Link close fingerprints that meet under a key; batches come sorted by segment and key."""
    def links(segment, key, prints, visitor):
        start = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (segment[1:] != segment[:-1])])
        size = np.diff(np.r_[start, len(key)])
        group = np.repeat(np.arange(len(start)), size)
        one, other = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for g in np.flatnonzero(size > SMALL_GROUP):
            for members, head in linked_sets(prints[start[g]:start[g] + size[g]], max_distance):
                one.append(members)
                other.append(np.full(len(members), head))
        at = np.flatnonzero(size[group] <= SMALL_GROUP)
        for step in range(1, SMALL_GROUP):
            at = at[at + step < len(group)]
            at = at[group[at] == group[at + step]]
            if not len(at):
                break
            pair = at[(~(visitor[at] & visitor[at + step])) & (prints[at] != prints[at + step])]
            pair = pair[within_budgets(prints[pair], prints[pair + step], segment[pair], max_distance)]
            one.append(prints[pair])
            other.append(prints[pair + step])
        return forest(np.concatenate(one), np.concatenate(other))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def columns(table):
            return (table["segment"].to_numpy(), table["key"].to_numpy(),
                    table["fingerprint"].to_numpy().view(np.uint64), table["visitor"].to_numpy(zero_copy_only=False))

        def out(parts):
            one, other = links(*parts)
            return pa.record_batch([pa.array(one.view(np.int64)), pa.array(other.view(np.int64))], ["a", "b"])

        held: list[list[np.ndarray]] = []
        for batch in batches:
            part = columns(batch)
            if not len(part[0]):
                continue
            last = np.flatnonzero((part[1] != part[1][-1]) | (part[0] != part[0][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if held and (cut or (held[-1][1][-1], held[-1][0][-1]) != (part[1][0], part[0][0])):
                held.append([x[:cut] for x in part])
                yield out([np.concatenate(x) for x in zip(*held)])
                held = []
            elif cut:
                yield out([x[:cut] for x in part])
            held.append([x[cut:] for x in part])
        if held:
            yield out([np.concatenate(x) for x in zip(*held)])
    return run


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that hold together all distinct ``fingerprint`` values within ``max_distance`` bits."""
    if not 2 <= max_distance < 16:
        raise ValueError("max_distance must be from 2 to 15")
    keyed = prints.mapInArrow(meeting_keys(max_distance), "segment byte, key long, fingerprint long, visitor boolean")
    return (keyed.repartition("segment", "key").sortWithinPartitions("segment", "key")
            .mapInArrow(close_pairs(max_distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits, over any number of links.

    Words are runs of bytes other than ASCII whitespace, with A-Z lower-cased.  Returns doc_id, text_key, fingerprint
    (a long) and component_id, the smallest ``doc_id`` of the group; one row per row of ``docs``.  Texts without
    words, null ones included, have fingerprint zero and form a group with all that lies near zero.  A group in which
    no row has an id has a null ``component_id``.
    """
    rows = docs.select("doc_id", text_key().alias("text_key"), text_bytes().alias("bytes"))
    rows = cut_lineage(rows.mapInArrow(fingerprint_rows(shingle_words), "doc_id long, text_key long, fingerprint long"))
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    heads = connected_components(fingerprint_links(prints.select("fingerprint"), max_distance))
    linked = cut_lineage(prints.join(heads, F.col("node") == F.col("fingerprint")).select("fingerprint", "head", "first_id"))
    smallest = linked.groupBy("head").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "head").select("fingerprint", "component_id")
    named = prints.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return rows.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest ``doc_id``."""
    found = near_duplicates(docs, shingle_words, max_distance)
    members = found.select("doc_id", "text_key", F.col("component_id").alias("group"),
                           F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    return keep_one(docs, cut_lineage(members))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(read_documents(spark, base_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
