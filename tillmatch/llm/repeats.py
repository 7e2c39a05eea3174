"""Remove long passages that occur more than once, wherever they start.

Equal strings must meet to be compared.  Each window of ``size`` bytes belongs to the anchor with the smallest hash
among the 16-byte strings within it, so equal windows have equal anchors.  Neighbouring windows of one anchor form a
stretch.  A hash of each stretch tells copies apart from others without moving any text: a stretch that occurs twice is
repeated as a whole.  Only different stretches with one anchor are compared, and the bytes of each travel once.

Comparison works on Burrows-Wheeler transforms.  Stretches are transformed in small shards; the transforms are then
interleaved, and each pass over the interleave sorts the suffixes by two more bytes without looking at the texts.
Suffixes that are not told apart within ``size`` bytes share a prefix of that length: a repeated string.

Stretches are first cut down to windows whose hash occurs again, so that surroundings found once are not compared.  A
passage that very many texts quote gives its anchors as many different stretches as it has surroundings; these are cut
down by a shuffle of the hashes, before they meet in one task.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillmatch.llm.documents import portions, read_documents, text_bytes, written
from tillmatch.session import new_work_path, ship_by_value

ship_by_value(__name__)

SIZE = 200
ANCHOR = 16
PLACE = np.uint64((1 << 24) - 1)
SHARD_BYTES = 1 << 18
MERGED_BYTES = 4 << 20
# Anchors with more different stretches than this have them cut down before they are compared.
CROWD = 10_000
HASH_BASE = 0x9E3779B97F4A7C15


def stretches(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each stretch of a text, and whether it may repeat within itself.

    Windows that are equal have their first anchor at the same distance, so a stretch with one place for the first
    anchor of all its windows has no two equal ones.
    """
    if len(text) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    word = text.astype(np.uint64)
    for step in (1, 2, 4):
        word = word[:-step] | word[step:] << np.uint64(8 * step)
    hashed = word[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (word[8:] + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F)
    hashed = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    place = np.arange(len(hashed), dtype=np.uint64) & PLACE
    span, reach, least = size - ANCHOR + 1, 1, hashed & ~PLACE | place
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    windows = len(text) - size + 1
    least = np.minimum(least[:windows], least[span - reach:span - reach + windows])
    anchor = least & ~PLACE
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    end = np.r_[first[1:], windows]
    # Places start from zero every 16 MiB; a stretch across such a bound is looked at anyway.
    moves = (least[first] != least[end - 1]) | (first >> 24 != end + size >> 24)
    return anchor[first].view(np.int64), first, end - first, moves


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts, which go through several shuffles."""
    for batch in portions(batches, "bytes"):
        packed = [pa.compress(t.as_buffer(), "zstd", asbytes=True) for t in batch["bytes"]]
        yield pa.record_batch([batch["row"], batch["doc_id"], pc.binary_length(batch["bytes"]).cast("int64"),
                               pa.array(packed, pa.binary())], ["row", "doc_id", "n_bytes", "packed"])


def unpack(batch: pa.RecordBatch) -> list[bytes]:
    return [pa.decompress(t.as_buffer(), n, "zstd", asbytes=True)
            for t, n in zip(batch["packed"], batch["n_bytes"].to_pylist())]


def find_anchors(size: int):
    """All stretches with their anchors, and a hash of the whole stretch as ``digest``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "packed", 2 << 20):
            texts = unpack(batch)
            found = [stretches(np.frombuffer(text, np.uint8), size) for text in texts]
            row = np.repeat(batch["row"].to_numpy(), [len(f[0]) for f in found])
            digest = np.array([xxh3_64_intdigest(text[a:b]) for text, (_, first, windows, _) in zip(texts, found)
                               for a, b in zip(first.tolist(), (first + windows + size - 1).tolist())], np.uint64).view(np.int64)
            anchor, first, windows, moves = map(np.concatenate, zip(*found))
            yield pa.record_batch(list(map(pa.array, (anchor, digest, row, first, windows, moves))),
                                  ["anchor", "digest", "row", "first", "windows", "moves"])
    return run


def cut_stretches(size: int):
    """The bytes of the stretches at the given places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "packed", 1 << 20):
            rows = [(place["anchor"], place["digest"], text[place["first"]:place["first"] + place["windows"] + size - 1])
                    for text, places in zip(unpack(batch), batch["places"].to_pylist()) for place in places]
            yield pa.record_batch(list(map(pa.array, zip(*rows), [pa.int64(), pa.int64(), pa.binary()])), ["anchor", "digest", "bytes"])
    return run


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of texts that each end in a mark of its own, and the place of each suffix.

    Marks are 0 in the transform, bytes are one higher than in the text.
    """
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    joined[ends] = 0
    rank = joined + len(ends)
    rank[ends] = np.arange(len(ends))
    reach = 1
    while True:
        follow = np.r_[rank[reach:], np.zeros(min(reach, len(rank)), np.int64)][:len(rank)]
        both = rank * (len(rank) + 257 + len(ends)) + follow
        order = np.argsort(both)
        steps = np.r_[0, np.cumsum(both[order][1:] != both[order][:-1])]
        rank = np.empty_like(rank)
        rank[order] = steps
        if steps[-1] == len(rank) - 1:
            return joined[order - 1].astype(np.uint8 if joined.max() < 256 else np.uint16), order
        reach *= 2


def repeated_starts(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Where strings of ``size`` bytes start in each text that start anywhere else in the texts, too."""
    shards, held = [[]], 0
    for text in texts:
        if held > SHARD_BYTES:
            shards.append([])
            held = 0
        shards[-1].append(text)
        held += len(text)
    parts = [transform(shard) for shard in shards]
    kind = np.int32 if sum(len(t) + 1 for t in texts) < 1 << 31 else np.int64
    symbols, back, place, rows = [], [], [], 0
    for shard_symbols, suffixes in parts:
        longer = np.empty(len(suffixes), kind)
        longer[np.argsort(shard_symbols, kind="stable")] = np.arange(rows, rows + len(suffixes))
        symbols.append(shard_symbols)
        back.append(longer)
        place.append(suffixes + rows)
        rows += len(suffixes)
    symbols, back, place = map(np.concatenate, (symbols, back, place))
    # Rows of the interleave, in groups that agree so far.  A suffix alone in its group stays alone when a byte goes
    # before it, so each pass goes on with the others only.  Sorting by a pair of bytes costs little more than by one.
    at, group = np.arange(rows, dtype=kind), np.zeros(rows, kind)
    second, n_symbols = symbols[back], int(symbols.max()) + 1
    pairs = second.astype(np.uint16 if n_symbols <= 256 else np.uint32) * n_symbols + symbols
    pairs[(symbols == 0) | (second == 0)] = 0
    for before_row, longer in [(symbols, back)] * (size % 2) + [(pairs, back[back])] * (size // 2):
        byte = before_row[at]
        order = np.argsort(byte, kind="stable")[np.count_nonzero(byte == 0):]
        byte, before = byte[order], group[order]
        same = (byte[1:] == byte[:-1]) & (before[1:] == before[:-1])
        new = np.r_[True, ~same][:len(order)]
        tied = ~new
        tied[:-1] |= same
        at, group = longer[at[order[tied]]], np.cumsum(new, dtype=kind)[tied]
    found = np.sort(place[at])
    bounds = np.r_[0, np.cumsum([len(t) + 1 for t in texts])]
    cuts = np.searchsorted(found, bounds)
    return [found[a:b] - at for a, b, at in zip(cuts, cuts[1:], bounds)]


def window_hashes(texts: list[bytes], size: int) -> list[np.ndarray]:
    """A polynomial hash of each window of each text; equal windows have equal hashes."""
    longest = max(map(len, texts), default=0)
    up, down = (np.cumprod(np.full(longest, base, np.uint64)) for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64)))
    hashed = []
    for text in texts:
        sums = np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * up[:len(text)])
        windows = sums[size - 1:].copy()
        windows[1:] -= sums[:-size]
        hashed.append((windows * down[:len(windows)]).view(np.int64))
    return hashed


def repeated_windows(texts: list[bytes], size: int) -> list[np.ndarray]:
    """As ``repeated_starts``, with only those parts of the texts compared whose windows have a hash that occurs again."""
    hashed = window_hashes(texts, size)
    bounds = np.cumsum([0, *map(len, hashed)])
    _, which, n = np.unique(np.concatenate(hashed), return_inverse=True, return_counts=True)
    again = np.flatnonzero(n[which] > 1)
    text_of = np.searchsorted(bounds, again, "right") - 1
    first = np.flatnonzero(np.diff(again, prepend=-2) + np.diff(text_of, prepend=-1) > 1)
    pieces: dict[bytes, list[tuple[int, int]]] = {}
    lows = again[first] - bounds[text_of[first]]
    for i, low, windows in zip(text_of[first].tolist(), lows.tolist(), np.diff(first, append=len(again)).tolist()):
        pieces.setdefault(texts[i][low:low + windows + size - 1], []).append((i, low))
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for (piece, places), starts in zip(pieces.items(), repeated_starts(list(pieces), size) if pieces else []):
        if len(places) > 1:
            starts = np.arange(len(piece) - size + 1)
        for i, low in places:
            found[i].append(starts + low)
    return [np.sort(np.concatenate(f)) if f else np.zeros(0, np.int64) for f in found]


def compare(size: int):
    """Runs of repeated windows in stretches that come in the order of their anchors."""
    def flush(rows, merge=True):
        starts = repeated_windows([r[2] for r in rows], size) if merge else [[]] * len(rows)
        for (anchor, digest, text, copies), found in zip(rows, starts):
            if copies > 1:
                found = np.arange(len(text) - size + 1)
            if len(found):
                first = np.r_[True, np.diff(found) > 1]
                yield anchor, digest, [{"low": int(a), "high": int(b) + size} for a, b in zip(found[first], found[np.r_[first[1:], True]])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(out: list) -> pa.RecordBatch:
            spans = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
            return pa.record_batch(list(map(pa.array, zip(*out), [pa.int64(), pa.int64(), spans])), ["anchor", "digest", "spans"])

        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("anchor", "digest", "bytes", "copies"))))
        waiting, held = [], 0
        for _, same in groupby(rows, lambda row: row[0]):
            same = list(same)
            if len(same) == 1 and same[0][3] > 1:
                out = list(flush(same, merge=False))
            else:
                waiting += same
                held += sum(len(r[2]) for r in same)
                out = []
                if held > MERGED_BYTES:
                    out, waiting, held = list(flush(waiting)), [], 0
            if out:
                yield batch_of(out)
        if waiting and (out := list(flush(waiting))):
            yield batch_of(out)
    return run


def hash_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "bytes", 1 << 18):
            hashed = window_hashes(batch["bytes"].to_pylist(), size)
            sizes = [len(h) for h in hashed]
            yield pa.record_batch([pa.array(np.concatenate(hashed)), pa.array(np.repeat(batch["stretch"].to_numpy(), sizes)),
                                   pa.array(np.concatenate([np.arange(n) for n in sizes]))], ["window", "stretch", "place"])
    return run


def cut_pieces(size: int):
    """The parts of stretches that the windows at the given places cover, one for each run of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "bytes", 1 << 20):
            rows = []
            for anchor, whole, text, places in zip(*(batch[c].to_pylist() for c in ("anchor", "digest", "bytes", "places"))):
                places = np.sort(places)
                for found in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
                    part = text[found[0]:found[-1] + size]
                    rows.append((anchor, whole, int(found[0]), xxh3_64_intdigest(part) - (1 << 63), part))
            yield pa.record_batch(list(map(pa.array, zip(*rows), [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()])),
                                  ["anchor", "whole", "low", "digest", "bytes"])
    return run


def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "packed", 2 << 20):
        rows = []
        for text, spans in zip(unpack(batch), batch["spans"].to_pylist()):
            runs = []
            for low, high in sorted((s["low"], s["high"]) for s in spans or []):
                if runs and low <= runs[-1]["high"]:
                    runs[-1]["high"] = max(runs[-1]["high"], high)
                else:
                    runs.append({"low": low, "high": high})
            kept = b"".join([text[a:b] for a, b in zip([0, *[r["high"] for r in runs]], [*[r["low"] for r in runs], len(text)])])
            rows.append((len(text), len(text) - len(kept), runs, kept))
        spans = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
        yield pa.record_batch([batch["doc_id"], *map(pa.array, zip(*rows), [pa.int64(), pa.int64(), spans, pa.binary()])],
                              ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def repeated_spans(stretches: DataFrame, size: int) -> DataFrame:
    """Repeated ``spans`` of stretches (anchor, digest, bytes, copies), all those of an anchor compared with each other."""
    return (stretches.select("anchor", "digest", "bytes", "copies").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare(size), "anchor long, digest long, spans array<struct<low:long,high:long>>"))


def crowded_spans(stretches: DataFrame, size: int) -> DataFrame:
    """As ``repeated_spans``, for anchors with so many different stretches that most of their bytes must go first."""
    stretches = written(stretches.withColumn("stretch", F.monotonically_increasing_id()))
    windows = written(stretches.select("stretch", "bytes").mapInArrow(
        hash_windows(size), "window long, stretch long, place long"))
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    places = windows.join(again, "window", "left_semi").groupBy("stretch").agg(F.collect_list("place").alias("places"))
    pieces = written(stretches.join(places, "stretch").select("anchor", "digest", "bytes", "places").mapInArrow(
        cut_pieces(size), "anchor long, whole long, low long, digest long, bytes binary"))
    different = pieces.groupBy("anchor", "digest").agg(F.max("bytes").alias("bytes"), F.count("*").alias("copies"))
    spans = pieces.select("anchor", "whole", F.col("low").alias("start"), "digest").join(
        repeated_spans(different, size), ["anchor", "digest"])
    moved = F.transform("spans", lambda s: F.struct((s.low + F.col("start")).alias("low"), (s.high + F.col("start")).alias("high")))
    return spans.select("anchor", F.col("whole").alias("digest"), moved.alias("spans"))


def repeated_places(rows: DataFrame, repeated: DataFrame, size: int, crowd: int) -> DataFrame:
    """Repeated ``spans`` of each ``row``, from the stretches whose anchor occurs again."""
    # copies are counted before anything meets under its anchor, so a stretch of very many texts is one row there
    different = written(repeated.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.max("moves").alias("moves"), F.min(F.struct("row", "first", "windows")).alias("place")))
    compared = different.groupBy("anchor").agg(F.count("*").alias("n"), F.max("moves").alias("moves")).where("n > 1 OR moves")
    places = written(different.join(compared.select("anchor", "n"), "anchor").groupBy("place.row").agg(F.collect_list(
        F.struct("anchor", "digest", "place.first", "place.windows", (F.col("n") > crowd).alias("crowded"))).alias("places")))
    free_shuffles(rows.sparkSession)

    def cut(flag: bool) -> DataFrame:
        some = places.select("row", F.filter("places", lambda p: p["crowded"] == flag).alias("places")).where(F.size("places") > 0)
        return (rows.select("row", "n_bytes", "packed").join(some, "row")
                .mapInArrow(cut_stretches(size), "anchor long, digest long, bytes binary").withColumn("copies", F.lit(1)))

    found = repeated_spans(cut(False), size)
    if not places.where(F.exists("places", lambda p: p["crowded"])).isEmpty():
        found = found.unionAll(crowded_spans(cut(True), size))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), (F.col("place.windows") + size - 1).alias("high")))
    found = found.unionAll(different.where("copies > 1").select("anchor", "digest", whole.alias("spans")))
    return (repeated.select("anchor", "digest", "row", "first").join(found, ["anchor", "digest"])
            .select("row", F.explode("spans").alias("span"), "first").groupBy("row")
            .agg(F.collect_list(F.struct((F.col("first") + F.col("span.low")).alias("low"),
                                         (F.col("first") + F.col("span.high")).alias("high"))).alias("spans")))


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of tables that are written and no longer in use; it does so when it finds garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def remove_repeats(docs: DataFrame, size: int = SIZE, crowd: int = CROWD) -> DataFrame:
    """Cut every byte out of ``docs`` that lies in a string of ``size`` bytes which starts anywhere else, too.

    Returns doc_id, n_bytes, n_removed, the removed runs ``spans`` and the bytes ``kept``, one row per row of
    ``docs``.  Rows that repeat count as copies of each other.  Null texts are empty; texts shorter than ``size``
    stay whole.  A removed run may end within a character.  ``crowd`` changes the plan, never the result.
    """
    spark = docs.sparkSession
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_bytes().alias("bytes"))
                   .mapInArrow(pack, "row long, doc_id long, n_bytes long, packed binary"))
    path = new_work_path(spark, "anchors")
    rows.select("row", "n_bytes", "packed").mapInArrow(
        find_anchors(size), "anchor long, digest long, row long, first long, windows long, moves boolean").write.parquet(path)
    anchors = spark.read.parquet(path)
    # most anchors occur once and go no further
    again = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.max("moves").alias("moves")).where("n > 1 OR moves")
    repeated = written(anchors.join(again.select("anchor"), "anchor", "left_semi"))
    delete_folder(spark, path)
    spans = written(repeated_places(rows, repeated, size, crowd))
    free_shuffles(spark)
    return rows.join(spans, "row", "left").select("doc_id", "n_bytes", "packed", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, spans array<struct<low:long,high:long>>, kept binary")


def remove_repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and runs that repeated passages take from every document, with a digest of what is left."""
    return remove_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
