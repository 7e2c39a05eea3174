"""Web archives (WARC): write pages, give every record a gzip member of its own, and read records back by offset.

Spark's text writer packs all records of a file into one gzip stream, so a reader has to inflate the file from its
start to reach a record.  The normaliser inflates each such stream once, rewrites every record as its own member and
writes an index of their offsets; a record then costs one short read.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmatch.llm.documents import small, text_bytes
from tillmatch.session import new_work_path, ship_by_value
from tillmatch.sources.tables import read_table

ship_by_value(__name__)

RECORDS_PER_ARCHIVE = 10_000
# Payload of an archive's records; archives are read as a whole, so they must fit into a task's memory.
ARCHIVE_BYTES = 128 << 20
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
MEMBER_SCHEMA = "archive string, record_offset long, record_bytes long, record_id string, member binary"
PAGE_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: Column) -> Column:
    """Base32 of the SHA-1, eight digits at a time because ``conv`` works on 64 bits."""
    part = [F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0") for start in range(1, 40, 10)]
    return F.translate(F.concat(*part), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0, per_archive: int = RECORDS_PER_ARCHIVE,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html), each file one gzip stream.

    Of rows with equal payloads of at least ``revisit_bytes``, those with the largest page_id are responses with the
    payload, the others revisits that name that page.  Null html is an empty payload; rows without an id count as
    the smallest.  Line breaks in a URL are percent-encoded.  A file has at most ``per_archive`` records, and their
    payloads at most ``archive_bytes`` or one longer payload.
    """
    payload = text_bytes("html")
    rows = pages.select("page_id", "url", "html", payload_digest(payload).alias("digest"), F.length(payload).alias("size"))
    repeated = (rows.where(F.col("size") >= revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(small(repeated), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))

    def record_id(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"))

    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id("page_id")), field("WARC-Date", f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        field("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), field("X-Payload-Length", F.col("size")),
        F.when(revisit, field("WARC-Refers-To", record_id("first_id"))),
        F.when(revisit, field("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("Content-Type", "text/html"), field("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))))
    body = F.when(revisit, "").otherwise(F.coalesce("html", F.lit("")))
    # The writer limits a file by records only, so larger pages go to files of their own with fewer records.
    steps = [per_archive]
    while steps[-1] > 1:
        steps.append(max(1, steps[-1] // 10))
    fitting = F.coalesce(*[F.when(F.col("size") <= archive_bytes // n, n) for n in steps], F.lit(1))
    sizes = pages.select(F.length(payload).alias("size"))
    found = {row["n"] for row in sizes.select(fitting.alias("n")).distinct().collect()}
    for n in [per_archive, *(n for n in steps[1:] if n in found)]:
        (rows.where(fitting == n).select(F.concat(head, F.lit("\r\n\r\n"), body))
         .write.mode("error" if n == per_archive else "append")
         .option("compression", "gzip").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", n).text(path))


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Fields by lower-case name, payload and all bytes of each record; broken records raise ``ValueError``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        fields = {name.strip().lower(): value.strip()
                  for name, _, value in (h.decode("utf-8", "replace").partition(":") for h in head[1:])}
        payload = stream.read(int(fields["content-length"]))
        if len(payload) < int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, payload, b"".join(head) + b"\r\n" + payload + b"\r\n\r\n"


def split_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("archive", pa.string()), ("record_offset", pa.int64()), ("record_bytes", pa.int64()),
                        ("record_id", pa.string()), ("member", pa.binary())])
    for batch in batches:
        for archive, content in zip(batch["archive"].to_pylist(), batch["content"]):
            offset, size, rows = 0, 0, []
            for fields, _, record in records(gzip.open(BytesIO(content.as_buffer()))):
                member = gzip.compress(record, 6, mtime=0)
                if member[-1]:
                    member += EMPTY_MEMBER
                rows.append((archive, offset, len(member), fields.get("warc-record-id"), member))
                offset, size = offset + len(member), size + len(member)
                if size > 8 << 20:
                    yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                    size, rows = 0, []
            if rows:
                yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)


def normalise_archives(spark: SparkSession, path: str, out: str) -> None:
    """Rewrite the gzip archives of ``path`` with one member for each record.

    ``out`` gets the folders ``archives``, with one file in a folder for each input file, and ``index``, a table of
    archive, record_offset, record_bytes and record_id.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
             .select(F.regexp_extract("path", r"([^/]+?)(\.warc|\.txt)?\.gz$", 1).alias("archive"), "content"))
    # Spark reads each input file in one task, and persisted rows stay in the task that made them.  A table could be read
    # in other portions, and an archive over two tasks would become two files.
    members = files.mapInArrow(split_members, MEMBER_SCHEMA).persist(StorageLevel.DISK_ONLY)
    # The text writer ends each row with a separator: here the last byte of a member, which is always zero.
    (members.sortWithinPartitions("archive", "record_offset")
     .select("archive", F.expr("substring(member, 1, record_bytes - 1)").cast("string").alias("value"))
     .write.partitionBy("archive").option("lineSep", "\0").option("maxRecordsPerFile", 0).text(f"{out}/archives"))
    members.drop("member").write.parquet(f"{out}/index")
    members.unpersist(blocking=True)


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def page(name: str | None) -> int | None:
        return int(number) if name and (number := name.removeprefix("<urn:page:").removesuffix(">")) else None

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for content, places in zip(batch["content"], batch["places"].to_pylist()):
            data, rows = memoryview(content.as_buffer()), []
            for place in places:
                start = place["record_offset"]
                member = gzip.decompress(data[start:start + place["record_bytes"]])
                (fields, payload, _), = records(BytesIO(member))
                kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
                if kind == "response" and b32encode(sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"payload of {fields['warc-record-id']} doesn't have its digest")
                rows.append((page(fields["warc-record-id"]), int(fields["x-payload-length"]), digest, kind,
                             page(fields.get("warc-refers-to"))))
            yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of normalised archives at the offsets of their index; payloads must match their digests.

    Returns page_id, payload_bytes and payload_digest of the full payload, record_type and refers_to.
    """
    places = (spark.read.parquet(f"{path}/index").groupBy("archive")
              .agg(F.array_sort(F.collect_list(F.struct("record_offset", "record_bytes"))).alias("places")))
    files = (spark.read.format("binaryFile").load(f"{path}/archives")
             .select(F.regexp_extract("path", r"archive=([^/]+)/", 1).alias("archive"), "content"))
    return files.join(places, "archive").select("content", "places").mapInArrow(read_pages, PAGE_SCHEMA)


def archive_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, normalise the archives and list the records read back from them."""
    path = new_work_path(spark, "warc")
    write_archives(read_table(spark, base_dir, "pages"), f"{path}/streams")
    normalise_archives(spark, f"{path}/streams", path)
    return read_archives(spark, path)
