"""Web archives (WARC) with an index that comes first.

Writing gives one index row per record: archive, offset, length, URL and digest. Reading
starts from the index: the rows of the wanted records are sorted by archive and offset,
neighbouring ranges are merged, and only those byte ranges are read.

Each task writes its own archive, under a name of its own, and returns the index rows. Only
the rows of tasks that succeeded reach the index, so a repeated task leaves an archive that
nothing refers to, and no record twice.

A payload of MIN_REVISIT bytes or more that an earlier page already has is stored as a
`revisit` record without payload, which names the digest and the page that holds it.

Defined results: null html is an empty payload; a null URL is written as `urn:page:ID` and read
as null. Line breaks in a URL are written as %0D and %0A. Repeated rows of one page are stored as
often as they come, all in the same way. Pages without an id are left out.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.common import read_table, stored
from rowtide.session import run_folder

MIN_REVISIT = 100
MERGE_GAP = 64 << 10
MAX_RANGE = 8 << 20
INDEX_SCHEMA = "archive string, offset bigint, length bigint, url string, digest string, page_id bigint"
RECORD_SCHEMA = ("page_id bigint, url string, digest string, body binary, record_type string, "
                 "refers_to bigint")


def record_bytes(page: int, url: str | None, body: bytes, digest: str, size: int,
                 refers_to: int | None) -> bytes:
    """One record as a gzip member of its own."""
    kind = "response" if refers_to is None else "revisit"
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": (url or f"urn:page:{page}").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page,
        "Payload-Length": size,
        "Content-Type": "text/html",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = ("http://netpreserve.org/warc/1.1/revisit/"
                                  "identical-payload-digest")
        fields["Refers-To-Page-ID"] = refers_to
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    member = zlib.compressobj(1, zlib.DEFLATED, 31)
    return member.compress(head.encode() + body + b"\r\n\r\n") + member.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of a record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def find_revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest, size and `refers_to`, the first page with the same long payload."""
    body = F.encode(F.coalesce(pages["html"].cast("string"), F.lit("")), "UTF-8")
    found = stored(pages.select(pages["page_id"].cast("bigint"), F.sha2(body, 256).alias("digest"),
                                F.length(body).cast("bigint").alias("size")), "payload-digests")
    # Only digests that several pages share are joined. The stored table lets Spark split the
    # join of a payload that very many pages have.
    firsts = stored(found.where(F.col("size") >= MIN_REVISIT).groupBy("digest")
                    .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "first-pages")
    return found.join(firsts, "digest", "left").select(
        "page_id", "digest", "size",
        F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages (page_id, url, html) below `folder` and return the stored index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        store.create_dir(path, recursive=True)
        offset = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    body = b"" if row["refers_to"] is not None else (row["html"] or "").encode()
                    record = record_bytes(row["page_id"], row["url"], body, row["digest"],
                                          row["size"], row["refers_to"])
                    out.write(record)
                    rows.append((name, offset, len(record), row["url"], row["digest"],
                                 row["page_id"]))
                    offset += len(record)
                types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                columns = zip(*rows, strict=True) if rows else [[]] * len(types)
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["archive", "offset", "length", "url", "digest", "page_id"])

    roles = find_revisits(pages).dropDuplicates(["page_id", "digest"])
    body = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    read = pages.select(pages["page_id"].cast("bigint"), pages["url"].cast("string"),
                        pages["html"].cast("string")).withColumn("digest", F.sha2(body, 256))
    return stored(read.join(roles, ["page_id", "digest"])
                  .select("page_id", "url", "html", "digest", "size", "refers_to")
                  .mapInArrow(run, INDEX_SCHEMA), "archive-index")


def merged_ranges(rows: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Byte ranges (start, end) that cover sorted records (offset, length), and the records."""
    start, end, inside = 0, -1, []
    for offset, length in rows:
        if inside and (offset > end + MERGE_GAP or offset + length - start > MAX_RANGE):
            yield start, end, inside
            inside = []
        if not inside:
            start = offset
        inside.append((offset, length))
        end = offset + length
    if inside:
        yield start, end, inside


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records of the given index rows back from their archives.

    A response has its payload as `body` and the digest of what was read. A revisit has no body;
    its digest and `refers_to` say which payload it stands for (see `resolve_revisits`).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        types = (pa.int64(), pa.string(), pa.string(), pa.binary(), pa.string(), pa.int64())
        for batch in batches:
            by_archive: dict[str, list] = {}
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_archive.setdefault(name, []).append((offset, length))
            for name, wanted in by_archive.items():
                with store.open_input_file(f"{path}/{name}") as file:
                    for start, end, inside in merged_ranges(wanted):
                        data = file.read_at(end - start, start)
                        rows = []
                        for offset, length in inside:
                            fields, body = parse_record(data[offset - start:offset - start + length])
                            page, url = int(fields["Page-ID"]), fields["WARC-Target-URI"]
                            refers = fields.get("Refers-To-Page-ID")
                            digest = hashlib.sha256(body).hexdigest() if refers is None \
                                else fields["WARC-Payload-Digest"].partition(":")[2]
                            rows.append((page, None if url == f"urn:page:{page}" else url, digest,
                                         body if refers is None else None, fields["WARC-Type"],
                                         None if refers is None else int(refers)))
                        yield pa.record_batch(
                            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                            names=["page_id", "url", "digest", "body", "record_type", "refers_to"])

    # The index is small beside the archives, so the number of tasks follows from the bytes to read.
    size = index.agg(F.sum("length")).first()[0] or 0
    part = F.floor(F.col("offset") / MAX_RANGE)
    return (index.select("archive", "offset", "length").repartition(size // MAX_RANGE + 1, "archive", part)
            .sortWithinPartitions("archive", "offset").mapInArrow(run, RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, column: str) -> DataFrame:
    """Give each revisit the `column` of the response that holds its payload; null if that is missing."""
    payload = ["refers_to", "digest"]
    wanted = records.where("refers_to is not null").select(*payload).distinct()
    held = stored(records.where("refers_to is null")
                  .select(F.col("page_id").alias("refers_to"), "digest", F.col(column).alias("_held"))
                  .join(wanted, payload, "left_semi").dropDuplicates(payload), "revisited-payloads")
    own = F.when(F.col("refers_to").isNull(), F.col(column)).otherwise(F.col("_held"))
    return records.join(held, payload, "left").select(
        *[own.alias(c) if c == column else F.col(c) for c in records.columns])


def read_pages(index: DataFrame, folder: str) -> DataFrame:
    """page_id, url and html of the given index rows, which must include the pages they refer to."""
    records = stored(read_records(index, folder), "archive-records")
    return resolve_revisits(records, "body").select("page_id", "url", F.decode("body", "UTF-8").alias("html"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page of the table, then read all records back."""
    folder = f"{run_folder(spark, 'web-archive')}/archives"
    records = read_records(write_archives(read_table(spark, sf_dir, "pages"), folder), folder)
    records = stored(records.select(
        "page_id", "digest", "record_type", "refers_to",
        F.octet_length("body").cast("bigint").alias("payload_bytes")), "archived-pages")
    return resolve_revisits(records, "payload_bytes").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
