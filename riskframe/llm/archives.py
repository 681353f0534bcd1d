"""Keep web pages in WARC archives whose records can be read one by one.

Spark's text writer compresses each file as a whole, as many exporters do, so
no record can be read without all that stand before it.  Such a file is inflated
once, as a stream, and each record is written anew as a gzip member of its own.
A sidecar index gives the place of every record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.components import small_or_shuffled, stored

#: Payloads from this size on are kept once; pages with an equal one refer to it.
MIN_SHARED = 1000
#: Compressed bytes that one task reads, index rows handed on at once, and bytes copied at once.
READ_BYTES = 16 << 20
INDEX_ROWS = 10_000
COPY_BYTES = 1 << 20
LINE = "\r\n"
INDEX = "file string, offset long, length long, record_type string, record_id string, target_uri string"
RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def fields_of(lines: list[tuple[str, Column]], first: str) -> Column:
    """A block of header lines with an empty one at its end; fields without a value are left out."""
    shown = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in lines]
    return F.concat(F.concat_ws(LINE, F.lit(first), *shown), F.lit(LINE * 2))


def page_records(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_shared: int = MIN_SHARED
) -> DataFrame:
    """Return each page as a WARC record, text without the empty lines that end it, in `value`.

    Of pages with equal payloads of `min_shared` bytes or more, the one with the largest id is a response, and the others
    are revisits that refer to it and hold no payload.  Rows that share that id and payload are all responses.  A null
    payload is empty; a null id comes before all others and is named by an empty string.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).alias("payload")
    number = F.col(id_col).alias("id")
    source = pages.select(number, F.col(url_col).alias("url"), payload).withColumn("digest", F.sha1("payload"))

    large = stored(source.where(F.octet_length("payload") >= min_shared).select("id", "digest"), "digests")
    newest = large.groupBy("digest").agg(F.max("id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n")
    older = large.join(small_or_shuffled(newest), "digest").where("id IS NULL OR id < newest").distinct()
    older = small_or_shuffled(stored(older.select(F.col("id").alias("of"), F.col("digest").alias("same"), "newest"), "revisits"))
    source = source.join(older, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left")

    revisit = F.col("newest").isNotNull()
    http = fields_of(
        [("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length("payload"))], "HTTP/1.1 200 OK"
    )
    name = lambda at: F.concat(F.lit("<urn:page:"), F.coalesce(at.cast("string"), F.lit("")), F.lit(">"))
    # White space in an address would end its header line.
    url = F.regexp_replace("url", r"\s", "%20")
    size = F.octet_length("http") + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    warc = fields_of(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", name(F.col("id"))),
            ("WARC-Date", F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            ("WARC-Target-URI", url),
            ("WARC-Refers-To", F.when(revisit, name(F.col("newest")))),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("Content-Type", F.lit("application/http; msgtype=response")),
            ("Content-Length", size),
        ],
        "WARC/1.1",
    )
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    return source.withColumn("http", http).select(F.concat(warc, "http", body).alias("value"))


def write_archives(pages: DataFrame, folder: str, **columns: str) -> DataFrame:
    """Write pages as archives under `folder`, which all executors share, and return their index."""
    records = page_records(pages, **columns)
    records.write.options(compression="gzip", lineSep=LINE * 2).text(f"{folder}/streams")
    return normalise_archives(pages.sparkSession, f"{folder}/streams", f"{folder}/archives")


def open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path in it."""
    if address.startswith("file:"):
        address = "/" + address.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), address) if address.startswith("/") else fs.FileSystem.from_uri(address)


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next header lines as they are, and their fields by lower-case name; empty at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    lines = [line]
    while line not in (b"\r\n", b"\n", b""):
        line = stream.readline()
        lines.append(line)
    pairs = (text.decode("utf-8", "replace").partition(":") for text in lines[1:-1])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in pairs}


def normalised_members(stream: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Write each record of an inflated stream as its own gzip member; yield offset, length and header fields."""
    while True:
        head, fields = read_head(stream)
        if not head:
            return
        if not head.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {head[:40]!r}")
        offset, packer = target.tell(), zlib.compressobj(wbits=31)
        target.write(packer.compress(head))
        left = int(fields["content-length"])
        while left:
            part = stream.read(min(left, COPY_BYTES))
            if not part:
                raise EOFError(f"record {fields.get('warc-record-id')} is cut off")
            target.write(packer.compress(part))
            left -= len(part)
        target.write(packer.compress(LINE.encode() * 2) + packer.flush())
        yield offset, target.tell() - offset, fields


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite gzip-compressed WARC files with a member for each record, and return their index.

    `source` holds `.gz` files, compressed as a whole or not.  The new archives stand in `target`, and beside them, in
    `target`/index, the index: `file, offset, length, record_type, record_id, target_uri`.  Files are named anew by each
    attempt of a task, so what a lost executor leaves behind is in no index.
    """
    goal, folder = open_folder(target)
    goal.create_dir(folder)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            files, at = open_folder(path)
            out, folder = open_folder(target)
            name = f"{at.rsplit('/', 1)[-1].partition('.')[0]}-{uuid4().hex}.warc.gz"
            rows: list[tuple[str | int | None, ...]] = []
            with files.open_input_stream(at, compression=None) as packed, out.open_output_stream(f"{folder}/{name}", compression=None) as new:
                for offset, length, fields in normalised_members(io.BufferedReader(gzip.GzipFile(fileobj=packed), COPY_BYTES), new):
                    kept = (fields.get(field) for field in ("warc-type", "warc-record-id", "warc-target-uri"))
                    rows.append((name, offset, length, *kept))
                    if len(rows) == INDEX_ROWS:
                        yield table_of(rows, INDEX)
                        rows = []
            yield table_of(rows, INDEX)

    paths = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    paths.mapInArrow(rewrite, INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index")


def table_of(rows: list[tuple[str | int | bytes | None, ...]], schema: str) -> pa.RecordBatch:
    """Rows as a batch with the columns of a schema."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds[kind]) for values, (_, kind) in zip(columns, names, strict=True)], [name for name, _ in names]
    )


def read_record(member: bytes, with_payload: bool) -> tuple[str | int | bytes | None, ...]:
    """What `RECORD` names of one gzip member.

    Digest and size are worked out from the payload; a revisit has only those that its headers give.
    """
    stream = io.BytesIO(zlib.decompress(member, 31))
    _, warc = read_head(stream)
    _, http = read_head(stream)
    names = [warc.get(name) for name in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
    if warc["warc-type"] == "revisit":
        return *names, warc["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"]), None
    payload = stream.read(int(http["content-length"]))
    return *names, hashlib.sha1(payload).hexdigest(), len(payload), payload if with_payload else None


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that an index lists from the archives in `folder`.

    Returns `record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes, payload`.  Any rows of an index
    will do, so single records can be read without the rest.  Large archives are read by several tasks.
    """
    total = index.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, at = open_folder(folder)
        name, archive = None, None
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                if row["file"] != name:
                    name, archive = row["file"], files.open_input_file(f"{at}/{row['file']}")
                rows.append(read_record(archive.read_at(row["length"], row["offset"]), with_payload))
                size += rows[-1][5] if with_payload else 0
                if size > COPY_BYTES:
                    yield table_of(rows, RECORD)
                    rows, size = [], 0
            yield table_of(rows, RECORD)

    places = index.select("file", "offset", "length").repartition(total // READ_BYTES + 1, "file", F.floor(F.col("offset") / READ_BYTES))
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
