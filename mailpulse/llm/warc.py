"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``
work on folders of ``.warc.gz`` files with one gzip member per record, anywhere that
Arrow's file systems reach (``file:``, ``hdfs:``, ``s3:``, ``gs:`` ...).

* The reader plans partitions of whole files of about ``partitionBytes``.
* Filters on ``record_type``, ``record_id``, ``target_uri``, ``payload_digest`` and
  ``refers_to`` are checked against a record's headers, which are parsed first. Spark
  offers filters to Python sources when ``spark.sql.python.filterPushdown.enabled`` is on.
* A payload is decoded only if the schema asks for the column ``payload``. Archives of this
  module say in each gzip header how long the record is, so it is not even inflated.

The writer gives each attempt of a task a file of its own and lists the files of the
successful ones in ``_manifest.json``, so a lost executor leaves no record twice.

A ``revisit`` record has the HTTP headers of its page, with the length of the payload,
but not the payload; ``refers_to`` names the response that has it.
"""

from __future__ import annotations

import io
import json
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MANIFEST = "_manifest.json"
PARTITION_BYTES = 64 << 20
CHUNK = 1 << 16
#: A gzip header with one extra field, "LN", that holds the size of the whole member.
MEMBER = struct.Struct("<4s6sH2sHQ")
MEMBER_HEAD = [b"\x1f\x8b\x08\x04", b"\0\0\0\0\x04\xff", 12, b"LN", 8]
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, payload_digest string, "
    "refers_to string, payload_length long, payload binary"
)
#: Columns that come straight from a record's headers.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _line(name: str, value: str | None) -> str:
    return "" if value is None else f"{name}: {' '.join(value.split())}\r\n"


def record_bytes(row: dict) -> bytes:
    """One record, as a gzip member. A revisit has no payload in it."""
    payload = row.get("payload") or b""
    length = row.get("payload_length")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload) if length is None else length}\r\n\r\n"
    revisit = row["record_type"] == "revisit"
    block = http.encode() + (b"" if revisit else payload)
    head = (
        "WARC/1.1\r\n"
        + "".join(_line(name.title().replace("Warc", "WARC").replace("Uri", "URI").replace("Id", "ID"), row.get(column))
                  for column, name in HEADERS.items())
        + _line("WARC-Profile", PROFILE if revisit else None)
        + "Content-Type: application/http; msgtype=response\r\n"
        + f"Content-Length: {len(block)}\r\n\r\n"
    )
    content = head.encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(content) + deflate.flush()
    size = MEMBER.size + len(body) + 8
    return MEMBER.pack(*MEMBER_HEAD, size) + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def members(stream: io.BufferedReader) -> Iterator[Iterator[bytes]]:
    """The gzip members of a file, each as the chunks of its content.

    What the reader does not want of a member that tells its size is skipped unread.
    """
    start = 0
    while True:
        stream.seek(start)
        head = stream.read(MEMBER.size)
        if not head:
            return
        *fixed, size = MEMBER.unpack(head) if len(head) == MEMBER.size else (None, 0)
        member, used = zlib.decompressobj(31), 0

        def chunks() -> Iterator[bytes]:
            nonlocal used
            data = head
            while not member.eof:
                if not data and not (data := stream.read(CHUNK)):
                    raise EOFError("an archive ends within a record")
                out = member.decompress(data)
                used += len(data) - len(member.unused_data)
                data = b""
                if out:
                    yield out

        own = chunks()
        yield own
        if fixed == MEMBER_HEAD:
            start += size
        else:
            for _ in own:
                pass
            start += used


def _dechunked(body: bytes) -> bytes:
    """The content of an HTTP body that was sent in chunks."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:end].split(b";")[0].strip() or b"0", 16)
        if not size:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def read_records(stream, keep, payload: bool) -> Iterator[dict]:
    """The records whose headers ``keep`` accepts; without ``payload``, its bytes are passed over.

    The payload of an HTTP message is its body, that of any other record its whole content.
    """
    for chunks in members(stream):
        content = b""

        def until_blank_line() -> bytes:
            nonlocal content
            while b"\r\n\r\n" not in content:
                content += next(chunks)
            head, _, content = content.partition(b"\r\n\r\n")
            return head

        fields = _fields(until_blank_line())
        if not keep(fields):
            continue
        held, http = int(fields.get("content-length", 0)), {}
        if held and fields.get("content-type", "").lower().startswith("application/http"):
            head = until_blank_line()
            http = _fields(head)
            held -= len(head) + 4
        chunked = http.get("transfer-encoding", "").lower() == "chunked" and held > 0
        body = b"".join((content, *chunks))[:held] if held and (payload or chunked) else None
        if chunked:
            body = _dechunked(body)
            held = len(body)
        if fields.get("warc-type") == "revisit":
            held = int(http.get("content-length", held))
        row = {column: fields.get(name) for column, name in HEADERS.items()} | {"payload_length": held}
        yield row | ({"payload": body} if payload else {})


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    file: str | None


def archives(system: fs.FileSystem, folder: str) -> set[str]:
    """The archives that the manifest lists, or all in a folder without one, which another program wrote."""
    try:
        with system.open_input_stream(posixpath.join(folder, MANIFEST)) as f:
            return set(json.loads(f.read()))
    except FileNotFoundError:
        files = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return {f.base_name for f in files if f.is_file and f.base_name.endswith(".warc.gz")}


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType, partition_bytes: int):
        self.folder, self.schema, self.partition_bytes = folder, schema, partition_bytes
        self.wanted: list[tuple[str, list]] = []

    def pushFilters(self, filters):
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if name in HEADERS:
                self.wanted.append((HEADERS[name], [f.value] if isinstance(f, EqualTo) else [*f.value]))
            else:
                yield f

    def partitions(self) -> list[Files]:
        system, folder = open_folder(self.folder)
        names = archives(system, folder)
        files = [f for f in system.get_file_info(fs.FileSelector(folder)) if f.is_file and f.base_name in names]
        plan, size = [], 0
        for f in sorted(files, key=lambda f: f.base_name):
            if not plan or size + f.size > self.partition_bytes:
                plan, size = [*plan, Files([])], 0
            plan[-1].paths.append(f.path)
            size += f.size
        return plan or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        def keep(fields: dict[str, str]) -> bool:
            return all(fields.get(name) in values for name, values in self.wanted)

        system, _ = open_folder(self.folder)
        schema, rows, size = to_arrow_schema(self.schema), [], 0
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), 4 * CHUNK) as stream:
                for row in read_records(stream, keep, "payload" in schema.names):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, overwrite: bool):
        self.folder = folder
        # Listed before any task writes, since a failed task may leave an archive.
        self.earlier = set() if overwrite else archives(*open_folder(folder))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = open_folder(self.folder)
        name, stream = f"part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            if batch.num_rows and stream is None:
                system.create_dir(folder, recursive=True)
                stream = system.open_output_stream(posixpath.join(folder, name), compression=None)
            for at in range(batch.num_rows):
                stream.write(record_bytes({c: batch.column(i)[at].as_py() for i, c in enumerate(batch.schema.names)}))
        if stream is None:
            return Written(None)
        stream.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = open_folder(self.folder)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(posixpath.join(folder, MANIFEST)) as f:
            f.write(json.dumps(sorted(self.earlier | {m.file for m in messages if m and m.file})).encode())


class WarcDataSource(DataSource):
    """Reads and writes folders of WARC files; see the module's description."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("partitionBytes", PARTITION_BYTES)))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


def register(spark) -> None:
    """Make the format known to a session and let Spark push filters into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(
    pages: DataFrame,
    id_column: str = "page_id",
    uri_column: str = "url",
    text_column: str = "html",
    min_revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """The WARC records of a table of pages.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is the response and the others revisit it; shorter payloads are always
    responses. Copies are counted where they are before anything is shuffled, and the join
    that names their response can be split if very many share one payload. A NULL text is an empty payload. A NULL id or a
    repeated row with the smallest id is a response.
    """
    payload = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(uri_column).alias("target_uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_length"),
    )
    repeated = (
        rows.where(F.col("payload_length") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    revisit = F.col("first").isNotNull() & (F.col("id") != F.col("first"))
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    return rows.join(repeated, "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        name(F.col("id")).alias("record_id"),
        "target_uri",
        F.lit(date).alias("date"),
        F.concat(F.lit("sha256:"), "payload_digest").alias("payload_digest"),
        F.when(revisit, name(F.col("first"))).alias("refers_to"),
        "payload_length",
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    )


def archived_pages(spark, folder: str, id_column: str = "page_id", id_type: str = "bigint") -> DataFrame:
    """What a folder of archives says about each page.

    Payloads of responses are read and digested anew; a digest that differs from the one
    in the record's header fails the job. Revisits are read by their headers alone.

    Returns one row per record: ``<id_column>, payload_bytes, payload_digest, record_type,
    refers_to`` (the response's id; NULL for responses).
    """
    register(spark)
    headers = ", ".join(c for c in SCHEMA.split(", ") if c != "payload binary")
    responses = (
        spark.read.format("warc").schema(SCHEMA).load(folder).where("record_type = 'response'")
        .withColumn("payload", F.coalesce("payload", F.lit(b"")))
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("payload_length", F.octet_length("payload").cast("long"))
        .withColumn(
            "digest",
            F.when(F.concat(F.lit("sha256:"), "digest") == F.col("payload_digest"), F.col("digest")).otherwise(
                F.raise_error(F.concat(F.lit("damaged payload in record "), F.coalesce("record_id", F.lit("without id"))))
            ),
        )
    )
    revisits = (
        spark.read.format("warc").schema(headers).load(folder).where("record_type = 'revisit'")
        .withColumn("digest", F.replace("payload_digest", F.lit("sha256:"), F.lit("")))
    )

    def page(c: str) -> Column:
        return F.regexp_extract(c, "^<urn:page:(.*)>$", 1).cast(id_type)

    columns = [
        page("record_id").alias(id_column), F.col("payload_length").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    ]
    return responses.select(*columns).unionByName(revisits.select(*columns))
