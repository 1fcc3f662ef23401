"""WARC archives as a Spark data source, for writing and reading crawled pages.

Every record is a gzip member of its own whose header also states the member's length, so a reader
can look at the record's headers and jump over the rest. Filters on the record type and the other
header columns are pushed down: the payload of a record that they reject is never decompressed.
Each file is one partition; archives of other programs, which lack the length, are read in full.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

from tidewatch.plans.session import ensure_checkpoint_dir

#: Payloads below this many bytes are stored again rather than referred to.
LEAST_SHARED = 100

SCHEMA = "record_type string, record_id string, uri string, refers_to string, payload_digest string, payload_length long, payload binary"
_HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_length": "X-Payload-Length",
}
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_BATCH_BYTES = 8_000_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path behind a URI or local path."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _record(row: dict, written: str) -> bytes:
    """One record as a gzip member."""
    payload = row["payload"] or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row["payload_length"]
    fields = {"WARC-Date": written, "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload)}
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = _SAME_PAYLOAD
    fields |= {name: quote(str(row[c]), safe=_PRINTABLE) for c, name in _HEADERS.items() if row[c] is not None}
    block = "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + http + payload + b"\r\n\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    data = packer.compress(block) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHI", 8, b"SL", 4, len(data))
    return head + data + struct.pack("<II", zlib.crc32(block), len(block) & 0xFFFFFFFF)


class _Files(WriterCommitMessage):
    def __init__(self, folder: str, name: str):
        self.folder, self.name = folder, name


class WarcWriter(DataSourceArrowWriter):
    """Writes one file per task; a file gets its final name only when the whole job commits."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, folder = _open(self.folder)
        name, written = f"{uuid.uuid4().hex}.warc.gz", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/_{name}", compression=None) as out:
            for batch in iterator:
                for k in range(batch.num_rows):
                    out.write(_record({c: batch.column(c)[k].as_py() for c in batch.schema.names}, written))
        return _Files(self.folder, name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        for m in filter(None, messages):
            store, folder = _open(m.folder)
            store.move(f"{folder}/_{m.name}", f"{folder}/{m.name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        for m in filter(None, messages):
            store, folder = _open(m.folder)
            store.delete_file(f"{folder}/_{m.name}")


class _File(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, payload: bool):
        self.folder, self.payload = folder, payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        """Take over equality and membership tests on header columns."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _HEADERS and f.attribute[0] != "payload_length":
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, folder = _open(self.folder)
        files = store.get_file_info(fs.FileSelector(folder))
        return [_File(f"{self.folder}/{f.base_name}") for f in files if f.base_name.endswith(".warc.gz") and not f.base_name.startswith("_")]

    def _members(self, file: pa.NativeFile) -> Iterator[tuple[dict, object]]:
        """Headers of each record, and a function that returns what follows them."""
        start, size = 0, file.size()
        while start < size:
            file.seek(start)
            head = file.read(20)
            known = head[3:4] == b"\x04" and head[12:14] == b"SL"
            unpack, text = zlib.decompressobj(-15 if known else 31), b""
            left = struct.unpack("<I", head[16:20])[0] if known else size - start
            if not known:
                file.seek(start)
            following = file.tell() + left + 8
            if known and following > size:
                raise EOFError("the archive ends in the middle of a record")

            def more(most: int = 65536) -> bytes:
                nonlocal left
                data = unpack.unconsumed_tail or file.read(min(left, most))
                left -= 0 if unpack.unconsumed_tail else len(data)
                out = unpack.decompress(data, most)
                if not (data or out or unpack.eof):
                    raise EOFError("the archive ends in the middle of a record")
                return out

            while b"\r\n\r\n" not in text and not unpack.eof:
                text += more(4096)
            head, _, rest = text.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)

            def block(rest: bytes = rest) -> bytes:
                parts = [rest]
                while not unpack.eof:
                    parts.append(more(1 << 20))
                return b"".join(parts)[: int(fields["Content-Length"])]

            yield fields, block
            if not known:
                block()
                following = file.tell() - len(unpack.unused_data)
            start = following

    def _whole_members(self, file: pa.NativeFile) -> Iterator[tuple[dict, object]]:
        """The records before the place where a damaged archive is cut off."""
        try:
            yield from self._members(file)
        except EOFError:
            return

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        store, path = _open(partition.path)
        schema = pa.schema([(c, pa.string()) for c in list(_HEADERS)[:-1]] + [("payload_length", pa.int64()), ("payload", pa.binary())])
        rows, held = [], 0
        with store.open_input_file(path) as file:
            for fields, block in self._whole_members(file):
                row = {c: fields.get(name) for c, name in _HEADERS.items()}
                if any(row[c] not in values for c, values in self.wanted.items()):
                    continue
                row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
                if self.payload and row["record_type"] != "revisit":
                    try:
                        content = block()
                    except EOFError:
                        break
                    # Only captured web traffic has headers of its own before the payload.
                    web = (fields.get("Content-Type") or "").lower().startswith("application/http")
                    row["payload"] = content.partition(b"\r\n\r\n")[2] if web else content
                    held += len(row["payload"])
                rows.append(row)
                if held > _BATCH_BYTES or len(rows) >= 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    """Format ``warc``. Options: path (a folder), payload (false leaves payloads undecoded and null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with filter push-down for Python sources on."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """WARC records of pages: the first page (smallest page_id) with a payload is a response, later
    ones with the same payload of at least LEAST_SHARED bytes are revisits without payload.

    ``pages`` needs page_id (unique integers), url and html; a null html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.length(payload).cast("long").alias("size"))
    first = pages.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    again = F.col("first") < F.col("page_id")

    def name(page):
        return F.concat(F.lit("<urn:page:"), page, F.lit(">"))

    return pages.join(first, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), name(F.col("page_id")).alias("record_id"),
        F.col("url").alias("uri"), F.when(again, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), F.col("size").alias("payload_length"),
        F.when(again, None).otherwise(F.col("payload")).alias("payload"),
    )


def warc(spark, data_dir: str) -> DataFrame:
    """Write all of ``pages`` to archives in the shared checkpoint folder and read them back."""
    register(spark)
    folder = f"{ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    page_records(spark.read.parquet(f"{data_dir}/pages.parquet")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)

    def page(column: str):
        return F.regexp_extract(column, r"(-?\d+)>$", 1).cast("long")

    stored = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.when(~stored, page("refers_to")).alias("refers_to"),
    )
