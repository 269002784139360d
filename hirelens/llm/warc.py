"""Write web pages to WARC archives compressed with a dictionary, and read them back.

Each archive begins with a skippable Zstandard frame that holds a dictionary built
from its own first records; every record then is a frame of its own. Pages repeat
their markup, so a dictionary makes up for the small frames, and a record can be
read alone by its place in the archive.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.storage import saved
from hirelens.session import new_run_dir

#: The frame type that the format reserves for dictionaries.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records before an archive ends, of those that the dictionary is built from, and of the dictionary.
ARCHIVE_BYTES, SAMPLE_BYTES, DICTIONARY_BYTES = 64 << 20, 1 << 20, 32 << 10
#: Payloads below this size are stored each time.
LEAST_REPEATED = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit of page ``refers_to`` with the HTTP header only."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = header if refers_to is not None else header + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; from a few, their own bytes serve as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def _archives(records: Iterator[bytes]) -> Iterator[tuple[bytes, int]]:
    """Whole archives and the number of records in each."""
    waiting, out, compressor, size, count = [], None, None, 0, 0

    def begin() -> None:
        nonlocal out, compressor, waiting
        content = build_dictionary(waiting)
        out = io.BytesIO()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content))
        for x in waiting:
            out.write(compressor.compress(x))
        waiting = []

    for x in records:
        size, count = size + len(x), count + 1
        if out:
            out.write(compressor.compress(x))
        else:
            waiting.append(x)
            if size >= SAMPLE_BYTES:
                begin()
        if size >= ARCHIVE_BYTES:
            yield out.getvalue(), count
            out, size, count = None, 0, 0
    if count:
        if not out:
            begin()
        yield out.getvalue(), count


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to archives in ``folder`` and return their names and numbers of records.

    Of pages with equal payloads of LEAST_REPEATED bytes or more, the one with the
    largest page_id is stored and the others refer to it. Null html is an empty
    payload. Names are new for each attempt of a task; only those returned are part
    of the result, whatever a lost executor leaves behind.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = F.octet_length("payload") >= LEAST_REPEATED
    kept = saved(pages.where(large).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated_payloads")
    refers_to = F.when(large & (F.col("page_id") != F.col("kept")), F.col("kept"))
    resolved = pages.join(kept, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        rows = (record(*(batch[x][i].as_py() for x in ("page_id", "url", "payload", "digest", "refers_to"))) for batch in batches for i in range(batch.num_rows))
        for content, count in _archives(rows):
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as file:
                file.write(content)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], ["name", "records"])

    return saved(resolved.mapInArrow(write, "name string, records long"), "archives")


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record of an archive."""
    kind, size = struct.unpack("<II", content[:8])
    if kind != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
    source = io.BytesIO(content)
    source.seek(8 + size)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 20)
    while stream.readline():
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, folder: str, archives: DataFrame) -> DataFrame:
    """Per record of the named archives: page_id, url, payload_bytes, payload_digest, record_type and refers_to, and html of responses."""
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]

    def number(value: str | None) -> int | None:
        return int(value[len("<urn:page:") : -1]) if value and value != "<urn:page:None>" else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, block in read_records(content.as_py()):
                    header, _, body = block.partition(b"\r\n\r\n")
                    whole = fields["WARC-Type"] == "response"
                    length = len(body) if whole else int(re.search(rb"Content-Length: (\d+)", header)[1])
                    digest = hashlib.sha1(body).hexdigest() if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], length, digest, fields["WARC-Type"], number(fields.get("WARC-Refers-To")), body.decode() if whole else None))
                    size += len(body)
                    if size > 4 << 20:
                        yield _batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    named = files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").join(archives.select("name"), "name", "left_semi")
    return named.select("content").mapInArrow(parse, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in the work folder and return what reading them back gives; no pages give no rows."""
    spark = pages.sparkSession
    folder = new_run_dir(spark, "warc")
    archives = write_archives(pages, folder)
    if archives.isEmpty():
        return spark.createDataFrame([], "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")
    return read_archives(spark, folder, archives)
