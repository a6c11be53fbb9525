"""Web archives in the ``.warc.zst`` format: one Zstandard frame per WARC record.

An archive starts with a skippable frame that holds the dictionary all its records are compressed with.
Archives are rows ``(path, content)``, as ``spark.read.format("binaryFile")`` returns them for files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.session import shared_root

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
#: Payload bytes after which a writer starts its next archive; a longer record is an archive of its own.
ARCHIVE_BYTES = 8_000_000
DICTIONARY_BYTES = 65_536
SAMPLE_BYTES = 2_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
RECORD_SCHEMA = ("path string, record_id string, record_type string, url string, payload binary, payload_bytes long, "
                 "payload_digest string, refers_to string, error string")


def record_id(number: int | None) -> str:
    """A record's name; without a number it is a random one."""
    return f"<urn:uuid:{uuid.uuid4() if number is None else uuid.UUID(int=number & (1 << 64) - 1)}>"


def record_number(identifier: Column) -> Column:
    """The number that ``record_id`` was given, null for other names."""
    digits = F.regexp_extract(identifier, "^<urn:uuid:0{8}-0{4}-0{4}-([0-9a-f]{4}-[0-9a-f]{12})>$", 1)
    return F.when(digits != "", F.conv(F.replace(digits, F.lit("-")), 16, -10).cast("long"))


def build_record(number: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(number),
              "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Length": str(len(block))}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archive(records: list[bytes]) -> bytes:
    """One archive: the dictionary in a skippable frame, then a frame per record."""
    samples, size = [], 0
    for record in records:
        samples.append(record[:DICTIONARY_BYTES])
        size += len(samples[-1])
        if size > SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, size // 10)), samples)
    except zstandard.ZstdError:  # too few or too short records to learn from
        dictionary = zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    held = dictionary.as_bytes()
    return b"".join([struct.pack("<II", DICTIONARY_MAGIC, len(held)), held, *map(packer.compress, records)])


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that starts at ``at`` ends, from the sizes of its blocks."""
    head = bytes(data[at:at + 18])
    end = at + zstandard.frame_header_size(head)
    last = False
    while not last:
        block = int.from_bytes(data[end:end + 3], "little")
        last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
        end += 3 + (1 if kind == 1 else size)
        if kind == 3 or end > len(data):
            raise ValueError("damaged or cut off Zstandard frame")
    return end + 4 * zstandard.get_frame_parameters(head).has_checksum


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _matches(digest: str | None, data: bytes) -> bool:
    """Whether ``algorithm:value`` is the digest of ``data``, in hex or Base32; one of an unknown algorithm can't be told."""
    algorithm, _, value = (digest or "").rpartition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(algorithm, data)
    return value.rstrip("=").lower() in (found.hexdigest(), base64.b32encode(found.digest()).decode().rstrip("=").lower())


def _without_chunks(body: bytes) -> bytes:
    """The body that a chunked one carries.  Crawlers also store bodies already joined; these stay as they are."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        start, length = size.end(), int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[start:start + length])
        at = start + length + 2
    return body


def parse_record(record: bytes) -> dict:
    """The record's fields; raises ``ValueError`` if a header is missing or a length or digest is wrong.

    The payload of an HTTP message is its body, with chunks joined.  A revisit has none, and its length is known only
    if its HTTP header tells it.  Payloads marked as truncated or as a segment of a longer one are taken as they are.
    """
    head, separator, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    if not version.startswith("WARC/1.") or not separator:
        raise ValueError("no WARC header")
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"no {name}")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("content-length isn't the block's length")
    body = payload = rest[:-4]
    if not _matches(fields.get("warc-block-digest"), payload):
        raise ValueError("the block doesn't match its digest")
    stated = None
    if fields.get("content-type", "").lower().startswith("application/http") and payload:
        http = _HTTP_END.search(payload)
        if not http:
            raise ValueError("no end of the HTTP header")
        told = _fields(payload[:http.start()])[1]
        body = payload = payload[http.end():]
        if told.get("transfer-encoding", "").lower().endswith("chunked"):
            payload = _without_chunks(body)
        elif told.get("content-length", "").isdigit():
            stated = int(told["content-length"])
    digest = fields.get("warc-payload-digest")
    found = {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
             "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
             "payload": payload, "payload_bytes": len(payload), "payload_digest": digest and digest.removeprefix("sha256:")}
    if found["record_type"] == "revisit":
        found |= {"payload": None, "payload_bytes": stated}
    elif "warc-truncated" not in fields and "warc-segment-number" not in fields:
        if stated not in (None, len(payload)):
            raise ValueError("the payload is cut off")
        if not _matches(digest, payload) and not _matches(digest, body):
            raise ValueError("the payload doesn't match its digest")
    return found


def read_archive(content: bytes) -> Iterator[dict]:
    """Every record of an archive; a record that can't be read has only ``error``."""
    data, at, options = memoryview(content), 0, {}
    if len(data) >= 8 and int.from_bytes(data[:4], "little") == DICTIONARY_MAGIC:
        at = 8 + int.from_bytes(data[4:8], "little")
        held = bytes(data[8:at])
        if held.startswith(ZSTD_MAGIC):
            held = zstandard.ZstdDecompressor().decompress(held, max_output_size=1 << 27)
        options = {"dict_data": zstandard.ZstdCompressionDict(held)}
    unpacker = zstandard.ZstdDecompressor(**options)
    while at < len(data):
        try:
            end = frame_end(data, at)
        except (ValueError, zstandard.ZstdError) as problem:
            yield {"error": str(problem)}
            return
        try:
            yield parse_record(unpacker.decompressobj().decompress(data[at:end]))
        except (ValueError, zstandard.ZstdError) as problem:
            yield {"error": str(problem)}
        at = end


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in rows ``(path, content)``.

    ``payload`` is null for revisits, whose length and digest are those of the payload they stand for.  A
    damaged record gives a row with ``error``, and those after it are read as far as frames can be found.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                found = [{"path": path, **record} for record in read_archive(content)]
                yield pd.DataFrame(found, columns=names, dtype=object).where(lambda x: x.notna(), None)

    return archives.select("path", "content").mapInPandas(rows, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, min_revisit_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives ``(path, content)`` with a record per row of ``pages`` (page_id, url, html).

    The payload is the html in UTF-8, empty where null.  Of pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the smallest ``page_id`` is a response and the others revisit it.
    A page without a ``page_id`` gets a random record id and is revisited by none; rows that repeat the smallest
    ``page_id`` are all responses.  The archives are written once and read back, so that they are the same for every reader.
    """
    shared_root(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (marked.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
              .where("original is not null and pages > 1").select("digest", "original").checkpoint())
    told = marked.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                page_id, refers_to = (None if x is None else int(x) for x in (row.page_id, row.refers_to))
                records.append(build_record(page_id, row.url, row.payload, row.digest, refers_to, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield _archive_row(records)
                    records, size = [], 0
        if records:
            yield _archive_row(records)

    # Ids travel as text: pandas would turn whole numbers beside a null into floats.
    return stored(told.select(F.col("page_id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))
                  .mapInPandas(write, "path string, content binary"), "archives")


def _archive_row(records: list[bytes]) -> pd.DataFrame:
    content = write_archive(records)
    return pd.DataFrame({"path": [f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"], "content": [content]})
