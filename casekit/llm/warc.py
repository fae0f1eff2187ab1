"""Web archives (WARC) compressed record by record with a dictionary of their own.

Each archive starts with a skippable Zstandard frame that holds a dictionary
built from its records.  Every record then is a frame of its own, so that a
single record can be read without those before it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.session import materialize, scratch_path
from casekit.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
# A skippable frame of one byte, which is the line feed that Spark's text writer puts after each value.
LINE_FEED_FRAME = struct.pack("<II", 0x184D2A50, 1)
DICTIONARY_BYTES = 112_640
VALUE_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("source_id string, url string, record_type string, record_id string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")


def record_uri(source: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{source} {digest}').urn}>"


def record(source: str, url: str | None, digest: str, size: int, payload: bytes, refers_to: str | None,
           date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload where ``refers_to`` names another source."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    address = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"urn:source:{quote(source)}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_uri(source, digest),
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(head) + len(payload)),
        "Source-Id": quote(source),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_uri(refers_to, digest),
                   "Refers-To-Source-Id": quote(refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", head, payload, b"\r\n\r\n"])


def dictionary_of(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of about a hundredth of the records' size, or None where they are too few for one."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 100)
    if size < 256:
        return None
    try:
        return zstandard.train_dictionary(size, records, k=200, d=8)
    except zstandard.ZstdError:
        return None


def archive(records: list[bytes]) -> Iterator[bytes]:
    """The parts of an archive's file: the dictionary's frame, then a frame for each record."""
    dictionary = dictionary_of(records)
    part = []
    if dictionary is not None:
        data = dictionary.as_bytes()
        part = [struct.pack("<II", DICTIONARY_FRAME, len(data)), data]
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    size = 0
    for one in records:
        part.append(compressor.compress(one))
        size += len(part[-1])
        if size > VALUE_BYTES:
            yield b"".join([*part, LINE_FEED_FRAME])
            part, size = [], 0
    if part:
        yield b"".join([*part, LINE_FEED_FRAME])


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 1000, archive_bytes: int = 32 << 20,
                   date: dt.datetime | None = None, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write ``pages`` as compressed WARC files into the new folder ``path``.

    Each row becomes a record.  Of rows with equal payloads of at least
    ``least_revisit_bytes``, that with the largest id is archived as a response
    and the others as revisits that refer to it, without the payload.  Rows
    that repeat the largest id as well are all responses.  Rows are dealt
    evenly over files of about ``archive_bytes`` of uncompressed payload.

    Null payloads count as empty.  Rows without an id or URL are kept: the
    former never become the response of others' payloads unless none has an
    id, the latter get an address made from the id.  ``date`` (now, if not
    given) is the date of capture.  An empty table gives an empty folder.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("source"),
                        F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")
                        ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    keys = materialize(rows.select("id", "source", "content", F.length("payload").alias("size")), "archive-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    files = total // archive_bytes + 1
    first = keys.where(F.col("size") >= least_revisit_bytes).groupBy("content").agg(
        F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    revisits = keys.join(first, "content").where("id is null or id <> first").select(
        "source", "content", F.col("first").cast("string").alias("refers_to")).distinct()
    # Both sides are dealt alike, so that each payload is shuffled once and a partition is a file.
    dealt = rows.repartition(files, "source", "content").join(
        revisits.repartition(files, "source", "content").hint("shuffle_hash"), ["source", "content"], "left")
    ready = dealt.select("source", "url", F.sha1("payload").alias("digest"), F.length("payload").alias("size"),
                         F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "refers_to")

    def archived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = [record(r.source, r.url, r.digest, r.size, r.payload or b"", r.refers_to, stamp)
                   for batch in batches for r in batch.itertuples()]
        for part in archive(records):
            yield pd.DataFrame({"value": [part]})

    ready.mapInPandas(archived, "value binary").select(F.col("value").cast("string")).write.text(path)


def read_records(content: bytes) -> Iterator[tuple]:
    """The records of one archive, in the order of ``FIELDS``.

    Raises ValueError where a payload doesn't match its digest.
    """
    dictionary = None
    if len(content) >= 8:
        magic, size = struct.unpack_from("<II", content)
        if magic == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(content[8:8 + size])
    stream = io.BufferedReader(
        zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(content, read_across_frames=True))
    while stream.readline():
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        head, payload = stream.read(int(fields["Content-Length"])).split(b"\r\n\r\n", 1)
        stream.read(4)
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        size = int(head.rpartition(b"Content-Length: ")[2])
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
        refers_to = unquote(fields["Refers-To-Source-Id"]) if revisit else None
        yield (unquote(fields["Source-Id"]) or None, fields["WARC-Target-URI"], fields["WARC-Type"],
               fields["WARC-Record-ID"], refers_to, size, digest,
               None if revisit else payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder that ``write_archives`` wrote.

    Returns ``source_id`` and, for revisits, ``refers_to``, both ids of archived
    rows as text; ``url``, ``record_type``, ``record_id``; and ``payload`` (null
    for revisits) with ``payload_bytes`` and ``payload_digest``, the SHA-1 in
    lowercase hex, of the full payload.
    """
    names = [field.split()[0] for field in FIELDS.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                found, size = [], 0
                for one in read_records(content):
                    found.append(one)
                    size += len(one[-1] or b"")
                    if size > VALUE_BYTES:
                        yield pd.DataFrame(found, columns=names)
                        found, size = [], 0
                if found:
                    yield pd.DataFrame(found, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, FIELDS)


def pages_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the archives that all pages were written to."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        F.col("source_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
