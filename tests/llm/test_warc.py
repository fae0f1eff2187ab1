"""Web archives: exact round trips of made-up pages."""

from __future__ import annotations

import glob
import hashlib
import random
import struct

import pytest
import zstandard

from casekit.llm.warc import DICTIONARY_FRAME, read_archives, read_records, write_archives
from casekit.session import scratch_path

SCHEMA = "page_id long, url string, html string, payload string, source string, size int"


def page(rng: random.Random, words: int) -> str:
    return "<html><body>" + " ".join(rng.choice(["Größe", "page", "<p>", "link", "\r\n\r\n", "WARC/1.1"]) + str(rng.random())
                                     for _ in range(words)) + "</body></html>"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up pages with copies, small copies, nulls, odd URLs and a very long page."""
    rng = random.Random(3)
    texts = [page(rng, rng.randint(1, 300)) for _ in range(300)]
    texts += [texts[5] * 3] * 90 + ["small"] * 5 + [None, "", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, page(rng, 200_000)]
    urls = ["https://example.org/ä?q=a b\r\nX: y", None, "", "http://example.org/%20"]
    return [(i * 7, urls[i % 4], text, "p", "s", 1) for i, text in enumerate(texts)] + [(None, None, "y" * 1000, None, None, None)]


def test_pages_survive_the_round_trip(spark, rows):
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), path, archive_bytes=1 << 20)
    found = {r["source_id"]: r for r in read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    lead = {}
    for i, _, text, *_ in rows:
        lead[text or ""] = max(i or 0, lead.get(text or "", 0))
    for i, _, text, *_ in rows:
        r, payload = found[None if i is None else str(i)], (text or "").encode()
        assert r["payload_bytes"] == len(payload) and r["payload_digest"] == hashlib.sha1(payload).hexdigest()
        if len(payload) >= 1000 and lead[text] != i:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", str(lead[text]), None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, payload)
        assert "\n" not in r["url"]
    assert sum(r["record_type"] == "revisit" for r in found.values()) == 91
    assert len({r["record_id"] for r in found.values()}) == len(rows)


def test_archives_are_standard_files(spark, rows):
    """Each starts with its dictionary, holds records in frames of their own, and shows damage."""
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame(rows[:300], SCHEMA), path)
    (name,) = glob.glob(f"{path.removeprefix('file:')}/part-*")
    with open(name, "rb") as file:
        content = file.read()
    magic, size = struct.unpack_from("<II", content)
    assert magic == DICTIONARY_FRAME
    one = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8:8 + size])).decompressobj()
    first = one.decompress(content[8 + size:])
    assert first.startswith(b"WARC/1.1\r\n") and first.count(b"WARC-Type: ") == 1
    assert len(list(read_records(content))) == 300
    damaged = bytearray(content)
    damaged[len(content) // 2] ^= 255
    with pytest.raises((zstandard.ZstdError, ValueError)):
        list(read_records(bytes(damaged)))


def test_tables_with_few_or_repeated_or_no_rows(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    for few, kinds in ((frame.limit(0), []), (frame.where("page_id = 0"), ["response"]),
                       (frame.where("size(split(html, 'y')) = 1001").unionAll(frame.where("page_id = 2800")),
                        ["response"] * 2 + ["revisit"] * 2)):
        path = scratch_path(spark, "archives")
        write_archives(few, path)
        assert sorted(r["record_type"] for r in read_archives(spark, path).collect()) == kinds
