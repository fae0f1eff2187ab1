"""Fill-in-the-middle texts, cut and rearranged through piece tables.

A piece table is a list of descriptors, each a range of an immutable buffer.
Cutting a text splits its descriptor and moving a part moves a descriptor;
the text itself is neither changed nor copied until it is written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.llm.hashing import BATCH_BYTES
from casekit.sources.tables import read_table

SENTINELS = ("<P>", "<S>", "<M>")
# Where each form puts the prefix, suffix and middle sentinels (0 to 2) and the prefix, middle and suffix (3 to 5).
ORDERS = {"psm": (0, 3, 1, 5, 2, 4), "spm": (1, 5, 0, 3, 2, 4)}
COUNT_BLOCK = 1 << 16


class Piece(NamedTuple):
    buffer: memoryview
    start: int
    end: int


def cut(piece: Piece, *places: int) -> list[Piece]:
    """The parts of ``piece`` between rising places, counted from its start."""
    edges = [0, *places, piece.end - piece.start]
    return [Piece(piece.buffer, piece.start + a, piece.start + b) for a, b in zip(edges, edges[1:])]


def arrange(pieces: list[Piece], order: tuple[int, ...]) -> list[Piece]:
    return [pieces[i] for i in order]


def restore(pieces: list[Piece], order: tuple[int, ...]) -> list[Piece]:
    """Undo ``arrange``: the pieces as they were before."""
    return [pieces[order.index(i)] for i in range(len(order))]


def written(pieces: list[Piece]) -> bytes:
    return b"".join(p.buffer[p.start:p.end] for p in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the text that ``pieces`` describe, read range by range."""
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.buffer[piece.start:piece.end])
    return state.hexdigest()


def character_starts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin a character, and how many do before each block of bytes."""
    first = (np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80
    blocks = np.add.reduceat(first, np.arange(0, len(text), COUNT_BLOCK), dtype=np.int64) if text else []
    return first, np.concatenate([[0], np.cumsum(blocks)]).astype(np.int64)


def byte_place(first: np.ndarray, before: np.ndarray, character: int) -> int:
    """Where ``character``, counted from 0, begins; the end of the text for the one after the last."""
    if character == before[-1]:
        return len(first)
    block = int(np.searchsorted(before, character, side="right")) - 1
    start = block * COUNT_BLOCK
    return start + int(np.flatnonzero(first[start:start + COUNT_BLOCK])[character - before[block]])


def arranged_pieces(text: bytes, form: str, sentinels: tuple[bytes, ...]) -> list[Piece]:
    """The pieces of an arranged text, found by its sentinels, in the order of writing."""
    places, at = [], 0
    for i in ORDERS[form]:
        if i < 3:
            at = text.index(sentinels[i], at)
            places += [at, at + len(sentinels[i])]
            at += len(sentinels[i])
    return cut(Piece(memoryview(text), 0, len(text)), *places[1:])


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of some megabytes of text, however long single texts are."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BATCH_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20,
                   sentinels: tuple[str, str, str] = SENTINELS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Turn texts into fill-in-the-middle examples.

    Each text is cut at two characters into prefix, middle and suffix, and is
    written as ``psm`` (prefix, suffix, middle, each after its sentinel) or, for
    ``suffix_first_percent`` of the chosen texts, as ``spm`` (suffix first).
    ``percent`` of all texts are chosen; others stay ``plain``, as do empty
    texts and those that hold a sentinel.  Choices and cuts follow from the seed
    and the id alone, so that a repeated run agrees.

    Null texts count as empty and null ids as the text ``null``; repeated rows
    are treated alike.  Returns one row per input row: ``doc_id``, ``text`` as
    written, ``form``, ``n`` characters of the original, and ``prefix_chars``
    and ``middle_chars``, null for plain texts.  Each sentinel must start with a
    character that no sentinel holds elsewhere, so that they can be found again.
    """
    if any(other[0] in s[1:] for s in sentinels for other in sentinels) or len(set(sentinels)) < 3:
        raise ValueError("sentinels must differ, and start with a character that none holds further on")
    marks = [Piece(memoryview(s.encode()), 0, len(s.encode())) for s in sentinels]

    def example(key: str, text: bytes) -> tuple:
        first, before = character_starts(text)
        n = int(before[-1])
        draws = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(draws[i:i + 8], 16) for i in range(0, 32, 8))
        if not text or h3 % 100 >= percent or any(bytes(m.buffer) in text for m in marks):
            return text, "plain", n, None, None
        form = "spm" if h4 % 100 < suffix_first_percent else "psm"
        start, end = sorted((h1 % (n + 1), h2 % (n + 1)))
        parts = cut(Piece(memoryview(text), 0, len(text)), *(byte_place(first, before, c) for c in (start, end)))
        return written(arrange([*marks, *parts], ORDERS[form])), form, n, start, end - start

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            rows = [example(*row) for row in zip(part["key"].to_pylist(), part["text"].to_pylist())]
            columns = [pa.array(values, kind) for values, kind in zip(
                zip(*rows), (pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *columns], ["doc_id", "text", "form", "n", "prefix_chars", "middle_chars"])

    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(id_col).cast("string"), F.lit("null")).alias("key"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        examples, f"doc_id {id_type}, text binary, form string, n long, prefix_chars long, middle_chars long"
    ).withColumn("text", F.col("text").cast("string"))


def restored_texts(examples: DataFrame, sentinels: tuple[str, str, str] = SENTINELS,
                   digests_only: bool = False) -> DataFrame:
    """Rebuild the original texts from ``text`` and ``form`` of ``fill_in_middle``.

    Returns the other columns of ``examples`` with ``text`` as it was before.
    With ``digests_only``, texts are left out and described by SHA-256 instead:
    ``output_sha256`` of the text as given and ``restored_sha256`` of the
    original, both read piece by piece without building either text again.
    """
    marks = tuple(s.encode() for s in sentinels)
    others = [field for field in examples.schema if field.name != "text"]
    results = {"output_sha256": "string", "restored_sha256": "string"} if digests_only else {"text": "binary"}

    def rebuilt(text: bytes, form: str) -> tuple:
        pieces = [Piece(memoryview(text), 0, len(text))]
        original = pieces if form == "plain" else restore(arranged_pieces(text, form, marks), ORDERS[form])[3:]
        return (digest(pieces), digest(original)) if digests_only else (written(original),)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            rows = [rebuilt(*row) for row in zip(part["text"].to_pylist(), part["form"].to_pylist())]
            columns = [pa.array(values) for values in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [*(part[field.name] for field in others), *columns], [*(field.name for field in others), *results])

    kinds = [f"`{field.name}` {field.dataType.simpleString()}" for field in others]
    kinds += [f"{name} {kind}" for name, kind in results.items()]
    made = examples.withColumn("text", F.col("text").cast("binary")).mapInArrow(texts, ", ".join(kinds))
    return made if digests_only else made.withColumn("text", F.col("text").cast("string"))


def documents_middle_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    return restored_texts(examples, digests_only=True).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
