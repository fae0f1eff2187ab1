"""Packing tokenised documents into sequences of fixed length."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casekit.session import materialize
from casekit.sources.tables import read_table

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
GROUP_PIECES = 8192
LONG_RUN = re.compile(r"\S{500}|\s{500}")
PIECE_SCHEMA = "doc_id {id}, piece int, start long, length long, ids_crc32 long, ids binary"


def byte_symbols() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoders(path: str) -> tuple[tiktoken.Encoding, tokenizers.Tokenizer]:
    """A byte-level vocabulary file in both libraries; the first is faster, the second bears long runs."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return fast, tokenizers.Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """Token ids of a whole text, without added special tokens."""
    fast, plain = encoders(path)
    if LONG_RUN.search(text):
        return np.array(plain.encode(text, add_special_tokens=False).ids, dtype="<u4")
    return fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                 with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every document, each of at most ``capacity`` tokens.

    A document is its text's tokens and ``end_id``; null and empty texts are
    ``end_id`` alone.  Longer documents are cut so that all pieces but the
    first are full.  ``ids`` holds a piece's ids as little-endian 32-bit
    numbers, or null without ``with_ids``.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(text, tokenizer_path), np.uint32(end_id)).astype("<u4", copy=False)
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges, edges[1:])):
                    raw = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(raw), raw if with_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(
        cut, PIECE_SCHEMA.format(id=kind))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put items, longest first, where they leave the smallest gap; bins of the items and gaps of the bins."""
    bins, gaps, by_gap, gap_mask = np.zeros(len(lengths), dtype=np.int64), [], [[] for _ in range(capacity + 1)], 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        fitting = gap_mask >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                gap_mask ^= 1 << gap
        else:
            chosen, gap = len(gaps), capacity
            gaps.append(capacity)
        bins[i], gaps[chosen] = chosen, gap - size
        if gap > size:
            by_gap[gap - size].append(chosen)
            gap_mask |= 1 << (gap - size)
    return bins, np.array(gaps, dtype=np.int64)


def improve(lengths: np.ndarray, bins: np.ndarray, gaps: np.ndarray, capacity: int) -> None:
    """Empty bins by local search, in place.

    From the emptiest bin on, an item moves into another bin's gap, or one or
    two items change places with a shorter one of another bin.  A step is
    taken only if it raises the sum of squared fills, so the search ends: when
    a pass over all bins finds no step, or no fewer bins could hold the items.
    """
    least = -(-int(lengths.sum()) // capacity)
    moved = True
    while moved:
        moved = False
        open_items = np.flatnonzero(gaps[bins] > 0)
        for donor in np.argsort(-gaps, kind="stable"):
            if (gaps < capacity).sum() <= least or gaps[donor] == 0:
                break
            while gaps[donor] < capacity and hand_over(donor, open_items, lengths, bins, gaps, capacity):
                moved = True


def hand_over(donor: int, open_items: np.ndarray, lengths: np.ndarray, bins: np.ndarray, gaps: np.ndarray,
              capacity: int) -> bool:
    """Take one step of the search that makes ``donor`` emptier; false if there is none."""
    own = open_items[bins[open_items] == donor]
    own = own[np.argsort(-lengths[own], kind="stable")]
    where = bins[open_items]
    for group in [*combinations(own, 1), *combinations(own, 2)]:
        total = int(lengths[list(group)].sum())
        fits = np.flatnonzero((gaps >= total) & (gaps < capacity) & (gaps < gaps[donor] + total))
        fits = fits[fits != donor]
        if len(fits):
            other = fits[np.argmin(gaps[fits])]
        else:
            gain = total - lengths[open_items]
            swaps = np.flatnonzero((gain > 0) & (gain <= gaps[where]) & (where != donor)
                                   & (gaps[where] < gaps[donor] + gain))
            if not len(swaps):
                continue
            back = open_items[swaps[np.argmax(gain[swaps])]]
            other, bins[back], total = bins[back], donor, total - int(lengths[back])
        bins[list(group)] = other
        gaps[other] -= total
        gaps[donor] += total
        return True
    return False


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place pieces in as few sequences of ``capacity`` tokens as the search finds.

    ``pieces`` has a ``length`` of 1 to ``capacity`` and any other columns;
    ``sequence_id`` and ``offset`` are added.  Pieces are dealt to groups of
    some thousand, which pack on their own.  Sequences that stay half empty,
    about one a group, are opened again and their pieces packed together,
    until one group holds them all.
    """
    names = pieces.columns
    here = F.struct(*names)
    rows = pieces.select(here.alias("row"), "length", F.xxhash64(*[n for n in names if n != "ids"]).alias("deal"))
    n, level, packed = rows.count(), 0, None
    while True:
        groups = max(1, -(-n // GROUP_PIECES))
        last = groups == 1

        def fill(items: pd.DataFrame) -> pd.DataFrame:
            items = items.sort_values("deal", kind="stable", ignore_index=True)
            lengths = items["length"].to_numpy()
            bins, gaps = best_fit(lengths, capacity)
            improve(lengths, bins, gaps, capacity)
            order = np.argsort(bins, kind="stable")
            before = np.cumsum(lengths[order]) - lengths[order]
            firsts = np.flatnonzero(np.diff(bins[order], prepend=-1))
            offsets = np.empty(len(items), dtype=np.int64)
            offsets[order] = before - np.repeat(before[firsts], np.diff(np.append(firsts, len(items))))
            number = (np.int64(level) << 58) + (items["part"].to_numpy() << 16) + bins
            return items.assign(sequence_id=number, offset=offsets, loose=(gaps[bins] * 2 >= capacity) & (not last))

        dealt = rows.withColumn("part", F.pmod("deal", F.lit(groups)))
        schema = StructType([*dealt.schema.fields]).add("sequence_id", "long").add("offset", "long").add("loose", "boolean")
        done = materialize(dealt.groupBy("part").applyInPandas(fill, schema), "packing")
        closed = done.where("not loose").select("row.*", "sequence_id", "offset")
        packed = closed if packed is None else packed.unionByName(closed)
        if last:
            return packed
        rows, level = done.where("loose").select("row", "length", "deal"), level + 1
        n = rows.count()


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, **columns: str) -> DataFrame:
    """Cut documents into token pieces and pack these; see :func:`token_pieces` and :func:`pack`."""
    return pack(materialize(token_pieces(docs, tokenizer_path, capacity, **columns).drop("ids"), "token-pieces"), capacity)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of each sequence, joined in order, from packed pieces that carry their ``ids``."""
    joined = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(joined.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))


def documents_packed(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's token pieces in sequences of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
