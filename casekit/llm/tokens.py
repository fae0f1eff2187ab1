"""Counting the subword tokens of texts without keeping the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.sources.tables import read_table

MARK = "▁"
CHUNK = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
KEPT_CHUNKS, KEPT_LENGTH = 400_000, 64
NO_RANK = np.iinfo(np.int64).max


class PairMerger:
    """Counts what is left of character sequences after all merges of a vocabulary.

    A vocabulary piece can be merged from any two pieces that spell it; better
    scores go first, and of equal scores the leftmost.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): k + 1 for k, i in enumerate(ids)}
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that span words; their tokens can't be counted word by word")
        self.characters = {piece: k for piece, k in pieces.items() if len(piece) == 1}
        scores = [model.get_score(i) for i in ids]
        order = {score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))}
        ranks = np.array([0, *(order[s] for s in scores)], dtype=np.int64)
        self.width = len(pieces) + 1
        pairs = sorted((pieces[p[:k]] * self.width + pieces[p[k:]], whole) for p, whole in pieces.items()
                       for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces)
        self.keys = np.array([key for key, _ in pairs] + [NO_RANK], dtype=np.int64)
        self.merged = np.array([whole for _, whole in pairs] + [0], dtype=np.int64)
        self.ranks = np.append(ranks[self.merged[:-1]], NO_RANK)
        # Pieces from which a pair of no worse rank can arise: their merges must go one by one.
        self.hasty = np.zeros(self.width, dtype=bool)
        for key, whole in pairs:
            for part in divmod(key, self.width):
                self.hasty[part] |= ranks[whole] <= ranks[part]

    def count(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each chunk; a character without a piece counts as its UTF-8 bytes."""
        totals = np.zeros(len(chunks), dtype=np.int64)
        symbols = np.array([self.characters.get(c, 0) for chunk in chunks for c in chunk], dtype=np.int64)
        owner = np.repeat(np.arange(len(chunks)), [len(chunk) for chunk in chunks])
        if not symbols.all():
            bytes_of = np.array([len(c.encode()) for chunk in chunks for c in chunk])
            totals += np.bincount(owner[symbols == 0], bytes_of[symbols == 0] - 1, len(chunks)).astype(np.int64)
        while len(symbols):
            keys = np.full(len(symbols), -1, dtype=np.int64)
            same = owner[1:] == owner[:-1]
            keys[:-1][same] = symbols[:-1][same] * self.width + symbols[1:][same]
            found = np.searchsorted(self.keys, keys)
            found[self.keys[found] != keys] = len(self.keys) - 1
            rank = self.ranks[found]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            over = best == NO_RANK
            totals += np.bincount(owner[over], minlength=len(chunks))
            at = np.flatnonzero((rank == best) & ~over)
            # All pairs of the lowest rank merge at once, left to right where they overlap.
            first = np.diff(owner[at], prepend=-1) != 0
            chain = np.cumsum(first | (np.diff(at, prepend=-2) > 1))
            place = at - at[np.searchsorted(chain, chain)]
            whole = self.merged[found[at]]
            take = np.where(self.hasty[whole], first, place % 2 == 0)
            at, whole = at[take], whole[take]
            symbols[at] = whole
            keep = ~over
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return totals


@lru_cache(maxsize=2)
def merger(path: str) -> PairMerger:
    return PairMerger(path)


class ChunkCounts(dict):
    """Known token counts of short chunks; it starts anew when full."""

    def learn(self, chunks: set[str], pairs: PairMerger) -> None:
        if len(self) > KEPT_CHUNKS:
            self.clear()
        ordered = sorted(chunks, key=len)
        for i in range(0, len(ordered), 20_000):
            part = ordered[i:i + 20_000]
            self.update(zip(part, pairs.count(part).tolist()))


def chunks_of(text: str) -> list[str]:
    """A text as the vocabulary sees it, cut before the blanks of each word."""
    return CHUNK.findall(MARK + text.replace(" ", MARK)) if text else []


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more tokens than ``limit``.

    Counts equal those of the sentencepiece library for a pair-merging model
    without text normalisation.  Null counts as empty, which has no tokens.
    Texts are read whole; chunks met before are looked up.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, known = merger(model_path), ChunkCounts()
        for batch in batches:
            totals = []
            for start in range(0, len(batch), 500):
                parts = [chunks_of(text) for text in batch["text"].iloc[start:start + 500]]
                new = set().union(*parts).difference(known)
                if len(known) + len(new) > KEPT_CHUNKS:
                    known.clear()
                    new = set().union(*parts)
                known.learn(new, pairs)
                totals += [sum(map(known.__getitem__, part)) for part in parts]
                for long in [chunk for chunk in new if len(chunk) > KEPT_LENGTH]:
                    del known[long]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": totals})

    text = F.coalesce(F.col(text_col), F.lit(""))
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text")).mapInPandas(
        counted, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def documents_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with those over 4096 tokens marked."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), f"{folder}/piece_bpe_32k.model")
