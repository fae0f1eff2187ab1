"""Removing passages that occur more than once in a corpus, to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.llm.hashing import BASE, BASE_INVERSE, BYTE_VALUES, encoded, mix, powers
from casekit.llm.suffixes import suffix_array
from casekit.session import materialize
from casekit.sources.tables import read_table

GRAM = 16
REACH = 256
STEP = 16
ANCHORS = "key long, first int, last int, anchor int, inner long, outer long, decided boolean"
CONTEXTS = "key long, first int, last int, anchor int, decided boolean, start int, context binary"


class Sums:
    """Hashes of any stretches of a byte string, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(BASE_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each stretch; equal stretches have equal hashes wherever they are."""
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def anchors(sums: Sums, starts: np.ndarray, sizes: np.ndarray, length: int) -> pd.DataFrame:
    """Share out all places where a string of ``length`` bytes can start among anchors.

    A string's anchor is the place of the least hash of a short gram within its
    first bytes, so equal strings have their anchors at equal offsets.
    Returns the anchors with their texts and the first and last start of each.
    """
    n = len(sums.sums) - 1
    places = np.arange(n - GRAM + 1)
    least = sums.of(places, places + GRAM) >> np.uint64(28) << np.uint64(28) | places.astype(np.uint64)
    for k in (1 << np.arange(REACH.bit_length() - 1)).tolist():
        least = np.minimum(least[:-k], least[k:]) if len(least) > k else least[:0]
    chosen = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    usable = np.maximum(0, sizes - length + 1)
    text = np.repeat(np.arange(len(sizes)), usable)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(usable) - usable, usable) + starts[text]
    anchor = chosen[begin]
    edge = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(edge[1:], len(begin))[:len(edge)] - 1
    return pd.DataFrame({"text": text[edge], "anchor": anchor[edge], "first": begin[edge], "last": begin[last]})


def repeated_here(found: pd.DataFrame, sums: Sums, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors around which the text occurs elsewhere in this block, and those of them that stand for the others.

    The texts are cut at their anchors into phrases.  The suffix array of the
    phrases brings equal stretches together; neighbours in it are compared
    phrase by phrase, to the left over the reach of an anchor and to the right
    over the whole length.
    """
    text, anchor = found["text"].to_numpy(), found["anchor"].to_numpy()
    final = np.diff(text, append=-1) != 0
    stop = np.where(final, ends[text], np.append(anchor[1:], 0))
    _, phrase = np.unique(sums.of(anchor, stop), return_inverse=True)
    # Each text ends with a symbol of its own, so no match runs on into the next text.
    symbols = np.insert(phrase + final.sum(), np.flatnonzero(final) + 1, np.arange(final.sum()))
    sizes = np.insert(stop - anchor, np.flatnonzero(final) + 1, 0)
    place = np.arange(len(anchor)) + np.cumsum(final) - final
    index = np.full(len(symbols), -1)
    index[place] = np.arange(len(anchor))
    order = suffix_array(symbols.tolist())
    order = order[index[order] >= 0]
    one, two = order[:-1], order[1:]

    def common(step: int, wanted: int) -> np.ndarray:
        total, alive, k = np.zeros(len(one), dtype=np.int64), np.arange(len(one)), 0 if step > 0 else -1
        while len(alive):
            a, b = one[alive] + k, two[alive] + k
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(symbols))
            alive, a, b = alive[inside], a[inside], b[inside]
            same = symbols[a] == symbols[b]
            alive = alive[same]
            total[alive] += sizes[a[same]]
            alive, k = alive[total[alive] < wanted], k + step
        return total >= wanted

    both = common(1, length) & common(-1, REACH - 1)
    repeated, stands = np.zeros(len(anchor), dtype=bool), np.zeros(len(anchor), dtype=bool)
    repeated[index[one[both]]] = repeated[index[two[both]]] = True
    stands[index[one[both & ~np.append(False, both[:-1])]]] = True
    return repeated, stands


def anchor_table(texts: DataFrame, length: int) -> DataFrame:
    """Anchors of all texts with hashes of what surely and of what possibly is common to their strings.

    ``inner`` is what all strings of an anchor share, ``outer`` what they span
    together.  Anchors repeated in the same block are decided at once; of
    equal ones only one goes on, for comparison with other blocks.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, part in encoded(batch["text"]):
                keys = batch["key"].to_numpy()[place]
                sizes = np.array([len(t) for t in part])
                starts = np.cumsum(sizes) - sizes
                if not (sizes >= length).any():
                    continue
                sums = Sums(np.frombuffer(b"".join(part), dtype=np.uint8))
                rows = anchors(sums, starts, sizes, length)
                text, anchor = rows["text"].to_numpy(), rows["anchor"].to_numpy()
                repeated, stands = repeated_here(rows, sums, starts + sizes, length)
                left, right = anchor - REACH + 1, anchor + length
                whole = (left >= starts[text]) & (right <= (starts + sizes)[text])
                inner = sums.of(anchor, anchor + length - REACH + 1).view(np.int64)
                outer = sums.of(np.where(whole, left, 0), np.where(whole, right, 0)).view(np.int64)
                shown = ~repeated | stands
                yield pd.DataFrame({
                    "key": keys[text], "first": rows["first"] - starts[text], "last": rows["last"] - starts[text],
                    "anchor": anchor - starts[text], "inner": pd.array(np.where(shown, inner, 0), dtype="Int64").copy(),
                    "outer": pd.array(outer, dtype="Int64"), "decided": repeated}).assign(
                        inner=lambda d: d["inner"].mask(~shown), outer=lambda d: d["outer"].mask(~shown | ~whole))

    return texts.mapInPandas(found, ANCHORS)


def seen_twice(rows: DataFrame, column: str) -> DataFrame:
    """Values of a column that more than one row holds."""
    return materialize(rows.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column),
                       "repeats-seen")


def narrow(contexts: DataFrame, width: int, length: int) -> tuple[DataFrame, DataFrame]:
    """Cut the open starts of each anchor into ranges of ``width`` and compare these across the corpus.

    Returns the ranges whose starts are all repeated, and those still open.
    """
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch.iloc[low:low + 2000]
                sizes = part["context"].str.len().to_numpy()
                base = np.cumsum(sizes) - sizes - part["start"].to_numpy()
                sums = Sums(np.frombuffer(b"".join(part["context"]), dtype=np.uint8))
                first, last, anchor = (part[c].to_numpy() for c in ("first", "last", "anchor"))
                # Ranges lie on a grid of offsets from the anchor, so equal strings fall in equal ranges.
                top, bottom = (anchor - first) // width, (anchor - last) // width
                row = np.repeat(np.arange(len(part)), top - bottom + 1)
                slot = bottom[row] + np.arange(len(row)) - np.repeat(np.cumsum(top - bottom + 1) - (top - bottom + 1), top - bottom + 1)
                near, far = anchor[row] - slot * width, anchor[row] - slot * width - width + 1
                inside = (far >= part["start"].to_numpy()[row]) & (near + length <= (part["start"].to_numpy() + sizes)[row])
                shift = base[row]
                inner = sums.of(near + shift, far + length + shift).view(np.int64)
                outer = sums.of(np.where(inside, far + shift, 0), np.where(inside, near + length + shift, 0)).view(np.int64)
                yield pd.DataFrame({
                    "key": part["key"].to_numpy()[row], "first": np.maximum(far, first[row]), "last": np.minimum(near, last[row]),
                    "anchor": anchor[row], "decided": part["decided"].to_numpy()[row], "inner": inner ^ slot, "outer": pd.array(outer ^ slot, dtype="Int64")}).assign(
                        outer=lambda d: d["outer"].mask(~inside))

    schema = "key long, first int, last int, anchor int, decided boolean, inner long, outer long"
    return split_seen(materialize(contexts.mapInPandas(ranges, schema), "repeats-ranges"))


def split_seen(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose whole span occurs elsewhere too, and what is left to compare.

    Left are the rows of which only the common part occurs elsewhere, and, for
    comparison with these, one decided row of each different span.
    """
    possible = materialize(rows.join(seen_twice(rows, "inner"), "inner", "left_semi"), "repeats-possible")
    whole = seen_twice(possible, "outer").withColumn("seen", F.lit(True))
    marked = materialize(possible.join(whole, "outer", "left").select(
        *rows.columns, F.coalesce("seen", F.lit(False)).alias("seen")), "repeats-marked")
    unsure = marked.where("not seen and not decided").drop("seen")
    row = F.struct(*[F.lit(True).alias(c) if c == "decided" else F.col(c) for c in rows.columns])
    others = marked.where("seen or decided").groupBy("outer").agg(F.min(row).alias("row")).select("row.*")
    others = others.join(materialize(unsure.select("inner").distinct(), "repeats-unsure"), "inner", "left_semi")
    return marked.where("seen and not decided"), unsure.unionByName(others.select(*rows.columns))


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """Ranges of places in each text where a string starts that also starts elsewhere."""
    found = materialize(anchor_table(texts, length), "repeats-anchors")
    whole, unsure = split_seen(found.where("inner is not null"))
    places = ["key", "first", "last"]
    done = found.where("decided").select(*places).unionByName(whole.select(*places))
    ranges = ["first", "last", "anchor", "decided"]
    per_text = materialize(unsure.groupBy("key").agg(F.collect_list(F.struct(*ranges)).alias("open")).select(
        "key", *[F.col(f"open.{c}").alias(c) for c in ranges]), "repeats-open")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, data in encoded(batch["text"]):
                part = batch.iloc[place]
                owner = np.repeat(np.arange(len(part)), part["anchor"].map(len))
                rows = pd.DataFrame({"key": part["key"].to_numpy()[owner],
                                     **{c: np.concatenate(part[c].to_numpy()) for c in ranges}})
                rows["start"] = np.maximum(0, rows["anchor"] - REACH + 1)
                rows["context"] = [data[i][start:anchor + length] for i, start, anchor in zip(
                    owner.tolist(), rows["start"].tolist(), rows["anchor"].tolist())]
                yield rows

    contexts = materialize(texts.join(per_text, "key").dropDuplicates(["key"]).mapInPandas(cut, CONTEXTS), "repeats-contexts")
    for width in (STEP, 1):
        whole, unsure = narrow(contexts, width, length)
        done = done.unionByName(whole.select(*places))
        around = contexts.select("key", "anchor", "start", "context").dropDuplicates(["key", "anchor"])
        contexts = unsure.select(*places, "anchor", "decided").join(around, ["key", "anchor"])
    return done


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which starts anywhere else too.

    Texts are UTF-8 bytes, null counts as empty, and strings are judged on the
    texts as given.  Blocks of texts find their own repeats with suffix
    arrays over phrases; hashes of the strings around each anchor find those
    between blocks.  Where a repeated passage begins or ends, ranges of starts
    are halved in two steps down to single bytes.  Equality of strings between
    blocks is equality of 64-bit hashes and lengths.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed), ``kept`` (the bytes left).  ``length`` must be
    over 256.  Rows that repeat both id and text are repeats of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(F.col(id_col), text).alias("key"), F.col(id_col).alias("doc_id"), text.alias("text"))
    starts = materialize(repeated_starts(texts.select("key", "text"), length).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("repeated")).select(
            "key", "repeated.first", "repeated.last"), "repeats-starts")

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, firsts, lasts in zip(batch["doc_id"], batch["text"], batch["first"], batch["last"]):
                data, kept, end, spans = text.encode(), [], 0, 0
                for first, last in () if firsts is None else zip(firsts.tolist(), lasts.tolist()):
                    if first > end or not spans:
                        kept.append(data[end:first])
                        spans += 1
                    end = max(end, last + length)
                left = b"".join([*kept, data[end:]])
                rows.append((doc_id, len(data), len(data) - len(left), spans, left))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.join(starts, "key", "left").select("doc_id", "text", "first", "last").mapInPandas(
        strip, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
