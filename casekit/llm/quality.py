"""Quality filtering by importance resampling.

Two generative models of hashed n-grams are counted, one over documents
labelled good and one over all documents.  A document's weight is the ratio of
its probabilities under the two, and documents are drawn in proportion to
their weights without replacement: the ``k`` largest sums of log weight and
Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.llm.hashing import in_pieces, word_hashes
from casekit.session import materialize
from casekit.sources.tables import read_table

GRAM_BITS = 14
GRAMS = 1 << GRAM_BITS
WIDTH = GRAMS + 2
MOST_TABLES = 256
FEW_ROWS = 10_000
RARE = 20.0
PASSAGE = 512


def short_pieces(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts, at most ``MOST_TABLES`` each, so that they have no more languages."""
    for first, last in in_pieces(texts):
        for start in range(first, last, MOST_TABLES):
            yield start, min(last, start + MOST_TABLES)


def features(texts: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of everything countable in the texts, and the index of the text each belongs to.

    Counted are three-byte grams, words that repeat the word before them, and
    other words; every group of texts has ``WIDTH`` buckets of its own.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8).astype(np.uint32)
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    buckets = (grams * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])[:len(buckets)]
    words, counts = word_hashes(texts)
    word_text = np.repeat(np.arange(len(texts)), counts)
    fresh = np.ones(len(words), dtype=np.int64)
    fresh[1:] = (words[1:] != words[:-1]) | (word_text[1:] != word_text[:-1])
    text = np.concatenate([text, word_text])
    return np.concatenate([buckets[:len(text) - len(words)], GRAMS + fresh]) + groups[text] * WIDTH, text


def count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of language and bucket with counts in all texts and in good texts.

    A language may have several rows for a bucket, as at most ``MOST_TABLES`` languages are held at once.
    """
    totals: dict[str, np.ndarray] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for language, (n_all, n_good) in totals.items():
            used = np.flatnonzero(n_all)
            yield pd.DataFrame({"language": language, "bucket": used, "n_all": n_all[used], "n_good": n_good[used]})
        totals.clear()

    for batch in batches:
        texts, good = [t.encode() for t in batch["text"]], batch["good"].to_numpy(dtype=bool)
        for first, last in short_pieces(texts):
            groups, languages = pd.factorize(batch["language"].to_numpy()[first:last])
            buckets, text = features(texts[first:last], groups)
            size = len(languages) * WIDTH
            n_all = np.bincount(buckets, minlength=size).reshape(-1, WIDTH)
            n_good = np.bincount(buckets[good[first:last][text]], minlength=size).reshape(-1, WIDTH)
            for language, *counts in zip(languages, n_all, n_good):
                if language not in totals and len(totals) >= MOST_TABLES:
                    yield from rows()
                totals[language] = totals.get(language, 0) + np.stack(counts)
    yield from rows()


def log_ratios(counts: pd.DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Buckets of each language, and log of how much likelier each is in good texts than in all texts.

    The count in good texts is held against the one expected there from all
    texts.  Both are raised by ``RARE``, so buckets too rare to tell say little.
    """
    models = {}
    for language, own in counts.groupby("language"):
        buckets, good = own["bucket"].to_numpy(), own["n_good"].to_numpy(dtype=float)
        expected = own["n_all"].to_numpy(dtype=float)
        for part in (buckets < GRAMS, buckets >= GRAMS):
            expected[part] *= good[part].sum() / max(1, expected[part].sum())
        models[language] = buckets, np.log(good + RARE) - np.log(expected + RARE)
    return models


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of a finite column, found by narrowing histograms."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    value = F.col(column)
    while True:
        within = df.where((value >= low) & (value <= high))
        n, width = within.count(), (high - low) / 1024
        if n <= FEW_ROWS or low + width <= low or high - width >= high:
            rows = within.groupBy(column).count().orderBy(F.desc(column)).limit(FEW_ROWS).collect()
            for row in rows:
                k -= row["count"]
                if k <= 0:
                    return row[column]
            return low
        slots = within.groupBy(F.least(F.floor((value - low) / width), F.lit(1023)).alias("slot")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for slot in sorted(slots.collect(), key=lambda r: -r["slot"]):
            if slot["n"] >= k:
                low, high = slot["low"], slot["high"]
                break
            k -= slot["n"]


def resample_quality(docs: DataFrame, good_ids: DataFrame, draws: int | None = None, floor: float = -10.0,
                     unjudged: float = 0.0, seed: int = 11, max_labels: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text",
                     language_col: str = "lang") -> DataFrame:
    """Add ``log_weight``, ``draw`` and ``accepted`` to every row of ``docs``.

    ``good_ids`` has one column, ids of documents labelled good; at most
    ``max_labels`` of them, chosen by hash, fit the good model, and all
    documents fit the other.  Every language has both models of its own, so
    that the labels' mix of languages doesn't matter.  A text of more than
    ``PASSAGE`` features weighs as much as an average passage of that many,
    for else the length of texts would outweigh both quality and chance.

    ``draws`` documents are drawn, or as many as have a log weight above
    ``floor`` if it is None.  The noise comes from ids and ``seed``, so reruns
    agree and another seed draws others; documents of equal draw are accepted
    alike.

    Null and empty texts and all documents of a language without good ones
    have the log weight ``unjudged``, a finite number; by default they are
    accepted unless ``draws`` is set.  Columns of ``docs`` with the names of the
    added ones are replaced.  The tables of counts are of fixed size for each
    language with good documents, and only those are gathered.
    """
    spark = docs.sparkSession
    labelled = good_ids.toDF("good_id").where("good_id is not null").distinct()
    if labelled.count() > max_labels:
        labelled = labelled.orderBy(F.xxhash64("good_id", F.lit(seed)), "good_id").limit(max_labels)
    text = F.coalesce(F.col(text_col), F.lit(""))
    language = F.coalesce(F.concat(F.lit("="), F.col(language_col).cast("string")), F.lit("none"))
    marked = docs.select(F.col(id_col).alias("id"), text.alias("text"), language.alias("language")).join(
        F.broadcast(labelled), F.col("id") == F.col("good_id"), "left").select(
            "text", "language", F.col("good_id").isNotNull().alias("good"))
    counts = materialize(marked.mapInPandas(count_features, "language string, bucket int, n_all long, n_good long").groupBy(
        "language", "bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_good").alias("n_good")), "quality-counts")
    fitted = counts.where("n_good > 0").select("language").distinct()
    shared = spark.sparkContext.broadcast(log_ratios(counts.join(fitted, "language", "left_semi").toPandas()))

    def log_weight(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch, named in batches:
            texts, weights = [t.encode() for t in batch], [np.zeros(0)]
            for first, last in short_pieces(texts):
                groups, languages = pd.factorize(named.to_numpy()[first:last])
                judged = np.array([language in shared.value for language in languages])[groups]
                judged &= np.array([len(t) > 0 for t in texts[first:last]])
                ratios = np.zeros((len(languages), WIDTH))
                for row, language in zip(ratios, languages):
                    if language in shared.value:
                        known, values = shared.value[language]
                        row[known] = values
                buckets, owner = features(texts[first:last], groups)
                sums = np.bincount(owner, ratios.ravel()[buckets], last - first)
                sums *= PASSAGE / np.maximum(PASSAGE, np.bincount(owner, minlength=last - first))
                weights.append(np.where(judged, sums, unjudged))
            yield pd.Series(np.concatenate(weights))

    weigh = F.pandas_udf(log_weight, "double")
    weighed = docs.withColumn("log_weight", weigh(text, language))
    chance = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = F.col("log_weight") - F.log(-F.log(chance))
    weights = materialize(weighed.select("log_weight", drawn.alias("draw")), "quality-weights")
    k = weights.where(F.col("log_weight") > floor).count() if draws is None else min(draws, weights.count())
    least = kth_largest(weights, "draw", k) if k else float("inf")
    return weighed.withColumn("draw", drawn).withColumn("accepted", F.col("draw") >= least)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people have labelled good."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def accepted_documents(docs: DataFrame, good_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality filter accepts."""
    return resample_quality(docs, good_ids).where("accepted").select(*docs.columns)


def documents_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether the quality filter accepts it."""
    return resample_quality(read_table(spark, data_dir, "documents"), good_documents(spark, data_dir)).select(
        "doc_id", "log_weight", "draw", "accepted")
