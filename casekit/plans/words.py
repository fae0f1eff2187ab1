"""Word-frequency jobs over ``documents`` and raw web ``pages``.

Tokens are exploded and counted with a partial (map-side) aggregate before
the shuffle, so every task sends at most one row per distinct word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casekit.functions.text import contraction_tokens, word_tokens
from casekit.operators.ordering import sorted_ordinal
from casekit.sources.tables import read_table


def word_count(df: DataFrame, tokens: Column, by: list[str] | None = None) -> DataFrame:
    """Occurrences of each token (per ``by`` group): ``(*by, word, n)``."""
    by = by or []
    exploded = df.select(*by, F.explode(tokens).alias("word"))
    return exploded.groupBy(*by, "word").agg(F.count("*").alias("n"))


def rank_words(counts: DataFrame) -> DataFrame:
    """Rank 1, 2, ... by count descending then word, without a single-task window."""
    return sorted_ordinal(counts, [F.col("n").desc(), F.col("word").asc()], "rank")


def top_words(counts: DataFrame, n: int | None = None) -> DataFrame:
    """The ``n`` most frequent words (all when ``n`` is None), ties broken by word."""
    ranked = rank_words(counts)
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def word_count_top(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Word occurrences over all documents with their frequency rank."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return top_words(word_count(docs, word_tokens(F.col("text"))), n).select("word", "n", "rank")


def contraction_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with ASCII apostrophes removed first, so contractions stay whole."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return top_words(word_count(docs, contraction_tokens(F.col("text")))).select("word", "n", "rank")


def word_count_by_language(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The top ``n`` words of each document language.

    The per-language row_number filter is planned as a group limit, which
    keeps only the local top ``n`` of each partition before the shuffle.
    """
    docs = read_table(spark, data_dir, "documents").select("lang", "text")
    counts = word_count(docs, word_tokens(F.col("text")), ["lang"])
    w = Window.partitionBy("lang").orderBy(F.col("n").desc(), F.col("word"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "lang", "word", "n", "rank")


def page_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts over stored raw HTML, tag and attribute names included."""
    pages = read_table(spark, data_dir, "pages").select("html")
    return word_count(pages, word_tokens(F.col("html")))


_TOKENS_SQL = """
WITH runs AS (
  SELECT {cols}unnest(regexp_extract_all({text}, '[\\p{{L}}\\p{{N}}_]+')) AS tok FROM {table})
SELECT {cols}lower(tok) AS word, count(*) AS n FROM runs
WHERE regexp_full_match(tok, '\\p{{L}}+') GROUP BY ALL
"""

WORD_COUNT_TOP_SQL = (
    "WITH c AS (" + _TOKENS_SQL.format(cols="", text="text", table="documents") + ")"
    " SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c")

CONTRACTION_WORD_COUNT_SQL = (
    "WITH c AS (" + _TOKENS_SQL.format(cols="", text="replace(text, '''', '')",
                                       table="documents") + ")"
    " SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c")

WORD_COUNT_BY_LANGUAGE_SQL = (
    "WITH c AS (" + _TOKENS_SQL.format(cols="lang, ", text="text", table="documents") + "),"
    " r AS (SELECT lang, word, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word)"
    " AS rank FROM c) SELECT * FROM r WHERE rank <= 100")

PAGE_WORD_COUNT_SQL = _TOKENS_SQL.format(cols="", text="html", table="pages")
