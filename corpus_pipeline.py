"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept.  All but the last return documents with their own columns; the
last returns the place of every token piece in the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from casekit.llm.exact import drop_copies
from casekit.llm.mixing import mixed_documents
from casekit.llm.near import drop_near_duplicates
from casekit.llm.packing import pack_documents
from casekit.llm.quality import accepted_documents, good_documents
from casekit.session import materialize
from casekit.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that don't read like those labelled good."""
    return accepted_documents(docs, good_documents(spark, data_dir))


def drop_exact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each set of equal texts."""
    return drop_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality", filter_quality),
    ("exact duplicates", drop_exact),
    ("near duplicates", drop_near),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each stage's result written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
