"""Exact duplicates: texts that are equal once A-Z are lower-cased."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.session import materialize
from casekit.sources.tables import read_table

BITMAP_PARTS = 2048


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else left alone; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def where_listed(rows: DataFrame, column: str, values: DataFrame, listed: bool = True) -> DataFrame:
    """Rows whose ``column`` may occur in ``values``, or with ``listed=False`` those for which it surely doesn't.

    Values are known by one bit each of a bitmap that never exceeds
    ``BITMAP_PARTS`` parts of 4 KB, so it can be sent to every task and rows
    need not be shuffled.  Some values that are not listed share a bit with
    one that is; nothing else goes wrong when the bitmap fills up.
    """
    def number(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(BITMAP_PARTS * 32768)) + 1

    bits = materialize(values.select(number(values.columns[0]).alias("bit")).groupBy(
        F.bitmap_bucket_number("bit").alias("_part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits")), "copies-bitmap")
    place = F.bitmap_bit_position(number(column))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.col("_byte").bitwiseAND(F.col("_mask")) != 0, F.lit(False))
    marked = rows.withColumn("_part", F.bitmap_bucket_number(number(column))).join(
        F.broadcast(bits), "_part", "left").withColumn("_byte", byte).withColumn(
            "_mask", F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), (place % 8 + 1).cast("int")))
    return marked.where(found if listed else ~found).select(*rows.columns)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """Find groups of equal texts and choose the row of each group that stays.

    Rows are grouped by a 128-bit hash of the normalised text, without the
    texts.  Within a group of several rows every text is compared with the text
    of one of them; rows that differ, hash collisions, form groups of their
    own.  Only texts that share a hash are moved for that comparison, and a
    group may be of any size: it is joined, never gathered.

    ``keep`` is ``smallest`` or ``largest``: which id of a group stays.  Null
    ids count as smaller than none: they stay only in groups without other
    ids.  Rows that repeat both id and text can't be told apart and are all
    marked alike.  Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("doc_id"), lower_ascii(F.col(text_col)).alias("body"))
    hashed = texts.withColumn("digest", F.unhex(F.md5("body")))
    rows = materialize(hashed.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256")), "copies-rows")
    shared = materialize(
        rows.groupBy("digest").agg(F.count("*").alias("n"), best("doc_id").alias("lead"))
        .where("n > 1"), "copies-shared")
    several = materialize(where_listed(hashed, "digest", shared.select("digest")).join(shared, "digest"), "copies-texts")
    leads = materialize(several.where(F.col("doc_id").eqNullSafe(F.col("lead")))
                        .groupBy("digest").agg(F.min("body").alias("lead_body")), "copies-leads")
    compared = materialize(
        several.join(leads, "digest").select(
            "doc_id", "digest", F.sha2("body", 256).alias("text_sha256"),
            F.when(F.col("body") != F.col("lead_body"), F.col("body")).alias("other")), "copies-compared")
    groups = materialize(
        compared.groupBy("digest", "other").agg(F.count("*").alias("group_size"),
                                                best("doc_id").alias("keep_id")), "copies-groups")
    grouped = compared.alias("r").join(
        groups.alias("g"), (F.col("r.digest") == F.col("g.digest"))
        & F.col("r.other").eqNullSafe(F.col("g.other"))).select(
            "doc_id", "keep_id", "group_size", "text_sha256")
    alone = rows.join(shared, "digest", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` without copies; of rows that repeat both id and text one stays.

    Only rows whose text occurs more than once are shuffled.
    """
    found = materialize(exact_copies(docs, id_col, text_col, keep), "copies-found")
    repeated = found.where("group_size > 1").select("text_sha256")
    kept = found.where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text")).distinct()
    hashed = docs.withColumn("_text_sha256", F.sha2(lower_ascii(F.col(text_col)), 256))
    several = where_listed(hashed, "_text_sha256", repeated)
    same = several[id_col].eqNullSafe(kept["_kept_id"]) & (several["_text_sha256"] == kept["_kept_text"])
    chosen = several.join(kept, same, "left_semi").dropDuplicates([id_col, "_text_sha256"])
    return where_listed(hashed, "_text_sha256", repeated, listed=False).unionByName(chosen).drop("_text_sha256")


def documents_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one of the largest id."""
    return exact_copies(read_table(spark, data_dir, "documents"), keep="largest")
