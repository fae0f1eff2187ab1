"""Login streams: ingest login files into a table, and keep daily activity counts.

Both jobs read the login files as a stream with a declared schema and a
checkpoint, so they can be stopped and started again at any time without
losing or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.session import scratch_path
from casekit.sources.tables import table_files
from casekit.streaming.files import append_files, file_stream, run_to_end, upsert_batches

LOGIN_SCHEMA = "user_id long, time_stamp timestamp_ntz"
TABLE_SCHEMA = "user_id long, time_stamp timestamp_ntz, login_date date"
REJECT_SCHEMA = "user_id long, time_stamp timestamp_ntz, reason string"
DAILY_SCHEMA = "n_logins long, n_users long, day date"


def ingest_logins(spark: SparkSession, folder: str, table: str, rejects: str, checkpoint: str,
                  files_glob: str | None = None) -> None:
    """Append new login files to ``table`` (partitioned by login_date) and bad rows to
    ``rejects``; one available-now run."""
    logins = file_stream(spark, folder, LOGIN_SCHEMA, files_glob)
    ok = F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull()
    good = logins.where(ok).withColumn("login_date", F.to_date("time_stamp"))
    bad = logins.where(~ok).withColumn(
        "reason", F.when(F.col("user_id").isNull(), F.lit("missing_user")).otherwise(
            F.lit("missing_time")))
    # few files per login date and micro-batch, with a busy date spread over several tasks
    good = good.hint("rebalance", "login_date")
    run_to_end(append_files(good, table, f"{checkpoint}/table", ["login_date"]),
               append_files(bad, rejects, f"{checkpoint}/rejects"))


def login_stream_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None
                        ) -> DataFrame:
    """Login rows ingested by a restartable stream, with their login date.

    Runs the stream to the end of the landed files, then once more as a
    restart (which finds nothing new), and reads the table back.
    """
    root = out_root or scratch_path(spark, "login-stream")
    for _ in range(2):
        ingest_logins(spark, table_files(data_dir, "logins"), f"{root}/table", f"{root}/rejects",
                      f"{root}/checkpoint")
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{root}/table")


def _daily_upsert(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = batch.select("day", "user_id", F.col("count").alias("n"),
                             F.lit(batch_id).cast("long").alias("batch_id"))
        (pairs.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(f"{root}/pairs"))
        written = spark.read.schema("user_id long, n long, day date, batch_id long").parquet(f"{root}/pairs")
        # read back, since using the batch again would count its logins again
        changed = written.where(F.col("batch_id") == batch_id).select("day").distinct()
        known = written.join(changed, "day", "left_semi")
        latest = known.groupBy("day", "user_id").agg(F.max("n").alias("n"))
        daily = latest.groupBy("day").agg(F.sum("n").cast("long").alias("n_logins"),
                                          F.count("*").cast("long").alias("n_users"))
        (daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{root}/daily"))
    return handle


def daily_login_counts(spark: SparkSession, folder: str, root: str,
                       files_glob: str | None = None) -> None:
    """One available-now run of the daily counts stream.

    State: a running login count per (day, account) in the stream's state
    store, updated as files arrive, late rows for old days included.  Each
    micro-batch hands over the pairs it changed; they are written under the
    batch id (so a replayed batch overwrites itself) and the totals of the
    touched days are recomputed and overwritten in the result table.
    """
    logins = file_stream(spark, folder, LOGIN_SCHEMA, files_glob).where(
        F.col("user_id").isNotNull() & F.col("time_stamp").isNotNull())
    pairs = logins.groupBy(F.to_date("time_stamp").alias("day"), "user_id").count()
    run_to_end(upsert_batches(pairs, _daily_upsert(root), f"{root}/checkpoint"))


def login_stream_daily_counts(spark: SparkSession, data_dir: str, out_root: str | None = None
                              ) -> DataFrame:
    """Logins and distinct active accounts per day, kept by a restartable stream."""
    root = out_root or scratch_path(spark, "login-daily")
    for _ in range(2):
        daily_login_counts(spark, table_files(data_dir, "logins"), root)
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{root}/daily").select(
        "day", "n_logins", "n_users")


LOGIN_STREAM_DAILY_COUNTS_SQL = """
SELECT CAST(time_stamp AS DATE) AS day, count(*) AS n_logins, count(DISTINCT user_id) AS n_users
FROM logins WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL GROUP BY 1
"""

LOGIN_STREAM_INGEST_SQL = """
SELECT user_id, time_stamp, CAST(time_stamp AS DATE) AS login_date
FROM logins WHERE user_id IS NOT NULL AND time_stamp IS NOT NULL
"""
