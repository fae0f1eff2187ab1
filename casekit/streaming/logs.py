"""Device log lines arriving as files, parsed by a restartable stream.

Accepted lines become a long key-value table ``(line_id, field, value)``;
malformed lines go to a rejects table with their reason.  Both sinks are
file sinks with their own checkpoints, so a restart neither loses nor
repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.plans.logs import parse_lines
from casekit.session import scratch_path
from casekit.sources.tables import table_files
from casekit.streaming.files import append_files, file_stream, run_to_end

LINE_SCHEMA = "line_id long, line string"
KV_SCHEMA = "line_id long, field string, value string"


def parse_log_stream(spark: SparkSession, folder: str, table: str, rejects: str, checkpoint: str,
                     files_glob: str | None = None) -> None:
    """One available-now run: parse new log files into ``table`` and ``rejects``."""
    parsed = parse_lines(file_stream(spark, folder, LINE_SCHEMA, files_glob))
    kv = parsed.where(F.col("reason").isNull()).select(
        "line_id", F.explode("entries").alias("e")).select(
        "line_id", F.col("e.key").alias("field"), F.col("e.value").alias("value"))
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    run_to_end(append_files(kv, table, f"{checkpoint}/table"),
               append_files(bad, rejects, f"{checkpoint}/rejects"))


def log_stream_etl(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Long key-value table of accepted log lines, built by a restartable stream."""
    root = out_root or scratch_path(spark, "log-stream")
    for _ in range(2):
        parse_log_stream(spark, table_files(data_dir, "device_logs"), f"{root}/table", f"{root}/rejects",
                         f"{root}/checkpoint")
    return spark.read.schema(KV_SCHEMA).parquet(f"{root}/table")
