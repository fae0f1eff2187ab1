"""Streams over files delivered in two parts, with a restart: nothing lost, nothing repeated."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from casekit.streaming.logins import (DAILY_SCHEMA, TABLE_SCHEMA, daily_login_counts, ingest_logins,
                                      login_stream_daily_counts, login_stream_ingest)
from casekit.streaming.logs import log_stream_etl


@pytest.fixture(scope="module")
def small_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


def deliver(src: str, dst_dir, name: str, part: int):
    """Write half of a table (by row position) as one new landed file."""
    t = pq.read_table(src)
    half = t.num_rows // 2
    piece = t.slice(0, half) if part == 1 else t.slice(half)
    pq.write_table(piece, str(dst_dir / f"{name}-{part}.parquet"))
    return t


def test_login_ingest_and_daily_counts_survive_restarts(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    root = tmp_path / "out"
    table = deliver(f"{small_dir}/logins.parquet", landing, "logins", 1).to_pylist()
    for run in range(3):
        if run == 2:
            deliver(f"{small_dir}/logins.parquet", landing, "logins", 2)
        ingest_logins(spark, str(landing), str(root / "t"), str(root / "r"), str(root / "c"),
                      "logins-*.parquet")
        daily_login_counts(spark, str(landing), str(root / "d"), "logins-*.parquet")
    want = Counter((r["user_id"], r["time_stamp"]) for r in table
                   if r["user_id"] is not None and r["time_stamp"] is not None)
    got = spark.read.schema(TABLE_SCHEMA).parquet(str(root / "t")).collect()
    assert Counter((r["user_id"], r["time_stamp"]) for r in got) == want
    assert all(r["login_date"] == r["time_stamp"].date() for r in got)
    days = {}
    for (user, ts), n in want.items():
        d = days.setdefault(ts.date(), [0, set()])
        d[0] += n
        d[1].add(user)
    daily = spark.read.schema(DAILY_SCHEMA).parquet(str(root / "d" / "daily")).collect()
    assert {r["day"]: (r["n_logins"], r["n_users"]) for r in daily} == {
        k: (v[0], len(v[1])) for k, v in days.items()}


def test_a_busy_day_is_written_by_several_tasks(spark, tmp_path):
    days = F.when(F.col("id") % 100 == 0, F.lit("2024-03-02")).otherwise(F.lit("2024-03-01"))
    spark.range(200_000).select(F.xxhash64("id").alias("user_id"), days.cast("timestamp_ntz").alias("time_stamp")).write.parquet(
        f"{tmp_path}/landed")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100KB")
    try:
        for _ in range(2):
            ingest_logins(spark, f"{tmp_path}/landed", f"{tmp_path}/table", f"{tmp_path}/rejects", f"{tmp_path}/checkpoint")
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "table" / "login_date=2024-03-01").glob("*.parquet"))) > 3
    assert len(list((tmp_path / "table" / "login_date=2024-03-02").glob("*.parquet"))) == 1
    assert spark.read.parquet(f"{tmp_path}/table").count() == 200_000


@pytest.mark.parametrize("files", [1, 3])
def test_tables_of_one_or_many_files_are_streamed_whole(spark, tmp_path, files):
    """A table may be a single file or a folder of files."""
    def save(df, name):
        if files > 1:
            df.repartition(files).write.parquet(f"{tmp_path}/{name}.parquet")
        else:
            pq.write_table(df.toArrow(), f"{tmp_path}/{name}.parquet")

    day = F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 2).cast("int"))
    save(spark.range(60).select((F.col("id") % 6).alias("user_id"), day.cast("timestamp_ntz").alias("time_stamp")), "logins")
    save(spark.range(9).select(F.col("id").alias("line_id"), F.lit("no log line").alias("line")), "device_logs")
    assert login_stream_ingest(spark, str(tmp_path), f"{tmp_path}/ingest").count() == 60
    daily = login_stream_daily_counts(spark, str(tmp_path), f"{tmp_path}/daily").orderBy("day").collect()
    assert [(str(r["day"]), r["n_logins"], r["n_users"]) for r in daily] == [("2024-03-01", 30, 3), ("2024-03-02", 30, 3)]
    log_stream_etl(spark, str(tmp_path), f"{tmp_path}/logs")
    assert spark.read.parquet(f"{tmp_path}/logs/rejects").count() == 9
