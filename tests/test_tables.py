"""Everyday table operators on small made-up rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casekit.operators import tables as T


def test_joins_sets_and_counts(spark, tmp_path):
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, name string")
    kids = spark.createDataFrame([(1, 10), (1, 11), (4, 12), (None, 13)], "id long, kid long")
    counts = {r["id"]: (r["n_children"], r["has_n_children"])
              for r in T.join_child_counts(parents, kids, "id").collect()}
    assert counts == {1: (2, 1), 2: (0, 0), 3: (0, 0)}
    assert sorted(r["kid"] for r in T.semi_join_children(kids, parents, "id").collect()) == [10, 11]
    assert sorted(r[0] for r in T.intersect_keys(parents, kids, "id").collect()) == [1]
    assert sorted(r[0] for r in T.except_keys(parents, kids, "id").collect()) == [2, 3]
    both = T.union_rows(parents, kids)
    assert both.count() == 7 and set(both.columns) == {"id", "name", "kid"}
    full = T.join_feature_blocks(parents, [kids.groupBy("id").count()], "id", "full")
    assert full.count() == 5
    vc = {r["name"]: r["n"] for r in T.value_counts(parents, "name").collect()}
    assert vc == {"a": 1, "b": 1, None: 1}
    voc = {(r["column_name"], r["level"]) for r in T.fit_vocabulary(parents, ["name"]).collect()}
    assert voc == {("name", "a"), ("name", "b")}


def test_selection_and_filters(spark):
    df = spark.createDataFrame([(1, 0.0, 5.0), (2, None, 1.0), (3, 2.0, 3.0)], "id long, a double, y double")
    assert [r["id"] for r in T.drop_incomplete(df, ["a", "y"]).collect()] == [3]
    kept, nulls = T.split_on_null(df, "a")
    assert kept.count() == 2 and nulls.count() == 1
    out, feats = T.select_design(df, drop=["id"], rename={"a": "x"}, targets=["y"])
    assert feats == ["x"]
    aligned = T.align_to_template(df.select("id", "a"), [("a", "double"), ("b", "int"), ("id", "long")])
    assert aligned.columns == ["a", "b", "id"] and aligned.agg(F.sum("b")).first()[0] == 0
    scaled = T.scale_by_std(df.where("a IS NOT NULL"), ["y"]).collect()
    assert abs(scaled[0]["y"] / scaled[1]["y"] - 5 / 3) < 1e-12


def test_dates_and_calendar(spark):
    df = spark.createDataFrame([("2024-06-03 10:00:00", 1700000000), ("junk", None)], "t string, e long")
    out = T.normalize_dates(df, ["t"], ["e"]).collect()
    assert out[0]["t"] == dt.date(2024, 6, 3) and out[1]["t"] is None
    assert out[0]["e"] == dt.date(2023, 11, 14)
    row = spark.createDataFrame([(dt.datetime(2024, 6, 8, 13, 0),)], "ts timestamp").select(
        *T.calendar_features(F.col("ts")), T.days_since(F.lit("2024-06-01"), "2024-06-08").alias("d")
    ).first()
    assert (row["weekday"], row["hour"], row["month_key"], row["q23"], row["d"]) == (0, 13, "06-2024", 1, 7)


def test_holdout_is_reproducible(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r["k"] for r in T.holdout_split(df, "k", 0.25).where("is_test").collect()}
    b = {r["k"] for r in T.holdout_split(df, "k", 0.25).where("is_test").collect()}
    assert a == b and 400 < len(a) < 600


def test_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.7, None), (2, 3.2, "x")], "id long, prediction double, s string")
    T.sink_predictions_csv(df, str(tmp_path / "p"), key="id", as_integer=True)
    got = sorted(tuple(r) for r in T.scan_csv(spark, str(tmp_path / "p"), "id long, prediction long").collect())
    assert got == [(1, 2), (2, 3)]
    T.sink_delimited(df, str(tmp_path / "d"), ["id", "s"])
    rows = T.scan_text(spark, str(tmp_path / "d")).collect()
    assert sorted(r["value"] for r in rows if r["value"] != "id | s") == ["1 | ", "2 | x"]
    assert len({r["file_name"] for r in rows}) == sum(r["value"] == "id | s" for r in rows)
