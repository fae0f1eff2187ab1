"""Study tables recomputed in plain Python and NumPy from the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from casekit.plans import fraud as M


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def users(folder) -> dict[int, dict]:
    return {u["object_id"]: u for u in table(folder, "app_users")}


@pytest.fixture(scope="module")
def logins(folder, users) -> dict[int, list[dt.date]]:
    dates = defaultdict(list)
    for r in table(folder, "logins"):
        if r["user_id"] in users:
            dates[r["user_id"]].append(r["time_stamp"].date())
    return {user: sorted(days) for user, days in dates.items()}


def test_split_keeps_the_share_of_each_class_and_the_order_of_rows_does_not_matter(spark, folder):
    rows = M.fraud_stratified_split(spark, folder).collect()
    counts = Counter((r["is_fraud"], r["is_test"]) for r in rows)
    for label, n in Counter(c["is_fraud"] for c in table(folder, "companies")).items():
        assert counts[label, True] == math.floor(0.3 * n + 0.5) and counts[label, True] + counts[label, False] == n
    companies = M._companies(spark, folder).repartition(7)
    again = M.stratified_split(companies, "company_id", "is_fraud").where("is_test").collect()
    assert {r["company_id"] for r in again} == {r["company_id"] for r in rows if r["is_test"]}


def regression(rows: list) -> tuple[np.ndarray, ...]:
    """Standardised price features, target, coefficients, residuals and inverse Gram matrix."""
    x = np.array([[r["powered_area"], r["area_delta"]] for r in rows], dtype=float)
    x, y = (x - x.mean(axis=0)) / x.std(axis=0), np.array([r["target"] for r in rows], dtype=float)
    inverse = np.linalg.inv(x.T @ x)
    beta = inverse @ x.T @ y
    return x, beta, y - x @ beta, inverse
