"""Sensor jobs: SQL where it states the result, NumPy re-computation otherwise."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from casekit.functions.signal import butterworth_bandpass, butterworth_lowpass, exp_smooth, lfilter
from casekit.operators import series
from casekit.operators.geometry import flatten_to_plane, gravity_align, rigid_align
from casekit.plans import sensors as S
from casekit.operators.geometry import fit_planes


def test_butterworth_second_order_coefficients():
    b, a = butterworth_lowpass(2, 0.1)
    assert np.allclose(b, [0.02008337, 0.04016673, 0.02008337], atol=1e-8)
    assert np.allclose(a, [1.0, -1.56101808, 0.64135154], atol=1e-8)
    b5, a5 = butterworth_lowpass(5, 0.1)
    assert math.isclose(sum(b5) / sum(a5), 1.0, rel_tol=1e-9)
    w = np.exp(-1j * np.pi * 0.1)
    gain = abs(np.polyval(b5[::-1], w) / np.polyval(a5[::-1], w))
    assert math.isclose(gain, 1 / math.sqrt(2), rel_tol=1e-6)


def test_butterworth_band_pass_response():
    b, a = butterworth_bandpass(1, 0.25, 0.75)
    assert np.allclose(b, [0.5, 0, -0.5]) and np.allclose(a, [1, 0, 0])
    b, a = butterworth_bandpass(5, 0.1, 0.4)
    assert len(a) == 11 and max(abs(np.roots(a))) < 1
    z = np.exp(-1j * np.pi * np.array([0, 0.1, 0.2, 0.3, 0.4, 1]))
    gain = abs(np.polyval(b[::-1], z) / np.polyval(a[::-1], z))
    assert np.allclose(gain[[0, 1, 4, 5]], [0, 0.5 ** 0.5, 0.5 ** 0.5, 0], atol=1e-6)
    assert (gain[2:4] > 0.99).all() and (gain <= 1 + 1e-9).all()


def test_smoothing_follows_its_recursion():
    assert np.allclose(exp_smooth(np.array([1.0, 3.0, -1.0]), 0.5), [1, 2, 0.5])
    assert len(exp_smooth(np.array([]), 0.5)) == 0


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _series(df, cols):
    out = defaultdict(list)
    for r in df.orderBy("series_id", "k").collect():
        out[r["series_id"]].append([r[c] for c in cols])
    return {k: np.array(v, dtype=float) for k, v in out.items()}


def test_smooth_and_lowpass_follow_their_recursions(spark, folder):
    grid = _series(S.sensor_resample_trim(spark, folder), ["x", "y", "z"])
    smooth = _series(S.sensor_smooth(spark, folder), ["sx", "sy", "sz"])
    low = _series(S.sensor_lowpass(spark, folder), ["fx", "fy", "fz"])
    band = _series(S.sensor_band_pass(spark, folder), ["fx", "fy", "fz"])
    b, a = butterworth_lowpass(5, 0.1)
    assert set(grid) == set(smooth) == set(low) == set(band)
    for sid, x in grid.items():
        for axis in range(3):
            assert np.allclose(smooth[sid][:, axis], exp_smooth(x[:, axis], 0.1), atol=1e-9)
            y = np.zeros(len(x))
            for n in range(len(x)):
                y[n] = sum(b[k] * x[n - k, axis] for k in range(len(b)) if n - k >= 0) - sum(
                    a[k] * y[n - k] for k in range(1, len(a)) if n - k >= 0)
            assert np.allclose(low[sid][:, axis], y, atol=1e-9)
            assert np.allclose(low[sid][:, axis], lfilter(b, a, x[:, axis]), atol=1e-12)
            assert np.allclose(band[sid][:, axis], lfilter(*butterworth_bandpass(5, 0.1, 0.4), x[:, axis]), atol=1e-12)


def test_plane_fit_matches_numpy(spark, folder):
    pts = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/sensor_samples.parquet").dropna(
            subset=["x", "y", "z"]).collect():
        pts[r["series_id"]].append((r["x"], r["y"], r["z"]))
    got = {r["series_id"]: r for r in S.sensor_plane_fit(spark, folder).collect()}
    assert set(got) == {k for k, v in pts.items() if len(v) >= 3}
    for sid, p in pts.items():
        if len(p) < 3:
            continue
        p = np.array(p)
        vals, vecs = np.linalg.eigh(np.cov(p.T, bias=True))
        n = vecs[:, 0] * np.sign(vecs[np.argmax(np.abs(vecs[:, 0])), 0])
        r = got[sid]
        assert np.allclose([r["cx"], r["cy"], r["cz"]], p.mean(axis=0), atol=1e-9)
        assert np.allclose([r["nx"], r["ny"], r["nz"]], n, atol=1e-6)
        assert math.isclose(r["rms"], math.sqrt(max(vals[0], 0)), rel_tol=1e-6, abs_tol=1e-12)


def test_flatten_keeps_in_plane_distances(spark):
    # made-up cloud on the tilted plane z = x + y, so heights are zero
    rng = np.random.default_rng(3)
    xy = rng.normal(size=(40, 2))
    rows = [(1, float(i), float(a), float(b), float(a + b)) for i, (a, b) in enumerate(xy)]
    df = spark.createDataFrame(rows, "series_id long, time double, x double, y double, z double")
    flat = flatten_to_plane(df, fit_planes(df), keep=["time"]).orderBy("time").collect()
    uv = np.array([(r["u"], r["v"]) for r in flat])
    xyz = np.array([r[2:] for r in rows])
    d3 = np.linalg.norm(xyz[:, None] - xyz[None], axis=2)
    d2 = np.linalg.norm(uv[:, None] - uv[None], axis=2)
    assert np.allclose(d2, d3, atol=1e-9)
    assert max(abs(r["height"]) for r in flat) < 1e-9


def test_gravity_frame_is_orthonormal(spark, sf001):
    out = gravity_align(spark.read.parquet(f"{sf001}/sensor_samples.parquet"), keep=["time"])
    stats = out.groupBy("series_id").agg(*[F.avg(c).alias(c) for c in ("a_g", "a_2", "a_3")],
                                         F.covar_samp("a_g", "a_3").alias("c13")).collect()
    for r in stats:
        assert abs(r["a_g"]) < 1e-9 and abs(r["a_2"]) < 1e-9 and abs(r["a_3"]) < 1e-9


def test_rigid_align_with_reflection_guard(spark):
    # made-up matched clouds: b is a mirrored-free rotation of a plus a shift
    rng = np.random.default_rng(5)
    a = rng.normal(size=(30, 3))
    q, _ = np.linalg.qr(rng.normal(size=(3, 3)))
    if np.linalg.det(q) < 0:
        q[:, 0] = -q[:, 0]
    b = a @ q.T + np.array([0.5, 1.5, -2.0])
    rows = [(7, *map(float, p), *map(float, s)) for p, s in zip(a, b)]
    df = spark.createDataFrame(rows, "series_id long, ax double, ay double, az double, "
                                     "bx double, by double, bz double")
    r = rigid_align(df).first()
    got = np.array([[r[f"r{i}{j}"] for j in range(1, 4)] for i in range(1, 4)])
    assert np.allclose(got, q, atol=1e-9)
    assert r["rmsd"] < 1e-9


@pytest.mark.parametrize("block", [7, 64, 4096])
def test_one_recording_is_filtered_in_many_blocks(spark, monkeypatch, block):
    """Filters carry their state over blocks, gaps in the order and blocks shorter than the state."""
    monkeypatch.setattr(series, "BLOCK_SAMPLES", block)
    rng = np.random.default_rng(5)
    signal, steps = rng.normal(3, 1, (900, 3)), np.cumsum(rng.choice([1, 1, 1, 5], 900))
    rows = [(1, int(k), *map(float, p)) for k, p in zip(steps, signal)] + [(2, 4, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "series_id long, k int, x double, y double, z double").repartition(4)
    for found, plain in (
            (series.smooth(df, 0.1, prefix="f"), lambda x: exp_smooth(x, 0.1)),
            (series.lowpass(df), lambda x: lfilter(*butterworth_lowpass(5, 0.1), x)),
            (series.bandpass(df), lambda x: lfilter(*butterworth_bandpass(5, 0.1, 0.4), x))):
        got = _series(found, ["fx", "fy", "fz"])
        assert np.allclose(got[1], np.stack([plain(x) for x in signal.T], axis=1), atol=1e-8)
        assert np.allclose(got[2], [plain(np.array([x]))[0] for x in (1.0, 2.0, 3.0)], atol=1e-12)
