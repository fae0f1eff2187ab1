"""Point-cloud geometry per group: planes, alignment to gravity, rigid registration.

The heavy part, summing moments over every point, is a Spark aggregate;
only the resulting 3 x 3 matrices (one row per group) go through NumPy's
eigen or singular value decomposition inside ``mapInPandas``, and the
per-point results are Column arithmetic after joining the small per-group
table back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
_PAIRS = [("x", "x"), ("x", "y"), ("x", "z"), ("y", "y"), ("y", "z"), ("z", "z")]


def moments(points: DataFrame, group: str, population: bool = True) -> DataFrame:
    """Count, centroid and the six covariances of each group's points."""
    cov = F.covar_pop if population else F.covar_samp
    ok = points.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    return ok.groupBy(group).agg(
        F.count("*").alias("n"), *[F.avg(a).alias("c" + a) for a in AXES],
        *[cov(a, b).alias(f"s{a}{b}") for a, b in _PAIRS])


def _matrix(row) -> np.ndarray:
    return np.array([[row.sxx, row.sxy, row.sxz], [row.sxy, row.syy, row.syz],
                     [row.sxz, row.syz, row.szz]], dtype=float)


def _signed(v: np.ndarray) -> np.ndarray:
    """Unit vector signed so its largest-magnitude component is positive."""
    v = v / np.linalg.norm(v)
    return -v if v[np.argmax(np.abs(v))] < 0 else v


def fit_planes(points: DataFrame, group: str = "series_id", min_points: int = 3) -> DataFrame:
    """Centroid, least-variance unit normal and rms distance to the plane, per group.

    ``rms`` is the square root of the smallest eigenvalue of the population
    covariance.  Returns ``(group, cx, cy, cz, nx, ny, nz, rms)``.
    """
    m = moments(points, group).where(F.col("n") >= min_points)
    schema = f"{group} long, cx double, cy double, cz double, nx double, ny double, nz double, " \
             "rms double"

    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                vals, vecs = np.linalg.eigh(_matrix(row))
                n = _signed(vecs[:, 0])
                out.append((getattr(row, group), row.cx, row.cy, row.cz, *n,
                            float(np.sqrt(max(vals[0], 0.0)))))
            yield pd.DataFrame(out, columns=[group, "cx", "cy", "cz", "nx", "ny", "nz", "rms"])

    return m.mapInPandas(solve, schema)


def rotation_onto_z(nx: Column, ny: Column, nz: Column) -> list[list[Column]]:
    """Rotation matrix taking the unit vector n onto +z (Rodrigues' formula).

    Axis k = n x z normalised, angle theta with cos = n.z and sin = |n x z|;
    when n is already along z the identity (or a half turn about x) is used.
    """
    s = F.sqrt(nx * nx + ny * ny)
    c = nz
    kx = F.when(s > 1e-12, ny / s).otherwise(F.lit(1.0))
    ky = F.when(s > 1e-12, -nx / s).otherwise(F.lit(0.0))
    kz = F.lit(0.0)
    sin = F.when(s > 1e-12, s).otherwise(F.lit(0.0))
    cos = F.when(s > 1e-12, c).otherwise(F.when(c >= 0, F.lit(1.0)).otherwise(F.lit(-1.0)))
    one_c = 1 - cos
    k = [kx, ky, kz]
    return [[(cos if i == j else F.lit(0.0)) + one_c * k[i] * k[j] +
             sin * _cross_entry(k, i, j) for j in range(3)] for i in range(3)]


def _cross_entry(k: list[Column], i: int, j: int) -> Column:
    """Entry (i, j) of the cross-product matrix [k]x."""
    table = {(0, 1): (2, -1), (0, 2): (1, 1), (1, 0): (2, 1), (1, 2): (0, -1),
             (2, 0): (1, -1), (2, 1): (0, 1)}
    if (i, j) not in table:
        return F.lit(0.0)
    idx, sign = table[(i, j)]
    return k[idx] * F.lit(float(sign))


def flatten_to_plane(points: DataFrame, planes: DataFrame, group: str = "series_id",
                     keep: list[str] | None = None) -> DataFrame:
    """Centre each cloud, project it on its plane and rotate the normal onto z.

    Returns the kept columns plus ``u, v`` (in-plane coordinates) and
    ``height``, the signed distance from the plane before projection.
    """
    keep = keep or []
    j = points.join(planes, group)
    d = [F.col(a) - F.col("c" + a) for a in AXES]
    n = [F.col("nx"), F.col("ny"), F.col("nz")]
    height = d[0] * n[0] + d[1] * n[1] + d[2] * n[2]
    proj = [d[i] - height * n[i] for i in range(3)]
    r = rotation_onto_z(*n)
    u = r[0][0] * proj[0] + r[0][1] * proj[1] + r[0][2] * proj[2]
    v = r[1][0] * proj[0] + r[1][1] * proj[1] + r[1][2] * proj[2]
    return j.select(group, *keep, u.alias("u"), v.alias("v"), height.alias("height"))


def gravity_frames(points: DataFrame, group: str = "series_id") -> DataFrame:
    """Per group: gravity direction g (unit mean acceleration), the main direction
    e2 of the de-meaned samples perpendicular to g, and e3 = g x e2."""
    m = moments(points, group, population=False).where(F.col("n") >= 2)
    cols = ["gx", "gy", "gz", "ex", "ey", "ez", "fx", "fy", "fz"]
    schema = f"{group} long, cx double, cy double, cz double, " + ", ".join(
        f"{c} double" for c in cols)

    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                mean = np.array([row.cx, row.cy, row.cz], dtype=float)
                norm = np.linalg.norm(mean)
                if norm == 0 or any(v is None or np.isnan(v) for v in (row.sxx, row.syy, row.szz)):
                    continue
                g = mean / norm
                p = np.eye(3) - np.outer(g, g)
                vals, vecs = np.linalg.eigh(p @ _matrix(row) @ p)
                e2 = _signed(vecs[:, -1]) if vals[-1] > 1e-15 else _signed(np.cross(g, [1, 0, 0])
                                                                           if abs(g[0]) < 0.9
                                                                           else np.cross(g, [0, 1, 0]))
                e3 = np.cross(g, e2)
                out.append((getattr(row, group), *mean, *g, *e2, *e3))
            yield pd.DataFrame(out, columns=[group, "cx", "cy", "cz", *cols])

    return m.mapInPandas(solve, schema)


def gravity_align(points: DataFrame, group: str = "series_id", keep: list[str] | None = None
                  ) -> DataFrame:
    """Samples with the mean removed, expressed along (g, e2, e3): ``a_g, a_2, a_3``."""
    keep = keep or []
    frames = gravity_frames(points, group)
    ok = points.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    j = ok.join(frames, group)
    d = [F.col(a) - F.col("c" + a) for a in AXES]

    def dot(p: str) -> Column:
        return d[0] * F.col(p + "x") + d[1] * F.col(p + "y") + d[2] * F.col(p + "z")

    return j.select(group, *keep, dot("g").alias("a_g"), dot("e").alias("a_2"),
                    dot("f").alias("a_3"))


def rigid_align(pairs: DataFrame, group: str = "series_id") -> DataFrame:
    """Best rotation R and translation t with b ~ R a + t per group (Kabsch).

    ``pairs`` holds matched points ``(group, ax, ay, az, bx, by, bz)``.  The
    centroids and the 3 x 3 cross-covariance are Spark aggregates; the SVD
    runs per group on that one row, with the sign of the last singular
    vector flipped when needed so R is a proper rotation.  Returns ``r11 ..
    r33, tx, ty, tz`` and the root mean square residual.
    """
    ok = pairs.dropna(subset=["ax", "ay", "az", "bx", "by", "bz"])
    agg = ok.groupBy(group).agg(
        F.count("*").alias("n"), *[F.avg(c).alias("m" + c) for c in
                                   ("ax", "ay", "az", "bx", "by", "bz")],
        *[F.covar_pop("a" + p, "b" + q).alias(f"h{p}{q}") for p in AXES for q in AXES])
    names = [f"r{i}{j}" for i in range(1, 4) for j in range(1, 4)]
    schema = f"{group} long, n long, " + ", ".join(f"{c} double" for c in names + ["tx", "ty", "tz"])

    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                h = np.array([[getattr(row, f"h{p}{q}") for q in AXES] for p in AXES], dtype=float)
                u, _, vt = np.linalg.svd(h)
                d = np.sign(np.linalg.det(vt.T @ u.T)) or 1.0
                r = vt.T @ np.diag([1.0, 1.0, d]) @ u.T
                ca = np.array([row.max, row.may, row.maz])
                cb = np.array([row.mbx, row.mby, row.mbz])
                t = cb - r @ ca
                out.append((getattr(row, group), row.n, *r.ravel(), *t))
            yield pd.DataFrame(out, columns=[group, "n", *names, "tx", "ty", "tz"])

    fits = agg.mapInPandas(solve, schema)
    j = ok.join(fits, group)
    res = []
    for i, b in enumerate(("bx", "by", "bz")):
        pred = (F.col(f"r{i + 1}1") * F.col("ax") + F.col(f"r{i + 1}2") * F.col("ay") +
                F.col(f"r{i + 1}3") * F.col("az") + F.col("t" + "xyz"[i]))
        res.append(F.pow(F.col(b) - pred, 2))
    rmsd = j.groupBy(group).agg(F.sqrt(F.avg(res[0] + res[1] + res[2])).alias("rmsd"))
    return fits.join(rmsd, group)
