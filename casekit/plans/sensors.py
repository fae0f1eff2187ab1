"""Accelerometer recording jobs over ``sensor_samples``.

Recordings are resampled onto an even time grid and trimmed to their
steady middle, smoothed or low-pass filtered, integrated to velocity and
position, and reduced to a flat two-dimensional trace.  Point-cloud jobs fit
planes, align samples to gravity and register matched clouds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.operators.geometry import fit_planes, flatten_to_plane, gravity_align
from casekit.operators.series import bandpass, integrate, lowpass, resample_trim, series_profile, smooth
from casekit.sources.tables import read_table


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_samples").select("series_id", "time", "x", "y", "z")


def sensor_resample_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recording on an even time grid, middle three fifths kept, with its rate."""
    return resample_trim(_samples(spark, data_dir))


SENSOR_RESAMPLE_TRIM_SQL = """
WITH c AS (
  SELECT series_id, time, arg_min(x, (x, y, z)) AS x, arg_min(y, (x, y, z)) AS y,
         arg_min(z, (x, y, z)) AS z
  FROM sensor_samples WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL
  GROUP BY series_id, time),
s AS (SELECT series_id, count(*) AS n, min(time) AS tmin, max(time) AS tmax FROM c
      GROUP BY series_id HAVING count(*) >= 2),
g AS (SELECT series_id, k, tmin + k * (tmax - tmin) / (n - 1) AS t, n, tmin, tmax
      FROM s, range(0, n) r(k)
      WHERE k >= floor(n * 0.2) AND k <= floor(n * 0.8)),
iv AS (SELECT series_id, time AS t0, x, y, z,
              lead(time) OVER w AS t1, lead(x) OVER w AS x1, lead(y) OVER w AS y1,
              lead(z) OVER w AS z1
       FROM c WINDOW w AS (PARTITION BY series_id ORDER BY time)),
m AS (SELECT g.series_id, g.k, g.t, g.n, g.tmin, g.tmax, iv.*,
             row_number() OVER (PARTITION BY g.series_id, g.k ORDER BY iv.t0 DESC) AS pick
      FROM g JOIN iv ON iv.series_id = g.series_id AND iv.t1 IS NOT NULL
       AND iv.t0 <= g.t + 1e-9 AND g.t <= iv.t1 + 1e-9)
SELECT series_id, CAST(k AS INTEGER) AS k, t,
       x + (t - t0) / (t1 - t0) * (x1 - x) AS x,
       y + (t - t0) / (t1 - t0) * (y1 - y) AS y,
       z + (t - t0) / (t1 - t0) * (z1 - z) AS z,
       (n - 1) / (tmax - tmin) AS rate
FROM m WHERE pick = 1
"""


def sensor_smooth(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially smoothed acceleration of each resampled, trimmed recording."""
    return smooth(resample_trim(_samples(spark, data_dir)), alpha)


def sensor_integrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocity and position from acceleration, per resampled, trimmed recording."""
    v = integrate(resample_trim(_samples(spark, data_dir)), prefix="v")
    p = integrate(v, cols=("vx", "vy", "vz"), prefix="p")
    return p.select("series_id", "k", "vx", "vy", "vz", F.col("pvx").alias("px"),
                    F.col("pvy").alias("py"), F.col("pvz").alias("pz"))


def sensor_lowpass(spark: SparkSession, data_dir: str, order: int = 5, cutoff: float = 0.1
                   ) -> DataFrame:
    """Causal Butterworth low-pass of each resampled, trimmed recording."""
    return lowpass(resample_trim(_samples(spark, data_dir)), order, cutoff)


def sensor_band_pass(spark: SparkSession, data_dir: str, order: int = 5, low: float = 0.1,
                     high: float = 0.4) -> DataFrame:
    """Causal Butterworth band-pass of each resampled, trimmed recording."""
    return bandpass(resample_trim(_samples(spark, data_dir)), order, low, high)


def sensor_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: sample count, missing values, repeated times, span and mean step."""
    return series_profile(_samples(spark, data_dir))


SENSOR_SERIES_PROFILE_SQL = """
SELECT series_id, count(*) AS n,
       count(*) FILTER (WHERE x IS NULL OR y IS NULL OR z IS NULL) AS n_null,
       count(*) - count(DISTINCT time) AS n_dup_time, min(time) AS t_min, max(time) AS t_max,
       CASE WHEN count(DISTINCT time) > 1
            THEN (max(time) - min(time)) / (count(DISTINCT time) - 1) END AS mean_dt
FROM sensor_samples GROUP BY series_id
"""


def sensor_plane_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid and least-variance normal of each recording's point cloud."""
    return fit_planes(_samples(spark, data_dir))


def sensor_flatten_to_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cloud centred, projected on its plane and turned so the normal is z."""
    pts = _samples(spark, data_dir).dropna(subset=["x", "y", "z"])
    return flatten_to_plane(pts, fit_planes(pts), keep=["time"])


def sensor_gravity_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples less their mean, along gravity, the main perpendicular direction and
    their cross product."""
    return gravity_align(_samples(spark, data_dir), keep=["time"])


def sensor_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample, trim, filter, integrate twice and flatten every recording to a 2-D trace."""
    grid = resample_trim(_samples(spark, data_dir))
    filt = lowpass(grid).join(grid.select("series_id", "k", "t"), ["series_id", "k"])
    filt = filt.select("series_id", "k", "t", F.col("fx").alias("x"), F.col("fy").alias("y"),
                       F.col("fz").alias("z"))
    v = integrate(filt, prefix="v")
    p = integrate(v, cols=("vx", "vy", "vz"), prefix="p").select(
        "series_id", "k", "t", F.col("pvx").alias("x"), F.col("pvy").alias("y"),
        F.col("pvz").alias("z"))
    return flatten_to_plane(p, fit_planes(p), keep=["k", "t"])


SENSOR_INTEGRATE_SQL = SENSOR_RESAMPLE_TRIM_SQL.replace(
    "\nSELECT series_id, CAST(k AS INTEGER) AS k, t,", "\n, r AS (SELECT series_id, CAST(k AS INTEGER) AS k, t,"
).replace("FROM m WHERE pick = 1\n", "FROM m WHERE pick = 1)\n") + """,
d AS (SELECT *, coalesce(lead(t) OVER w - t, 0.0) AS dt, row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY series_id ORDER BY k)),
v AS (SELECT *, sum(CASE WHEN rn = 1 THEN 0.0 ELSE x * dt END) OVER w AS vx,
                sum(CASE WHEN rn = 1 THEN 0.0 ELSE y * dt END) OVER w AS vy,
                sum(CASE WHEN rn = 1 THEN 0.0 ELSE z * dt END) OVER w AS vz
      FROM d WINDOW w AS (PARTITION BY series_id ORDER BY k ROWS UNBOUNDED PRECEDING))
SELECT series_id, k, vx, vy, vz,
       sum(CASE WHEN rn = 1 THEN 0.0 ELSE vx * dt END) OVER w AS px,
       sum(CASE WHEN rn = 1 THEN 0.0 ELSE vy * dt END) OVER w AS py,
       sum(CASE WHEN rn = 1 THEN 0.0 ELSE vz * dt END) OVER w AS pz
FROM v WINDOW w AS (PARTITION BY series_id ORDER BY k ROWS UNBOUNDED PRECEDING)
"""
