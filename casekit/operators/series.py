"""Keyed time-series operators over ``(series, t, x, y, z)`` tables.

All recordings live in one table.  Operators that only need neighbours in
time (interpolation, integration) are window functions partitioned by the
recording, so one task handles a recording.  Recursive filters, whose every
output depends on the previous one, run on blocks of a recording side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casekit.functions.signal import butterworth_bandpass, butterworth_lowpass, lfilter
from casekit.session import checkpoint

AXES = ("x", "y", "z")
BLOCK_SAMPLES = 4096


def clean_samples(df: DataFrame, series: str = "series_id", t: str = "time") -> DataFrame:
    """Drop rows with a missing axis; of rows sharing a time keep the smallest (x, y, z)."""
    ok = df.where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())
    kept = ok.groupBy(series, t).agg(F.min(F.struct("x", "y", "z")).alias("p"))
    return kept.select(series, t, "p.x", "p.y", "p.z")


def resample_trim(df: DataFrame, series: str = "series_id", t: str = "time",
                  keep_from: float = 0.2, keep_to: float = 0.8) -> DataFrame:
    """Resample each recording onto n evenly spaced times and keep its middle part.

    With n samples left after cleaning, grid time k is tmin + k (tmax - tmin)
    / (n - 1); each sample interval [t_i, t_i+1) produces the grid points
    falling in it (computed from the interval ends, so every k is produced
    exactly once) with x, y, z linearly interpolated.  Only k from
    floor(n * keep_from) to floor(n * keep_to) are generated.  Recordings
    with fewer than two samples are dropped.  Returns
    ``(series_id, k, t, x, y, z, rate)``.
    """
    c = clean_samples(df, series, t)
    w = Window.partitionBy(series).orderBy(t)
    whole = Window.partitionBy(series)
    c = c.select(series, F.col(t).alias("t0"), "x", "y", "z",
                 F.count("*").over(whole).alias("n"), F.min(t).over(whole).alias("tmin"),
                 F.max(t).over(whole).alias("tmax"), F.row_number().over(w).alias("r"),
                 F.lead(t).over(w).alias("t1"), F.lead("x").over(w).alias("x1"),
                 F.lead("y").over(w).alias("y1"), F.lead("z").over(w).alias("z1"))
    c = c.where((F.col("n") >= 2) & F.col("t1").isNotNull())
    step = (F.col("tmax") - F.col("tmin")) / (F.col("n") - 1)
    last = F.col("n") - 1

    def first_k(tt):
        return F.least(F.ceil((tt - F.col("tmin")) / step).cast("long"), last)

    lo = F.when(F.col("r") == 1, F.lit(0).cast("long")).otherwise(first_k(F.col("t0")))
    hi = F.when(F.col("r") == F.col("n") - 1, last).otherwise(first_k(F.col("t1")) - 1)
    lo = F.greatest(lo, F.floor(F.col("n") * keep_from).cast("long"))
    hi = F.least(hi, F.floor(F.col("n") * keep_to).cast("long"))
    ks = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))
    g = c.select(series, "t0", "t1", "x", "y", "z", "x1", "y1", "z1", "tmin", "n", "tmax",
                 F.explode(ks).alias("k"))
    tk = F.col("tmin") + F.col("k") * step
    frac = (tk - F.col("t0")) / (F.col("t1") - F.col("t0"))
    return g.select(series, F.col("k").cast("int").alias("k"), tk.alias("t"),
                    *[(F.col(a) + frac * (F.col(a + "1") - F.col(a))).alias(a) for a in AXES],
                    ((F.col("n") - 1) / (F.col("tmax") - F.col("tmin"))).alias("rate"))


def integrate(df: DataFrame, series: str = "series_id", order: str = "k", t: str = "t",
              cols: tuple[str, ...] = AXES, prefix: str = "v") -> DataFrame:
    """Running integral per recording: v_0 = 0, v_i = v_{i-1} + a_i dt_i for i >= 1.

    dt_i is the forward difference t_{i+1} - t_i, 0 on the last row.  A
    running-sum window, computed in one pass per recording.
    """
    w = Window.partitionBy(series).orderBy(order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dt = F.coalesce(F.lead(t).over(w) - F.col(t), F.lit(0.0))
    first = F.row_number().over(w) == 1
    out = df.withColumn("_dt", dt).withColumn("_first", first)
    for c in cols:
        out = out.withColumn(prefix + c, F.sum(F.when(F.col("_first"), F.lit(0.0))
                                               .otherwise(F.col(c) * F.col("_dt"))).over(run))
    return out.drop("_dt", "_first")


def recursive_filter(df: DataFrame, b: np.ndarray, a: np.ndarray, series: str = "series_id", order: str = "k",
                     cols: tuple[str, ...] = AXES, prefix: str = "f", settled: bool = False) -> DataFrame:
    """Apply the difference equation ``b``, ``a`` to each recording in ``order``, many tasks to a recording.

    A linear filter's output is the sum of what the samples of a block cause
    and what the state before the block causes.  Blocks are filtered side by
    side from zero state.  Then only their end states, a few numbers each, are
    carried from block to block, and each block adds the response to the state
    it begins with.

    Recordings begin in zero state or, if ``settled``, in the state of having
    been at their first value forever.  ``order`` holds whole numbers, unique
    within a recording.
    """
    size = max(len(a), len(b)) - 1
    b, a = (np.pad(np.asarray(x, dtype=float) / a[0], (0, size + 1 - len(x))) for x in (b, a))
    step = np.eye(size, k=1)  # the next state without input
    step[:, 0] -= a[1:]
    ever = np.linalg.solve(np.eye(size) - step, b[1:] - a[1:] * b[0]) if settled else np.zeros(size)
    outputs = [prefix + c for c in cols]

    def from_zero(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order)
        inputs = rows[list(cols)].to_numpy(dtype=float)
        made = np.stack([lfilter(b, a, x) for x in inputs.T], axis=1)
        past = np.zeros((2, size, len(cols)))  # inputs and outputs, the latest first
        n = min(size, len(rows))
        past[0, :n], past[1, :n] = inputs[::-1][:n], made[::-1][:n]
        end = [b[i + 1:] @ past[0, :size - i] - a[i + 1:] @ past[1, :size - i] for i in range(size)]
        last = np.arange(len(rows)) == len(rows) - 1
        return pd.DataFrame({
            series: rows[series].to_numpy(), order: rows[order].to_numpy(), "_block": rows["_block"].to_numpy(),
            "_place": np.arange(len(rows)), **dict(zip(outputs, made.T)),
            "_end": [np.ravel(end).tolist() if x else None for x in last],
            "_first": [inputs[0].tolist() if x else None for x in last]})

    def carried(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("_block")
        state = np.outer(ever, blocks["_first"].iloc[0])
        starts = []
        for place, end in zip(blocks["_place"], blocks["_end"]):
            starts.append(state.ravel().tolist())
            # powers of this matrix cancel large numbers, which costs doubles half of their digits
            power = np.linalg.matrix_power(step.astype(np.longdouble), place + 1)
            state = (power @ state).astype(float) + np.reshape(end, state.shape)
        return pd.DataFrame({series: blocks[series].to_numpy(), "_block": blocks["_block"].to_numpy(), "_start": starts})

    def with_response(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        response = np.zeros((BLOCK_SAMPLES, size))
        row = np.eye(1, size)[0]
        for i in range(BLOCK_SAMPLES):
            response[i], row = row, row @ step
        for batch in batches:
            if len(batch):
                starts = np.stack(batch["_start"].to_numpy()).reshape(len(batch), size, len(cols))
                batch[outputs] += np.einsum("ns,nsc->nc", response[batch["_place"].to_numpy()], starts)
            yield batch[[series, order, *outputs]]

    keys = f"{series} {df.schema[series].dataType.simpleString()}, "
    columns = f"{order} {df.schema[order].dataType.simpleString()}, "
    numbers = ", ".join(f"{name} double" for name in outputs)
    blocks = df.select(series, order, *cols, F.floor(F.col(order) / BLOCK_SAMPLES).alias("_block"))
    filtered = checkpoint(blocks.groupBy(series, "_block").applyInPandas(
        from_zero, f"{keys}{columns}_block long, _place int, {numbers}, _end array<double>, _first array<double>"))
    starts = filtered.where("_end IS NOT NULL").select(series, "_block", "_place", "_end", "_first").groupBy(
        series).applyInPandas(carried, f"{keys}_block long, _start array<double>")
    return filtered.join(starts, [series, "_block"]).select(series, order, "_place", "_start", *outputs).mapInPandas(
        with_response, f"{keys}{columns}{numbers}")


def smooth(df: DataFrame, alpha: float = 0.1, series: str = "series_id", order: str = "k",
           cols: tuple[str, ...] = AXES, prefix: str = "s") -> DataFrame:
    """Exponential smoothing of each recording in ``order``, from its first value on."""
    return recursive_filter(df, np.array([alpha]), np.array([1, alpha - 1]), series, order, cols, prefix, settled=True)


def lowpass(df: DataFrame, order_n: int = 5, cutoff: float = 0.1, series: str = "series_id",
            order: str = "k", cols: tuple[str, ...] = AXES, prefix: str = "f") -> DataFrame:
    """Causal Butterworth low-pass of each recording from zero initial state.

    The cut-off is a fraction of the Nyquist frequency, so the same
    coefficients serve every sampling rate; they are designed once here.
    """
    return recursive_filter(df, *butterworth_lowpass(order_n, cutoff), series, order, cols, prefix)


def bandpass(df: DataFrame, order_n: int = 5, low: float = 0.1, high: float = 0.4, series: str = "series_id",
             order: str = "k", cols: tuple[str, ...] = AXES, prefix: str = "f") -> DataFrame:
    """Causal Butterworth band-pass of each recording from zero initial state.

    The cut-offs are fractions of the Nyquist frequency.  A constant part of
    the signal, such as gravity, shows as a transient that dies out.
    """
    return recursive_filter(df, *butterworth_bandpass(order_n, low, high), series, order, cols, prefix)


def series_profile(df: DataFrame, series: str = "series_id", t: str = "time") -> DataFrame:
    """Per recording: rows, rows with a missing axis, repeated times, span and mean step."""
    missing = F.col("x").isNull() | F.col("y").isNull() | F.col("z").isNull()
    agg = df.groupBy(series).agg(
        F.count("*").alias("n"), F.count_if(missing).alias("n_null"),
        F.countDistinct(t).alias("_times"), F.min(t).alias("t_min"), F.max(t).alias("t_max"))
    return agg.select(series, "n", "n_null", (F.col("n") - F.col("_times")).alias("n_dup_time"),
                      "t_min", "t_max",
                      F.when(F.col("_times") > 1, (F.col("t_max") - F.col("t_min")) /
                             (F.col("_times") - 1)).alias("mean_dt"))

