"""Digital filter design and application for per-recording signal jobs.

Coefficients are designed once on the driver (a handful of numbers) and
applied inside tasks to one recording at a time with NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def butterworth_lowpass(order: int, cutoff: float) -> tuple[np.ndarray, np.ndarray]:
    """``(b, a)`` of a digital Butterworth low-pass filter.

    ``cutoff`` is the -3 dB frequency as a fraction of the Nyquist
    frequency.  The analogue prototype's poles are scaled to the pre-warped
    cut-off and mapped to the z-plane by the bilinear transform; all zeros
    land at z = -1 and the gain makes the response 1 at zero frequency.
    """
    if not 0 < cutoff < 1:
        raise ValueError("cutoff must lie strictly between 0 and 1")
    fs = 2.0
    warped = 2 * fs * np.tan(np.pi * cutoff / fs)
    m = np.arange(-order + 1, order, 2)
    poles = -np.exp(1j * np.pi * m / (2 * order)) * warped
    gain = warped ** order
    fs2 = 2 * fs
    z_poles = (fs2 + poles) / (fs2 - poles)
    z_gain = gain * np.real(1.0 / np.prod(fs2 - poles))
    b = z_gain * np.real(np.poly(-np.ones(order)))
    a = np.real(np.poly(z_poles))
    return b, a


def butterworth_bandpass(order: int, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """``(b, a)`` of a digital Butterworth band-pass filter with ``2 * order`` poles.

    ``low`` and ``high`` are the -3 dB frequencies as fractions of the Nyquist
    frequency.  Every pole of the low-pass prototype becomes a pair of poles
    around the centre of the pre-warped band; the bilinear transform leaves
    ``order`` zeros each at z = 1 and z = -1.
    """
    if not 0 < low < high < 1:
        raise ValueError("cut-offs must satisfy 0 < low < high < 1")
    fs2 = 4.0
    first, last = fs2 * np.tan(np.pi * np.array([low, high]) / 2)
    half = -np.exp(1j * np.pi * np.arange(-order + 1, order, 2) / (2 * order)) * (last - first) / 2
    spread = np.sqrt(half ** 2 - first * last)
    poles = np.concatenate([half + spread, half - spread])
    gain = np.real(((last - first) * fs2) ** order / np.prod(fs2 - poles))
    b = gain * np.poly(np.repeat([1.0, -1.0], order))
    return b, np.real(np.poly((fs2 + poles) / (fs2 - poles)))


def lfilter(b: np.ndarray, a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Direct-form difference equation from zero state:
    a0 y[n] = sum b[k] x[n-k] - sum_{k>=1} a[k] y[n-k]."""
    if len(x) == 0:
        return np.zeros(0)
    fed = np.convolve(np.asarray(b, dtype=float) / a[0], x)[:len(x)]
    back = np.asarray(a, dtype=float)[:0:-1] / a[0]
    y = np.zeros(len(back) + len(x))
    for n, value in enumerate(fed):
        y[n + len(back)] = value - back @ y[n:n + len(back)]
    return y[len(back):]


def exp_smooth(x: np.ndarray, alpha: float) -> np.ndarray:
    """y0 = x0; y_i = y_{i-1} + alpha (x_i - y_{i-1})."""
    return pd.Series(x, dtype=float).ewm(alpha=alpha, adjust=False).mean().to_numpy()
