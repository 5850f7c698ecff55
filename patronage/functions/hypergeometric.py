"""Gauss hypergeometric series for the BG/NBD expected-purchase formula.

Spark SQL has no 2F1. The series is summed vectorised over an Arrow batch
with numpy: each pass adds one term for every row that has not converged,
and the working arrays shrink to the unconverged rows, so a batch costs a
few array operations per term of its slowest row. A row stops once the
remaining tail, bounded by its current term ratio, is below 1e-14 of its
sum. No cap on the number of terms is applied.

For BG/NBD the needed quantity is ((a+T)/(a+T+t))^(r+x) 2F1(r+x, b+x;
a+b+x-1; z). Euler's transformation 2F1(A, B; C; z) = (1-z)^(C-A-B)
2F1(C-A, C-B; C; z) turns it into (1-z)^(a-1) 2F1(a+b-1-r, a-1; a+b+x-1; z),
whose parameters do not grow with the purchase count x: the terms never
overflow, and the series converges faster the more purchases a customer has.
"""

from __future__ import annotations

import numpy as np

_REL_TOL = 1e-14


def hyp2f1_series(a, b, c, z) -> np.ndarray:
    """2F1(a, b; c; z) for 0 <= z < 1 by its power series (c not a non-positive integer)."""
    a, b, c, z = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (a, b, c, z)))
    total = np.ones(a.shape, dtype=float)
    live = np.nonzero(z > 0)[0]
    if live.size == 0:
        return total
    aa, bb, cc, zz = a[live], b[live], c[live], z[live]
    term = np.ones(live.size)
    acc = np.ones(live.size)
    k = 0
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        while live.size:
            term = term * (aa + k) * (bb + k) / ((cc + k) * (k + 1.0)) * zz
            acc = acc + term
            k += 1
            nxt = np.abs((aa + k) * (bb + k) / ((cc + k) * (k + 1.0))) * zz
            tail = np.abs(term) * nxt / np.maximum(1.0 - nxt, 1e-300)
            done = ((nxt < 1.0) & (tail <= _REL_TOL * np.abs(acc))) | ~np.isfinite(acc) | (term == 0)
            if done.any():
                total[live[done]] = acc[done]
                keep = ~done
                live, aa, bb, cc, zz, term, acc = (v[keep] for v in (live, aa, bb, cc, zz, term, acc))
    return total


def bgnbd_expected_purchases(x, tx, T, t, r, alpha, a, b) -> np.ndarray:
    """Expected purchases in the next t days (Fader, Hardie and Lee 2005, eq. 10)."""
    x = np.asarray(x, dtype=float)
    tx = np.asarray(tx, dtype=float)
    T = np.asarray(T, dtype=float)
    t = np.asarray(t, dtype=float)
    z = t / (alpha + T + t)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        g = np.power(1.0 - z, a - 1.0) * hyp2f1_series(a + b - 1.0 - r, a - 1.0, a + b + x - 1.0, z)
        big_r = np.where(x > 0, a / (b + x - 1.0) * np.exp((r + x) * np.log((alpha + T) / (alpha + tx))), 0.0)
        out = (a + b + x - 1.0) / (a - 1.0) * (1.0 - g) / (1.0 + big_r)
    return np.where(t > 0, out, 0.0)
