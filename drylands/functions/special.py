"""Vectorised special functions for the drought index (numpy only).

Spark has no gamma CDF, digamma or inverse normal, so these run inside
Arrow-batched pandas UDFs: one call handles a whole batch of rows.
"""

from __future__ import annotations

import math

import numpy as np

_lgamma = np.vectorize(math.lgamma, otypes=[float])
_erfc = np.vectorize(math.erfc, otypes=[float])


def lgamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, dtype=float)
    uniq, inv = np.unique(x, return_inverse=True)
    return _lgamma(uniq)[inv].reshape(x.shape)


def digamma(x: np.ndarray) -> np.ndarray:
    """psi(x) for x > 0: recurrence up to 6, then the asymptotic series."""
    x = np.array(x, dtype=float)
    acc = np.zeros_like(x)
    small = x < 6.0
    while np.any(small):
        acc[small] -= 1.0 / x[small]
        x[small] += 1.0
        small = x < 6.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (
        1.0 / 240 - inv2 * (1.0 / 132)))))
    return acc + np.log(x) - 0.5 * inv - series


def trigamma(x: np.ndarray) -> np.ndarray:
    """psi'(x) for x > 0."""
    x = np.array(x, dtype=float)
    acc = np.zeros_like(x)
    small = x < 6.0
    while np.any(small):
        acc[small] += 1.0 / (x[small] * x[small])
        x[small] += 1.0
        small = x < 6.0
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv + 0.5 * inv2 + inv * inv2 * (1.0 / 6 - inv2 * (1.0 / 30 - inv2 * (
        1.0 / 42 - inv2 * (1.0 / 30))))
    return acc + series


def gamma_shape_mle(s: np.ndarray, iterations: int = 100) -> np.ndarray:
    """Solve ``ln k - digamma(k) = s`` (s > 0) by Newton steps in log k.

    Thom's closed form is the starting point; the iteration runs to full
    double precision, which matters for long windows whose shape is large.
    """
    s = np.asarray(s, dtype=float)
    k = (1.0 + np.sqrt(1.0 + 4.0 * s / 3.0)) / (4.0 * s)
    left = np.arange(len(s))
    for _ in range(iterations):
        now = k[left]
        f = np.log(now) - digamma(now) - s[left]
        df = 1.0 / now - trigamma(now)
        # Newton in u = ln k: du = -f / (k * df); keeps k positive.
        k[left] = now * np.exp(np.clip(-f / (now * df), -2.0, 2.0))
        left = left[np.abs(k[left] - now) > 1e-15 * now]
        if not len(left):
            break
    return k


# Steps of a series between two looks at which values are done.
STEPS = 8


def _lower_series(a: np.ndarray, z: np.ndarray) -> np.ndarray:
    """The sum of z^n / (a (a + 1) ... (a + n)), for z < a + 1.  Each value leaves once its own terms vanish."""
    out, left = np.empty_like(z), np.arange(len(z))
    term = 1.0 / a
    total = term.copy()
    n = 0
    while len(left):
        for n in range(n + 1, n + 1 + STEPS):
            term = term * (z / (a + n))
            total = total + term
        # Not "smaller", so that values that are no numbers leave too.
        going = term >= total * 1e-17
        out[left[~going]] = total[~going]
        left, a, z, term, total = (v[going] for v in (left, a, z, term, total))
    return out


def _upper_fraction(a: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Lentz's continued fraction of the upper incomplete gamma function, for z >= a + 1.

    Each value leaves once its own factor is 1 but for the last bits: these never settle for all values at once.
    """
    out, left, tiny = np.empty_like(z), np.arange(len(z)), 1e-300
    b = z + 1.0 - a
    c, d = np.full_like(b, 1.0 / tiny), 1.0 / b
    h = d.copy()
    i = 0
    while len(left):
        for i in range(i + 1, i + 1 + STEPS):
            an = -i * (i - a)
            b = b + 2.0
            d = an * d + b
            d = 1.0 / np.where(np.abs(d) < tiny, tiny, d)
            c = b + an / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            h = h * (d * c)
        going = np.abs(d * c - 1.0) > 5e-16
        out[left[~going]] = h[~going]
        left, a, b, c, d, h = (v[going] for v in (left, a, b, c, d, h))
    return out


def gamma_cdf(x: np.ndarray, shape: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Regularised lower incomplete gamma P(shape, x/scale); 0 for x <= 0."""
    x = np.asarray(x, dtype=float)
    a = np.broadcast_to(np.asarray(shape, dtype=float), x.shape)
    z = x / np.broadcast_to(np.asarray(scale, dtype=float), x.shape)
    out = np.zeros_like(z)
    below = (z > 0) & (z < a + 1.0)
    above = (z > 0) & ~below
    for rows, rest in ((below, _lower_series), (above, _upper_fraction)):
        a_r, z_r = a[rows], z[rows]
        part = np.exp(-z_r + a_r * np.log(z_r) - lgamma(a_r)) * rest(a_r, z_r)
        out[rows] = part if rows is below else 1.0 - part
    return np.clip(out, 0.0, 1.0)


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the inverse normal:
# central region a/b, intermediate tail c/d, far tail e/f.
_A = [3.3871328727963666080e0, 1.3314166789178437745e+2, 1.9715909503065514427e+3,
      1.3731693765509461125e+4, 4.5921953931549871457e+4, 6.7265770927008700853e+4,
      3.3430575583588128105e+4, 2.5090809287301226727e+3]
_B = [1.0, 4.2313330701600911252e+1, 6.8718700749205790830e+2, 5.3941960214247511077e+3,
      2.1213794301586595867e+4, 3.9307895800092710610e+4, 2.8729085735721942674e+4,
      5.2264952788528545610e+3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coefs, x):
    out = np.zeros_like(x)
    for c in reversed(coefs):
        out = out * x + c
    return out


def norm_ppf(p: np.ndarray) -> np.ndarray:
    """Inverse standard normal CDF for 0 < p < 1 (AS 241), refined by one Newton step."""
    p = np.asarray(p, dtype=float)
    q = p - 0.5
    out = np.empty_like(p)
    central = np.abs(q) <= 0.425
    if np.any(central):
        r = 0.180625 - q[central] ** 2
        out[central] = q[central] * _poly(_A, r) / _poly(_B, r)
    tail = ~central
    if np.any(tail):
        pt = np.where(q[tail] < 0, p[tail], 1.0 - p[tail])
        r = np.sqrt(-np.log(pt))
        near = r <= 5.0
        val = np.where(near, _poly(_C, r - 1.6) / _poly(_D, r - 1.6),
                       _poly(_E, r - 5.0) / _poly(_F, r - 5.0))
        out[tail] = np.where(q[tail] < 0, -val, val)
    # One Newton step on Phi(x) = p tightens the last bits.
    cdf = 0.5 * _erfc(-out / math.sqrt(2.0))
    dens = np.exp(-0.5 * out * out) / math.sqrt(2.0 * math.pi)
    return out - (cdf - p) / dens
