"""Maximum-a-posteriori fit of series over the same days: piecewise-linear trend x (1 + X beta).

This is the per-group kernel that the Spark fit job runs inside
``applyInPandas``; it sees some series of at most a few thousand rows each
and uses NumPy only. The series are fitted independently; doing them at once
shares the work on their days and turns many small products into few large ones.

Model on the scaled target ``y / y_scale`` with time ``t`` in [0, 1]::

    g(t) = m + k t + sum_i delta_i max(t - s_i, 0)
    mu   = g(t) (1 + X beta)            (multiplicative mode)
    mu   = g(t) + X beta                (additive mode)
    y    ~ Normal(mu, sigma^2)

Priors: k, m ~ N(0, 5^2); delta_i ~ Laplace(0, tau); beta_j ~ N(0, s_j^2);
sigma ~ half-N(0, 0.5^2).

The solver minimises the negative log posterior by damped Newton steps
(Levenberg-Marquardt on the exact Hessian). The Laplace term is smoothed as
sqrt(delta^2 + eps^2) and eps is driven down in stages, which keeps the
nearly collinear hinge columns well conditioned; at the last stage the
smoothing changes the objective by at most S * eps / tau. sigma is updated
in closed form after every step: sigma^2 = (-n + sqrt(n^2 + 16 RSS)) / 8.
"""

from __future__ import annotations

import math
from copy import copy
from dataclasses import dataclass, fields

import numpy as np


@dataclass(frozen=True)
class ModelConfig:
    """Model settings; the defaults are the standard configuration of the forecasts."""

    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.5
    seasonality_prior_scale: float = 10.0
    regressor_prior_scale: float = 10.0
    trend_prior_sd: float = 5.0
    sigma_prior_sd: float = 0.5
    weekly_order: int = 3
    yearly_order: int = 10
    multiplicative: bool = True
    interval_width: float = 0.8
    sigma_floor: float = 1e-6
    max_iter: int = 400

    @property
    def n_seasonal(self) -> int:
        return 2 * (self.weekly_order + self.yearly_order)


WEEK = 7.0
YEAR = 365.25


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """Columns sin(2 pi j d / P), cos(2 pi j d / P) for j = 1..order, interleaved."""
    cols = []
    for j in range(1, order + 1):
        angle = (2.0 * math.pi * j) * days / period
        cols += [np.sin(angle), np.cos(angle)]
    if not cols:
        return np.zeros((len(days), 0))
    return np.column_stack(cols)


def seasonal_matrix(days: np.ndarray, config: ModelConfig) -> np.ndarray:
    """Weekly terms, then yearly terms, for epoch days ``days``."""
    return np.hstack([fourier(days, WEEK, config.weekly_order), fourier(days, YEAR, config.yearly_order)])


def changepoint_rows(n: int, config: ModelConfig) -> np.ndarray:
    """Zero-based rows of the candidate changepoints, evenly over the first part of the history."""
    h = int(math.floor(n * config.changepoint_range))
    s = min(config.n_changepoints, h - 1)
    if s < 1:
        return np.zeros(0, dtype=np.int64)
    i = np.arange(1, s + 1)
    return np.round(i * (h - 1) / s).astype(np.int64)


def standardization(x: np.ndarray) -> tuple[float, float]:
    """(mean, sd) used to standardize a regressor; (0, 1) keeps it as it is.

    0/1 indicators and regressors without spread are left unscaled.
    """
    if len(x) < 2:
        return 0.0, 1.0
    if np.all((x == 0) | (x == 1)):
        return 0.0, 1.0
    sd = float(np.std(x, ddof=1))
    if not np.isfinite(sd) or sd == 0:
        return 0.0, 1.0
    return float(np.mean(x)), sd


@dataclass
class Fit:
    k: float
    m: float
    delta: np.ndarray
    beta: np.ndarray
    sigma: float
    log_posterior: float
    iterations: int
    converged: bool


@dataclass
class _Point:
    """Parameters with what they predict: trend, seasonal factor, residuals and their sum of squares."""

    z: np.ndarray
    g: np.ndarray
    q: np.ndarray
    r: np.ndarray
    rss: np.ndarray

    def only(self, series) -> _Point:
        """The point of some of the series."""
        return _Point(*(getattr(self, f.name)[series] for f in fields(self)))


class _Objective:
    """Negative log posterior with smoothed Laplace term; values, gradients, Hessians.

    ``y`` is one series or has a row per series; ``t`` must ascend. The series
    share the days and so the columns of ``a`` and ``x``; regressors of their
    own stand in ``own``, with a row per regressor. Parameters and all results
    have the leading dimension of ``y``.
    """

    def __init__(self, y, t, a, x, beta_sd, config: ModelConfig, own=None):
        self.y = y
        self.n = n = y.shape[-1]
        self.own = np.zeros((*y.shape[:-1], 0, n)) if own is None else own
        self.s = a.shape[1]
        self.p = x.shape[1] + self.own.shape[-2]
        self.tau = config.changepoint_prior_scale
        self.sigma_var = config.sigma_prior_sd ** 2
        self.mult = config.multiplicative
        self.b = np.vstack([t, np.ones(n), a.T])  # d g / d (k, m, delta)
        self.x = np.ascontiguousarray(x.T)
        km = 1.0 / config.trend_prior_sd ** 2
        self.ridge = np.concatenate([[km, km], np.zeros(self.s), 1.0 / beta_sd ** 2])  # normal priors

        # Between two changepoints every row of b is a line, so its products with other rows
        # follow from their sums, plain and weighted by time, over these stretches of days.
        starts = np.unique([0, *(a > 0).argmax(axis=0)])
        self.stretches = list(zip(starts, [*starts[1:], n], strict=True))
        rises = np.vstack([np.ones(len(starts)), np.zeros(len(starts)), a[starts].T > 0])
        self.lines = np.stack([self.b[:, starts], rises], axis=-1).reshape(len(self.b), -1)
        since = (t - np.repeat(t[starts], [j - i for i, j in self.stretches]))[:, None]
        self.b_sums, self.x_sums = (np.hstack([rows.T, rows.T * since]) for rows in (self.b, self.x))
        # Each product of two columns of x once, and where it stands in their matrix.
        i, j = np.triu_indices(len(self.x))
        self.xx = np.ascontiguousarray((self.x[i] * self.x[j]).T)
        self.xx_place = np.zeros((len(self.x), len(self.x)), dtype=int)
        self.xx_place[i, j] = self.xx_place[j, i] = np.arange(len(i))

    def only(self, series) -> _Objective:
        """The objective of some of the series."""
        part = copy(self)
        part.y, part.own = self.y[series], self.own[series]
        return part

    def at(self, z) -> _Point:
        nt, nx = 2 + self.s, 2 + self.s + len(self.x)
        g = z[..., :nt] @ self.b
        xb = z[..., nt:nx] @ self.x
        if nx < z.shape[-1]:
            xb += (z[..., None, nx:] @ self.own)[..., 0, :]
        q = 1.0 + xb if self.mult else np.ones_like(xb)
        r = self.y - (g * q if self.mult else g + xb)
        return _Point(z, g, q, r, (r * r).sum(-1))

    def delta(self, z):
        return z[..., 2: 2 + self.s]

    def value(self, point: _Point, sigma, eps):
        """At ``eps`` = 0 this is the exact negative log posterior."""
        z, delta, eps = point.z, self.delta(point.z), np.asarray(eps)[..., None]
        return (
            point.rss / (2 * sigma * sigma)
            + self.n * np.log(sigma)
            + sigma * sigma / (2 * self.sigma_var)
            + np.sqrt(delta * delta + eps * eps).sum(-1) / self.tau
            + 0.5 * (z * z) @ self.ridge
        )

    def _trend_products(self, weights, sums):
        """sum over the days of weights x b x (the columns that ``sums`` was made of)."""
        parts = np.stack([weights[..., i:j] @ sums[i:j] for i, j in self.stretches], axis=-2)
        return self.lines @ parts.reshape(*weights.shape[:-1], self.lines.shape[1], -1)

    def derivatives(self, z, sigma, eps, slope=None):
        """Gradient and Hessian at ``z``, parameters or a point.

        ``slope`` is an estimate of the Laplace term's slopes, see ``next_slope``;
        without it the Hessian is the exact one.
        """
        point = z if isinstance(z, _Point) else self.at(z)
        z, g, q, r = point.z, point.g, point.q, point.r
        inv = np.asarray(1.0 / (sigma * sigma))[..., None]
        nt, nx = 2 + self.s, 2 + self.s + len(self.x)
        if not self.mult:
            g = q
        cross = q * g - r if self.mult else q
        gr, gg = g * r, g * g
        grad = np.concatenate([(q * r) @ self.b.T, gr @ self.x.T, (self.own @ gr[..., None])[..., 0]], axis=-1)
        hess = np.empty((*z.shape, z.shape[-1]))
        hess[..., :nt, :nt] = self._trend_products(q * q, self.b_sums)
        hess[..., :nt, nt:nx] = self._trend_products(cross, self.x_sums)
        hess[..., nt:nx, nt:nx] = (gg @ self.xx)[..., self.xx_place]
        if nx < z.shape[-1]:
            weighted = self.own * gg[..., None, :]
            hess[..., nx:, nx:] = weighted @ np.swapaxes(self.own, -1, -2)
            hess[..., nt:nx, nx:] = np.swapaxes(weighted @ self.x.T, -1, -2)
            hess[..., nx:, nt:nx] = weighted @ self.x.T
            hess[..., :nt, nx:] = np.swapaxes((self.own * cross[..., None, :]) @ self.b.T, -1, -2)
        hess[..., nt:, :nt] = np.swapaxes(hess[..., :nt, nt:], -1, -2)
        grad = self.ridge * z - inv * grad
        hess *= inv[..., None]
        delta, eps = self.delta(z), np.asarray(eps)[..., None]
        root = np.sqrt(delta * delta + eps * eps)
        exact = delta / root
        grad[..., 2:nt] += exact / self.tau
        diagonal = np.arange(z.shape[-1])
        hess[..., diagonal, diagonal] += self.ridge
        bend = eps * eps / root ** 3 if slope is None else (1.0 - slope * exact) / root
        hess[..., diagonal[2:nt], diagonal[2:nt]] += bend / self.tau
        return grad, hess

    def next_slope(self, z, step, eps, slope):
        """Slopes of the Laplace term after ``step``, by their own linearisation.

        The smoothed term bends sharply at 0, where plain Newton steps
        overshoot. Slopes that are followed as unknowns of their own, within
        [-1, 1], give a curvature that holds over a whole step.
        """
        delta, d, eps = self.delta(z), self.delta(step), np.asarray(eps)[..., None]
        root = np.sqrt(delta * delta + eps * eps)
        return np.clip((delta + (1.0 - slope * delta / root) * d) / root, -1.0, 1.0)

    def best_sigma(self, rss, floor):
        n = self.n
        # With prior sd s0 the stationary point solves s^4/s0^2 + n s^2 - RSS = 0.
        # Written without cancellation: s^2 = 2 RSS / (n + sqrt(n^2 + 4 RSS / s0^2)).
        s2 = 2.0 * rss / (n + np.sqrt(n * n + 4.0 * rss / self.sigma_var))
        return np.maximum(np.sqrt(np.maximum(s2, 0.0)), floor)


def _positive_definite(matrix) -> bool:
    try:
        np.linalg.cholesky(matrix)
    except np.linalg.LinAlgError:
        return False
    return True


def _damped_steps(obj: _Objective, point: _Point, sigma, eps, f0, grad, hess, lam):
    """Levenberg-Marquardt steps that do not increase the objective: (steps, damping used, infinite where none exists).

    A trial is rejected when the damped, Marquardt-scaled Hessian is not
    positive definite (it has no Cholesky factor) or the objective would rise.
    """
    diagonal = np.arange(grad.shape[-1])
    scale = 1.0 / np.sqrt(np.maximum(np.abs(hess[:, diagonal, diagonal]), 1e-12))
    scaled = hess * scale[:, :, None] * scale[:, None, :]
    target = -grad * scale
    steps, used, lam = np.zeros_like(grad), np.full(len(grad), np.inf), lam.copy()
    left = np.flatnonzero(lam < 1e16)
    while len(left):
        damped = scaled[left]
        damped[:, diagonal, diagonal] += lam[left, None]
        definite = np.array([_positive_definite(matrix) for matrix in damped])
        lam[left[~definite]] *= 10.0
        tried = left[definite]
        if len(tried):
            d = np.linalg.solve(damped[definite], target[tried, :, None])[..., 0] * scale[tried]
            part = obj.only(tried)
            f1 = part.value(part.at(point.z[tried] + d), sigma[tried], eps[tried])
            good = np.isfinite(f1) & (f1 <= f0[tried])
            steps[tried[good]], used[tried[good]] = d[good], lam[tried[good]]
            lam[tried[~good]] *= 4.0
        left = left[np.isinf(used[left]) & (lam[left] < 1e16)]
    return steps, used


# Smoothing widths of the Laplace term, coarse to fine; the last one bounds its error.
# Starting wide and narrowing tenfold per stage avoids the poorer local optima that
# a start near the sharp Laplace kink can settle in (the model is bilinear).
EPS_STAGES = (1e-1, 1e-3, 1e-6)


def fit_map(
    y: np.ndarray,
    t: np.ndarray,
    a: np.ndarray,
    x: np.ndarray,
    beta_sd: np.ndarray,
    config: ModelConfig,
    own: np.ndarray | None = None,
    stages: tuple[float, ...] = EPS_STAGES,
    tol: float = 1e-10,
) -> list[Fit]:
    """Maximise the log posterior of each series, a row of ``y``; returns parameters and diagnostics.

    Every series takes its own steps, as if it were fitted alone. See
    ``_Objective`` for the other arguments.
    """
    obj = _Objective(y, t, a, x, beta_sd, config, own)
    count, last = len(y), len(stages) - 1
    widths = np.array(stages)
    # Early, coarse stages only need to bring the start close; the last one sets the accuracy.
    tolerances = np.array([max(tol, 1e-7)] * last + [tol])
    z = np.zeros((count, 2 + obj.s + obj.p))
    z[:, 0] = (y[:, -1] - y[:, 0]) / (t[-1] - t[0]) if t[-1] > t[0] else 0.0
    z[:, 1] = y[:, 0] - z[:, 0] * t[0]
    point = obj.at(z)
    sigma = obj.best_sigma(point.rss, config.sigma_floor)
    lam, slope = np.full(count, 1e-3), np.zeros((count, obj.s))
    stage, iterations = np.zeros(count, dtype=int), np.zeros(count, dtype=int)
    retried, converged = np.zeros(count, dtype=bool), np.zeros(count, dtype=bool)

    def exact_slope(z, eps):
        delta = obj.delta(z)
        return delta / np.sqrt(delta * delta + eps[:, None] ** 2)

    live = np.arange(count)
    while len(live):
        iterations[live] += 1
        part, eps, first = obj.only(live), widths[stage[live]], stage[live] == 0
        f0 = part.value(point, sigma[live], eps)
        # The first stage finds the basin with exact Hessians.
        slope[live[first]] = exact_slope(point.z[first], eps[first])
        grad, hess = part.derivatives(point, sigma[live], eps, slope[live])
        steps, used = _damped_steps(part, point, sigma[live], eps, f0, grad, hess, lam[live])
        stuck = np.isinf(used)
        slope[live] = np.where(stuck[:, None], slope[live], part.next_slope(point.z, steps, eps, slope[live]))
        z[live] += steps
        lam[live] = np.where(stuck, lam[live], np.maximum(used / 5.0, 1e-14))
        point = part.at(z[live])
        sigma[live] = np.where(stuck, sigma[live], part.best_sigma(point.rss, config.sigma_floor))
        f2 = part.value(point, sigma[live], eps)
        still = np.abs(steps).max(-1) < 1e-12 * (1.0 + np.abs(point.z).max(-1))
        still |= f0 - f2 <= tolerances[stage[live]] * np.maximum(1.0, np.abs(f2))
        # A small decrease only means convergence if the step was (nearly) a Newton
        # step; a heavily damped step is small anyway, so retry once with less damping.
        # If that ends in heavy damping too, only rounding is left to gain.
        done = stuck | (still & ((used <= 1e-6) | retried[live]))
        retried[live] = still & ~done
        lam[live[retried[live]]] = 1e-9
        slope[live[done & first]] = exact_slope(z[live[done & first]], eps[done & first])
        converged[live] = done & (stage[live] == last)
        stage[live] += done
        more = (stage[live] <= last) & (iterations[live] < config.max_iter)
        if not more.all():
            live, point = live[more], point.only(more)

    log_posterior = -obj.value(obj.at(z), sigma, 0.0)
    nt = 2 + obj.s
    return [
        Fit(
            k=float(z[i, 0]),
            m=float(z[i, 1]),
            delta=z[i, 2:nt].copy(),
            beta=z[i, nt:].copy(),
            sigma=float(sigma[i]),
            log_posterior=float(log_posterior[i]),
            iterations=int(iterations[i]),
            converged=bool(converged[i]),
        )
        for i in range(count)
    ]
