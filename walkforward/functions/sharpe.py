"""Capped long-only maximum-Sharpe weights for one period (NumPy only).

Problem: maximise ``252 w'mu / sqrt(252 w'Sw)`` subject to ``sum w = 1`` and
``0 <= w <= cap``; a portfolio with ``252 w'Sw <= 1e-18`` scores -1e12.

* If some feasible portfolio has a positive mean, the problem is the convex
  quadratic programme ``min y'Sy`` subject to ``mu'y = 1``, ``sum y = k``,
  ``0 <= y <= cap k`` with ``w = y / k`` (Cornuejols and Tutuncu,
  "Optimization Methods in Finance", 2007).  Block pivoting solves it in a
  few steps; where it does not settle, a primal active-set method (Nocedal
  and Wright, "Numerical Optimization", 16.5) does, starting from the
  highest-mean portfolio.  Both are exact; KKT systems with a singular
  covariance are solved by least squares.
* If no feasible portfolio has a positive mean, the ratio is quasi-convex,
  so its maximum lies at a vertex of the capped simplex (``floor(1/cap)``
  assets at the cap and one holding the remainder).  Branch and bound finds
  the best of them (Land and Doig, 1960).

Weights are accepted only when they are shown to be best (``check_optimal``).
A fit that is not, such as one over more assets than dates, where some
portfolio has no risk at all, fails with its reason.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

ANNUALIZATION = 252.0
VARIANCE_FLOOR = 1e-18
PENALTY = -1e12
SNAP_ZERO = 1e-12
SUM_TOLERANCE = 1e-7
BOUND_TOLERANCE = 1e-8

#: Largest gain, as a part of the mean, that the first-order test leaves open.
GAP_TOLERANCE = 1e-8
#: Covariances read by a branch and bound search; one that needs more gives no answer, as none is shown to be best.
SEARCH_WORK = 3e8
#: Steps in which block pivoting may misplace no fewer assets than before; then the active-set method takes over.
PATIENCE = 4


def sample_moments(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean vector and sample covariance (divisor T - 1) of a T x n matrix."""
    mu = returns.mean(axis=0)
    centered = returns - mu
    cov = centered.T @ centered / (returns.shape[0] - 1)
    return mu, cov


def objective(w: np.ndarray, mu: np.ndarray, cov: np.ndarray) -> float:
    """Annualised Sharpe ratio of w, or the penalty for a riskless portfolio."""
    variance = ANNUALIZATION * float(w @ cov @ w)
    if not variance > VARIANCE_FLOOR:
        return PENALTY
    return ANNUALIZATION * float(w @ mu) / math.sqrt(variance)


def best_vertex(direction: np.ndarray, limits: np.ndarray | float) -> np.ndarray:
    """The feasible portfolio maximising direction.w: fill the limits in descending order."""
    order = np.argsort(-direction, kind="stable")
    most = np.broadcast_to(limits, direction.shape)[order]
    left = 1.0 - (np.cumsum(most) - most)
    w = np.zeros_like(direction)
    w[order] = np.where(left > most - SNAP_ZERO, most, np.where(left < SNAP_ZERO, 0.0, left))
    return w


def _climb(w: np.ndarray, mu: np.ndarray, cov: np.ndarray, cap: float) -> np.ndarray:
    """From w to the best vertex along the ratio's slope, until none is better."""
    while True:
        risk = cov @ w
        higher = best_vertex(mu * float(w @ risk) - float(w @ mu) * risk, cap)
        if not objective(higher, mu, cov) > objective(w, mu, cov):
            return w
        w = higher


def _least_loss(mu: np.ndarray, cov: np.ndarray, cap: float) -> np.ndarray | None:
    """The best vertex when no portfolio has a positive mean, by branch and bound; None beyond ``SEARCH_WORK``.

    A branch holds some assets at the cap and others below it.  Row i of
    ``cov @ w`` is at most the sum of its largest terms, which bounds the
    variance by a linear function of w, and its root by a tangent.  So one
    sorted fill shows whether the branch can still beat the best portfolio found.
    """
    n, full = len(mu), int(math.floor(1.0 / cap + 1e-12))
    rest = max(1.0 - full * cap, 0.0)
    rest = rest if rest > 1e-12 else 0.0
    best = _climb(best_vertex(mu, cap), mu, cov, cap)
    branches = [(np.zeros(n, dtype=bool), np.zeros(n, dtype=bool))]
    for _ in range(int(SEARCH_WORK / n**2) + 1):
        if not branches:
            return best
        held, below = branches.pop()
        places = full - int(held.sum())
        if places > n - int((held | below).sum()):
            continue
        if places == 0:
            ends = held * cap + rest * np.eye(n)[~held] if rest else [held * cap]
            best = max([best, *ends], key=lambda w: objective(w, mu, cov))
            continue
        open_terms = np.where(held, -np.inf, cov)
        count = min(places + (rest > 0.0), n - int(held.sum()))
        largest = np.maximum(np.partition(open_terms, n - count, axis=1)[:, n - count:], 0.0)
        row_risk = cap * (cov[:, held].sum(axis=1) + largest.sum(axis=1))
        loss = -objective(best, mu, cov) / math.sqrt(ANNUALIZATION) * (1.0 - GAP_TOLERANCE)
        limits = np.where(below, rest, cap)
        first = np.where(held, np.inf, 0.0)  # what is held is filled before all else
        w, hopeless = best_vertex(mu + first, limits), False
        for _ in range(4):
            at = max(float(row_risk @ w), VARIANCE_FLOOR)
            gain = mu + loss * row_risk / (2.0 * math.sqrt(at))
            w = best_vertex(gain + first, limits)
            hopeless = hopeless or float(gain @ w) + loss * math.sqrt(at) / 2.0 <= 0.0
        if hopeless:
            continue
        if objective(w, mu, cov) > objective(best, mu, cov):
            best = _climb(w, mu, cov, cap)
        chosen = np.arange(n) == np.argmax(np.where(held | below, -np.inf, gain))
        branches += [(held, below | chosen), (held | chosen, below)]
    return None


def _solve_kkt(kkt: np.ndarray, rhs: np.ndarray, free: int) -> np.ndarray:
    """Solve a symmetric KKT system whose first ``free`` rows hold a covariance.

    Elimination is many times faster than least squares, and is used where the
    covariance is well conditioned and the answer fits the system.  Otherwise the
    smallest least squares solution is taken.
    """
    try:
        pivots = np.diag(np.linalg.cholesky(kkt[:free, :free]))
        if free > 1 and pivots.min() > 1e-2 * pivots.max():
            found = np.linalg.solve(kkt, rhs)
            if np.abs(kkt @ found - rhs).max() <= 1e-12:
                return found
    except np.linalg.LinAlgError:
        pass
    return np.linalg.lstsq(kkt, rhs, rcond=None)[0]


def _solve_for_state(mu: np.ndarray, cov: np.ndarray, cap: float, state: np.ndarray) -> tuple[np.ndarray, float, float, float]:
    """The stationary y with its k, l1 and l2 when the assets stay free (0), at zero (-1) or at the cap (1)."""
    n, free, upper = len(mu), np.flatnonzero(state == 0), np.flatnonzero(state == 1)
    nf = len(free)
    # Unknowns: y_free, k, then multipliers l1 (mu'y = 1) and l2 (sum y - k = 0).
    u_cov = cov[:, upper].sum(axis=1) * cap if len(upper) else np.zeros(n)
    kkt = np.zeros((nf + 3, nf + 3))
    kkt[:nf, :nf] = cov[np.ix_(free, free)]
    kkt[:nf, nf] = kkt[nf, :nf] = u_cov[free]
    kkt[nf, nf] = cap * float(u_cov[upper].sum())
    kkt[nf + 1, :nf] = kkt[:nf, nf + 1] = mu[free]
    kkt[nf + 1, nf] = kkt[nf, nf + 1] = cap * float(mu[upper].sum())
    kkt[nf + 2, :nf] = kkt[:nf, nf + 2] = 1.0
    kkt[nf + 2, nf] = kkt[nf, nf + 2] = cap * len(upper) - 1.0
    rhs = np.zeros(nf + 3)
    rhs[nf + 1] = 1.0
    sol = _solve_kkt(kkt, rhs, nf)
    y = np.zeros(n)
    y[free] = sol[:nf]
    y[upper] = cap * sol[nf]
    return y, sol[nf], sol[nf + 1], sol[nf + 2]


def _bound_signs(mu: np.ndarray, grad: np.ndarray, l1: float, l2: float, state: np.ndarray) -> np.ndarray:
    """Multipliers of the assets at a bound, negative where leaving it lowers the risk; infinite for free assets.

    They are measured against each asset's own terms: one wild asset must not
    hide what the others still gain.
    """
    resid = grad + l1 * mu + l2
    signed = np.where(state == -1, resid, -resid) / np.maximum(np.abs(grad) + np.abs(l1 * mu) + abs(l2), 1e-300)
    signed[state == 0] = np.inf
    return signed


def _pivot_qp(mu: np.ndarray, cov: np.ndarray, cap: float, start: np.ndarray) -> np.ndarray | None:
    """The same problem by block pivoting, which changes the state of every misplaced asset at once.

    A handful of steps is enough in most cases, where the active-set method
    needs about two for each asset (Kunisch and Rendl, 2003).  Where no asset
    is misplaced all conditions of the optimum hold.  Returns None if that is
    not reached, or if next to no risk is left.
    """
    state = np.where(start > 0.0, 0, -1)
    least, left = len(mu) + 1, PATIENCE
    while left:
        y, k, l1, l2 = _solve_for_state(mu, cov, cap, state)
        if not k > 0.0:
            return None
        grad = cov @ y
        after = np.where(_bound_signs(mu, grad, l1, l2, state) < -1e-10, 0, state)
        after[(state == 0) & (y < 0.0)] = -1
        after[(state == 0) & (y > cap * k)] = 1
        misplaced = int((after != state).sum())
        if not misplaced:
            return y / k if float(y @ grad) > 1e-12 * k * k * float(np.diag(cov).mean()) else None
        least, left = (misplaced, PATIENCE) if misplaced < least else (least, left - 1)
        state = after
    return None


def _least_risk(mu: np.ndarray, cov: np.ndarray, cap: float, start: np.ndarray) -> np.ndarray | None:
    found = _pivot_qp(mu, cov, cap, start)
    return _active_set_qp(mu, cov, cap, start) if found is None else found


def _active_set_qp(mu: np.ndarray, cov: np.ndarray, cap: float, start: np.ndarray) -> np.ndarray | None:
    """Solve min y'Sy s.t. mu'y = 1, sum y = k, 0 <= y <= cap k; return w = y / k.

    Each asset is free, at zero or at the cap (``y_i = cap k``).  Assets at a
    bound are substituted out, so every step solves a small KKT system in the
    free assets and ``k`` only.  The multiplier of an asset at a bound is
    read from the stationarity condition ``(Sy)_i + l1 mu_i + l2``: it must be
    >= 0 at zero and <= 0 at the cap.  Starts from the vertex ``start``;
    returns None if it does not settle within its iteration budget.
    """
    n = len(mu)
    state = np.zeros(n, dtype=np.int8)  # 0 free, -1 at zero, +1 at cap
    state[start <= 0.0] = -1
    state[start >= cap] = 1
    k = 1.0 / float(start @ mu)
    y = start * k
    for _ in range(20 * (n + 1) + 100):
        free = np.flatnonzero(state == 0)
        nf = len(free)
        target, k_target, l1, l2 = _solve_for_state(mu, cov, cap, state)
        step, k_step = target - y, k_target - k
        size = max(float(np.abs(y).max()), abs(k))
        if max(float(np.abs(step).max()), abs(k_step)) <= 1e-10 * size:
            grad = cov @ target
            signed = _bound_signs(mu, grad, l1, l2, state)
            worst = int(np.argmin(signed))
            y, k = target, k_target
            if k > 0 and float(y @ grad) <= 1e-12 * k * k * float(np.diag(cov).mean()):
                return y / k  # next to no risk is left to remove
            if signed[worst] >= -1e-10:
                return y / k if k > 0 else None
            state[worst] = 0
            continue
        # Ratio test: the first free asset to reach zero or the cap along the step.
        fy, fs = y[free], step[free]
        slope = fs - cap * k_step
        with np.errstate(divide="ignore", invalid="ignore"):
            to_zero = np.where(fs < 0.0, fy / -fs, np.inf)
            to_cap = np.where(slope > 0.0, np.maximum(cap * k - fy, 0.0) / slope, np.inf)
        alpha, block, block_state = 1.0, None, 0
        if nf:
            i_zero, i_cap = int(np.argmin(to_zero)), int(np.argmin(to_cap))
            if to_zero[i_zero] < alpha:
                alpha, block, block_state = float(to_zero[i_zero]), int(free[i_zero]), -1
            if to_cap[i_cap] < alpha:
                alpha, block, block_state = float(to_cap[i_cap]), int(free[i_cap]), 1
        y = y + alpha * step
        k = k + alpha * k_step
        if block is not None:
            state[block] = block_state
            y[block] = 0.0 if block_state == -1 else cap * k
    return None


def max_sharpe(mu: np.ndarray, cov: np.ndarray, cap: float) -> np.ndarray | None:
    """Weights maximising the annualised Sharpe ratio under the cap, or None when the search does not settle."""
    n = len(mu)
    if abs(n * cap - 1.0) <= 1e-12:
        return np.full(n, cap)
    top = best_vertex(mu, cap)
    if float(top @ mu) > 0.0:
        return _least_risk(mu, cov, cap, top)
    return _least_loss(mu, cov, cap)


def check_optimal(w: np.ndarray, returns: np.ndarray, cap: float) -> str | None:
    """None when no feasible portfolio can beat w by a relative 1e-6, else the reason why that is not shown.

    With the mean m and variance v of w, any portfolio x has a Sharpe ratio of
    at most that of w plus its value on the slope ``mu - m/v Sw``, divided by
    its own deviation.  The slope's greatest value must be next to nothing, and
    the least risky portfolio must have at least a hundredth of w's deviation.
    Risk is measured on the centred returns, where rounding cannot hide it.
    """
    mu, cov = sample_moments(returns)
    centred = returns - mu
    risk = centred @ w
    variance, mean = float(risk @ risk) / (len(returns) - 1), float(mu @ w)
    if not ANNUALIZATION * variance > VARIANCE_FLOOR:
        return "no_variance"
    if mean <= 0.0 or abs(len(mu) * cap - 1.0) <= 1e-12:
        return None  # the search has ruled out every other vertex, or only one portfolio is feasible
    slope = mu - mean / variance * (centred.T @ risk) / (len(returns) - 1)
    if float(best_vertex(slope, cap) @ slope) > GAP_TOLERANCE * mean:
        return "not_optimal"
    # Weights that sum to one have squares of at least 1/n in all, so the least eigenvalue over n bounds every variance.
    eigenvalues = np.linalg.eigvalsh(cov)
    if eigenvalues[0] - 1e-12 * eigenvalues[-1] > 1e-4 * variance * len(mu):
        return None
    calm = _least_risk(np.ones(len(mu)), cov, cap, best_vertex(-np.diag(cov), cap))
    if calm is None or float(np.square(centred @ calm).sum()) / (len(returns) - 1) < 1e-4 * variance:
        return "riskless_portfolio"
    return None


def check_weights(w: np.ndarray, cap: float) -> str | None:
    """None when the weights pass the acceptance tests, else the first failure."""
    if not np.all(np.isfinite(w)):
        return "non_finite"
    if abs(float(w.sum()) - 1.0) > SUM_TOLERANCE:
        return "sum_not_one"
    if float(w.min()) < -BOUND_TOLERANCE:
        return "below_zero"
    if float(w.max()) > cap + BOUND_TOLERANCE:
        return "above_cap"
    return None


def fit_period(returns: np.ndarray, cap: float) -> tuple[np.ndarray, str | None]:
    """Fit one period from its complete T x n return matrix.

    Returns the weights, magnitudes below 1e-12 snapped to 0, and the first
    failed acceptance test (None when accepted).  Weights are never clipped
    or renormalised.
    """
    mu, cov = sample_moments(returns)
    if not (np.all(np.isfinite(mu)) and np.all(np.isfinite(cov))):
        return np.full(len(mu), np.nan), "non_finite_moments"
    w = max_sharpe(mu, cov, cap)
    if w is None:
        return np.full(len(mu), np.nan), "no_solution"
    w = np.where(np.abs(w) < SNAP_ZERO, 0.0, w)
    return w, check_weights(w, cap) or check_optimal(w, returns, cap)


def _matrix(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    # (trade_date, ticker) is unique within a period, so a plain pivot suffices.
    wide = pdf.pivot(index="trade_date", columns="ticker", values="ret")
    wide = wide.sort_index().reindex(sorted(wide.columns), axis=1)
    return list(wide.columns), wide.to_numpy(dtype=float)


def covariance_pairs(pdf: pd.DataFrame) -> pd.DataFrame:
    """Grouped map: the returns of two blocks of one period's tickers to the covariances between them.

    Where both blocks are the same each pair of its tickers is given once.
    """
    tickers, x = _matrix(pdf)
    block = pdf.groupby("ticker")["block"].first().loc[tickers].to_numpy()
    a, b = np.flatnonzero(block == pdf["block_a"].iloc[0]), np.flatnonzero(block == pdf["block_b"].iloc[0])
    ia, ib = (index.ravel() for index in np.meshgrid(a, b, indexing="ij"))
    ia, ib = ia[ia <= ib], ib[ia <= ib]
    centred = x - x.mean(axis=0)
    values = (centred[:, a].T @ centred[:, b] / (len(x) - 1))[ia - a[0], ib - b[0]] if len(x) > 1 else None
    names = np.array(tickers, dtype=object)
    return pd.DataFrame({"period_id": int(pdf["period_id"].iloc[0]), "ticker_a": names[ia], "ticker_b": names[ib],
                         "cov": None if values is None else pd.array(values, dtype="Float64")})


def _complete_matrix(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    """Lists of calendar positions and returns as a matrix of the dates on which every ticker has a return."""
    tickers, column = np.unique(pdf["ticker"].to_numpy(dtype=object), return_inverse=True)
    dates, row = np.unique(np.concatenate(pdf["positions"].to_list()), return_inverse=True)
    x = np.zeros((len(dates), len(tickers)))
    x[row, np.repeat(column, pdf["positions"].map(len))] = np.concatenate(pdf["rets"].to_list())
    return list(tickers), x[np.bincount(row) == len(tickers)]


def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Grouped map: the training returns of one period's kept tickers to fitted weights, over their complete dates."""
    period_id = int(pdf["period_id"].iloc[0])
    cap = float(pdf["max_weight"].iloc[0])
    tickers, x = _complete_matrix(pdf)
    if x.shape[0] < 2:
        weights, problem = np.full(len(tickers), np.nan), "too_few_dates"
    else:
        weights, problem = fit_period(x, cap)
    return pd.DataFrame(
        {
            "period_id": period_id,
            "ticker": tickers,
            "weight": weights,
            "fit_status": problem or "accepted",
        }
    )
