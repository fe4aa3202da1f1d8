"""Penalised logistic regression by Newton's method on Spark aggregates.

Each Newton step is one grouped aggregate over the training rows: the loss,
the gradient and the upper triangle of the Hessian are sums of per-row terms,
so executors reduce the rows and only ``1 + d + d(d+1)/2`` numbers per model
reach the driver, where a ``d x d`` system is solved. Several models (one per
value of a group column, e.g. cross-validation folds) are fitted in the same
pass. Newton converges in a handful of passes on these convex objectives,
which is far fewer scans than a first-order solver needs.

The objective per model is
``sum_i w_i * logloss(y_i, x_i . b) + 0.5 * sum_j penalty_j * b_j ** 2``
with soft labels ``y`` in [0, 1] allowed (used for calibration targets).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rows per task for the iterative fits: enough to amortise a task's fixed
# cost, few enough that NumPy works on a modest block.
ROWS_PER_FIT_TASK = 500_000


def fit_tasks(rows: int) -> int:
    """Tasks for a fit over this many rows."""
    return max(1, -(-int(rows) // ROWS_PER_FIT_TASK))


def right_sized(df: DataFrame, rows: int) -> DataFrame:
    """Merge partitions (no shuffle) so each fit task gets about ``ROWS_PER_FIT_TASK`` rows.

    ``df`` should read stored rows: a join or sort before the merge would run in one task for all merged partitions.
    """
    return df.coalesce(fit_tasks(rows))


class FitError(RuntimeError):
    """Raised when a model cannot be fitted (no rows, one class, no convergence)."""


def _num(v: float) -> str:
    """A double literal in Spark SQL."""
    return f"{float(v)!r}D"


def _quote(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _coef_sql(betas: dict[int, np.ndarray], group: str | None, j: int) -> str:
    if group is None:
        return _num(next(iter(betas.values()))[j])
    cases = " ".join(f"WHEN {int(g)} THEN {_num(b[j])}" for g, b in betas.items())
    return f"(CASE {_quote(group)} {cases} END)"


def margin_sql(betas: dict[int, np.ndarray], features: list[str], group: str | None = None) -> str:
    """Intercept plus features times coefficients, as one SQL expression."""
    terms = [_coef_sql(betas, group, 0)]
    terms += [f"{_coef_sql(betas, group, j)} * {_quote(c)}" for j, c in enumerate(features, start=1)]
    return " + ".join(terms)


def margin(betas: dict[int, np.ndarray], features: list[str], group: str | None = None) -> Column:
    """The margin as a Column (built on the JVM from one SQL string)."""
    return F.expr(margin_sql(betas, features, group))


def row_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Loss, weight, gradient and Hessian of one model over a block of rows, one after the other."""
    eta = x @ beta
    p = 1.0 / (1.0 + np.exp(-eta))
    loss = np.sum(w * (np.maximum(eta, 0.0) + np.log1p(np.exp(-np.abs(eta))) - y * eta))
    return np.r_[loss, np.sum(w), x.T @ (w * (p - y)), ((x * (w * p * (1.0 - p))[:, None]).T @ x).ravel()]


def added_up(parts: DataFrame, d: int) -> dict[int, tuple]:
    """(loss, gradient, Hessian, weight) of each model from rows (model, term, value) of all tasks."""
    raw: dict[int, np.ndarray] = {}
    for r in parts.groupBy("model", "term").agg(F.sum("value").alias("value")).collect():
        raw.setdefault(r["model"], np.zeros(2 + d + d * d))[r["term"]] = r["value"]
    return {k: (a[0], a[2:2 + d], a[2 + d:].reshape(d, d), a[1]) for k, a in raw.items() if a[1] != 0.0}


def _partition_sums(betas, features, label, weight, group, others, d):
    """Per-partition loss, gradient and Hessian terms, as long rows (model, term, value)."""
    import pandas as pd

    keys = sorted(betas)
    coef = {k: np.asarray(betas[k], dtype=float) for k in keys}

    def run(batches):
        acc = {k: np.zeros(2 + d + d * d) for k in keys}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in features])
            y = pdf[label].to_numpy(dtype=float)
            w = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
            g = pdf[group].to_numpy() if group else np.zeros(len(pdf), dtype=int)
            for k in keys:
                m = (g != k) if others else (g == k)
                if not m.any():
                    continue
                acc[k] += row_sums(x[m], y[m], w[m], coef[k])
        rows = [(int(k), i, float(v)) for k in keys for i, v in enumerate(acc[k]) if v != 0.0]
        yield pd.DataFrame(rows, columns=["model", "term", "value"])

    return run


def _step_sums(df: DataFrame, betas, features, label, weight, group, others: bool = False):
    """Loss, gradient and Hessian of every model at ``betas``.

    Each task reduces its rows with NumPy to a few numbers per model; one
    grouped sum combines the tasks, so only ``2 + d + d*d`` values per model
    reach the driver. The task code is the same at every Newton step.
    """
    d = len(features) + 1
    cols = [*features, label] + ([weight] if weight else []) + ([group] if group else [])
    fn = _partition_sums(betas, features, label, weight, group, others, d)
    source = df.select(*cols)
    parts = source.mapInPandas(fn, "model int, term int, value double")
    return added_up(parts, d)


def fit_logistic(
    df: DataFrame,
    features: list[str],
    label: str,
    penalty: float | list[float] = 0.0,
    weight: str | None = None,
    group: str | None = None,
    groups: list[int] | None = None,
    others: bool = False,
    start: dict[int, np.ndarray] | None = None,
    max_iter: int = 100,
    tol: float = 1e-7,
) -> dict[int, np.ndarray]:
    """Fit one model per group (or one model); returns coefficients ``[intercept, *features]``.

    ``penalty`` is the L2 weight on each slope (a list gives one per feature);
    the intercept is never penalised. With ``others`` a row trains every model
    except the one named by its group value (cross-validation folds).
    """
    d = len(features) + 1
    lam = np.zeros(d)
    lam[1:] = penalty if np.ndim(penalty) else float(penalty)
    keys = groups if group else [0]
    betas = {g: (np.asarray(start[g], dtype=float) if start else np.zeros(d)) for g in keys}
    return newton(lambda now: _step_sums(df, now, features, label, weight, group, others), betas, lam, max_iter, tol)


def newton(sums, betas: dict[int, np.ndarray], lam: np.ndarray, max_iter: int = 100, tol: float = 1e-7) -> dict[int, np.ndarray]:
    """Take Newton steps with all models at once until each has converged.

    ``sums`` gives loss, gradient, Hessian and weight of each model at the coefficients it is handed.
    """
    done: dict[int, np.ndarray] = {}
    prev: dict[int, tuple] = {}
    for _ in range(max_iter):
        found = sums(betas)
        if missing := betas.keys() - found.keys():
            raise FitError(f"no training rows for models {sorted(missing)[:10]}")
        new = {}
        for g, b in betas.items():
            loss, grad, hess, _w = found[g]
            loss = loss + 0.5 * float(np.sum(lam * b * b))
            if g in prev and loss > prev[g][0] + 1e-12 * max(1.0, abs(prev[g][0])):
                new[g] = 0.5 * (b + prev[g][1])  # overshoot: step back halfway, re-evaluate
                continue
            step = np.linalg.lstsq(hess + np.diag(lam), grad + lam * b, rcond=None)[0]
            prev[g] = (loss, b)
            # Newton converges quadratically: once a step is below tol, the
            # point after it is accurate to about tol**2.
            if np.max(np.abs(step)) <= tol * (1.0 + np.max(np.abs(b))):
                done[g] = b - step
            else:
                new[g] = b - step
        betas = new
        if not betas:
            return done
    raise FitError(f"no convergence within {max_iter} steps")


def information_matrix(df: DataFrame, beta: np.ndarray, features: list[str], label: str) -> np.ndarray:
    """``sum p(1-p) x x'`` at ``beta`` (no penalty term)."""
    sums = _step_sums(df, {0: beta}, features, label, None, None)
    return sums[0][2]
