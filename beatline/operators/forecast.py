"""Monthly case series and their forecasts.

Series are (district, crime group) monthly counts.  Gap filling, lags,
seasonal-naive forecasts and error scores are window functions partitioned by
series.  The fitted models (Holt-Winters, SARIMA, boosted trees) are small
numerical solvers run per series with ``applyInPandas``: a group holds one
series, whose length is bounded by the months of history (not by the number
of cases), so no group grows with the data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["district", "crime_group"]
MIN_MONTHS = 24
HOLDOUT = 6
SEASON = 12
LAGS = [1, 2, 3, 6, 12]
# Holdout models other than the naive one, in tie-break order.
FITTED_MODELS = ["SARIMA", "HoltWinters", "BoostedTrees"]


def monthly_counts(cases: DataFrame) -> DataFrame:
    c = cases.where(F.col("district_name").isNotNull() & F.col("crime_group_name").isNotNull()
                    & F.col("registered_date").isNotNull())
    return c.groupBy(F.col("district_name").alias("district"),
                     F.col("crime_group_name").alias("crime_group"),
                     F.trunc("registered_date", "month").alias("month")
                     ).agg(F.count(F.lit(1)).alias("cases"))


def filled_series(monthly: DataFrame) -> DataFrame:
    """Every month from each series' first to last month; missing months are 0."""
    span = monthly.groupBy(*SERIES).agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    cal = span.select(*SERIES, F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                      .alias("month"))
    full = cal.join(monthly, on=[*SERIES, "month"], how="left").withColumn(
        "cases", F.coalesce(F.col("cases"), F.lit(0)).cast("long"))
    w = Window.partitionBy(*SERIES)
    full = full.withColumn("months", F.count(F.lit(1)).over(w).cast("int"))
    return full.withColumn("eligible", F.col("months") >= MIN_MONTHS)


def with_positions(series: DataFrame) -> DataFrame:
    """Add t (1..n) and back (n..1) positions within each series."""
    w = Window.partitionBy(*SERIES).orderBy("month")
    return (series.withColumn("t", F.row_number().over(w))
            .withColumn("back", F.col("months") - F.col("t") + 1))


def lag_features(series: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("month")
    out = series
    for k in LAGS:
        out = out.withColumn(f"lag_{k}", F.lag("cases", k).over(w))
    out = out.withColumn("roll3", (F.col("lag_1") + F.col("lag_2") + F.col("lag_3")) / 3.0)
    six = F.lit(0)
    for k in range(1, 7):
        six = six + F.lag("cases", k).over(w)
    out = out.withColumn("roll6", six / 6.0)
    out = out.withColumn("month_no", F.month("month"))
    angle = F.lit(2 * math.pi) * F.col("month_no") / 12.0
    out = out.withColumn("month_sin", F.sin(angle)).withColumn("month_cos", F.cos(angle))
    return out.where(F.col("lag_12").isNotNull())


def naive_holdout(series: DataFrame) -> DataFrame:
    """Seasonal-naive predictions (value 12 months earlier) of the last 6 months."""
    w = Window.partitionBy(*SERIES).orderBy("month")
    s = with_positions(series.where(F.col("eligible")))
    s = s.withColumn("predicted", F.lag("cases", SEASON).over(w).cast("double"))
    return s.where(F.col("back") <= HOLDOUT).select(
        *SERIES, "month", F.col("cases").alias("actual"), "predicted")


def scores(holdout: DataFrame, model_col=None) -> DataFrame:
    """MAE, RMSE and MAPE% per series (and model), unrounded and rounded half-even."""
    err = F.col("actual") - F.col("predicted")
    denom = F.when(F.col("actual") == 0, F.lit(1.0)).otherwise(F.col("actual").cast("double"))
    keys = [*SERIES] + ([model_col] if model_col else [])
    g = holdout.groupBy(*keys).agg(
        F.avg(F.abs(err)).alias("mae_raw"), F.sqrt(F.avg(err * err)).alias("rmse_raw"),
        (F.lit(100.0) * F.avg(F.abs(err) / denom)).alias("mape_raw"))
    return g.select(*keys, "mae_raw", F.bround("mae_raw", 2).alias("mae"),
                    F.bround("rmse_raw", 2).alias("rmse"), F.bround("mape_raw", 1).alias("mape_pct"))


def trend_columns(forecast, avg6):
    trend = (F.when(forecast > F.lit(1.1) * avg6, "rising")
             .when(forecast < F.lit(0.9) * avg6, "falling").otherwise("stable"))
    flag = (avg6 > 0) & (F.abs(forecast - avg6) > F.lit(0.85) * avg6)
    return trend, flag


def naive_next(series: DataFrame) -> DataFrame:
    """Next-month seasonal-naive forecast and the mean of the last 6 months.

    The month after the last is n+1; twelve months before it is position
    n-11, i.e. the 12th value counted from the end.
    """
    s = with_positions(series.where(F.col("eligible")))
    return s.groupBy(*SERIES).agg(
        F.max(F.when(F.col("back") == SEASON, F.col("cases"))).cast("double").alias("forecast_raw"),
        F.avg(F.when(F.col("back") <= HOLDOUT, F.col("cases"))).alias("last6_raw"))


# ---------------------------------------------------------------- model fits

def _hw_run(y: np.ndarray, a: np.ndarray, b: np.ndarray, g: np.ndarray, m: int = SEASON):
    """Additive Holt-Winters for a vector of parameter triples; returns SSE and final state."""
    n = len(y)
    level = np.full(a.shape, y[:m].mean())
    trend = np.full(a.shape, (y[m:2 * m].mean() - y[:m].mean()) / m)
    season = np.tile(y[:m] - y[:m].mean(), (len(a), 1)).T.copy()  # (m, k)
    sse = np.zeros(a.shape)
    for t in range(m, n):
        s = season[t % m]
        pred = level + trend + s
        e = y[t] - pred
        sse += e * e
        new_level = a * (y[t] - s) + (1 - a) * (level + trend)
        trend = b * (new_level - level) + (1 - b) * trend
        season[t % m] = g * (y[t] - new_level) + (1 - g) * s
        level = new_level
    return sse, level, trend, season


_GRID = np.array([0.05, 0.2, 0.4, 0.6, 0.8, 0.95])


def holt_winters_forecast(y: np.ndarray, h: int, m: int = SEASON) -> np.ndarray:
    """Additive trend and season; parameters by least squares over a grid."""
    y = np.asarray(y, dtype=float)
    if len(y) < 2 * m:
        return np.full(h, y[-HOLDOUT:].mean())
    A, B, G = np.meshgrid(_GRID, _GRID, _GRID, indexing="ij")
    a, b, g = A.ravel(), B.ravel(), G.ravel()
    sse, _, _, _ = _hw_run(y, a, b, g, m)
    best = int(np.argmin(sse))
    _, level, trend, season = _hw_run(y, a[best:best + 1], b[best:best + 1], g[best:best + 1], m)
    n = len(y)
    return np.array([level[0] + (i + 1) * trend[0] + season[(n + i) % m][0] for i in range(h)])


def _sarima_residuals(w: np.ndarray, phi, theta, Phi, m: int = SEASON):
    """CSS residuals of (1-phi B)(1-Phi B^m) w = (1 + theta B) e for parameter vectors."""
    k = len(phi)
    e = np.zeros((len(w), k))
    start = m + 1
    for t in range(start, len(w)):
        ar = (phi * w[t - 1] + Phi * w[t - m] - phi * Phi * w[t - m - 1])
        e[t] = w[t] - ar - theta * e[t - 1]
    return e


def sarima_forecast(y: np.ndarray, h: int, m: int = SEASON) -> np.ndarray:
    """SARIMA(1,1,1)(1,1,0,m) by conditional least squares over a parameter grid."""
    y = np.asarray(y, dtype=float)
    if len(y) < 2 * m + 3:
        return np.full(h, y[-HOLDOUT:].mean())
    d1 = np.diff(y)
    w = d1[m:] - d1[:-m]
    grid = np.linspace(-0.9, 0.9, 10)
    P, T, S = np.meshgrid(grid, grid, grid, indexing="ij")
    phi, theta, Phi = P.ravel(), T.ravel(), S.ravel()
    e = _sarima_residuals(w, phi, theta, Phi, m)
    best = int(np.argmin((e[m + 1:] ** 2).sum(axis=0)))
    ph, th, Ph = phi[best], theta[best], Phi[best]
    e_last = e[-1, best] if len(w) > m + 1 else 0.0
    wf = list(w)
    ef = [e_last]
    for i in range(h):
        t = len(wf)
        nxt = ph * wf[t - 1] + Ph * wf[t - m] - ph * Ph * wf[t - m - 1] + th * ef[-1]
        wf.append(nxt)
        ef.append(0.0)
    # Integrate back: d1_t = w_t + d1_{t-m}; y_t = y_{t-1} + d1_t.
    d1f = list(d1)
    yf = list(y)
    for i in range(h):
        d_next = wf[len(w) + i] + d1f[-m]
        d1f.append(d_next)
        yf.append(yf[-1] + d_next)
    return np.array(yf[len(y):])


def _best_split(X: np.ndarray, r: np.ndarray, idx: np.ndarray):
    """Best squared-loss split of the rows ``idx`` over all features at once."""
    n = len(idx)
    sub, rr = X[idx], r[idx]
    order = np.argsort(sub, axis=0, kind="mergesort")
    xs = np.take_along_axis(sub, order, axis=0)
    cs = np.cumsum(rr[order], axis=0)
    left_n = np.arange(1, n)[:, None]
    total = cs[-1]
    gain = cs[:-1] ** 2 / left_n + (total - cs[:-1]) ** 2 / (n - left_n) - total ** 2 / n
    gain = np.where(xs[1:] != xs[:-1], gain, -np.inf)
    flat = int(np.argmax(gain))
    i, j = divmod(flat, gain.shape[1])
    if not np.isfinite(gain[i, j]) or gain[i, j] <= 1e-12:
        return 0.0, None, None
    return gain[i, j], j, (xs[i, j] + xs[i + 1, j]) / 2.0


def _fit_tree(X, r, idx, depth):
    if depth == 0 or len(idx) < 2:
        return ("leaf", r[idx].mean())
    gain, j, thr = _best_split(X, r, idx)
    if j is None:
        return ("leaf", r[idx].mean())
    left, right = idx[X[idx, j] <= thr], idx[X[idx, j] > thr]
    return ("split", j, thr, _fit_tree(X, r, left, depth - 1), _fit_tree(X, r, right, depth - 1))


def _predict_tree(tree, X):
    if tree[0] == "leaf":
        return np.full(len(X), tree[1])
    _, j, thr, lt, rt = tree
    out = np.empty(len(X))
    mask = X[:, j] <= thr
    out[mask] = _predict_tree(lt, X[mask])
    out[~mask] = _predict_tree(rt, X[~mask])
    return out


def boosted_fit_predict(X: np.ndarray, y: np.ndarray, Xq: np.ndarray, trees: int = 200,
                        depth: int = 3, rate: float = 0.05) -> np.ndarray:
    """Gradient-boosted regression trees (squared loss) fitted on (X, y)."""
    base = y.mean()
    pred = np.full(len(y), base)
    out = np.full(len(Xq), base)
    idx = np.arange(len(y))
    for _ in range(trees):
        tree = _fit_tree(X, y - pred, idx, depth)
        pred += rate * _predict_tree(tree, X)
        out += rate * _predict_tree(tree, Xq)
    return out


def _features(y: np.ndarray, months: np.ndarray, t: int) -> list[float]:
    """Lag features of position t (0-based) of y: needs t >= 12."""
    lags = [y[t - k] for k in LAGS]
    roll3 = y[t - 3:t].mean()
    roll6 = y[t - 6:t].mean()
    mn = months[t]
    return lags + [roll3, roll6, mn, math.sin(2 * math.pi * mn / 12), math.cos(2 * math.pi * mn / 12)]


def boosted_forecast(y: np.ndarray, months: np.ndarray, targets: list[int]) -> np.ndarray:
    """One-step forecasts at positions ``targets`` (true lags), trained on earlier rows."""
    y = np.asarray(y, dtype=float)
    first = min(targets)
    train_t = list(range(SEASON, first))
    if len(train_t) < 12:
        return np.full(len(targets), y[first - HOLDOUT:first].mean())
    X = np.array([_features(y, months, t) for t in train_t])
    ext = np.append(y, 0.0)
    ext_months = np.append(months, months[-1] % 12 + 1)
    Xq = np.array([_features(ext, ext_months, t) for t in targets])
    return boosted_fit_predict(X, y[train_t], Xq)


MODEL_SCHEMA = ("district string, crime_group string, model string, kind string, month date, "
                "actual double, predicted double")


def fit_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """Holdout predictions and next-month forecasts of the fitted models for one series."""
    pdf = pdf.sort_values("month")
    y = pdf["cases"].to_numpy(dtype=float)
    months_no = pd.to_datetime(pdf["month"]).dt.month.to_numpy()
    months = list(pdf["month"])
    n = len(y)
    train, test = y[:n - HOLDOUT], y[n - HOLDOUT:]
    next_month = (pd.Timestamp(months[-1]) + pd.DateOffset(months=1)).date()
    out = []
    preds = {
        "HoltWinters": holt_winters_forecast(train, HOLDOUT),
        "SARIMA": sarima_forecast(train, HOLDOUT),
        "BoostedTrees": boosted_forecast(y, months_no, list(range(n - HOLDOUT, n))),
    }
    nexts = {
        "HoltWinters": holt_winters_forecast(y, 1)[0],
        "SARIMA": sarima_forecast(y, 1)[0],
        "BoostedTrees": boosted_forecast(np.append(y, 0.0), np.append(months_no, next_month.month),
                                         [n])[0],
    }
    d, g = pdf["district"].iloc[0], pdf["crime_group"].iloc[0]
    for model, p in preds.items():
        for i in range(HOLDOUT):
            out.append((d, g, model, "holdout", months[n - HOLDOUT + i], float(test[i]), float(p[i])))
        out.append((d, g, model, "next", next_month, None, float(nexts[model])))
    return pd.DataFrame(out, columns=["district", "crime_group", "model", "kind", "month",
                                      "actual", "predicted"])


def fitted_models(series: DataFrame, buckets: int | None = None) -> DataFrame:
    """Run the solvers over every eligible series, many series per pandas call.

    Series are grouped into hash buckets; a bucket holds about
    series/buckets whole series (each bounded by its months of history), and
    the boosted-trees learner then advances all series of a bucket together.
    """
    spark = series.sparkSession
    b = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = series.where(F.col("eligible")).select(*SERIES, "month", "cases")
    s = s.withColumn("_bucket", F.pmod(F.xxhash64(*SERIES), F.lit(b)))
    # An explicit partition count: adaptive execution would otherwise merge the
    # small input into one partition and run every solver in a single worker.
    s = s.repartition(b, "_bucket")
    return s.groupBy("_bucket").applyInPandas(
        lambda pdf: fit_series_batch(pdf.drop(columns=["_bucket"])), schema=MODEL_SCHEMA)


# ------------------------------------------------- boosted trees, many series at once

def boost_many(Xs: list, ys: list, Xqs: list, trees: int = 200, depth: int = 3,
               rate: float = 0.05) -> list:
    """Gradient-boosted depth-``depth`` trees fitted separately for each series.

    All series advance together: every level of every tree finds, for each
    series and node, the best split over all features and thresholds with
    array operations over (series, rows, nodes), so the Python overhead is
    paid once per level instead of once per series and node.
    """
    S = len(Xs)
    F_ = Xs[0].shape[1]
    N = max(len(y) for y in ys)
    Q = max(len(q) for q in Xqs)
    X = np.zeros((S, N, F_))
    y = np.zeros((S, N))
    mask = np.zeros((S, N), dtype=bool)
    Xq = np.zeros((S, Q, F_))
    for s in range(S):
        n = len(ys[s])
        X[s, :n], y[s, :n], mask[s, :n] = Xs[s], ys[s], True
        Xq[s, :len(Xqs[s])] = Xqs[s]
    cnt = mask.sum(1)
    base = np.where(cnt > 0, (y * mask).sum(1) / np.maximum(cnt, 1), 0.0)
    pred = np.repeat(base[:, None], N, axis=1)
    out = np.repeat(base[:, None], Q, axis=1)
    # Per feature: row order by value within each series (masked rows last).
    orders, xs_sorted, gap_ok = [], [], []
    for j in range(F_):
        v = np.where(mask, X[:, :, j], np.inf)
        o = np.argsort(v, axis=1, kind="mergesort")
        xs = np.take_along_axis(v, o, axis=1)
        orders.append(o)
        xs_sorted.append(xs)
        ok = np.zeros((S, N), dtype=bool)
        ok[:, :-1] = (xs[:, :-1] < xs[:, 1:]) & np.isfinite(xs[:, 1:])
        gap_ok.append(ok)
    srow = np.arange(S)[:, None]
    for _ in range(trees):
        r = np.where(mask, y - pred, 0.0)
        node = np.zeros((S, N), dtype=np.int64)
        qnode = np.zeros((S, Q), dtype=np.int64)
        for level in range(depth):
            K = 2 ** level
            onehot = (node[:, :, None] == np.arange(K)[None, None, :]) & mask[:, :, None]
            tot_g = (onehot * r[:, :, None]).sum(1)            # (S, K)
            tot_n = onehot.sum(1)                               # (S, K)
            best_gain = np.full((S, K), 1e-12)
            best_f = np.full((S, K), -1)
            best_t = np.zeros((S, K))
            ks = np.arange(K)[None, None, :]
            for j in range(F_):
                o = orders[j]
                oh = (node[srow, o][:, :, None] == ks) & mask[srow, o][:, :, None]
                rs = r[srow, o][:, :, None] * oh
                gl = np.cumsum(rs, axis=1)
                nl = np.cumsum(oh, axis=1)
                nr = tot_n[:, None, :] - nl
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = (gl ** 2 / nl + (tot_g[:, None, :] - gl) ** 2 / nr
                            - tot_g[:, None, :] ** 2 / np.maximum(tot_n[:, None, :], 1))
                valid = gap_ok[j][:, :, None] & (nl > 0) & (nr > 0)
                gain = np.where(valid, gain, -np.inf)
                i = gain.argmax(axis=1)                          # (S, K)
                g = gain[srow, i, np.arange(K)[None, :]]
                better = g > best_gain
                xs = xs_sorted[j]
                thr = (xs[srow, i] + xs[srow, np.minimum(i + 1, N - 1)]) / 2.0
                best_gain = np.where(better, g, best_gain)
                best_f = np.where(better, j, best_f)
                best_t = np.where(better, thr, best_t)
            f_row = best_f[srow, node]
            t_row = best_t[srow, node]
            x_row = np.take_along_axis(X, np.maximum(f_row, 0)[:, :, None], axis=2)[:, :, 0]
            node = node * 2 + ((f_row >= 0) & (x_row > t_row))
            f_q = best_f[srow, qnode]
            t_q = best_t[srow, qnode]
            x_q = np.take_along_axis(Xq, np.maximum(f_q, 0)[:, :, None], axis=2)[:, :, 0]
            qnode = qnode * 2 + ((f_q >= 0) & (x_q > t_q))
        L = 2 ** depth
        leaf_oh = (node[:, :, None] == np.arange(L)[None, None, :]) & mask[:, :, None]
        leaf_sum = (leaf_oh * r[:, :, None]).sum(1)
        leaf_cnt = leaf_oh.sum(1)
        leaf_val = np.where(leaf_cnt > 0, leaf_sum / np.maximum(leaf_cnt, 1), 0.0)
        pred += rate * leaf_val[srow, node]
        out += rate * leaf_val[srow, qnode]
    return [out[s, :len(Xqs[s])] for s in range(S)]


def _boost_inputs(y: np.ndarray, months: np.ndarray, targets: list[int]):
    first = min(targets)
    train_t = list(range(SEASON, first))
    if len(train_t) < 12:
        return None
    X = np.array([_features(y, months, t) for t in train_t])
    ext = np.append(y, 0.0)
    ext_months = np.append(months, months[-1] % 12 + 1)
    Xq = np.array([_features(ext, ext_months, t) for t in targets])
    return X, y[train_t], Xq


def fit_series_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """All fitted models for every series in ``pdf`` (one hash bucket of series)."""
    out = []
    jobs, meta = [], []
    for (d, g), part in pdf.groupby(["district", "crime_group"], sort=False):
        part = part.sort_values("month")
        y = part["cases"].to_numpy(dtype=float)
        months_no = pd.to_datetime(part["month"]).dt.month.to_numpy()
        months = list(part["month"])
        n = len(y)
        train, test = y[:n - HOLDOUT], y[n - HOLDOUT:]
        next_month = (pd.Timestamp(months[-1]) + pd.DateOffset(months=1)).date()
        preds = {"HoltWinters": holt_winters_forecast(train, HOLDOUT),
                 "SARIMA": sarima_forecast(train, HOLDOUT)}
        nexts = {"HoltWinters": holt_winters_forecast(y, 1)[0], "SARIMA": sarima_forecast(y, 1)[0]}
        for model in preds:
            for i in range(HOLDOUT):
                out.append((d, g, model, "holdout", months[n - HOLDOUT + i], float(test[i]),
                            float(preds[model][i])))
            out.append((d, g, model, "next", next_month, None, float(nexts[model])))
        hold = _boost_inputs(y, months_no, list(range(n - HOLDOUT, n)))
        nxt = _boost_inputs(np.append(y, 0.0), np.append(months_no, next_month.month), [n])
        for kind, inp, fallback in (("holdout", hold, train[-HOLDOUT:].mean()),
                                    ("next", nxt, y[-HOLDOUT:].mean())):
            rows = ([(months[n - HOLDOUT + i], float(test[i])) for i in range(HOLDOUT)]
                    if kind == "holdout" else [(next_month, None)])
            if inp is None:
                for (m, a) in rows:
                    out.append((d, g, "BoostedTrees", kind, m, a, float(fallback)))
            else:
                jobs.append(inp)
                meta.append((d, g, kind, rows))
    if jobs:
        res = boost_many([j[0] for j in jobs], [j[1] for j in jobs], [j[2] for j in jobs])
        for (d, g, kind, rows), p in zip(meta, res):
            for (m, a), v in zip(rows, p):
                out.append((d, g, "BoostedTrees", kind, m, a, float(v)))
    return pd.DataFrame(out, columns=["district", "crime_group", "model", "kind", "month",
                                      "actual", "predicted"])
