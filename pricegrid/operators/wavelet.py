"""Wavelet transforms of each block's signal: stationary (undecimated, circular)
and decimated multilevel, with their inverses.

A block is one (series_id, date): at most a day of slots. Spark gathers each
block into one ordered array (bounded by the block length) inside the panel's
partitioning; the filter arithmetic then runs in Arrow-batched Pandas UDFs
that stack equal-length blocks into matrices and apply NumPy, many blocks per
call. Taps are data, so any orthogonal wavelet works; the default is db4.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import KEY

# Daubechies (1988) db4 decomposition low-pass filter, 8 taps in order h[0..7].
DB4 = [-0.010597401785069032, 0.0328830116668852, 0.030841381835560764, -0.18703481171909309,
       -0.027983769416859854, 0.6308807679298589, 0.7148465705529157, 0.2303778133088965]

LEVEL = 2
BLOCK = (KEY, "date")


def high_pass(h) -> np.ndarray:
    """Quadrature mirror filter: g[k] = (-1)^(k+1) h[F-1-k]."""
    h = np.asarray(h, dtype=float)
    n = len(h)
    return np.array([(-1) ** (k + 1) * h[n - 1 - k] for k in range(n)])


def _pad_last(x: np.ndarray, multiple: int) -> np.ndarray:
    n = x.shape[1]
    m = -(-n // multiple) * multiple
    if m == n:
        return x
    return np.concatenate([x, np.repeat(x[:, -1:], m - n, axis=1)], axis=1)


def swt_matrix(x: np.ndarray, h=DB4, level: int = LEVEL) -> list[np.ndarray]:
    """Stationary bands of each row of ``x``: [low, high_1 (coarsest), .., high_L], trimmed."""
    h = np.asarray(h, dtype=float)
    g, half = high_pass(h), len(h) // 2
    n0 = x.shape[1]
    a = _pad_last(x, 2 ** level)
    details = []
    for j in range(1, level + 1):
        s = 2 ** (j - 1)
        na, nd = np.zeros_like(a), np.zeros_like(a)
        for k in range(len(h)):
            shifted = np.roll(a, -s * (half - k), axis=1)
            na += h[k] * shifted
            nd += g[k] * shifted
        a = na
        details.append(nd)
    return [a[:, :n0]] + [d[:, :n0] for d in reversed(details)]


def iswt_matrix(low: np.ndarray, highs: list[np.ndarray], h=DB4) -> np.ndarray:
    """Inverse stationary transform; each band padded by its last value, coarsest level first."""
    h = np.asarray(h, dtype=float)
    g, half = high_pass(h), len(h) // 2
    level = len(highs)
    n0 = low.shape[1]
    a = _pad_last(low, 2 ** level)
    for j in range(level, 0, -1):
        s = 2 ** (j - 1)
        d = _pad_last(highs[level - j], 2 ** level)
        na = np.zeros_like(a)
        for k in range(len(h)):
            o = s * (half - k)
            na += h[k] * np.roll(a, o, axis=1) + g[k] * np.roll(d, o, axis=1)
        a = 0.5 * na
    return a[:, :n0]


def _mirror(t: np.ndarray, n: int) -> np.ndarray:
    """Half-sample symmetric extension of indices into 0..n-1 (x[-1] = x[0], x[n] = x[n-1])."""
    p = np.mod(t, 2 * n)
    return np.where(p >= n, 2 * n - 1 - p, p)


def dwt_matrix(x: np.ndarray, h=DB4) -> tuple[np.ndarray, np.ndarray]:
    """One decimated level of each row: a[i] = sum_k h[k] x[2i+1-k], floor((N+F-1)/2) outputs."""
    h = np.asarray(h, dtype=float)
    g, f = high_pass(h), len(h)
    n = x.shape[1]
    n_out = (n + f - 1) // 2
    i = np.arange(n_out)
    a = np.zeros((x.shape[0], n_out))
    d = np.zeros((x.shape[0], n_out))
    for k in range(f):
        col = x[:, _mirror(2 * i + 1 - k, n)]
        a += h[k] * col
        d += g[k] * col
    return a, d


def idwt_matrix(a: np.ndarray, d: np.ndarray, n: int, h=DB4) -> np.ndarray:
    """Transpose of one level, keeping output indices 0..n-1."""
    h = np.asarray(h, dtype=float)
    g, f = high_pass(h), len(h)
    m = a.shape[1]
    t = np.arange(n)
    out = np.zeros((a.shape[0], n))
    for k in range(f):
        two_i = t - 1 + k
        i = two_i // 2
        ok = (two_i % 2 == 0) & (i >= 0) & (i < m)
        ii = np.where(ok, i, 0)
        out += np.where(ok, h[k] * a[:, ii] + g[k] * d[:, ii], 0.0)
    return out


def _by_length(arrays: pd.Series):
    """Group a batch of arrays by length: yields (positions, stacked matrix)."""
    lengths = arrays.map(len).to_numpy()
    for n in np.unique(lengths):
        pos = np.nonzero(lengths == n)[0]
        yield pos, np.vstack([np.asarray(arrays.iloc[p], dtype=float) for p in pos]) if n else None


def _as_lists(m: np.ndarray) -> list:
    return [[None if np.isnan(v) else float(v) for v in row] for row in m]


_ARR = T.ArrayType(T.DoubleType())
_BANDS = T.StructType([T.StructField(n, _ARR) for n in ["low"] + [f"high_{i}" for i in range(1, LEVEL + 1)]])


@F.pandas_udf(_BANDS)
def _swt_udf(x: pd.Series) -> pd.DataFrame:
    names = ["low"] + [f"high_{i}" for i in range(1, LEVEL + 1)]
    out = {c: [None] * len(x) for c in names}
    for pos, m in _by_length(x):
        if m is None:
            continue
        for c, band in zip(names, swt_matrix(m)):
            for p, row in zip(pos, _as_lists(band)):
                out[c][p] = row
    return pd.DataFrame(out)


@F.pandas_udf(_ARR)
def _iswt_udf(low: pd.Series, high_1: pd.Series, high_2: pd.Series) -> pd.Series:
    out = [None] * len(low)
    for pos, m in _by_length(low):
        if m is None:
            continue
        h1 = np.vstack([np.asarray(high_1.iloc[p], dtype=float) for p in pos])
        h2 = np.vstack([np.asarray(high_2.iloc[p], dtype=float) for p in pos])
        for p, row in zip(pos, _as_lists(iswt_matrix(m, [h1, h2]))):
            out[p] = row
    return pd.Series(out)


_DWT = T.StructType([T.StructField(n, _ARR) for n in ["low", "high_1", "high_2"]])


@F.pandas_udf(_DWT)
def _dwt_udf(x: pd.Series) -> pd.DataFrame:
    out = {c: [None] * len(x) for c in ["low", "high_1", "high_2"]}
    for pos, m in _by_length(x):
        if m is None:
            continue
        a1, d1 = dwt_matrix(m)
        a2, d2 = dwt_matrix(a1)
        for c, band in (("low", a2), ("high_1", d2), ("high_2", d1)):
            for p, row in zip(pos, _as_lists(band)):
                out[c][p] = row
    return pd.DataFrame(out)


@F.pandas_udf(_ARR)
def _idwt_udf(low: pd.Series, high_1: pd.Series, high_2: pd.Series, n: pd.Series) -> pd.Series:
    out = [None] * len(low)
    key = pd.Series([(int(v), len(a)) for v, a in zip(n, low)])
    for k in key.unique():
        pos = np.nonzero((key == k).to_numpy())[0]
        n0, m2 = k
        a2 = np.vstack([np.asarray(low.iloc[p], dtype=float) for p in pos])
        d2 = np.vstack([np.asarray(high_1.iloc[p], dtype=float) for p in pos])
        d1 = np.vstack([np.asarray(high_2.iloc[p], dtype=float) for p in pos])
        n1 = d1.shape[1] if d1.size else (n0 + 7) // 2
        a1 = idwt_matrix(a2, d2, n1)
        x = idwt_matrix(a1, d1, n0)
        for p, row in zip(pos, _as_lists(x)):
            out[p] = row
    return pd.Series(out)


def block_arrays(df: DataFrame, value_col: str, block=BLOCK) -> DataFrame:
    """One row per block with its timestamps and values as arrays in ts order."""
    pts = F.sort_array(F.collect_list(F.struct("ts", value_col)))
    return df.groupBy(*block).agg(pts.alias("_pts")).select(
        *block, F.col("_pts.ts").alias("_ts"), F.col(f"_pts.{value_col}").alias("_x"))


def _keys(block):
    return [c for c in block if c != "date"]


def swt_decompose(df: DataFrame, value_col: str = "target", block=BLOCK) -> DataFrame:
    """One row per input row with its bands: low, high_1 (coarsest), high_2 (finest)."""
    b = block_arrays(df, value_col, block).withColumn("_b", _swt_udf("_x"))
    zipped = F.arrays_zip(F.col("_ts").alias("ts"), F.col("_b.low").alias("low"),
                          F.col("_b.high_1").alias("high_1"), F.col("_b.high_2").alias("high_2"))
    return b.select(*_keys(block), F.inline(zipped))


def swt_reconstruct(bands: DataFrame, block=BLOCK, out: str = "value",
                    names=("low", "high_1", "high_2")) -> DataFrame:
    """Invert bands per block; one row per input row."""
    keyed = bands if "date" in bands.columns else bands.withColumn("date", F.to_date("ts"))
    pts = F.sort_array(F.collect_list(F.struct("ts", *names)))
    b = keyed.groupBy(*block).agg(pts.alias("_p"))
    rec = _iswt_udf(*[F.col(f"_p.{n}") for n in names])
    zipped = F.arrays_zip(F.col("_p.ts").alias("ts"), rec.alias(out))
    return b.select(*_keys(block), F.inline(zipped))


def dwt_decompose(df: DataFrame, value_col: str = "target", block=BLOCK) -> DataFrame:
    """Decimated level-2 coefficients per block: rows (block, orig_len, band, idx, coeff)."""
    b = block_arrays(df, value_col, block).withColumn("_b", _dwt_udf("_x"))
    bands = [F.struct(F.lit(n).alias("band"), F.col(f"_b.{n}").alias("c")) for n in ("low", "high_1", "high_2")]
    ex = b.select(*block, F.size("_x").alias("orig_len"), F.explode(F.array(*bands)).alias("_bd"))
    return ex.select(*block, "orig_len", F.col("_bd.band").alias("band"),
                     F.posexplode("_bd.c").alias("idx", "coeff")).withColumn("idx", F.col("idx").cast("int"))


def dwt_reconstruct(coeffs: DataFrame, lengths: DataFrame, block=BLOCK) -> DataFrame:
    """Invert decimated coefficients per block; ``lengths`` has (block, _ts array of the block)."""
    ordered = coeffs.groupBy(*block, "band").agg(
        F.sort_array(F.collect_list(F.struct("idx", "coeff"))).alias("_c"))
    per = ordered.groupBy(*block).agg(F.map_from_entries(F.collect_list(
        F.struct("band", F.col("_c.coeff")))).alias("_m"))
    b = per.join(lengths, list(block))
    rec = _idwt_udf(F.col("_m")["low"], F.col("_m")["high_1"], F.col("_m")["high_2"], F.size("_ts"))
    zipped = F.arrays_zip(F.col("_ts").alias("ts"), rec.alias("value"))
    return b.select(*_keys(block), F.inline(zipped))


def pad_power_of_two(df: DataFrame, value_col: str = "target", block=BLOCK) -> DataFrame:
    """Extend each block by reflection to the next power of two; rows (block, idx, value, orig_len)."""
    b = block_arrays(df, value_col, block).withColumn("_n", F.size("_x"))
    n = F.col("_n")
    m = F.pow(F.lit(2), F.ceil(F.log2(n))).cast("int")
    ext = F.transform(F.sequence(F.lit(0), m - 1), lambda i: F.when(
        i < n, F.element_at(F.col("_x"), i + 1)).otherwise(F.element_at(F.col("_x"), (n - 1) * 2 - i + 1)))
    return b.select(*block, F.posexplode(ext).alias("idx", "value"), n.alias("orig_len")) \
        .withColumn("idx", F.col("idx").cast("int")).withColumn("orig_len", F.col("orig_len").cast("int"))
