"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and type(sample.iloc[0]).__name__ == "date":
                out[c] = pd.to_datetime(out[c])
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _column_mismatches(a: pd.Series, b: pd.Series, tol: float) -> np.ndarray:
    """Row mask where two aligned columns differ (nulls equal nulls)."""
    a_null, b_null = a.isna().to_numpy(), b.isna().to_numpy()
    if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) \
            and not pd.api.types.is_bool_dtype(a):
        x = a.to_numpy(dtype=float, na_value=np.nan)
        y = b.to_numpy(dtype=float, na_value=np.nan)
        scale = np.maximum(1.0, np.maximum(np.abs(np.nan_to_num(x)), np.abs(np.nan_to_num(y))))
        close = np.abs(np.nan_to_num(x) - np.nan_to_num(y)) <= tol * scale
        return ~((a_null & b_null) | (~a_null & ~b_null & close))
    same = np.array([_plain(u) == _plain(v) for u, v in zip(a.to_numpy(), b.to_numpy())])
    return ~((a_null & b_null) | (~a_null & ~b_null & same))


def _plain(v):
    return v.tolist() if hasattr(v, "tolist") and not isinstance(v, (str, bytes)) else v


def assert_matches(spark_df, base: str, sql: str, keys: list[str], tol: float = 1e-9,
                   max_report: int = 5) -> int:
    """Assert equal row sets (by ``keys``) and values; returns the row count."""
    got = _normal(spark_df.toPandas())
    want = _normal(duck(base).execute(sql).df())
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    want = want[list(got.columns)]
    got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    want = want.sort_values(keys, na_position="first").reset_index(drop=True)
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    bad = []
    for c in got.columns:
        rows = np.flatnonzero(_column_mismatches(got[c], want[c], tol))
        bad += [(int(i), c, got.at[i, c], want.at[i, c], {k: got.at[i, k] for k in keys})
                for i in rows[:max_report]]
    assert not bad, f"{len(bad)} mismatches, first: {bad[:max_report]}"
    return len(got)
