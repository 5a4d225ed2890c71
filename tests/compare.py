"""Order-insensitive comparison of two tables held as pandas frames."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def assert_same_frames(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6, label: str = "") -> None:
    """Fail unless both hold the same rows, whatever their order, numbers within ``tol``."""
    assert list(actual.columns) == list(expected.columns), f"{label}: columns differ"
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"

    def prepared(frame: pd.DataFrame) -> pd.DataFrame:
        out = {}
        for name in frame.columns:
            c = frame[name]
            if pd.api.types.is_bool_dtype(c) or pd.api.types.is_numeric_dtype(c):
                out[name] = c.astype("float64")
                continue
            known = c.dropna()
            if len(known) and isinstance(known.iloc[0], (bool, int, float, decimal.Decimal)):
                out[name] = c.astype("float64")
            elif pd.api.types.is_datetime64_any_dtype(c) or (len(known) and isinstance(known.iloc[0], dt.date)):
                out[name] = pd.to_datetime(c, utc=True).astype("datetime64[us, UTC]").astype(str)
            else:
                out[name] = c.map(lambda v: str(norm(v)) if v is not None and v is not pd.NA else "").fillna("")
        keyed = pd.DataFrame(out)
        order = keyed.round(6).astype(str).sort_values(list(keyed.columns), kind="stable").index
        return keyed.loc[order].reset_index(drop=True)
    a, e = prepared(actual), prepared(expected)
    for name in a.columns:
        x, y = a[name], e[name]
        if x.dtype == "float64" or y.dtype == "float64":
            x, y = x.astype("float64"), y.astype("float64")
            same = ((x - y).abs() <= tol * y.abs().clip(lower=1.0)) | (x.isna() & y.isna())
        else:
            same = x == y
        assert same.all(), f"{label}: {name} differs:\n{a[~same].head(3)}\nexpected\n{e[~same].head(3)}"
