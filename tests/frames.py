"""Helpers for tests: load the input tables into DuckDB and compare result sets."""

from __future__ import annotations

import datetime
import io
import math
import os
from collections import Counter
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ["trip_records", "trip_deliveries", "zone_lookup", "scoring_requests", "legacy_trips"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, datetime.datetime):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 9) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def same_bag(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare as multisets of rows; floats equal within a relative ``rel``.

    Sums of doubles depend on the order rows are added in, so the last digits of two
    correct engines can differ; rows are first matched exactly at ``digits`` significant
    digits, and failing that all rows are matched in sorted order within the tolerance.
    """
    if list(actual.columns) != list(expected.columns):
        return False, f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    a, e = Counter(rows_of(actual, digits)), Counter(rows_of(expected, digits))
    if a == e:
        return True, ""
    full_a = sorted(rows_of(actual, 17), key=_sort_key)
    full_e = sorted(rows_of(expected, 17), key=_sort_key)
    if len(full_a) == len(full_e) and all(
        len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)) for x, y in zip(full_a, full_e)
    ):
        return True, ""
    only_a = list((a - e).elements())[:3]
    only_e = list((e - a).elements())[:3]
    return False, f"{sum(a.values())} vs {sum(e.values())} rows; only actual {only_a}; only expected {only_e}"


def same_list(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9) -> tuple[bool, str]:
    """Compare in order."""
    a, e = rows_of(actual, digits), rows_of(expected, digits)
    if a == e:
        return True, ""
    for i, (x, y) in enumerate(zip(a, e)):
        if x != y:
            return False, f"row {i}: {x} vs {y}"
    return False, f"{len(a)} vs {len(e)} rows"
