"""Helpers of the tests: folders of table sets, DuckDB views over them, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os


def data_dir(scale: str) -> str:
    """Folder of one table set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(scale: str):
    """A DuckDB connection with the line tables of ``scale`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = data_dir(scale)
    for name in ("track_points", "trip_labels", "job_runs", "track_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (1, round(v, 5)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_rows(left, right, rel=1e-9, abs_tol=5e-3, ordered=False):
    """Assert two row lists are equal as multisets (or in order), doubles within tolerance.

    The default absolute tolerance is a few metres: the cosine formula rounds
    differently across engines on tiny steps (up to about 1 m per pair).
    """
    a = [tuple(_norm(v) for v in r) for r in left]
    b = [tuple(_norm(v) for v in r) for r in right]
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (x, y)
                elif math.isnan(u) or math.isnan(v):
                    assert math.isnan(u) and math.isnan(v), (x, y)
                else:
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), (x, y)
            else:
                assert u == v, (x, y)
