"""Order-insensitive comparison of Spark results with reference SQL results."""

import datetime
import math
import os

import duckdb

from blotter import schemas


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in schemas.INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("d", v.isoformat())
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return ("f", round(float(v), 6))
    if v is None:
        return ("", "")
    return (type(v).__name__[:1], v)


def _key(row):
    return tuple(_norm(v) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(spark_rows, duck_rows):
    """Multiset equality, doubles compared with a tight tolerance.  Returns
    (ok, message)."""
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""
