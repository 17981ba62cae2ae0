"""Comparing Spark results with DuckDB results as multisets of normalised rows.

Times compare as instants, numbers to 1e-6, JSON text as JSON values (key order,
spacing and number spelling do not matter), lists in order, structs by field.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

UTC = dt.timezone.utc


def _num(x: float):
    if isinstance(x, float) and (math.isnan(x) or math.isinf(x)):
        return ("float", str(x))
    return ("num", float(x))


def _json_norm(v):
    if isinstance(v, dict):
        return ("obj", tuple(sorted((k, _json_norm(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("arr", tuple(_json_norm(x) for x in v))
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return _num(v)
    if isinstance(v, str):
        t = _time_text(v)
        return t if t is not None else v
    return v


def _time_text(s: str):
    if len(s) < 19 or s[4] != "-" or s[10] not in "T ":
        return None
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return ("time", float(f"{t.timestamp():.16g}"))


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return ("time", float(f"{v.timestamp():.16g}"))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (int, float, Decimal)):
        return _num(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        b = bytes(v)
        try:
            return norm(b.decode("utf-8"))
        except UnicodeDecodeError:
            return ("bytes", b)
    if isinstance(v, str):
        s = v.strip()
        if s[:1] in "{[":
            try:
                return _json_norm(json.loads(s))
            except ValueError:
                return v
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duckdb(sql: str, folder: str, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        out.append(tuple(norm(x) for x in r))
    return cols, out


def _coarse(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "num":
        x = v[1]
        return v if x == int(x) or abs(x) >= 1e15 else ("num", float(f"{x:.4g}"))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[0] == "num" and b[:1] == ("num",):
            return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(expected, actual, limit: int = 5) -> str:
    e, a = Counter(map(repr, map(_coarse, expected))), Counter(map(repr, map(_coarse, actual)))
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    return f"missing {sum((e - a).values())}: {missing}\nextra {sum((a - e).values())}: {extra}"


def same_rows(expected, actual) -> bool:
    """Equal as multisets, numbers within a relative 1e-6."""
    if len(expected) != len(actual):
        return False
    es = sorted(expected, key=lambda r: repr(_coarse(r)))
    acts = sorted(actual, key=lambda r: repr(_coarse(r)))
    return all(_close(x, y) for x, y in zip(es, acts))
