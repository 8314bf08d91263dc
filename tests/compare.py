"""Helpers for comparing a Spark result with a DuckDB reference result as
multisets of rows, with a relative tolerance for floating-point columns."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ("customer_master", "product_master", "transaction_lines")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str, tables=SOURCE_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "f":
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return out


def same_rows(left, right, rel: float = 1e-9) -> tuple[bool, str]:
    """Compare two lists of tuples as multisets (floats within ``rel``)."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} != {len(right)}"
    a = sorted(([_norm(v) for v in r] for r in left), key=_sort_key)
    b = sorted(([_norm(v) for v in r] for r in right), key=_sort_key)
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if va is None or vb is None:
                if va is not vb and not (va is None and vb is None):
                    return False, f"{ra} != {rb}"
                continue
            if ka == "f" or kb == "f":
                if not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {rb}"
            elif va != vb:
                return False, f"{ra} != {rb}"
    return True, ""
