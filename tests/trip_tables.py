"""Where the test tables lie, and comparison of result rows."""

import math
import os
from pathlib import Path


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if hasattr(v, "isoformat"):
        return (3, v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return (4, bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, v)


def rows_of(df_rows):
    return sorted(tuple(_norm(v) for v in r) for r in df_rows)


def assert_same_rows(spark_rows, duck_rows, columns):
    got = rows_of(spark_rows)
    exp = rows_of(duck_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(columns, g, e):
            if a[0] == 2 and b[0] == 2:
                assert math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6), f"{c}: {a} != {b} in {g} vs {e}"
            else:
                assert a == b, f"{c}: {a} != {b} in {g} vs {e}"
