"""Helpers shared by the tests: locating test tables, DuckDB runs of the expected-result SQL, comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

STORE_TABLES = [
    "category", "city", "film", "film_category", "actor", "film_actor", "inventory",
    "renter", "rental", "payment", "app_review", "app_catalogue",
]


def data_root(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables; TEST_DATA_DIR names their parent."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_repeats_and_nulls(root: str, target: str, repeated: list[str], nulled: list[str]) -> None:
    """Copies of tables for a test: a tenth of the rows comes twice; in ``nulled`` ones, another tenth has only its first value."""
    for name in [*repeated, *nulled]:
        table = pq.read_table(os.path.join(root, f"{name}.parquet"))
        n = table.num_rows // 10 + 1
        first = table.slice(n, n)
        if name in nulled:
            first = pa.table([first[f.name] if i == 0 else pa.nulls(len(first), f.type) for i, f in enumerate(table.schema)], schema=table.schema)
        pq.write_table(pa.concat_tables([table.slice(0, n), table.slice(0, n), first, table.slice(2 * n)]), os.path.join(target, f"{name}.parquet"))


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in STORE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, root: str) -> None:
    cols, expected = duck_rows(sql, root)
    got = spark_rows(df)
    assert df.columns == cols, (df.columns, cols)
    a, b = norm_rows(got), norm_rows(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
