"""Version parsing and ordering, checked against a direct Python statement of the rule."""

import re

import pytest

from marquee.plans import versions
from tests.util import data_root

REPLACEMENTS = [("alpha", "0"), ("beta", "1"), ("rc", "2"), ("sr", "3"), ("a", ".0"), ("b", ".1")]


def parts(v):
    for a, b in REPLACEMENTS:
        v = v.replace(a, b)
    pieces = re.split(r"[-.]", v)
    if not all(re.fullmatch(r"[0-9]+", p) for p in pieces):
        return None
    values = [int(p) for p in pieces]
    return values if all(x <= 2**63 - 1 for x in values) else None


def key(v):
    p = parts(v)
    if p is None:
        return None
    while p and p[-1] == 0:
        p = p[:-1]
    return p


PAIRS = [
    ("1.0.0", "2.0.0", "<"), ("1.0.0", "1.42.0", "<"), ("1.2.0", "1.2.42", "<"),
    ("1.1.0-alpha", "1.2.0-alpha.1", "<"), ("1.0.1b", "1.0.10-alpha.beta", "<"),
    ("1.0.0-rc.1", "1.0.0", ">"), ("1.1.3", "2.2.3", "<"), ("1.3.0", "0.3.0", ">"),
    ("0.3.0b", "1.2.42", "<"), ("1.3.42", "42.3.1", "<"), ("1.0", "1.0.0", "="),
]


def test_pairs(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in PAIRS], "l string, r string")
    got = versions.compare_versions(df, "l", "r").collect()
    for row, (_, _, order) in zip(got, PAIRS):
        assert (row.lt, row.eq, row.gt) == (order == "<", order == "=", order == ">")
        assert row.le == (row.lt or row.eq) and row.ge == (row.gt or row.eq) and row.ne == (not row.eq)


@pytest.mark.parametrize(
    "text,expected",
    [("1.0rc1", [1, 21]), ("1.0b2", [1, 0, 12]), ("1.0a1", [1, 0, 1]), ("1.0.0-sr", [1, 0, 0, 3]),
     ("beta", [1]), ("v1.0", None), ("1.0+5", None), ("1.0-RC", None), ("1.", None), ("", None),
     ("1_0", None), ("１.0", None), ("99999999999999999999", None), ("1.0-a", None)],
)
def test_parse_edge_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "version string")
    row = versions.normalize_versions(df).collect()[0]
    assert row.parts == expected
    assert row.is_valid == (expected is not None)


def test_normalize_matches_python_on_reviews(spark):
    df = versions.versions_normalize_job(spark, data_root("odd"))
    rows = df.collect()
    assert rows
    for r in rows:
        assert r.parts == parts(r.version), r.version
        assert r.sort_key == key(r.version), r.version


def test_rank_latest_outdated_against_python(spark):
    import duckdb

    root = data_root("sf0.01")
    raw = duckdb.sql(f"SELECT * FROM read_parquet('{root}/app_review.parquet')").fetchall()
    cols = [c for c in duckdb.sql(f"SELECT * FROM read_parquet('{root}/app_review.parquet') LIMIT 0").columns]
    recs = [dict(zip(cols, r)) for r in raw]
    by_app = {}
    for r in recs:
        v = r["app_version"]
        if v is not None and key(v) is not None:
            by_app.setdefault(r["app_id"], set()).add(v)
    expected_rank = set()
    expected_latest = {}
    for app, vs in by_app.items():
        keys = sorted({tuple(key(v)) for v in vs}, reverse=True)
        for v in vs:
            expected_rank.add((app, v, keys.index(tuple(key(v))) + 1))
        top = [v for v in vs if tuple(key(v)) == keys[0]]
        expected_latest[app] = (min(top, key=lambda s: s.encode()), len(vs))
    assert {tuple(r) for r in versions.versions_rank_job(spark, root).collect()} == expected_rank
    latest = {r.app_id: (r.latest_version, r.versions) for r in versions.latest_app_version_job(spark, root).collect()}
    assert latest == expected_latest
    outdated = {r.app_id: (r.reviews, r.outdated, r.unknown)
                for r in versions.reviews_on_outdated_version_job(spark, root).collect()}
    for app, (latest_v, _) in expected_latest.items():
        lk = key(latest_v)
        rows = [r for r in recs if r["app_id"] == app]
        cv = [r["review_created_version"] for r in rows]
        unknown = sum(1 for v in cv if v is None or key(v) is None)
        old = sum(1 for v in cv if v is not None and key(v) is not None and key(v) < lk)
        assert outdated[app] == (len(rows), old, unknown)
    assert set(outdated) == set(expected_latest)
