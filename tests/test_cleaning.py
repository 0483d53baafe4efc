"""Review cleaning from CSV to documents, checked against a direct pandas statement."""

import json
import os

import pandas as pd
import regex

from marquee.functions.text import MISSING_TOKENS
from marquee.plans import cleaning
from marquee.sources.csv import read_csv, write_csv
from marquee.sources.tables import Tables
from tests.util import data_root

SCRUB = regex.compile(r"[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85,.!?'\\-]")


def _export(spark, tmp_path, scale="odd"):
    path = str(tmp_path / "export")
    write_csv(Tables(spark, data_root(scale)).app_review.repartition(3), path)
    return path


def _expected(spark, csv_path, nulls):
    # Read the export back (names in order) as plain text rows.
    rows = read_csv(spark, csv_path, cleaning.REVIEW_TEXT_SCHEMA)
    files = sorted(f for f in os.listdir(csv_path) if f.endswith(".csv"))
    frames = []
    for f in files:
        one = read_csv(spark, os.path.join(csv_path, f), cleaning.REVIEW_TEXT_SCHEMA).toPandas()
        frames.append(one)
    df = pd.concat(frames, ignore_index=True)
    assert len(df) == rows.count()
    df.insert(0, "source_row", range(len(df)))
    missing = df.drop(columns="source_row").map(lambda v: v is None or v in MISSING_TOKENS)
    if nulls == "drop":
        df = df[~missing.any(axis=1)].copy()
        for c in ("score", "thumbs_up_count"):
            df[c] = df[c].astype(int)
    else:
        df = df.mask(missing.reindex(columns=df.columns, fill_value=False), "-")
        for c in ("score", "thumbs_up_count"):
            df[c] = df[c].map(lambda v: v if v == "-" else str(int(v)))
    df["content"] = df["content"].map(lambda s: SCRUB.sub("", s))
    df = df.sort_values(["at", "source_row"], key=lambda s: s.map(lambda v: v.encode() if isinstance(v, str) else v))
    return [tuple(r) for r in df.itertuples(index=False)]


def test_clean_drop_matches_pandas(spark, tmp_path):
    csv_path = _export(spark, tmp_path)
    got = cleaning.clean_reviews_to_documents(spark, csv_path, str(tmp_path / "docs"))
    assert [tuple(r) for r in got.collect()] == _expected(spark, csv_path, "drop")


def test_clean_fill_matches_pandas(spark, tmp_path):
    csv_path = _export(spark, tmp_path)
    got = cleaning.clean_reviews_to_documents(spark, csv_path, str(tmp_path / "docs"), nulls="fill")
    rows = [tuple(r) for r in got.collect()]
    assert rows == _expected(spark, csv_path, "fill")
    assert len(rows) == Tables(spark, data_root("odd")).app_review.count()


def test_csv_handoff_round_trip(spark, tmp_path):
    csv_path = _export(spark, tmp_path)
    back = cleaning.export_reviews_csv(spark, csv_path, str(tmp_path / "handoff"))
    clean = cleaning.clean_reviews(cleaning.read_review_export(spark, csv_path))
    assert back.schema == cleaning.CLEAN_REVIEW_SCHEMA
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_small_edge_cases(spark, tmp_path):
    folder = tmp_path / "small"
    folder.mkdir()
    header = ",".join(cleaning.REVIEW_COLUMNS)
    # Made-up review rows for the test.
    lines = [
        header,
        'r1,app,u,"fine, ""quoted""\nline",5,1,1.0,2021-01-02 00:00:00,ok,2021-01-03 00:00:00,1.0',
        "r2,app,u,N/A,4,1,1.0,2021-01-01 00:00:00,ok,2021-01-03 00:00:00,1.0",
        "r3,app,,text,4,1,1.0,2021-01-01 00:00:00,ok,2021-01-03 00:00:00,1.0",
        "r4,app,u,❤️,3,0,1.0,2020-12-31 00:00:00,ok,2021-01-03 00:00:00,1.0",
    ]
    (folder / "part-0.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = cleaning.clean_reviews_to_documents(spark, str(folder), str(tmp_path / "docs")).collect()
    assert [(r.source_row, r.review_id, r.content) for r in got] == [(3, "r4", ""), (0, "r1", "fine, quoted\nline")]
    docs = [json.loads(line) for p in (tmp_path / "docs").glob("*.json") for line in p.read_text().splitlines()]
    assert all(set(d) == {"source_row", *cleaning.REVIEW_COLUMNS} for d in docs)
    filled = cleaning.clean_reviews_to_documents(spark, str(folder), str(tmp_path / "docs2"), nulls="fill").collect()
    assert len(filled) == 4 and {r.content for r in filled if r.review_id == "r2"} == {"-"}
    assert {r.user_name for r in filled if r.review_id == "r3"} == {"-"}


def test_empty_input_leaves_empty_collection(spark, tmp_path):
    folder = tmp_path / "empty"
    folder.mkdir()
    (folder / "part-0.csv").write_text(",".join(cleaning.REVIEW_COLUMNS) + "\n", encoding="utf-8")
    target = str(tmp_path / "docs")
    cleaning.clean_reviews_to_documents(spark, str(folder), target)
    assert cleaning.read_documents(spark, target, cleaning.CLEAN_REVIEW_SCHEMA).count() == 0


def test_source_rows_are_dense_across_files(spark, tmp_path):
    csv_path = _export(spark, tmp_path, "sf0.01")
    rows = cleaning.read_review_export(spark, csv_path).select("source_row").collect()
    assert sorted(r[0] for r in rows) == list(range(len(rows)))
