"""Tables survive damaged files and writes that broke off."""

import os

import pytest

from marquee.functions.time import parse_text_time
from marquee.functions.versions import version_parts
from marquee.operators.positions import parquet_input_order
from marquee.plans.catalogue import merge_into_master
from marquee.sources.csv import read_csv, write_csv
from marquee.sources.generations import latest_generation, write_generation
from marquee.sources.tables import Tables
from tests.util import data_root


def test_unfinished_generation_is_ignored(spark, tmp_path):
    table = str(tmp_path / "table")
    assert latest_generation(spark, table) == (0, None)
    first = write_generation(spark.range(3), table)
    os.makedirs(f"{table}/generation-2")  # begun, never committed
    assert latest_generation(spark, table) == (1, first)
    assert write_generation(spark.read.parquet(first).union(spark.range(2)), table).endswith("generation-3")
    assert spark.read.parquet(latest_generation(spark, table)[1]).count() == 5


def test_damaged_master_stops_the_merge(spark, tmp_path):
    apps, table = Tables(spark, data_root("odd")).app_catalogue, str(tmp_path / "master")
    merge_into_master(spark, apps, parquet_input_order(apps), table)
    folder = latest_generation(spark, table)[1]
    for name in os.listdir(folder):
        if name.startswith("part-"):
            with open(f"{folder}/{name}", "wb") as file:
                file.write(b"damaged by this test")
        elif name.endswith(".crc"):
            os.remove(f"{folder}/{name}")
    with pytest.raises(Exception):
        merge_into_master(spark, apps, parquet_input_order(apps), table)
    assert latest_generation(spark, table)[1] == folder


def test_csv_keeps_every_text(spark, tmp_path):
    texts = [None, "", "\\N", "\\\\N", "\\", "\\x", " a ", 'q"', "a\nb", "N"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    write_csv(df, str(tmp_path / "csv"))
    assert [r.t for r in read_csv(spark, str(tmp_path / "csv"), df.schema).orderBy("i").collect()] == texts


def test_text_forms_allow_nothing_after_them(spark):
    df = spark.createDataFrame([("1.0\n", "2024-01-01\n"), ("1.0", "2024-01-01 23:59:60"), ("1.0", "2024-01-01 23:59:59")], "v string, t string")
    got = df.select(version_parts(df.v).alias("v"), parse_text_time(df.t).alias("t")).collect()
    assert [r.v for r in got] == [None, [1, 0], [1, 0]] and [r.t is None for r in got] == [True, True, False]
