import csv
import os

import pytest
from pyspark.sql import functions as F

from marquee.sources.tables import Tables
from marquee.streaming import layered_load as ll
from tests.util import data_root


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_full_reload_equals_input(spark, tmp_path):
    apps = Tables(spark, data_root("odd")).app_catalogue
    first = ll.layered_app_load(spark, apps, str(tmp_path))
    expected = _sorted_rows(apps)
    assert _sorted_rows(first) == expected
    again = ll.layered_app_load(spark, apps, str(tmp_path))
    assert _sorted_rows(again) == expected


def test_consistency_report(spark, tmp_path):
    apps = Tables(spark, data_root("odd")).app_catalogue
    rows = {r.layer: (r.rows, r.same_as_input) for r in ll.app_layer_consistency(spark, apps, str(tmp_path)).collect()}
    n = apps.count()
    assert rows == {"raw": (n, True), "stage": (n, True), "master": (n, True)}


def test_incremental_batches_idle_runs_and_restarts(spark, tmp_path):
    apps = Tables(spark, data_root("odd")).app_catalogue
    n = apps.count()
    parts = apps.randomSplit([0.5, 0.3, 0.2], seed=7)
    root = str(tmp_path / "inc")
    store = ll.LayeredStore(spark, root)
    store.run(parts[0], "b0")
    store.run()  # idle run
    assert store.layer("master").count() == parts[0].count()
    # a run that stopped after the raw append: the next runs finish it exactly once
    store.append_raw(parts[1], "b1")
    store.promote_stage()
    store = ll.LayeredStore(spark, root)  # restart
    store.run(parts[1], "b1")  # the same batch again is not appended twice
    store.run(parts[2], "b2")
    master = store.layer("master")
    assert master.count() == n
    assert _sorted_rows(master) == _sorted_rows(apps)


def test_old_raw_files_are_promoted_too(spark, tmp_path):
    apps = Tables(spark, data_root("odd")).app_catalogue
    store = ll.LayeredStore(spark, str(tmp_path))
    store.run(apps.limit(10), "new")
    store.append_raw(apps.limit(7), "old")
    for path in (tmp_path / "raw" / "old").iterdir():
        os.utime(path, (1.6e9, 1.6e9))
    assert store.run().count() == 17


def test_raw_batches_hold_each_row_once(spark, tmp_path):
    rows = spark.range(32_001).select(F.format_string("%024x", "id").alias("_ID"))
    for c in ll.APP_COLUMNS[1:]:
        rows = rows.withColumn(c, F.lit(None))
    store = ll.LayeredStore(spark, str(tmp_path / "big"))
    store.append_raw(rows.repartition(1), "all")
    assert store.layer("raw").count() == 32_001
    sizes = [r[0] for r in store.layer("raw").groupBy(F.input_file_name()).count().select("count").collect()]
    assert max(sizes) <= 16_000


def _write_export(path, *rows):
    """A catalogue CSV made up for the test; each row gives some of the 19 columns."""
    with open(path, "w", newline="", encoding="utf-8") as out:
        lines = csv.writer(out, lineterminator="\n")
        lines.writerow(ll.APP_COLUMNS)
        lines.writerows([[row.get(c, "") for c in ll.APP_COLUMNS] for row in rows])
    return str(path)


def test_exports_continue_from_the_last_full_reload(spark, tmp_path):
    text = 'He said "no, \\never\\"\r\nand\nleft\\'
    one = _write_export(tmp_path / "1.csv", {"_ID": "a", "Description": text, "Price_USD": "NaN", "Title": "N/A"}, {"_ID": "a"})
    two = _write_export(tmp_path / "2.csv", {"_ID": "b", "IOS_App_Id": "12345678901234567890", "Price_USD": "1.5", "Title": "\\N"})
    root = str(tmp_path / "load")
    ids = lambda df: sorted(r._ID for r in df.collect())
    assert ids(ll.load_export(spark, one, root, "1", reset=True)) == ["a", "a"]
    master = ll.load_export(spark, two, root, "2")
    assert ids(master) == ["a", "a", "b"]
    assert ids(ll.load_export(spark, two, root, "2")) == ["a", "a", "b"]
    row = master.where("Description IS NOT NULL").first()
    assert (row.Description, row.Price_USD, row.Title) == (text, None, None)
    row = master.where("_ID = 'b'").first()
    assert (row.IOS_App_Id, row.Price_USD, row.Title) == (12345678901234567890, 1.5, "\\N")
    assert ids(ll.load_export(spark, two, root, "2", reset=True)) == ["b"]
    assert ids(ll.load_export(spark, one, root, "1")) == ["a", "a", "b"]


@pytest.mark.parametrize("column,value", [("Price_USD", "free"), ("IOS_App_Id", "1.5")])
def test_a_value_of_another_type_stops_the_load(spark, tmp_path, column, value):
    root = str(tmp_path / "load")
    good = _write_export(tmp_path / "good.csv", {"_ID": "a"})
    bad = _write_export(tmp_path / "bad.csv", {"_ID": "b", column: value})
    ll.load_export(spark, good, root, "good", reset=True)
    for reset in (False, True):
        with pytest.raises(Exception, match="does not hold"):
            ll.load_export(spark, bad, root, "bad", reset=reset)
    assert [r._ID for r in ll.current_store(spark, root).run().collect()] == ["a"]


def test_an_interrupted_batch_is_loaded_once(spark, tmp_path):
    apps = Tables(spark, data_root("odd")).app_catalogue
    store = ll.LayeredStore(spark, str(tmp_path))
    apps.limit(5).write.parquet(f"{store.root}/_incoming/broken-off")  # what a run that died while writing leaves
    store.run(apps, "b0")
    assert _sorted_rows(store.layer("master")) == _sorted_rows(apps)
