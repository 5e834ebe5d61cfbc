import datetime as dt

from pyspark.sql import functions as F


def test_rerun_replaces_a_date_and_uncommitted_runs_stay_hidden(spark, store):
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    days = spark.createDataFrame([(d1,), (d2,)], "as_of date")
    first = spark.createDataFrame([(d1, "a"), (d2, "b")], "as_of date, code string")
    store.save(first, "t", scope_values=days)
    # A rerun of d1 alone, now with no rows, replaces d1 only.
    store.save(first.limit(0), "t", scope_values=days.where(F.col("as_of") == d1))
    assert [tuple(r) for r in store.read("t", "as_of date").collect()] == [(d2, "b")]
    # Written but never committed: invisible.
    store.write(spark.createDataFrame([(d2, "zzz")], "as_of date, code string"), "t", ("as_of",))
    assert [tuple(r) for r in store.read("t", "as_of date").collect()] == [(d2, "b")]


def test_whole_table_snapshots(spark, store):
    store.save(spark.createDataFrame([("x",)], "v string"), "snap")
    store.save(spark.createDataFrame([("y",), ("z",)], "v string"), "snap")
    assert sorted(r.v for r in store.read("snap").collect()) == ["y", "z"]
    assert not store.exists("absent")
