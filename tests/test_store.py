"""Stored tables: a run stopped anywhere leaves all tables old or all new."""

from __future__ import annotations

import os

import pytest

from relata.sources.store import Store, merge_rows
from pyspark.sql import functions as F


def ints(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def held(store, *names):
    return [sorted(r.x for r in store.read(n).collect()) for n in names]


def test_a_run_stopped_anywhere_leaves_all_tables_as_they_were(spark, tmp_dir, monkeypatch):
    Store(spark, tmp_dir).change({"a": ints(spark, 1), "b": ints(spark, 2)})
    bad = ints(spark, 4).withColumn("x", F.raise_error(F.lit("broken")).cast("int"))
    store = Store(spark, tmp_dir)
    with pytest.raises(Exception, match="broken"), store:
        store.change({"a": ints(spark, 3), "b": bad})
    assert held(Store(spark, tmp_dir), "a", "b") == [[1], [2]]
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(Store, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        store.change({"a": ints(spark, 3), "b": ints(spark, 4)})
    assert held(Store(spark, tmp_dir), "a", "b") == [[1], [2]]
    store.change({"a": store.read("a").union(ints(spark, 3)), "b": ints(spark)})
    assert held(store, "a", "b") == [[1, 3], []] and store.rows("a") == 2


def test_nothing_but_the_tables_is_left_after_a_run(spark, tmp_dir):
    with Store(spark, tmp_dir) as store:
        store.staged(ints(spark, 9))
        store.change({"a": ints(spark, 1)})
        store.change({"a": ints(spark, 2)})
    assert held(store, "a") == [[2]] and len(os.listdir(f"{tmp_dir}/rows")) == 1


def test_two_writers_do_not_overwrite_each_other(spark, tmp_dir):
    store = Store(spark, tmp_dir)
    before = store.version()
    store.change({"a": ints(spark, 1)})
    with pytest.raises(RuntimeError, match="another run"):
        store.commit(before, {})


def test_merging_writes_only_periods_with_delivered_rows(spark, tmp_dir):
    columns, period = "place string, day string, n int, note string", F.substring("day", 1, 7)
    def frame(*rows):
        return spark.createDataFrame(list(rows), columns)
    store = Store(spark, tmp_dir)
    merge_rows(store, "t", frame(("a", "2020-01-01", 1, None), ("a", "2020-02-01", 1, "x"), ("a", "2020-02-01", 1, None),
                                 ("b", "2020-02-01", 7, None)), ["place", "day"], period)
    january = store.version()["tables"]["t"]["parts"]["2020-01"]
    delivery = frame(("a", "2020-02-01", None, "new"), ("A", "2020-03-01", 3, None), ("a", None, 1, None))
    for _ in range(2):
        merge_rows(store, "t", delivery, ["place", "day"], period)
        assert {tuple(r) for r in store.read("t").collect()} == {
            ("a", "2020-01-01", 1, None), ("a", "2020-02-01", None, "new"), ("b", "2020-02-01", 7, None),
            ("A", "2020-03-01", 3, None)} and store.rows("t") == 4
    assert store.version()["tables"]["t"]["parts"]["2020-01"] == january
